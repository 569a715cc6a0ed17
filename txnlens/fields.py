"""The nine standard fields and the subset required by each analysis."""

# Field name used in mappings -> column name in the standardized table.
FIELD_COLUMNS = {
    "CustomerID": "customer_id",
    "InvoiceNo": "invoice_no",
    "InvoiceDate": "invoice_date",
    "Quantity": "quantity",
    "UnitPrice": "unit_price",
    "Description": "description",
    "StockCode": "stock_code",
    "Country": "country",
    "TotalPrice": "total_price",
}
FIELDS = tuple(FIELD_COLUMNS)
STANDARD_COLUMNS = tuple(FIELD_COLUMNS.values())

REQUIRED_FIELDS = ("CustomerID", "InvoiceNo", "InvoiceDate")
NUMERIC_FIELDS = ("Quantity", "UnitPrice", "TotalPrice")
# Fields that are type-checked before an analysis, in error reporting order.
TYPED_FIELDS = ("InvoiceDate", *NUMERIC_FIELDS)
# Users aren't asked to map these when no header matches.
DISPENSABLE_FIELDS = ("Country", "TotalPrice")

# Required fields per analysis. "A|B" means either field satisfies the requirement.
ANALYSIS_REQUIRED_FIELDS = {
    "rfm": ("CustomerID", "InvoiceNo", "InvoiceDate", "TotalPrice"),
    "sales": ("InvoiceNo", "InvoiceDate", "TotalPrice"),
    "product": ("TotalPrice", "Quantity", "UnitPrice", "StockCode|Description"),
    "overview": (
        "CustomerID",
        "InvoiceNo",
        "InvoiceDate",
        "TotalPrice",
        "Quantity",
        "UnitPrice",
        "StockCode|Description",
    ),
}
