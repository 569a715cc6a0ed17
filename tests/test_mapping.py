import random
from datetime import date, datetime

import pytest

from tests.support import create_df, collect_rows
from txnlens.errors import FilterError, MappingError, NotReadyError
from txnlens.fields import FIELDS, STANDARD_COLUMNS
from txnlens.operators import upload_mapping
from txnlens.operators.filters import (
    LineFilter,
    active_rows,
    count_rows_per_filter,
    create_filter_table,
)
from txnlens.operators.mapping import (
    missing_fields,
    require_analysis_ready,
    suggest_mapping,
    to_standard_schema,
    validate_mapping,
)


def mapped(spark, values, **mapping):
    df = create_df(
        spark, ", ".join(f"{name} long" for name in values), [values.values()]
    )
    return to_standard_schema(df, mapping).first().asDict()


def test_mapping_overrides_columns_with_standard_field_names(spark):
    values = {"Quantity": 999, "qty": 2, "price": 3, "TotalPrice": 999, "note": 5}
    assert mapped(spark, values, Quantity="qty", UnitPrice="price") == {
        "quantity": 2,
        "unit_price": 3,
        "total_price": 6,
        "note": 5,
    }


def test_mapped_total_is_not_recomputed(spark):
    values = {"qty": 2, "price": 3, "amount": 100}
    row = mapped(spark, values, Quantity="qty", UnitPrice="price", TotalPrice="amount")
    assert row["total_price"] == 100


def test_mapping_swaps_columns_and_skips_missing_columns(spark):
    values = {"Quantity": 2, "UnitPrice": 7}
    assert mapped(
        spark, values, Quantity="UnitPrice", UnitPrice="Quantity", Country="land"
    ) == {
        "quantity": 7,
        "unit_price": 2,
        "total_price": 14,
    }


@pytest.mark.parametrize(
    ("columns", "mapping", "message"),
    [
        (["v"], {"Quantity": "v", "UnitPrice": "v"}, "one field only"),
        (["v", "v"], {"Quantity": "v"}, "several columns named"),
        (["v"], {"Colour": "v"}, "aren't standard fields"),
        (
            ["c", "i"],
            {"CustomerID": "c", "InvoiceNo": "i", "InvoiceDate": "d"},
            "InvoiceDate",
        ),
        (
            ["c", "i", "d"],
            {"CustomerID": "c", "InvoiceNo": "i", "InvoiceDate": "d"},
            "TotalPrice",
        ),
    ],
)
def test_rejects_invalid_mappings(columns, mapping, message):
    with pytest.raises(MappingError, match=message):
        validate_mapping(columns, mapping)


def test_suggestions_ignore_case_and_separators():
    columns = [
        "order_ID",
        "user_ID",
        "sku_ID",
        "order_date",
        "order_time",
        "quantity",
        "final_unit_price",
    ]
    aliases = {
        "CustomerID": ["User ID"],
        "InvoiceNo": ["order-id"],
        "InvoiceDate": ["Order Time", "order date", "UpdateTime"],
        "StockCode": ["SKU ID"],
    }
    assert suggest_mapping(columns) == {
        "Quantity": "quantity",
        "UnitPrice": "final_unit_price",
    }
    assert suggest_mapping(columns, aliases) == {
        "CustomerID": "user_ID",
        "InvoiceNo": "order_ID",
        "InvoiceDate": "order_time",
        "Quantity": "quantity",
        "UnitPrice": "final_unit_price",
        "StockCode": "sku_ID",
    }
    assert suggest_mapping(["ORDERDATE", "_"], aliases) == {"InvoiceDate": "ORDERDATE"}
    assert suggest_mapping(["update_time"], aliases) == {"InvoiceDate": "update_time"}


def test_batch_suggestions_match_single_table_suggestions(spark, aliases):
    rng = random.Random(3)
    all_aliases = [
        alias for field_aliases in aliases.values() for alias in field_aliases
    ]
    names = [
        *FIELDS,
        *all_aliases,
        "",
        "-",
        "id",
        "no",
        "e",
        "my quantity",
        "unit_price",
        "PRICE",
    ]
    headers = [rng.choices(names, k=rng.randint(1, 14)) for _ in range(400)]
    suggestions_df = upload_mapping.suggest_mappings(
        create_df(spark, "header array<string>", zip(headers)), aliases
    )
    for header, sources in collect_rows(suggestions_df, "header", "sources"):
        assert sources == [
            suggest_mapping(header, aliases).get(field) for field in FIELDS
        ]


def test_product_analysis_requires_stock_code_or_description():
    base_columns = [
        name for name in STANDARD_COLUMNS if name not in ("stock_code", "description")
    ]
    assert missing_fields([*base_columns, "stock_code"], "overview") == []
    assert missing_fields([*base_columns, "description"], "product") == []
    assert missing_fields(base_columns, "product") == ["StockCode|Description"]


@pytest.mark.parametrize(
    ("schema", "advice"),
    [
        ("invoice_no int, invoice_date timestamp_ntz", "TotalPrice.*mapping"),
        (
            "invoice_no int, invoice_date string, total_price string",
            "InvoiceDate.*convert_date",
        ),
        (
            "invoice_no int, invoice_date date, total_price string",
            "TotalPrice.*coerce_numeric",
        ),
    ],
)
def test_not_ready_error_suggests_fix(spark, schema, advice):
    with pytest.raises(NotReadyError, match=advice):
        require_analysis_ready(create_df(spark, schema, []), "sales")


def test_filter_ignores_missing_fields_and_rejects_reversed_month_range(spark):
    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2024, 2, 29, 23, 59, 59, 1),
        None,
    ]
    lines_df = create_df(spark, "invoice_date timestamp_ntz", zip(timestamps))
    february_filter = LineFilter(date(2024, 2, 20), date(2024, 2, 3), "Anywhere")
    assert collect_rows(active_rows(lines_df, february_filter)) == [(timestamps[0],)]
    filters_df = create_filter_table(
        spark, {1: february_filter, 2: LineFilter(to_month=date(2024, 3, 1))}
    )
    assert sorted(collect_rows(count_rows_per_filter(lines_df, filters_df))) == [
        (1, True, 1, 3),
        (2, True, 2, 3),
    ]
    with pytest.raises(FilterError):
        active_rows(lines_df, LineFilter(date(2024, 3, 1), date(2024, 2, 29)))
