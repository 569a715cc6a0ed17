"""Small edge-case tables. All values, including the malformed ones, are synthetic test data."""

import io
import random
import zipfile
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from txnlens.sources.catalog import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")

TIMES = [
    None,
    datetime(2019, 6, 1),
    datetime(2022, 10, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 9, 30, 23, 59, 59),
    datetime(2023, 9, 30, 23, 59, 59, 500000),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 9, 2, 45),
    datetime(2024, 3, 10, 2, 30),
]
DATE_TEXTS = [
    None,
    "",
    " \u3000",
    "soon",
    "10:30",
    "1/2/2024",
    "1/2/2024 0:00",
    "13/2/2024 9:05",
    "2/13/2024 9:05:07",
    "31/31/2024",
    "2-3-2024",
    "2/3-2024",
    "2/30/2024",
    "3/10/2024 2:30",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00.1234567",
    "2024.1.5",
    "2024/1/5 7:00",
    "2024-7",
    "2024-01-01T00:30+08:00",
    "2024-01-01 23:00:00-03:30",
    "2024-01-01T08:00Z",
    "2024-01-01 24:00",
    "2024-01-01 10:00:60",
    "Jan 5, 2024 12:05 AM",
    "jan 5, 2024 12:05 PM",
    "5-DEC-2024 1:00 PM",
    "5-Dez-2024",
    "1/2/2024 13:00 PM",
    "1677-09-20",
    "1677-09-21",
    "2262-04-11 23:59",
    "2262-04-12",
    "\xa020240229 ",
    "20230229",
    "2024",
    "1677",
    "202413",
    "1704013112",
    "1704067200.5",
    "1704067200123",
    "1704067200123456789",
    "1.7040672e+18",
    "-310000000.0000005",
    "45000.3333",
    "0",
    "-5",
    "2958465",
    "99999999",
    "1e25",
    "+2024.0",
    "２０２４",
    "14/1/24",
]
NUMBER_TEXTS = [
    None,
    "",
    " ",
    "0",
    "1",
    "2",
    "-1",
    "-2",
    " 5 ",
    "\t3\n",
    "2.0",
    "1e3",
    ".5",
    "5.",
    "5d",
    "NaN",
    "1,200",
    "$-3.00",
    "￥1,234.50",
    "(12.50)",
    "3 pcs",
    "10-15",
    "1.2.3",
    "１２.５",
    "\xa02",
    "0.005",
]
NAMES = [
    None,
    "",
    " ",
    "Mug",
    " Mug\u3000",
    "mug",
    "Tea  Tin",
    "Ｚ",
    "😀",
    'a "b",\nc',
    "NA",
]


def _lines(rng: random.Random, dates: list, invoices: list) -> list[tuple]:
    def generate_line() -> tuple:
        return (
            rng.choice(invoices),
            rng.choice([None, "", "a", "A", "Ｚ", "😀", *(f"P{n}" for n in range(8))]),
            rng.choice(NAMES),
            rng.choice([None, 0, 1, 1, 2, -1, -2]),
            rng.choice(dates),
            rng.choice([None, NAN, INF, 0.0, -1.5, 0.1, 0.1, 0.335, 2.5, 2.5, 999.99]),
            rng.choice([None, 1, 1, 1, 1, 2, 3, 4, rng.randrange(5, 40)]),
            rng.choice(
                [None, "Albrenia", "Albrenia", "albrenia ", "", "Île", "😀", "Ｚ"]
            ),
        )

    rows = [generate_line() for _ in range(600)]
    cancellations = [("C9", r[1], None, -r[3], *r[4:]) for r in rows[:60] if r[3]]
    hot_key_rows = [("7", "P1", "Mug", 3, dates[5], 4.0, 1, "Albrenia")] * 300
    sparse_rows = [("8", None, None, None, None, None, 99, "Nowhere"), (None,) * 8]
    return rows + rows[:40] + cancellations + hot_key_rows + sparse_rows


def _generate_market_rows(rng: random.Random) -> list[tuple]:
    prices = [None, NAN, 0.0, -1.0, 0.1, 19.9]
    rows = [
        (
            *(rng.choice([None, "0000000001", "1e10", "abc", "ABC"]) for _ in range(3)),
            "2025-05-01",
            rng.choice(DATE_TEXTS),
            rng.choice([None, -1, 0, 1, 3]),
            rng.choice(prices),
            rng.choice(prices),
            None,
        )
        for _ in range(300)
    ]
    duplicates_after_parsing = [
        ("o", "u", "s", None, t, 1, 1.0, 1.0, None) for t in ("2024", "2024-1")
    ]
    return rows + rows[:20] + duplicates_after_parsing


def _generate_shop_orders(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 12)]),
            rng.choice([None, "", "S1", "S2", " S2", "R1", "r1"]),
            rng.choice([None, "", " ", "M1", "m1", "M1\t"]),
            rng.choice(DATE_TEXTS),
            rng.choice([*NAMES, "Soap (sample)", "Soap sample"]),
            *(rng.choice(NUMBER_TEXTS) for _ in range(3)),
            rng.choice(
                [
                    None,
                    "Harrowmere",
                    " Harrowmere",
                    "北屿",
                    "Élan\xa0 coast",
                    "Straße",
                    "",
                ]
            ),
            rng.choice(
                [None, "paid", "cancelled", "Cancelled", " cancelled", "已取消"]
            ),
            rng.choice([None, None, "ring\r\ntwice " * 200]),
        )
        for _ in range(700)
    ]
    sale = (1, "S5", "M5", "2024-01-02", "Mug", "2", "3.5", "7", None, None, None)
    refund = (1, "R5", "M5", "2024-01-03", "Mug", "-2", "3.5", "-7", None, None, None)
    rows += [*rows[:30], sale, refund, (99, *(None,) * 10)]
    return [
        (row_id, *row) for row_id, row in zip(rng.sample(range(5000), len(rows)), rows)
    ]


def workbook(
    rows_xml: str,
    shared_strings: str = "",
    first_sheet: str = "sheet2.xml",
    settings: str = "",
) -> bytes:
    """Build an XLSX file with the given row XML in its first sheet. Only style 1 is a date."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{n}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rel_namespace}">{settings}'
            '<sheets><sheet name="Orders" r:id="rId1"/>'
            '<sheet name="Notes" r:id="rId0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", f"/xl/worksheets/{first_sheet}"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/styles.xml": (
            f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return content.getvalue()


def sheet_row(row_no: int, *cells: object) -> str:
    """Build row XML from strings, numbers or ``(style, number)`` pairs. None omits the cell."""
    xml = ""
    for letter, cell in zip("ABCDEFGHIJ", cells):
        if isinstance(cell, str):
            xml += f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{cell}</t></is></c>'
        elif cell is not None:
            style, value = cell if isinstance(cell, tuple) else (0, cell)
            xml += f'<c r="{letter}{row_no}" s="{style}"><v>{value}</v></c>'
    return f'<row r="{row_no}">{xml}</row>'


ORDERS_SHEET = (
    sheet_row(1, "Customer ID", "Invoice", "Date", "Qty", "Price")
    + sheet_row(2, 40001, " A1 ", (1, 45292.9999999), (2, 3.0), 12.50)
    + sheet_row(4, None, "N/A", (1, 45300), "1E2", 1e-7)
    + sheet_row(6)
)


def _generate_uploads() -> list[tuple]:
    header = "Customer ID,Invoice,Date,Qty,Price"
    long_file = header + "".join(
        f"\nc{n % 7},i{n},1/2/2024,{n},0.1" for n in range(2500)
    )
    files = [
        (
            "a.csv",
            f'{header},note\r\nc,i,13/1/2024,2,"$1,200","x ""y""\r\nz"\r\n\r\nc,NA,2/1/2024',
        ),
        ("a.csv", f"\ufeff{header}\nc,i,2/1/2024, 3 ,1e3\n,,,,\n \n"),
        ("A.CSV", "会员卡号,单号,下单时间,金额\n甲,1,20240105,￥5.5".encode("gbk")),
        (
            "a.csv",
            "N° commande,Acheteur,Date,Prix\n1,Zoé,5-Jan-2024,3".encode("latin-1"),
        ),
        ("long.csv", long_file + "\nc,i,31/1/2024,many,1"),
        (
            "swap.csv",
            "CustomerID,InvoiceNo,InvoiceDate,Quantity,UnitPrice,TotalPrice\nc,i,0,2,7,9",
        ),
        ("twice.csv", f"{header},Price\nc,i,2024,1,2,3"),
        (
            "alike.csv",
            "id,_,,order_no,Order No,my invoice date,total\nc,,,1,2,2024,9223372036854775808",
        ),
        ("open.csv", f'{header}\nc,"i'),
        ("ragged.csv", f"{header}\n1,2,3,4,5,6"),
        ("bare.csv", header),
        ("blank.csv", "\n\r\n"),
        ("nothing.csv", ""),
        ("return.csv", 'one\nx\ry\n""\n8" frame'),
        ("a.csv.bak", f"{header}\n1,2,3,4,5"),
        ("book.XLSX", workbook(ORDERS_SHEET)),
        ("cut.xlsx", workbook(ORDERS_SHEET)[:-40]),
        ("lost.xlsx", workbook(ORDERS_SHEET, first_sheet="gone.xml")),
        ("bare.xlsx", workbook(sheet_row(1, "a", "b"))),
        ("headless.xlsx", workbook(sheet_row(2, "a"))),
        ("text.xlsx", header),
        ("marked.csv", b"\xef\xbb\xbfa\n\xff"),
        ("surrogate.csv", b"a\n\xed\xa0\x80"),
        ("astral.csv", "a\n😀\0"),
    ]
    # Shop 2 has amounts only, shop 3 has product names only, and shop 4 has a single refund.
    description_header = f"{header},Description\n"
    other_shops = [
        (
            2,
            "a.csv",
            "Customer ID,Invoice,Date,Total,Description\nc,1,2024,5,M\nc,R1,2024,-5,M",
        ),
        (3, "a.csv", f"{description_header}c,0,2023,9,9,Outdated"),
        (
            3,
            "a.csv",
            f"{description_header}c,1,2024,2,3, Mug\nc,2,2024,1,4,Lamp\nc,3,2024,1,5,Rug",
        ),
        (
            3,
            "b.csv",
            f"{description_header}c,1,2024,2,3, Mug\nc,R2,2024,-1,4,Lamp\nc,5,-,1,1\nd,4,0,0,1",
        ),
        (3, "b.csv", "refused\n1"),
        (4, "a.csv", f"{description_header}c,R3,2024,-1,5,Rug"),
    ]
    uploaded_at = datetime(2025, 7, 1)
    return [
        (
            file_id,
            shop,
            name,
            uploaded_at,
            body.encode() if isinstance(body, str) else body,
        )
        for file_id, (shop, name, body) in enumerate(
            [(1, *file) for file in files] + other_shops
        )
    ]


def _generate_recipe_steps(rng: random.Random) -> list[tuple]:
    cancellation_columns = ["order_no", "member_no", "product_name", "price", "qty"]
    actions = [
        ("undo", [], None, None),
        ("undo", ["ignored"], "ignored", None),
        ("drop_duplicates", [], None, None),
        ("drop_missing", ["order_time", "absent"], None, None),
        ("coerce_numeric", ["qty", "amount", "shop_id"], None, None),
        ("normalize_text", [], "lower", None),
        ("normalize_text", ["shop_id"], None, None),
        ("normalize_text", ["region"], "title", None),
        ("drop_by_text", ["qty"], "equals", "2.0"),
        ("drop_by_text", ["shop_id"], "in_list", "2, 4,"),
        ("drop_by_text", ["region", "qty"], "equals", "x"),
        ("drop_by_range", ["amount"], "!=", " 1e0 "),
        ("drop_by_range", ["Amount"], ">", "4"),
        ("drop_by_range", ["qty"], "<", "inf"),
        ("convert_date", ["order_time"], None, None),
        ("convert_date", ["order_time"], "yearfirst", None),
        ("derive_column", ["price", "qty"], "/", "amount"),
        ("derive_column", ["price", "qty"], "*", "Amount"),
        ("derive_column", ["price", "qty"], "+", " "),
        ("drop_cancellation_pairs", cancellation_columns, None, " R"),
        ("drop_cancellation_pairs", cancellation_columns, None, None),
    ]
    recipes = [
        rng.sample(actions, 14),
        rng.sample(actions, 14),
        [("reset", [], None, None)],
    ]
    recipes.append([actions[index] for index in (14, 17, 12, 2, 4, 19, 8)])
    return [
        (recipe_id, step_no * 10, *action)
        for recipe_id, recipe in enumerate(recipes)
        for step_no, action in reversed(list(enumerate(recipe)))
    ]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate tables with nulls, NaN, ties, customer skew, heavy duplication and invalid files."""
    rng = random.Random(7)
    aliases = {
        "CustomerID": ["会员卡号"],
        "InvoiceNo": ["invoice", "单号", "order no", "-"],
        "InvoiceDate": ["下单时间", "date"],
        "Quantity": ["qty"],
        "UnitPrice": ["price"],
        "TotalPrice": ["金额"],
        "Unknown": ["note"],
    }
    return {
        "ledger_lines": _lines(
            rng, TIMES, [None, "", "1", "2", "3", "4", "C1", "c1", " C1"]
        ),
        "invoice_lines": _lines(
            rng, DATE_TEXTS, [None, "3", "4", "5", "6", "10", "11", "C2"]
        ),
        "market_orders": _generate_market_rows(rng),
        "shop_orders": _generate_shop_orders(rng),
        "upload_files": _generate_uploads(),
        "mapping_choices": [
            (3, "InvoiceNo", "N° commande"),
            (3, "CustomerID", "Acheteur"),
            (5, "Quantity", "UnitPrice"),
            (5, "UnitPrice", "Quantity"),
            (5, "TotalPrice", None),
            (5, "Colour", "Quantity"),
            (1, "Country", "price"),
            (2, "Country", "金额"),
            (999, "Country", "x"),
        ],
        "field_aliases": [
            (alias, field, rank)
            for field in aliases
            for rank, alias in enumerate(aliases[field])
        ],
        "recipe_steps": _generate_recipe_steps(rng),
        "saved_filters": [
            (1, None, None, None),
            (2, date(2023, 9, 30), date(2023, 9, 1), None),
            (3, date(2022, 10, 15), None, "Albrenia"),
            (4, date(2024, 3, 1), date(2024, 2, 29), None),
            (5, None, None, "Nowhere"),
            (6, None, date(2024, 2, 1), ""),
            (7, None, None, "Atlantis"),
        ],
    }


def generate_null_rows() -> dict[str, list[tuple]]:
    """Generate one null row per export and empty config tables, so no analysis has usable data."""
    return {name: [] for name in SCHEMAS} | {
        "ledger_lines": [(None,) * 8],
        "invoice_lines": [(None,) * 8],
        "market_orders": [(None,) * 9],
        "shop_orders": [(1, 1, *(None,) * 10)],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), table_path(str(data_dir), name)
        )
    return str(data_dir)
