"""Naive pure-Python reference implementations for results that can't be expressed in SQL."""

import html
import io
import math
import operator
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

from txnlens.fields import FIELDS
from txnlens.functions.text import NULL_MARKERS
from txnlens.sources.catalog import table_path

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "==": operator.eq,
    "!=": operator.ne,
    "+": operator.add,
    "-": operator.sub,
    "*": operator.mul,
    "/": operator.truediv,
}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def number(value: object) -> float | None:
    if isinstance(value, str):
        value = value.strip(" \t\n\r\v\f")
        return float(value) if NUMBER_PATTERN.fullmatch(value) else None
    return float(value) if isinstance(value, (int, float)) else None


def coerce(value: object) -> float | None:
    return number("".join(c for c in str(value) if c.isdecimal() or c in ".-"))


def parse_with_formats(text: str, formats: list[str]) -> datetime | None:
    for fmt in formats:
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def _parse_numeric_date(x: Fraction) -> datetime | None:
    digits = str(x)
    if (
        digits.isdigit()
        and len(digits) in range(4, 15, 2)
        and 1678 <= int(digits[:4]) <= 2261
    ):
        parts = [
            int(digits[:4]),
            *(int(digits[i : i + 2]) for i in range(4, len(digits), 2)),
        ]
        try:
            return datetime(*parts, *[1] * (3 - len(parts)))
        except ValueError:
            pass
    try:
        for exponent, per_second in ((8, 1), (11, 10**3), (14, 10**6), (17, 10**9)):
            if 10**exponent <= abs(x) < 10 ** (exponent + 3):
                return datetime(1970, 1, 1) + timedelta(
                    microseconds=x * 10**6 // per_second
                )
    except OverflowError:
        return None
    if 0 <= x < 2958466:
        return datetime(1899, 12, 30) + timedelta(
            microseconds=math.floor(x * 86400 * 10**6)
        )
    return None


def _parse_text_date(text: str, day_first: bool) -> datetime | None:
    date_text, time_text = re.fullmatch(
        r"(.*?)(?:[ T](\d+:.*))?", text, re.DOTALL
    ).groups()
    ambiguous_formats = ["%m/%d/%Y", "%m-%d-%Y", "%d/%m/%Y", "%d-%m-%Y"][
        :: -1 if day_first else 1
    ]
    other_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y.%m.%d",
        "%Y-%m",
        "%b %d, %Y",
        "%d-%b-%Y",
    ]
    time_formats = [
        f"{hour}:%M{seconds}{suffix}"
        for seconds in ("", ":%S", ":%S.%f")
        for hour, suffix in (("%H", ""), ("%H", "%z"), ("%I", " %p"))
    ]
    date = parse_with_formats(date_text, ambiguous_formats + other_formats)
    time = parse_with_formats(
        re.sub(r"(\.\d{6})\d+", r"\1", time_text or "0:00"), time_formats
    )
    if not (date and time and text.isascii()):
        return None
    return datetime.combine(date, time.time()) - (time.utcoffset() or timedelta())


def convert_dates(values: list, day_first: bool | None = None) -> list[datetime | None]:
    texts = ["" if value is None else str(value).strip() for value in values]
    if day_first is None:
        matches = [
            re.match(r"(\d\d?)[/-](\d\d?)[/-]\d{2,4}(\D|$)", text) for text in texts
        ]
        day_first = sum((int(m[1]) > 12) - (int(m[2]) > 12) for m in matches if m) > 0
    parsed = {
        t: (
            _parse_numeric_date(Fraction(t))
            if NUMBER_PATTERN.fullmatch(t)
            else _parse_text_date(t, day_first)
        )
        for t in set(texts)
    }
    start = datetime(1677, 9, 21)
    end = datetime(2262, 4, 12)
    return [
        parsed[t] if parsed[t] and start <= parsed[t] < end else None for t in texts
    ]


@dataclass
class Upload:
    """An uploaded file, parsed cell by cell."""

    file_id: int
    shop_id: int
    file_name: str
    uploaded_at: datetime
    file_bytes: bytes
    header: list[str] | None = None
    rows: list[list] = field(default_factory=list)
    dated: set[tuple[int, int]] = field(default_factory=set)

    def __post_init__(self):
        extensions = [
            ext for ext in ("CSV", "XLSX") if self.file_name.upper().endswith(f".{ext}")
        ]
        self.format = extensions[0] if extensions else None
        records = {"CSV": self._csv, "XLSX": self._workbook, None: list}[self.format]()
        if records:
            self.header = records[0]
            padded = (
                cells + [None] * (len(self.header) - len(cells))
                for cells in records[1:]
            )
            self.rows = [
                [None if c in NULL_MARKERS else c for c in cells] for cells in padded
            ]
        load_status = "ok" if self.rows else "empty" if self.header else "unreadable"
        self.status = load_status if self.format else "unsupported"

    def _csv(self) -> list[list]:
        for self.encoding in ("utf-8-sig", "gbk", "latin-1"):
            self.text = self.file_bytes.decode(self.encoding, "replace")
            if "\ufffd" not in self.text:
                break
        records, cells, state = [], [""], "line start"
        for token in re.findall(r"\r\n|.", self.text + "\n", re.DOTALL):
            if state == "quoted":
                cells[-1] += token.strip('"')
                state = "closed" if token == '"' else state
            elif token == '"' and state != "plain":
                cells[-1] += '"' * (state == "closed")
                state = "quoted"
            elif token == ",":
                cells, state = [*cells, ""], "cell start"
            elif token.endswith("\n"):
                records += [cells] * (state != "line start")
                cells, state = [""], "line start"
            else:
                cells[-1], state = cells[-1] + token, "plain"
        is_malformed = state == "quoted" or any(
            len(cells) > len(records[0]) for cells in records
        )
        return [] if is_malformed else records

    def _workbook(self) -> list[list]:
        def extract_text(xml: str) -> str:
            return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)", xml)))

        try:
            archive = zipfile.ZipFile(io.BytesIO(self.file_bytes))
            parts = {
                name.split("/")[-1]: archive.read(name).decode()
                for name in archive.namelist()
            }
            rel_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
            sheet = parts[
                re.search(rf'"{rel_id}"[^>]*/(\w+\.xml)', parts["workbook.xml.rels"])[1]
            ]
        except (zipfile.BadZipFile, KeyError):
            return []
        strings = [
            extract_text(item) for item in parts["sharedStrings.xml"].split("<si>")[1:]
        ]
        formats = re.findall(r'<xf numFmtId="(\d+)"', parts["styles.xml"])
        grid = {}
        for letter, row, attrs, body in re.findall(
            r'(?s)<c r="(\D)(\d+)"(.*?)>(.*?)</c>', sheet
        ):
            pos = (int(row) - 2, ord(letter) - 65)
            raw_value = re.sub("</?v>", "", body)
            style = re.search(r's="(\d+)"', attrs)
            if 't="' in attrs:
                grid[pos] = (
                    extract_text(body)
                    if "inlineStr" in attrs
                    else strings[int(raw_value)]
                )
            elif style and formats[int(style[1])] in ("14", "22", "164"):
                seconds = round(float(raw_value) * 86400)
                grid[pos] = str(datetime(1899, 12, 30) + timedelta(seconds=seconds))
                self.dated.add(pos)
            else:
                grid[pos] = f"{Decimal(raw_value).normalize():f}"
        width = sum(row == -1 for row, _ in grid)
        rows = range(-1, max(grid)[0] + 1) if width else []
        return [[grid.get((row, column)) for column in range(width)] for row in rows]

    def column(self, name: str | None) -> list:
        return [
            None if name is None else row[self.header.index(name)] for row in self.rows
        ]

    def column_type(self, index: int) -> str:
        cells = {
            (n, index): row[index].strip(" ")
            for n, row in enumerate(self.rows)
            if row[index]
        }
        if not cells:
            return "empty"
        if cells.keys() <= self.dated:
            return "timestamp"
        if not all(map(NUMBER_PATTERN.fullmatch, cells.values())):
            return "text"
        is_int64 = (
            c.lstrip("+-").isdigit() and -(2**63) <= int(c) < 2**63
            for c in cells.values()
        )
        return "integer" if all(is_int64) else "decimal"

    def suggestion(self, aliases: list[dict]) -> dict[str, tuple[str, str]]:
        def normalize(name: str) -> str:
            return "".join(name.lower().replace("_", "").replace("-", "").split())

        keys = [normalize(name) for name in self.header]
        matches = {}
        unmatched = [i for i, name in enumerate(keys) if name]
        for name in FIELDS:
            alias_rows = [a for a in aliases if a["standard_field"] == name]
            ranked = [
                a["alias_name"]
                for a in sorted(alias_rows, key=lambda r: r["alias_rank"])
            ]
            for rank, key in enumerate(map(normalize, [name, *ranked])):
                if key in keys and keys.index(key) in unmatched:
                    matches[name] = (
                        self.header[keys.index(key)],
                        "alias" if rank else "exact",
                    )
                    unmatched.remove(keys.index(key))
                    break
        for name in FIELDS:
            for i in unmatched:
                if name not in matches and (
                    keys[i] in normalize(name) or normalize(name) in keys[i]
                ):
                    matches[name] = (self.header[i], "fuzzy")
                    unmatched.remove(i)
        return {name: matches.get(name, (None, "none")) for name in FIELDS}

    def confirm(self, aliases: list[dict], choices: list[dict]) -> None:
        self.sources = {
            name: source for name, (source, _) in self.suggestion(aliases).items()
        }
        for choice in choices:
            if choice["file_id"] == self.file_id and choice["standard_field"] in FIELDS:
                column = choice["source_column"]
                self.sources[choice["standard_field"]] = (
                    column if column in self.header else None
                )
        self.mapped = {
            name: source for name, source in self.sources.items() if source is not None
        }
        derived = "derived" if {"Quantity", "UnitPrice"} <= self.mapped.keys() else None
        self.money_source = "mapped" if "TotalPrice" in self.mapped else derived
        problems = {
            "repeated_header": len(set(self.header)) < len(self.header),
            "missing_required": not set(FIELDS[:3]) <= self.mapped.keys(),
            "column_reused": len(set(self.mapped.values())) < len(self.mapped),
            "no_amount": self.money_source is None,
        }
        self.problem = next(
            (name for name, applies in problems.items() if applies), None
        )

    def standard_rows(self) -> list[tuple]:
        columns = {name: self.column(source) for name, source in self.sources.items()}
        columns["InvoiceDate"] = convert_dates(columns["InvoiceDate"])
        for name in ("Quantity", "UnitPrice", "TotalPrice"):
            columns[name] = [coerce(cell) for cell in columns[name]]
        if self.money_source == "derived":
            pairs = zip(columns["Quantity"], columns["UnitPrice"])
            columns["TotalPrice"] = [
                None if None in pair else pair[0] * pair[1] for pair in pairs
            ]
        return list(zip(*columns.values()))


def uploads(data_dir: str) -> list[Upload]:
    aliases = table(data_dir, "field_aliases")
    choices = table(data_dir, "mapping_choices")
    files = [Upload(**row) for row in table(data_dir, "upload_files")]
    for upload in files:
        if upload.status == "ok":
            upload.confirm(aliases, choices)
    return files


def summarize_latest_uploads(data_dir: str) -> list[tuple]:
    """Return row count, max date and sales of the latest accepted upload per shop and file name."""
    latest = {}
    for upload in sorted(uploads(data_dir), key=lambda u: (u.uploaded_at, u.file_id)):
        if upload.status == "ok" and upload.problem is None:
            rows = upload.standard_rows()
            max_date = max((row[2] for row in rows if row[2]), default=None)
            sales = round(math.fsum(row[8] or 0 for row in rows), 2)
            latest[upload.shop_id, upload.file_name] = (
                upload.file_id,
                len(rows),
                max_date,
                sales,
            )
    return [(*key, *summary) for key, summary in latest.items()]


def cleaned_upload_lines(data_dir: str) -> tuple[list[tuple], list[int]]:
    """Return the line items to chart (shop id, standard fields) and shops with no product charts."""
    latest_file_ids = {
        file_id for _, _, file_id, *_ in summarize_latest_uploads(data_dir)
    }
    by_shop = {}
    lines = []
    shops_without_products = []
    for upload in uploads(data_dir):
        if upload.file_id in latest_file_ids:
            by_shop.setdefault(upload.shop_id, []).append(upload)
    for shop_id, files in by_shop.items():
        mapped = {name for upload in files for name in upload.mapped}
        product_col = "StockCode" if "StockCode" in mapped else "Description"
        distinct = {row for upload in files for row in upload.standard_rows()}
        rows = [
            dict(zip(FIELDS, row)) for row in distinct if None not in (*row[:3], row[8])
        ]
        refunds = [row for row in rows if row["InvoiceNo"].startswith("R")]
        sale_key = operator.itemgetter(
            "CustomerID", product_col, "UnitPrice", "Quantity"
        )
        refunded_keys = {
            (*key[:3], -key[3]) for key in map(sale_key, refunds) if None not in key
        }
        has_product_fields = {"Quantity", "UnitPrice", product_col} <= mapped
        shops_without_products += [] if has_product_fields else [shop_id]
        for row in rows:
            is_positive = all(
                row[n] is None or row[n] > 0 for n in ("Quantity", "UnitPrice")
            )
            if (
                is_positive
                and row not in refunds
                and sale_key(row) not in refunded_keys
            ):
                row |= {product_col: None, "StockCode": row[product_col]}
                row |= (
                    {} if has_product_fields else {"StockCode": None, "UnitPrice": None}
                )
                lines.append((shop_id, *row.values()))
    return lines, shops_without_products


def _apply_cleaning_step(
    rows: list[dict], schema: dict[str, type], action: dict
) -> tuple | None:
    """Apply a cleaning step and return the new rows and schema, or None if the step is skipped."""
    tool, names, op, argument = (
        action[k] for k in ("tool", "column_names", "op", "argument")
    )
    present = [name for name in names if name in schema]
    arity = len(names) if present == names else None
    stripped_arg = argument is not None and argument.strip()

    def drop_where(predicate) -> tuple:
        return [row for row in rows if not predicate(row)], schema

    def transform_columns(columns: list[str], dtype: type, func) -> tuple:
        transformed = [
            r | {c: func(r[c]) for c in columns if r[c] is not None} for r in rows
        ]
        return transformed, schema | dict.fromkeys(columns, dtype)

    if tool == "drop_duplicates":
        ordered = sorted(rows, key=lambda row: -row["row_id"])
        return list({tuple(row.values())[1:]: row for row in ordered}.values()), schema
    if tool == "drop_missing" and present:
        return drop_where(lambda row: any(row[name] is None for name in present))
    if tool == "coerce_numeric" and (
        columns := [c for c in present if schema[c] is not float]
    ):
        return transform_columns(columns, float, coerce)
    if (
        tool == "normalize_text"
        and op in (None, "upper", "lower")
        and (present or not names)
    ):
        convert_case = getattr(str, op) if op else str
        text_cols = [name for name in present or schema if schema[name] is str]
        return transform_columns(
            text_cols, str, lambda cell: convert_case(" ".join(cell.split()))
        )
    if tool == "drop_by_text" and arity == 1 and stripped_arg:
        items = {item.strip() for item in argument.split(",")} - {""}
        pred = {
            "equals": argument.__eq__,
            "contains": lambda cell: argument in cell,
            "startswith": lambda cell: cell.startswith(argument),
            "in_list": items.__contains__,
        }.get(op)
        return pred and drop_where(
            lambda r: r[names[0]] is not None and pred(str(r[names[0]]))
        )
    if tool == "drop_by_range" and arity == 1 and op in list(OPERATORS)[:6]:
        if (bound := number(argument)) is not None:
            pred = OPERATORS[op]
            return drop_where(
                lambda r: (x := number(r[names[0]])) is not None and pred(x, bound)
            )
    orders = {None: None, "dayfirst": True, "monthfirst": False}
    if (
        tool == "convert_date"
        and arity == 1
        and op in orders
        and schema[names[0]] is not datetime
    ):
        dates = convert_dates([row[names[0]] for row in rows], orders[op])
        return [row | {names[0]: d} for row, d in zip(rows, dates)], schema | {
            names[0]: datetime
        }
    if (
        tool == "derive_column"
        and arity == 2
        and stripped_arg
        and op in list(OPERATORS)[6:]
    ):

        def derive_value(row: dict) -> float | None:
            a, b = (number(row[name]) for name in names)
            return (
                None if None in (a, b) or (op, b) == ("/", 0) else OPERATORS[op](a, b)
            )

        return [row | {argument: derive_value(row)} for row in rows], schema | {
            argument: float
        }
    if tool == "drop_cancellation_pairs" and arity == 5 and stripped_arg:

        def is_cancellation(row: dict) -> bool:
            return row[names[0]] is not None and str(row[names[0]]).startswith(
                stripped_arg
            )

        def key(row: dict, sign: int) -> tuple:
            quantity = number(row[names[4]])
            return *(row[name] for name in names[1:4]), quantity and sign * quantity

        cancelled_keys = {
            key(r, -1) for r in rows if is_cancellation(r) and None not in key(r, -1)
        }
        return drop_where(
            lambda row: is_cancellation(row) or key(row, 1) in cancelled_keys
        )
    return None


def replay(data_dir: str) -> tuple[list[dict], dict[int, list[dict]]]:
    """Replay recipes using snapshots; return each action's outcome and each recipe's final rows."""
    raw = table(data_dir, "shop_orders")
    initial_state = (
        raw,
        {name: float if name.endswith("_id") else str for name in raw[0]},
        [],
    )
    actions = sorted(
        table(data_dir, "recipe_steps"), key=lambda action: action["step_no"]
    )
    results = {}
    for recipe_id in {action["recipe_id"] for action in actions}:
        recipe_actions = [
            action for action in actions if action["recipe_id"] == recipe_id
        ]
        state, undo_stack = initial_state, []
        for action in recipe_actions:
            action |= {"rows_before": len(state[0]), "outcome": "applied"}
            if action["tool"] == "reset":
                state, undo_stack = initial_state, []
            elif action["tool"] == "undo" and undo_stack:
                state = undo_stack.pop()
            elif step_result := _apply_cleaning_step(state[0], state[1], action):
                undo_stack = [*undo_stack[-14:], state]
                state = (*step_result, [*state[2], action["step_no"]])
            else:
                action["outcome"] = "skipped"
            action |= {
                "rows_after": len(state[0]),
                "removed_rows": len(raw) - len(state[0]),
            }
        for action in recipe_actions:
            action["in_effect"] = action["step_no"] in state[2]
        results[recipe_id] = state[0]
    return actions, results
