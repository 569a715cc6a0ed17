"""Test upload parsing and mapping against a character-by-character reference implementation."""

from datetime import datetime

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force, odd_tables
from tests.odd_tables import sheet_row, workbook
from tests.support import create_arrow_table, assert_same_rows, create_df, collect_rows
from txnlens.fields import (
    ANALYSIS_REQUIRED_FIELDS,
    FIELDS,
    NUMERIC_FIELDS,
    TYPED_FIELDS,
)
from txnlens.jobs.ingest import parse_and_validate_uploads, ingest_uploads
from txnlens.operators.upload_mapping import standardize_uploads
from txnlens.queries import uploads as queries
from txnlens.queries.common_sql import chart_points_with_layout
from txnlens.sinks.tables import VersionLog, read_table
from txnlens.sources.delimited import UnreadableFile, decode, split_records
from txnlens.sources.uploads import folder_as_uploads
from txnlens.sources.workbook import read_first_sheet


@pytest.fixture(scope="module")
def files(data_dir):
    return brute_force.uploads(data_dir)


@pytest.fixture(scope="module")
def loaded(files):
    return [upload for upload in files if upload.status == "ok"]


def test_detects_csv_encodings(spark, data_dir, files):
    expected = [
        (
            f.file_id,
            f.encoding.removesuffix("-sig"),
            f.file_bytes[:3] == b"\xef\xbb\xbf",
            len(f.text),
        )
        for f in files
        if f.format == "CSV"
    ]
    assert {row[1] for row in expected} == {"utf-8", "gbk", "latin-1"}
    assert_same_rows(
        collect_rows(queries.csv_encoding_detect(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("query", "file_format"),
    [(queries.csv_scan, "CSV"), (queries.workbook_scan, "XLSX")],
)
def test_scan_returns_cells_and_reports_unreadable_files(
    spark, data_dir, files, query, file_format, tmp_path, log
):
    expected = [
        (f.file_id, row_no, column_no, name, cell)
        for f in files
        if f.format == file_format
        for row_no, row in enumerate(f.rows, 1)
        for column_no, (name, cell) in enumerate(zip(f.header, row), 1)
    ]
    assert_same_rows(collect_rows(query(spark, data_dir, str(tmp_path))), expected)
    unreadable_ids = {
        f.file_id for f in files if (f.format, f.status) == (file_format, "unreadable")
    }
    reported_files = read_table(
        spark, f"{tmp_path}/unreadable_{file_format.lower()}_files"
    ).collect()
    assert {row.file_id for row in reported_files if row.load_error} == unreadable_ids
    assert f"'unreadable': {len(unreadable_ids)}" in log.text


def test_load_profile(spark, data_dir, files):
    expected = [
        (f.file_id, f.format, len(f.file_bytes), f.status)
        + ((len(f.rows), len(f.header)) if f.header else (None, None))
        for f in files
    ]
    assert_same_rows(
        collect_rows(queries.upload_load_profile(spark, data_dir)), expected
    )


def test_schema_preview(spark, data_dir, loaded):
    expected = [
        (
            f.file_id,
            index + 1,
            name,
            f.column_type(index),
            cells.count(None),
            list(cells[:10]),
        )
        for f in loaded
        for index, (name, cells) in enumerate(zip(f.header, zip(*f.rows)))
    ]
    assert_same_rows(
        collect_rows(queries.upload_schema_preview(spark, data_dir)), expected
    )


def test_suggested_mappings(spark, data_dir, loaded):
    def get_mapping_status(field, match_type):
        unmatched_status = (
            "missing_optional" if field in ("Country", "TotalPrice") else "to_map"
        )
        return unmatched_status if match_type == "none" else "ok"

    aliases = brute_force.table(data_dir, "field_aliases")
    expected = [
        (f.file_id, field, source, match_type, get_mapping_status(field, match_type))
        for f in loaded
        for field, (source, match_type) in f.suggestion(aliases).items()
    ]
    assert_same_rows(collect_rows(queries.mapping_suggest(spark, data_dir)), expected)


def test_confirmed_mappings(spark, data_dir, loaded):
    expected = [
        (
            f.file_id,
            field,
            f.sources[field],
            f.money_source,
            f.problem,
            f.problem is None,
        )
        for f in loaded
        for field in FIELDS
    ]
    assert_same_rows(collect_rows(queries.mapping_confirm(spark, data_dir)), expected)


def test_mapping_summary(spark, data_dir, loaded):
    expected = [
        (
            f.file_id,
            len(f.rows),
            *(f.sources[field] for field in FIELDS[:3]),
            f.sources["TotalPrice"] or "{Quantity} × {UnitPrice}".format(**f.sources),
        )
        for f in loaded
        if f.problem is None
    ]
    assert_same_rows(collect_rows(queries.mapping_summary(spark, data_dir)), expected)


def test_mapping_profile(spark, data_dir, loaded):
    expected = []
    for f in loaded:
        for field, source in f.mapped.items():
            cells = values = f.column(source)
            if field == "InvoiceDate":
                values = brute_force.convert_dates(cells)
            elif field in NUMERIC_FIELDS:
                values = [brute_force.coerce(cell) for cell in cells]
            sample = next(filter(None, cells), None)
            valid_count = len(values) - values.count(None)
            expected.append(
                (
                    f.file_id,
                    field,
                    source,
                    sample,
                    len(cells),
                    cells.count(None),
                    valid_count,
                )
            )
    assert_same_rows(collect_rows(queries.mapping_profile(spark, data_dir)), expected)


def test_analysis_readiness(spark, data_dir, loaded):
    expected = []
    for f in loaded:
        available = {*f.mapped, *["TotalPrice"] * bool(f.money_source)}
        for analysis, required_fields in ANALYSIS_REQUIRED_FIELDS.items():
            missing = ",".join(
                required
                for required in required_fields
                if not available & set(required.split("|"))
            )
            type_mismatches = [
                field
                for field in TYPED_FIELDS
                if field in required_fields
                and field in f.mapped
                and f.column_type(f.header.index(f.mapped[field]))
                not in (
                    ["timestamp"]
                    if field == "InvoiceDate"
                    else ["integer", "decimal", "empty"]
                )
            ]
            first_mismatch = next(iter(type_mismatches), None)
            expected.append(
                (
                    f.file_id,
                    analysis,
                    missing,
                    first_mismatch,
                    not missing and not first_mismatch,
                )
            )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_rows(queries.analysis_readiness(spark, data_dir)), expected
    )


def test_ingested_lines(spark, data_dir, loaded):
    expected = [
        (f.file_id, row_no, f.shop_id, *row)
        for f in loaded
        if f.problem is None
        for row_no, row in enumerate(f.standard_rows(), 1)
    ]
    assert_same_rows(collect_rows(queries.upload_ingest(spark, data_dir)), expected)


def test_full_report_builds_charts_per_shop_from_available_fields(
    spark, data_dir, files, tmp_path, log
):
    lines, shops_missing_fields = brute_force.cleaned_upload_lines(data_dir)
    schema = """g bigint, customer_id string, invoice_no string, invoice_date timestamp_ntz,
        quantity double, unit_price double, description string, stock_code string, country string,
        total_price double"""
    with duckdb.connect() as connection:
        connection.register("lines", create_arrow_table(schema, lines))
        points = connection.sql(
            chart_points_with_layout("FROM lines", "SELECT DISTINCT g FROM charted")
        )
        columns = points.columns[1:]
        expected = points.fetchall()
    result = queries.upload_full_report(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_rows(result), [row[:5] for row in expected])

    report_dir = VersionLog(spark, f"{tmp_path}/upload_reports").latest_path()
    output_tables = {
        name: spark.read.parquet(f"{report_dir}/{name}")
        for name in ("points", "omitted", "load_log")
    }
    assert_same_rows(
        collect_rows(output_tables["points"], "shop_id", *columns), expected
    )
    omitted = [
        row.shop_id for row in output_tables["omitted"].collect() if row.missing_fields
    ]
    assert sorted(omitted) == sorted(3 * shops_missing_fields)
    assert (
        output_tables["load_log"].count() == len(files)
        and f"-> {len(lines)} rows" in log.text
    )


def test_folder_ingest_keeps_unmapped_columns_and_reports_rejected_files(
    spark, tmp_path, log
):
    aliases = {
        "CustomerID": ["客户编号"],
        "InvoiceNo": ["单号"],
        "InvoiceDate": ["日期"],
    }
    aliases["TotalPrice"] = ["金额"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "客户编号,单号,日期,金额,备注\n甲,1,2024-01-05,￥5,快\n", "gbk"
    )
    (input_dir / "b.csv").write_text("x,y\n1,2\n")
    (input_dir / "c.txt").write_text("x")
    uploads = folder_as_uploads(spark, str(input_dir))
    ingestion = ingest_uploads(uploads, str(tmp_path / "out"), aliases=aliases)
    assert collect_rows(
        ingestion.lines, "invoice_date", "total_price", "other_columns"
    ) == [(datetime(2024, 1, 5), 5.0, {"备注": "快"})]
    assert sorted(collect_rows(ingestion.refused, "file_name", "problem")) == [
        ("b.csv", "missing_required"),
        ("c.txt", "unsupported"),
    ]
    assert ("a.csv", "gbk") in collect_rows(
        ingestion.load_log, "file_name", "file_encoding"
    )
    assert "'read_as_gbk': 1" in log.text


def test_large_file_is_split_across_partitions(spark):
    content = b"Customer ID,Invoice,Date,Total" + b"\nc,i,2024,1" * 100_001
    upload = create_df(
        spark,
        "file_id int, file_name string, file_bytes binary",
        [(1, "a.csv", content)],
    )
    lines = standardize_uploads(parse_and_validate_uploads(upload, None, {}))
    partition_sizes = [
        size for _, size in collect_rows(lines.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 100_001 and len(partition_sizes) > 1


def test_single_invalid_byte_triggers_encoding_fallback():
    assert decode("é".encode() * 5000 + b"\xff")[0] == "latin-1"


def test_cell_can_exceed_default_csv_field_size_limit():
    assert split_records(f'a\n"{"x" * 200_000}"') == [["a"], ["x" * 200_000]]


def test_workbook_reader_preserves_cell_positions_and_values():
    assert read_first_sheet(workbook(odd_tables.ORDERS_SHEET)) == (
        [
            ["Customer ID", "Invoice", "Date", "Qty", "Price"],
            ["40001", " A1 ", "2024-01-02 00:00:00", "3", "12.5"],
            [],
            [None, "N/A", "2024-01-09 00:00:00", "1E2", "0.0000001"],
        ],
        [0, 0, 2, 0, 0],
    )


def test_workbook_reader_supports_1904_date_system():
    sheet = sheet_row(1, "Date") + sheet_row(2, (1, 43830.5))
    records, _ = read_first_sheet(
        workbook(sheet, settings='<workbookPr date1904="1"/>')
    )
    assert records[1] == ["2024-01-01 12:00:00"]


def test_workbook_reader_parses_rich_text_formula_and_boolean_cells():
    shared_strings = (
        "<si><r><t>Nor</t></r><r><t>th_x000D_</t></r><rPh><t>guide</t></rPh></si>"
    )
    cells = (
        '<c t="s"><v>0</v></c><c t="str"><f>A2</f><v>sum</v></c><c t="b"><v>1</v></c>'
    )
    records, _ = read_first_sheet(
        workbook(sheet_row(1, *"abc") + f"<row>{cells}</row>", shared_strings)
    )
    assert records[1] == ["North\r", "sum", "TRUE"]


def test_workbook_reader_rejects_out_of_range_row_number():
    with pytest.raises(UnreadableFile):
        read_first_sheet(workbook(sheet_row(1, "a") + sheet_row(10**9, "b")))
