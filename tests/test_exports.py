"""Tests for reading and writing export files."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import odd_tables
from tests.support import assert_same_rows, create_df, collect_rows
from txnlens.errors import EmptyInputError, SourceError
from txnlens.functions.text import NULL_MARKERS
from txnlens.session import temporary_settings
from txnlens.sinks.csv import export_csv
from txnlens.sources.catalog import SCHEMAS, load_table
from txnlens.sources.exports import load_export


@pytest.mark.parametrize("table", ["ledger_lines", "shop_orders"])
def test_table_round_trips_through_csv_directory(spark, data_dir, tmp_path, log, table):
    original_df = load_table(spark, data_dir, table)
    export_dir = str(tmp_path / "export")
    export_csv(original_df.repartition(3), export_dir)
    export = load_export(spark, export_dir, SCHEMAS[table])
    expected = [
        [None if c in NULL_MARKERS else c for c in row]
        for row in collect_rows(original_df)
    ]
    assert_same_rows(collect_rows(export.rows), expected)
    size = sum(file.stat().st_size for file in tmp_path.glob("export/*.csv"))
    profile = {
        "rows": len(expected),
        "columns": len(original_df.columns),
        "format": "CSV",
        "bytes": size,
    }
    assert (
        export.profile() == export.staged().profile() == profile
        and str(profile) in log.text
    )


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    values = [
        " a ",
        '"',
        '""',
        'x"',
        ",",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#x",
        "\t",
        "text",
    ]
    values += ['\0"', 'a\0"b\0\0",\0']
    rows = [(value, value) for value in values]
    export_csv(
        create_df(spark, "text string, again string", rows).coalesce(1),
        f"{tmp_path}/out",
    )
    assert collect_rows(load_export(spark, f"{tmp_path}/out").rows) == rows


def test_detects_encoding_per_file(spark, tmp_path, log):
    names = {"utf-8-sig": "Zoë 张", "gbk": "张三", "latin-1": "café"}
    for encoding, name in names.items():
        (tmp_path / f"[{encoding}] 1+1%.CSV").write_text(
            f"name,n\r\n{name},1\r\n", encoding
        )
    assert set(collect_rows(load_export(spark, str(tmp_path)).rows)) == {
        (n, 1) for n in names.values()
    }
    assert "read as GBK" in log.text and "read as ISO-8859-1" in log.text


def test_infers_schema_from_all_rows(spark, tmp_path):
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text(
        "数量,unit.price,code,date\n" + "1,2,3,2024-01-05\n" * 3000 + "NA,2.5,3d,\n",
        "gbk",
    )
    export = load_export(spark, str(csv_path))
    assert export.name == "orders"
    assert export.rows.dtypes == [
        ("数量", "bigint"),
        ("unit.price", "double"),
        ("code", "string"),
        ("date", "string"),
    ]


def test_reads_long_multiline_header(spark, tmp_path):
    column_name = "first\n\n" + "x\n" * 1500 + "last"
    (tmp_path / "a.csv").write_text(f'"{column_name}",n\n1,2\n')
    assert load_export(spark, str(tmp_path)).rows.first().asDict() == {
        column_name: 1,
        "n": 2,
    }


def test_csv_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('n,text\n-1,"a\nb"\n')
    (tmp_path / "big.csv").write_text(
        "n,text\n" + "".join(f'{n},"a,b"\n' for n in range(20_000))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        df = load_export(spark, str(tmp_path)).rows
        assert df.select(spark_partition_id()).distinct().count() > 2
        assert sorted(collect_rows(df)) == [
            (-1, "a\nb"),
            *((n, "a,b") for n in range(20_000)),
        ]


def test_loads_workbook_directory_as_single_typed_table(spark, tmp_path):
    for filename in ("a.xlsx", "b.xlsx"):
        (tmp_path / filename).write_bytes(odd_tables.workbook(odd_tables.ORDERS_SHEET))
    expected = [
        (40001, " A1 ", datetime(2024, 1, 2), 3.0, 12.5),
        (None,) * 5,
        (None, None, datetime(2024, 1, 9), 100.0, 1e-7),
    ]
    assert_same_rows(collect_rows(load_export(spark, str(tmp_path)).rows), expected * 2)


@pytest.mark.parametrize(
    ("name", "content", "error", "message"),
    [
        ("gone.csv", None, SourceError, "no file or folder"),
        ("orders.txt", "a\n1", SourceError, "extension"),
        ("orders.csv", "", EmptyInputError, "no data"),
        ("orders.csv", "a,A\n1,2", SourceError, "repeats a name"),
        ("orders.xlsx", "a\n1", SourceError, "not a complete workbook"),
    ],
)
def test_invalid_source_raises_descriptive_error(
    spark, tmp_path, name, content, error, message
):
    if content is not None:
        (tmp_path / name).write_text(content)
    with pytest.raises(error, match=message):
        load_export(spark, str(tmp_path / name))


@pytest.mark.parametrize(
    ("second_file", "message"),
    [
        ("a,b\n1,many", "should hold int but has: many"),
        ("b,a\n1,2", "header does not conform"),
        ("a,b\n1,2,3", "longer than the header"),
        ("a,b\n1,,3", "longer than the header"),
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, second_file, message):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n3\n")
    assert collect_rows(load_export(spark, str(tmp_path), "a int, b int").rows) == [
        (1, 2),
        (3, None),
    ]
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match=message):
        load_export(spark, str(tmp_path), "a int, b int").rows.collect()
