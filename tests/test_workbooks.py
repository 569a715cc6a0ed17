"""Round-trip tests for workbook exports."""

import io
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import chain
from xml.etree import ElementTree

import pytest

from tests.support import create_df, run_sql
from txnlens.jobs.cleaning import publish_workbooks
from txnlens.plans.standard import SHOP_MAPPING
from txnlens.queries import shops, shops_sql
from txnlens.sources.workbook import read_first_sheet


def test_exports_cleaned_rows_per_shop(spark, data_dir, tmp_path, log):
    expected = defaultdict(list)
    for _, shop_id, *cells in sorted(
        run_sql(shops_sql.SHOP_CLEAN_STANDARDIZE, data_dir)[1]
    ):
        expected[shop_id].append(cells)
    workbooks = shops.shop_workbook_export(spark, data_dir, str(tmp_path)).collect()
    assert sorted(workbook.shop_id for workbook in workbooks) == sorted(expected)
    assert (
        f"{sum(map(len, expected.values()))} rows in {len(workbooks)} files" in log.text
    )
    for workbook in workbooks:
        (file,) = tmp_path.glob(f"*/*/{workbook.shop_id}_cleaned.xlsx")
        assert (workbook.part_no, workbook.file_name, workbook.file_bytes) == (
            1,
            file.name,
            file.read_bytes(),
        )
        (header, *records), _ = read_first_sheet(workbook.file_bytes)
        rows = expected[workbook.shop_id]
        assert (
            header == list(SHOP_MAPPING)
            and len(records) == len(rows) == workbook.row_count
        )
        assert workbook.total_sales == pytest.approx(
            sum(row[-1] for row in rows), abs=0.0051
        )
        for cell, value in zip(chain(*records), chain(*rows), strict=True):
            if isinstance(value, datetime):
                assert abs(datetime.fromisoformat(cell) - value) < timedelta(seconds=1)
            else:
                assert (
                    float(cell) == value
                    if isinstance(value, float)
                    else cell == (value or None)
                )


def test_preserves_cell_types_and_splits_large_tables_into_parts(
    spark, uncoalesced, tmp_path
):
    texts = [
        "007",
        "=A1",
        " <&😀> ",
        "a\r\nb\t\0\x1f\uffff",
        "_x000D_x0041_",
        "_x0041\x01",
        "1e3",
    ]
    timestamps = [datetime(1900, 2, 28, 23, 59, 59, 900), datetime(1900, 3, 1), None]
    rows = [(-n, "a/b", texts[n % 7], timestamps[n % 3], n / 3) for n in range(25)]
    lines = create_df(
        spark,
        "n int, shop string, t string, at timestamp_ntz, total_price double",
        rows,
    )
    columns = {"R&D": "t", "When": "at", "Sum": "total_price"}
    workbooks = sorted(
        publish_workbooks(lines, columns, "shop", "n", f"{tmp_path}/é 1", 10).collect()
    )
    assert [(workbook.file_name, workbook.row_count) for workbook in workbooks] == [
        ("a%2Fb_cleaned.xlsx", 10),
        ("a%2Fb_cleaned_2.xlsx", 10),
        ("a%2Fb_cleaned_3.xlsx", 5),
    ]
    assert len(list(tmp_path.glob("é 1/*/*.xlsx"))) == 3
    sheets = [read_first_sheet(workbook.file_bytes)[0] for workbook in workbooks]
    assert all(sheet[0] == list(columns) for sheet in sheets)
    assert [
        (text, ts, float(total)) for sheet in sheets for text, ts, total in sheet[1:]
    ] == [
        (text, ts and f"{ts:%Y-%m-%d %H:%M:%S}", total)
        for *_, text, ts, total in reversed(rows)
    ]

    with zipfile.ZipFile(io.BytesIO(workbooks[-1].file_bytes)) as archive:
        xml_parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    cells = xml_parts["xl/worksheets/sheet1.xml"].iterfind(".//{*}c")
    cells_by_ref = {
        cell.get("r"): (cell.get("t"), cell.get("s"), cell.findtext("{*}v"))
        for cell in cells
    }
    assert (
        cells_by_ref["A6"] == cells_by_ref["B6"] == ("inlineStr", None, None)
        and "B4" not in cells_by_ref
    )
    assert (cells_by_ref["B5"], cells_by_ref["C6"]) == (
        (None, "1", "61.0"),
        (None, None, "0.0"),
    )
