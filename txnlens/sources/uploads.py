"""Read a table of uploaded files, each with its own format, encoding and header.

Spark's readers require paths and a single schema for all files, so Python workers parse the bytes
into records. All later steps, including null handling, type inference and mapping, use Spark SQL.

Records are grouped into *blocks*: rows containing a file's header and a chunk of its records. Every
file has at least one block, even if it is unreadable, and large files are chunked to limit row size.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    expr,
    get,
    inline,
    length,
    posexplode,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    udf,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlens.functions.numbers import CELL_KINDS, infer_common_kind
from txnlens.functions.text import missing_to_null
from txnlens.operators.cleaning import PREVIEW_ROWS
from txnlens.operators.scale import ensure_parallelism
from txnlens.session import register_pickle_by_value
from txnlens.sources.delimited import ENCODINGS, UnreadableFile, decode, split_records
from txnlens.sources.workbook import read_first_sheet
from txnlens.workspace import materialize_and_measure

logger = logging.getLogger(__name__)

RECORDS_PER_BLOCK = 1000
_RECORDS_PER_BATCH = 20_000
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_BLOCK_COLUMNS = """
    load_status string, load_error string, file_encoding string, header array<string>,
    row_count bigint, date_cells array<bigint>, first_row_no int, records array<array<string>>
"""


def file_format(file_name: Column) -> Column:
    """Return 'CSV' or 'XLSX' based on the file extension (case-insensitive), otherwise null."""
    return when(file_name.rlike(r"(?i)\.csv\z"), "CSV").when(
        file_name.rlike(r"(?i)\.xlsx\z"), "XLSX"
    )


def folder_as_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Load the files under ``path`` as an uploads table, using each file's path as its ID."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            col("path").alias("file_id"),
            substring_index("path", "/", -1).alias("file_name"),
            col("content").alias("file_bytes"),
        )
    )


def _parse_upload_blocks(upload: dict, with_records: bool) -> Iterator[dict]:
    content = upload.pop("file_bytes")
    upload_format = upload["file_format"]
    block = upload | {"first_row_no": 1, "records": []}
    if upload_format is None:
        yield block | {
            "load_status": "unsupported",
            "load_error": "not a .csv or .xlsx file",
        }
        return
    try:
        if upload_format == "CSV":
            block["file_encoding"], text = decode(content)
            header, *records = split_records(text)
        else:
            (header, *records), block["date_cells"] = read_first_sheet(content)
    except UnreadableFile as error:
        yield block | {"load_status": "unreadable", "load_error": str(error)}
        return
    status = "ok" if records else "empty"
    block |= {"load_status": status, "header": header, "row_count": len(records)}
    if not (records and with_records):
        yield block
        return
    for start in range(0, len(records), RECORDS_PER_BLOCK):
        chunk = records[start : start + RECORDS_PER_BLOCK]
        yield block | {"first_row_no": start + 1, "records": chunk}


def read_blocks(uploads_df: DataFrame, with_records: bool = True) -> DataFrame:
    """Parse each upload into blocks, preserving all columns except ``file_bytes``.

    ``load_status`` is ok, empty (header only), unreadable or unsupported; ``load_error`` gives the
    reason for a failure. An invalid file doesn't affect the others. If ``with_records`` is False,
    files are still fully parsed, but each produces a single block with no records.
    """
    files_df = ensure_parallelism(uploads_df).withColumns(
        {
            "file_format": file_format(col("file_name")),
            "size_bytes": length("file_bytes").cast("bigint"),
        }
    )
    schema = StructType(
        [*files_df.drop("file_bytes").schema, *StructType.fromDDL(_BLOCK_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, record_count = [], 0
        uploads = (upload for batch in batches for upload in batch.to_pylist())
        for block in (
            block
            for upload in uploads
            for block in _parse_upload_blocks(upload, with_records)
        ):
            buffer.append(block)
            record_count += len(block["records"]) + 1
            if record_count >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, record_count = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    register_pickle_by_value()
    return files_df.mapInArrow(parse_batches, schema)


def checkpoint_blocks(blocks_df: DataFrame, **conditions: str) -> DataFrame:
    """Checkpoint blocks to avoid reparsing files, and log load metrics.

    The metrics include the number of files matching each named SQL predicate in ``conditions``.
    Blocks after a file's first are repartitioned so that large files don't cause task skew.
    """
    conditions = {
        "unreadable": "load_status = 'unreadable'",
        "read_as_gbk": "file_encoding = 'gbk'",
        "read_as_latin_1": "file_encoding = 'latin-1'",
        **conditions,
    }
    counts = {
        name: expr(f"count_if(first_row_no = 1 AND {c})")
        for name, c in conditions.items()
    }
    checkpoint_df, metrics = materialize_and_measure(
        blocks_df, later=expr("count_if(first_row_no > 1)"), **counts
    )
    level = logging.WARNING if metrics["unreadable"] else logging.INFO
    logger.log(level, "examined uploads: %s", {name: metrics[name] for name in counts})
    num_partitions = max(
        min(
            metrics["later"], int(blocks_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS))
        ),
        1,
    )
    remaining_df = checkpoint_df.where("first_row_no > 1").repartition(
        num_partitions, "file_id", "first_row_no"
    )
    return checkpoint_df.where("first_row_no = 1").union(remaining_df)


def unreadable_files(blocks_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, each with its ``load_error``."""
    unreadable_df = blocks_df.where("first_row_no = 1 AND load_status = 'unreadable'")
    return unreadable_df.select("file_id", "file_name", "load_error")


def get_file_metadata(blocks_df: DataFrame) -> DataFrame:
    """Return one row per file with its load status, format, size, header and shape."""
    first_blocks_df = blocks_df.where("first_row_no = 1").drop(
        "first_row_no", "records"
    )
    return first_blocks_df.withColumn("column_count", array_size("header"))


def explode_records(blocks_df: DataFrame) -> DataFrame:
    """Return one row per data record, with a 1-based ``row_no`` and raw cells in ``record``."""
    return (
        blocks_df.select("*", posexplode("records").alias("row_no", "record"))
        .withColumn("row_no", col("first_row_no") + col("row_no"))
        .drop("first_row_no", "records")
    )


def cell_at(record: Column | str, index: Column | int) -> Column:
    """Return the cell at a 0-based index, or null if it is absent or a missing-value marker."""
    return missing_to_null(get(record, index))


def explode_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per data record and header column, padding short records with null."""
    return (
        explode_records(blocks_df)
        .select("*", posexplode("header").alias("_index", "column_name"))
        .withColumns(
            {"column_no": col("_index") + 1, "cell": cell_at("record", col("_index"))}
        )
        .drop("_index", "record", "header")
    )


def column_at(index: Column) -> Column:
    """Return a block's values for one column as an array, in record order."""
    return transform("records", lambda record: cell_at(record, index))


def type_inference_stats(non_null_values: Column, index: Column) -> dict[str, Column]:
    """Compute per-block statistics on a column's non-null values for ``inferred_type``."""
    return {
        "_kind": infer_common_kind(non_null_values),
        "_filled": array_size(non_null_values),
        "_dates": get("date_cells", index),
    }


def inferred_type() -> Column:
    """Aggregate ``type_inference_stats`` to a type: empty, timestamp, integer, decimal or text."""
    return expr(
        f"if(sum(_filled) = nullif(max(_dates), 0), 'timestamp', array{CELL_KINDS}[max(_kind)])"
    )


def profile_columns(blocks_df: DataFrame) -> DataFrame:
    """Return the inferred type, null count and preview for each column of each non-empty file.

    Blocks are pre-aggregated locally, so only one small row per column is shuffled.
    """
    columns = transform(
        "header",
        lambda name, index: struct(
            index.alias("_index"),
            name.alias("column_name"),
            column_at(index).alias("_cells"),
        ),
    )
    preview = when(col("first_row_no") == 1, F.slice("_cells", 1, PREVIEW_ROWS))
    return (
        blocks_df.where("load_status = 'ok'")
        .select("file_id", "first_row_no", "row_count", "date_cells", inline(columns))
        .withColumn("_values", array_compact("_cells"))
        .withColumns(
            {**type_inference_stats(col("_values"), col("_index")), "preview": preview}
        )
        .groupBy("file_id", (col("_index") + 1).alias("column_no"), "column_name")
        .agg(
            inferred_type().alias("inferred_type"),
            (F.max("row_count") - F.sum("_filled")).alias("null_count"),
            F.max("preview").alias("preview"),
        )
    )


def detect_encodings(uploads_df: DataFrame) -> DataFrame:
    """Return the encoding, BOM flag and character count of each CSV upload.

    Spark validates UTF-8 natively, so only the bytes of non-UTF-8 files are sent to the Python UDF.
    """

    @udf("file_encoding string, char_count bigint", useArrow=True)
    def detect_encoding_udf(content):
        encoding, text = decode(bytes(content or b""))
        return encoding, len(text)

    register_pickle_by_value()
    text = col("file_bytes").cast("string")
    is_utf8 = col("_utf8_chars").isNotNull()
    has_bom = expr("startswith(file_bytes, X'EFBBBF')")
    encoding = when(is_utf8, ENCODINGS[0]).otherwise(col("_other.file_encoding"))
    return (
        uploads_df.where(file_format(col("file_name")) == "CSV")
        .withColumn("has_bom", has_bom)
        .withColumn(
            "_utf8_chars", length(try_validate_utf8(text)) - has_bom.cast("int")
        )
        .withColumn("_other", detect_encoding_udf(when(~is_utf8, col("file_bytes"))))
        .select(
            "file_id",
            encoding.alias("file_encoding"),
            "has_bom",
            coalesce("_utf8_chars", "_other.char_count").alias("char_count"),
        )
    )
