"""Read large CSV exports with Spark's native parser, using each file's encoding."""

import csv
import io
import logging
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    col,
    concat,
    expr,
    from_csv,
    isnull,
    lit,
    replace,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from txnlens.errors import EmptyInputError, SourceError
from txnlens.functions.columns import named
from txnlens.functions.text import missing_to_null
from txnlens.operators.scale import materialize_with_totals, union_all
from txnlens.session import temporary_settings
from txnlens.sources import filesystem

logger = logging.getLogger(__name__)

_ALL_CHARSETS = "spark.sql.legacy.javaCharsets"
_REPLACE_BAD_BYTES = "spark.sql.legacy.codingErrorAction"
# In these encodings, quote, comma and line feed bytes never occur inside a multibyte character.
_DETECTABLE_CHARSETS = ("UTF-8", "GBK", "ISO-8859-1")
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_COMPLETE_RECORD_PATTERN = rf"\A\uFEFF?+{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


class _Dialect(NamedTuple):
    """CSV read options for a file. Multiline files are not splittable."""

    charset: str
    multiline: bool


def validate_unique_names(header: Sequence[str], path: str) -> Sequence[str]:
    """Return the header, raising if it has duplicate column names (case-insensitive)."""
    if len({name.lower() for name in header}) < len(header):
        raise SourceError(f"the header of {path} repeats a name: {list(header)}")
    return header


def read_cells(
    spark: SparkSession, path: str, encoding: str | None, multiline: bool | None
) -> DataFrame:
    """Read all columns as strings, with missing values as null.

    Options passed as None are detected per file. The read fails if a file has a different header
    or a record has more fields than the header.
    """
    if encoding and (
        multiline is not None or encoding.upper() not in _DETECTABLE_CHARSETS
    ):
        files_by_dialect = {_Dialect(encoding, multiline is not False): [path]}
    else:
        files_by_dialect = _group_files_by_dialect(spark, path, encoding, multiline)
    if any(
        charset.upper() not in ("UTF-8", "ISO-8859-1")
        for charset, _ in files_by_dialect
    ):
        # Spark checks this setting on every scan, so it must stay enabled.
        spark.conf.set(_ALL_CHARSETS, "true")
    (charset, _), files = next(iter(files_by_dialect.items()))
    header = validate_unique_names(_read_header(spark, files[0], charset), path)
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, "_ragged")]
    )
    options = {
        "header": True,
        "enforceSchema": False,
        **_QUOTING,
        "columnNameOfCorruptRecord": "_ragged",
        # Column pruning would prevent the parser from detecting extra fields.
        "columnPruning": False,
    }
    raw_df = union_all(
        [
            spark.read.options(**options, encoding=charset, multiLine=is_multiline).csv(
                files, schema
            )
            for (charset, is_multiline), files in files_by_dialect.items()
        ]
    )
    # Short records are also flagged as corrupt. Accept them, padded with null: they have no value
    # in or after the last column.
    extended_schema = ", ".join(f"c{index} string" for index in range(len(header) + 1))
    extra_field = from_csv("_ragged", extended_schema, _QUOTING)[f"c{len(header)}"]
    is_valid = isnull("_ragged") | (named(header[-1]).isNull() & extra_field.isNull())
    error_message = concat(lit("a record is longer than the header: "), "_ragged")
    validated_df = raw_df.filter(assert_true(is_valid, error_message).isNull())
    return validated_df.select(
        *(missing_to_null(named(name)).alias(name) for name in header)
    )


def _group_files_by_dialect(
    spark: SparkSession, path: str, encoding: str | None, multiline: bool | None
) -> dict[_Dialect, list[str]]:
    """Group paths by dialect, using one parallel pass that checks each line independently.

    A file's encoding is the first of UTF-8, GBK and Latin-1 that decodes all of its lines. It is
    multiline if any line is an incomplete record. File names are collected to the driver only when
    dialects differ; Spark's reader keeps the same listing in memory anyway.
    """
    # Java also accepts GBK's user-defined areas, which Latin-1 bytes can match by chance.
    charset_sql = r"""CASE
        WHEN every(is_valid_utf8(value)) THEN 'UTF-8'
        WHEN every(decode(binary(value), 'GBK') NOT RLIKE '[\\uFFFD\\p{Co}]') THEN 'GBK'
        ELSE 'ISO-8859-1' END"""
    file_path = url_decode(replace("file_path", lit("+"), lit("%2B"))).alias("file")
    is_incomplete = col("value").contains('"') & ~col("value").rlike(
        _COMPLETE_RECORD_PATTERN
    )
    agg_exprs = (
        (lit(encoding) if encoding else expr(charset_sql)).alias("charset"),
        (bool_or(is_incomplete) if multiline is None else lit(multiline)).alias(
            "multiline"
        ),
        bool_or(col("_metadata.file_block_start") > 0).alias("is_split"),
    )
    with temporary_settings(spark, {_ALL_CHARSETS: "true", _REPLACE_BAD_BYTES: "true"}):
        stats_df = spark.read.text(path).groupBy("_metadata.file_path").agg(*agg_exprs)
        stats_df = materialize_with_totals(
            stats_df, (), {"any_multiline": bool_or("multiline")}
        )
    # Single-split files can be grouped with the multiline files without losing parallelism.
    use_multiline = expr("multiline OR (any_multiline AND NOT is_split) AS multiline")
    dialects_df = stats_df.select(file_path, "charset", use_multiline)
    counts = dialects_df.groupBy(*_Dialect._fields).count().collect()
    for name, _, count in counts:
        if name.upper() != "UTF-8":
            logger.info(
                "%d files in %s aren't UTF-8 and are read as %s", count, path, name
            )
    if len(counts) <= 1:
        return {_Dialect(*counts[0][:2]) if counts else _Dialect("UTF-8", True): [path]}
    files_by_dialect = defaultdict(list)
    for name, *dialect in dialects_df.toLocalIterator():
        files_by_dialect[_Dialect(*dialect)].append(filesystem.escape_glob(name))
    return dict(files_by_dialect)


def _read_header(spark: SparkSession, path: str, charset: str) -> list[str]:
    """Read the header, fetching more lines as needed since quoted names may contain line breaks."""
    lines_df = spark.read.text(path).filter("_metadata.file_block_start = 0")
    sample_size = 16
    while True:
        sample = lines_df.select(col("value").cast("binary")).take(sample_size)
        text = b"\n".join(row.value for row in sample).decode(charset, "replace")
        reader = csv.reader(io.StringIO(text.removeprefix("\ufeff")))
        header = next(filter(None, reader), None)
        if header and (reader.line_num < len(sample) - 1 or len(sample) < sample_size):
            return header
        if len(sample) < sample_size:
            raise EmptyInputError(f"{path} has no header")
        sample_size *= 16
