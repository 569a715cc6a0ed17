"""Load a CSV, .xlsx or Parquet export from a file or directory, keeping its source column names."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lower, regexp_extract, struct
from pyspark.sql.types import StructType

from txnlens.errors import EmptyInputError, SourceError
from txnlens.functions.columns import cast_lossless, column_types, is_floating, named
from txnlens.functions.numbers import CELL_KINDS, infer_cell_kind, finite_or_null
from txnlens.sinks.tables import write_scratch
from txnlens.sources import csv_files, filesystem, uploads
from txnlens.workspace import materialize

logger = logging.getLogger(__name__)

EXTENSIONS = ("csv", "xlsx", "parquet")
_KIND_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "decimal": "double",
    "text": "string",
}


@dataclass(frozen=True)
class Export:
    """A loaded export. Its output directories are named after ``name``."""

    name: str
    rows: DataFrame
    path: str | None = None
    file_format: str | None = None
    size_bytes: int | None = None
    row_count: int | None = None

    def staged(self) -> "Export":
        """Stage CSV data in columnar format to avoid reparsing, counting rows during the write."""
        if self.file_format != "CSV":
            return self
        observation = Observation()
        staged_df = write_scratch(
            self.rows.observe(observation, count("*").alias("rows"))
        )
        return replace(self, rows=staged_df, row_count=observation.get["rows"])

    def profile(self) -> dict[str, object]:
        """Log and return the export's shape and size, counting rows if the count is unknown."""
        profile = {
            "rows": self.rows.count() if self.row_count is None else self.row_count,
            "columns": len(self.rows.columns),
            "format": self.file_format,
            "bytes": self.size_bytes,
        }
        logger.info("loaded %s: %s", self.name, profile)
        return profile


def nullify_nonfinite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, so that null is the only missing value."""
    float_cols = [
        name for name, dtype in column_types(df).items() if is_floating(dtype)
    ]
    return (
        df.withColumns({name: finite_or_null(named(name)) for name in float_cols})
        if float_cols
        else df
    )


def load_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str | None = None,
    multiline: bool | None = None,
) -> Export:
    """Load the files under ``path``, which must share the same format and header.

    Without a ``schema``, types are inferred from all rows. Unless specified, ``encoding`` and
    ``multiline`` are detected for each CSV file; large files that aren't multiline are split across
    tasks. Schema inference and dialect detection each require an extra pass over the data.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    extension, size_bytes = _get_extension_and_size(spark, path)
    if extension == "parquet":
        df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    elif extension == "csv":
        raw_df = csv_files.read_cells(spark, path, encoding, multiline)
        df = _cast_to_schema(raw_df, schema or _infer_schema(raw_df))
    else:
        raw_df, date_counts = _read_workbooks(spark, path)
        df = _cast_to_schema(raw_df, schema or _infer_schema(raw_df, date_counts))
    df = nullify_nonfinite(df)
    return Export(filesystem.stem(path), df, path, extension.upper(), size_bytes)


def _get_extension_and_size(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return the extension of the path (or else its files) and total size, from metadata only."""
    if not filesystem.exists(spark, path):
        raise SourceError(f"there is no file or folder {path}")
    extensions = {posixpath.splitext(path.rstrip("/"))[1][1:].lower()}
    if (size_bytes := filesystem.file_size(spark, path)) is None:
        extension = lower(regexp_extract("path", r"\.([^./]*)\z", 1))
        files_df = spark.read.format("binaryFile").load(path)
        *min_max_extensions, size_bytes = files_df.agg(
            F.min(extension), F.max(extension), F.sum("length")
        ).first()
        extensions = extensions.intersection(EXTENSIONS) or set(min_max_extensions)
    if not size_bytes:
        raise EmptyInputError(f"{path} holds no data")
    if len(extensions) > 1 or extensions.isdisjoint(EXTENSIONS):
        raise SourceError(
            f"{path} holds files ending in {sorted(extensions)}; "
            f"all must have the same extension, one of {list(EXTENSIONS)}"
        )
    return extensions.pop(), size_bytes


def _read_workbooks(spark: SparkSession, path: str) -> tuple[DataFrame, list[int]]:
    """Read each workbook's first sheet as strings and count the date cells per column."""
    blocks_df = materialize(uploads.read_blocks(uploads.folder_as_uploads(spark, path)))
    files_df = uploads.get_file_metadata(blocks_df)
    if failed_file := files_df.filter("load_error IS NOT NULL").first():
        raise SourceError(
            f"{failed_file.file_id} can't be read: {failed_file.load_error}"
        )
    headers = files_df.select("header").distinct().take(2)
    if len(headers) > 1:
        raise SourceError(
            f"the workbooks in {path} have different headers; ingest them as uploads"
        )
    header = csv_files.validate_unique_names(headers[0].header, path)
    date_counts = files_df.agg(
        *(F.sum(get("date_cells", i)) for i in range(len(header)))
    ).first()
    columns = (
        uploads.cell_at("record", index).alias(name)
        for index, name in enumerate(header)
    )
    return uploads.explode_records(blocks_df).select(*columns), list(date_counts)


def _infer_schema(df: DataFrame, date_counts: Sequence[int] = ()) -> StructType:
    """Infer the narrowest type that fits all values of each column. CSV dates remain strings."""
    columns = [named(name) for name in df.columns]
    stats = df.agg(
        *(struct(F.max(infer_cell_kind(col)), count(col)) for col in columns)
    ).first()
    date_counts_by_column = dict(zip(df.columns, date_counts))
    schema = StructType()
    for name, (kind, non_null_count) in zip(df.columns, stats):
        all_dates = non_null_count and non_null_count == date_counts_by_column.get(name)
        ddl = "timestamp_ntz" if all_dates else _KIND_TYPES[CELL_KINDS[kind or 0]]
        schema.add(name, StructType.fromDDL(ddl))
    return schema


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema. Invalid values fail the read instead of becoming null."""
    if missing_cols := [name for name in schema.names if name not in df.columns]:
        raise SourceError(
            f"the export has no column named {missing_cols}; it has {df.columns}"
        )
    return df.select(
        *(cast_lossless(df, field.name, field.dataType) for field in schema)
    )
