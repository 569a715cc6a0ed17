"""Ingest a table of uploaded files into one standard table and a per-file load log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from txnlens.operators.mapping import NO_ALIASES, Aliases
from txnlens.operators.upload_mapping import map_uploads, standardize_uploads
from txnlens.session import run_concurrently
from txnlens.sinks.tables import VersionLog, write_parquet
from txnlens.sources.uploads import get_file_metadata, checkpoint_blocks

# Among uploads with the same FILE_KEY, the latest by VERSION_ORDER supersedes the others.
FILE_KEY = ("shop_id", "file_name")
VERSION_ORDER = ("uploaded_at", "file_id")


@dataclass(frozen=True)
class IngestionResult:
    """The standard ``lines`` of accepted files, and the ``load_log`` with one row per upload."""

    lines: DataFrame
    load_log: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.load_log.filter("problem IS NOT NULL")


def parse_and_validate_uploads(
    uploads_df: DataFrame, choices: DataFrame | None, aliases: Aliases
) -> DataFrame:
    """Parse, map and validate every upload once, checkpointing the result for downstream reuse."""
    blocks_df = map_uploads(uploads_df, choices, aliases)
    return checkpoint_blocks(
        blocks_df, accepted="problem IS NULL", refused="problem IS NOT NULL"
    )


def get_latest_accepted_files(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``sources`` of the latest accepted upload per shop and file name."""
    versions_by_file = (
        get_file_metadata(parsed_df).filter("problem IS NULL").groupBy(*FILE_KEY)
    )
    latest_df = versions_by_file.agg(
        F.max(struct(*VERSION_ORDER, "sources")).alias("latest")
    )
    return latest_df.select(*FILE_KEY, "latest.file_id", "latest.sources")


def load_log(parsed_df: DataFrame) -> DataFrame:
    """Return each upload's format, encoding, size and rejection reason (``problem``), if any."""
    return get_file_metadata(parsed_df).drop("date_cells", "source_indexes")


def ingest_uploads(
    uploads_df: DataFrame,
    root: str,
    choices: DataFrame | None = None,
    aliases: Aliases = NO_ALIASES,
) -> IngestionResult:
    """Publish ``lines`` and ``load_log`` atomically under ``root``.

    ``uploads_df`` requires ``file_id``, ``file_name`` and ``file_bytes``. Its other columns, such
    as the shop, are propagated to every line.
    """
    spark = uploads_df.sparkSession
    parsed_df = parse_and_validate_uploads(uploads_df, choices, aliases)
    passthrough_cols = tuple(
        c for c in uploads_df.columns if c not in ("file_id", "file_name", "file_bytes")
    )
    with VersionLog(spark, root).publish() as path:
        write_tasks = [
            lambda: write_parquet(
                standardize_uploads(parsed_df, passthrough_cols), f"{path}/lines"
            ),
            lambda: write_parquet(load_log(parsed_df), f"{path}/load_log"),
        ]
        return IngestionResult(*run_concurrently(spark, write_tasks))
