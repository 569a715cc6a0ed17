"""Queries that read, map and ingest files uploaded by shops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnlens.fields import STANDARD_COLUMNS
from txnlens.jobs.ingest import ingest_uploads
from txnlens.jobs.upload_reports import publish_upload_reports
from txnlens.operators import upload_mapping
from txnlens.operators.charts import POINT_COLUMNS
from txnlens.operators.mapping import Aliases
from txnlens.sinks.tables import publish_table
from txnlens.sources import uploads
from txnlens.sources.catalog import load_table
from txnlens.sources.settings import load_aliases
from txnlens.workspace import scratch_path


def _files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "upload_files").select(
        "file_id", "file_name", "file_bytes"
    )


def _cells(
    spark: SparkSession, sf_dir: str, file_format: str, output_dir: str | None
) -> DataFrame:
    files = _files(spark, sf_dir).filter(
        uploads.file_format(col("file_name")) == file_format
    )
    blocks = uploads.checkpoint_blocks(uploads.read_blocks(files))
    root = f"{output_dir or scratch_path(spark, 'scan')}/unreadable_{file_format.lower()}_files"
    publish_table(uploads.unreadable_files(blocks), root)
    return uploads.explode_cells(blocks).select(
        "file_id", "row_no", "column_no", "column_name", "cell"
    )


def _load_field_aliases(spark: SparkSession, sf_dir: str) -> Aliases:
    return load_aliases(load_table(spark, sf_dir, "field_aliases"))


def _load_confirmed_blocks(
    spark: SparkSession, sf_dir: str, with_records: bool = False
) -> DataFrame:
    choices = load_table(spark, sf_dir, "mapping_choices")
    aliases = _load_field_aliases(spark, sf_dir)
    blocks = upload_mapping.map_uploads(
        _files(spark, sf_dir), choices, aliases, with_records
    )
    return uploads.checkpoint_blocks(blocks) if with_records else blocks


def csv_encoding_detect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the text encoding of each CSV upload."""
    return uploads.detect_encodings(_files(spark, sf_dir))


def csv_scan(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all cells of readable CSV uploads and publish the errors for unreadable files."""
    return _cells(spark, sf_dir, "CSV", output_dir)


def workbook_scan(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each workbook's first-sheet cells and publish the errors for unreadable files."""
    return _cells(spark, sf_dir, "XLSX", output_dir)


def upload_load_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each upload's format, size, load status, and row and column counts."""
    return uploads.get_file_metadata(
        uploads.read_blocks(_files(spark, sf_dir), with_records=False)
    ).select(
        "file_id",
        "file_format",
        "size_bytes",
        "load_status",
        "row_count",
        "column_count",
    )


def upload_schema_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each uploaded column's type from all of its values and preview the first ten."""
    return uploads.profile_columns(
        uploads.checkpoint_blocks(uploads.read_blocks(_files(spark, sf_dir)))
    )


def mapping_suggest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a source column for each standard field based on each upload's header."""
    headers = uploads.read_blocks(_files(spark, sf_dir), with_records=False)
    suggestions = upload_mapping.suggest_mappings(
        headers, _load_field_aliases(spark, sf_dir)
    )
    return upload_mapping.suggestion_report(suggestions)


def mapping_confirm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each upload's mapping with user overrides applied, and whether it is valid."""
    return upload_mapping.confirmation_report(_load_confirmed_blocks(spark, sf_dir))


def mapping_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per accepted upload with its key columns and amount source."""
    return upload_mapping.mapping_summary(_load_confirmed_blocks(spark, sf_dir))


def mapping_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample each mapped field and count its valid values to help spot incorrect mappings."""
    return upload_mapping.mapping_profile(
        _load_confirmed_blocks(spark, sf_dir, with_records=True)
    )


def analysis_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the analyses each upload supports and the fields to map or convert for the rest."""
    return upload_mapping.analysis_readiness(
        _load_confirmed_blocks(spark, sf_dir, with_records=True)
    )


def upload_ingest(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the lines of all accepted uploads as one standard table, with a load log."""
    ingestion = ingest_uploads(
        load_table(spark, sf_dir, "upload_files"),
        f"{output_dir or scratch_path(spark, 'ingest')}/uploads",
        load_table(spark, sf_dir, "mapping_choices"),
        _load_field_aliases(spark, sf_dir),
    )
    return ingestion.lines.select("file_id", "row_no", "shop_id", *STANDARD_COLUMNS)


def upload_full_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the chart datasets supported by the fields in each shop's current uploads."""
    reports = publish_upload_reports(
        load_table(spark, sf_dir, "upload_files"),
        f"{output_dir or scratch_path(spark, 'report')}/upload_reports",
        load_table(spark, sf_dir, "mapping_choices"),
        _load_field_aliases(spark, sf_dir),
    )
    return reports.points.select("shop_id", *POINT_COLUMNS)
