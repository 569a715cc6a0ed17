"""Jobs that turn a raw export into cleaned rows, standard lines, workbooks or a customer table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from txnlens.errors import OutputError
from txnlens.functions.columns import column_types, unique_column_name
from txnlens.functions.money import from_cents, sum_cents
from txnlens.operators import rfm
from txnlens.operators.cleaning import deduplicate_with_counts
from txnlens.operators.mapping import (
    FieldMapping,
    require_analysis_ready,
    require_non_empty,
    to_standard_schema,
    validate_mapping,
)
from txnlens.operators.scale import join_lookup
from txnlens.plans.recipe import CleaningRun, Recipe
from txnlens.sinks import workbooks
from txnlens.sinks.csv import export_csv
from txnlens.sinks.tables import VersionLog, publish_table, write_parquet, write_scratch
from txnlens.sources import filesystem
from txnlens.sources.exports import Export

logger = logging.getLogger(__name__)


def validate_cleaning_plan(
    export: Export, recipe: Recipe, mapping: FieldMapping, analysis: str
) -> None:
    """Fail fast if the cleaned export would have missing or incorrectly typed columns."""
    output_types = recipe.types_after(column_types(export.rows))
    validate_mapping(list(output_types), mapping)
    schema_df = export.rows.select(
        *(lit(None).cast(t).alias(name) for name, t in output_types.items())
    )
    require_analysis_ready(to_standard_schema(schema_df, mapping), analysis)


def clean_and_export(
    export: Export,
    recipe: Recipe,
    output_dir: str | None = None,
    allow_empty: bool = False,
) -> CleaningRun:
    """Clean an export, recording a cleaning log, and write it as CSV to ``<name>_cleaned``.

    ``output_dir`` defaults to the source's parent directory. Existing output is never overwritten,
    and nothing is exported if validation fails.
    """
    if not (output_dir or export.path):
        raise ValueError(
            f"{export.name} wasn't loaded from a path, so it needs an output_dir"
        )
    output_path = (
        f"{output_dir or filesystem.parent(export.path)}/{export.name}_cleaned"
    )
    if filesystem.exists(export.rows.sparkSession, output_path):
        raise OutputError(
            f"{output_path} already exists; move it away or choose another output folder"
        )
    run = recipe.run(export.rows)
    if not allow_empty:
        run.log.require_input(export.name)
    export_csv(run.rows, output_path)
    logger.info(
        "exported %d of %d rows to %s",
        run.log.clean_rows,
        run.log.raw_rows,
        output_path,
    )
    return run


def publish_distinct_rows(export: Export, output_dir: str) -> DataFrame:
    """Publish deduplicated rows as ``<name>_distinct``, with occurrence counts in ``copies``.

    If the export already has a column of that name, the count column's name gets an underscore.
    """
    has_name_conflict = "copies" in map(str.lower, export.rows.columns)
    count_col = (
        unique_column_name(export.rows, "copies") if has_name_conflict else "copies"
    )
    observation = Observation()
    deduplicated_df = deduplicate_with_counts(export.rows, count_col).observe(
        observation,
        zeroifnull(F.sum(count_col)).alias("before"),
        count("*").alias("after"),
    )
    published_df = publish_table(
        deduplicated_df, f"{output_dir}/{export.name}_distinct"
    )
    logger.info("dropped duplicates: %(before)d -> %(after)d rows", observation.get)
    return published_df


def publish_standard_table(
    export: Export, recipe: Recipe, mapping: FieldMapping, output_dir: str
) -> CleaningRun:
    """Clean, map and publish ``<name>_standard``, keeping unmapped columns and a cleaning log."""
    validate_cleaning_plan(export, recipe, mapping, "overview")
    version_log = VersionLog(
        export.rows.sparkSession, f"{output_dir}/{export.name}_standard"
    )
    with version_log.publish() as path:
        return recipe.run(
            export.rows, lambda df: write_parquet(to_standard_schema(df, mapping), path)
        )


def publish_workbooks(
    lines_df: DataFrame,
    columns: Mapping[str, str],
    group_col: str,
    order_col: str,
    root: str,
    max_rows: int = workbooks.MAX_DATA_ROWS,
) -> DataFrame:
    """Publish each group's standard lines as ``<group>_cleaned.xlsx``, in parts if they are many.

    ``columns`` maps headings to columns. Returns a row per workbook with its size, sales and bytes.
    """
    numbered_df = workbooks.number_rows(
        write_scratch(lines_df), group_col, order_col, "_cleaned", max_rows
    )
    numbered_df = write_scratch(numbered_df)
    observation = Observation()
    totals_df = numbered_df.groupBy(group_col, "part_no", "file_name").agg(
        count("*").alias("row_count"),
        from_cents(sum_cents("total_price")).alias("total_sales"),
    )
    metrics = (count("*").alias("files"), zeroifnull(F.sum("row_count")).alias("rows"))
    with VersionLog(lines_df.sparkSession, root).publish() as path:
        files_df = write_scratch(workbooks.write_workbooks(numbered_df, columns, path))
    manifest_df = join_lookup(
        files_df, totals_df.observe(observation, *metrics), ["file_name"]
    )
    logger.info(
        "exported %d rows in %d files to %s",
        observation.get["rows"],
        observation.get["files"],
        path,
    )
    return manifest_df.select(*totals_df.columns, "file_bytes")


def publish_customer_table(
    export: Export, recipe: Recipe, mapping: FieldMapping, output_dir: str
) -> DataFrame:
    """Clean, map, segment and publish ``<name>_customers``. The cleaned lines aren't persisted."""
    validate_cleaning_plan(export, recipe, mapping, "rfm")
    require_non_empty(export.rows, export.name)
    customers_df = rfm.segment_customers(
        to_standard_schema(recipe.apply(export.rows), mapping)
    )
    return publish_table(customers_df, f"{output_dir}/{export.name}_customers")
