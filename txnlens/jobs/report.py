"""Publish the nine chart datasets for a full export or for each saved filter."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from txnlens.fields import STANDARD_COLUMNS
from txnlens.jobs.cleaning import validate_cleaning_plan
from txnlens.operators import filters as filtering
from txnlens.operators.charts import (
    CHARTS,
    DRAWING_COLUMNS,
    build_chart_points,
    summarize_lines,
    chart_points_from_summary,
)
from txnlens.operators.mapping import FieldMapping, suggest_mapping, to_standard_schema
from txnlens.plans.recipe import Recipe
from txnlens.plans.standard import retail_recipe
from txnlens.sinks.keyed import KeyedTable
from txnlens.sinks.tables import publish_table, write_scratch
from txnlens.sources.exports import Export, load_export

logger = logging.getLogger(__name__)


def stage_lines(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Materialize the standard columns so that cleaning isn't recomputed for each analysis."""
    return write_scratch(
        lines_df.select(
            *passthrough_cols, *(c for c in STANDARD_COLUMNS if c in lines_df.columns)
        )
    )


def publish_report(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    recipe: Recipe | None = None,
    mapping: FieldMapping | None = None,
    filters: DataFrame | None = None,
    allow_empty: bool = False,
    **load_options,
) -> DataFrame:
    """Load a raw export and publish its report; ``load_options`` are passed to ``load_export``."""
    export = load_export(spark, source_path, **load_options).staged()
    return publish_export_report(
        export, output_dir, recipe, mapping, filters, allow_empty
    )


def publish_export_report(
    export: Export,
    output_dir: str,
    recipe: Recipe | None = None,
    mapping: FieldMapping | None = None,
    filters: DataFrame | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Clean, map and segment an export, and publish its chart datasets as ``<name>_report``.

    By default, columns are mapped by name and cleaned with the retail recipe. The datasets
    atomically replace the export's previous report. Returns the chart points.

    If ``filters`` is given, the full export is cleaned first, and separate datasets are published
    for each filter under ``<name>_cleaned_reports``.
    """
    mapping = mapping or suggest_mapping(export.rows.columns)
    recipe = recipe or retail_recipe(mapping)
    validate_cleaning_plan(export, recipe, mapping, "overview")
    run = recipe.run(
        export.rows, lambda df: stage_lines(to_standard_schema(df, mapping))
    )
    if not allow_empty:
        run.log.require_input(export.name)
    if filters is not None:
        root = f"{output_dir}/{export.name}_cleaned_reports"
        return publish_filtered_reports(run.rows, filters, root, run.log.clean_rows)
    observation = Observation()
    metrics = (expr(f"count_if(chart = '{chart}') AS {chart}") for chart in CHARTS)
    root = f"{output_dir}/{export.name}_report"
    report_df = publish_table(
        build_chart_points(run.rows).observe(observation, *metrics), root, ["chart"]
    )
    logger.info(
        "published all %d datasets to %s, with points %s",
        len(CHARTS),
        root,
        observation.get,
    )
    return report_df


def get_filtered_reports_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table that holds each filter's chart datasets."""
    drawing_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in DRAWING_COLUMNS.items()
    )
    schema = f"item string, label string, figure double, {drawing_ddl}, filter_id bigint, chart string"
    return KeyedTable(spark, root, ["filter_id"], ["filter_id", "chart"], schema=schema)


def publish_filtered_reports(
    lines_df: DataFrame, filters: DataFrame, root: str, total_rows: int | None = None
) -> DataFrame:
    """Publish the chart datasets of every valid filter, each in its own partition under ``root``.

    The lines are scanned once and pre-aggregated by month and country; only the aggregates are
    replicated per filter. Existing results are replaced for the given filters and kept for others.
    If ``total_rows`` is given, each filter's matching row count is logged against it.
    """
    valid_filters_df = filtering.get_applicable_filters(filters, lines_df)
    keyed_df = filtering.push_down_filter_bounds(lines_df, valid_filters_df).select(
        "*", filtering.filter_cell_key(lines_df.columns)
    )
    summary_df = write_scratch(summarize_lines(keyed_df, ["cell"]), ["topic"])
    if total_rows is not None:
        counts_df = filtering.count_selected_lines(
            summary_df.filter("topic = 'prices'"), valid_filters_df
        )
        for filter_id, selected_rows in counts_df.toLocalIterator():
            logger.info(
                "filter %d selects %d of %d rows", filter_id, selected_rows, total_rows
            )
    points_df = chart_points_from_summary(
        filtering.match_rows_to_filters(summary_df, valid_filters_df), ["filter_id"]
    )
    reports_table = get_filtered_reports_table(lines_df.sparkSession, root)
    reports_table.amend(add=points_df, delete=filters)
    return reports_table.read().select(*points_df.columns)
