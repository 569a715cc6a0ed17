"""Pipelines that transform the wholesaler's raw exports into published tables and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnlens.jobs import cleaning, report
from txnlens.jobs.history import CustomerLedger, LineHistory
from txnlens.operators import facts, quality, rfm, segments
from txnlens.operators.charts import POINT_COLUMNS
from txnlens.operators.mapping import to_standard_schema
from txnlens.plans.standard import retail_recipe, get_retail_rejects
from txnlens.plans.steps import ConvertDate
from txnlens.session import run_concurrently
from txnlens.sinks.tables import publish_table
from txnlens.sources.catalog import (
    INVOICE_MAPPING,
    LEDGER_MAPPING,
    SCHEMAS,
    load_ledger,
    load_table,
    table_export,
    table_path,
)
from txnlens.workspace import scratch_path

OLDER, NEWER = "ledger_lines", "invoice_lines"

_MAPPINGS = {OLDER: LEDGER_MAPPING, NEWER: INVOICE_MAPPING}
# The older export's dates are already timestamps, so skip date conversion.
_RECIPES = {
    OLDER: retail_recipe(LEDGER_MAPPING).without(ConvertDate),
    NEWER: retail_recipe(INVOICE_MAPPING),
}


def _load_clean_lines(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return to_standard_schema(
        _RECIPES[table_name].apply(load_table(spark, sf_dir, table_name)),
        _MAPPINGS[table_name],
    )


def retail_full_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, map and segment the newer export, and publish its nine chart datasets."""
    source_path = table_path(sf_dir, NEWER)
    output_dir = output_dir or scratch_path(spark, "report")
    points_df = report.publish_report(
        spark, source_path, output_dir, schema=SCHEMAS[NEWER]
    )
    return points_df.select(*POINT_COLUMNS)


def retail_clean_export(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the newer export with the retail recipe, and write it as CSV."""
    export = table_export(spark, sf_dir, NEWER)
    output_dir = output_dir or scratch_path(spark, "export")
    return cleaning.clean_and_export(export, _RECIPES[NEWER], output_dir).rows


def retail_customer_segments(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the newer export and publish a customer table with RFM metrics and segments."""
    export = table_export(spark, sf_dir, NEWER)
    customers_df = cleaning.publish_customer_table(
        export,
        _RECIPES[NEWER],
        INVOICE_MAPPING,
        output_dir or scratch_path(spark, "customers"),
    )
    return customers_df.drop(*rfm.SCORES)


def retail_dropped_rows(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every row that the retail recipe rejects from the newer export, with the reason."""
    raw_df = load_table(spark, sf_dir, NEWER)
    output_path = f"{output_dir or scratch_path(spark, 'dropped')}/{NEWER}_dropped"
    return publish_table(get_retail_rejects(raw_df, INVOICE_MAPPING), output_path)


def retail_cleaning_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the newer export's row counts before and after each step of the retail recipe."""
    raw_df = load_table(spark, sf_dir, NEWER)
    return _RECIPES[NEWER].count(raw_df).log.to_frame(spark)


def dashboard_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row, column, customer and sales KPIs for the newer export after cleaning."""
    raw_df = load_table(spark, sf_dir, NEWER)
    # Skip date conversion because it does not affect these KPIs.
    clean_df = _RECIPES[NEWER].without(ConvertDate).apply(raw_df)
    return quality.dashboard_kpis(
        raw_df, to_standard_schema(clean_df, INVOICE_MAPPING), len(clean_df.columns)
    )


def overview_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return key metrics for the cleaned newer export, as input for a written summary."""
    raw_df = load_table(spark, sf_dir, NEWER)
    lines_df = report.stage_lines(_load_clean_lines(spark, sf_dir, NEWER))
    return facts.source_facts(raw_df, lines_df).unionByName(facts.fact_sheet(lines_df))


def chart_insights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a plain-language caption for each of the ledger's sales and product charts."""
    return facts.chart_insights(load_ledger(spark, sf_dir))


def filtered_full_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ledger's nine chart datasets for each saved filter."""
    filters_df = load_table(spark, sf_dir, "saved_filters")
    output_path = (
        f"{output_dir or scratch_path(spark, 'report')}/{OLDER}_filtered_reports"
    )
    points_df = report.publish_filtered_reports(
        load_ledger(spark, sf_dir), filters_df, output_path
    )
    return points_df.select("filter_id", *POINT_COLUMNS)


def clean_filtered_charts(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the ledger, then publish chart data and layout columns for each saved filter."""
    return report.publish_report(
        spark,
        table_path(sf_dir, OLDER),
        output_dir or scratch_path(spark, "report"),
        _RECIPES[OLDER],
        LEDGER_MAPPING,
        filters=load_table(spark, sf_dir, "saved_filters"),
        allow_empty=True,
        schema=SCHEMAS[OLDER],
    )


def retail_history_merge(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert both exports into a history table by invoice; the newer export takes precedence."""
    history = LineHistory(
        spark, f"{output_dir or scratch_path(spark, 'history')}/line_history"
    )
    for table_name in (OLDER, NEWER):
        history.merge(table_export(spark, sf_dir, table_name), _MAPPINGS[table_name])
    return history.lines()


def rfm_incremental_refresh(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the older export's invoice totals, upsert the newer ones, and rescore all customers."""
    output_dir = output_dir or scratch_path(spark, "refresh")
    customer_ledger = CustomerLedger(spark, f"{output_dir}/customer_ledger")
    for table_name in (OLDER, NEWER):
        customer_ledger.merge(
            table_export(spark, sf_dir, table_name), _MAPPINGS[table_name]
        )
    return customer_ledger.rescore().drop(*rfm.SCORES, "label")


def rfm_segment_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customer segment transitions from the older export to the newer one."""

    def segment_export(table_name: str) -> DataFrame:
        return rfm.segment_customers(_load_clean_lines(spark, sf_dir, table_name))

    tasks = [partial(segment_export, table_name) for table_name in (OLDER, NEWER)]
    return segments.count_segment_transitions(*run_concurrently(spark, tasks))
