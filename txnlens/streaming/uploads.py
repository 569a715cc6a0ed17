"""Streaming ingestion of uploads, where a re-uploaded file replaces its earlier version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from txnlens.functions.money import from_cents, sum_cents
from txnlens.jobs.ingest import (
    FILE_KEY,
    VERSION_ORDER,
    parse_and_validate_uploads,
    load_log,
)
from txnlens.operators.mapping import NO_ALIASES, Aliases
from txnlens.operators.upload_mapping import standardize_uploads
from txnlens.sinks.keyed import KeyedTable
from txnlens.streaming.job import PublishingJob


class UploadIngest(PublishingJob):
    """Maintain the standardized lines of the latest accepted upload per shop and file name.

    Versions are ordered by ``uploaded_at``, then ``file_id``, regardless of arrival order.
    The table resolves the latest version, so each batch appends without reading existing data.
    A rejected file replaces nothing; it is recorded in the load log with the rejection reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        choices: DataFrame | None = None,
        aliases: Aliases = NO_ALIASES,
        **options,
    ):
        super().__init__(spark, root, **options)
        self.choices = choices
        self.aliases = aliases
        self.load_log = KeyedTable(spark, f"{self.root}/load_log")
        self.lines = KeyedTable(
            spark, self.result_root, FILE_KEY, latest_by=VERSION_ORDER
        )

    def commit(self, batch_df, batch_id):
        parsed_df = parse_and_validate_uploads(batch_df, self.choices, self.aliases)
        log_df = load_log(parsed_df).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        self.load_log.append(log_df, batch_id)
        self.lines.append(
            standardize_uploads(parsed_df, [*FILE_KEY, "uploaded_at"]), batch_id
        )

    def result(self):
        return self.lines.read()

    def refused(self) -> DataFrame:
        return self.load_log.read().filter("problem IS NOT NULL")


def file_summaries(lines_df: DataFrame) -> DataFrame:
    """Return the row count, latest invoice date and total sales for each file."""
    return lines_df.groupBy(*FILE_KEY, "file_id").agg(
        count("*").alias("row_count"),
        F.max("invoice_date").alias("last_invoice_date"),
        from_cents(sum_cents("total_price")).alias("total_sales"),
    )
