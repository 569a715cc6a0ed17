"""Base classes for streaming jobs, providing a root directory, checkpoint and idempotent commits.

Jobs don't use watermarks, because duplicates and corrections in retail data can arrive weeks late
and must not be missed. State is therefore kept indefinitely, in RocksDB rather than on the
executor heap.
"""

import logging
import threading
from abc import ABC, abstractmethod
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener
from pyspark.sql.types import StructType

from txnlens.session import temporary_settings
from txnlens.sinks.tables import VersionLog, consume_batch
from txnlens.sources.exports import nullify_nonfinite

logger = logging.getLogger(__name__)

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOG_DRAIN_SECONDS = 10


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nullify_nonfinite(reader.parquet(path))


class _BatchLogger(StreamingQueryListener):
    """Log input and output row counts for each micro-batch of a query."""

    def __init__(self, query_name: str):
        self.query_name = query_name
        self.run_id = None
        self.ended = threading.Event()

    def onQueryStarted(self, event):
        if event.name == self.query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event):
        progress = event.progress
        if progress.runId == self.run_id and "output" in progress.observedMetrics:
            logger.info(
                "%s batch %d: %d rows read, %d rows written",
                self.query_name,
                progress.batchId,
                progress.numInputRows,
                progress.observedMetrics["output"]["rows"],
            )

    def onQueryTerminated(self, event):
        if event.runId == self.run_id:
            self.ended.set()


class StreamJob(ABC):
    """A job that maintains tables under ``root`` and resumes from its checkpoint on restart.

    ``state_partitions`` can't be changed after the first run. It defaults to the session's number
    of shuffle partitions.
    """

    output_mode = "append"
    state_partitions: int | None = None

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.result_root = f"{self.root}/result"
        self.state_partitions = state_partitions or self.state_partitions

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""
        return stream_df

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on the writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the latest batch."""

    def run(self, stream_df: DataFrame, **trigger) -> None:
        """Run until the query ends or is stopped. Keyword arguments go to Spark's ``trigger``."""
        listener = _BatchLogger(f"{type(self).__name__} at {self.root}")
        output_df = self.transform(stream_df).observe(
            "output", count("*").alias("rows")
        )
        writer = self.sink(
            output_df.writeStream.queryName(listener.query_name)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
        )
        settings = dict(STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with ExitStack() as cleanup:
            self.spark.streams.addListener(listener)
            cleanup.callback(self.spark.streams.removeListener, listener)
            with temporary_settings(self.spark, settings):
                query = (writer.trigger(**trigger) if trigger else writer).start()
            cleanup.callback(query.stop)
            query.awaitTermination()
            listener.ended.wait(_LOG_DRAIN_SECONDS)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.run(stream_df, availableNow=True)
        return self.result()


class PublishingJob(StreamJob):
    """A ``foreachBatch`` job that commits each batch as a table version tagged with its batch ID."""

    @cached_property
    def results(self) -> VersionLog:
        return VersionLog(self.spark, self.result_root)

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's output. Publishing to ``result_root`` must be the last step."""

    def sink(self, writer):
        return writer.foreachBatch(self._commit_once)

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.results.has_batch(batch_id):
            logger.info("batch %d was published before the stop", batch_id)
            consume_batch(batch_df)
        else:
            self.commit(batch_df, batch_id)
