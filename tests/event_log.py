"""Capture Spark execution metrics for a block of code, using an event log scoped to that block."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class ExecutionMetrics:
    """Executed plan nodes and their task metrics."""

    def __init__(self):
        self.shuffled_rows = 0
        self._nodes, self._counts = [], Counter()

    def nodes(self, pattern: str) -> list[dict]:
        return [node for node in self._nodes if re.search(pattern, node["nodeName"])]

    def scans(self, table: str) -> list[dict]:
        """Return the table's scan nodes that produced rows, deduplicated across plan updates."""
        file = f"/{table}.parquet"
        table_scans = (
            n for n in self.nodes("^Scan") if file in n["metadata"].get("Location", "")
        )
        by_accumulator = {self._counter(node): node for node in table_scans}
        return [node for acc_id, node in by_accumulator.items() if self._counts[acc_id]]

    def rows_from(self, nodes: list[dict]) -> int:
        return sum(self._counts[acc_id] for acc_id in set(map(self._counter, nodes)))

    @staticmethod
    def _counter(node: dict) -> int:
        metrics = {
            metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
        }
        return metrics["number of output rows"]

    def add(self, event: dict) -> None:
        pending = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        while pending:
            self._nodes.append(pending.pop())
            pending += self._nodes[-1].pop("children")
        if event["Event"] == "SparkListenerTaskEnd":
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator.get("Name") == "number of output rows":
                    self._counts[accumulator["ID"]] += int(accumulator["Update"])
                elif accumulator.get("Name") == "shuffle records written":
                    self.shuffled_rows += int(accumulator["Update"])


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Record Spark events for the block. The yielded metrics are populated when it exits."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log:
        for line in log:
            metrics.add(json.loads(line))
