"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory under the table root and is committed by creating the next
numbered manifest, which lists the directories to read. An interrupted run leaves an unreferenced
directory. Nothing is overwritten or deleted; a table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from txnlens.errors import SourceError
from txnlens.sources import filesystem
from txnlens.workspace import scratch_path

FULL = "full"


class Version(NamedTuple):
    """A committed data directory. ``tier`` is its compaction level, starting at 0."""

    name: str
    kind: str
    tier: int


class _Manifest(NamedTuple):
    """A table snapshot; ``batch_id`` is the latest committed micro-batch, or -1 if none."""

    number: int = 0
    batch_id: int = -1
    versions: tuple[Version, ...] = ()


class VersionLog:
    """The commit log of the table at a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen = _Manifest()

    def path(self, version: Version) -> str:
        return f"{self.root}/{version.name}"

    def current(self) -> tuple[Version, ...]:
        """Return the versions in the current snapshot, oldest first."""
        return self._latest().versions

    def latest_path(self) -> str:
        if not (versions := self.current()):
            raise SourceError(f"nothing has been published under {self.root}")
        return self.path(versions[-1])

    def superseded(self) -> list[str]:
        """Return the paths referenced only by older manifests, for a retention job to expire."""
        latest = self._latest()
        past_versions = {
            v for number in range(1, latest.number) for v in self._read(number).versions
        }
        return sorted(map(self.path, past_versions - set(latest.versions)))

    def has_batch(self, batch_id: int) -> bool:
        return self._latest().batch_id >= batch_id

    @contextmanager
    def publish(
        self, kind: str = FULL, batch_id: int = -1, merging: int = 0
    ) -> Iterator[str]:
        """Yield a new version's path to write to, and commit it if the block exits without error.

        A full write replaces all versions; any other write replaces the last ``merging`` versions.
        """
        number, latest_batch_id, versions = self._latest()
        retained = () if kind == FULL else versions[: len(versions) - merging]
        tier = versions[-1].tier + 1 if merging else 0
        new_version = Version(
            f"{number + 1:08d}_{kind}_{uuid.uuid4().hex[:8]}", kind, tier
        )
        yield self.path(new_version)
        manifest = _Manifest(
            number + 1, max(batch_id, latest_batch_id), (*retained, new_version)
        )
        manifest_json = json.dumps(manifest._asdict())
        filesystem.create_text(
            self.spark, self._manifest_path(manifest.number), manifest_json
        )
        self._seen = manifest

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_published/{number:08d}.json"

    def _read(self, number: int) -> _Manifest:
        content = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(number))
        )
        versions = tuple(Version(*version) for version in content["versions"])
        return _Manifest(number, content["batch_id"], versions)

    def _latest(self) -> _Manifest:
        """Return the latest manifest.

        Manifest numbers are contiguous, so an exponential search avoids a directory listing.
        """
        number, step = self._seen.number, 1
        while step:
            if filesystem.exists(self.spark, self._manifest_path(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > self._seen.number:
            self._seen = self._read(number)
        return self._seen


def consume_batch(batch: DataFrame) -> None:
    """Write a micro-batch to the no-op sink, since Spark saves state only for consumed batches."""
    batch.write.format("noop").mode("append").save()


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a path that must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_scratch(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stage ``df`` as Parquet in the shared scratch directory so analyses can prune columns."""
    return write_parquet(df, scratch_path(df.sparkSession, "rows"), partition_by)


def publish_table(
    df: DataFrame, root: str, partition_by: Sequence[str] = (), batch_id: int = -1
) -> DataFrame:
    """Atomically replace the table at ``root`` with ``df``, and return the written rows."""
    with VersionLog(df.sparkSession, root).publish(batch_id=batch_id) as path:
        return write_parquet(df, path, partition_by)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version that ``publish_table`` wrote to ``root``."""
    return spark.read.parquet(VersionLog(spark, root).latest_path())
