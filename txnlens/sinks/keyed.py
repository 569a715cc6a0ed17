"""Upserts and deletes on plain Parquet, with cost that scales with change size, not table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, nullif, struct
from pyspark.sql.types import StructType

from txnlens.errors import SourceError
from txnlens.functions.columns import cast_lossless
from txnlens.operators.scale import join_lookup, union_all
from txnlens.sinks.tables import FULL, Version, VersionLog, consume_batch, write_parquet

APPEND = "append"
UPSERT = "upsert"
AMEND = "amend"
_KEY_DELETING_MODES = (UPSERT, AMEND)

# Number of same-tier versions compacted into one version of the next tier. After n commits, a row
# has been rewritten about log(n) times, and readers open about log(n) tiers of versions.
COMPACTION_FAN_IN = 8


class KeyedTable:
    """A merge-on-read table with upserts and deletes by key; keys need not be unique.

    A commit stores only its new rows and deleted keys. Readers filter out rows whose key was
    deleted by a later commit. Rows with a null in their key are never deleted by key.
    With ``latest_by``, only the rows with the highest values in those columns are kept for each
    key, regardless of write order. A partitioned table requires ``schema``, since partition
    directory names carry no type information.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        fan_in: int = COMPACTION_FAN_IN,
        schema: StructType | str | None = None,
        latest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionLog(spark, root)
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.fan_in = fan_in
        self.latest_by = list(latest_by)
        self._schema = schema

    def exists(self) -> bool:
        return bool(self.versions.current())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's schema, or return it unchanged if the table doesn't exist."""
        if not self.exists():
            return df
        schema = self._rows(self.versions.current()[0]).schema
        return df.select(
            *(cast_lossless(df, field.name, field.dataType) for field in schema)
        )

    def replace_all(self, df: DataFrame, batch_id: int = -1) -> None:
        self._commit(FULL, df, batch_id)

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        self._commit(APPEND, df, batch_id)

    def upsert(self, df: DataFrame, batch_id: int = -1) -> None:
        """Insert ``df`` and replace all rows with matching keys, without reading the table."""
        self._commit(UPSERT, df, batch_id)

    def merge(self, df: DataFrame) -> None:
        """Upsert a large batch whose keys are mostly new.

        Matching keys are resolved at write time by shuffling only the distinct keys. Readers then
        have few deleted keys to filter out, and can do so without shuffling the table.
        """
        key_dfs = [
            self._rows(version).select(*self.keys)
            for version in self.versions.current()
        ]
        if not key_dfs:
            self.replace_all(df)
            return

        def find_matching_keys(written_df: DataFrame) -> DataFrame:
            incoming_keys = written_df.select(*self.keys).distinct()
            return union_all(key_dfs).distinct().join(incoming_keys, self.keys)

        self._commit(AMEND, df, delete=find_matching_keys)

    def amend(self, add: DataFrame, delete: DataFrame, batch_id: int = -1) -> None:
        """Delete existing rows matching the keys in ``delete`` and insert ``add`` in one commit."""
        self._commit(AMEND, add, batch_id, lambda _: delete)

    def read(self) -> DataFrame:
        versions = self.versions.current()
        if not versions:
            raise SourceError(f"nothing has been published under {self.versions.root}")
        return self._standing(versions)

    def _standing(self, versions: Sequence[Version]) -> DataFrame:
        """Merge consecutive versions, dropping rows that any of them deletes or supersedes."""
        dfs = [self._rows(version) for version in versions]
        delete_indices = [
            i
            for i, version in enumerate(versions)
            if i and version.kind in _KEY_DELETING_MODES
        ]
        if delete_indices:
            key_dfs = [
                self._withdrawn(versions[i]).withColumn("_by", lit(i))
                for i in delete_indices
            ]
            tombstones = (
                union_all(key_dfs).groupBy(*self.keys).agg(F.max("_by").alias("_by"))
            )
            older_dfs = [
                dfs[i].withColumn("_in", lit(i)) for i in range(delete_indices[-1])
            ]
            joined = join_lookup(
                union_all(older_dfs), tombstones, self.keys, sparse=True
            )
            dfs[: delete_indices[-1]] = [
                joined.filter("_by IS NULL OR _by <= _in").drop("_in", "_by")
            ]
        df = union_all(dfs)
        if not self.latest_by:
            return df
        sort_key = struct(*self.latest_by)
        latest = nullif(F.max(sort_key), F.min(sort_key)).alias("_latest")
        conflicting_keys = (
            df.groupBy(*self.keys).agg(latest).filter("_latest IS NOT NULL")
        )
        joined = join_lookup(df, conflicting_keys, self.keys, sparse=True)
        return joined.filter(isnull("_latest") | (sort_key == col("_latest"))).drop(
            "_latest"
        )

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        batch_id: int = -1,
        delete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write ``df`` and any keys from ``delete``, unless the batch is already committed."""
        if batch_id >= 0 and self.versions.has_batch(batch_id):
            consume_batch(df)
            return
        with self.versions.publish(kind, batch_id) as path:
            written_df = write_parquet(df, f"{path}/rows", self.partition_by)
            if delete:
                delete(written_df).select(*self.keys).write.parquet(f"{path}/deleted")
        self._schema = df.schema
        self._compact()

    def _compact(self) -> None:
        """Compact the newest versions while they fill a tier, leaving older versions untouched."""
        while len(versions := self.versions.current()) >= self.fan_in:
            older, newest = versions[: -self.fan_in], versions[-self.fan_in :]
            if newest[0].tier > newest[-1].tier:
                return
            tombstones = [
                self._withdrawn(v)
                for v in newest
                if older and v.kind in _KEY_DELETING_MODES
            ]
            kind = AMEND if tombstones else APPEND
            with self.versions.publish(kind, merging=self.fan_in) as path:
                compacted = self._standing(newest).hint("rebalance", *self.partition_by)
                write_parquet(compacted, f"{path}/rows", self.partition_by)
                if tombstones:
                    union_all(tombstones).distinct().write.parquet(f"{path}/deleted")

    def _rows(self, version: Version) -> DataFrame:
        path = f"{self.versions.path(version)}/rows"
        if self._schema is None:
            self._schema = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schema).parquet(path)

    def _withdrawn(self, version: Version) -> DataFrame:
        keys = self._rows(version).select(*self.keys)
        if version.kind == UPSERT:
            return keys
        return self.spark.read.schema(keys.schema).parquet(
            f"{self.versions.path(version)}/deleted"
        )
