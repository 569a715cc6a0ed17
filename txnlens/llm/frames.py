"""Apply vectorized functions to a DataFrame's texts in size-bounded batches."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, sha2, struct, substring, unhex
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from txnlens.functions.columns import prevent_inlining, unique_column_name
from txnlens.llm.arrays import slices_by_length
from txnlens.session import register_pickle_by_value

# Bytes of text a task processes per batch. The working arrays use about 20x as much memory.
BATCH_BYTES = 4 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a text digest, usable with null or duplicate IDs."""
    digest = substring(unhex(sha2(col("text").cast("string"), 256)), 1, 16)
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def choose_num_groups(
    spark: SparkSession, total_size: float = 0, group_size: float = 1
) -> int:
    """Return a group count large enough to bound group size and fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / group_size),
    )


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    return slices_by_length(
        pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES
    )


def with_text_results(
    docs: DataFrame, func: Callable[..., pa.StructArray], schema: str, *args: Column
) -> DataFrame:
    """Apply ``func(texts, *args)`` as an Arrow UDF and add its result fields as columns."""
    result_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(result_schema))

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[rows] for column in columns)).cast(arrow_type)
            for rows in _iter_batch_slices(columns[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    register_pickle_by_value()
    result = arrow_udf(apply_in_batches, result_schema)(
        col("text").cast("string"), *args
    )
    result_col = unique_column_name(docs, "result")
    return (
        docs.withColumn(result_col, prevent_inlining(result))
        .withColumns({field: col(result_col)[field] for field in result_schema.names})
        .drop(result_col)
    )


def map_batches(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of size-bounded batches.

    ``func`` may yield any number of dicts mapping column names to arrays.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[rows]
            for batch in batches
            for rows in _iter_batch_slices(batch["text"])
        )
        for columns in func(sub_batches):
            yield pa.record_batch(columns).cast(arrow_schema)

    register_pickle_by_value()
    return docs.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size.

    ``func`` may yield any number of dicts mapping column names to arrays. Groups are assigned to
    partitions round-robin by their integer ``key``, which is more even than hash partitioning.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        batch = pa.record_batch(
            [c.combine_chunks() for c in group.columns], group.column_names
        )
        results = [
            pa.record_batch(columns).cast(arrow_schema) for columns in func(batch)
        ]
        return pa.Table.from_batches(results, arrow_schema)

    register_pickle_by_value()
    repartitioned = df.repartitionById(choose_num_groups(df.sparkSession), key)
    return repartitioned.groupBy(key).applyInArrow(process_group, schema)
