"""Skew-resistant joins, aggregations and rankings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from txnlens.functions.columns import named, unique_column_name
from txnlens.workspace import materialize, materialize_and_measure

BROADCAST_LIMIT_SETTING = "spark.txnlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Number of hash buckets used to detect hot keys, regardless of key cardinality.
_KEY_BUCKETS = 16384
# Maximum number of 64-bit words in a Bloom filter of lookup keys, which bounds its broadcast size.
_BLOOM_FILTER_WORDS = 1 << 21
_REPEATS_PER_CHUNK = 100_000
# Approximate size of a short string in a Spark row, and the minimum input that justifies a task.
_CELL_BYTES = 16
_MIN_TASK_BYTES = 1024 * 1024
# A key with this few rows cannot cause a straggler task, regardless of its share of the table.
_HOT_KEY_ROW_FLOOR = 100


def _key_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*map(named, keys)), lit(_KEY_BUCKETS))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[f.name], f.dataType) for f in data_type), lit(16)
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return coalesce(octet_length(value.cast("string")), lit(0)) + 16
    return lit(8)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    stored: bool = False,
    origin: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Join a lookup table with one or a few rows per key to a potentially skewed DataFrame.

    The lookup is measured eagerly, and checkpointed in the same pass unless already ``stored``.
    If it fits within ``spark.txnlens.broadcastLimitBytes``, it is broadcast and ``df`` is not
    shuffled. Otherwise both sides are shuffled, with hot keys split across tasks.

    ``how`` is inner, left, left_semi or left_anti. If ``df`` is expensive to compute, pass its
    upstream table with the same keys as ``origin`` to detect hot keys there. Set ``sparse`` when
    few rows match, so that only candidate matches are shuffled.
    """
    metrics = {
        "bytes": F.sum(_estimate_bytes(struct("*"), lookup.schema)),
        "keys": F.count("*"),
    }
    if stored:
        stats = lookup.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        ).first()
    else:
        lookup, stats = materialize_and_measure(lookup, **metrics)
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if (stats["bytes"] or 0) <= limit:
        joined = df.join(broadcast(lookup), list(keys), how)
    else:
        # Align the join key types, since equal values of different types can hash differently.
        lookup = lookup.withColumns(
            {k: named(k).cast(df.schema[k].dataType) for k in keys}
        )
        if sparse:
            joined = _bloom_filtered_join(df, lookup, keys, how, stats["keys"])
        else:
            joined = _salted_join(
                df, lookup, keys, how, df if origin is None else origin
            )
    left_cols = df.columns
    return joined.select(
        *map(named, left_cols + [c for c in joined.columns if c not in left_cols])
    )


def _bloom_filtered_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, lookup_count: int
) -> DataFrame:
    """Shuffle-join only the rows that pass a Bloom filter built from the lookup keys.

    All other rows bypass the join. If ``df`` ends in a shuffle, both branches reuse it. A lookup
    that exceeds the filter's capacity yields more false positives, and Spark's skew handling
    splits any hot keys among the rows that pass.
    """
    word_col = unique_column_name(df, "word")
    mask_col = unique_column_name(df, "mask")
    key_hash = xxhash64(*map(named, keys))
    word_index = pmod(
        shiftright(key_hash, 12), lit(min(lookup_count // 4 + 1, _BLOOM_FILTER_WORDS))
    )
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), (shiftright(key_hash, shift) % 64)
        )
        for shift in (0, 6)
    )
    key_bits = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        bit_or(key_bits).alias(mask_col)
    )
    probed = df.withColumn(word_col, word_index).join(
        broadcast(bloom_filter), word_col, "left"
    )
    might_match = zeroifnull(mask_col).bitwiseAND(key_bits) == key_bits
    joined = (
        probed.filter(might_match)
        .drop(word_col, mask_col)
        .join(lookup.hint("merge"), list(keys), how)
    )
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, probed.filter(~might_match).drop(word_col, mask_col)])


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, origin: DataFrame
) -> DataFrame:
    """Shuffle-join with salting, splitting hot keys into chunks of about the average partition size.

    Only lookup rows in hot buckets are replicated. The salt is derived from the source partition
    ID, which also splits identical rows and is deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = _key_bucket(keys)
    bucket_counts = origin.groupBy(bucket.alias("_bucket")).count()
    bucket_counts = materialize_with_totals(bucket_counts, (), {"_all": F.sum("count")})
    target_rows = col("_all") / min(num_partitions, _KEY_BUCKETS // 4)
    bucket_col, splits_col, salt_col = (
        unique_column_name(df, stem) for stem in ("bucket", "ways", "salt")
    )
    hot_buckets = bucket_counts.select(
        "_bucket", ceil(col("count") / target_rows)
    ).toDF(bucket_col, splits_col)
    hot_buckets = broadcast(hot_buckets.filter(col(splits_col) > 1))
    num_splits = coalesce(splits_col, lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        side = side.withColumn(bucket_col, bucket).join(hot_buckets, bucket_col, "left")
        return side.withColumn(salt_col, salt).drop(bucket_col, splits_col)

    salted = add_salt(df, spark_partition_id() % num_splits)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_splits - 1)))
    return salted.join(replicated_lookup.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def _estimate_rows_per_task(df: DataFrame) -> int:
    """Estimate how many in-memory rows of this width fit the session's advisory partition size."""
    spark = df.sparkSession
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    task_bytes = max(
        java_utils.byteStringAsBytes(spark.conf.get(TASK_SIZE_SETTING)), _MIN_TASK_BYTES
    )
    return task_bytes // (_CELL_BYTES * len(df.columns))


def repartition_and_split_hot_keys(
    df: DataFrame, keys: Sequence[str], origin: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Repartition by key and return the rows with hot keys as a separate DataFrame.

    Keys are counted eagerly, which also determines the partition count. A key is hot if it would
    fill half a task or exceeds the average partition size. Hot-key rows are not shuffled, and the
    second result is None if there are no hot keys. If ``df`` is expensive to compute, pass its
    upstream table as ``origin`` to count keys there.
    """
    spark = df.sparkSession
    bucket = _key_bucket(keys)
    rows_per_task = _estimate_rows_per_task(df)
    bucket_counts = dict(
        (df if origin is None else origin).groupBy(bucket).count().collect()
    )
    total_rows = sum(bucket_counts.values())
    num_partitions = max(
        total_rows // rows_per_task + 1, spark.sparkContext.defaultParallelism
    )
    target_rows = total_rows / max(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # In a very large table every bucket exceeds the task size, so only outliers count as hot.
    threshold = max(
        min(rows_per_task / 2, target_rows),
        2 * total_rows / _KEY_BUCKETS,
        _HOT_KEY_ROW_FLOOR,
    )
    hot_buckets = sorted(
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    )
    if not hot_buckets:
        return df.repartition(num_partitions, *map(named, keys)), None
    is_hot = bucket.isin(hot_buckets)
    return df.filter(~is_hot).repartition(num_partitions, *map(named, keys)), df.filter(
        is_hot
    )


def group_key(by: Sequence[str]) -> Column:
    """Build a null-safe composite join key. Structs with matching null fields compare equal."""
    return struct(*map(named, by))


def with_group_totals(
    df: DataFrame, by: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row, or global aggregates if ``by`` is empty.

    A window would move each group into a single task. This scans ``df`` twice instead, so
    materialize it first if it is expensive to compute.
    """
    aggregates = [total.alias(name) for name, total in totals.items()]
    group_col = unique_column_name(df, "group")
    if not by:
        global_totals = df.agg(struct(*aggregates)).scalar()
        return (
            df.select("*", global_totals.alias(group_col))
            .select("*", f"{group_col}.*")
            .drop(group_col)
        )
    keyed = df.withColumn(group_col, group_key(by))
    return join_lookup(
        keyed, keyed.groupBy(group_col).agg(*aggregates), [group_col]
    ).drop(group_col)


def materialize_with_totals(
    df: DataFrame, by: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Materialize ``df`` and add aggregates as in ``with_group_totals``.

    Global aggregates are collected during materialization and need no extra pass.
    """
    if by:
        return with_group_totals(materialize(df), by, totals)
    # Collect as strings to avoid time zone conversion of timestamps.
    string_totals = {name: total.cast("string") for name, total in totals.items()}
    materialized, stats = materialize_and_measure(df, **string_totals)
    dtypes = (field.dataType for field in df.agg(*totals.values()).schema)
    return materialized.withColumns(
        {n: lit(stats[n]).cast(dtype) for n, dtype in zip(totals, dtypes)}
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_metrics(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that each hold different metric columns and at most one row per group."""
    unioned = union_all(dfs)
    metric_cols = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *(first(name, True).alias(name) for name in metric_cols)
    )


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked in ``rank_no``.

    Spark applies the limit in each task before the shuffle, so large groups are pruned early.
    For grouped input, this requires ``n`` to be within
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if not by:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def running_total(
    df: DataFrame,
    order_col: str,
    weight: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per group. ``order_col`` must be unique within a group.

    Rows are range-partitioned evenly and summed within each partition. A group that continues
    from an earlier partition starts at an offset. There is at most one offset per partition,
    regardless of the number of groups, so the offsets can be broadcast.
    """
    partitioned = df.repartitionByRange(*by, order_col).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are randomly sampled, so materialize to give both reads the same partitions.
    partitioned = materialize(partitioned)
    offset_key = group_key([*by, "_range"]).alias("_piece")
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(offset_key, F.sum("_weight").over(preceding_window).alias("_offset"))
        .filter("_offset IS NOT NULL")
    )
    local_cumsum = F.sum(weight).over(
        Window.partitionBy(*by, "_range").orderBy(order_col)
    )
    return (
        partitioned.select("*", offset_key)
        .join(broadcast(offsets), "_piece", "left")
        .withColumn(output_col, zeroifnull("_offset") + local_cumsum)
        .drop("_piece", "_range", "_offset")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, spreading large counts across tasks."""
    count = col(count_col)
    chunk_starts = sequence(lit(1), count, lit(_REPEATS_PER_CHUNK))
    start_col = unique_column_name(df, "start")
    copy_col = unique_column_name(df, "copy")
    chunks = df.filter(count > 0).withColumn(start_col, explode(chunk_starts))
    chunk_end = least(count, col(start_col) + (_REPEATS_PER_CHUNK - 1))
    # Chunks are tiny until exploded, so fix the partition count to stop Spark coalescing them.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(parallelism, *map(named, chunks.columns))
        .withColumn(copy_col, explode(sequence(start_col, chunk_end)))
        .drop(count_col, start_col, copy_col)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions for downstream work to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
