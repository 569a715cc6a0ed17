"""Convert job settings, such as header aliases, between DataFrames and Python objects."""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def load_aliases(aliases: DataFrame) -> dict[str, list[str]]:
    """Return the header aliases for each standard field, in priority order."""
    aliases_by_field = defaultdict(list)
    for row in sorted(
        aliases.toLocalIterator(), key=lambda row: (row.alias_rank, row.alias_name)
    ):
        aliases_by_field[row.standard_field].append(row.alias_name)
    return dict(aliases_by_field)


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal, as ``createDataFrame`` would start Python workers."""
    row_array = from_json(
        lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(row_array))
