"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Document = tuple[int | None, str | None]

# Names that the operators use for their internal helper columns.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_result",
    "_repeats",
    "_times",
    "_host",
    "_verdict",
    "_address",
    "_decision",
    "row",
    "count",
    "bucket",
    "label",
    "node",
    "lane",
    "rank",
    "spans",
    "text_no",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def odd_documents() -> list[Document]:
    shared = generate_text(1, 80)
    other = generate_text(2, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "word"),
        (5, "WORD"),
        (10, shared),
        (10, shared),
        (11, shared),
        (None, shared),
        (None, None),
        (None, generate_text(3, 60)),
        (12, "\t" + shared.replace(" ", " \r\n ") + " "),
        (13, f"{other} {generate_text(4, 90)}"),
        (13, f"{generate_text(5, 90)} {other}"),
        (14, f"Ünï\u00a0cödé 漢字 😀 nul\0byte {other}\u2028{shared}"),
        (-(2**63), generate_text(6, 55)),
        (2**63 - 1, f"{generate_text(6, 55)} end"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(
        n_partitions
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``COLLIDING_COLUMNS``, with the name as its value."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
