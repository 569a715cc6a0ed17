"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from txnlens.llm.decontamination import drop_contaminated
from txnlens.llm.near_duplicates import drop_near_duplicates
from txnlens.llm.packing import assemble_sequences, pack_pieces
from txnlens.llm.quality import drop_low_quality
from txnlens.llm.queries import load_table, token_pieces
from txnlens.llm.substrings import drop_repeated_passages
from txnlens.session import build_session
from txnlens.workspace import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or a source check."""
    return drop_low_quality(docs, host="source")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents left with no words.

    ``n_chars`` is updated for modified texts. Rows without text or id pass through unchanged.
    """
    return drop_repeated_passages(docs, length_column="n_chars")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    Null text is treated as empty. Every row is packed, including duplicates and rows with no id.
    """
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)
