"""Queries that run the text operators on Parquet tables with production settings.

Each query takes a SparkSession and a data directory. Results contain hashes instead of full text so
that runs are easy to compare; the underlying operators return the text itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from txnlens.llm import chat, packing, quality, urls
from txnlens.llm.decontamination import find_leaks
from txnlens.llm.language_model import LanguageModel
from txnlens.llm.licenses import LicenseClassifier
from txnlens.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from txnlens.llm.substrings import remove_repeated_passages
from txnlens.llm.suffixes import remove_repeated_bytes
from txnlens.sources.catalog import table_path
from txnlens.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    (urls.ALLOW, "com/"),
    (urls.BLOCK, "example.com/en/"),
    (urls.ALLOW, "www.example.com/en/"),
    (urls.BLOCK, "net/es/"),
    (urls.BLOCK, "net/fr/"),
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item, allowing edits to up to 20% of its words."""
    docs, benchmark_items = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark_items)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results per document, using ``source`` as the host.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    doc_metrics = quality.add_quality_metrics(load_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.apply_quality_rules(
        materialize(doc_metrics.select("doc_id", "source", *metric_cols))
    )
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repetitive"]))
    return evaluated.select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the corpus.

    ``base_score`` is the unigram baseline, and ``held_out`` flags the remaining 20%.
    """
    docs = load_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = LanguageModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words seen in an earlier document and summarize the result."""
    deduplicated = remove_repeated_passages(
        load_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = trim(regexp_replace("kept_text", r"[\x09-\x0D]\s*| \s+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
        size("removed").cast("long").alias("n_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    docs = load_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license and the paragraphs that look like license notices."""
    docs = load_table(spark, data_dir, "documents")
    scanned = LicenseClassifier.train(docs).scan(docs)
    return scanned.select("doc_id", "license", "licenses", "findings")


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most 2048 token ids, each with a checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, packing.tokenizer_path(TOKENIZER), by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing.pack_pieces(
        token_pieces(load_table(spark, data_dir, "documents")).drop("ids")
    )


def url_verdicts(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Apply the URL rules to each page, using crawler ``redirects`` and in-page links as aliases."""
    aliases = urls.extract_url_aliases(pages).unionByName(
        redirects.select("url", "target")
    )
    classified = urls.classify_urls(
        pages, urls.create_rules_df(pages.sparkSession, URL_RULES), aliases
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more bytes seen in an earlier document and summarize the result."""
    deduplicated = remove_repeated_bytes(
        load_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the turns and loss text from the output and hash them."""
    template = chat.INSTRUCT_TEMPLATE
    parsed = chat.assemble_conversations(
        chat.format_parts(turns, template)
    ).withColumns(
        {
            "turns": template.read_turns(col("formatted")),
            "learned": template.loss_text(col("segments")),
        }
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_misplaced",
        "valid",
    )
