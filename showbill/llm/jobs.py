"""Job entry points. Each takes a SparkSession and the path to a directory of corpus tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.llm import (
    chat,
    chunk_dedup,
    exact_dedup,
    mixing,
    neighbours,
    packing,
    simhash,
    suffix_dedup,
    tokens,
    toxicity,
    url_filter,
)

# The default crawl policy. Each rule has the form "<allow|block> <host><path prefix>".
SITE_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the default tokenizer path, in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def is_holdout() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in `source`, excluding the holdout set."""
    train_labels = read_table(spark, source, "labels").where(~is_holdout())
    return toxicity.fit_toxicity(read_table(spark, source, "documents"), train_labels)


def judge_page_urls(
    spark: SparkSession, source: str, rules: Sequence[str] = SITE_RULES
) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL. Unmatched pages are allowed."""
    parsed_rules = url_filter.parse_rules(
        spark.createDataFrame([(rule,) for rule in rules], "value string")
    )
    return url_filter.classify_urls(read_table(spark, source, "pages"), parsed_rules)


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and flag its toxic passages."""
    scores = toxicity.score_toxicity(
        read_table(spark, source, "documents"), toxicity_model(spark, source)
    )
    return scores.select(
        "doc_id", is_holdout().alias("held_out"), "score", "predicted", "passages"
    )


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify the one to keep in each group."""
    groups = exact_dedup.exact_duplicates(read_table(spark, source, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs at Hamming distance <= 2."""
    groups = simhash.near_duplicates(read_table(spark, source, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def remove_repeated_chunks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text after removing passages whose chunks occur in earlier documents."""
    return chunk_dedup.remove_repeated_chunks(read_table(spark, source, "documents"))


def remove_repeated_windows(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and report per-document stats and a checksum."""
    deduplicated = suffix_dedup.remove_repeated_windows(
        read_table(spark, source, "documents")
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    kept_sha256 = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, kept_sha256)


def mix_sources(
    spark: SparkSession, source: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Compute how many words each document adds to a corpus-sized mix, assigning source weights round-robin."""
    docs = read_table(spark, source, "documents")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, weights))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def format_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation as training text, with the byte ranges that contribute to the loss."""
    return chat.format_conversations(read_table(spark, source, "conversations"))


def pack_documents(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, returning each piece's position and a checksum of its token ids."""
    docs = read_table(spark, source, "documents")
    pieces = tokens.token_pieces(
        docs, tokenizer_file or default_tokenizer(), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def find_neighbours(spark: SparkSession, source: str, every: int = 20) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is a multiple of `every`."""
    vectors = read_table(spark, source, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % every == 0)
    )


JOBS = (
    judge_page_urls,
    score_toxicity,
    find_exact_duplicates,
    find_near_duplicates,
    remove_repeated_chunks,
    remove_repeated_windows,
    mix_sources,
    format_conversations,
    pack_documents,
    find_neighbours,
)
