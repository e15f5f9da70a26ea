"""Transform raw documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///corpus hdfs:///packed

Each stage processes the full output of the previous one. All stages except the last return rows of `documents`,
preserving the input schema and any null values. Texts are never truncated, and empty input produces empty
output. See `showbill.llm.corpus` for how null texts and missing or duplicate ids are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.llm import exact_dedup, jobs, mixing, packing, simhash, tokens, toxicity
from showbill.session import get_session
from showbill.sources.scratch import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`. Keep null and empty texts."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, keeping the largest id in each group. Null and empty texts form a single group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of similar SimHash fingerprints.

    Texts with no words all have a fingerprint of zero, so they belong to the same component.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times with its original id.

    A null source is treated as a separate source, and a source with no words produces no rows.
    """
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    return mixing.repeat_documents(docs, mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including repeats, returning each piece's token ids, checksum and sequence position.

    A null or empty text produces a single piece containing only the end-of-document token id.
    """
    pieces = tokens.token_pieces(docs, jobs.default_tokenizer(), jobs.SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, storing each output as Parquet until the next stage completes."""
    docs = input_docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        if docs is not input_docs:
            release(docs)
        docs = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "source", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.source).write.parquet(arguments.target)
