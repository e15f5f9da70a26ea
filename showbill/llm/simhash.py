"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that radius share a
variant. Each distinct fingerprint is therefore exploded into its variants, and edges are built between fingerprints
that share one. The number of fingerprints per variant is bounded by the ball size, regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed.components import connected_components
from showbill.distributed.joins import shuffle_partitions, skew_join
from showbill.llm.corpus import select_texts, without
from showbill.sources.scratch import materialize

BITS = 64
SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return doc_id, fingerprint and component_id, the minimum doc_id in the document's connected component.

    Fingerprints within `max_distance` are connected. Null, empty and blank texts have fingerprint zero, which is
    matched like any other. Null and duplicate ids are handled as described in `corpus`.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("least_id")
        )
    )
    labelled_nodes = materialize(
        connected_components(nodes, near_duplicate_edges(nodes, max_distance))
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = skew_join(labelled_nodes, component_ids, "component").select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return skew_join(fingerprints, component_lookup, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    components = near_duplicates(docs, shingle_words, max_distance)
    return without(docs, components.where(F.col("doc_id") != F.col("component_id")))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's doc_id and 64-bit SimHash fingerprint, as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 of more than
    half of the shingles, counting duplicates. A text shorter than `shingle_words` words is treated as one shingle.
    """
    return select_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words), "doc_id long, fingerprint long"
    )


def near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) that connect all distinct fingerprints in `nodes(node)` within `max_distance` of each other.

    Fingerprints that share a variant are paired only with one of them, the hub, which gives the same connectivity
    as emitting all pairs. An odd distance is split into unequal radii, and the hub must lie within the smaller one.
    """
    flip_masks = F.explode(
        F.lit(
            np.array(_bit_flip_masks((max_distance + 1) // 2), dtype=np.uint64).view(
                np.int64
            )
        )
    )
    repartitioned = nodes.select("node").repartition(shuffle_partitions(nodes), "node")
    variants = repartitioned.withColumn("flip", flip_masks).select(
        "node", F.col("node").bitwiseXOR(F.col("flip")).alias("variant")
    )
    hub_candidate = F.when(
        _hamming_distance("node", "variant") <= max_distance // 2, F.col("node")
    )
    edges = variants.select(
        F.min(hub_candidate).over(Window.partitionBy("variant")).alias("a"),
        F.col("node").alias("b"),
    )
    return (
        edges.where(F.col("a") != F.col("b"))
        .distinct()
        .where(_hamming_distance("a", "b") <= max_distance)
    )


def _hamming_distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all masks with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(BITS), count)
    ]


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            _fingerprint(text.as_buffer().to_pybytes(), shingle_words)
            for text in batch["text"]
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(hash_batch, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
