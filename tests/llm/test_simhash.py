import random
import re
from itertools import combinations

import pytest
import xxhash

from showbill.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_edges,
    near_duplicates,
)
from tests.llm.samples import (
    LOWER_ASCII,
    get_texts_by_id,
    collect_by_key,
    make_edge_case_documents,
    prose,
    table,
)

pytestmark = pytest.mark.side_by_side


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER_ASCII))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def make_corpus():
    variants = [prose("base", 600) + " " + prose(n % 7, n) for n in range(60)]
    short_texts = [
        "One",
        "one\x0c",
        "one two",
        "ONE\tTWO",
        "É b c",
        "é b c",
        "a\u00a0b c d",
        "a b c d",
        "x " * 70_000,
    ]
    return list(enumerate(variants + short_texts)) + make_edge_case_documents()


def test_components_match_brute_force_comparison(spark):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in get_texts_by_id(make_corpus()).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = label_connected_components(fingerprints, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[min_id]) > 2
        for doc_id, min_id in expected.items()
    )

    docs_df = table(spark, make_corpus())
    actual = collect_by_key(near_duplicates(docs_df))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, set(collect_by_key(deduplicated_df))) == (
        docs_df.columns,
        set(expected.values()),
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_edges_respect_max_distance_and_preserve_components(spark, max_distance):
    rng = random.Random(max_distance)
    bits = [0, 1, 2, 3, 10, 20, 30, 31, 32, 33, 40, 50, 60, 61, 62, 63]
    nodes = {
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7))) - 2**63
        for _ in range(60)
    }
    actual = near_duplicate_edges(
        spark.createDataFrame([(node,) for node in nodes], "node long"), max_distance
    ).collect()
    expected = [
        pair
        for pair in combinations(nodes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*pair) <= max_distance for pair in actual)
    assert label_connected_components(nodes, actual) == label_connected_components(
        nodes, expected
    )


def test_handles_empty_input(spark):
    assert near_duplicates(table(spark, [])).collect() == []
