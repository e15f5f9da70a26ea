import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from showbill.llm.suffix_dedup import group_equal_suffixes, remove_repeated_windows
from tests.llm.samples import (
    get_texts_by_id,
    collect_by_key,
    make_edge_case_documents,
    prose,
    table,
)

pytestmark = pytest.mark.side_by_side


def deduplicate_brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(get_texts_by_id(rows).items()):
        data = text.encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removed = [False] * len(data)
        for start, content in enumerate(windows):
            if content in seen:
                removed[start : start + window] = [True] * window
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = (
            doc_id,
            len(data),
            sum(removed),
            [(run[0], run[-1] + 1) for run in runs],
            deduplicated,
        )
    return results


def make_corpus():
    rng = random.Random(4)
    shared = prose("shared", 200)

    def excerpt():
        start = rng.randrange(len(shared))
        return shared[start : start + rng.randint(30, 90)]

    texts = [
        prose(seed, 8) + excerpt() + excerpt() + prose(-seed, 3) + excerpt()
        for seed in range(1, 120)
    ]
    digits = "".join(f"{number:02}" for number in range(25))
    edge_cases = [
        digits,
        f"x{digits}y",
        digits[:49],
        digits[:25],
        digits[25:],
        prose("self", 20) * 2,
    ]
    return (
        list(
            enumerate([*texts, *edge_cases, "a" * 9000, "a" * 50, "ab" * 40, "ba" * 40])
        )
        + make_edge_case_documents()
    )


@pytest.mark.parametrize("window", [1, 7, 17, 50, 80])
def test_deduplication_matches_brute_force(spark, window):
    actual = collect_by_key(
        remove_repeated_windows(table(spark, make_corpus()), window)
    )
    assert actual == deduplicate_brute_force(make_corpus(), window)


@pytest.mark.parametrize("bucket_suffixes", [1, 200])
def test_oversized_buckets_do_not_change_result(spark, bucket_suffixes):
    actual = collect_by_key(
        remove_repeated_windows(
            table(spark, make_corpus()[:-2]), bucket_suffixes=bucket_suffixes
        )
    )
    assert actual == deduplicate_brute_force(make_corpus()[:-2], 50)


@pytest.mark.parametrize("depth", [1, 5, 6, 12])
def test_suffixes_are_sorted_and_grouped_up_to_depth(depth):
    data = np.random.default_rng(depth).choice(np.array([0, 255], np.uint8), 3000)
    windows = [
        data[start : start + depth].tobytes() for start in range(len(data) - depth + 1)
    ]
    suffixes, starts = group_equal_suffixes(data, np.arange(len(windows)), depth)
    counts = Counter(windows)
    assert [windows[suffix] for suffix in suffixes] == sorted(
        w for w in windows if counts[w] > 1
    )
    assert [windows[suffix] for suffix in suffixes[starts]] == sorted(
        w for w in counts if counts[w] > 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_without_a_full_window(spark, rows):
    assert collect_by_key(
        remove_repeated_windows(table(spark, rows))
    ) == deduplicate_brute_force(rows, 50)
