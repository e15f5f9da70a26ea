import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from showbill.llm.bin_patterns import best_fit_decreasing, fix_dominant_bins, pack_sizes
from showbill.llm.jobs import default_tokenizer
from showbill.llm.packing import assemble_sequences, pack_pieces
from showbill.llm.tokens import token_pieces
from tests.llm.samples import make_edge_case_documents, prose, table

pytestmark = pytest.mark.side_by_side

PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_bins(patterns):
    return sum(pattern.bins for pattern in patterns)


def compute_min_bins(sizes, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (bin count, load of the last bin) over all orderings of the remaining items."""
        candidates = []
        for i, size in enumerate(remaining):
            num_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (num_bins, load + size)
                if load + size <= capacity
                else (num_bins + 1, size)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(5), Counter()
    for _ in range(600):
        min_size = rng.choice([1, 10, 20])
        sizes = [rng.randint(min_size, 70) for _ in range(rng.randint(1, 9))]
        fixed, remaining = fix_dominant_bins(Counter(sizes), 100)
        assert count_bins(fixed) + compute_min_bins(
            Counter(remaining).elements(), 100
        ) == compute_min_bins(sizes, 100)
        items_per_bin.update(
            sum(count for _, count in pattern.items) for pattern in fixed
        )
    assert set(items_per_bin) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(6)
    for _ in range(50):
        sizes, free_space = [
            rng.randint(1, rng.choice([9, 30])) for _ in range(200)
        ], []
        for size in sorted(sizes, reverse=True):
            free_space.append(30)
            free_space[
                free_space.index(min(space for space in free_space if space >= size))
            ] -= size
        actual = Counter()
        for num_bins, items in best_fit_decreasing(Counter(sizes), 30):
            actual[30 - sum(size * count for size, count in items)] += num_bins
        assert actual == Counter(space for space in free_space if space < 30)


def test_pattern_count_stays_bounded_for_trillions_of_items():
    histogram = {size: 10**13 // size for size in range(1, 2049)}
    patterns = pack_sizes(histogram, 2048)
    assert len(patterns) < 4 * 2048
    assert (
        count_bins(patterns)
        < 1.001 * sum(size * count for size, count in histogram.items()) / 2048
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_token_ids(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    edge_cases = [
        "It's ΟΔΟΣ e\u0301 \u0301x İ",
        "a<|endoftext|>b <|endoftext|> .",
        "a\u00a0b\x1cc\x85d \x0b 12 ' s",
    ]
    rows = [
        *enumerate([*edge_cases, *(prose(n, n) for n in range(80))]),
        *make_edge_case_documents(),
    ]
    packed_df = pack_pieces(token_pieces(table(spark, rows), path, max_tokens=128), 128)
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 128

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, start // 128, start, ids[start : start + 128])
            for start in range(0, len(ids), 128)
        )
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )


def test_packing_is_efficient_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, 0, min(int(rng.lognormvariate(6, 1)) + 1, 2048))
        for doc_id in range(3000)
    ]
    packed = sorted(pack_pieces(table(spark, rows, PIECES_SCHEMA)).collect())
    assert packed == sorted(
        pack_pieces(table(spark, rows[::-1], PIECES_SCHEMA, partitions=7)).collect()
    )
    assert [row[:3] for row in packed] == rows
    end_offsets = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= 2048
    assert len(end_offsets) <= 1.002 * sum(end_offsets.values()) / 2048 + 1


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, [(1, 0, length)], PIECES_SCHEMA))


def test_handles_empty_input(spark):
    assert (
        pack_pieces(token_pieces(table(spark, []), default_tokenizer())).collect() == []
    )
