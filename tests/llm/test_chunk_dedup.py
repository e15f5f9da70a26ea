from collections import defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from showbill.llm.chunk_dedup import (
    GEAR,
    GEAR_BYTES,
    chunk_documents,
    gear_hashes,
    remove_repeated_chunks,
)
from showbill.llm.corpus import select_texts
from tests.llm.samples import (
    get_texts_by_id,
    collect_by_key,
    make_edge_case_documents,
    prose,
    table,
)

pytestmark = pytest.mark.side_by_side

RADIUS = 24


def compute_rolling_hashes(data):
    hashes, state = [], 0
    for byte in data:
        state = ((state << 2) + int(GEAR[byte])) % 2**32
        hashes.append(state)
    return hashes


def chunk_sequentially(data):
    hashes = [
        0 if byte & 0xC0 == 0x80 else value
        for byte, value in zip(data, compute_rolling_hashes(data))
    ]
    boundaries = [
        offset
        for offset in range(GEAR_BYTES + RADIUS, len(data) - RADIUS)
        if max(hashes[offset - RADIUS : offset])
        < hashes[offset]
        >= max(hashes[offset + 1 : offset + RADIUS + 1])
    ]
    for start, end in zip([0, *boundaries], [*boundaries, len(data)]):
        for offset in range(start + 8 * RADIUS, end - 2 * RADIUS - 2, 8 * RADIUS):
            boundaries.append(
                next(
                    boundary
                    for boundary in range(offset, end)
                    if data[boundary] & 0xC0 != 0x80
                )
            )
    boundaries.sort()
    return [
        (start, data[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, len(data)])
    ]


def compute_match_length(data, source, direction):
    data, source = data[::direction] + b" ", source[::direction]
    prefix_length = len(commonprefix([data[:-1][:127], source]))
    return max(
        (length for length in range(prefix_length + 1) if data[length] <= ord(" ")),
        default=0,
    )


def test_gear_hashes_match_bytewise_rolling_hash():
    data = prose(1, 100).encode()
    assert gear_hashes(
        np.frombuffer(data, np.uint8)
    ).tolist() == compute_rolling_hashes(data)


def test_matches_sequential_reference_implementation(spark):
    rows = [
        (n, f"{prose(n, n)} {prose(f'passage {n % 9}', 60)}\n{prose(-n, 30)}")
        for n in range(1, 60)
    ]
    rows += [
        (100, "a" * 5000),
        (101, "a" * 5000),
        (102, "short"),
        (103, "short"),
        *make_edge_case_documents(),
    ]
    rows += [(110, f"é {prose('cut', 60)} é"), (111, f"© {prose('cut', 60)} è")]
    rows += [(120, "語é " * 900), (121, "語é " * 500), (122, "x" + "語" * 500)]
    actual = collect_by_key(remove_repeated_chunks(table(spark, rows)))
    seen = {}
    assert set(actual) == set(get_texts_by_id(rows))
    assert (actual[111].text, actual[121].text) == ("©  è", "")
    for doc_id, text in sorted(get_texts_by_id(rows).items()):
        data, removed_offsets = text.encode(), set()
        chunks = chunk_sequentially(data)
        for run in (
            list(run)
            for is_duplicate, run in groupby(chunks, lambda chunk: chunk[1] in seen)
            if is_duplicate
        ):
            (start, first_chunk), (last_start, last_chunk) = run[0], run[-1]
            (source, source_start), (last_source, last_source_start) = (
                seen[first_chunk],
                seen[last_chunk],
            )
            start -= compute_match_length(data[:start], source[:source_start], -1)
            end = last_start + len(last_chunk)
            end += compute_match_length(
                data[end:], last_source[last_source_start + len(last_chunk) :], 1
            )
            removed_offsets.update(range(start, end) if end - start >= 50 else [])
        for start, chunk in chunks:
            seen.setdefault(chunk, (data, start))
        row = actual[doc_id]
        assert row.text.encode() == bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        assert (row.n_bytes, row.n_removed) == (len(data), len(removed_offsets))
        assert row.n_spans == sum(
            offset - 1 not in removed_offsets for offset in removed_offsets
        )


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passages = [prose(f"passage {i}", 51) for i in range(100)]
    rows = [
        (n, f"{prose(n, 20 + n % 13)} {passages[n % 100]} {prose(f'end {n}', 20)}")
        for n in range(200)
    ]
    rows.append((200, prose("own", 80) * 2))
    actual = collect_by_key(remove_repeated_chunks(table(spark, rows)))
    assert all(actual[n].text == rows[n][1] for n in [*range(100), 200])
    assert all(
        actual[n].n_spans == 1 and actual[n].text.startswith(prose(n, 20))
        for n in range(100, 200)
    )
    assert sum(row.n_removed for row in actual.values()) > 0.99 * len(
        "".join(passages).encode()
    )


def test_insertion_changes_only_nearby_chunks(spark):
    text = prose(5, 2000)
    digests = defaultdict(set)
    for row in chunk_documents(
        select_texts(
            table(spark, [(1, text), (2, text[:700] + "new words" + text[700:])])
        )
    ).collect():
        digests[row.doc_id].add((row.digest_high, row.digest_low))
    assert len(digests[1]) > 200
    assert 1 <= len(digests[1] - digests[2]) <= 4


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeated_chunks(table(spark, rows)).collect() == [
        (1, "", 0, 0, 0, [])
    ] * len(rows)
