import random
from collections import Counter, defaultdict

import pytest

from showbill.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from tests.llm.samples import (
    get_texts_by_id,
    collect_by_key,
    make_edge_case_documents,
    table,
)

pytestmark = pytest.mark.side_by_side

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus():
    rng = random.Random(3)
    sources = ["big"] * 600 + ["Mid"] * 150 + ["small"] * 55 + ["é"] * 4 + [None] * 100
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]


def compute_capped_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        } - capped
        if not over_cap:
            return {
                source: (
                    3 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


def test_each_source_is_within_one_document_of_target_size(spark):
    docs_df = table(spark, make_corpus(), DOCUMENTS_SCHEMA)
    weights_df = cyclic_weights(docs_df, [1, 2, 3])
    assert dict(weights_df.collect()) == {
        "Mid": 1,
        "big": 2,
        "small": 3,
        "é": 1,
        None: 2,
    }
    rows_by_source = defaultdict(list)
    for row in mix_sources(docs_df, weights_df).collect():
        rows_by_source[row.source].append(row)

    sizes = Counter()
    for _, text, source in make_corpus():
        sizes[source] += len(text.split())
    for source, target in compute_capped_targets(
        sizes, dict(weights_df.collect())
    ).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 and row.copies <= 3
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_mix_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    def run_mix(rows, partitions, seed):
        docs_df = table(spark, rows, DOCUMENTS_SCHEMA, partitions)
        return collect_by_key(
            mix_sources(docs_df, cyclic_weights(docs_df, [1, 2]), seed=seed)
        )

    assert (
        run_mix(make_corpus(), 1, seed=0)
        == run_mix(make_corpus()[::-1], 5, seed=0)
        != run_mix(make_corpus(), 1, seed=1)
    )


def test_handles_missing_and_infeasible_weights(spark):
    rows = [
        (1, "a\x0bb\u00a0c", "x"),
        (2, "d " * 20, "unlisted"),
        (3, None, "blank"),
        (4, "e", "zero"),
    ]
    weights_df = table(
        spark,
        [("x", 1.0), ("blank", 5.0), ("zero", 0.0), ("absent", 9.0), ("x", None)],
        WEIGHTS_SCHEMA,
    )
    actual = collect_by_key(
        mix_sources(table(spark, rows, DOCUMENTS_SCHEMA), weights_df)
    )
    assert [
        (actual[n].size, actual[n].target, actual[n].taken) for n in (1, 2, 3, 4)
    ] == [
        (2, 6, 6),
        (20, 0, 0),
        (0, 0, 0),
        (1, 0, 0),
    ]


def test_repeats_documents_according_to_copy_counts(spark):
    rows = [
        (*row, "long" if row[0] == 9006 else None) for row in make_edge_case_documents()
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    mix_df = mix_sources(docs_df, cyclic_weights(docs_df, [1]))
    repeated_df = repeat_documents(docs_df, mix_df)
    assert repeated_df.columns == docs_df.columns
    assert set(collect_by_key(mix_df)) == set(get_texts_by_id(rows))
    expected_counts = Counter(dict(mix_df.select("doc_id", "copies").collect()))
    assert Counter(row.doc_id for row in repeated_df.collect()) == expected_counts


def test_handles_empty_input(spark):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(docs_df, cyclic_weights(docs_df, [1])).collect() == []
