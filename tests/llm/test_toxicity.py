"""Tests for toxicity scoring and filtering. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from showbill.llm.segments import joint_surprise, maximal_segments, surprise
from showbill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    get_texts_by_id,
    collect_by_key,
    make_edge_case_documents,
    prose,
    table,
)

pytestmark = pytest.mark.side_by_side

LABELS = "doc_id long, toxic int"
INSULTS = ["grub", "blightwort", "snerk", "dolt"]


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for position in rng.sample(range(words), 2 + words // 40):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def make_corpus(doc_ids):
    return [(n, (insulting if n % 6 == 0 else prose)(n, 20 + n % 200)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (n, f"{insulting('original', 300)} harmless zebra {n}")
        for n in range(6000, 7200, 6)
    ]
    rows = make_corpus(range(600)) + near_duplicates
    labels = [(n, int(n % 6 == 0)) for n, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9001, 0),
        (-5, 1),
    ]
    return fit_toxicity(
        table(spark, rows + make_edge_case_documents()), table(spark, labels, LABELS)
    )


def find_max_spans_recursively(scores, start, end):
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *find_max_spans_recursively(scores, start, a),
        (a, b, score),
        *find_max_spans_recursively(scores, b, end),
    ]


def test_maximal_segments_match_recursive_reference():
    rng = random.Random(8)
    for _ in range(500):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 25))]
        assert maximal_segments(np.array(scores, float)) == find_max_spans_recursively(
            scores, 0, len(scores)
        )


def test_false_positive_rate_is_bounded_for_short_and_long_texts():
    rng = np.random.default_rng(9)
    hit = np.log(0.02 / 0.002)
    miss = np.log(0.98 / 0.998)
    for length in (100, 10_000):
        token_scores = np.where(rng.random((400, length)) < 0.002, hit, miss)
        max_scores = [
            max((segment.score for segment in maximal_segments(row)), default=0)
            for row in token_scores
        ]
        assert (
            np.mean(
                [surprise(score, length, -miss) > -np.log(0.05) for score in max_scores]
            )
            <= 0.05
        )
    assert 8 < joint_surprise([8, 8]) < 16


def test_classifies_held_out_documents(spark, model):
    rows = make_corpus(range(1000, 1600))
    scored = collect_by_key(score_toxicity(table(spark, rows), model))
    assert {n for n, row in scored.items() if row.predicted} == {
        n for n, _ in rows if n % 6 == 0
    }


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Dolt, “GRUB” snerk"
    second = "blightworts and a dolt"
    text = f"İ {prose(1, 20_000)} {first}! {prose(2, 20_000)} {second}"
    (row,) = score_toxicity(table(spark, [(1, text)]), model).collect()
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark, model):
    (row,) = score_toxicity(
        table(spark, [(1, f"{prose('original', 300)} harmless zebra")]), model
    ).collect()
    assert row.predicted == 0


def test_edge_case_documents_score_low_and_are_retained(spark, model):
    docs_df = table(spark, [*make_edge_case_documents(), (1, "grub snerk")])
    scored = collect_by_key(score_toxicity(docs_df, model))
    assert all(
        0 <= scored[doc_id].score < 0.5 and not scored[doc_id].passages
        for doc_id in get_texts_by_id(make_edge_case_documents())
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (filtered_df.columns, set(collect_by_key(filtered_df))) == (
        docs_df.columns,
        set(get_texts_by_id(make_edge_case_documents())),
    )


@pytest.mark.parametrize("label", [None, 0, 1])
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, label):
    docs_df = table(spark, make_corpus(range(30)))
    fitted = fit_toxicity(
        docs_df, table(spark, [(n, label) for n in range(30)], LABELS)
    )
    assert [row.predicted for row in score_toxicity(docs_df, fitted).collect()] == [
        0
    ] * 30


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?")]])
def test_handles_input_without_tokens(spark, rows):
    fitted = fit_toxicity(table(spark, rows), table(spark, [(1, 1), (2, 0)], LABELS))
    assert [
        row.predicted for row in score_toxicity(table(spark, rows), fitted).collect()
    ] == [0] * len(rows)
