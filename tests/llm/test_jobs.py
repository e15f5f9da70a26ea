"""End-to-end tests of the jobs on the generated corpus."""

from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest

from showbill import cli
from showbill.llm import jobs, plain_sql
from showbill.sources.snapshots import Snapshot

pytestmark = pytest.mark.side_by_side


def test_job_runs_from_cli(spark, data_dir, target):
    options = ["--rules", "block *", "allow org", "--target", target, "--show", "0"]
    cli.main(
        ["judge_page_urls", str(data_dir / "sf0.001"), *options],
        {job.__name__: job for job in jobs.JOBS},
    )
    verdicts = Snapshot.current(spark, target).read("judge_page_urls").collect()
    assert {(row.host.endswith(".org"), row.verdict) for row in verdicts} == {
        (True, "allow"),
        (False, "block"),
    }


@pytest.mark.parametrize(
    ("job", "sql", "scale"),
    [
        pytest.param(jobs.judge_page_urls, plain_sql.URL_VERDICTS, "sf0.1", id="urls"),
        pytest.param(
            jobs.find_exact_duplicates,
            plain_sql.EXACT_DUPLICATE_GROUPS,
            "sf0.01",
            id="copies",
        ),
        pytest.param(
            jobs.remove_repeated_windows,
            plain_sql.TEXTS_WITHOUT_REPEATED_WINDOWS,
            "sf0.001",
            id="windows",
        ),
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql, scale):
    connection = duckdb.connect(config={"threads": 2})
    for name in ("pages", "documents"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{data_dir / scale / name}.parquet'"
        )
    actual_df = job(spark, str(data_dir / scale))
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected.fetchall())


def test_detects_toxicity_in_holdout_documents(spark, data_dir):
    scores = (
        jobs.score_toxicity(spark, str(data_dir / "sf0.1")).drop("passages").toPandas()
    )
    assert len(scores) == len(
        pd.read_parquet(data_dir / "sf0.1/documents.parquet", columns=["doc_id"])
    )
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(data_dir / "sf0.1/labels.parquet")
    )
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.9
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.01


def test_holdout_labels_and_extra_columns_do_not_affect_scores(spark, data_dir, target):
    source_dir = str(data_dir / "sf0.01")
    labels_df = jobs.read_table(spark, source_dir, "labels")
    flipped_label = labels_df.toxic.bitwiseXOR(jobs.is_holdout().cast("int"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{target}/labels.parquet"
    )
    jobs.read_table(spark, source_dir, "documents").select(
        "doc_id", "text"
    ).write.parquet(f"{target}/documents.parquet")
    expected_df, actual_df = (
        jobs.score_toxicity(spark, path).select("doc_id", "score")
        for path in (source_dir, target)
    )
    assert dict(actual_df.collect()) == pytest.approx(dict(expected_df.collect()))


def test_neighbour_search_meets_recall_target(spark, data_dir):
    vectors = pd.read_parquet(data_dir / "sf0.1/embeddings.parquet")
    ids = vectors.vec_id.to_numpy()
    matrix = np.stack(vectors.embedding).astype(float)
    ground_truth = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids, matrix)
        if query_id % 20 == 0
        for neighbour_id in ids[
            np.argsort(np.where(ids == query_id, np.inf, -(matrix @ vector)))[:20]
        ]
    }
    actual = (
        jobs.find_neighbours(spark, str(data_dir / "sf0.1"))
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(ground_truth)
    assert len(ground_truth.intersection(map(tuple, actual))) >= 0.9 * len(ground_truth)


def test_chunk_dedup_matches_window_dedup_on_long_passages_without_false_positives(
    spark, data_dir
):
    source_dir = str(data_dir / "sf0.01")
    exact = (
        jobs.remove_repeated_windows(spark, source_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    chunked = (
        jobs.remove_repeated_chunks(spark, source_dir)
        .drop("spans")
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert (chunked.n_removed[exact.n_removed > 300 * exact.n_spans] > 0).all()
    assert (chunked.n_removed[exact.n_removed == 0] == 0).all()
    assert chunked.n_removed.sum() > 0.8 * exact.n_removed.sum()


def test_mixing_preserves_corpus_size_and_packing_is_efficient(spark, data_dir):
    mix = jobs.mix_sources(spark, str(data_dir / "sf0.01")).toPandas()
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        mix["size"].sum()
    )
    assert mix.taken.sum() == pytest.approx(mix["size"].sum(), rel=0.05)
    pieces = jobs.pack_documents(spark, str(data_dir / "sf0.01")).toPandas()
    assert set(pieces.doc_id) == set(mix.doc_id)
    assert (
        pieces.length.sum() > 0.98 * jobs.SEQUENCE_TOKENS * pieces.sequence_id.nunique()
    )
