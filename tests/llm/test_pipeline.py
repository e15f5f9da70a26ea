"""End-to-end pipeline tests on a synthetic corpus with made-up toxic terms."""

from collections import Counter

import pytest

import corpus_pipeline
from showbill.sources.scratch import materialize
from tests.llm.samples import make_edge_case_documents, prose, table

pytestmark = pytest.mark.side_by_side

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def write_corpus(spark, output_dir, rows, labels):
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, target):
    toxic_ids = set(range(0, 200, 5))
    texts = [(n, prose(n, 40) + " snerk dolt" * (n in toxic_ids)) for n in range(200)]
    texts += [
        (300, "A copy"),
        (301, "a COPY"),
        (302, prose(1, 40).replace(" ", "\n")),
        *make_edge_case_documents(),
    ]
    rows = [
        (doc_id, text, [None, "a", "b"][(doc_id or 0) % 3]) for doc_id, text in texts
    ]
    docs_df = write_corpus(
        spark, target, rows, [(n, int(n in toxic_ids)) for n in range(150)]
    )

    stage_counts = [Counter({doc_id for doc_id, _ in texts} - {None})]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, target))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        stage_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    dropped_ids = [
        set(before - after) for before, after in zip(stage_counts[:3], stage_counts[1:])
    ]
    assert dropped_ids == [toxic_ids, {300, 9001, -(2**63)}, {302, 9003}]
    assert (
        set(stage_counts[4]) < set(stage_counts[3])
        and max(stage_counts[4].values()) == 3
    )

    pieces = corpus_pipeline.run(spark, target).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == stage_counts[4]
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)


def test_handles_empty_corpus(spark, target):
    write_corpus(spark, target, [], [])
    assert corpus_pipeline.run(spark, target).collect() == []
