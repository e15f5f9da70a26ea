import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from showbill.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.samples import (
    LOWER_ASCII,
    get_texts_by_id,
    collect_by_key,
    make_edge_case_documents,
    get_executed_plan,
    table,
)

pytestmark = pytest.mark.side_by_side

TEXTS = ["Hot", "hot", "HOT", "cold", "Éa", "éa", "ÉA", "hot ", "hat"]
ROWS = [
    (doc_id, TEXTS[doc_id % len(TEXTS)]) for doc_id in range(200)
] + make_edge_case_documents()


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in get_texts_by_id(rows).items():
        groups[text.translate(LOWER_ASCII)].append(doc_id)
    return {
        doc_id: (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


@pytest.mark.parametrize("partitions_per_salt", [1, 2, 8])
def test_duplicate_groups_are_independent_of_salting(spark, partitions_per_salt):
    actual_df = exact_duplicates(
        table(spark, ROWS, partitions=7), partitions_per_salt=partitions_per_salt
    )
    assert collect_by_key(actual_df) == expected_groups(ROWS)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = ROWS[:200]
    actual_df = exact_duplicates(
        table(spark, rows, partitions=7),
        digest=lambda text: F.lit("same"),
        partitions_per_salt=2,
    )
    assert {key: row[:4] for key, row in collect_by_key(actual_df).items()} == {
        key: row[:4] for key, row in expected_groups(rows).items()
    }


def test_plan_has_one_scan_and_no_python_udfs(spark, target):
    table(spark, ROWS[:200]).write.parquet(f"{target}/documents")
    plan = get_executed_plan(
        exact_duplicates(spark.read.parquet(f"{target}/documents"))
    )
    assert plan.count("FileScan") == 1
    assert "partial_collect_list" in plan
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_deduplication_keeps_canonical_rows_with_all_columns(spark):
    docs_df = table(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_by_key(deduplicated_df)) == {
        row[1] for row in expected_groups(ROWS).values()
    }


def test_handles_empty_input(spark):
    assert exact_duplicates(table(spark, [])).collect() == []
