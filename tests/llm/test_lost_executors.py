"""Tests that results are unchanged when shuffle output is lost and has to be recomputed."""

from showbill.llm import jobs
from tests.support.losses import losing_shuffles
from tests.support.tables import count_rows


def test_job_results_are_unchanged_after_shuffle_loss(spark, data_dir, target):
    docs_df = jobs.read_table(spark, str(data_dir / "sf0.001"), "documents")
    docs_df.repartition(4).write.parquet(f"{target}/documents.parquet")
    jobs_under_test = (
        jobs.find_exact_duplicates,
        jobs.remove_repeated_windows,
        jobs.mix_sources,
        jobs.pack_documents,
    )
    expected = [count_rows(job(spark, target)) for job in jobs_under_test]
    with losing_shuffles(spark):
        assert [count_rows(job(spark, target)) for job in jobs_under_test] == expected
