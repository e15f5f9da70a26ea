"""Results stay correct when shuffle output is lost and has to be recomputed."""

from showbill.plans.catalog import discover_jobs
from tests.support.losses import losing_shuffles
from tests.support.tables import count_rows, get_expected_row_counts


def test_salted_windowed_numbering_and_iterative_jobs_tolerate_shuffle_loss(
    spark, splitting_spark, messy_dir
):
    with losing_shuffles(spark):
        for name in (
            "book_tickets",
            "running_order",
            "key_performances",
            "customer_identities",
        ):
            assert count_rows(
                discover_jobs()[name](splitting_spark, messy_dir)
            ) == get_expected_row_counts(name, messy_dir)
