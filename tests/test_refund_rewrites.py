"""A batch that refunds many gigs rewrites the tickets without shuffling them."""

from collections import Counter

from showbill.plans import streams
from tests.support.sample import TABLES, ZOE
from tests.support.tables import append_rows, at, count_rows
from tests.support.writes import watching_writes


def test_large_refund_batch_does_not_shuffle_stored_tickets(spark, folder_of, target):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    gigids = range(1, 301)
    start = at("2024-01-01 20:00")
    source = folder_of(
        venue=TABLES["venue"],
        act=TABLES["act"],
        gig=[(gigid, 1, "Gig", start, "GoingAhead") for gigid in gigids],
        act_gig=[(1, gigid, 0, start, 60) for gigid in gigids],
        ticket=[(gigid, gigid, "A", 10, *ZOE) for gigid in gigids],
        cancel_request=[(gigid, gigid, "Alpha", None) for gigid in gigids[:250]],
    )
    append_rows(
        source, "ticket", [(1000 + gigid, gigid, "A", 10, *ZOE) for gigid in gigids]
    )
    with watching_writes() as writes:
        state_counts = count_rows(
            streams.stream_replay_calls(session, source, target, batches=1),
            "gigstatus",
            "sold",
            "income",
        )

    assert state_counts == Counter(
        {("Cancelled", 2, 0): 250, ("GoingAhead", 2, 20): 50}
    )
    for table, expected_count in {"ticket": 600, "refund_emails": 500}.items():
        [write] = [
            write for write in writes if write.path.startswith(f"{target}/{table}/")
        ]
        assert write.rows == expected_count
        assert (
            "hashpartitioning" not in write.plan
            and "rangepartitioning" not in write.plan
        )
