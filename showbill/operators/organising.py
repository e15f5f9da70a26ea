"""Gig creation. Requests are atomic: the gig, its price and its line-up are inserted together or not at all."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.distributed.joins import skew_join
from showbill.functions.clock import plus_minutes
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules
from showbill.model import ADULT, GOING_AHEAD, RUNNING_ORDER, SCHEMAS, STORED_TABLES
from showbill.operators.change import ChangeSet
from showbill.operators.ids import get_max_id, assign_ids_after
from showbill.operators.lookups import resolve_venues
from showbill.sources.tables import Tables

OUTCOMES = "organise_outcomes"


def is_created() -> Column:
    return F.col("outcome") == outcomes.CREATED


def _gig_start() -> Column:
    """Return the start time of the first line-up entry as submitted, even if another entry starts earlier."""
    return F.get("lineup", 0)["ontime"]


def _meets_column_constraints() -> Column:
    """Check that every value in a request meets the constraints of its target column."""

    def is_valid_entry(entry: Column) -> Column:
        fields = ("actid", "actfee", "ontime", "duration")
        return reduce(
            and_,
            [STORED_TABLES["act_gig"][name].accepts(entry[name]) for name in fields],
        )

    return (
        STORED_TABLES["gig"]["gigtitle"].accepts(F.col("gigtitle"))
        & STORED_TABLES["gig_ticket"]["cost"].accepts(F.col("adult_price"))
        & _gig_start().isNotNull()
        & F.forall("lineup", is_valid_entry)
    )


def _first_violation(rules: ScheduleRules) -> Column:
    """Return the first rule a request's line-up violates. The line-up is an array column, so no shuffle is needed."""

    def make_state(end: Column, violation: Column) -> Column:
        return F.struct(end.alias("end"), violation.alias("breach"))

    def update_state(acc: Column, entry: Column) -> Column:
        violation = rules.first_breach(acc["end"], entry["ontime"], entry["duration"])
        return make_state(
            plus_minutes(entry["ontime"], entry["duration"]),
            F.coalesce(acc["breach"], violation),
        )

    sorted_lineup = F.sort_array(
        F.transform(
            "lineup",
            lambda e: F.struct(*[e[name].alias(name) for name in RUNNING_ORDER]),
        )
    )
    return F.aggregate(
        sorted_lineup,
        make_state(_gig_start(), F.lit(None).cast("string")),
        update_state,
    )["breach"]


def decide_organise_requests(
    t: Tables,
    requests: DataFrame,
    rules: ScheduleRules = DEFAULT_RULES,
    last_gigid: int | None = None,
) -> DataFrame:
    """Return each request with its `outcome` and, if accepted, the new `gigid`, `venueid` and `gigdate`.

    New ids start after `last_gigid`, which defaults to the highest stored id. Conflicts between gigs are not checked.
    """
    requested_acts = requests.select("seq", F.explode("lineup.actid").alias("actid"))
    unknown_act_counts = (
        skew_join(requested_acts, t.act, "actid", "left_anti")
        .groupBy("seq")
        .agg(F.count("*").alias("strangers"))
    )
    outcome = (
        F.when(F.col("venueid").isNull(), outcomes.VENUE_NOT_FOUND)
        .when(
            ~_meets_column_constraints() | (F.col("strangers") > 0),
            outcomes.INVALID_REQUEST,
        )
        .otherwise(F.coalesce(_first_violation(rules), F.lit(outcomes.CREATED)))
    )
    decisions = resolve_venues(t, requests).join(unknown_act_counts, "seq", "left")
    decisions = decisions.select(
        "seq", outcome.alias("outcome"), "venueid", "gigtitle", "adult_price", "lineup"
    )

    last_gigid = get_max_id(t.gig, "gigid") if last_gigid is None else last_gigid
    with_ids = assign_ids_after(last_gigid, decisions, "gigid", is_created())
    return with_ids.withColumns(
        {
            "venueid": F.when(is_created(), F.col("venueid")),
            "gigdate": F.when(is_created(), _gig_start()),
        }
    )


def build_new_gigs(decisions: DataFrame) -> DataFrame:
    """Build one gig row per accepted request."""
    return decisions.where(is_created()).withColumn("gigstatus", F.lit(GOING_AHEAD))


def build_new_prices(decisions: DataFrame) -> DataFrame:
    """Build one adult price row per accepted request."""
    return decisions.where(is_created()).withColumns(
        {"pricetype": F.lit(ADULT), "cost": F.col("adult_price")}
    )


def build_new_performances(decisions: DataFrame) -> DataFrame:
    """Build one row per accepted line-up entry, with its 1-based position as `entry_no`."""
    entries = decisions.where(is_created()).select(
        "gigid", F.posexplode("lineup").alias("index", "entry")
    )
    return entries.select("gigid", "entry.*", (F.col("index") + 1).alias("entry_no"))


def build_new_rows(decisions: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to insert for the accepted requests, keyed by table name."""
    inserts = {
        "gig": build_new_gigs(decisions),
        "gig_ticket": build_new_prices(decisions),
        "act_gig": build_new_performances(decisions),
    }
    return {table: df.select(SCHEMAS[table].names) for table, df in inserts.items()}


def organise_gigs(
    t: Tables,
    requests: DataFrame,
    rules: ScheduleRules = DEFAULT_RULES,
    last_gigid: int | None = None,
) -> ChangeSet:
    """Create every requested gig whose values and schedule are valid."""
    decisions = decide_organise_requests(t, requests, rules, last_gigid)
    return ChangeSet(
        added=build_new_rows(decisions),
        records={
            OUTCOMES: decisions.select("seq", "outcome", "gigid", "venueid", "gigdate")
        },
    )


def _append_organised_rows(table: str, t: Tables, requests: DataFrame) -> DataFrame:
    return t[table].unionByName(
        build_new_rows(decide_organise_requests(t, requests))[table]
    )


def insert_gigs(t: Tables, requests: DataFrame) -> DataFrame:
    """Return the gig table with the accepted requests' gigs appended."""
    return _append_organised_rows("gig", t, requests)


def insert_prices(t: Tables, requests: DataFrame) -> DataFrame:
    """Return the price list with the accepted requests' adult prices appended."""
    return _append_organised_rows("gig_ticket", t, requests)


def insert_performances(t: Tables, requests: DataFrame) -> DataFrame:
    """Return the performances with the accepted requests' line-ups appended."""
    return _append_organised_rows("act_gig", t, requests)
