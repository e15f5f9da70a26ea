"""Bulk loads and upserts from the text feed, validated against the declared constraints."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.distributed.groups import top_n_per_group
from showbill.distributed.joins import skew_join
from showbill.model import CHILD_TABLES, PRIMARY_KEYS, STORED_TABLES
from showbill.operators.change import ChangeSet
from showbill.sources import feed
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

OUTCOMES = "import_outcomes"
QUARANTINE = "import_quarantine"

_QUARANTINE_COLUMNS = ("lineid", "tablename", "payload", "outcome")


def get_stored_ids(t: Tables, tables: Iterable[str]) -> DataFrame:
    """Return `(tablename, id)` for every stored row of the given tables, which must have primary keys."""
    ids = [
        t[table].select(
            F.lit(table).alias("tablename"), F.col(PRIMARY_KEYS[table]).alias("id")
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, ids)


def import_rows(t: Tables, lines: DataFrame) -> ChangeSet:
    """Append every line that meets all constraints, and quarantine the rest.

    If several valid lines share an id, the first is loaded. A parent row may appear after its children.
    """
    validated = materialize(_validate_and_extract_ids(lines))
    valid_lines = validated.where(F.col("outcome").isNull())
    rejections = (
        validated.select("lineid", "outcome")
        .dropna()
        .unionByName(
            _find_duplicate_lines(t, valid_lines).withColumn(
                "outcome", F.lit(outcomes.DUPLICATE_KEY)
            )
        )
        .unionByName(
            _find_orphan_lines(t, valid_lines).withColumn(
                "outcome", F.lit(outcomes.MISSING_PARENT)
            )
        )
    )
    line_outcomes = materialize(
        lines.join(rejections, "lineid", "left").fillna({"outcome": outcomes.LOADED})
    )

    is_loaded = F.col("outcome") == outcomes.LOADED
    loaded = feed.split_fields(line_outcomes.where(is_loaded))
    return ChangeSet(
        added={
            table: loaded.where(F.col("tablename") == table).select(
                feed.parse_columns(table)
            )
            for table in STORED_TABLES
        },
        records={
            OUTCOMES: line_outcomes.select("lineid", "tablename", "outcome"),
            QUARANTINE: line_outcomes.where(~is_loaded).select(*_QUARANTINE_COLUMNS),
        },
    )


def _validate_and_extract_ids(lines: DataFrame) -> DataFrame:
    """Return each line's row-level error as `outcome`, its `id`, and its foreign keys named after their parent tables."""

    def extract_key(key_table: str, tables: list[str]) -> Column:
        return feed.by_table(
            lambda table: feed.value(table, PRIMARY_KEYS[key_table]), tables
        )

    is_known_table = F.col("tablename").isin(*STORED_TABLES)
    return feed.split_fields(lines).select(
        "lineid",
        "tablename",
        F.when(is_known_table, feed.by_table(feed.fault, STORED_TABLES))
        .otherwise(outcomes.MALFORMED)
        .alias("outcome"),
        F.coalesce(*[extract_key(table, [table]) for table in PRIMARY_KEYS]).alias(
            "id"
        ),
        *[
            extract_key(parent, children).alias(parent)
            for parent, children in CHILD_TABLES.items()
        ],
    )


def _find_duplicate_lines(t: Tables, valid_lines: DataFrame) -> DataFrame:
    keyed_lines = valid_lines.dropna(subset="id")
    first_per_key = keyed_lines.groupBy("tablename", "id").agg(
        F.min("lineid").alias("lineid")
    )
    new_keys = first_per_key.join(
        get_stored_ids(t, PRIMARY_KEYS), ["tablename", "id"], "left_anti"
    )
    return keyed_lines.select("lineid").join(new_keys, "lineid", "left_anti")


def _find_orphan_lines(t: Tables, valid_lines: DataFrame) -> DataFrame:
    # A valid line is either loaded or duplicates an existing id, so either way its id satisfies a foreign key.
    incoming_parents = (
        valid_lines.where(F.col("tablename").isin(*CHILD_TABLES))
        .select("tablename", "id")
        .distinct()
    )
    foreign_keys = valid_lines.unpivot(
        "lineid", list(CHILD_TABLES), "tablename", "id"
    ).dropna()
    orphans = skew_join(
        foreign_keys,
        get_stored_ids(t, CHILD_TABLES).unionByName(incoming_parents),
        ["tablename", "id"],
        "left_anti",
    )
    return orphans.select("lineid").distinct()


def _validate_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse one table's lines into typed columns, with `outcome` set to the validation error or null."""
    table_lines = feed.split_fields(lines.where(F.col("tablename") == table))
    return table_lines.select(
        *lines.columns, feed.fault(table).alias("outcome"), *feed.parse_columns(table)
    )


def _get_latest_valid_rows(
    validated: DataFrame, table: str, keys: list[str]
) -> DataFrame:
    valid_lines = validated.where(F.col("outcome").isNull())
    return top_n_per_group(valid_lines, keys, [F.desc("lineid")], 1, "recency").select(
        *STORED_TABLES[table]
    )


def _select_quarantined_lines(validated: DataFrame) -> DataFrame:
    return validated.dropna(subset="outcome").select(*_QUARANTINE_COLUMNS)


def upsert_tickets(t: Tables, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest valid line per ticket id, returning the merged table and the quarantined lines.

    Each ticket's `effect` is `inserted`, `updated` or `unchanged`.
    """
    validated = materialize(_validate_lines(lines, "ticket"))
    attributes = F.struct(
        *[column for column in STORED_TABLES["ticket"] if column != "ticketid"]
    )
    incoming = _get_latest_valid_rows(validated, "ticket", ["ticketid"]).select(
        "ticketid", attributes.alias("new")
    )
    # Join only the ids to the full table. If they are small enough to broadcast, the table is not shuffled.
    incoming_ids = materialize(incoming.select("ticketid"))
    unchanged = t.ticket.join(incoming_ids, "ticketid", "left_anti").withColumn(
        "effect", F.lit("unchanged")
    )
    existing = t.ticket.join(incoming_ids, "ticketid", "left_semi").select(
        "ticketid", attributes.alias("old")
    )

    joined = existing.join(incoming, "ticketid", "full")
    old, new = F.col("old"), F.col("new")
    effect = (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        "ticketid", F.coalesce("new", "old").alias("now"), effect.alias("effect")
    )
    return unchanged.unionByName(
        merged.select("ticketid", "now.*", "effect")
    ), _select_quarantined_lines(validated)


def upsert_prices(t: Tables, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest valid line per gig and price type, returning the merged price list and the quarantined lines.

    An incoming line replaces all stored rows with its key. Each row's `effect` is `inserted`, `replaced` or `kept`.
    """
    gigs = t.gig.select("gigid", F.lit(True).alias("gig_exists"))
    validated = skew_join(_validate_lines(lines, "gig_ticket"), gigs, "gigid", "left")
    outcome = F.coalesce(
        "outcome", F.when(F.col("gig_exists").isNull(), outcomes.MISSING_PARENT)
    )
    validated = materialize(validated.withColumn("outcome", outcome))

    merge_keys = ["gigid", "pricetype"]
    incoming = _get_latest_valid_rows(validated, "gig_ticket", merge_keys)
    unchanged = skew_join(t.gig_ticket, incoming, merge_keys, "left_anti").withColumn(
        "effect", F.lit("kept")
    )
    existing_keys = (
        t.gig_ticket.select(merge_keys)
        .distinct()
        .withColumn("effect", F.lit("replaced"))
    )
    upserted = incoming.join(existing_keys, merge_keys, "left").fillna(
        {"effect": "inserted"}
    )
    return unchanged.unionByName(upserted), _select_quarantined_lines(validated)
