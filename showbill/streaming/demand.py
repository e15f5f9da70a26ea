"""Ingestion and aggregation of the raw booking request stream.

Requests may be delivered twice or arrive days late, but each must be counted exactly once. These streams therefore
keep every `seq` in state and use no watermark: a late request updates the row that it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from showbill import outcomes
from showbill.distributed.joins import matching, shuffle_partitions, skew_join
from showbill.functions.clock import floor_to_minutes
from showbill.functions.exact import or_zero
from showbill.model import CUSTOMER, SCHEMAS, STORED_TABLES
from showbill.operators.lookups import get_list_prices
from showbill.sources.scratch import materialize
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import Tables
from showbill.streaming.sink import (
    Output,
    Update,
    start,
    start_applying,
    start_upserting,
)

HOURLY_DEMAND = Output(
    "hourly_demand",
    "gigid long, hour_start timestamp_ntz, requests long, priced long, list_value long",
    keys=("gigid", "hour_start"),
    indexed_by="gigid",
)
RUSHES = Output(
    "rushes",
    "gigid long, window_start timestamp_ntz, requests long, first_seq long",
    keys=("gigid", "window_start"),
)

LANDED_FOLDER = "landed"
CLEAN_TABLE, QUARANTINE = "clean", "quarantine"


def _deduplicate_dated_calls(requests: DataFrame, *columns: str) -> DataFrame:
    """Drop requests with a null gig or timestamp and deduplicate the rest by `seq`."""
    valid_requests = requests.dropna(subset=["gigid", "requested_at"])
    return valid_requests.select(
        "seq", "gigid", "requested_at", *columns
    ).dropDuplicates(["seq"])


def start_ingesting(
    requests: DataFrame,
    target: str,
    every: str | None = None,
    *,
    files_per_day: int = 64,
) -> StreamingQuery:
    """Start a query that writes valid requests to a table partitioned by day and quarantines the rest.

    Both tables share one exactly-once Spark file sink, so the source is read once and a batch commits to both or
    neither. A batch adds at most `files_per_day` files to a directory, regardless of the number of state partitions.
    """
    required_columns = [F.col(column) for column in SCHEMAS["booking_request"].names]
    length_violations = [
        STORED_TABLES["ticket"][column].too_long(F.col(column))
        for column in ("pricetype", *CUSTOMER)
    ]
    validation_result = F.coalesce(
        *[F.when(column.isNull(), outcomes.NULL_VALUE) for column in required_columns],
        *[F.when(is_too_long, outcomes.TOO_LONG) for is_too_long in length_violations],
        F.lit(outcomes.CLEAN),
    )
    is_valid = F.col("verdict") == outcomes.CLEAN
    partition_columns = {
        "table": F.when(is_valid, CLEAN_TABLE).otherwise(QUARANTINE),
        "request_date": F.when(is_valid, F.col("requested_at").cast("date")),
    }
    validated = (
        requests.dropDuplicates(["seq"])
        .withColumn("verdict", validation_result)
        .withColumns(partition_columns)
    )
    if files_per_day < shuffle_partitions(requests):
        validated = validated.repartition(
            *partition_columns, F.pmod(F.xxhash64("seq"), F.lit(files_per_day))
        )
    writer = (
        validated.writeStream.format("parquet")
        .option("path", f"{target}/{LANDED_FOLDER}")
        .partitionBy(*partition_columns)
    )
    return start(writer, requests.sparkSession, f"{target}/_checkpoint", every)


def read_valid_calls(spark: SparkSession, target: str) -> DataFrame:
    """Read the valid ingested requests. Filtering on `request_date` enables partition pruning."""
    return _read_landed_table(spark, target, CLEAN_TABLE)


def read_quarantined_calls(spark: SparkSession, target: str) -> DataFrame:
    """Read the quarantined requests, each with its `verdict` and `request_date`."""
    return _read_landed_table(spark, target, QUARANTINE).withColumn(
        "request_date", F.col("requested_at").cast("date")
    )


def _read_landed_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read a table from the sink's root, so Spark uses the metadata log and skips files left by failed batches."""
    schema = StructType(list(SCHEMAS["booking_request"]))
    schema.add("verdict", "string").add("table", "string").add("request_date", "date")
    return (
        spark.read.schema(schema)
        .parquet(f"{target}/{LANDED_FOLDER}")
        .where(F.col("table") == table)
        .drop("table")
    )


def start_hourly_demand(
    t: Tables, requests: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the request count and list value per gig and hour in `HOURLY_DEMAND`.

    Requests are aggregated before the price join, so a gig can become a hot key at any time without causing skew.
    """
    group_keys = list(HOURLY_DEMAND.keys)

    def process_batch(batch: DataFrame, snapshot: Snapshot) -> Update:
        hourly_requests = batch.withColumn(
            "hour_start", floor_to_minutes(F.col("requested_at"), 60)
        )
        counts = materialize(
            hourly_requests.groupBy(*group_keys, "pricetype").agg(
                F.count("*").alias("requests")
            )
        )
        prices = get_list_prices(
            t.narrow(
                gig_ticket=matching(t.gig_ticket, counts.select("gigid").distinct())
            )
        )
        list_value = F.col("requests") * F.col("list_price")
        batch_totals = skew_join(counts, prices, ["gigid", "pricetype"], "left").select(
            *group_keys,
            "requests",
            F.when(list_value.isNotNull(), F.col("requests")).alias("priced"),
            list_value.alias("list_value"),
        )
        prior_totals = HOURLY_DEMAND.read(
            snapshot, only=counts.select(group_keys).distinct()
        )
        sums = [
            or_zero(F.sum(column)).alias(column)
            for column in ("requests", "priced", "list_value")
        ]
        return Update(
            {
                HOURLY_DEMAND: batch_totals.unionByName(prior_totals)
                .groupBy(group_keys)
                .agg(*sums)
            }
        )

    return start_applying(
        _deduplicate_dated_calls(requests, "pricetype"), target, process_batch, every
    )


def start_rush_alerts(
    requests: DataFrame,
    target: str,
    every: str | None = None,
    *,
    min_requests: int = 10,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Start a query that upserts a `RUSHES` alert for each gig and sliding window that reaches `min_requests`."""
    window_counts = (
        _deduplicate_dated_calls(requests)
        .groupBy("gigid", F.window("requested_at", length, slide))
        .agg(F.count("*").alias("requests"), F.min("seq").alias("first_seq"))
    )
    alerts = window_counts.where(F.col("requests") >= min_requests).withColumn(
        "window_start", F.col("window.start")
    )
    return start_upserting(alerts, target, RUSHES, every)
