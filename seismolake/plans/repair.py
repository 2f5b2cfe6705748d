"""Repairs of the stored table that day-wise upserts can't make, and what the raw zone's expiry would lose.

A repair finds the few rows that have to go, rewrites the event days that hold them and leaves
all other days alone. The days' names are all that reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.operators.latest import latest_per_key, version_order
from seismolake.plans.curation import batch_of, new_lake
from seismolake.plans.revisions import deleted_current
from seismolake.schemas import CURATED_COLUMNS
from seismolake.session import configure
from seismolake.sources.tables import read_curated, read_days, read_table, rewrite_days

RAW_LIFETIME_DAYS = 14


def keep_one_row_per_event(spark: SparkSession, table: str) -> list[str]:
    """Leave each event its latest row across all days of the stored table; the days rewritten.

    The greatest version wins, NULL beating every value, then the later event time, then the row
    that is greater in the first column that differs. Equal rows are one. Only events with several
    rows are compared, and only days that lose rows are rewritten, so a second run does nothing.
    """
    stored = read_curated(spark, table)
    repeated = stored.groupBy("event_id").count().where("count > 1").select("event_id").persist()
    rows = stored.join(repeated, "event_id", "left_semi")
    order = [*version_order("updated_time"), F.col("event_time")]
    winners = latest_per_key(rows, "event_id", order, columns=CURATED_COLUMNS).persist()
    try:
        left = winners.groupBy("dt").agg(F.count(F.lit(1)).alias("left"))
        losing = rows.groupBy("dt").count().join(left, "dt", "left").where("count > coalesce(left, 0)")
        days = sorted(r["dt"] for r in losing.select("dt").collect())
        if days:
            others = read_days(spark, table, days).join(repeated, "event_id", "left_anti")
            rewrite_days(spark, others.unionByName(winners.where(F.col("dt").isin(days))), table, days)
        return days
    finally:
        winners.unpersist()
        repeated.unpersist()


def remove_events(spark: SparkSession, table: str, events: DataFrame) -> list[str]:
    """Remove every row of the events named by ``event_id`` from the stored table; the days rewritten."""
    events = events.select("event_id").distinct().persist()
    try:
        losing = read_curated(spark, table).join(events, "event_id", "left_semi").select("dt").distinct()
        days = sorted(r["dt"] for r in losing.collect())
        if days:
            rewrite_days(spark, read_days(spark, table, days).join(events, "event_id", "left_anti"), table, days)
        return days
    finally:
        events.unpersist()


def lost_by_expiry(docs: DataFrame, stored: DataFrame, as_of: str) -> DataFrame:
    """Events whose newest landed version is due to expire and not in the stored table.

    Of the documents landed by ``as_of`` each event's latest version is taken with the document it
    came from last. It is due once that document is 14 days old, and safe if some stored row of the
    event is as new, or has no version.
    """
    now = F.lit(as_of).cast("timestamp")
    expires = F.col("_arrival.modified_time") + F.expr(f"INTERVAL {RAW_LIFETIME_DAYS} DAYS")
    due = (
        batch_of(docs.where(F.col("modified_time") <= now))
        .withColumn("expires_time", expires)
        .where(F.col("expires_time") <= now)
        .select("event_id", "dt", "updated_time", "path", "expires_time")
    )
    held = stored.groupBy("event_id").agg(
        F.bool_or(F.col("updated_time").isNull()).alias("unversioned"), F.max("updated_time").alias("newest")
    )
    safe = F.col("unversioned") | F.coalesce(F.col("newest") >= F.col("updated_time"), F.lit(False))
    return due.join(held, "event_id", "left").where(~F.coalesce(safe, F.lit(False))).select(due.columns)


# Jobs over a folder of lake tables.


def stored_table_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table with one row per event across all days."""
    configure(spark)
    lake = new_lake(spark, read_table(spark, folder, "quakes"), "table-repair")
    keep_one_row_per_event(spark, lake.table)
    return read_curated(spark, lake.table)


def purge_deleted_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table without the events that the feed has since marked deleted."""
    configure(spark)
    lake = new_lake(spark, read_table(spark, folder, "quakes"), "purge-deleted")
    remove_events(spark, lake.table, deleted_current(read_table(spark, folder, "feed_revisions")))
    return read_curated(spark, lake.table)


def raw_expiry_audit(spark: SparkSession, folder: str, as_of: str = "2026-04-12T00:00:00Z") -> DataFrame:
    """Events whose newest landed version would be lost with the raw documents that expire by ``as_of``."""
    configure(spark)
    return lost_by_expiry(read_table(spark, folder, "feed_docs"), read_table(spark, folder, "quakes"), as_of)


# Reference SQL (DuckDB dialect): one row per event, and the table without deleted events.
STORED_TABLE_REPAIR_SQL = """
SELECT event_id, event_time, updated_time, mag, magtype, place, longitude, latitude, depth_km, type, tsunami,
       sig, alert, status, url, net, dt
FROM quakes
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY updated_time DESC NULLS FIRST, event_time DESC, mag DESC NULLS LAST, magtype DESC NULLS LAST,
             place DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST, depth_km DESC NULLS LAST,
             type DESC NULLS LAST, tsunami DESC NULLS LAST, sig DESC NULLS LAST, alert DESC NULLS LAST,
             status DESC NULLS LAST, url DESC NULLS LAST, net DESC NULLS LAST, dt DESC
) = 1
"""
PURGE_DELETED_EVENTS_SQL = """
WITH latest AS (
    SELECT event_id, feature.properties.status AS status FROM feed_revisions
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY feature.properties.updated DESC NULLS FIRST, published_time DESC
    ) = 1
)
SELECT event_id, event_time, updated_time, mag, magtype, place, longitude, latitude, depth_km, type, tsunami,
       sig, alert, status, url, net, dt
FROM quakes WHERE event_id NOT IN (SELECT event_id FROM latest WHERE status = 'deleted')
"""
