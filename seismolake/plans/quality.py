"""Health checks of the stored table, alone and against the publication log.

Per-event and per-day statistics are aggregated before any join, so the joins pair one row per
key on the smaller side; adaptive execution splits a hot key on the larger side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.columns import epoch_ms_to_timestamp
from seismolake.schemas import CURATED_COLUMNS
from seismolake.session import configure
from seismolake.sources.tables import read_table


def events_on_several_days(stored: DataFrame) -> DataFrame:
    """Events stored under two or more event days, with those days and their row count."""
    return (
        stored.groupBy("event_id")
        .agg(F.sort_array(F.collect_set("dt")).alias("days"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("days") >= 2)
    )


def stale_rows(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Stored rows older than the newest version the feed has published for their event."""
    newest = log.groupBy("event_id").agg(
        F.max(epoch_ms_to_timestamp("feature.properties.updated")).alias("latest_updated")
    )
    return (
        stored.where(F.col("updated_time").isNotNull())
        .join(newest, "event_id")
        .where(F.col("latest_updated") > F.col("updated_time"))
        .select("event_id", "dt", F.col("updated_time").alias("stored_updated"), "latest_updated")
    )


def null_version_holders(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Events held by a stored row without a version, with what the feed has published for them."""
    held = (
        stored.where(F.col("updated_time").isNull())
        .groupBy("event_id")
        .agg(F.sort_array(F.collect_set("dt")).alias("stored_days"))
    )
    feed = log.groupBy("event_id").agg(
        F.count_distinct("feature.properties.updated").alias("feed_versions"),
        F.max("published_time").alias("last_published"),
    )
    return held.join(feed, "event_id", "left").select(
        "event_id",
        "stored_days",
        F.coalesce("feed_versions", F.lit(0)).cast("bigint").alias("feed_versions"),
        "last_published",
    )


def partition_stats(stored: DataFrame) -> DataFrame:
    """Per event day: rows, distinct events, repeated rows, rows without a version, moved events."""
    per_day = stored.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("events"),
        F.count_if(F.col("updated_time").isNull()).alias("null_versions"),
    )
    distinct_rows = (
        stored.groupBy(*CURATED_COLUMNS).count().groupBy("dt").agg(F.count(F.lit(1)).alias("_distinct"))
    )
    event_days = stored.select("event_id", "dt").distinct()
    moved = (
        event_days.groupBy("event_id").agg(F.count(F.lit(1)).alias("_days")).where(F.col("_days") >= 2)
    )
    moved_per_day = (
        event_days.join(moved, "event_id", "left_semi").groupBy("dt").agg(F.count(F.lit(1)).alias("_moved"))
    )
    return (
        per_day.join(distinct_rows, "dt")
        .join(moved_per_day, "dt", "left")
        .select(
            "dt",
            "rows",
            "events",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            F.col("null_versions").cast("bigint").alias("null_versions"),
            F.coalesce("_moved", F.lit(0)).cast("bigint").alias("moved_events"),
        )
    )


# Jobs over a folder of lake tables.


def cross_day_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored in more than one event day."""
    configure(spark)
    return events_on_several_days(read_table(spark, folder, "quakes"))


def stale_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows the feed has since superseded."""
    configure(spark)
    return stale_rows(read_table(spark, folder, "quakes"), read_table(spark, folder, "feed_revisions"))


def null_version_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events held by a row without a version."""
    configure(spark)
    return null_version_holders(
        read_table(spark, folder, "quakes"), read_table(spark, folder, "feed_revisions")
    )


def stored_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Health figures of every stored event day."""
    configure(spark)
    return partition_stats(read_table(spark, folder, "quakes"))


# Reference SQL (DuckDB dialect, tables as views under their names).

CROSS_DAY_DUPLICATES_SQL = """
SELECT event_id, list_sort(list_distinct(list(dt))) AS days, count(*) AS rows
FROM quakes GROUP BY event_id HAVING count(DISTINCT dt) >= 2
"""

STALE_STORED_ROWS_SQL = """
SELECT q.event_id, q.dt, q.updated_time AS stored_updated, f.latest_updated
FROM quakes q JOIN (
  SELECT event_id, max(make_timestamptz(feature.properties.updated * 1000)) AS latest_updated
  FROM feed_revisions GROUP BY event_id) f USING (event_id)
WHERE q.updated_time IS NOT NULL AND f.latest_updated > q.updated_time
"""

NULL_VERSION_EVENTS_SQL = """
SELECT h.event_id, h.stored_days, coalesce(f.feed_versions, 0) AS feed_versions, f.last_published
FROM (SELECT event_id, list_sort(list_distinct(list(dt))) AS stored_days FROM quakes
      WHERE updated_time IS NULL GROUP BY event_id) h
LEFT JOIN (SELECT event_id, count(DISTINCT feature.properties.updated) AS feed_versions,
                  max(published_time) AS last_published FROM feed_revisions GROUP BY event_id) f
USING (event_id)
"""

STORED_PARTITION_STATS_SQL = """
WITH moved AS (SELECT event_id FROM quakes GROUP BY event_id HAVING count(DISTINCT dt) >= 2)
SELECT dt, count(*) AS rows, count(DISTINCT event_id) AS events,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quakes q2 WHERE q2.dt = q.dt)) AS repeated_rows,
       count(*) FILTER (WHERE updated_time IS NULL) AS null_versions,
       count(DISTINCT event_id) FILTER (WHERE event_id IN (SELECT event_id FROM moved)) AS moved_events
FROM quakes q GROUP BY dt
"""
