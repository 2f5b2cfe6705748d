"""Analyses of the curated table: lookbacks, latest events, daily and regional counts.

Each analysis is a DataFrame function of the visible rows. The lookback predicate compares the
partition column with a constant, so the scan reads only the days it needs; top-k queries plan
as a partial and final ``TakeOrderedAndProject``; aggregations are partial before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.columns import magnitude_bucket, region_of, round2
from seismolake.session import configure
from seismolake.sources.tables import read_table, visible_days

# Report day used when a job is not given one.
DEFAULT_AS_OF = "2026-03-07"
RECENT_COLUMNS = ["event_id", "event_time", "mag", "place", "latitude", "longitude", "depth_km", "url"]
STRONG_MAGNITUDE = 5


def recency_order() -> list:
    """Newest event first; ties by id, then the newest version (NULL first), then the later day."""
    return [
        F.col("event_time").desc(),
        F.col("event_id").asc(),
        F.col("updated_time").desc_nulls_first(),
        F.col("dt").desc(),
    ]


def most_recent(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the latest event time, in recency order, with the recent-events columns."""
    return rows.orderBy(*recency_order()).limit(k).select(*RECENT_COLUMNS)


def strong_events(recent: DataFrame) -> DataFrame:
    """Rows of magnitude 5 or more, newest first; a NULL magnitude is not strong."""
    return recent.where(F.col("mag") >= STRONG_MAGNITUDE).orderBy(
        F.col("event_time").desc(), F.col("event_id").asc()
    )


def map_positions(recent: DataFrame) -> DataFrame:
    """Recent rows with coordinates named for a map: lat and lon; NULL coordinates kept."""
    return recent.withColumnsRenamed({"latitude": "lat", "longitude": "lon"}).select(
        "event_id", "event_time", "mag", "place", "lat", "lon", "depth_km", "url"
    )


def headline(recent: DataFrame) -> DataFrame:
    """Count, largest magnitude to 2 places and strong-event count; 0, 0, 0 without rows."""
    agg = recent.agg(
        F.count(F.lit(1)).alias("recent_events"),
        F.max("mag").alias("_max"),
        F.count_if(F.col("mag") >= STRONG_MAGNITUDE).alias("strong_events"),
    )
    return agg.select(
        "recent_events",
        F.when(F.col("recent_events") == 0, F.lit(0.0)).otherwise(round2("_max")).alias("max_mag"),
        F.col("strong_events").cast("bigint").alias("strong_events"),
    )


def daily_counts(rows: DataFrame) -> DataFrame:
    """Rows per event day, days ascending; days without rows have no row."""
    return rows.groupBy("dt").agg(F.count(F.lit(1)).alias("quake_count")).orderBy("dt")


def daily_summary(rows: DataFrame) -> DataFrame:
    """Rows and largest magnitude (2 places) per event day, days ascending."""
    return (
        rows.groupBy("dt")
        .agg(F.count(F.lit(1)).alias("events"), round2(F.max("mag")).alias("max_mag"))
        .orderBy("dt")
    )


def region_day_counts(rows: DataFrame) -> DataFrame:
    """Rows and unrounded largest magnitude per event day and region; a NULL region is a group."""
    return rows.groupBy("dt", region_of("place").alias("region")).agg(
        F.count(F.lit(1)).alias("quake_count"), F.max("mag").alias("max_mag")
    )


def daily_by_region(rows: DataFrame) -> DataFrame:
    """Region counts ordered by day and count descending, then region."""
    return region_day_counts(rows).orderBy(
        F.col("dt").desc(), F.col("quake_count").desc(), F.col("region").asc()
    )


def busiest_regions(rows: DataFrame) -> DataFrame:
    """Per event day, every region whose count equals the day's greatest."""
    counts = region_day_counts(rows)
    day_max = counts.groupBy("dt").agg(F.max("quake_count").alias("_top"))
    return (
        counts.join(day_max, "dt")
        .where(F.col("quake_count") == F.col("_top"))
        .select("dt", "region", "quake_count")
        .orderBy("dt", "region")
    )


def magnitude_histogram(rows: DataFrame) -> DataFrame:
    """Rows per magnitude bucket, buckets ascending; empty buckets have no row."""
    return (
        rows.groupBy(magnitude_bucket("mag").alias("magnitude_bucket"))
        .agg(F.count(F.lit(1)).alias("quake_count"))
        .orderBy("magnitude_bucket")
    )


def greatest_day(table: DataFrame) -> str | None:
    """The latest event day present in a table (one aggregate value)."""
    return table.agg(F.max("dt")).first()[0]


# Jobs over a folder of lake tables.


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "quakes")


def lookback_rows(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored rows visible to a 7-day lookback, all columns unchanged."""
    return visible_days(_stored(spark, folder), as_of, 7)


def recent_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 100 latest events of the last 7 days."""
    return most_recent(visible_days(_stored(spark, folder), as_of, 7), 100)


def recent_events_200(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 200 latest events of the last 7 days, the dashboard's table."""
    return most_recent(visible_days(_stored(spark, folder), as_of, 7), 200)


def strong_recent(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Events of magnitude 5 or more among the 200 latest; the limit comes first."""
    return strong_events(recent_events_200(spark, folder, as_of))


def map_points(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Map positions of the 200 latest events."""
    return map_positions(recent_events_200(spark, folder, as_of))


def headline_metrics(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Headline figures over the 200 latest events."""
    return headline(recent_events_200(spark, folder, as_of))


def daily_counts_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows per event day over the last 30 days."""
    return daily_counts(visible_days(_stored(spark, folder), as_of, 30))


def daily_summary_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count and largest magnitude per event day over the last 7 days."""
    return daily_summary(visible_days(_stored(spark, folder), as_of, 7))


def daily_by_region_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count and largest magnitude per event day and region over the last 30 days."""
    return daily_by_region(visible_days(_stored(spark, folder), as_of, 30))


def magnitude_histogram_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows per magnitude bucket over the last 30 days."""
    return magnitude_histogram(visible_days(_stored(spark, folder), as_of, 30))


def top_region_per_day(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The busiest region of each event day over the last 30 days, ties kept."""
    return busiest_regions(visible_days(_stored(spark, folder), as_of, 30))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs
# return at the default report day.

_VISIBLE_7 = (
    "dt >= greatest(CAST(CAST(DATE '2026-03-07' - INTERVAL 7 DAY AS DATE) AS VARCHAR), '2024-01-01') "
    "AND dt <= '2026-03-07'"
)
_VISIBLE_30 = (
    "dt >= greatest(CAST(CAST(DATE '2026-03-07' - INTERVAL 30 DAY AS DATE) AS VARCHAR), '2024-01-01') "
    "AND dt <= '2026-03-07'"
)
_RECENT_ORDER = "event_time DESC, event_id ASC, updated_time DESC NULLS FIRST, dt DESC"
_REGION = "nullif(regexp_extract(place, '[^,]+$'), '')"

LOOKBACK_ROWS_SQL = f"SELECT * FROM quakes WHERE {_VISIBLE_7}"

RECENT_EVENTS_SQL = f"""
SELECT event_id, event_time, mag, place, latitude, longitude, depth_km, url
FROM quakes WHERE {_VISIBLE_7} ORDER BY {_RECENT_ORDER} LIMIT 100
"""

RECENT_EVENTS_200_SQL = f"""
SELECT event_id, event_time, mag, place, latitude, longitude, depth_km, url
FROM quakes WHERE {_VISIBLE_7} ORDER BY {_RECENT_ORDER} LIMIT 200
"""

STRONG_RECENT_SQL = f"SELECT * FROM ({RECENT_EVENTS_200_SQL}) WHERE mag >= 5"

MAP_POINTS_SQL = f"""
SELECT event_id, event_time, mag, place, latitude AS lat, longitude AS lon, depth_km, url
FROM ({RECENT_EVENTS_200_SQL})
"""

HEADLINE_METRICS_SQL = f"""
SELECT count(*) AS recent_events,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(max(mag), 2) END AS max_mag,
       count(*) FILTER (WHERE mag >= 5) AS strong_events
FROM ({RECENT_EVENTS_200_SQL})
"""

DAILY_COUNTS_SQL = f"SELECT dt, count(*) AS quake_count FROM quakes WHERE {_VISIBLE_30} GROUP BY dt ORDER BY dt"

DAILY_SUMMARY_SQL = f"""
SELECT dt, count(*) AS events, round(max(mag), 2) AS max_mag
FROM quakes WHERE {_VISIBLE_7} GROUP BY dt ORDER BY dt
"""

DAILY_BY_REGION_SQL = f"""
SELECT dt, {_REGION} AS region, count(*) AS quake_count, max(mag) AS max_mag
FROM quakes WHERE {_VISIBLE_30} GROUP BY 1, 2 ORDER BY dt DESC, quake_count DESC, region ASC
"""

MAGNITUDE_HISTOGRAM_SQL = f"""
SELECT CASE WHEN mag < 2 THEN 'M0-1.9' WHEN mag < 4 THEN 'M2-3.9' WHEN mag < 5 THEN 'M4-4.9'
            ELSE 'M5+' END AS magnitude_bucket, count(*) AS quake_count
FROM quakes WHERE {_VISIBLE_30} GROUP BY 1 ORDER BY 1
"""

TOP_REGION_PER_DAY_SQL = f"""
WITH c AS (
  SELECT dt, {_REGION} AS region, count(*) AS quake_count
  FROM quakes WHERE {_VISIBLE_30} GROUP BY 1, 2
)
SELECT dt, region, quake_count FROM c
WHERE quake_count = (SELECT max(quake_count) FROM c c2 WHERE c2.dt = c.dt)
"""
