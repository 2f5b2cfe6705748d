"""Jobs over the upstream publication log: current rows, point-in-time views, revision history.

The log holds one row per published revision; repeated rows are equal copies. Reductions per
event use the struct-max aggregation of :mod:`seismolake.operators.latest`, which combines on
the map side, so an event with a very long history does not put its rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismolake.functions.columns import epoch_ms_to_timestamp, region_of, utc_day_of_ms
from seismolake.operators.flatten import feature_columns
from seismolake.operators.latest import latest_per_key, version_order
from seismolake.schemas import CURATED_COLUMNS
from seismolake.session import configure
from seismolake.sources.tables import read_table

DEFAULT_AT = "2026-03-20 00:00:00"
POLL_WINDOW = "65 minutes"
POLL_EVERY = "60 minutes"


def revision_rows(log: DataFrame) -> DataFrame:
    """Each log row as a curated row (event id from the log) plus its ``published_time``."""
    return log.select(
        *feature_columns(F.col("feature"), event_id=F.col("event_id")),
        F.col("published_time"),
    )


def distinct_revisions(log: DataFrame) -> DataFrame:
    """One log row per (event_id, published_time); copies are equal, so any one stands for all."""
    return log.dropDuplicates(["event_id", "published_time"])


def current_rows(log: DataFrame) -> DataFrame:
    """The curated row of every event by the table's version rule, with its ``published_time``.

    Greatest updated time wins, a NULL one beating every value; ties go to the later publication.
    """
    rows = revision_rows(log)
    return latest_per_key(
        rows,
        "event_id",
        version_order("updated_time") + [F.col("published_time")],
        columns=CURATED_COLUMNS + ["published_time"],
    )


def served_at(log: DataFrame, at: str) -> DataFrame:
    """What the feed served for every event at instant ``at``: its last revision published by then."""
    rows = revision_rows(log.where(F.col("published_time") <= F.lit(at).cast("timestamp")))
    return latest_per_key(
        rows, "event_id", [F.col("published_time")], columns=CURATED_COLUMNS + ["published_time"]
    )


def magnitude_changes(log: DataFrame) -> DataFrame:
    """Each revision whose magnitude differs from the previous revision's, NULL counting as a value."""
    revs = distinct_revisions(log).select(
        "event_id", "published_time", F.col("feature.properties.mag").alias("mag")
    )
    w = Window.partitionBy("event_id").orderBy("published_time")
    return (
        revs.withColumn("old_mag", F.lag("mag").over(w))
        .withColumn("_n", F.row_number().over(w))
        .where((F.col("_n") > 1) & ~F.col("old_mag").eqNullSafe(F.col("mag")))
        .select("event_id", "published_time", "old_mag", F.col("mag").alias("new_mag"))
    )


def revision_history(log: DataFrame) -> DataFrame:
    """Per event: revisions, first and last publication, last status and magnitude, time changes."""
    revs = distinct_revisions(log)
    props = F.col("feature.properties")
    last = F.max(F.struct(F.col("published_time"), props["status"].alias("s"), props["mag"].alias("m")))
    return revs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("published_time").alias("first_published"),
        F.max("published_time").alias("last_published"),
        last.alias("_last"),
        F.count_distinct(props["time"]).alias("_times"),
    ).select(
        "event_id",
        "revisions",
        "first_published",
        "last_published",
        F.col("_last.s").alias("last_status"),
        F.col("_last.m").alias("last_mag"),
        F.greatest(F.col("_times") - 1, F.lit(0)).cast("bigint").alias("time_changes"),
    )


def day_moves(log: DataFrame) -> DataFrame:
    """Events whose revisions place them on two or more UTC days."""
    t = F.col("feature.properties.time")
    return (
        log.groupBy("event_id")
        .agg(
            F.sort_array(F.collect_set(F.when(t.isNotNull(), utc_day_of_ms(t)))).alias("days"),
            F.count_distinct("published_time").alias("revisions"),
        )
        .where(F.size("days") >= 2)
    )


def deleted_current(log: DataFrame) -> DataFrame:
    """Events whose current revision is marked deleted."""
    return current_rows(log).where(F.col("status") == "deleted").select(
        "event_id", "published_time", "updated_time"
    )


def late_share(log: DataFrame) -> DataFrame:
    """Per event day: revisions, those published more than 24 hours after the event, and their share."""
    t = F.col("feature.properties.time")
    revs = distinct_revisions(log).where(t.isNotNull()).select(
        utc_day_of_ms(t).alias("day"),
        (F.col("published_time") > epoch_ms_to_timestamp(t) + F.expr("INTERVAL 24 HOURS")).alias("late"),
    )
    return (
        revs.groupBy("day")
        .agg(F.count(F.lit(1)).alias("revisions"), F.count_if("late").alias("late_revisions"))
        .select(
            "day",
            "revisions",
            F.col("late_revisions").cast("bigint").alias("late_revisions"),
            (F.col("late_revisions") / F.col("revisions")).alias("late_share"),
        )
    )


def frequency_by_region(rows: DataFrame) -> DataFrame:
    """Per region the magnitude of completeness, the events from there on and their b-value.

    Magnitudes are counted in bins of 0.1. A catalogue is taken as complete from its fullest bin on
    (the greater one on a tie); the b-value is the maximum-likelihood estimate over these events,
    corrected by half a bin. Deleted events, other types than earthquakes, and rows without a day or
    a finite magnitude are left out. Rows are counted per region and bin before anything is compared,
    so a region's size doesn't matter.
    """
    mag = F.col("mag")
    finite = mag.isNotNull() & ~F.isnan(mag) & (F.abs(mag) != F.lit(float("inf")))
    kept = (F.col("type") == "earthquake") & F.col("dt").isNotNull() & ~F.col("status").eqNullSafe("deleted")
    bins = (
        rows.where(kept & finite)
        .groupBy(region_of("place").alias("region"), F.round("mag", 1).alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fullest = F.max(F.struct("n", "m")).over(Window.partitionBy("region"))
    mean = F.sum(F.col("m") * F.col("n")) / F.sum("n")
    return (
        bins.withColumn("completeness", fullest["m"])
        .where(F.col("m") >= F.col("completeness"))
        .groupBy("region", "completeness")
        .agg(
            F.sum("n").alias("events"),
            (F.lit(math.log10(math.e)) / (mean - F.col("completeness") + 0.05)).alias("b_value"),
        )
    )


def windows_of_events(log: DataFrame) -> DataFrame:
    """Each event with every hourly extraction window [h - 65 min, h) holding its time."""
    t = F.col("feature.properties.time")
    timed = log.where(t.isNotNull()).select("event_id", epoch_ms_to_timestamp(t).alias("event_time"))
    win = F.window("event_time", POLL_WINDOW, POLL_EVERY, "55 minutes")
    return timed.select(
        "event_id", win.start.alias("window_start"), win.end.alias("window_end")
    ).distinct()


def _poll_hours_holding(t_ms: F.Column) -> F.Column:
    """The (at most two) full hours h with h - 65 min <= t < h, as instants."""
    hour_ms = 3_600_000
    first = (F.floor(t_ms / hour_ms) + 1) * hour_ms
    second = first + hour_ms
    hours = F.array(first, F.when(second - 65 * 60_000 <= t_ms, second))
    return F.transform(F.filter(hours, lambda h: h.isNotNull()), lambda h: F.timestamp_millis(h))


def never_delivered(log: DataFrame) -> DataFrame:
    """Revisions current at no hourly poll whose window holds their own event time.

    A revision published at p and replaced at p_next is current at the polls h with
    p <= h < p_next; only the one or two polls right after its time can deliver it.
    """
    t = F.col("feature.properties.time")
    revs = distinct_revisions(log).select("event_id", "published_time", t.alias("t"))
    w = Window.partitionBy("event_id").orderBy("published_time")
    nxt = revs.withColumn("next_published", F.lead("published_time").over(w))
    delivered = F.exists(
        _poll_hours_holding(F.col("t")),
        lambda h: (h >= F.col("published_time"))
        & (F.col("next_published").isNull() | (h < F.col("next_published"))),
    )
    return nxt.where(F.col("t").isNull() | ~delivered).select(
        "event_id", "published_time", epoch_ms_to_timestamp("t").alias("event_time")
    )


# Jobs over a folder of lake tables.


def _log(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "feed_revisions")


def latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The current curated row of every event in the publication log."""
    return current_rows(_log(spark, folder)).select(*CURATED_COLUMNS)


def events_as_of(spark: SparkSession, folder: str, at: str = DEFAULT_AT) -> DataFrame:
    """What the feed served for every event at ``at``, with the revision's publication time."""
    return served_at(_log(spark, folder), at)


def revision_log_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One curated-shaped row per distinct revision of the log."""
    return revision_rows(distinct_revisions(_log(spark, folder)))


def magnitude_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions that changed an event's magnitude, with old and new values."""
    return magnitude_changes(_log(spark, folder))


def event_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Revision count, span and final state of every event."""
    return revision_history(_log(spark, folder))


def event_day_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose revisions place them on more than one UTC day."""
    return day_moves(_log(spark, folder))


def deleted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose current revision is marked deleted."""
    return deleted_current(_log(spark, folder))


def late_revision_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of revisions per event day published more than a day after the event."""
    return late_share(_log(spark, folder))


def poll_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the hourly extraction windows that contain its time."""
    return windows_of_events(_log(spark, folder))


def unfetched_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions the hourly feed never delivered."""
    return never_delivered(_log(spark, folder))


def magnitude_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness magnitude and b-value of each region, from the current row of every event."""
    return frequency_by_region(current_rows(_log(spark, folder)))


# Reference SQL (DuckDB dialect, tables as views under their names).

_FLAT = """
    event_id,
    make_timestamp(feature.properties."time" * 1000) AS event_time,
    make_timestamp(feature.properties.updated * 1000) AS updated_time,
    CASE WHEN isnan(feature.properties.mag) THEN NULL ELSE feature.properties.mag END AS mag,
    feature.properties."magType" AS magtype,
    feature.properties.place AS place,
    feature.geometry.coordinates[1] AS longitude,
    feature.geometry.coordinates[2] AS latitude,
    feature.geometry.coordinates[3] AS depth_km,
    feature.properties."type" AS "type",
    feature.properties.tsunami AS tsunami,
    feature.properties.sig AS sig,
    feature.properties.alert AS alert,
    feature.properties.status AS status,
    feature.properties.url AS url,
    feature.properties.net AS net,
    strftime(make_timestamp(feature.properties."time" * 1000) AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt"""

_CURATED = (
    "event_id, event_time, updated_time, mag, magtype, place, longitude, latitude, depth_km, "
    '"type", tsunami, sig, alert, status, url, net, dt'
)

_DISTINCT_LOG = """(SELECT * FROM feed_revisions
    QUALIFY row_number() OVER (PARTITION BY event_id, published_time ORDER BY published_time) = 1)"""

REVISION_LOG_FLAT_SQL = f"SELECT {_FLAT}, published_time FROM {_DISTINCT_LOG}"

LATEST_REVISIONS_SQL = f"""
SELECT {_CURATED} FROM (SELECT {_FLAT}, published_time FROM feed_revisions)
QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY updated_time IS NULL DESC, updated_time DESC, published_time DESC) = 1
"""

EVENTS_AS_OF_SQL = f"""
SELECT {_CURATED}, published_time FROM (SELECT {_FLAT}, published_time FROM feed_revisions
    WHERE published_time <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY published_time DESC) = 1
"""

MAGNITUDE_REVISIONS_SQL = f"""
SELECT event_id, published_time, old_mag, new_mag FROM (
  SELECT event_id, published_time, feature.properties.mag AS new_mag,
         lag(feature.properties.mag) OVER (PARTITION BY event_id ORDER BY published_time) AS old_mag,
         row_number() OVER (PARTITION BY event_id ORDER BY published_time) AS n
  FROM {_DISTINCT_LOG})
WHERE n > 1 AND old_mag IS DISTINCT FROM new_mag
"""

EVENT_REVISION_HISTORY_SQL = f"""
SELECT event_id, count(*) AS revisions, min(published_time) AS first_published,
       max(published_time) AS last_published,
       arg_max_null(feature.properties.status, published_time) AS last_status,
       arg_max_null(feature.properties.mag, published_time) AS last_mag,
       greatest(count(DISTINCT feature.properties."time") - 1, 0) AS time_changes
FROM {_DISTINCT_LOG} GROUP BY event_id
"""

EVENT_DAY_MOVES_SQL = """
SELECT event_id,
       list_sort(list_distinct(list(strftime(make_timestamp(feature.properties."time" * 1000), '%Y-%m-%d'))
           FILTER (WHERE feature.properties."time" IS NOT NULL))) AS days,
       count(DISTINCT published_time) AS revisions
FROM feed_revisions GROUP BY event_id
HAVING count(DISTINCT strftime(make_timestamp(feature.properties."time" * 1000), '%Y-%m-%d')) >= 2
"""

DELETED_EVENTS_SQL = f"""
SELECT event_id, published_time, updated_time FROM (
  SELECT {_FLAT}, published_time FROM feed_revisions
  QUALIFY row_number() OVER (PARTITION BY event_id
      ORDER BY updated_time IS NULL DESC, updated_time DESC, published_time DESC) = 1)
WHERE status = 'deleted'
"""

LATE_REVISION_SHARE_SQL = f"""
SELECT day, count(*) AS revisions, count(*) FILTER (WHERE late) AS late_revisions,
       (count(*) FILTER (WHERE late)) / count(*) AS late_share
FROM (SELECT strftime(make_timestamp(feature.properties."time" * 1000), '%Y-%m-%d') AS day,
             published_time > make_timestamp(feature.properties."time" * 1000) AT TIME ZONE 'UTC'
                 + INTERVAL 24 HOUR AS late
      FROM {_DISTINCT_LOG} WHERE feature.properties."time" IS NOT NULL)
GROUP BY day
"""

POLL_WINDOWS_SQL = """
SELECT DISTINCT event_id, h - INTERVAL 65 MINUTE AS window_start, h AS window_end FROM (
  SELECT event_id, t, make_timestamptz(((t // 3600000) + k) * 3600000 * 1000) AS h
  FROM (SELECT event_id, feature.properties."time" AS t FROM feed_revisions
        WHERE feature.properties."time" IS NOT NULL), (VALUES (1), (2)) v(k))
WHERE h - INTERVAL 65 MINUTE <= make_timestamptz(t * 1000)
"""

UNFETCHED_REVISIONS_SQL = f"""
WITH r AS (
  SELECT event_id, published_time, feature.properties."time" AS t,
         lead(published_time) OVER (PARTITION BY event_id ORDER BY published_time) AS nxt
  FROM {_DISTINCT_LOG}),
d AS (
  SELECT DISTINCT r.event_id, r.published_time FROM r, (VALUES (1), (2)) v(k)
  WHERE r.t IS NOT NULL
    AND make_timestamptz(((r.t // 3600000) + k) * 3600000 * 1000) - INTERVAL 65 MINUTE
        <= make_timestamptz(r.t * 1000)
    AND make_timestamptz(((r.t // 3600000) + k) * 3600000 * 1000) >= r.published_time
    AND (r.nxt IS NULL OR make_timestamptz(((r.t // 3600000) + k) * 3600000 * 1000) < r.nxt))
SELECT r.event_id, r.published_time, make_timestamptz(r.t * 1000) AS event_time
FROM r ANTI JOIN d USING (event_id, published_time)
"""

MAGNITUDE_FREQUENCY_SQL = f"""
WITH bins AS (
  SELECT nullif(regexp_extract(place, '[^,]+$'), '') AS region,
         round(CAST(CAST(mag AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS m, count(*) AS n
  FROM ({LATEST_REVISIONS_SQL})
  WHERE "type" = 'earthquake' AND isfinite(mag) AND dt IS NOT NULL AND status IS DISTINCT FROM 'deleted'
  GROUP BY 1, 2),
c AS (SELECT *, first_value(m) OVER (PARTITION BY region ORDER BY n DESC, m DESC) AS completeness FROM bins)
SELECT region, completeness, sum(n)::BIGINT AS events,
       log10(exp(1)) / (sum(m * n) / sum(n) - completeness + 0.05) AS b_value
FROM c WHERE m >= completeness GROUP BY region, completeness
"""
