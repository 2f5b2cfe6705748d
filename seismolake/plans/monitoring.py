"""Operational monitoring: summaries of the structured run log and the threshold alarms.

Alarms evaluate 5-minute periods aligned to the epoch. Samples are reduced to one statistic per
(alarm, period) first, with partial aggregation before the shuffle; state changes are then found
by joining the breaching periods with themselves shifted by one period, so no alarm's history is
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismolake.session import configure, new_job_dir
from seismolake.sources.tables import read_table

PERIOD = "5 minutes"
PERIOD_SECONDS = 300

# The five alarms: (stage, metric, statistic); each breaches when its statistic exceeds 0.
ALARMS = [
    ("ingest", "Errors", "sum"),
    ("curate", "Errors", "sum"),
    ("ingest", "Throttles", "sum"),
    ("curate", "Throttles", "sum"),
    ("dlq", "ApproximateNumberOfMessagesVisible", "max"),
]
# Alarms that also report recovery.
RECOVERING_METRICS = ["Errors"]


def _alarm_filter():
    cond = F.lit(False)
    for stage, metric, _ in ALARMS:
        cond = cond | ((F.col("stage") == stage) & (F.col("metric") == metric))
    return cond


def period_statistics(samples: DataFrame) -> DataFrame:
    """One row per (stage, metric, period) of the alarms: the period's sum and maximum."""
    return (
        samples.where(_alarm_filter())
        .groupBy("stage", "metric", F.window("ts", PERIOD).alias("period"))
        .agg(F.sum("value").alias("total"), F.max("value").alias("peak"))
        .select("stage", "metric", F.col("period.start").alias("period_start"), "total", "peak")
    )


def breaching_periods(samples: DataFrame) -> DataFrame:
    """Breaching (alarm, period_start, value) rows: sum above 0, or maximum above 0 for the backlog."""
    stats = period_statistics(samples)
    value = F.when(F.col("stage") == "dlq", F.col("peak")).otherwise(F.col("total"))
    return stats.select(
        F.concat_ws("-", "stage", "metric").alias("alarm"),
        "stage",
        "metric",
        "period_start",
        value.alias("value"),
    ).where(F.col("value") > 0)


def error_breaches(samples: DataFrame) -> DataFrame:
    """Periods in which ingest or curate errors or throttles summed above 0."""
    return (
        period_statistics(samples)
        .where(F.col("stage").isin("ingest", "curate") & (F.col("total") > 0))
        .select("stage", "metric", "period_start", "total")
    )


def backlog_breaches(samples: DataFrame) -> DataFrame:
    """Periods in which the dead-letter backlog's greatest depth was above 0."""
    return (
        period_statistics(samples)
        .where((F.col("stage") == "dlq") & (F.col("peak") > 0))
        .select("period_start", F.col("peak").alias("max_depth"))
    )


def _shift(periods: DataFrame, seconds: int) -> DataFrame:
    return periods.select(
        "alarm", (F.col("period_start") + F.make_interval(secs=F.lit(seconds))).alias("period_start")
    )


def state_changes(samples: DataFrame) -> DataFrame:
    """Every alarm state change: ALARM when a breach follows a non-breaching period, and OK at the
    first non-breaching period after a breach for the alarms that report recovery."""
    breaches = breaching_periods(samples).select("alarm", "metric", "period_start")
    keys = breaches.select("alarm", "period_start")
    entered = keys.join(_shift(keys, PERIOD_SECONDS), ["alarm", "period_start"], "left_anti").select(
        "alarm", "period_start", F.lit("ALARM").alias("state")
    )
    recovering = breaches.where(F.col("metric").isin(RECOVERING_METRICS)).select("alarm", "period_start")
    recovered = _shift(recovering, PERIOD_SECONDS).join(keys, ["alarm", "period_start"], "left_anti").select(
        "alarm", "period_start", F.lit("OK").alias("state")
    )
    return entered.unionByName(recovered)


def episodes(samples: DataFrame) -> DataFrame:
    """Maximal runs of consecutive breaching periods per alarm, with start, end, length and peak.

    Consecutive periods share ``index - rank``; the window orders an alarm's breaching periods,
    one row per period, so its size grows with the time span, not with the samples.
    """
    b = breaching_periods(samples).withColumn(
        "_i", (F.unix_seconds("period_start") / PERIOD_SECONDS).cast("bigint")
    )
    w = Window.partitionBy("alarm").orderBy("_i")
    return (
        b.withColumn("_island", F.col("_i") - F.row_number().over(w))
        .groupBy("alarm", "_island")
        .agg(
            F.min("period_start").alias("started"),
            F.max("period_start").alias("_last"),
            F.count(F.lit(1)).alias("periods"),
            F.max("value").alias("peak"),
        )
        .select(
            "alarm",
            "started",
            (F.col("_last") + F.make_interval(secs=F.lit(PERIOD_SECONDS))).alias("ended"),
            "periods",
            "peak",
        )
    )


def _distinct_log(log: DataFrame) -> DataFrame:
    return log.distinct()


def daily_runs(log: DataFrame) -> DataFrame:
    """Per UTC day: ingest runs, errors, features fetched, curate runs, rows written, partitions."""
    from seismolake.functions.columns import utc_day_of_timestamp

    ev = F.col("event")
    return (
        _distinct_log(log)
        .groupBy(utc_day_of_timestamp("ts").alias("day"))
        .agg(
            F.count_if(ev == "ingest_run").alias("ingest_runs"),
            F.count_if(ev == "ingest_error").alias("ingest_errors"),
            F.coalesce(F.sum(F.when(ev == "ingest_run", F.col("feature_count"))), F.lit(0)).alias("features_fetched"),
            F.count_if(ev == "curate_run").alias("curate_runs"),
            F.coalesce(F.sum(F.when(ev == "curate_run", F.col("rows_written"))), F.lit(0)).alias("rows_written"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_list(F.when(ev == "curate_run", F.col("partitions")))))
            ).alias("partitions"),
        )
        .select(
            "day",
            F.col("ingest_runs").cast("bigint"),
            F.col("ingest_errors").cast("bigint"),
            F.col("features_fetched").cast("bigint"),
            F.col("curate_runs").cast("bigint"),
            F.col("rows_written").cast("bigint"),
            F.coalesce("partitions", F.array().cast("array<string>")).alias("partitions"),
        )
    )


def error_counts(log: DataFrame) -> DataFrame:
    """Failed polls per error text, with the first and last occurrence."""
    return (
        _distinct_log(log)
        .where(F.col("event") == "ingest_error")
        .groupBy("error")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def ingest_runs_with_key(log: DataFrame) -> DataFrame:
    """Successful ingest runs with the raw object they landed."""
    return (
        _distinct_log(log)
        .where((F.col("event") == "ingest_run") & F.col("key").isNotNull())
        .select("key", "bucket", "run_id", "ts", "feature_count")
    )


# Jobs over a folder of lake tables.


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "metric_samples")


def _run_log(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "run_log")


def error_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute periods with ingest or curate errors or throttles."""
    return error_breaches(_samples(spark, folder))


def backlog_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute periods with a non-empty dead-letter backlog."""
    return backlog_breaches(_samples(spark, folder))


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of consecutive breaching periods of each alarm."""
    return episodes(_samples(spark, folder))


def alarm_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarm state change, kept as a table in the shared folder and read back."""
    out = f"{new_job_dir(spark, 'alarm-states')}/alarm_states"
    state_changes(_samples(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def run_log_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and curate runs per UTC day."""
    return daily_runs(_run_log(spark, folder))


def ingest_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed polls per error message."""
    return error_counts(_run_log(spark, folder))


def ingest_runs_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier successful ingest runs by the raw object they landed."""
    return ingest_runs_with_key(_run_log(spark, folder))


# Reference SQL (DuckDB dialect, tables as views under their names).

_PERIOD = "time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')"

ERROR_ALARMS_SQL = f"""
SELECT stage, metric, {_PERIOD} AS period_start, sum(value) AS total FROM metric_samples
WHERE stage IN ('ingest', 'curate') AND metric IN ('Errors', 'Throttles')
GROUP BY 1, 2, 3 HAVING sum(value) > 0
"""

BACKLOG_ALARM_SQL = f"""
SELECT {_PERIOD} AS period_start, max(value) AS max_depth FROM metric_samples
WHERE stage = 'dlq' AND metric = 'ApproximateNumberOfMessagesVisible'
GROUP BY 1 HAVING max(value) > 0
"""

_BREACHES = f"""
SELECT stage || '-' || metric AS alarm, metric, {_PERIOD} AS period_start,
       CASE WHEN stage = 'dlq' THEN max(value) ELSE sum(value) END AS value
FROM metric_samples
WHERE (stage IN ('ingest', 'curate') AND metric IN ('Errors', 'Throttles'))
   OR (stage = 'dlq' AND metric = 'ApproximateNumberOfMessagesVisible')
GROUP BY stage, metric, 3
HAVING CASE WHEN stage = 'dlq' THEN max(value) ELSE sum(value) END > 0
"""

ALARM_MONITOR_SQL = f"""
WITH b AS ({_BREACHES})
SELECT alarm, period_start, 'ALARM' AS state FROM b
WHERE NOT EXISTS (SELECT 1 FROM b p WHERE p.alarm = b.alarm
                  AND p.period_start = b.period_start - INTERVAL 5 MINUTE)
UNION ALL
SELECT alarm, period_start + INTERVAL 5 MINUTE, 'OK' FROM b
WHERE metric = 'Errors' AND NOT EXISTS (SELECT 1 FROM b n WHERE n.alarm = b.alarm
                  AND n.period_start = b.period_start + INTERVAL 5 MINUTE)
"""

ALARM_EPISODES_SQL = f"""
WITH b AS ({_BREACHES}),
i AS (SELECT *, epoch(period_start) // 300
          - row_number() OVER (PARTITION BY alarm ORDER BY period_start) AS island FROM b)
SELECT alarm, min(period_start) AS started, max(period_start) + INTERVAL 5 MINUTE AS ended,
       count(*) AS periods, max(value) AS peak
FROM i GROUP BY alarm, island
"""

RUN_LOG_DAILY_SQL = """
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
       count(*) FILTER (WHERE event = 'ingest_run') AS ingest_runs,
       count(*) FILTER (WHERE event = 'ingest_error') AS ingest_errors,
       coalesce(sum(feature_count) FILTER (WHERE event = 'ingest_run'), 0) AS features_fetched,
       count(*) FILTER (WHERE event = 'curate_run') AS curate_runs,
       coalesce(sum(rows_written) FILTER (WHERE event = 'curate_run'), 0) AS rows_written,
       coalesce(list_sort(list_distinct(flatten(list(partitions) FILTER (WHERE event = 'curate_run')))),
                []::VARCHAR[]) AS partitions
FROM (SELECT DISTINCT * FROM run_log) GROUP BY 1
"""

INGEST_ERROR_COUNTS_SQL = """
SELECT error, count(*) AS failures, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT DISTINCT * FROM run_log) WHERE event = 'ingest_error' GROUP BY error
"""

INGEST_RUNS_BY_KEY_SQL = """
SELECT key, bucket, run_id, ts, feature_count
FROM (SELECT DISTINCT * FROM run_log) WHERE event = 'ingest_run' AND key IS NOT NULL
"""
