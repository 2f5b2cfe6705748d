"""The five threshold alarms evaluated continuously over metric samples read as a stream.

Samples are reduced per (stage, metric, 5-minute period) by a streaming aggregation with a
watermark; the allowed lateness bounds how long a period stays open. Each micro-batch writes the
periods it updated, partitioned by batch id (a re-delivered batch replaces its own partition);
a period's statistic is the one written last, and it breaches when above 0.

The monitor reports changes of state instead, each once. It looks at pairs of neighbouring periods
through windows of two periods that slide by one, so a report needs the samples of one window only,
and a window is reported when the watermark has passed it, whether or not its alarm gets more samples.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seismolake.plans.monitoring import ALARMS, PERIOD, PERIOD_SECONDS, RECOVERING_METRICS, period_statistics
from seismolake.session import configure, new_job_dir
from seismolake.sources.run_records import read_run_table
from seismolake.sources.tables import read_table
from seismolake.streaming.revisions import append_changes
from seismolake.streaming.sources import run_available, table_stream


def evaluate_alarms(spark: SparkSession, samples: DataFrame, root: str, lateness: str) -> DataFrame:
    """Run the alarm aggregation over the streaming ``samples``; one row per breaching period."""
    stats = period_statistics(samples.withWatermark("ts", lateness))
    updates = f"{root}/periods"
    run_available(stats, append_changes(updates), f"{root}/checkpoint", f"alarms-{uuid.uuid4().hex[:8]}", "update")
    last = Window.partitionBy("stage", "metric", "period_start").orderBy(F.col("batch_id").desc())
    final = (
        spark.read.parquet(updates)
        .withColumn("_n", F.row_number().over(last))
        .where(F.col("_n") == 1)
    )
    value = F.when(F.col("stage") == "dlq", F.col("peak")).otherwise(F.col("total"))
    return final.select(
        F.concat_ws("-", "stage", "metric").alias("alarm"), "period_start", value.cast("double").alias("value")
    ).where(F.col("value") > 0)


def source_span(samples: DataFrame) -> str:
    """A lateness covering any disorder of a finite source: its whole time span, plus a period."""
    seconds = samples.select(
        (F.unix_timestamp(F.max("ts")) - F.unix_timestamp(F.min("ts"))).alias("s")
    ).first()["s"]
    return f"{int(seconds or 0) + 300} seconds"


def stream_alarms(spark: SparkSession, folder: str, lateness: str | None = None) -> DataFrame:
    """Breaching (alarm, period) rows of the five alarms, from the samples read as a stream.

    Without ``lateness`` the allowed lateness is the sample table's time span, so that no sample
    of it is dropped however it is ordered.
    """
    configure(spark)
    if lateness is None:
        lateness = source_span(read_table(spark, folder, "metric_samples"))
    samples = table_stream(spark, folder, "metric_samples")
    return evaluate_alarms(spark, samples, new_job_dir(spark, "stream-alarms"), lateness)


SAMPLE_SCHEMA = "stage string, metric string, ts timestamp, value double"
REPORT_SCHEMA = "alarm string, period_start timestamp, state string"


def alarm_reports(samples: DataFrame, lateness: str) -> DataFrame:
    """Every alarm state change in ``samples``, a stream or a table; a stream emits each once.

    Samples of other metrics raise no alarm, but they do move the watermark, so that a recovery is
    reported while the alarm's own metric is silent. Reports without an alarm are theirs.
    """
    alarm = F.lit(None).cast("string")
    for stage, metric, _ in ALARMS:
        named = (F.col("stage") == stage) & (F.col("metric") == metric)
        alarm = F.when(named, f"{stage}-{metric}").otherwise(alarm)
    peaks = [f"{stage}-{metric}" for stage, metric, statistic in ALARMS if statistic == "max"]
    recovering = [f"{stage}-{metric}" for stage, metric, _ in ALARMS if metric in RECOVERING_METRICS]
    pairs = (
        samples.withWatermark("ts", lateness)
        .select("ts", "value", alarm.alias("alarm"))
        .withColumn("pair", F.window("ts", f"{2 * PERIOD_SECONDS} seconds", PERIOD))
    )
    middle = F.col("pair.start") + F.make_interval(secs=F.lit(PERIOD_SECONDS))
    before, now = F.when(F.col("ts") < middle, F.col("value")), F.when(F.col("ts") >= middle, F.col("value"))

    def breached(peak: str, total: str):
        statistic = F.when(F.col("alarm").isin(peaks), F.col(peak)).otherwise(F.col(total))
        return F.coalesce(statistic > 0, F.lit(False))

    was, is_now = breached("peak_before", "total_before"), breached("peak", "total")
    state = F.when(is_now & ~was, "ALARM").when(was & ~is_now & F.col("alarm").isin(recovering), "OK")
    return (
        pairs.groupBy("alarm", "pair")
        .agg(
            F.sum(before).alias("total_before"),
            F.max(before).alias("peak_before"),
            F.sum(now).alias("total"),
            F.max(now).alias("peak"),
        )
        .select("alarm", middle.alias("period_start"), state.alias("state"))
    )


class AlarmMonitor:
    """The alarms over a stream of samples, with progress and reports kept below ``root``.

    ``watch`` reports what the samples so far settle and can be called again, also after a stop: it
    resumes from the checkpoint. ``close`` says that no samples will follow, so every period counts
    as over. ``lateness`` must cover the disorder of the samples and stay the same between calls.
    """

    def __init__(self, spark: SparkSession, root: str, lateness: str):
        self.spark, self.root, self.lateness = spark, root, lateness
        self._ends = f"{root}/ends"

    def watch(self, samples: DataFrame) -> None:
        """Process all samples that the stream holds now."""
        self.spark.createDataFrame([], SAMPLE_SCHEMA).write.mode("ignore").parquet(self._ends)
        ends = self.spark.readStream.schema(SAMPLE_SCHEMA).parquet(self._ends)
        both = samples.select("stage", "metric", "ts", F.col("value").cast("double")).unionByName(ends)
        keep = append_changes(f"{self.root}/reports")

        def report(batch: DataFrame, batch_id: int) -> None:
            keep(batch.where(F.col("alarm").isNotNull() & F.col("state").isNotNull()), batch_id)

        name = f"alarm-monitor-{uuid.uuid4().hex[:8]}"
        run_available(alarm_reports(both, self.lateness), report, f"{self.root}/checkpoint", name)

    def close(self, samples: DataFrame, last: dt.datetime) -> None:
        """Process all samples and report the rest, given the time of the last sample.

        An unnamed sample, late enough to move the watermark past every period, ends the stream. It
        is written once the others have been read, so that none of them comes after it.
        """
        self.watch(samples)
        end = F.lit(last) + F.expr(f"INTERVAL {self.lateness}") + F.make_interval(secs=F.lit(3 * PERIOD_SECONDS))
        nothing = F.lit(None).cast("string")
        self.spark.range(1).select(
            nothing.alias("stage"), nothing.alias("metric"), end.alias("ts"), F.lit(0.0).alias("value")
        ).write.mode("append").parquet(self._ends)
        self.watch(samples)

    def reports(self) -> DataFrame:
        """All reports so far: alarm, period_start and state."""
        schema = StructType.fromDDL(REPORT_SCHEMA)
        return read_run_table(self.spark, f"{self.root}/reports", schema)


def stream_alarm_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarm state change, reported once each while the samples are read as a stream to their end."""
    configure(spark)
    table = read_table(spark, folder, "metric_samples")
    monitor = AlarmMonitor(spark, new_job_dir(spark, "alarm-monitor"), source_span(table))
    samples = table_stream(spark, folder, "metric_samples")
    last = table.agg(F.max("ts")).first()[0]
    if last is not None:
        monitor.close(samples, last)
    return monitor.reports()


# Breaching (alarm, period) rows over the whole sample table, as plain SQL.
ALARM_PERIODS_SQL = """
SELECT stage || '-' || metric AS alarm,
       to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start,
       CAST(CASE WHEN stage = 'dlq' THEN max(value) ELSE sum(value) END AS DOUBLE) AS value
FROM metric_samples
WHERE (stage, metric) IN (('ingest', 'Errors'), ('curate', 'Errors'), ('ingest', 'Throttles'),
                          ('curate', 'Throttles'), ('dlq', 'ApproximateNumberOfMessagesVisible'))
GROUP BY stage, metric, period_start
HAVING CASE WHEN stage = 'dlq' THEN max(value) ELSE sum(value) END > 0
"""
