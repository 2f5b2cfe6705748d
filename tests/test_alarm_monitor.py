"""The alarm monitor over a stream equals the state changes found in the whole table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import multiset
from seismolake.plans.monitoring import state_changes
from seismolake.sources.tables import read_table
from seismolake.streaming.alarms import SAMPLE_SCHEMA, AlarmMonitor, source_span


def test_alarm_monitor_reports_once_over_stops_and_splits(spark, data_dir, tmp_path):
    """Samples land out of order in many files, and every call is a restart by a new monitor."""
    table = read_table(spark, os.path.join(data_dir, "odd"), "metric_samples")
    rows = table.orderBy(F.xxhash64(*table.columns)).collect()
    landing, root, lateness = str(tmp_path / "samples"), str(tmp_path / "monitor"), source_span(table)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet
    for part in range(3):
        spark.createDataFrame(rows[part::3], table.schema).repartition(2).write.mode("append").parquet(landing)
        AlarmMonitor(spark, root, lateness).watch(stream(landing))
    monitor = AlarmMonitor(spark, root, lateness)
    monitor.close(stream(landing), table.agg(F.max("ts")).first()[0])
    want = multiset(state_changes(table).select("alarm", "period_start", "state").collect())
    assert multiset(monitor.reports().collect()) == want
    AlarmMonitor(spark, root, lateness).watch(stream(landing))
    assert multiset(monitor.reports().collect()) == want


def test_recovery_is_reported_while_the_alarm_is_silent(spark, tmp_path):
    """Made-up samples: one error, then only another metric goes on."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    landing = str(tmp_path / "samples")
    monitor = AlarmMonitor(spark, str(tmp_path / "monitor"), "1 minute")

    def land(stage, metric, minutes):
        row = (stage, metric, start + dt.timedelta(minutes=minutes), 1.0)
        spark.createDataFrame([row], SAMPLE_SCHEMA).write.mode("append").parquet(landing)
        monitor.watch(spark.readStream.schema(SAMPLE_SCHEMA).parquet(landing))
        return sorted((r.alarm, r.state, r.period_start.minute) for r in monitor.reports().collect())

    assert land("ingest", "Errors", 2) == []
    assert land("ingest", "Invocations", 7) == [("ingest-Errors", "ALARM", 0)]
    assert land("ingest", "Invocations", 12) == [("ingest-Errors", "ALARM", 0), ("ingest-Errors", "OK", 5)]
