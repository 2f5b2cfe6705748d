"""Curation: landed documents to the day-partitioned curated table, as one run or a series of runs.

A run parses its documents, quarantines the bad ones, flattens every feature, drops rows without
an event id or day, keeps the latest row per event, and merges those winners with the stored rows
of the days they touch. Only the touched days are rewritten; the days a merge empties keep their
files. Each run appends one ``curate_run`` record.

Only small values reach the driver: counts and the list of touched days, which is bounded by the
calendar. The written rows and days are observed while the rows flow through the write. Rows
move between executors at the two key shuffles and the day rebalance of the write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seismolake.operators.flatten import flatten_all_documents, flatten_documents, parse_documents, require_keys
from seismolake.operators.replay import STEP, replay, step_column
from seismolake.operators.upsert import batch_winners, merge, merge_losers, with_arrival
from seismolake.plans.analytics import daily_by_region, headline, most_recent
from seismolake.schemas import CURATED_COLUMNS
from seismolake.session import configure, new_job_dir
from seismolake.schemas import CHANGE_SCHEMA, QUARANTINE_SCHEMA, RUN_LOG_SCHEMA
from seismolake.sources.objects import is_complete
from seismolake.sources.run_records import (
    append_quarantine,
    append_run_record,
    curate_record,
    read_run_table,
    write_run_table,
)
from seismolake.sources.tables import (
    conform,
    read_curated,
    read_days,
    read_table,
    stage_table,
    visible_days,
    write_days,
)


@dataclass(frozen=True)
class Lake:
    """The folders of one curated lake: the table, its quarantine and its run log."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/curated/earthquakes"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def redriven(self) -> str:
        return f"{self.root}/redriven"

    @property
    def trigger_log(self) -> str:
        return f"{self.root}/trigger_log"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


@dataclass
class RunSummary:
    """The figures of one curation run, as its run record holds them."""

    run_id: str
    raw_features: int = 0
    deduped: int = 0
    rows_written: int = 0
    partitions: list[str] = field(default_factory=list)


def incoming_rows(parsed: DataFrame) -> DataFrame:
    """Flattened features of the valid documents, with path, arrival and position kept."""
    return flatten_documents(parsed, keep=["path", "_arrival"])


def stage_features(spark: SparkSession, docs: DataFrame, root: str, keep: list[str]) -> DataFrame:
    """Parse documents once and keep their features below ``root``; the rows read back.

    There is one row per feature and one without a ``position`` for each document without any. A bad
    document's row has its ``reason`` and ``payload``. Good documents' texts aren't kept, and the files can
    be read in pieces, so no later task has to take in whole what one task parsed.
    """
    parsed = parse_documents(docs).withColumn("payload", F.when(~F.col("valid"), F.col("payload")))
    rows = flatten_all_documents(parsed, list(dict.fromkeys([*keep, "path", "_arrival", "reason", "payload"])))
    rows.write.mode("overwrite").parquet(root)
    return spark.read.schema(rows.schema).parquet(root)


def batch_of(docs: DataFrame) -> DataFrame:
    """The winners a batch of documents brings to a merge: one row per event with a day."""
    parsed = parse_documents(with_arrival(docs))
    return batch_winners(require_keys(incoming_rows(parsed)))


def curate_run(
    spark: SparkSession,
    docs: DataFrame,
    lake: Lake,
    run_id: str,
    arrival: list[str] | None = None,
    key: str | None = None,
) -> RunSummary:
    """Curate one batch of documents into the lake's table and log the run.

    ``docs`` holds path and payload plus the columns named by ``arrival`` (landing order by
    default), which order the documents of the batch; ``key`` names the document of a
    one-document run in its record. Running the same batch again leaves the
    same rows: the merge keeps one row per event of the touched days and the run's records
    replace those of an earlier attempt with the same ``run_id``.
    """
    staged = stage_features(spark, with_arrival(docs, arrival), f"{lake.root}/stage/run-{uuid.uuid4().hex}", [])
    bad = F.col("reason").isNotNull()
    found = staged.agg(F.count_if(bad).alias("bad"), F.count("position").alias("features")).first()
    if found["bad"]:
        append_quarantine(staged.where(bad), lake.quarantine, run_id)
    rows = staged.where(F.col("position").isNotNull())
    return curate_rows(spark, rows, lake, run_id, int(found["features"]), key)


def curate_rows(
    spark: SparkSession, rows: DataFrame, lake: Lake, run_id: str, raw_features: int, key: str | None = None
) -> RunSummary:
    """Curate flattened feature rows as one batch into the lake's table and log the run.

    ``rows`` holds the curated columns with ``path``, ``position`` and ``_arrival``, the struct that
    orders rows of one version.
    """
    summary = RunSummary(run_id, raw_features)
    winners = batch_winners(require_keys(rows)).persist()
    try:
        per_day = winners.groupBy("dt").count().collect()
        if per_day:
            _merge_winners(spark, winners, per_day, lake, summary)
    finally:
        winners.unpersist()
    record = curate_record(
        spark, run_id, summary.raw_features, summary.deduped, summary.rows_written, summary.partitions, key
    )
    append_run_record(record, lake.run_log, run_id)
    return summary


def _merge_winners(
    spark: SparkSession, winners: DataFrame, per_day: list, lake: Lake, summary: RunSummary
) -> None:
    summary.deduped = sum(r["count"] for r in per_day)
    touched = sorted(r["dt"] for r in per_day)
    written = Observation(f"merge-{summary.run_id}")
    write_days(merge(read_days(spark, lake.table, touched), winners), lake.table, written)
    summary.rows_written = int(written.get["rows"])
    summary.partitions = list(written.get["days"])


def curate_runs(
    spark: SparkSession,
    docs: DataFrame,
    lake: Lake,
    stage: str,
    order: list[str],
    arrival: list[str] | None = None,
    key: str | None = None,
    publish: bool = True,
    reached: Callable[[str], None] = lambda moment: None,
    changes: bool = False,
) -> DataFrame:
    """Curate a sequence of runs into the lake's table, as if each ran after the previous one.

    ``docs`` holds path and payload, ``run_id``, the columns named by ``order`` (equal within a
    run; runs apply in their ascending order) and those named by ``arrival`` (the order of the
    documents within a run, landing order by default). ``key`` names a column whose value goes
    into a run's record as the key it curated.

    The rows of the days the runs touch, the run records and the quarantined documents are first
    written below ``stage``, then published: the days are replaced in the table and the records
    and documents land in their run partitions. When ``stage`` already holds a finished attempt,
    the computation is skipped and only the publication repeats, so retrying the same sequence
    leaves the same table and one set of records. The records and documents are published as
    one batch named by the last part of ``stage``. With ``publish`` off the runs are only
    staged. With ``changes`` on, what each run changed in the table is published too, in a folder of
    its own per run (see :func:`read_changes`). ``reached`` is called at the moments ``staged``, ``table`` (published without its records)
    and ``published``; if it raises, a later call takes up the work from there. Returns the run records.
    """
    rows_at, bad_at, records_at = f"{stage}/rows", f"{stage}/quarantine", f"{stage}/records"
    changes_at = f"{stage}/changes" if changes else None
    if not is_complete(records_at):
        _stage_runs(spark, docs, lake, f"{stage}/features", rows_at, bad_at, records_at, order, arrival, key, changes_at)
    records = read_run_table(spark, records_at, RUN_LOG_SCHEMA)
    reached("staged")
    if not publish:
        return records
    batch = stage.rstrip("/").rsplit("/", 1)[-1]
    write_days(read_curated(spark, rows_at), lake.table, by_day=True)
    reached("table")
    if changes_at:
        write_changes(read_run_table(spark, changes_at, CHANGE_SCHEMA), lake.changes)
    write_run_table(read_run_table(spark, bad_at, QUARANTINE_SCHEMA), lake.quarantine, batch)
    write_run_table(records, lake.run_log, batch)
    reached("published")
    return records


def write_changes(changes: DataFrame, root: str) -> None:
    """Publish the changes of each run under ``run_id=<run>``, replacing what was there of these runs."""
    (
        changes.hint("rebalance", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(root)
    )


def read_changes(spark: SparkSession, lake: Lake) -> DataFrame:
    """What the runs changed in the lake's table: ``run_id``, ``change`` and the row afterwards.

    There is one row per run, event and day whose stored rows differ after the run; a delete has only
    event_id and dt. To follow the table, take the runs in order: remove all rows of each changed event
    and day, then add the rows of inserts and updates. A filter on ``run_id`` reads these runs only.
    """
    return read_run_table(spark, lake.changes, CHANGE_SCHEMA)


def _stage_runs(spark, docs, lake, features_at, rows_at, bad_at, records_at, order, arrival, key, changes_at) -> None:
    keep = [STEP, "run_id", *([key] if key is not None else [])]
    docs = with_arrival(docs, arrival).withColumn(STEP, step_column(order))
    staged = stage_features(spark, docs, features_at, keep)
    staged.where(F.col("reason").isNotNull()).select("path", "payload", "reason", "run_id").write.mode(
        "overwrite"
    ).parquet(bad_at)
    runs = staged.groupBy(STEP, "run_id").agg(
        F.count("position").alias("raw_features"),
        (F.first(key) if key is not None else F.lit(None).cast("string")).alias("key"),
    )
    incoming = require_keys(staged.where(F.col("position").isNotNull()))
    days = sorted(r["dt"] for r in incoming.select("dt").distinct().collect())
    result = replay(read_days(spark, lake.table, days), incoming, f"{features_at}-replay")
    conform(result.written).hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(rows_at)
    if changes_at:
        named = result.changes.join(runs.select(STEP, "run_id"), STEP)
        named.select(*CHANGE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(changes_at)
    runs.join(result.figures, STEP, "left").select(
        F.current_timestamp().alias("ts"),
        F.lit("curate_run").alias("event"),
        "run_id",
        F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("bigint").alias("feature_count"),
        F.lit(None).cast("string").alias("bucket"),
        "key",
        F.col("raw_features").cast("bigint").alias("raw_features"),
        F.coalesce("deduped", F.lit(0)).cast("bigint").alias("deduped"),
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce("partitions", F.array().cast("array<string>")).alias("partitions"),
    ).write.mode("overwrite").parquet(records_at)


def new_lake(spark: SparkSession, stored: DataFrame | None, label: str) -> Lake:
    """A fresh lake below the shared folder, its table seeded with ``stored`` when given."""
    lake = Lake(new_job_dir(spark, label))
    if stored is not None:
        stage_table(stored, lake.table)
    return lake


# Jobs over a folder of lake tables.


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, folder, "feed_docs"), read_table(spark, folder, "quakes")


def curate_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curate all landed documents as one batch into a copy of the stored table; the table after."""
    docs, stored = _inputs(spark, folder)
    lake = new_lake(spark, stored, "curate-batch")
    curate_run(spark, docs, lake, f"batch-{uuid.uuid4().hex[:12]}")
    return read_curated(spark, lake.table)


def curate_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The run record of one batch of all landed documents merged into the stored table."""
    docs, stored = _inputs(spark, folder)
    lake = new_lake(spark, stored, "curate-summary")
    s = curate_run(spark, docs, lake, f"batch-{uuid.uuid4().hex[:12]}")
    return spark.createDataFrame(
        [(s.raw_features, s.deduped, s.rows_written, s.partitions)],
        "raw_features BIGINT, deduped BIGINT, rows_written BIGINT, partitions ARRAY<STRING>",
    )


def touched_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The event days a batch of all landed documents would rewrite, with their storage prefixes."""
    from seismolake.functions.columns import partition_prefix

    configure(spark)
    docs = read_table(spark, folder, "feed_docs")
    return (
        batch_of(docs)
        .select("dt")
        .distinct()
        .select("dt", partition_prefix("dt").alias("prefix"))
        .orderBy("dt")
    )


def upsert_losers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feature rows a batch upsert discards, and whether a stored or incoming row beat each."""
    docs, stored = _inputs(spark, folder)
    parsed = parse_documents(with_arrival(docs))
    incoming = require_keys(incoming_rows(parsed))
    touched = batch_winners(incoming).select("dt").distinct()
    stored_touched = stored.join(touched, "dt", "left_semi")
    return merge_losers(stored_touched, incoming)


def rebuild(docs: DataFrame) -> DataFrame:
    """The curated table rebuilt from documents alone: the latest row of every event."""
    return conform(batch_of(docs))


def rebuild_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the curated table from the whole raw zone into an empty table; the table after."""
    configure(spark)
    docs = read_table(spark, folder, "feed_docs")
    lake = new_lake(spark, None, "rebuild")
    curate_run(spark, docs, lake, f"rebuild-{uuid.uuid4().hex[:12]}")
    return read_curated(spark, lake.table)


def region_counts_from_raw(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Daily counts by region over 30 days of a table rebuilt from the raw zone alone.

    Without ``as_of`` the report day is the latest event day of the rebuilt table, taken as a
    scalar subquery so the whole report stays one plan.
    """
    configure(spark)
    docs = read_table(spark, folder, "feed_docs")
    table = rebuild(docs)
    day = F.lit(as_of) if as_of is not None else table.select(F.max("dt")).scalar()
    return daily_by_region(_lookback(table, day, 30))


def _lookback(table: DataFrame, as_of, days: int) -> DataFrame:
    if isinstance(as_of, str):
        return visible_days(table, as_of, days)
    cutoff = F.greatest(F.date_sub(as_of.cast("date"), days).cast("string"), F.lit("2024-01-01"))
    return table.where((F.col("dt") >= cutoff) & (F.col("dt") <= as_of))


def fresh_dashboard_metrics(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Headline figures of the table after upserting all landed documents into the stored one."""
    table = curate_batch_job(spark, folder)
    day = as_of if as_of is not None else table.agg(F.max("dt")).first()[0]
    if day is None:
        return headline(table.limit(0))
    return headline(most_recent(visible_days(table, day, 7), 200))


def stored_vs_rebuilt(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose stored rows differ from a rebuild from the raw zone."""
    docs, stored = _inputs(spark, folder)

    others = [c for c in CURATED_COLUMNS if c not in ("event_id", "updated_time")]

    def side(rows: DataFrame, name: str) -> DataFrame:
        # The greatest row has the greatest version, and it is the whole side if it is the only one.
        return rows.groupBy("event_id").agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.max(F.struct("updated_time", *others)).alias(f"_{name}")
        )

    # A rebuild has one row per event, so an event is the same if it is stored once, with that row.
    both = side(conform(stored), "stored").join(side(rebuild(docs), "rebuilt"), "event_id", "full")
    same = F.col("stored_rows").eqNullSafe(F.col("rebuilt_rows")) & F.col("_stored").eqNullSafe(F.col("_rebuilt"))
    return both.where(~same).select(
        "event_id",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.coalesce("rebuilt_rows", F.lit(0)).alias("rebuilt_rows"),
        F.col("_stored.updated_time").alias("stored_updated"),
        F.col("_rebuilt.updated_time").alias("rebuilt_updated"),
    )


def daily_curate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the raw zone one landing day at a time into a copy of the stored table; the table after."""
    docs, stored = _inputs(spark, folder)
    lake = new_lake(spark, stored, "daily-batches")
    curate_runs(
        spark,
        docs.withColumn("run_id", F.concat(F.lit("day-"), F.col("ingest_dt"))),
        lake,
        f"{lake.root}/stage/days",
        order=["ingest_dt"],
    )
    return read_curated(spark, lake.table)


def curate_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each landing day's curation run changed in the stored table, for copies that follow it."""
    docs, stored = _inputs(spark, folder)
    lake = new_lake(spark, stored, "change-feed")
    runs = docs.withColumn("run_id", F.col("ingest_dt"))
    curate_runs(spark, runs, lake, f"{lake.root}/stage/days", order=["ingest_dt"], changes=True)
    return read_changes(spark, lake).withColumnRenamed("run_id", "ingest_dt")
