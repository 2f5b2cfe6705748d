"""Run records, quarantined documents and dead letters, kept as ordinary tables.

Each table is partitioned by ``batch``, the unit a job retries: the run id of a single run, the
stage label of a sequence of runs written together. A write overwrites only its own batch, so a
run or sequence that is retried or replayed (a streaming batch after a restart) leaves one set
of records. Partitioning by batch rather than by run keeps the file count to one per write task
however many runs a sequence holds; ``run_id`` stays an ordinary column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from seismolake.schemas import QUARANTINE_SCHEMA, RUN_LOG_SCHEMA


BATCH = "batch"


def _write_run_partition(df: DataFrame, root: str, batch: str) -> None:
    (
        df.withColumn(BATCH, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(root)
    )


def append_quarantine(bad: DataFrame, root: str, run_id: str) -> None:
    """Keep a run's bad documents (path, payload, reason) for inspection."""
    _write_run_partition(
        bad.select("path", "payload", "reason", F.lit(run_id).alias("run_id")), root, run_id
    )


def curate_record(
    spark: SparkSession,
    run_id: str,
    raw_features: int,
    deduped: int,
    rows_written: int,
    partitions: list[str],
    key: str | None = None,
) -> DataFrame:
    """One ``curate_run`` record as a one-row frame in the run-log schema.

    ``key`` names the one document a run curated, when it curated exactly one.
    """
    now = _dt.datetime.now(_dt.timezone.utc)
    row = (now, "curate_run", run_id, None, None, None, key, raw_features, deduped, rows_written, partitions)
    return spark.createDataFrame([row], RUN_LOG_SCHEMA)


def append_run_record(record: DataFrame, root: str, run_id: str) -> None:
    """Append the record of run ``run_id``, replacing any earlier record of the same run."""
    _write_run_partition(record, root, run_id)


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run records written under ``root``."""
    return _read(spark, root, RUN_LOG_SCHEMA)


def write_run_table(rows: DataFrame, root: str, batch: str) -> None:
    """Write the rows of one batch of runs, replacing that batch's earlier rows."""
    _write_run_partition(rows, root, batch)


def _read(spark: SparkSession, root: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def read_run_table(spark: SparkSession, root: str, schema) -> DataFrame:
    """A batch-partitioned run table; a table never written is empty."""
    try:
        return _read(spark, root, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined documents written under ``root``."""
    return _read(spark, root, QUARANTINE_SCHEMA)
