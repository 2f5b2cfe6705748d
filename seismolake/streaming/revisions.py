"""The current curated row of every event, kept while the publication log is read as a stream.

A streaming aggregation holds, per event, the greatest revision under the table's version rule
(greatest updated time, a NULL one beating every value, ties to the later publication). It is a
``max`` over a struct, so micro-batches may come in any order and split the log anywhere, and a
repeated revision changes nothing. Each micro-batch appends the rows it changed to a change
table, partitioned by batch id and replaced whole when a batch is re-delivered; the current
table is the greatest change per event.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.operators.latest import latest_per_key, version_order
from seismolake.plans.revisions import revision_rows
from seismolake.schemas import CURATED_COLUMNS
from seismolake.session import configure, new_job_dir
from seismolake.streaming.sources import run_available, table_stream

def current_rows(rows: DataFrame) -> DataFrame:
    """Per event the greatest revision row, with its ``published_time``; works on streams too."""
    order = version_order("updated_time") + [F.col("published_time")]
    return latest_per_key(rows, "event_id", order, columns=CURATED_COLUMNS + ["published_time"])


def append_changes(root: str):
    """The ``foreachBatch`` function writing a batch's changed rows under ``batch_id=<id>``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(root)
        )

    return handle


def keep_current(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Run the current-row aggregation over the streaming ``log`` to its end; the current table."""
    changes = f"{root}/changes"
    run_available(
        current_rows(revision_rows(log)),
        append_changes(changes),
        f"{root}/checkpoint",
        f"current-{uuid.uuid4().hex[:8]}",
        output_mode="update",
    )
    return current_rows(spark.read.parquet(changes)).select(*CURATED_COLUMNS)


def stream_latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The current curated row of every event after reading the whole publication log as a stream."""
    configure(spark)
    log = table_stream(spark, folder, "feed_revisions")
    return keep_current(spark, log, new_job_dir(spark, "stream-current"))
