"""Batch reduction and the partition-scoped merge of a batch into the stored table.

The version rule of the curated table: per ``event_id`` the row with the greatest
``updated_time`` wins, a NULL version beating every value, and ties go to the later arrival.
An incoming row carries its arrival as ``_arrival``, a struct chosen by the caller (landing
order for a batch of landed documents, entry order for a notification), and ``position``, the
feature's index in its document. In a merge, stored rows arrive before every incoming row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.operators.latest import latest_per_key, version_order
from seismolake.schemas import CURATED_COLUMNS

ARRIVAL_COLUMNS = ["_arrival", "path", "position"]
# Landing order of documents in the raw zone.
LANDING_ORDER = ["ingest_dt", "hour", "modified_time", "path"]
STORED = 0
INCOMING = 1


def with_arrival(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Add ``_arrival``, the struct of the columns that order documents, earliest first."""
    cols = order if order is not None else LANDING_ORDER
    return docs.withColumn("_arrival", F.struct(*[F.col(c) for c in cols]))


def arrival_order() -> list[Column]:
    """Ordering columns of an incoming row's arrival, earliest first."""
    return [F.col("_arrival"), F.col("position")]


def merge_order() -> list[Column]:
    """The version rule with the arrival tie-break; stored rows arrive before incoming ones."""
    return version_order("updated_time") + [F.col("_from")] + arrival_order()


def batch_winners(incoming: DataFrame) -> DataFrame:
    """The latest incoming row per event, by the merge order, with its arrival columns kept."""
    order = [*version_order("updated_time"), "_arrival", "position"]
    return latest_per_key(incoming, "event_id", order, columns=CURATED_COLUMNS + ARRIVAL_COLUMNS)


def stored_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows in the shape of merge candidates: source tag and NULL arrival columns."""
    arrival_type = incoming.schema["_arrival"].dataType
    return stored.select(
        *CURATED_COLUMNS,
        F.lit(None).cast(arrival_type).alias("_arrival"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("int").alias("position"),
        F.lit(STORED).alias("_from"),
    )


def merge(stored_touched: DataFrame, winners: DataFrame) -> DataFrame:
    """Reduce the stored rows of the touched days together with the batch winners, per event.

    Returns one curated row per event found on either side. The reduction combines partially
    before its shuffle, so a busy day or a long event history never lands whole in one task.
    """
    candidates = stored_candidates(stored_touched, winners).unionByName(
        winners.select(*CURATED_COLUMNS, *ARRIVAL_COLUMNS).withColumn("_from", F.lit(INCOMING))
    )
    return latest_per_key(candidates, "event_id", merge_order(), columns=CURATED_COLUMNS)


def merge_losers(stored_touched: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every incoming row that a merge discards, with which side beat it and the winner's version.

    The winner of an event is the greatest candidate among the stored rows of the touched days
    and all incoming rows; the reduction is associative, so this equals reducing the batch first.
    """
    candidates = stored_candidates(stored_touched, incoming).unionByName(
        incoming.select(*CURATED_COLUMNS, *ARRIVAL_COLUMNS).withColumn("_from", F.lit(INCOMING))
    )
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(merge_order())])
    winners = candidates.groupBy("event_id").agg(
        F.max(F.struct(rank.alias("k"), F.col("_from"), F.col("updated_time"))).alias("_w")
    )
    mine = incoming.withColumn("_from", F.lit(INCOMING)).withColumn("_k", rank)
    return (
        mine.join(winners, "event_id")
        .where(F.col("_k") != F.col("_w.k"))
        .select(
            "path",
            "position",
            "event_id",
            "updated_time",
            F.when(F.col("_w._from") == STORED, "stored").otherwise("incoming").alias("winner_from"),
            F.col("_w.updated_time").alias("winner_updated_time"),
        )
    )
