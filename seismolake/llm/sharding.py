"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.running import SLICES, running_total, source_key
from seismolake.llm.storage import staged


def interleave_shards(docs: DataFrame, shards: int = 40, seed: int = 7) -> DataFrame:
    """Deal all documents into ``shards`` shards by proportional stratified interleaving.

    The rows of each source are shuffled by a seeded hash of their id and ranked; a row's rank
    divided by its source's size says how far into its source it lies. Sorting all rows by that
    fraction interleaves the sources in proportion, so equal cuts of the order hold the same
    mixture. Shard sizes differ by one row at most.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for the record), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard from 0. A null text counts as empty, null
    sources form a source of their own, repeated rows are dealt one by one, and an empty table
    gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = staged(
        docs.select(
            F.col("doc_id"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            source_key(F.col("source")).alias("stratum"),
            F.xxhash64(F.lit(seed), F.col("doc_id")).alias("shuffle_key"),
            F.lit(1).cast("long").alias("one"),
        ).withColumn("piece", F.shiftrightunsigned("shuffle_key", 52)),
        "shard-keys",
    )
    tie = ["doc_id", "text_crc32", "size"]
    ranked = running_total(keyed, ["stratum"], "piece", ["shuffle_key", *tie], "one").select(
        "doc_id",
        "size",
        "text_crc32",
        "stratum",
        "one",
        ((F.col("before") + 0.5) / F.col("total")).alias("fraction"),
    )
    ranked = staged(
        ranked.withColumn("piece", F.floor(F.col("fraction") * SLICES)), "shard-fractions"
    )
    placed = running_total(ranked, [], "piece", ["fraction", "stratum", *tie], "one")
    shard = F.expr(f"before * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        (F.col("before") - first).alias("slot"),
    )
