"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.running import SLICES, running_total, source_key
from seismolake.llm.storage import staged

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight of a document: 1, or a quarter if its words are oddly short or long on average."""
    mean = F.try_divide(F.octet_length(text), words)
    return F.when((mean >= 3) & (mean <= 12), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Add ``target`` to one row per source (``stratum``, ``source_size``).

    The sources, in order, take the given weights in turn and share the sum of all sizes by
    weight. No target exceeds three times its source's size; what is cut off goes to the others
    by weight. Sources reach their cap in the order of cap over weight, so one pass over that
    order finds the level at which the rest is shared.
    """
    place = F.row_number().over(Window.partitionBy().orderBy("stratum")) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * MOST_EPOCHS)
    filling = Window.partitionBy().orderBy(F.col("cap") / F.col("weight"), "stratum")
    ahead = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(ahead), F.lit(0))
    levels = capped.withColumn("level", left / F.sum("weight").over(onward))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    first_fit = F.struct(F.col("cap") / F.col("weight"), F.col("stratum"), F.col("level").alias("level"))
    shared = F.min(F.when(fits, first_fit)).over(everything)
    return levels.withColumn(
        "target",
        F.coalesce(
            F.least(F.col("cap").cast("double"), shared["level"] * F.col("weight")),
            F.col("cap").cast("double"),
        ),
    ).drop("weight", "cap", "level")


def sampling_keys(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``stratum``, ``size`` in words and the sampling key of each document.

    The key is exponential with the document's quality weight as its rate: taking documents by
    rising key draws them without replacement with chances in proportion to their weights.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
    uniform = (drawn + 0.5) * F.lit(2.0**-53)
    return (
        docs.withColumn("stratum", source_key(F.col("source")))
        .withColumn("size", word_count(F.col("text")))
        .withColumn("sampling_key", -F.log(uniform) / prose_weight(F.col("text"), F.col("size")))
    )


def mixing_plan(keyed: DataFrame) -> DataFrame:
    """One row per source: its size, target, number of complete epochs and the last key of the rest.

    ``keyed`` holds ``stratum``, ``size`` and ``sampling_key``. Complete epochs come first; the
    rest of the target takes documents by rising key, as long as a document's middle word still
    lies within it, so a source misses its target by half a document at most.
    """
    totals = source_targets(keyed.groupBy("stratum").agg(F.sum("size").alias("source_size")))
    # Written, the table has a known size, and Spark need not deal the documents by source to join it.
    size = F.col("source_size")
    epochs = F.when(size > 0, F.floor(F.try_divide("target", "source_size"))).otherwise(0)
    plan = staged(
        totals.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * size),
        "source-targets",
    )
    piece = F.floor(SLICES * (1 - F.exp(-F.col("sampling_key") / 4)))
    running = running_total(
        keyed.withColumn("piece", piece), ["stratum"], "piece", ["sampling_key"], "size"
    )
    last = (
        running.join(plan.select("stratum", "rest"), "stratum")
        .where(F.col("before") + F.col("size") / 2 <= F.col("rest"))
        .groupBy("stratum")
        .agg(F.max("sampling_key").alias("last_key"))
    )
    return plan.join(last, "stratum", "left").drop("rest")


def copies(plan_row_key: Column) -> Column:
    """How often the mix takes a document, from its key and its source's plan."""
    in_rest = F.coalesce(plan_row_key <= F.col("last_key"), F.lit(False))
    return F.col("epochs") + in_rest.cast("long")


def mix_sizes(docs: DataFrame, seed: int = 11) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``. A null text has no
    words, null sources form one source, rows equal in id and text share their fate, and an
    empty table gives no rows.
    """
    keyed = staged(
        sampling_keys(docs.select("doc_id", "text", "source"), seed).drop("text", "source"),
        "mixing-keys",
    )
    return keyed.join(staged(mixing_plan(keyed), "mixing-plan"), "stratum").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies(F.col("sampling_key"))).alias("taken"),
    )


def mix_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with its own columns.

    The plan has one row per source, so the texts are not shuffled.
    """
    need = docs.select("doc_id", "text", "source")
    keyed = staged(sampling_keys(need, seed).drop("text", "source", "doc_id"), "mixing-keys")
    plan = staged(mixing_plan(keyed), "mixing-plan").select("stratum", "epochs", "last_key")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    taken = (
        sampling_keys(docs.select(row, "doc_id", "text", "source"), seed)
        .select("_row", "stratum", "sampling_key")
        .join(plan, "stratum")
        .select("_row", F.explode(F.array_repeat(F.lit(1), copies(F.col("sampling_key")).cast("int"))))
    )
    return taken.select("_row.*")
