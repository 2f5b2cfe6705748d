"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links ``a``, ``b`` the smallest node of its component.

    Returns ``node`` and ``component``. Each round turns the links into stars twice: first every
    node's larger neighbours move to its smallest one, then all its smaller ones do. Components
    stay what they are while the links shrink to one star each, in a number of rounds that grows
    with the logarithm of a component's size. A node's smallest neighbour is a minimum, so no
    task gathers the neighbours of a node.
    """
    links = staged(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high <> low")
        .distinct(),
        "links",
    )
    seen = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("_m"))
        root = F.least("_m", "node")
        large = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), root.alias("low"))
            .where("high <> low")
            .distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("_m"))
        small = large.join(least, "high").select(
            F.when(F.col("low") == F.col("_m"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("_m").alias("low"),
        )
        links = staged(small.distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select("low").distinct()
    return links.toDF("node", "component").union(roots.select(F.col("low"), F.col("low")))
