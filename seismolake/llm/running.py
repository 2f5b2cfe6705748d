"""Running totals over very large ordered groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def source_key(source: Column) -> Column:
    """A text that is never null and sorts as the sources do by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def running_total(
    rows: DataFrame, group: list[str], piece: str, order: list[str], value: str
) -> DataFrame:
    """Add ``before`` (sum of ``value`` over the rows ahead in the group) and ``total`` (of the group).

    ``piece`` is an integer column that never falls along the order ``order``. The sum runs
    within each piece of a group, and starts from the sum of the pieces ahead, so a group that
    holds a third of all rows is spread over as many tasks as it has pieces. Rows that tie in
    ``order`` take any order among themselves.
    """
    by_group = Window.partitionBy(*group) if group else Window.partitionBy()
    ahead = by_group.orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        rows.groupBy(*group, piece)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *group,
            piece,
            F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"),
            F.sum("_sum").over(by_group).alias("total"),
        )
    )
    within = (
        Window.partitionBy(*group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(pieces, [*group, piece])
        .withColumn("before", F.col("_ahead") + F.col("_within"))
        .drop("_ahead", "_within")
    )
