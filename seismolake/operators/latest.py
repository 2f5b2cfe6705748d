"""Latest row per key, by a version that a NULL beats and an arrival order that breaks ties.

The reduction is an aggregation of ``max`` over a struct that leads with the ordering columns and
carries the whole row. Spark computes it partially on the map side before the key shuffle, so a
key that holds a third of all rows is combined in every map task and never lands whole in one
task, unlike a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_order(version: str) -> list[Column]:
    """Ordering columns of a version: a NULL version first beats every value, then the greatest."""
    return [F.col(version).isNull(), F.col(version)]


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the whole row whose ``order`` tuple is greatest.

    Fields are never mixed across rows. Rows equal in every ordering column are broken by the
    row's own values, so the result is deterministic; rows equal in everything are one. The result
    stays dealt by the key, so that joining or grouping it by the key again needs no shuffle. A column
    that ``order`` gives by its name is sent through the reduction once, not also as part of the row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else df.columns
    named = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    packed = F.struct(
        *[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in cols if c not in named]).alias("_row"),
    )

    def kept(c: str) -> Column:
        return F.col(c) if c in keys else F.col(f"_w.{named.get(c, f'_row.{c}')}").alias(c)

    return df.groupBy(*keys).agg(F.max(packed).alias("_w")).select(*[kept(c) for c in cols])
