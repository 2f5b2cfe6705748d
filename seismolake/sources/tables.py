"""Table scans: the lake's Parquet tables and the curated table with its visible-day range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from seismolake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, DATA_COLUMNS

# The curated table shows no day before this one, whatever the files hold.
FIRST_VISIBLE_DAY = "2024-01-01"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """The day-partitioned curated table under ``root``, with its one explicit schema.

    A missing table is an empty one; any other read error is raised.
    """
    try:
        return (
            spark.read.schema(CURATED_SCHEMA)
            .option("basePath", root)
            .parquet(root)
            .select(*CURATED_COLUMNS)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], CURATED_SCHEMA)
        raise


def conform(df: DataFrame) -> DataFrame:
    """Cast to the curated columns and order; NaN magnitudes and coordinates become NULL."""
    cols = []
    for field in CURATED_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.dataType.typeName() == "double":
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def visible_days(df: DataFrame, as_of: str, lookback_days: int) -> DataFrame:
    """Rows whose event day lies in the lookback ending at ``as_of``, both ends included.

    A lookback of 7 days spans 8 calendar days. Days are compared as YYYY-MM-DD text so the
    predicate prunes partitions; days before the table's first visible day or after ``as_of``
    are never seen.
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), lookback_days).cast("string")
    low = F.greatest(cutoff, F.lit(FIRST_VISIBLE_DAY))
    return df.where((F.col("dt") >= low) & (F.col("dt") <= F.lit(as_of)))


def write_days(
    rows: DataFrame, root: str, observation: Observation | None = None, by_day: bool = False
) -> None:
    """Replace the event days present in ``rows`` under ``root``; other days keep their files.

    Dynamic partition overwrite is set on the writer itself, because the session default
    (static) would replace the whole table. The rebalance hint lets adaptive execution split a
    large day into several files instead of writing it from one task. With ``observation``,
    the write also reports the rows written (``rows``) and the days written (``days``), so no
    separate job has to count them. Rows that are read from files of one day each (``by_day``) are
    written as they come, without another shuffle.
    """
    out = conform(rows)
    if observation is not None:
        out = out.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set("dt")).alias("days"),
        )
    (
        (out if by_day else out.hint("rebalance", "dt"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(root)
    )


def stage_table(rows: DataFrame, root: str) -> None:
    """Write a snapshot of the curated table as a fresh day-partitioned table under ``root``."""
    conform(rows).hint("rebalance", "dt").write.mode("errorifexists").partitionBy("dt").parquet(root)


def read_days(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """Stored rows of the given event days only; the ``isin`` on the partition column prunes the scan."""
    return read_curated(spark, root).where(F.col("dt").isin(days))


def rewrite_days(spark: SparkSession, rows: DataFrame, root: str, days: list[str]) -> None:
    """Make ``rows`` all that the given event days hold; other days keep their files.

    Replacing the days present in ``rows`` leaves a day that lost every row as it was, so each such
    day is then overwritten by nothing. Stopped in between, the same call can be made again.
    """
    written = Observation()
    write_days(rows, root, written)
    nothing = spark.createDataFrame([], CURATED_SCHEMA).select(*DATA_COLUMNS)
    for day in sorted(set(days) - set(written.get["days"] or [])):
        nothing.write.mode("overwrite").parquet(f"{root}/dt={day}")
