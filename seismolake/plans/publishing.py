"""Publishing the stored table: dashboard datasets, saved-query exports and ad hoc SQL.

The dashboard's five datasets share two lookbacks of the stored table (7 and 30 days, pruned to
their partitions at the scan). Saved queries run by name and each result is kept as CSV with a
header under ``results/<name>/``. Ad hoc SQL sees the stored table as the view ``earthquakes``
and takes ``:as_of`` as a named parameter, so callers never paste values into the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seismolake.plans.analytics import (
    DAILY_BY_REGION_SQL,
    DEFAULT_AS_OF,
    MAGNITUDE_HISTOGRAM_SQL,
    RECENT_EVENTS_SQL,
    daily_by_region,
    daily_counts,
    headline,
    magnitude_histogram,
    map_positions,
    most_recent,
    strong_events,
)
from seismolake.session import configure, new_job_dir
from seismolake.sources.tables import read_table, visible_days

VIEW = "earthquakes"

# The saved queries: name and the function of the stored table and report day.
SAVED_QUERIES: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "recent_events": lambda t, d: most_recent(visible_days(t, d, 7), 100),
    "daily_by_region": lambda t, d: daily_by_region(visible_days(t, d, 30)),
    "magnitude_histogram": lambda t, d: magnitude_histogram(visible_days(t, d, 30)),
}

# The default ad hoc question: events and largest magnitude per day of the week up to as_of.
DEFAULT_SQL = f"""
SELECT dt, count(*) AS events, max(mag) AS max_mag
FROM {VIEW}
WHERE dt BETWEEN date_format(date_sub(to_date(:as_of), 7), 'yyyy-MM-dd') AND :as_of
GROUP BY dt
ORDER BY dt
"""


def dashboard_datasets(table: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """The dashboard's datasets at ``as_of``: latest 200, headline, map points, daily counts, strong."""
    latest = most_recent(visible_days(table, as_of, 7), 200)
    return {
        "latest_events": latest,
        "headline_metrics": headline(latest),
        "map_points": map_positions(latest),
        "daily_counts": daily_counts(visible_days(table, as_of, 30)),
        "strong_events": strong_events(latest),
    }


def save_results(results: dict[str, DataFrame], root: str, fmt: str = "csv") -> DataFrame:
    """Write each result under ``root/<name>/`` (CSV with a header, or JSON lines) and count it.

    The rows are counted while they are written.
    """
    spark = next(iter(results.values())).sparkSession
    rows = []
    for name, df in results.items():
        path = f"{root}/{name}"
        written = Observation(name)
        writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.json(path)
        rows.append((name, written.get["rows"], path))
    return spark.createDataFrame(rows, "name STRING, result_rows BIGINT, path STRING")


def dashboard_refresh(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build and save the dashboard's datasets from the stored table; one row per dataset."""
    configure(spark)
    table = read_table(spark, folder, "quakes")
    saved = save_results(dashboard_datasets(table, as_of), f"{new_job_dir(spark, 'dashboard')}/datasets", "json")
    return saved.select(F.col("name").alias("dataset"), "result_rows", "path")


def named_query_export(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the saved queries at ``as_of``, keep each result as CSV under results/; rows per query."""
    configure(spark)
    table = read_table(spark, folder, "quakes")
    results = {name: query(table, as_of) for name, query in SAVED_QUERIES.items()}
    saved = save_results(results, f"{new_job_dir(spark, 'export')}/results")
    return saved.select(F.col("name").alias("query_name"), "result_rows")


def run_sql(spark: SparkSession, table: DataFrame, sql: str, as_of: str) -> DataFrame:
    """Answer ``sql`` over ``table`` exposed as the view ``earthquakes``, with ``:as_of`` bound."""
    table.createOrReplaceTempView(VIEW)
    return spark.sql(sql, args={"as_of": as_of})


def named_sql(spark: SparkSession, folder: str, sql: str = DEFAULT_SQL, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ad hoc SQL over the stored table with an ``as_of`` parameter."""
    configure(spark)
    return run_sql(spark, read_table(spark, folder, "quakes"), sql, as_of)


# Reference SQL (DuckDB dialect): rows of each saved query's result at the default report day.
NAMED_QUERY_EXPORT_SQL = f"""
SELECT 'recent_events' AS query_name, (SELECT count(*) FROM ({RECENT_EVENTS_SQL})) AS result_rows
UNION ALL
SELECT 'daily_by_region', (SELECT count(*) FROM ({DAILY_BY_REGION_SQL}))
UNION ALL
SELECT 'magnitude_histogram', (SELECT count(*) FROM ({MAGNITUDE_HISTOGRAM_SQL}))
"""
