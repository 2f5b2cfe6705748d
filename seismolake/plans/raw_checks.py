"""Jobs that take stock of the raw zone: validity, quarantine, flattening, inventory, gaps, refetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.columns import epoch_ms_to_timestamp
from seismolake.operators.flatten import feature_count, flatten_documents, parse_documents
from seismolake.session import configure, new_job_dir
from seismolake.sources.json_fields import profile_fields
from seismolake.sources.raw_zone import land_documents, scan_documents, with_fetch_metadata
from seismolake.sources.tables import read_table


def document_validity(docs: DataFrame) -> DataFrame:
    """Per landed document: whether it parses and how many features it holds (NULL when bad)."""
    parsed = parse_documents(docs)
    return parsed.select(
        "path",
        "ingest_dt",
        "hour",
        "valid",
        F.when(F.col("valid"), feature_count()).alias("feature_count"),
    )


def bad_documents(docs: DataFrame) -> DataFrame:
    """Documents that cannot be curated, with the stored text and the reason."""
    return parse_documents(docs).where(~F.col("valid")).select("path", "payload", "reason")


def flattened_features(docs: DataFrame) -> DataFrame:
    """One curated row per feature of every valid document, with its path and position."""
    return flatten_documents(parse_documents(docs), keep=["path"])


def repeated_payloads(docs: DataFrame) -> DataFrame:
    """Payload texts stored under two or more paths, with all of those paths."""
    return (
        docs.groupBy(F.xxhash64("payload").alias("_h"), "payload")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("copies") >= 2)
        .select(F.col("paths")[0].alias("first_path"), "copies", "paths")
    )


def daily_inventory(docs: DataFrame) -> DataFrame:
    """Per landing day: documents, payload bytes, bad documents and features of valid documents."""
    parsed = parse_documents(docs)
    return parsed.groupBy("ingest_dt").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.count_if(~F.col("valid")).cast("bigint").alias("bad_documents"),
        F.coalesce(F.sum(F.when(F.col("valid"), feature_count())), F.lit(0)).cast("bigint").alias("features"),
    )


def _landing_hour(docs: DataFrame) -> F.Column:
    return F.to_timestamp(F.concat_ws(" ", "ingest_dt", F.concat(F.col("hour"), F.lit(":00:00"))))


def missing_hours(docs: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Full landing hours in a range that hold no document.

    The range starts at the earliest landing hour; it ends at the latest landing hour of a valid
    document landed within an hour of its request's end, so late re-fetches do not stretch it.
    """
    hours = docs.select(_landing_hour(docs).alias("h"), "payload", "modified_time")
    meta = with_fetch_metadata(parse_documents(docs).select("payload", "valid", "modified_time", "ingest_dt", "hour"))
    on_time = meta.where(
        F.col("valid")
        & F.col("endtime").isNotNull()
        & (F.unix_millis("modified_time") - F.col("endtime") <= 3_600_000)
    )
    bounds = hours.agg(F.min("h").alias("lo")).crossJoin(
        on_time.agg(F.max(_landing_hour(on_time)).alias("hi"))
    )
    if first is not None:
        bounds = bounds.withColumn("lo", F.lit(first).cast("timestamp"))
    if last is not None:
        bounds = bounds.withColumn("hi", F.lit(last).cast("timestamp"))
    grid = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("gap_start")
    )
    landed = hours.select(F.col("h").alias("gap_start")).distinct()
    return grid.join(landed, "gap_start", "left_anti")


def fetch_windows(docs: DataFrame) -> DataFrame:
    """Valid documents with their fetch (generated) and request window; others are skipped."""
    read = with_fetch_metadata(parse_documents(docs))
    answers = F.col("valid") & F.col("starttime").isNotNull() & F.col("endtime").isNotNull()
    # Spark would run a filter before the parse, and so parse every document again for each part of it.
    # An explosion of nothing drops the same rows and stays behind the parse.
    return read.withColumn("_kept", F.explode(F.when(answers, F.array(F.lit(True))))).drop("_kept")


def refetches(docs: DataFrame) -> DataFrame:
    """Request windows answered by two or more distinct fetches."""
    return (
        fetch_windows(docs)
        .groupBy("starttime", "endtime")
        .agg(
            F.count_distinct("generated").alias("fetches"),
            F.min("generated").alias("_first"),
            F.max("generated").alias("_last"),
        )
        .where(F.col("fetches") >= 2)
        .select(
            epoch_ms_to_timestamp("endtime").alias("window_end"),
            "fetches",
            epoch_ms_to_timestamp("_first").alias("first_fetch"),
            epoch_ms_to_timestamp("_last").alias("last_fetch"),
        )
    )


# Jobs over a folder of lake tables.


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "feed_docs")


def feature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and feature count of every landed document."""
    return document_validity(_docs(spark, folder))


def raw_zone_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw zone to a new place, one object per document, and take stock of the objects found there."""
    root = new_job_dir(spark, "raw-copy")
    land_documents(_docs(spark, folder), root)
    return scan_documents(spark, root).select(
        "path",
        "source",
        "ingest_dt",
        "hour",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("sha256"),
    )


def feed_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types that the landed features really carry, to notice a drift of the format."""
    return profile_fields(_docs(spark, folder))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents that cannot be curated, with the reason."""
    return bad_documents(_docs(spark, folder))


def flatten_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature of every valid landed document as a curated row, with path and position."""
    return flattened_features(_docs(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads landed under more than one path."""
    return repeated_payloads(_docs(spark, folder))


def raw_daily_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, bytes, bad documents and features per landing day."""
    return daily_inventory(_docs(spark, folder))


def landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which no raw document landed."""
    return missing_hours(_docs(spark, folder))


def refetched_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction windows landed more than once, with the first and last fetch."""
    return refetches(_docs(spark, folder))


# Reference SQL (DuckDB dialect, tables as views under their names).

DUPLICATE_DOCUMENTS_SQL = """
SELECT list_sort(list(path))[1] AS first_path, count(*) AS copies, list_sort(list(path)) AS paths
FROM feed_docs GROUP BY payload HAVING count(*) >= 2
"""

# Reference SQL (DuckDB dialect): what a copy of the raw zone has to hold.
RAW_ZONE_COPY_SQL = """
SELECT path,
       CASE WHEN regexp_matches(path, '(^|/)source=[^/]*/') THEN regexp_extract(path, '(^|/)source=([^/]*)/', 2) END AS source,
       CASE WHEN regexp_matches(path, '(^|/)dt=[^/]*/') THEN regexp_extract(path, '(^|/)dt=([^/]*)/', 2) END AS ingest_dt,
       CASE WHEN regexp_matches(path, '(^|/)hour=[^/]*/') THEN regexp_extract(path, '(^|/)hour=([^/]*)/', 2) END AS hour,
       CAST(strlen(payload) AS BIGINT) AS payload_bytes,
       sha256(payload) AS sha256
FROM feed_docs
"""
