"""Intermediate tables of corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seismolake.session import new_job_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a fresh Parquet table in the shared folder and read it back.

    Later steps then read a small table instead of repeating the scan behind it, and a lost
    executor costs only the reading task, never the steps before it.
    """
    path = new_job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
