"""seismolake: an earthquake-feed data lake on Apache Spark.

Raw GeoJSON documents are landed from overlapping hourly poll windows, flattened and validated,
reduced to the latest revision of each event and upserted into a Parquet table partitioned by
event day. Analyses, data-quality checks, run logs and alarms are Spark DataFrame jobs over that
table and over the raw zone.
"""

__all__ = ["schemas", "session"]
