"""The explicit schemas used for every read and write.

The curated table has one schema for both writing and reading, so files never drift from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the curated table, in table order; dt (the UTC event day) is the partition column.
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("updated_time", T.TimestampType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("magtype", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("depth_km", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("tsunami", T.IntegerType()),
        T.StructField("sig", T.IntegerType()),
        T.StructField("alert", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("net", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]
# What a curation run changed in the curated table.
CHANGE_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("change", T.StringType()), *CURATED_SCHEMA.fields]
)
DATA_COLUMNS = [c for c in CURATED_COLUMNS if c != "dt"]

# The feature properties the jobs read; any other key in a document is ignored. Whole numbers are
# read as doubles, since JSON may write them as 100.0 or 1.7e12.
PROPERTIES_TYPE = T.StructType(
    [
        T.StructField("mag", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("updated", T.DoubleType()),
        T.StructField("magType", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("tsunami", T.DoubleType()),
        T.StructField("sig", T.DoubleType()),
        T.StructField("alert", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("net", T.StringType()),
    ]
)
FEATURE_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("properties", PROPERTIES_TYPE),
        T.StructField("geometry", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A landed document is parsed as the only element of an array under this key.
WRAPPING_KEY = "landed_document"


def _wrapped_document(document: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField(WRAPPING_KEY, T.ArrayType(document)),
            T.StructField(CORRUPT_COLUMN, T.StringType()),
        ]
    )


# A landed document parsed for its features; a wrongly typed field or broken syntax sets the
# corrupt-record column.
DOCUMENT_SCHEMA = _wrapped_document(T.StructType([T.StructField("features", T.ArrayType(FEATURE_TYPE))]))
# The same for a document of any type, where only broken syntax does.
ANY_DOCUMENT_SCHEMA = _wrapped_document(T.StringType())
# A string field takes any JSON value, so the kind of value is checked on the fields themselves.
TEXT_PROPERTIES = ["place", "magType", "type", "alert", "status", "url", "net"]
TEXT_FIELDS_SCHEMA = (
    "features array<struct<id: variant, properties: struct<"
    + ", ".join(f"{name}: variant" for name in TEXT_PROPERTIES)
    + f">>>, {CORRUPT_COLUMN} string"
)
# The fetch metadata of a document: when it was generated and the request it answered.
METADATA_SCHEMA = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType([T.StructField("generated", T.LongType()), T.StructField("url", T.StringType())]),
        )
    ]
)

# A landed raw document, as the landing zone table holds it.
RAW_DOC_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingest_dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("modified_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One structured record of an ingest or curate run.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("feature_count", T.LongType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("raw_features", T.LongType()),
        T.StructField("deduped", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

# An object-created notification as delivered: one object under ``detail`` or a list of records.
_OBJECT = T.StructType(
    [
        T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("object", T.StructType([T.StructField("key", T.StringType())])),
    ]
)
NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("notification_id", T.StringType()),
        T.StructField("delivered_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField("detail", _OBJECT),
        T.StructField("records", T.ArrayType(T.StructType([T.StructField("s3", _OBJECT)]))),
    ]
)

# The outcome of one notification-triggered run; the figures are NULL for a failed run.
TRIGGER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("notification_id", T.StringType()),
        T.StructField("delivered_time", T.TimestampType()),
        T.StructField("routed", T.LongType()),
        T.StructField("documents", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("raw_features", T.LongType()),
        T.StructField("deduped", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
    ]
)

# A failed notification run kept for a later redrive: the notification as JSON and the keys
# that named no document.
DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("notification_id", T.StringType()),
        T.StructField("delivered_time", T.TimestampType()),
        T.StructField("notification", T.StringType()),
        T.StructField("missing_keys", T.ArrayType(T.StringType())),
    ]
)
