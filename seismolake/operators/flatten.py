"""Parse landed documents and flatten GeoJSON features to curated rows.

Everything here is a built-in expression: ``from_json`` with an explicit schema, ``posexplode``
and struct field access, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.columns import epoch_ms_to_timestamp, utc_day_of_ms
from seismolake.schemas import (
    ANY_DOCUMENT_SCHEMA,
    CORRUPT_COLUMN,
    DOCUMENT_SCHEMA,
    JSON_OPTIONS,
    TEXT_FIELDS_SCHEMA,
    TEXT_PROPERTIES,
    WRAPPING_KEY,
)

INVALID_JSON = "invalid_json"
WRONG_TYPE = "wrong_type"
# Epoch milliseconds up to the end of the year 9999; no later or earlier number is a time.
GREATEST_TIME_MS = 253_402_300_799_999
GREATEST_INT = 2_147_483_647
# What a text field holds after parsing when the document had a number, a boolean, an object or an
# array there; a string may look the same, so a match is looked at again. Fields are split by \x01.
_LOOKS_UNQUOTED = r"(^|\x01)(-?[0-9.]+([eE][-+]?[0-9]+)?|true|false|[\[{][^\x01]*)(\x01|$)"


def _no_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def _wrapped(text: Column) -> Column:
    """The text as the only element of an array, so that anything before or after its value shows."""
    return F.concat(F.lit(f'{{"{WRAPPING_KEY}":['), text, F.lit("]}"))


def _holds(number: Column, least: int, greatest: int) -> Column:
    """Whether a number is absent or a whole one between two bounds."""
    return F.coalesce(number.between(least, greatest) & (number == F.floor(number)), number.isNull())


def _numbers_fit(feature: Column) -> Column:
    props = feature["properties"]
    fit = F.lit(True)
    for name in ("time", "updated"):
        fit = fit & _holds(props[name], -GREATEST_TIME_MS, GREATEST_TIME_MS)
    for name in ("tsunami", "sig"):
        fit = fit & _holds(props[name], -GREATEST_INT - 1, GREATEST_INT)
    return fit


def _texts_look_quoted(feature: Column) -> Column:
    texts = [feature["id"], *[feature["properties"][name] for name in TEXT_PROPERTIES]]
    return ~F.concat_ws("\x01", *texts).rlike(_LOOKS_UNQUOTED)


def _of_one(value: Column, test) -> Column:
    """A test that reads ``value`` in several places.

    Spark computes an expression that stands in a plan twice ahead of the conditions around it;
    named once, a costly parse runs only for the rows that need it.
    """
    return F.exists(F.array(value), test)


def _has_wrong_text(text: Column) -> Column:
    """Whether a text field of some feature holds something other than a string or null."""
    parsed = F.from_json(text, TEXT_FIELDS_SCHEMA, JSON_OPTIONS)

    def any_wrong(feature: Column) -> Column:
        found = F.lit(False)
        for value in [feature["id"], *[feature["properties"][name] for name in TEXT_PROPERTIES]]:
            found = found | ~F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin("STRING", "VOID")
        return found

    # A value that can't be read here is an odd object or array, not a string.
    return _of_one(parsed, lambda p: p[CORRUPT_COLUMN].isNotNull() | F.exists(p["features"], any_wrong))


def parse_documents(docs: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``features``, ``valid`` and ``reason`` to a frame of raw documents.

    A document is bad when its text is not one JSON value (``invalid_json``), or when it is no
    object or a field the jobs read has the wrong JSON type or an impossible number
    (``wrong_type``). ``100.0`` and ``1.7e12`` are whole numbers; of a key repeated within an
    object the last value counts. A bad document keeps ``features`` NULL. Missing, null or empty
    feature arrays are valid, and so is a document that is null. A document may be as large as a
    string can be.

    One parse gives the features and every error of syntax. Only documents found bad, or with a
    text that reads like a number or an object, are parsed once more.
    """
    text = F.col(payload)
    parsed = docs.withColumn("_parsed", F.from_json(_wrapped(text), DOCUMENT_SCHEMA, JSON_OPTIONS))
    document = F.col(f"_parsed.{WRAPPING_KEY}")
    features = F.get(document, 0)["features"]
    read = F.col(f"_parsed.{CORRUPT_COLUMN}").isNull() & (F.size(document) == 1)
    wrong = ~F.forall(features, _numbers_fit) | (
        ~F.forall(features, _texts_look_quoted) & _has_wrong_text(text)
    )
    one_value = _of_one(
        F.from_json(_wrapped(text), ANY_DOCUMENT_SCHEMA, JSON_OPTIONS),
        lambda p: p[CORRUPT_COLUMN].isNull() & (F.size(p[WRAPPING_KEY]) == 1),
    )
    reason = F.when(read, F.when(wrong, F.lit(WRONG_TYPE))).otherwise(
        F.when(one_value, F.lit(WRONG_TYPE)).otherwise(F.lit(INVALID_JSON))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("features", F.when(F.col("valid"), features))
        .drop("_parsed")
    )


def feature_count(features: str = "features") -> Column:
    """Number of features of a valid document; 0 when the array is missing or null."""
    return F.coalesce(F.array_size(F.col(features)), F.lit(0)).cast("bigint")


def feature_columns(feature: Column, event_id: Column | None = None) -> list[Column]:
    """The curated columns of one GeoJSON feature struct, in table order.

    Missing parts give NULL; a two-element coordinate array gives NULL depth; dt is the UTC day
    of the event time and NULL without one.
    """
    props = feature["properties"]
    time = props["time"].cast("bigint")
    coords = feature["geometry"]["coordinates"]
    eid = feature["id"] if event_id is None else event_id
    return [
        eid.alias("event_id"),
        epoch_ms_to_timestamp(time).alias("event_time"),
        epoch_ms_to_timestamp(props["updated"].cast("bigint")).alias("updated_time"),
        _no_nan(props["mag"]).alias("mag"),
        props["magType"].alias("magtype"),
        props["place"].alias("place"),
        _no_nan(F.get(coords, 0)).alias("longitude"),
        _no_nan(F.get(coords, 1)).alias("latitude"),
        _no_nan(F.get(coords, 2)).alias("depth_km"),
        props["type"].alias("type"),
        props["tsunami"].cast("int").alias("tsunami"),
        props["sig"].cast("int").alias("sig"),
        props["alert"].alias("alert"),
        props["status"].alias("status"),
        props["url"].alias("url"),
        props["net"].alias("net"),
        utc_day_of_ms(time).alias("dt"),
    ]


def flatten_all_documents(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per feature, and one without a ``position`` for each document that has none to give.

    Holds the ``keep`` columns, position and the curated columns; bad documents have no features.
    """
    return parsed.select(*keep, F.posexplode_outer("features").alias("position", "_feature")).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        *feature_columns(F.col("_feature")),
    )


def flatten_documents(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per feature of every valid parsed document: the ``keep`` columns, position, curated columns.

    Repeated features stay; bad documents and documents without features give no rows.
    """
    # A bad document has no features. Filtering after the explosion keeps Spark from parsing every
    # document a second time for a filter before it.
    return flatten_all_documents(parsed, keep if keep is not None else ["path"]).where(F.col("position").isNotNull())


def require_keys(rows: DataFrame) -> DataFrame:
    """Drop rows without an event id or event day; an empty id stays."""
    return rows.where(F.col("event_id").isNotNull() & F.col("dt").isNotNull())
