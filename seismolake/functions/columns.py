"""Scalar column expressions: time conversions, partition keys, region, buckets and codecs.

Day and hour are always taken in UTC, whatever the session time zone, by shifting from a
zone-free epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Curated files live under this prefix, one folder per event day.
CURATED_PREFIX = "curated/earthquakes"
# Raw documents of the feed land under this prefix.
RAW_PREFIX = "raw/source=quakefeed"



def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a UTC instant; NULL stays NULL."""
    return F.timestamp_millis(_col(ms))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _utc_wall_clock_of_ms(ms: ColumnOrName) -> Column:
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch_ntz())


def _utc_wall_clock_of_timestamp(ts: ColumnOrName) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def utc_day_of_ms(ms: ColumnOrName) -> Column:
    """UTC day of an epoch-ms instant as YYYY-MM-DD; NULL without a time."""
    return F.to_date(_utc_wall_clock_of_ms(ms)).cast("string")


def utc_day_of_timestamp(ts: ColumnOrName) -> Column:
    """UTC day of an instant as YYYY-MM-DD."""
    return F.to_date(_utc_wall_clock_of_timestamp(ts)).cast("string")


def utc_hour_of_timestamp(ts: ColumnOrName) -> Column:
    """Zero-padded UTC hour of an instant, 00 to 23."""
    return F.lpad(F.hour(_utc_wall_clock_of_timestamp(ts)).cast("string"), 2, "0")


def region_of(place: ColumnOrName) -> Column:
    """Text after the last comma of a place, leading space kept; NULL when nothing follows."""
    return F.regexp_substr(_col(place), F.lit(r"[^,]+$"))


def magnitude_bucket(mag: ColumnOrName) -> Column:
    """Magnitude class label; negative magnitudes fall in the lowest and NULL in the highest."""
    m = _col(mag)
    return (
        F.when(m < 2, "M0-1.9")
        .when(m < 4, "M2-3.9")
        .when(m < 5, "M4-4.9")
        .otherwise("M5+")
    )


def round2(x: ColumnOrName) -> Column:
    """Round to two decimals, halves away from zero."""
    return F.round(_col(x), 2)


def form_url_decode(key: ColumnOrName) -> Column:
    """Form-URL decoding of an object key: + is a space, %XX a byte, a stray % stays as is."""
    escaped = F.regexp_replace(_col(key), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def partition_prefix(dt: ColumnOrName) -> Column:
    """Storage prefix of one event day of the curated table, with a trailing slash."""
    return F.format_string(f"{CURATED_PREFIX}/dt=%s/", _col(dt))


def iso_seconds(ts: ColumnOrName) -> Column:
    """An instant as YYYY-MM-DDTHH:MM:SSZ in UTC."""
    return F.date_format(_utc_wall_clock_of_timestamp(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def poll_query(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The feed request's query string for a window, with URL-encoded ISO bounds."""
    return F.concat(
        F.lit("format=geojson&starttime="),
        F.url_encode(iso_seconds(start)),
        F.lit("&endtime="),
        F.url_encode(iso_seconds(end)),
    )


def raw_object_key(poll_time: ColumnOrName, suffix: ColumnOrName) -> Column:
    """Raw landing key of a poll: the poll's UTC day and hour, then a per-object file name."""
    t = _col(poll_time)
    return F.format_string(
        f"{RAW_PREFIX}/dt=%s/hour=%s/quakes_%d_%s.geojson",
        utc_day_of_timestamp(t),
        utc_hour_of_timestamp(t),
        F.unix_millis(t),
        _col(suffix),
    )


def url_param_ms(url: ColumnOrName, name: str) -> Column:
    """An epoch-ms query parameter of a URL, as BIGINT; NULL when absent or not a number."""
    return F.regexp_extract(_col(url), rf"[?&]{name}=(-?[0-9]+)(&|$)", 1).try_cast("bigint")
