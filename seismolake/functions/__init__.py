"""Column expressions shared by the jobs; all are built-in Spark functions."""

from seismolake.functions.columns import (
    epoch_ms_to_timestamp,
    form_url_decode,
    magnitude_bucket,
    partition_prefix,
    poll_query,
    raw_object_key,
    region_of,
    round2,
    utc_day_of_ms,
    utc_day_of_timestamp,
    utc_hour_of_timestamp,
)
