"""Which landed documents count as bad, and why."""

import json

import pytest

from seismolake.operators.flatten import feature_count, flatten_documents, parse_documents


def feature(**properties):
    return json.dumps({"features": [{"id": "ab12345678", "properties": properties}]})


# Payload, reason and number of features. The broken documents are made up for the test.
CASES = [
    ('{"features":[]}', None, 0),
    ('  {"features" : null, "other": [1, "x"]}\n', None, 0),
    ("{}", None, 0),
    ("null", None, 0),
    (feature(mag=1.5, place="Bay", time=0, updated=None), None, 1),
    (feature(mag=2, unknown={"a": 1}), None, 1),
    ("", "invalid_json", None),
    ("  ", "invalid_json", None),
    ('{"features":[]', "invalid_json", None),
    ('{"features":[]} xyz', "invalid_json", None),
    ('{"features":[]} {"features":[]}', "invalid_json", None),
    ('{"features":[]},{"features":[]}', "invalid_json", None),
    ("{'features':[]}", "invalid_json", None),
    ("[1]", "wrong_type", None),
    ("3", "wrong_type", None),
    ('{"features":5}', "wrong_type", None),
    ('{"features":[{"id":5}]}', "wrong_type", None),
    (feature(place=7), "wrong_type", None),
    (feature(url={"a": 1}), "wrong_type", None),
    (feature(mag="x"), "wrong_type", None),
    (feature(mag="NaN"), "wrong_type", None),
    (feature(time=9_000_000_000_000_000_000), "wrong_type", None),
    ('{"features":[{"id":"a","properties":{"sig":100.0,"time":1.7e12}}]}', None, 1),
    (feature(sig=1.5), "wrong_type", None),
    (feature(sig=3_000_000_000), "wrong_type", None),
    (feature(place="12", url="{x}", alert="true"), None, 1),
    ('{"features":[{"id":"a","properties":{"pl\\u0061ce":5}}]}', "wrong_type", None),
    ('{"features":[{"id":"a","id":"b","other":{"k":1,"k":2}}]}', None, 1),
    ('{"features":[{"id":{"k":1,"k":2}}]}', "wrong_type", None),
    ('{"features":[null]}', None, 1),
]


def test_reasons(spark):
    docs = spark.createDataFrame([(str(i), c[0]) for i, c in enumerate(CASES)], "path string, payload string")
    parsed = parse_documents(docs)
    rows = {r.path: r for r in parsed.select("path", "valid", "reason", feature_count().alias("n")).collect()}
    found = [(c[0], rows[str(i)].reason, rows[str(i)].n if rows[str(i)].valid else None) for i, c in enumerate(CASES)]
    assert found == CASES
    assert flatten_documents(parsed).count() == sum(c[2] or 0 for c in CASES)


def test_whole_numbers_in_any_notation(spark):
    text = '{"features":[{"id":"a","properties":{"sig":100.0,"time":1.7e12,"updated":1700000000001}}]}'
    docs = spark.createDataFrame([("p", text)], "path string, payload string")
    row = flatten_documents(parse_documents(docs)).selectExpr(
        "sig", "unix_millis(event_time) AS time", "unix_millis(updated_time) AS updated", "dt"
    ).first()
    assert tuple(row) == (100, 1_700_000_000_000, 1_700_000_000_001, "2023-11-14")


def test_a_very_large_document_is_valid(spark):
    """A document beyond the size that Spark's variant type can hold."""
    pad = "x" * 900
    one = f'{{"id":"ab12345678","properties":{{"mag":1.5,"time":0,"title":"{pad}"}}}}'
    docs = spark.range(1).selectExpr(
        "'p' AS path", f"concat('{{\"features\":[', array_join(array_repeat('{one}', 140001), ','), ']}}') AS payload"
    )
    row = parse_documents(docs).select("valid", feature_count().alias("n")).first()
    assert tuple(row) == (True, 140_001)


@pytest.mark.parametrize("name", ["rebuild_from_raw", "region_counts_from_raw", "touched_partitions"])
def test_recovery_needs_documents_only(spark, data_dir, tmp_path, name):
    from seismolake.plans import curation

    docs = spark.read.parquet(f"{data_dir}/sf0.001/feed_docs.parquet")
    docs.write.parquet(f"{tmp_path}/feed_docs.parquet")
    assert getattr(curation, name)(spark, str(tmp_path)).count() > 0
