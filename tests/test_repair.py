"""Repairs of the stored table, the expiry audit and the field profile on small rows."""

import datetime as dt
import json
import os

from helpers import multiset
from pyspark.sql import functions as F
from seismolake.plans.repair import keep_one_row_per_event, lost_by_expiry, remove_events
from seismolake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_DOC_SCHEMA
from seismolake.sources.json_fields import profile_fields
from seismolake.sources.tables import read_curated, stage_table

UTC = dt.timezone.utc


def day(n, hour=0):
    return dt.datetime(2026, 3, n, hour, tzinfo=UTC)


def stored(spark, rows):
    """Rows given by event id, event day and version day."""
    cells = []
    for event_id, n, version in rows:
        known = {"event_id": event_id, "event_time": day(n), "updated_time": version and day(version), "dt": f"2026-03-{n:02}"}
        cells.append(tuple(known.get(c) for c in CURATED_COLUMNS))
    return spark.createDataFrame(cells, CURATED_SCHEMA)


def contents(spark, root):
    return multiset(read_curated(spark, root).select("event_id", F.dayofmonth("event_time"), F.dayofmonth("updated_time")).collect())


def files(root):
    return {(p, f) for p, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_one_row_per_event(spark, tmp_path):
    root = f"{tmp_path}/table"
    rows = [("a", 1, 5), ("a", 2, 6), ("b", 3, 7), ("b", 3, 7), ("c", 3, 1), ("d", 4, None), ("d", 5, 9), ("", 5, 1), ("A", 6, 1)]
    stage_table(stored(spark, rows), root)
    before = files(root)
    assert keep_one_row_per_event(spark, root) == ["2026-03-01", "2026-03-03", "2026-03-05"]
    want = multiset([("a", 2, 6), ("b", 3, 7), ("c", 3, 1), ("d", 4, None), ("", 5, 1), ("A", 6, 1)])
    assert contents(spark, root) == want
    after = files(root)
    for untouched in ("02", "04", "06"):
        assert {f for f in before if untouched in f[0][-2:]} == {f for f in after if untouched in f[0][-2:]}
    assert keep_one_row_per_event(spark, root) == []
    assert files(root) == after


def test_removed_events(spark, tmp_path):
    root = f"{tmp_path}/table"
    stage_table(stored(spark, [("a", 1, 5), ("a", 2, 6), ("b", 2, 7), ("b", 2, 7), ("", 3, 1)]), root)
    gone = spark.createDataFrame([("a",), ("",), ("x",)], "event_id string")
    assert remove_events(spark, root, gone) == ["2026-03-01", "2026-03-02", "2026-03-03"]
    assert contents(spark, root) == multiset([("b", 2, 7), ("b", 2, 7)])
    assert remove_events(spark, root, gone) == []


def landed(spark, docs):
    """Documents given by path, landing day and features as (id, version day)."""
    rows = []
    for path, n, features in docs:
        parts = [
            {"id": i, "properties": {"time": 0, "updated": v and int(day(v).timestamp() * 1000)}} for i, v in features or []
        ]
        payload = json.dumps({"features": parts}) if features is not None else "{"
        rows.append((path, "quakefeed", f"2026-03-{n:02}", "00", day(n), payload))
    return spark.createDataFrame(rows, RAW_DOC_SCHEMA)


def test_what_expiry_would_lose(spark):
    docs = landed(spark, [
        ("p1", 1, [("lost", 1), ("stored", 1), ("newer", 1), ("again", 1), ("none", None), ("held", 2), ("", 1)]),
        ("p2", 3, [("newer", 2)]),
        ("p3", 10, [("again", 1)]),
        ("p4", 2, None),
        ("p5", 20, [("lost", 9)]),
    ])
    table = stored(spark, [("stored", 1, 1), ("lost", 1, None), ("none", 1, 30), ("held", 1, 1), ("held", 4, None)])
    found = lost_by_expiry(docs, table.where("event_id <> 'lost'"), "2026-03-17T00:00:00Z").collect()
    assert {(r.event_id, r.path, r.expires_time.day) for r in found} == {
        ("lost", "p1", 15), ("newer", "p2", 17), ("none", "p1", 15), ("", "p1", 15)
    }


def test_field_profile(spark):
    texts = [
        '{"features":[{"a":1,"a":"x","b":{"c":[{"d":1}],"B":null}},{"a":true},7]}',
        ' {"features" : [ {"b":{}} , {"a":1.5e3} ] }',
        '{"features":[{"a":NaN}]}', '[{"features":[{"a":1}]}]', '{"features":{"a":1}}', "", "{",
        '{"features":[' + '{"k":' * 300 + "1" + "}" * 300 + "]}",
    ]
    docs = spark.createDataFrame([(t, day(i + 1)) for i, t in enumerate(texts)], "payload string, modified_time timestamp")
    rows = {(r.field, r.json_type): (r.features, r.documents, r.first_seen.day, r.last_seen.day) for r in profile_fields(docs).collect()}
    deep = {k: rows.pop(k) for k in list(rows) if k[0].startswith("k")}
    assert len(deep) == 300
    assert rows == {
        ("a", "string"): (1, 1, 1, 1), ("a", "boolean"): (1, 1, 1, 1), ("a", "number"): (1, 1, 2, 2),
        ("b", "object"): (2, 2, 1, 2), ("b.c", "array"): (1, 1, 1, 1), ("b.B", "null"): (1, 1, 1, 1),
    }
