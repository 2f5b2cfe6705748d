"""Operators and column functions on small hand-built rows, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from helpers import multiset
from seismolake.functions.columns import (
    form_url_decode,
    magnitude_bucket,
    partition_prefix,
    region_of,
    utc_day_of_ms,
)
from seismolake.operators.flatten import flatten_documents, parse_documents, require_keys
from seismolake.operators.latest import latest_per_key, version_order
from seismolake.operators.upsert import batch_winners, merge, merge_losers, with_arrival
from seismolake.schemas import CURATED_COLUMNS, CURATED_SCHEMA

UTC = dt.timezone.utc


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def _row(event_id, updated, day="2026-03-01", mag=1.0):
    t = _ts(f"{day}T10:00:00")
    return (event_id, t, None if updated is None else _ts(updated), mag, "ml", "5 km N of A, Alaska",
            -150.0, 60.0, 10.0, "earthquake", 0, 10, None, "automatic", "u", "ak", day)


def test_latest_per_key_orders_by_columns_or_their_names(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", None, None), ("b", None, "w"), (None, 3, "v")]
    df = spark.createDataFrame(rows, "k string, v int, p string")
    named = latest_per_key(df, "k", ["v"])
    assert named.columns == ["k", "v", "p"]
    want = multiset([("a", 2, "z"), ("b", None, "w"), (None, 3, "v")])
    assert multiset(named.collect()) == multiset(latest_per_key(df, "k", [F.col("v")]).collect()) == want


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abcde"), rnd.choice([None, 1, 2, 3]), rnd.randint(0, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k STRING, v INT, x INT")
    got = latest_per_key(df, "k", version_order("v")).collect()

    def key(r):
        return (r[1] is None, r[1] if r[1] is not None else -1, r[2])

    want = {}
    for r in rows:
        if r[0] not in want or key(r) > key(want[r[0]]):
            want[r[0]] = r
    assert multiset(got) == multiset(want.values())


def test_null_version_beats_every_dated_version(spark):
    df = spark.createDataFrame([("e", 5), ("e", None), ("e", 9)], "k STRING, v INT")
    assert latest_per_key(df, "k", version_order("v")).collect()[0]["v"] is None


def test_region_bucket_and_day_functions(spark):
    df = spark.createDataFrame(
        [("10 km S of X, CA", 1.99, 0), ("no comma", -1.0, 86_399_999), (None, None, 86_400_000),
         ("trailing,", 4.0, -1), ("a, b, Japan", 5.0, None)],
        "place STRING, mag DOUBLE, t BIGINT",
    )
    got = df.select(region_of("place"), magnitude_bucket("mag"), utc_day_of_ms("t")).collect()
    assert [tuple(r) for r in got] == [
        (" CA", "M0-1.9", "1970-01-01"),
        ("no comma", "M0-1.9", "1970-01-01"),
        (None, "M5+", "1970-01-02"),
        (None, "M4-4.9", "1969-12-31"),
        (" Japan", "M5+", None),
    ]


def test_form_url_decode_keeps_stray_percent(spark):
    df = spark.createDataFrame([("raw/source%3Dq/a+b%2Fc",), ("100%",), ("x%zz",)], "k STRING")
    got = [r[0] for r in df.select(form_url_decode("k")).collect()]
    assert got == ["raw/source=q/a b/c", "100%", "x%zz"]


def test_partition_prefix(spark):
    df = spark.createDataFrame([("2026-03-01",)], "dt STRING")
    assert df.select(partition_prefix("dt")).first()[0] == "curated/earthquakes/dt=2026-03-01/"


def _doc(features):
    return json.dumps({"type": "FeatureCollection", "features": features})


def _feature(eid, t_ms, upd_ms, mag=1.5, coords=(-150.0, 60.0, 5.0)):
    return {"id": eid, "properties": {"time": t_ms, "updated": upd_ms, "mag": mag, "place": "P, Q"},
            "geometry": {"coordinates": list(coords)}}


def test_parse_and_flatten_odd_documents(spark):
    # Made-up documents for the test, including broken and wrongly typed ones.
    docs = [
        ("p1", _doc([_feature("a", 0, 1), _feature("a", 0, 2), _feature(None, 0, 1)])),
        ("p2", "{not json"),
        ("p3", _doc([{"id": "b", "properties": {"mag": "big"}}])),
        ("p4", json.dumps({"features": None})),
        ("p5", json.dumps({"type": "FeatureCollection"})),
        ("p6", _doc([_feature("c", None, 1, coords=(1.0, 2.0))])),
    ]
    parsed = parse_documents(spark.createDataFrame(docs, "path STRING, payload STRING"))
    reasons = {r.path: (r.valid, r.reason) for r in parsed.collect()}
    assert reasons == {
        "p1": (True, None), "p2": (False, "invalid_json"), "p3": (False, "wrong_type"),
        "p4": (True, None), "p5": (True, None), "p6": (True, None),
    }
    flat = flatten_documents(parsed)
    assert flat.count() == 4
    c = flat.where(F.col("event_id") == "c").first()
    assert c.depth_km is None and c.dt is None and c.latitude == 2.0
    assert require_keys(flat).count() == 2


def _incoming(spark, rows):
    """Curated rows with an arrival order: (row, arrival rank, position)."""
    data = [r + (f"p{a}", pos, a) for r, a, pos in rows]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
    df = spark.createDataFrame(data, schema + ", path STRING, position INT, rank INT")
    return with_arrival(df, ["rank"])


def test_batch_winner_ties_go_to_later_arrival(spark):
    inc = _incoming(spark, [
        (_row("e", "2026-03-01T11:00:00", mag=1.0), 1, 0),
        (_row("e", "2026-03-01T11:00:00", mag=2.0), 2, 0),
        (_row("e", "2026-03-01T10:30:00", mag=3.0), 3, 0),
        (_row("f", None, mag=4.0), 1, 1),
        (_row("f", "2026-03-01T12:00:00", mag=5.0), 2, 1),
    ])
    got = {r.event_id: r.mag for r in batch_winners(inc).collect()}
    assert got == {"e": 2.0, "f": 4.0}


def test_merge_keeps_stored_row_on_newer_version_and_moves_days(spark):
    stored = spark.createDataFrame(
        [_row("a", "2026-03-01T12:00:00", mag=1.0), _row("b", "2026-03-01T09:00:00", mag=1.0),
         _row("c", "2026-03-01T09:00:00", mag=1.0)],
        CURATED_SCHEMA,
    )
    inc = _incoming(spark, [
        (_row("a", "2026-03-01T11:00:00", mag=2.0), 1, 0),
        (_row("b", "2026-03-01T10:00:00", mag=2.0, day="2026-03-02"), 1, 1),
    ])
    merged = {r.event_id: (r.mag, r.dt) for r in merge(stored, batch_winners(inc)).collect()}
    assert merged == {"a": (1.0, "2026-03-01"), "b": (2.0, "2026-03-02"), "c": (1.0, "2026-03-01")}
    losers = {(r.event_id, r.winner_from) for r in merge_losers(stored, inc).collect()}
    assert losers == {("a", "stored")}


def test_curated_columns_are_table_order():
    assert CURATED_COLUMNS[0] == "event_id" and CURATED_COLUMNS[-1] == "dt"
