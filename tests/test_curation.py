"""One curation run on hand-built documents: merge, quarantine, run record and replay."""

from __future__ import annotations

import datetime as dt
import json

from helpers import multiset
from seismolake.plans.curation import curate_run, new_lake, rebuild, stored_vs_rebuilt
from seismolake.schemas import CURATED_SCHEMA, RAW_DOC_SCHEMA
from seismolake.sources.run_records import read_quarantine, read_run_log
from seismolake.sources.tables import read_curated

UTC = dt.timezone.utc
DAY1 = 1772323200000  # 2026-03-01T00:00:00Z in epoch ms


def _feature(eid, t_ms, upd_ms, mag):
    return {"id": eid, "properties": {"time": t_ms, "updated": upd_ms, "mag": mag, "place": "X, Y"},
            "geometry": {"coordinates": [1.0, 2.0, 3.0]}}


def _docs(spark):
    # Made-up landed documents for the test; the second one is deliberately broken.
    t = dt.datetime(2026, 3, 1, 1, 0, tzinfo=UTC)
    rows = [
        ("raw/a.geojson", "quakefeed", "2026-03-01", "01", t,
         json.dumps({"features": [_feature("e1", DAY1 + 1000, DAY1 + 2000, 1.0),
                                  _feature("e2", DAY1 - 1000, DAY1, 2.0)]})),
        ("raw/b.geojson", "quakefeed", "2026-03-01", "01", t, "{broken"),
        ("raw/c.geojson", "quakefeed", "2026-03-01", "02", t + dt.timedelta(hours=1),
         json.dumps({"features": [_feature("e1", DAY1 + 1000, DAY1 + 3000, 1.5)]})),
    ]
    return spark.createDataFrame(rows, RAW_DOC_SCHEMA)


def test_run_writes_winners_quarantine_and_record(spark):
    lake = new_lake(spark, None, "test-run")
    s = curate_run(spark, _docs(spark), lake, "r1")
    assert (s.raw_features, s.deduped, s.rows_written, s.partitions) == (
        3, 2, 2, ["2026-02-28", "2026-03-01"])
    table = {r.event_id: (r.mag, r.dt) for r in read_curated(spark, lake.table).collect()}
    assert table == {"e1": (1.5, "2026-03-01"), "e2": (2.0, "2026-02-28")}
    assert [(r.path, r.reason) for r in read_quarantine(spark, lake.quarantine).collect()] == [
        ("raw/b.geojson", "invalid_json")]
    log = read_run_log(spark, lake.run_log).collect()
    assert [(r.event, r.run_id, r.rows_written) for r in log] == [("curate_run", "r1", 2)]


def test_replayed_run_changes_nothing(spark):
    lake = new_lake(spark, None, "test-replay")
    curate_run(spark, _docs(spark), lake, "r1")
    before = multiset(read_curated(spark, lake.table).collect())
    curate_run(spark, _docs(spark), lake, "r1")
    assert multiset(read_curated(spark, lake.table).collect()) == before
    assert read_run_log(spark, lake.run_log).count() == 1
    assert read_quarantine(spark, lake.quarantine).count() == 1


def test_stored_rows_compared_with_a_rebuild(spark, tmp_path):
    # Documents and stored rows made up for the test; only the events "same" and "nan" are stored as rebuilt.
    names = ["same", "nan", "twice", "older", "unversioned", "unstored"]
    features = [_feature(n, DAY1, None if n == "unversioned" else DAY1, None if n == "nan" else 1.0) for n in names]
    t = dt.datetime(2026, 3, 1, 1, tzinfo=UTC)
    doc = ("raw/a.geojson", "quakefeed", "2026-03-01", "01", t, json.dumps({"features": features}))
    docs = spark.createDataFrame([doc], RAW_DOC_SCHEMA)
    docs.write.parquet(f"{tmp_path}/feed_docs.parquet")
    day1, before = dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 2, 28, tzinfo=UTC)
    rows = {r.event_id: r.asDict() | {"event_time": day1, "updated_time": day1} for r in rebuild(docs).collect()}
    stored = [
        rows["same"],
        rows["nan"] | {"mag": float("nan")},
        rows["twice"], rows["twice"],
        rows["older"] | {"updated_time": before}, rows["older"] | {"updated_time": None},
        rows["unversioned"],
        rows["same"] | {"event_id": "unlanded"},
        rows["same"] | {"event_id": None},
    ]
    spark.createDataFrame(stored, CURATED_SCHEMA).write.parquet(f"{tmp_path}/quakes.parquet")
    found = stored_vs_rebuilt(spark, str(tmp_path))
    # Each side is shuffled once; the rebuilt rows already lie by event when they are compared.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    day1, before = day1.replace(tzinfo=None), before.replace(tzinfo=None)
    assert multiset(found.collect()) == multiset([
        ("twice", 2, 1, day1, day1),
        ("older", 2, 1, before, day1),
        ("unversioned", 1, 1, day1, None),
        ("unstored", 0, 1, None, day1),
        ("unlanded", 1, 0, day1, None),
        (None, 1, 0, day1, None),
    ])
