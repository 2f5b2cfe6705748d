"""A sequence of curation runs replayed set-based equals the runs applied one after another.

The hand-built documents cover what makes the sequence matter: events whose revisions move them
across midnight, NULL versions, equal versions, repeated stored rows, and a touched day that a
merge leaves without rows (which then keeps its old rows).
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from helpers import multiset
from seismolake.plans.curation import curate_run, curate_runs, new_lake, read_changes
from seismolake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_DOC_SCHEMA
from seismolake.sources.run_records import read_quarantine, read_run_log
from seismolake.sources.tables import read_curated, write_days

UTC = dt.timezone.utc
DAY0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _ms(day: int, hour: int) -> int:
    return int((DAY0 + dt.timedelta(days=day, hours=hour)).timestamp() * 1000)


def _feature(eid, day, hour, updated, mag):
    props = {"time": _ms(day, hour), "updated": updated, "mag": mag, "place": "10 km N of Somewhere"}
    return {"id": eid, "properties": props, "geometry": {"coordinates": [1.0, 2.0, 3.0]}}


def _stored(spark):
    def row(eid, day, hour, updated, mag):
        t = DAY0 + dt.timedelta(days=day, hours=hour)
        u = None if updated is None else dt.datetime.fromtimestamp(updated / 1000, UTC)
        return (eid, t, u, mag, "ml", "stored", 1.0, 2.0, 3.0, "earthquake", 0, 10, None,
                "reviewed", None, "us", t.strftime("%Y-%m-%d"))

    rows = [
        row("e1", 0, 5, 100, 1.0),
        row("e3", 0, 7, 100, 3.0),
        row("e4", 2, 1, None, 4.0),  # a NULL version, which no dated revision replaces
        row("e4", 3, 1, 50, 4.1),
        row("e7", 4, 2, 70, 7.0),
        row("e7", 4, 2, 70, 7.0),  # a repeated stored row
        row("e8", 5, 1, 80, 8.0),
        row("e8", 6, 1, 90, 8.5),  # stored in two days and never touched
    ]
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def _runs():
    """Made-up landed documents, one per run, in run order; one is deliberately broken."""
    return [
        [_feature("e1", 1, 0, 200, 1.2)],  # e1 moves to day 1
        [_feature("e3", 0, 7, 150, 3.3)],  # touches day 0 only
        [_feature("e1", 0, 5, 150, 1.1), _feature("e1", 0, 5, 150, 1.15)],  # equal versions
        [_feature("e4", 3, 1, 300, 4.3), _feature("e6", 2, 4, 10, 6.0)],  # day 3 left empty
        None,
        [_feature("e7", 4, 2, 70, 7.7)],  # equal to the stored version: incoming wins
        [_feature("e9", 1, 3, None, 9.0), _feature("e1", 1, 0, 250, 1.3)],
        [_feature("e1", 0, 5, 400, 1.4), _feature("e1", 1, 0, 100, 1.25)],
        [],
        [_feature("e1", 1, 1, 500, 1.5), _feature("e10", 0, 6, 20, 2.0)],  # e1 leaves day 0 for good
    ]


def _docs(spark):
    rows = []
    for i, feats in enumerate(_runs()):
        payload = "{not json" if feats is None else json.dumps({"type": "FeatureCollection", "features": feats})
        t = DAY0 + dt.timedelta(hours=i)
        rows.append((f"raw/doc-{i:02d}.geojson", "quakefeed", "2026-03-09", f"{i:02d}", t, payload))
    return spark.createDataFrame(rows, RAW_DOC_SCHEMA).withColumn("run_id", F.col("path"))


def _figures(spark, lake):
    return {
        r.run_id: (r.raw_features, r.deduped, r.rows_written, tuple(r.partitions))
        for r in read_run_log(spark, lake.run_log).collect()
    }


def test_replay_equals_runs_one_after_another(spark):
    docs = _docs(spark)
    one_by_one = new_lake(spark, _stored(spark), "test-sequential")
    for r in docs.orderBy("path").collect():
        curate_run(spark, docs.where(F.col("path") == r.path), one_by_one, r.path)

    replayed = new_lake(spark, _stored(spark), "test-replayed")
    curate_runs(spark, docs, replayed, f"{replayed.root}/stage/a", order=["path"])

    want = multiset(read_curated(spark, one_by_one.table).collect())
    assert multiset(read_curated(spark, replayed.table).collect()) == want
    assert _figures(spark, replayed) == _figures(spark, one_by_one)
    # Day 3 was touched by the fourth run but left without rows, so it kept e4's old row.
    e4 = sorted((r.dt, r.mag) for r in read_curated(spark, replayed.table).collect() if r.event_id == "e4")
    assert e4 == [("2026-03-03", 4.0), ("2026-03-04", 4.1)]
    assert _figures(spark, replayed)["raw/doc-03.geojson"] == (2, 2, 2, ("2026-03-03",))
    assert [r.path for r in read_quarantine(spark, replayed.quarantine).collect()] == ["raw/doc-04.geojson"]


def test_retried_replay_publishes_the_same_result(spark):
    docs = _docs(spark)
    lake = new_lake(spark, _stored(spark), "test-retry")
    curate_runs(spark, docs, lake, f"{lake.root}/stage/a", order=["path"])
    before = multiset(read_curated(spark, lake.table).collect())
    curate_runs(spark, docs, lake, f"{lake.root}/stage/a", order=["path"])
    assert multiset(read_curated(spark, lake.table).collect()) == before
    assert read_run_log(spark, lake.run_log).count() == len(_runs())
    assert read_quarantine(spark, lake.quarantine).count() == 1


def _rows_by_pair(rows):
    pairs = defaultdict(Counter)
    for r in rows:
        pairs[r["event_id"], r["dt"]] += multiset([[r[c] for c in CURATED_COLUMNS]])
    return pairs


def test_changes_lead_from_each_run_to_the_next(spark):
    """The published changes equal the differences between the tables before and after every run."""
    docs = _docs(spark)
    lake = new_lake(spark, _stored(spark), "test-changes-one-by-one")
    before, want = _rows_by_pair(read_curated(spark, lake.table).collect()), Counter()
    for r in docs.orderBy("path").collect():
        curate_run(spark, docs.where(F.col("path") == r.path), lake, r.path)
        after = _rows_by_pair(read_curated(spark, lake.table).collect())
        for pair in before.keys() | after.keys():
            old, new = before.get(pair), after.get(pair)
            if old != new:
                change = "insert" if old is None else "delete" if new is None else "update"
                row = next(iter(new)) if new else (pair[0], *[None] * (len(CURATED_COLUMNS) - 2), pair[1])
                want[r.path, change, *row] += 1
        before = after

    replayed = new_lake(spark, _stored(spark), "test-changes")
    for _ in range(2):
        curate_runs(spark, docs, replayed, f"{replayed.root}/stage/a", order=["path"], changes=True)
        assert multiset(read_changes(spark, replayed).collect()) == want
    assert {c[1] for c in want} == {"insert", "update", "delete"}
    # A new attempt at runs already applied changes nothing, and keeps what they had changed.
    curate_runs(spark, docs.where("path = 'raw/doc-09.geojson'"), replayed, f"{replayed.root}/stage/b", ["path"], changes=True)
    assert multiset(read_changes(spark, replayed).collect()) == want


def test_days_published_file_by_file_keep_their_rows(spark, tmp_path):
    stored = _stored(spark)
    staged, table = f"{tmp_path}/staged", f"{tmp_path}/table"
    write_days(stored, staged)
    write_days(read_curated(spark, staged), table, by_day=True)
    assert multiset(read_curated(spark, table).collect()) == multiset(read_curated(spark, staged).collect())


def test_staged_features_hold_no_text_of_good_documents(spark):
    lake = new_lake(spark, _stored(spark), "test-staged")
    curate_runs(spark, _docs(spark), lake, f"{lake.root}/stage/a", order=["path"])
    staged = spark.read.parquet(f"{lake.root}/stage/a/features")
    assert [r.path for r in staged.where("payload IS NOT NULL").collect()] == ["raw/doc-04.geojson"]
