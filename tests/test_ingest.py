"""The feed's answer for a window, against a plain-Python reading of the publication log."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import multiset
from seismolake.plans.raw_checks import fetch_windows
from seismolake.sources.tables import read_table

WINDOW = dt.timedelta(minutes=65)


def _history(spark, folder):
    """Per event its distinct revisions as (published_time, event time in ms or None)."""
    revs = defaultdict(dict)
    for r in read_table(spark, folder, "feed_revisions").select(
        "event_id", "published_time", F.col("feature.properties.time").alias("t")
    ).collect():
        revs[r.event_id][r.published_time] = r.t
    return revs


def _answer(history, start_ms, end_ms, as_of):
    """Events whose latest revision by ``as_of`` has its time in [start_ms, end_ms)."""
    out = {}
    for event, by_time in history.items():
        known = [p for p in by_time if p <= as_of]
        if not known:
            continue
        p = max(known)
        t = by_time[p]
        if t is not None and start_ms <= t < end_ms:
            out[event] = p
    return out


def _ms(ts):
    """Epoch ms of a collected timestamp, which is naive UTC wall-clock time."""
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _instant(ms):
    """A naive UTC timestamp, as collected rows hold them."""
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_fetch_windows_parse_a_document_once(spark):
    def landed(start, **document):
        url = f"https://x.org/query?starttime={start}&endtime=9"
        return json.dumps({"metadata": {"generated": 7, "url": url}, **document})

    # Documents made up for the test; only the first two answer a window.
    payloads = [
        landed(1, features=[{"id": "a"}, {"id": None}, {"id": "a"}]),
        landed(2),
        landed("none", features=[]),
        landed(3, features=5),
        landed(4) + "}",
        '{"features":[]}',
        "",
        None,
    ]
    docs = spark.createDataFrame([(str(i), p) for i, p in enumerate(payloads)], "path string, payload string")
    found = fetch_windows(docs.unionAll(docs))
    rows = found.select("path", "generated", "starttime", "endtime", "features.id").collect()
    assert multiset(rows) == multiset([("0", 7, 1, 9, ["a", None, "a"]), ("1", 7, 2, 9, None)] * 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
