"""Documents landed as objects and read back."""

import os

import pytest
from seismolake.sources.objects import write_objects

# Keys and payloads made up for the test.
DOCS = [
    ("raw/source=q/dt=2026-03-01/hour=07/a.geojson", '{"features":[]}'),
    ("raw/source=q/dt=2026-03-01/hour=07/b.geojson", ""),
    ("raw/source=q/dt=2026-03-01/hour=07/c d%3D.txt", "line\r\nline\n ünï\\ "),
    ("raw/notes.txt", "{"),
    ("top", "{"),
]


def test_keys_stay_below_the_root(spark, tmp_path):
    docs = spark.createDataFrame([("../x", b"")], "path string, content binary")
    with pytest.raises(Exception, match="leads out"):
        write_objects(docs, f"{tmp_path}/copy")
    assert not os.path.exists(f"{tmp_path}/x")
