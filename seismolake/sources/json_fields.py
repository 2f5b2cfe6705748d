"""Which fields the features of raw documents carry, found without a schema."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions that run in tasks are sent whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def _not_json(word: str):
    raise ValueError(f"{word} is not JSON")


def _number(_: str) -> int:
    """Numbers are only told apart from other types, so their values are never worked out."""
    return 0


def feature_fields(payload: str) -> list[set[tuple[str, str]]]:
    """The fields of each feature of a document, as dotted names with their JSON types.

    Objects within a feature are entered at any depth, arrays aren't. Of a key repeated within an
    object the last value counts. A text that isn't one JSON object, or is nested too deep to be
    read (tens of thousands of levels), has no features.
    """
    try:
        document = json.loads(payload, parse_constant=_not_json, parse_int=_number, parse_float=_number)
    except (ValueError, RecursionError):
        return []
    features = document.get("features") if isinstance(document, dict) else None
    found = []
    for feature in features if isinstance(features, list) else []:
        if not isinstance(feature, dict):
            continue
        fields = set()
        open_objects = [("", feature)]
        while open_objects:
            prefix, fields_of = open_objects.pop()
            for key, value in fields_of.items():
                name = (prefix + key).encode("utf-8", "replace").decode()
                fields.add((name, _TYPES.get(type(value), "number")))
                if isinstance(value, dict):
                    open_objects.append((f"{prefix}{key}.", value))
        found.append(fields)
    return found


def profile_fields(docs: DataFrame) -> DataFrame:
    """Per field and JSON type: features and documents that have it so, and when they were first and last seen.

    ``docs`` has ``payload`` and ``modified_time``. Each task counts its own documents first, so what
    is shuffled grows with the number of distinct fields, not with the documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], list] = {}
        for batch in batches:
            for payload, seen in zip(batch.column("payload"), batch.column("seen").to_pylist(), strict=True):
                in_document: dict[tuple[str, str], int] = {}
                for fields in feature_fields(payload.as_py() or ""):
                    for field in fields:
                        in_document[field] = in_document.get(field, 0) + 1
                for field, n in in_document.items():
                    total = totals.setdefault(field, [0, 0, seen, seen])
                    total[:] = total[0] + n, total[1] + 1, min(total[2], seen), max(total[3], seen)
        rows = [(*field, *total) for field, total in totals.items()]
        types = [pa.string(), pa.string(), *[pa.int64()] * 4]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, ["field", "json_type", "features", "documents", "first", "last"])

    counted = docs.select("payload", F.unix_micros("modified_time").alias("seen")).mapInArrow(
        count, "field string, json_type string, features long, documents long, first long, last long"
    )
    return counted.groupBy("field", "json_type").agg(
        F.sum("features").alias("features"),
        F.sum("documents").alias("documents"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )
