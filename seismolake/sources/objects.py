"""Objects written under exact names with exact bytes, and read back.

Spark's own text writer picks file names and adds line breaks, and its readers skip empty files.
Here tasks write and read the objects themselves, through any file system that Arrow knows.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions that run in tasks are sent whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An object is written under a name that begins so and then renamed, so that none is ever half there.
UNFINISHED = "_unfinished-"


def write_objects(objects: DataFrame, root: str) -> int:
    """Write every row's ``content`` (binary) as the object ``path`` below ``root``; the number written.

    An object of that name is replaced, so writing again leaves the same objects.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(root)
        folders = set()
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"{path} leads out of the folder")
                folder = f"{base}/{path}".rpartition("/")[0]
                if folder not in folders:
                    store.create_dir(folder, recursive=True)
                    folders.add(folder)
                unfinished = f"{folder}/{UNFINISHED}{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(content.as_py())
                store.move(unfinished, f"{base}/{path}")
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], ["written"])

    written = objects.select("path", "content").mapInArrow(write, "written long")
    return written.agg(F.coalesce(F.sum("written"), F.lit(0))).first()[0]


def read_objects(spark: SparkSession, root: str, levels: int = 3) -> DataFrame:
    """Every object below ``root``: ``path`` (its name there), ``modified_time`` and ``content``.

    Folders are listed here down to ``levels`` levels, which for the raw zone are its days, and from
    there on in tasks. The objects found are then dealt over all tasks, so that none has to read a whole
    day. A root that doesn't exist holds nothing.
    """
    store, base = FileSystem.from_uri(root)
    found, folders = [], [base]
    for _ in range(levels):
        children = [c for f in folders for c in store.get_file_info(FileSelector(f, allow_not_found=True))]
        found += [c.path for c in children if c.type == FileType.File]
        folders = [c.path for c in children if c.type == FileType.Directory]

    def list_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for info in store.get_file_info(batch.column("start").to_pylist()):
                below = [info] if info.type == FileType.File else store.get_file_info(FileSelector(info.path, recursive=True))
                items = [i for i in below if i.type == FileType.File and not i.base_name.startswith(UNFINISHED)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.path for i in items], pa.string()), pa.array([i.mtime_ns // 1000 for i in items], pa.int64())],
                    ["object", "modified"],
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, modified in zip(batch.column("object").to_pylist(), batch.column("modified").to_pylist(), strict=True):
                with store.open_input_stream(item) as stream:
                    content = stream.read()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item[len(base) :].lstrip("/")]), pa.array([modified], pa.int64()), pa.array([content], pa.binary())],
                    ["path", "modified", "content"],
                )

    starts = spark.createDataFrame([(p,) for p in found + folders], "start string")
    # The names are few bytes, which adaptive execution would put into one task if no number were given.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    objects = starts.mapInArrow(list_objects, "object string, modified long").repartition(tasks, "object")
    return objects.mapInArrow(read, "path string, modified long, content binary").select(
        "path", F.timestamp_micros("modified").alias("modified_time"), "content"
    )


def is_complete(folder: str) -> bool:
    """Whether the job that wrote a folder ran to its end; one that died may have left part of its files."""
    store, path = FileSystem.from_uri(folder)
    return store.get_file_info(f"{path}/_SUCCESS").type == FileType.File
