"""Near-duplicate documents by SimHash, found on a grid of per-segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.components import connected_components
from seismolake.llm.storage import staged

SHINGLE = 4
MOST_BITS = 4
SEED = 42
# Fingerprints of one grid cell that a task compares at once; larger cells are split.
MOST_MEMBERS = 20_000
# Each half of a fingerprint is cut into segments of two bits, whose counts are 0, 1 or 2.
_SEGMENTS = 16
_PAIRS = np.uint64(0x5555555555555555)
_HALF = np.uint64(0xFFFFFFFF)


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text: a bit is 1 if set in over half the XXH64 values of its shingles.

    A-Z count as lower case. A text with fewer words than a shingle has one shingle of all its
    words; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    total, n = np.zeros(64, np.int64), len(words) - width + 1
    for low in range(0, n, 100_000):
        high = min(n, low + 100_000)
        pairs = zip(starts[low:high].tolist(), ends[low + width - 1 : high + width - 1].tolist(), strict=True)
        values = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], "<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * total > n).tolist())


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``also`` and the SimHash ``fingerprint`` of every document, as a signed 64-bit number."""
    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *also, "text")
    schema = held.drop("text").schema.add("fingerprint", "long")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            names = ["doc_id", *also]
            columns = [*map(batch.column, names), pa.array(values.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "fingerprint"])

    return held.mapInArrow(each, schema)


def grid_cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells in which each fingerprint looks for neighbours: (position in ``values``, cell).

    The bit counts of the segments of one half place a fingerprint on a grid. It enters its own
    cell and those one step away. Two fingerprints at most two steps apart, in Manhattan
    distance, so meet in a cell. That distance never exceeds the number of differing bits, and
    of four differing bits one half has two at most.
    """
    counts = (values & _PAIRS) + ((values >> np.uint64(1)) & _PAIRS)
    every = np.arange(len(values))
    rows, cells = [], []
    for half in range(2):
        own = (counts >> np.uint64(32 * half)) & _HALF
        mark = np.uint64(half) << np.uint64(32)
        rows.append(every)
        cells.append(own | mark)
        for segment in range(_SEGMENTS):
            one = np.uint64(1) << np.uint64(2 * segment)
            count = (own >> np.uint64(2 * segment)) & np.uint64(3)
            for possible, moved in ((count < 2, own + one), (count > 0, own - one)):
                rows.append(every[possible])
                cells.append(moved[possible] | mark)
    return np.concatenate(rows), np.concatenate(cells)


def spanning_links(values: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one cell as all links within ``most_bits`` would.

    A group of g linked fingerprints gives g - 1 links.
    """
    group = np.arange(len(values))
    links = []
    for i in range(len(values) - 1):
        near = np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= most_bits) + i + 1
        others = near[group[near] != group[i]]
        if not len(others):
            continue
        labels, first = np.unique(group[others], return_index=True)
        links += [(int(values[i]), int(values[j])) for j in others[first]]
        group[np.isin(group, labels)] = group[i]
    return links


def _link_cells(cells: DataFrame, most_bits: int, most_members: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` within each cell of ``cell``, ``fingerprint``.

    A cell of more than ``most_members`` is passed on instead of compared: its members come back
    as ``a`` with their ``cell``, which is null for links. So no task holds more than that.
    """
    limit = most_members or np.inf

    def compare(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        bounds = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]])
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= most_bits]
        larger = [
            x
            for i in np.flatnonzero((sizes > 2) & (sizes <= limit))
            for x in spanning_links(values[bounds[i] : bounds[i + 1]], most_bits)
        ]
        more = np.array(larger, np.uint64).reshape(-1, 2)
        passed = np.repeat(sizes > limit, sizes)
        a = np.concatenate([values[pairs], more[:, 0], values[passed]])
        b = np.concatenate([values[pairs + 1], more[:, 1], values[passed]])
        links = len(pairs) + len(more)
        cell = np.concatenate([np.zeros(links, np.int64), cells[passed]])
        columns = [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(cell, mask=np.arange(len(a)) < links)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "cell"])

    def pass_on(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        members = pa.array(values.view(np.int64))
        return pa.RecordBatch.from_arrays([members, members, pa.array(cells)], ["a", "b", "cell"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cells, held_values, passing = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            cells = np.concatenate([held_cells, batch.column("cell").to_numpy(zero_copy_only=False)])
            fresh = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            values = np.concatenate([held_values, fresh])
            if passing is not None:
                more = np.searchsorted(cells, passing, "right")
                yield pass_on(cells[:more], values[:more])
                cells, values = cells[more:], values[more:]
            # The last cell may go on in the next batch.
            whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0
            if whole:
                yield compare(cells[:whole], values[:whole])
                passing = None
            held_cells, held_values = cells[whole:], values[whole:]
            if len(held_cells) > limit:
                yield pass_on(held_cells, held_values)
                passing = held_cells[0]
                held_cells, held_values = held_cells[:0], held_values[:0]
            elif len(held_cells):
                passing = None
        if len(held_cells):
            yield compare(held_cells, held_values)

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(link, "a long, b long, cell long")


def _split_cells(crowded: DataFrame, most_members: int) -> DataFrame:
    """Deal the members of crowded cells into blocks, and every two blocks of a cell into a cell of their own.

    Any two members still meet, in cells of about ``most_members``.
    """
    sizes = crowded.groupBy("cell").agg(F.ceil(2 * F.count("*") / most_members).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    return (
        crowded.join(sizes, "cell")
        .select("cell", "fingerprint", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint")
    )


def similar_fingerprints(
    distinct: DataFrame, most_bits: int = MOST_BITS, most_members: int = MOST_MEMBERS
) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``most_bits`` (4 at most).

    A cell with more than ``most_members`` fingerprints, as thousands of versions of one text
    give, is compared block by block in many tasks; no link is lost.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for low in range(0, len(values), 4096):
                rows, cells = grid_cells(values[low : low + 4096])
                columns = [pa.array(cells.view(np.int64)), pa.array(values[low:][rows].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "fingerprint"])

    placed = distinct.select("fingerprint").mapInArrow(place, "cell long, fingerprint long")
    first = staged(_link_cells(placed, most_bits, most_members), "cell-links")
    crowded = first.where("cell is not null").select("cell", F.col("a").alias("fingerprint"))
    second = _link_cells(_split_cells(crowded, most_members), most_bits)
    return first.where("cell is null").select("a", "b").union(second.select("a", "b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS, also: Sequence[str] = ()
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``most_bits`` differing bits.

    Returns ``doc_id``, the columns ``also`` of ``docs``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links. Only distinct fingerprints are compared, so groups of
    exact copies cost nothing more. Documents without words have fingerprint 0 and are linked
    like any other. An empty table gives no rows.
    """
    prints = staged(fingerprints(docs, shingle, also), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(similar_fingerprints(distinct, most_bits))
    members = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", *also, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
