"""Bottom-k sketches of documents: resemblance, containment and distinct shingles from small fingerprints."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.text_arrays import parts, split_words, window_hashes

SHINGLE = 5
SKETCH = 128


def sketches(texts: pa.Array, k: int = SKETCH, shingle: int = SHINGLE) -> list[np.ndarray]:
    """The ``k`` smallest distinct 32-bit shingle hashes of each text, sorted.

    A text with fewer words than a shingle has one shingle of all its words; a null text or one
    without words has none, and its sketch is empty.
    """
    out = []
    for _, piece in parts(texts):
        words = split_words(piece)
        hashes, whole = window_hashes(words, shingle)
        # A short text's only shingle begins at its first word and holds that text's words alone.
        counts = np.diff(words.first)
        for n in range(1, shingle):
            short = counts == n
            alone = words._replace(hash=words.hash[np.repeat(short, counts)], first=np.arange(short.sum() + 1) * n)
            at = words.first[:-1][short]
            hashes[at] = window_hashes(alone, n)[0][::n]
            whole[at] = True
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            mine = np.sort(hashes[a:b][whole[a:b]])
            mine = mine[np.concatenate([[True], mine[1:] != mine[:-1]])] if len(mine) else mine
            out.append(mine[:k].copy())
    return out


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH) -> np.ndarray:
    """Sketch of the union of two shingle sets, such as those of two parts of a text."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = SKETCH) -> float:
    """Estimated number of distinct shingles; exact for fewer than ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**32 / (float(a[k - 1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH) -> float:
    """Estimated share of common shingles among all shingles of two texts; 1 if neither has any."""
    both = np.concatenate([a, b])
    both.sort()
    twice = both[1:] == both[:-1]
    distinct = len(both) - int(twice.sum())
    if distinct <= k:
        return float(twice.sum() / distinct) if distinct else 1.0
    # The k-th smallest value of the union; common values at or below it are a fair sample.
    kept = np.concatenate([[True], ~twice])
    last = both[kept][k - 1]
    return float((twice & (both[1:] <= last)).sum() / k)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    if not len(a):
        return 1.0
    r = resemblance(a, b, k)
    union = distinct_shingles(merge(a, b, k), k)
    return min(1.0, r * union / distinct_shingles(a, k))


def encode_sketch(sketch: np.ndarray) -> str:
    """A sketch as text: its 32-bit values, little-endian, in base 64."""
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def decode_sketch(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def beside_next(docs: DataFrame) -> DataFrame:
    """Order the documents by falling id, so that each is followed by the next one.

    Returns ``doc_id``, ``text``, ``slice`` and ``follows``. The order is cut into slices at ids
    that occur in the table; rows come sorted within their slice, and the first document of the
    following slice stands once more at a slice's end, marked ``follows``. After the last
    document comes the first. The texts are shuffled once. Null ids come last.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"),
    )
    wanted = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / wanted for i in range(1, wanted)]
    top, cuts = keyed.agg(F.max("key"), F.percentile_approx("key", shares, 10 * wanted)).first()
    cuts = sorted({c for c in cuts or [] if c < top}, reverse=True)
    # Two short lists instead of one long: which group of cuts, then which cut of the group.
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i : i + width] for i in range(0, len(cuts), width)] or [[]]
    heads = F.array(*[F.lit(g[0]) for g in groups[1:]]).cast("array<bigint>")
    members = F.array(*[F.array(*[F.lit(c) for c in g]).cast("array<bigint>") for g in groups])

    def reached(values):
        return F.size(F.filter(values, lambda cut: cut >= F.col("key")))

    group = reached(heads)
    placed = keyed.withColumn("group", group).withColumn(
        "slice", F.col("group") * width + reached(F.element_at(members, F.col("group") + 1))
    )
    own_cuts = F.element_at(members, F.col("group") + 1)
    opens = (F.col("key") == top) | F.array_contains(own_cuts, F.col("key"))
    before = F.when(F.col("slice") == 0, len(cuts)).otherwise(F.col("slice") - 1)
    here = F.struct(F.col("slice").alias("slice"), F.lit(False).alias("follows"))
    there = F.struct(before.alias("slice"), F.lit(True).alias("follows"))
    return (
        placed.select(
            "doc_id", "text", "key", F.explode(F.when(opens, F.array(here, there)).otherwise(F.array(here))).alias("at")
        )
        .select("doc_id", "text", "key", "at.slice", "at.follows")
        .repartition("slice")
        .sortWithinPartitions("slice", "follows", F.desc("key"), "text")
        .drop("key")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, whose last half comes from the next document.

    The edited text replaces the last half of a document's characters, rounded down, by as many
    from the start of the next document in order of falling id. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``
    (estimated resemblance with the edited text and with the next document) and
    ``distinct_shingles``. A null text counts as empty; a single document follows itself; an
    empty table gives no rows.
    """

    def describe(ids: list, texts: list[str], nexts: list[str]) -> pa.RecordBatch:
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, nexts, strict=True)]
        own = sketches(pa.array([*texts, nexts[-1]], pa.large_string()))
        changed = sketches(pa.array(edited, pa.large_string()))
        follower = [*own[1:-1], own[-1]]
        # Where a slice ends, the next row of the batch isn't the next document.
        for i in [i for i in range(len(texts) - 1) if nexts[i] is not texts[i + 1]]:
            follower[i] = sketches(pa.array([nexts[i]], pa.large_string()))[0]
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                "edited_sha256": [hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited],
                "fingerprint": [encode_sketch(s) for s in own[:-1]],
                "edited_fingerprint": [encode_sketch(s) for s in changed],
                "near_edited": [resemblance(a, b) for a, b in zip(own, changed, strict=False)],
                "near_next": [resemblance(a, b) for a, b in zip(own, follower, strict=False)],
                "distinct_shingles": [distinct_shingles(s) for s in own[:-1]],
            }
        )

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            ids, texts, nexts, size = [], [], [], 0
            columns = (batch.column(c) for c in ("doc_id", "text", "slice", "follows"))
            for doc_id, text, piece, follows in zip(*columns, strict=True):
                row = (doc_id.as_py(), text.as_py(), piece.as_py(), follows.as_py())
                if waiting and waiting[2] == row[2]:
                    ids.append(waiting[0])
                    texts.append(waiting[1])
                    nexts.append(row[1])
                    size += len(waiting[1])
                waiting = None if row[3] else row
                if size > 4_000_000:
                    yield describe(ids, texts, nexts)
                    ids, texts, nexts, size = [], [], [], 0
            if ids:
                yield describe(ids, texts, nexts)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, distinct_shingles double"
    )
    return beside_next(docs).mapInArrow(pair_up, schema)
