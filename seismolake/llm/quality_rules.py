"""Quality rules on text statistics, and an isolation forest that finds documents unlike good ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismolake.llm.text_arrays import SPACE, Texts, parts, per_text, split_words, window_hashes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Good labelled documents that a forest needs.
LEAST_GOOD = 50
REPEAT_WINDOW = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_IS_MARK = np.isin(np.arange(256), list(b"!?.,;:"))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SPACES = " \t\n\x0b\f\r"


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def rule_statistics(texts: Texts) -> np.ndarray:
    """One row per text: the ``STATISTICS``, then capitals, punctuation marks and distinct words."""
    data, offsets = texts
    words = split_words(texts)
    size = int(offsets[-1])
    plain = data[:size]
    window, whole = window_hashes(words, REPEAT_WINDOW)
    count = np.diff(words.first)
    text_number = np.repeat(np.arange(len(count), dtype=np.uint64), count)

    def repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key whether it occurs twice or more, and whether it is the first of its kind."""
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        same = ranked[1:] == ranked[:-1]
        twice, first = np.zeros(len(key), bool), np.ones(len(key), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        first[order[1:][same]] = False
        return twice, first

    in_text = text_number * np.uint64(0x9E3779B97F4A7C15)
    at = np.flatnonzero(whole)
    begins = at[repeats(window[at] + in_text[at])[0]]
    change = np.zeros(len(words.hash) + 1, np.int64)
    change[begins] += 1
    np.subtract.at(change, begins + REPEAT_WINDOW, 1)
    covered = np.cumsum(change[:-1]) > 0
    distinct = repeats(words.hash + in_text)[1]
    raw = bytes(plain)
    lines = [
        repeated_lines(raw[a:b].decode("utf-8", "surrogatepass"))
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    ]
    return np.column_stack(
        [
            count,
            per_text(_STARTS_CHARACTER[plain] & ~SPACE[plain], offsets),
            per_text(_IS_SYMBOL[plain], offsets),
            np.array(lines, np.int64),
            per_text(covered, words.first),
            per_text(_IS_UPPER[plain], offsets),
            per_text(_IS_MARK[plain], offsets),
            per_text(distinct, words.first),
        ]
    )


def rates(statistics: np.ndarray) -> np.ndarray:
    """What the forest sees: shares and means, which don't depend on a text's length."""
    s = statistics.astype(float)
    words, chars = np.maximum(s[:, 0], 1), np.maximum(s[:, 1], 1)
    shares = [s[:, 1] / words, s[:, 2] / words, s[:, 3] / words, s[:, 4] / words, s[:, 5] / chars, s[:, 6] / words]
    return np.column_stack([*shares, s[:, 7] / words ** 0.8])


class Forest(NamedTuple):
    """Isolation trees as arrays (tree, node), and the mean path length below which a text is odd.

    ``low`` and ``high`` bound the values that a node's feature had in the node's sample.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    path: np.ndarray
    threshold: float


def _mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree of n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0)


def grow_forest(rows: np.ndarray, trees: int = 100, sample: int = 256, depth: int = 8, seed: int = 5) -> Forest:
    """Random splits of random samples. Node i has the children 2i+1 and 2i+2."""
    random = np.random.default_rng(seed)
    nodes = 2 ** (depth + 1) - 1
    feature = np.zeros((trees, nodes), np.int64)
    split, low, high, path = (np.zeros((trees, nodes)) for _ in range(4))
    margin = rows.std(axis=0) / 2 + 1e-3
    for t in range(trees):
        held = {0: rows[random.permutation(len(rows))[:sample]]}
        for node in range(nodes):
            mine = held.pop(node)
            level = int(np.log2(node + 1))
            path[t, node] = level + _mean_path(len(mine))
            if level == depth:
                continue
            f = random.integers(rows.shape[1])
            values = mine[:, f] if len(mine) else np.array([-np.inf, np.inf])
            cut = random.uniform(values.min(), values.max()) if len(mine) else 0.0
            feature[t, node], split[t, node] = f, cut
            low[t, node], high[t, node] = values.min() - margin[f], values.max() + margin[f]
            held[2 * node + 1], held[2 * node + 2] = mine[mine[:, f] <= cut], mine[mine[:, f] > cut]
    return Forest(feature, split, low, high, path, -np.inf)


def path_lengths(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Mean path length of each row over all trees; short for rows that are easy to set apart.

    A row's path ends at the first node whose sample held no value near the row's: one more
    split beside the sample would isolate it.
    """
    depth = int(np.log2(forest.path.shape[1] + 1)) - 1
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for feature, split, low, high, path in zip(*forest[:5], strict=True):
        node, length = np.zeros(len(rows), np.int64), np.full(len(rows), -1.0)
        for level in range(depth):
            value = rows[every, feature[node]]
            outside = (length < 0) & ((value < low[node]) | (value > high[node]))
            length[outside] = level
            node = 2 * node + 1 + (value > split[node])
        total += np.where(length < 0, path[node], length)
    return total / len(forest.path)


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Fixed rules: too few words, or too many of them in repeated passages."""
    words, repeated = statistics[:, 0], statistics[:, 4]
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)


def fit_forest(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, lose: float = 0.002) -> Forest | None:
    """Grow the forest on good labelled documents and set its threshold by the labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). At most ``most_rows`` labelled
    documents are used, chosen by a hash of their id. The threshold is the path length that best
    tells bad documents from good ones while losing at most the share ``lose`` of the good ones.
    With fewer than ``LEAST_GOOD`` good ones the forest grows on as many documents of the corpus, and
    those stand for the good ones. Without bad ones the threshold loses the share ``lose``.
    Returns None only if no document with an id passes the fixed rules.
    """
    known = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    s, good = measured_statistics(docs, known)
    x, bad, usual = rates(s), ~good, good
    if good.sum() < LEAST_GOOD:
        ids = docs.where("doc_id is not null").select("doc_id").distinct()
        some = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).withColumn("quality", F.lit(1))
        others, _ = measured_statistics(docs, some)
        x = np.concatenate([x, rates(others)])
        bad = np.concatenate([bad, np.zeros(len(others), bool)])
        usual = np.concatenate([good, np.ones(len(others), bool)])
    if not usual.any():
        return None
    forest = grow_forest(x[usual])
    length = path_lengths(forest, x)
    cuts = np.quantile(length[usual], np.linspace(0, lose, 21))
    if not bad.any():
        return forest._replace(threshold=float(cuts[-1]))
    caught = [(length[bad] < c).mean() - (length[usual] < c).mean() for c in cuts]
    return forest._replace(threshold=float(cuts[int(np.argmax(caught))]))


def measured_statistics(docs: DataFrame, known: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of the documents in ``known`` that pass the fixed rules, in a fixed order, and which are good."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in parts(batch.column("text")):
                s = rule_statistics(texts)
                values = pa.array(list(s), pa.list_(pa.int64()))
                quality = batch.column("quality")[row : row + len(s)]
                yield pa.RecordBatch.from_arrays([quality, values], ["quality", "s"])

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(known), "doc_id")
        .select("quality", "text")
        .mapInArrow(measure, "quality int, s array<long>")
        .toArrow()
    )
    s = np.array(rows.column("s").to_pylist(), np.int64).reshape(-1, len(STATISTICS) + 3)
    good = rows.column("quality").to_numpy() == 1
    usable = ~base_failed(s)
    s, good = s[usable], good[usable]
    order = np.lexsort((good, *s.T))
    return s[order], good[order]


def judge_quality(docs: DataFrame, forest: Forest | None, keep: list[str]) -> DataFrame:
    """Statistics and verdict of every document, beside its columns ``keep``.

    Adds the ``STATISTICS``, ``base_failed`` and ``kept``, which is false for a document that
    fails the fixed rules or whose path in the forest is shorter than the threshold. A null text
    has no words and fails. Without a forest the fixed rules alone decide.
    """
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept_columns"), "text")
    schema = T.StructType([held.schema["kept_columns"]])
    for name in STATISTICS:
        schema.add(name, T.LongType())
    schema.add("base_failed", T.BooleanType()).add("kept", T.BooleanType())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in parts(batch.column("text")):
                s = rule_statistics(texts)
                failed = base_failed(s)
                odd = path_lengths(forest, rates(s)) < forest.threshold if forest else np.zeros(len(s), bool)
                columns = [batch.column("kept_columns")[row : row + len(s)]]
                columns += [pa.array(s[:, i]) for i in range(len(STATISTICS))]
                columns += [pa.array(failed), pa.array(~failed & ~odd)]
                names = ["kept_columns", *STATISTICS, "base_failed", "kept"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return held.mapInArrow(judge, schema)
