"""Removing long passages that an earlier document holds too, found by recompression."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.storage import staged
from seismolake.llm.text_arrays import Words, mix, parts, split_words, window_hashes

WINDOW = 13
# A run of equal words from this length on is a symbol of its own.
LONG_RUN = 3
# Words at each end of a window whose symbols may depend on what stands around the window: one word
# may belong to a run, and the next symbol, of two words at most, to a pair.
MARGIN = 1 + (LONG_RUN - 1)
# The words in between, whose symbols are the same wherever the window occurs.
INTERIOR = WINDOW - 2 * MARGIN
_NONE = np.uint64(2**64 - 1)


def symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress texts once by runs and once by pairs: name, first and end word of each symbol.

    A run of equal words is named for its word alone, whatever its length. Then a symbol of the
    left kind merges with a following one of the right kind; a name's own bits decide the kind.
    Names are hashes, so all tasks give equal passages equal names without asking each other.
    """
    n = len(words.hash)
    bounds = words.first[:-1][np.diff(words.first) > 0]
    opens_text = np.zeros(n + 1, bool)
    opens_text[bounds] = True
    opens_text[n] = True
    opens_run = opens_text[:n].copy()
    opens_run[1:] |= words.hash[1:] != words.hash[:-1]
    begin = np.flatnonzero(opens_run)
    end = np.append(begin[1:], n)[: len(begin)]
    name = np.where(end - begin > 1, mix(words.hash[begin] + np.uint64(1)), words.hash[begin])

    long = end - begin >= LONG_RUN
    left = (mix(name + np.uint64(2)) & np.uint64(1)).astype(bool) & ~long
    joins = np.zeros(len(name), bool)
    joins[:-1] = left[:-1] & ~left[1:] & ~long[1:] & ~opens_text[begin[1:]]
    second = np.zeros(len(name), bool)
    second[1:] = joins[:-1]
    heads = np.flatnonzero(joins)
    name, end = name.copy(), end.copy()
    name[heads] = mix(name[heads] * np.uint64(3) + name[heads + 1])
    end[heads] = end[heads + 1]
    return name[~second], begin[~second], end[~second]


def phrases(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """High-level symbols, so chosen that any two equal windows of ``WINDOW`` words share one.

    Gives each one's name, and the first and end place of the windows that it speaks for. In
    every stretch of ``INTERIOR`` words the symbol of the smallest name is taken up, together
    with the words around it that a window still holds wherever in the stretch the symbol
    begins. Each long run stands for itself.
    """
    name, begin, end = symbols(words)
    n, size = len(words.hash), end - begin
    run = (size >= LONG_RUN) & (words.hash[begin] == words.hash[np.maximum(end - 1, 0)])
    run &= words.hash[begin] == words.hash[np.minimum(begin + 1, n - 1)]
    least = np.full(n, _NONE)
    for width in range(1, 2 * (LONG_RUN - 1) + 1):
        mine = ~run & (size == width)
        at_word = np.full(n, _NONE)
        at_word[begin[mine]] = name[mine]
        for shift in range(min(n, INTERIOR - width + 1)):
            np.minimum(least[: n - shift], at_word[shift:], out=least[: n - shift])
    chosen = np.zeros(len(name), bool)
    for shift in range(INTERIOR):
        inside = (begin >= shift) & (size + shift <= INTERIOR)
        chosen |= inside & (least[np.maximum(begin - shift, 0)] == name)

    around, whole = window_hashes(words, INTERIOR)
    at = begin[chosen & ~run & (begin >= MARGIN)] - MARGIN
    at = at[whole[at]]
    runs = np.flatnonzero(run)
    return (
        np.concatenate([around[at], name[runs]]),
        np.concatenate([at - (WINDOW - INTERIOR), begin[runs] - WINDOW + 1]),
        np.concatenate([at + 1, end[runs]]),
    )


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each value occurs in the sorted array ``of``."""
    if not len(of):
        return np.zeros(len(values), bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


def _keys(docs: DataFrame, find: Callable[[Words, list], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Distinct ``place``, ``key`` of the documents, as ``find`` gives keys and a word of each one's text."""
    known = "known" in docs.columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy(zero_copy_only=False)
            for row, texts in parts(batch.column("text")):
                words = split_words(texts)
                count = len(texts.offsets) - 1
                key, word = find(words, batch.column("known")[row : row + count] if known else [])
                text = np.searchsorted(words.first, word, "right") - 1
                order = np.lexsort((key, text))
                key, text = key[order], text[order]
                fresh = np.ones(len(key), bool)
                fresh[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                columns = [pa.array(places[row:][text[fresh]]), pa.array(key[fresh].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["place", "key"])

    return docs.mapInArrow(each, "place long, key long")


def phrase_keys(words: Words, _: list) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases, each with its last word but those that only a window holds."""
    name, _, end = phrases(words)
    return name, end - 1


def _known_keys(words: Words, known: pa.Array, key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which of the keys, given with a word of each one's text, are in the list of that text."""
    order = np.argsort(word, kind="stable")
    bounds = np.searchsorted(word[order], words.first)
    found = np.zeros(len(key), bool)
    for i in np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False)).tolist():
        mine = np.sort(known[i].values.to_numpy(zero_copy_only=False).view(np.uint64))
        own = order[bounds[i] : bounds[i + 1]]
        found[own] = _member(key[own], mine)
    return found


def _covered(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in one of the ranges."""
    change = np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def suspect_windows(words: Words, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the windows around phrases known to occur in another document."""
    name, begin, end = phrases(words)
    shared = _known_keys(words, known, name, end - 1)
    window, whole = window_hashes(words, WINDOW)
    near = _covered(len(window), np.maximum(begin[shared], 0), end[shared])
    at = np.flatnonzero(near & whole)
    return window[at], at


def repeated_windows(docs: DataFrame, dealt: DataFrame) -> DataFrame:
    """For each document that repeats windows of an earlier one, the list ``known`` of their hashes.

    First the phrases of all documents meet, and those found in two documents or more go back to
    them. Only windows around such phrases are then compared themselves. A key meets its
    smallest document as a minimum and its other documents by a join, so a passage that very many
    documents share never has to fit into one task. ``dealt`` is ``docs`` partitioned by place.
    """
    names = _keys(docs, phrase_keys).repartition("key")
    ends = names.groupBy("key").agg(F.min("place").alias("least"), F.max("place").alias("most"))
    shared = names.join(ends.where("least < most"), "key")
    hits = staged(shared.groupBy("place").agg(F.collect_list("key").alias("known")), "shared-phrases")

    windows = _keys(dealt.join(hits, "place"), suspect_windows)
    windows = windows.repartition("key")
    first = windows.groupBy("key").agg(F.min("place").alias("least"))
    later = windows.join(first, "key").where("least < place")
    return later.groupBy("place").agg(F.collect_list("key").alias("known"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window of 13 words that also begins in an earlier document.

    Earlier means a smaller ``doc_id``. All windows are judged on the texts as they came. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by blanks.
    A null text has no words; rows that share an id don't repeat each other; rows without an id
    come last. Windows are compared by 64-bit hashes.
    """
    doc_id = F.col("doc_id").cast("long")
    held = docs.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(2**63 - 1)).alias("place"), "text"
    )
    dealt = held.repartition("place")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in parts(batch.column("text")):
                words = split_words(texts)
                count = np.diff(words.first)
                window, whole = window_hashes(words, WINDOW)
                known = batch.column("known")[row : row + len(count)]
                repeated = np.flatnonzero(_known_keys(words, known, window, np.arange(len(window))) & whole)
                gone = _covered(len(window), repeated, repeated + WINDOW)
                raw = texts.data.tobytes()
                kept, removed = [], []
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                    mine = raw[texts.offsets[i] : texts.offsets[i + 1]].split()
                    lost = int(gone[a:b].sum())
                    if lost:
                        mine = [w for w, g in zip(mine, gone[a:b].tolist(), strict=True) if not g]
                    kept.append(b" ".join(mine))
                    removed.append(lost)
                columns = [batch.column("doc_id")[row : row + len(count)], pa.array(count), pa.array(removed, pa.int64())]
                columns.append(pa.array(kept, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    joined = dealt.join(repeated_windows(held, dealt), "place", "left")
    schema = "doc_id long, n_words long, n_removed long, kept string"
    return joined.select("doc_id", "text", "known").mapInArrow(each, schema)
