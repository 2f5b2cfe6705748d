"""Language of documents and of the passages within them."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.text_arrays import mix

UNKNOWN = "und"
BUCKETS = 1 << 16
# Unicode ranges (first, end) and the number of the script whose letters and marks they hold.
SCRIPTS = (
    (0x41, 0x5B, 1),
    (0x61, 0x7B, 1),
    (0xAA, 0xAB, 1),
    (0xBA, 0xBB, 1),
    (0xC0, 0xD7, 1),
    (0xD8, 0xF7, 1),
    (0xF8, 0x250, 1),
    (0x1E00, 0x1F00, 1),
    (0x370, 0x400, 2),
    (0x1F00, 0x2000, 2),
    (0x400, 0x530, 3),
    (0x530, 0x590, 4),
    (0x5D0, 0x5F5, 5),
    (0x620, 0x700, 6),
    (0x750, 0x780, 6),
    (0x900, 0x980, 7),
    (0x980, 0xA00, 8),
    (0xA00, 0xA80, 9),
    (0xA80, 0xB00, 10),
    (0xB80, 0xC00, 11),
    (0xC00, 0xC80, 12),
    (0xC80, 0xD00, 13),
    (0xD00, 0xD80, 14),
    (0xE01, 0xE80, 15),
    (0xE80, 0xF00, 16),
    (0x10A0, 0x1100, 17),
    (0x1100, 0x1200, 18),
    (0xAC00, 0xD7B0, 18),
    (0x1200, 0x13A0, 19),
    (0x3041, 0x3100, 20),
    (0x3400, 0x9FFF, 21),
)
_SCRIPT_OF = np.zeros(0x10000, np.int8)
for _low, _high, _script in SCRIPTS:
    _SCRIPT_OF[_low:_high] = _script
OTHER_SCRIPT = 22
N_SCRIPTS = 23
# Marks, such as vowel signs, belong to words but are no letters.
_IS_MARK = np.zeros(0x10000, bool)
for _code in range(0x10000):
    _kind = unicodedata.category(chr(_code))[0]
    _IS_MARK[_code] = _kind == "M"
    if _kind not in "LM":
        _SCRIPT_OF[_code] = 0
    elif _kind == "L" and not _SCRIPT_OF[_code]:
        _SCRIPT_OF[_code] = OTHER_SCRIPT


class LanguageModel(NamedTuple):
    """Per language: log-probabilities of letter triples by bucket, and the scripts it is written in."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


class Letters(NamedTuple):
    """Words of several texts: first sign's place, script, text and number of letters; triple of every sign."""

    begin: np.ndarray
    script: np.ndarray
    text: np.ndarray
    size: np.ndarray
    triple: np.ndarray


def letters(texts: list[str]) -> Letters:
    """Words are runs of letters; a triple is a letter with both neighbours, 0 at a word's edge."""
    joined = "\n".join(texts).lower() + "\n"
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    script = _SCRIPT_OF[np.minimum(code, 0xFFFF)]
    if code.max() > 0xFFFF:
        script[[i for i in np.flatnonzero(code > 0xFFFF).tolist() if chr(code[i]).isalpha()]] = OTHER_SCRIPT
    known = np.where(script > 0, code, 0).astype(np.uint64)
    before, after = np.roll(known, 1), np.roll(known, -1)
    at = np.flatnonzero(known)
    triple = mix((before[at] << np.uint64(42)) ^ (known[at] << np.uint64(21)) ^ after[at]) >> np.uint64(48)
    opens = np.flatnonzero(before[at] == 0)
    # Lower case may lengthen a text, so its bounds are counted by its line breaks.
    breaks = np.array([t.count("\n") for t in texts]) + 1
    ends = np.flatnonzero(code == 10)[np.cumsum(breaks) - 1]
    letter = np.concatenate([[0], np.cumsum(~_IS_MARK[np.minimum(code[at], 0xFFFF)])])
    size = np.diff(letter[np.append(opens, len(at))])
    return Letters(opens, script[at[opens]], np.searchsorted(ends, at[opens]), size, triple.astype(np.int64))


def learn_languages(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count the letter triples and scripts of every language over all rows with ``lang`` and ``text``.

    What reaches the driver is one row per language with its counts, whatever the number of rows.
    """
    width = BUCKETS + N_SCRIPTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for name in set(names):
                own = [t for n, t in zip(names, texts, strict=True) if n == name]
                for low in range(0, len(own), 500):
                    found = letters(own[low : low + 500])
                    counts = np.bincount(found.triple, minlength=width)
                    counts[BUCKETS:] += np.bincount(found.script, minlength=N_SCRIPTS)
                    total[name] = total.get(name, 0) + counts
        for name, counts in total.items():
            at = np.flatnonzero(counts)
            columns = [pa.array([name] * len(at)), pa.array(at), pa.array(counts[at])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    rows = (
        docs.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    counts = np.zeros((width, len(languages)))
    if languages:
        counts[rows.column("bucket").to_numpy(), [place[n] for n in names]] = rows.column("n").to_numpy()
    seen, scripts = counts[:BUCKETS] + smoothing, counts[BUCKETS:]
    triples = np.log(seen / seen.sum(axis=0))
    if languages:
        triples -= triples.mean(axis=1, keepdims=True)
    return LanguageModel(languages, triples.astype(np.float32), scripts > 0.01 * scripts.sum(axis=0))


def label_words(scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """Best language of every word, by Viterbi over each text's words.

    ``scores`` has a row per word; a change of language between two words costs ``switch``. The
    texts advance together, one word a step, the longest first.
    """
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    begin, size = bounds[:-1][order], size[order]
    steps = int(size[0]) if len(size) else 0
    running = np.searchsorted(-size, -np.arange(steps), "left")
    best = np.zeros((len(size), scores.shape[1]), np.float32)
    leader = np.zeros(len(scores), np.int8 if scores.shape[1] < 128 else np.int32)
    stays = np.zeros(scores.shape, bool)
    for t in range(steps):
        n = running[t]
        at, now = begin[:n] + t, best[:n]
        top = now.argmax(axis=1)
        change = now[np.arange(n), top][:, None] - switch
        leader[at] = top
        stays[at] = now >= change
        now = np.maximum(now, change) + scores[at]
        best[:n] = now - now.max(axis=1, keepdims=True)
    label = np.zeros(len(scores), np.int64)
    state = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = running[t]
        at = begin[:n] + t
        label[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], leader[at])
    return label


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = 12.0) -> DataFrame:
    """Predict the language of every text and of the passages within it.

    The script of a word leaves only the languages written in it; where none is, all stay. Each
    word scores the languages by its letter triples, and the best sequence of languages is
    found with a penalty for every switch.

    Returns ``doc_id``, ``lang_pred`` (the language with most letters), ``score`` (its share of
    the letters) and ``spans``: the passages in order, each with its language and number of
    words. A text that is null or has no letter gives ``und``, score 0 and no spans; so does
    every text if no language was learned.
    """
    names = np.array([*model.languages, UNKNOWN], object)
    count = len(model.languages)
    allowed = np.where(model.scripts.any(axis=1, keepdims=True), model.scripts, True)

    def judge(texts: list[str]) -> tuple[list, list, list]:
        found = letters(texts)
        n, words = len(texts), len(found.begin)
        bounds = np.searchsorted(found.text, np.arange(n + 1))
        if not words or not count:
            return [UNKNOWN] * n, [0.0] * n, [[] for _ in texts]
        scores = np.add.reduceat(model.triples[found.triple], found.begin, axis=0)
        scores[~allowed[found.script]] -= 1000
        label = label_words(scores, bounds, switch)
        weight = np.bincount(found.text * count + label, found.size, n * count).reshape(n, count)
        best, total = weight.argmax(axis=1), weight.sum(axis=1)
        turns = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(found.text, prepend=-1) != 0))
        length = np.diff(np.append(turns, words))
        spans = [[] for _ in texts]
        for i, name, k in zip(found.text[turns].tolist(), names[label[turns]], length.tolist(), strict=True):
            if total[i]:
                spans[i].append({"lang": name, "n_words": k})
        share = weight[np.arange(n), best] / np.maximum(total, 1)
        return names[np.where(total > 0, best, count)].tolist(), share.tolist(), spans

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts of like length go together, which keeps the number of steps low.
            texts = [t or "" for t in batch.column("text").to_pylist()]
            order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
            run, size = [], 0
            for k, i in enumerate(order):
                run.append(i)
                size += len(texts[i])
                if size < 2_000_000 and k + 1 < len(order):
                    continue
                languages, score, spans = judge([texts[i] for i in run])
                columns = [batch.column("doc_id").take(pa.array(run)), pa.array(languages, pa.string())]
                columns += [pa.array(score), pa.array(spans, kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])
                run, size = [], 0

    kind = pa.list_(pa.struct([("lang", pa.string()), ("n_words", pa.int64())]))
    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,n_words:long>>"
    return held.mapInArrow(each, schema)
