"""Words that differ by one letter, and the usual spelling that each rare one leads to.

Every word proposes all edits that take one letter away or replace one. Bloom filters of the
vocabulary, one part for each word length, throw out nearly all edits inside the tasks that
make them. Only what passes is shuffled, to be joined with the vocabulary itself, so a wrong
pass costs a row but never a wrong result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.storage import staged
from seismolake.llm.text_arrays import mix

# Latin letters with their accented forms, from À to ÿ.
ACCENTED = "".join(map(chr, range(0xC0, 0x100)))
# Longer words share the filter part of this length.
LONGEST = 64
BITS_A_WORD = 12
# Edits held at once by a task, about.
PORTION = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
ZERO, ONE = np.uint64(0), np.uint64(1)


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters of every text, A to Z in lower case: ``doc_id`` and ``word``.

    A null text has none. Accented letters keep their case.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z{ACCENTED[0]}-{ACCENTED[-1]}]+"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _letters(words: list[str]) -> np.ndarray:
    """The code points of all words, one word after another."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _weights(length: int) -> np.ndarray:
    """The factor of each place in a word's key."""
    return np.cumprod(np.full(length, FACTOR, np.uint64))


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit number for each word: the weighted sum of its letters, so that edits are cheap to follow."""
    size = np.array([len(w) for w in words], np.int64)
    first = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], size)
    weighted = (_letters(words) + ONE) * _weights(int(size.max(initial=0)))[place]
    sums = np.concatenate([[ZERO], np.cumsum(weighted, dtype=np.uint64)])
    return sums[first[1:]] - sums[first[:-1]]


def edit_keys(words: list[str], alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys of all words less one letter, and with one letter replaced by a later one of the alphabet.

    The words are of one length. Gives the length of the edited words, the number of each edit's
    word, and the edits' keys, in portions of limited size. Two words one edit apart are always
    found from one side: from the longer one, or from the one whose letter comes first.
    """
    length = len(words[0])
    points = _letters(words).reshape(len(words), length)
    weights = _weights(length)
    start = np.zeros((len(words), 1), np.uint64)
    ahead = np.hstack([start, np.cumsum((points + ONE) * weights, axis=1, dtype=np.uint64)])
    # Letters behind the missing one move up by one place.
    moved = np.hstack([start, np.cumsum((points[:, 1:] + ONE) * weights[:-1], axis=1, dtype=np.uint64)])
    # Taking away either of two equal neighbours gives the same word.
    differs = np.hstack([points[:, 1:] != points[:, :-1], start == ZERO])
    yield length - 1, np.nonzero(differs)[0], (ahead[:, :-1] + moved[:, -1:] - moved)[differs]
    places = max(1, PORTION // (len(words) * len(alphabet)))
    for at in range(0, length, places):
        old = points[:, at : at + places, None]
        later = alphabet > old
        replaced = ahead[:, -1, None, None] + (alphabet - old) * weights[at : at + places, None]
        yield length, np.nonzero(later)[0], replaced[later]


class BloomFilter:
    """A Bloom filter of 64-bit blocks in parts by word length; a key's bits all lie in one block."""

    def __init__(self, words_of_length: dict[int, int], most_bytes: int):
        """Share out at most ``most_bytes`` among the lengths by their number of words."""
        total = max(1, sum(words_of_length.values()))
        blocks = min(most_bytes // 8, total * BITS_A_WORD // 64 + 1)
        self.size = np.ones(LONGEST + 1, np.uint64)
        for length, words in words_of_length.items():
            self.size[length] = max(1, blocks * words // total)
        self.begin = np.concatenate([[0], np.cumsum(self.size)[:-1]]).astype(np.uint64)

    def place(self, keys: np.ndarray, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key and its bits there."""
        mixed = mix(keys)
        shard = np.minimum(length, LONGEST)
        block = self.begin[shard] + (mixed >> np.uint64(24)) % self.size[shard]
        bits = ONE << (mixed & np.uint64(63))
        for shift in (6, 12, 18):
            bits |= ONE << (mixed >> np.uint64(shift) & np.uint64(63))
        return block.astype(np.int64), bits


def build_filter(vocabulary: DataFrame, most_bytes: int) -> tuple[BloomFilter, np.ndarray]:
    """The filter of a vocabulary with ``key`` and ``length``. Tasks unite the bits of each block."""
    lengths = vocabulary.groupBy(F.least("length", F.lit(LONGEST)).alias("length")).count().collect()
    bloom = BloomFilter({r["length"]: r["count"] for r in lengths}, most_bytes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            block, bits = bloom.place(key, batch.column("length").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    placed = vocabulary.select("key", "length").mapInArrow(place, "block long, bits long")
    united = placed.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(int(bloom.size.sum()), np.uint64)
    blocks[united.column("block").to_numpy()] = united.column("bits").to_numpy().view(np.uint64)
    return bloom, blocks


def likely_pairs(vocabulary: DataFrame, alphabet: str, most_bytes: int) -> DataFrame:
    """Edits that pass the filter: the ``key`` of the word edited and that of the result, ``other``."""
    bloom, blocks = build_filter(vocabulary, most_bytes)
    spark = vocabulary.sparkSession
    sent = spark.sparkContext.broadcast(blocks)
    letters = np.unique(np.frombuffer(alphabet.encode("utf-32-le"), np.uint32)).astype(np.uint64)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            of_length: dict[int, list[tuple[str, int]]] = {}
            for word, key in zip(batch.column("word").to_pylist(), keys.tolist(), strict=True):
                of_length.setdefault(len(word), []).append((word, key))
            for length, found in sorted(of_length.items()):
                at_once = max(1, PORTION // (length * len(letters)))
                for i in range(0, len(found), at_once):
                    words, own = zip(*found[i : i + at_once], strict=True)
                    own = np.array(own, np.int64)
                    for size, word, edit in edit_keys(words, letters):
                        block, bits = bloom.place(edit, size)
                        passed = held[block] & bits == bits
                        columns = [pa.array(own[word[passed]]), pa.array(edit[passed].view(np.int64))]
                        yield pa.RecordBatch.from_arrays(columns, ["key", "other"])

    slices = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return vocabulary.select("word", "key").repartition(slices, "key").mapInArrow(probe, "key long, other long")


def count_words(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """The vocabulary: every distinct ``word`` that is long and frequent enough, its count ``n`` and its key."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word")
            columns = [word, batch.column("n"), pa.array(word_keys(word.to_pylist()).view(np.int64)), batch.column("length")]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "key", "length"])

    counted = (
        words.where(F.char_length("word") >= least_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count)
        .withColumn("length", F.char_length("word"))
    )
    return staged(counted.mapInArrow(keyed, "word string, n long, key long, length int"), "vocabulary")


def follow_forms(forms: DataFrame) -> DataFrame:
    """From ``word`` and ``form``, the last word that following forms leads to, as ``root``.

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so no
    chain is longer than the logarithm of the largest count.
    """
    links = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = staged(
            links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms"
        )


def group_variants(
    words: DataFrame,
    least_length: int = 5,
    least_count: int = 3,
    alphabet: str = string.ascii_lowercase + ACCENTED,
    most_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Find for every word the usual spelling that it is a variant of.

    ``words`` has one row per occurrence, in the column ``word``. The result has one row per
    distinct word of at least ``least_length`` letters and ``least_count`` occurrences: ``word``,
    ``form``, ``root``, ``n`` (occurrences), ``n_near`` and ``form_n``. Words are near if one
    letter is missing, added or replaced; letters replaced are found if they are in ``alphabet``. A
    word's ``form`` is its most frequent near word, the first by code point of several, if that
    is at least twice as frequent as the word itself, else null. ``root`` is where following forms
    ends, the word itself without a form. Null words don't count; an empty table gives no rows.

    ``most_bytes`` bounds the filters that every task holds. Beyond about 20 million words they let
    more edits pass, which costs shuffled rows and changes no result.
    """
    vocabulary = count_words(words, least_length, least_count)
    sides = vocabulary.select("key", "word", "n")
    other = vocabulary.select(F.col("key").alias("other"), F.col("word").alias("other_word"), F.col("n").alias("other_n"))
    pairs = staged(
        likely_pairs(vocabulary, alphabet, most_bytes)
        .join(other, "other")
        .join(sides, "key")
        .where(F.levenshtein("word", "other_word", 1) == 1)
        .select("word", "n", "other_word", "other_n"),
        "near-words",
    )
    both = pairs.union(pairs.select("other_word", "other_n", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other_word").alias("form")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    rated = staged(
        vocabulary.select("word", "n")
        .join(near, "word", "left")
        .withColumn("has_form", F.coalesce(form_n >= 2 * F.col("n"), F.lit(False)))
        .select(
            "word",
            F.when(F.col("has_form"), F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("has_form"), form_n).alias("form_n"),
        ),
        "variants",
    )
    roots = follow_forms(rated.where(F.col("form").isNotNull()))
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
