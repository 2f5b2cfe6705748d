"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

The ends that both tokenizers share cut a text's tokens into groups. A range of a text is a
``Fragment``: tokens before its first shared end, whole groups, tokens behind its last shared end.
Joining two neighbouring fragments closes the group at the border and gives a fragment again,
whatever the order in which neighbours are joined. So a very long text is cut into ranges that
Spark spreads over tasks, and their fragments are joined level by level.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seismolake.llm.bpe import _byte_letters, ranges, text_runs
from seismolake.llm.storage import staged

# Both tokenizers start a new token at a single space between other characters, whatever is around.
UNIT_BORDER = re.compile(r" (?<=\S )(?=\S)")
# Fragments joined by one call.
FAN_IN = 16
# Units kept with their groups before a task starts its list anew.
KNOWN_UNITS = 220_000
# Distinct pairs that every task may hold, at about 60 bytes each.
MOST_BROADCAST = 1_000_000

FRAGMENT_SCHEMA = (
    "exact boolean, shared boolean, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, "
    "n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, n: long>>"
)


class Fragment(NamedTuple):
    """Tokens of a range of a text. Open tokens are held by id; ``groups`` and ``links`` cover the closed groups.

    ``exact`` is false once a tokenizer's bytes differ from the text's.
    """

    exact: bool
    shared: bool
    head_a: list[int]
    head_b: list[int]
    tail_a: list[int]
    tail_b: list[int]
    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: dict[int, int]


# The edge of a text counts as an end that both tokenizers share.
EDGE = Fragment(True, True, [], [], [], [], 0, 0, 0, "", {})


class Aligned(NamedTuple):
    """Groups of tokens that end together: the first A and B token of each group, and all overlapping pairs."""

    first_a: np.ndarray
    first_b: np.ndarray
    pair_a: np.ndarray
    pair: np.ndarray


def align(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> Aligned:
    """Align token ids whose byte ends are given; both begin at the same byte and end at the same byte.

    A pair is held as one number, the A id in its upper and the B id in its lower 32 bits.
    ``pair_a`` is the place of each pair's A token.
    """
    shared = np.intersect1d(end_a, end_b, assume_unique=True)
    first_a = np.concatenate([[0], np.searchsorted(end_a, shared) + 1])
    first_b = np.concatenate([[0], np.searchsorted(end_b, shared) + 1])
    start_a = np.concatenate([[0], end_a[:-1]])
    first = np.searchsorted(end_b, start_a, "right")
    count = np.searchsorted(end_b, end_a) - first + 1
    at = np.repeat(np.arange(len(a)), count)
    return Aligned(first_a, first_b, at, a[at].astype(np.int64) << 32 | b[ranges(first, count)])


class TokenizerPair:
    """The tokenizer A, byte-level BPE of the ``tokenizers`` library, and B, a ``sentencepiece`` BPE with byte fallback.

    Both must begin a token at a single space between two other characters. For B that holds if no
    piece has a space behind another character, which is checked here.
    """

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            self.definition_a = file.read()
        with open(path_b, "rb") as file:
            self.definition_b = file.read()
        byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
        model_a = Tokenizer.from_str(self.definition_a)
        added = {i: str(t.content) for i, t in model_a.get_added_tokens_decoder().items()}
        names = {i: t for t, i in model_a.get_vocab().items()}
        self.bytes_a = [
            added[i].encode() if i in added else bytes(byte_of[c] for c in names.get(i, ""))
            for i in range(max(names) + 1)
        ]
        model_b = SentencePieceProcessor(model_proto=self.definition_b)
        pieces = [model_b.id_to_piece(i) for i in range(model_b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path_b} has pieces that reach across spaces")
        self.bytes_b = [
            bytes([int(p[1:-1], 16)]) if model_b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]


class FragmentJoiner:
    """Joins fragments, given how many bytes each token of both tokenizers has."""

    def __init__(self, tokenizers: TokenizerPair):
        self.size_a = np.array([len(b) for b in tokenizers.bytes_a])
        self.size_b = np.array([len(b) for b in tokenizers.bytes_b])
        self.written_a = np.array([[f"{i}{sign}" for i in range(len(self.size_a))] for sign in ",|"], object)
        self.written_b = np.array([[f"{i}{sign}" for i in range(len(self.size_b))] for sign in ",;"], object)

    def write_groups(self, a: np.ndarray, b: np.ndarray, found: Aligned) -> tuple[list[str], np.ndarray]:
        """Every token's id with the sign that follows it, group by group, and where each group begins.

        A group reads ``a1,a2|b1;``, so its pieces only have to be put together.
        """
        count_a, count_b = np.diff(found.first_a), np.diff(found.first_b)
        begin = found.first_a + found.first_b
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[found.first_a[1:] - 1] = 1
        ends_b[found.first_b[1:] - 1] = 1
        pieces = np.empty(len(a) + len(b), object)
        pieces[ranges(begin[:-1], count_a)] = self.written_a[ends_a, a]
        pieces[ranges(begin[:-1] + count_a, count_b)] = self.written_b[ends_b, b]
        return pieces.tolist(), begin

    def close(self, a: list[int], b: list[int]) -> Fragment:
        """The fragment of tokens between two shared ends."""
        if not a and not b:
            return EDGE
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        found = align(ids_a, ids_b, np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b]))
        pairs, n = np.unique(found.pair, return_counts=True)
        pieces, begin = self.write_groups(ids_a, ids_b, found)
        links = dict(zip(pairs.tolist(), n.tolist(), strict=True))
        return Fragment(True, True, [], [], [], [], len(a), len(b), len(begin) - 1, "".join(pieces)[:-1], links)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges; joining is associative."""
        if not (left.exact and right.exact):
            return EDGE._replace(exact=False)
        if not left.shared:
            return right._replace(head_a=left.head_a + right.head_a, head_b=left.head_b + right.head_b)
        if not right.shared:
            return left._replace(tail_a=left.tail_a + right.head_a, tail_b=left.tail_b + right.head_b)
        border = self.close(left.tail_a + right.head_a, left.tail_b + right.head_b)
        parts = (left, border, right)
        links: dict[int, int] = {}
        for part in parts:
            for pair, n in part.links.items():
                links[pair] = links.get(pair, 0) + n
        return Fragment(
            True, True, left.head_a, left.head_b, right.tail_a, right.tail_b,
            sum(p.n_a for p in parts), sum(p.n_b for p in parts), sum(p.n_groups for p in parts),
            ";".join(p.groups for p in parts if p.groups), links,
        )


class Aligner(FragmentJoiner):
    """Aligns texts part by part in one task; every distinct unit between borders is encoded once."""

    def __init__(self, pair: TokenizerPair):
        super().__init__(pair)
        # Spark runs one task a core, so the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model_a = Tokenizer.from_str(pair.definition_a)
        self.model_a.encode_special_tokens = True
        self.model_a.no_truncation()
        self.model_a.no_padding()
        self.model_b = SentencePieceProcessor(model_proto=pair.definition_b)
        self.bytes_a, self.bytes_b = pair.bytes_a, pair.bytes_b
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Per unit: exact, A tokens, B tokens, groups; and where its pairs end in ``pairs``.
        self.counts = np.zeros((0, 4), np.int64)
        self.pairs = np.zeros(0, np.int64)
        self.pair_ends = np.zeros(1, np.int64)

    def encode(self, units: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for units that each follow a space."""
        coded = self.model_a.encode_batch_fast([" " + u for u in units], add_special_tokens=False)
        return [c.ids for c in coded], self.model_b.encode(units, num_threads=1)

    def is_exact(self, units: list[str], ids_a: list[list[int]], ids_b: list[list[int]]) -> bool:
        """Whether the bytes of both tokenizers' tokens are those of the units, each behind a space."""
        want = "".join([" " + u for u in units]).encode("utf-8", "surrogatepass")
        return (
            want == b"".join([self.bytes_a[i] for i in chain.from_iterable(ids_a)])
            and want == b"".join([self.bytes_b[i] for i in chain.from_iterable(ids_b)])
        )

    def learn(self, units: list[str]) -> None:
        """Encode and align new units, all of them at once."""
        ids_a, ids_b = self.encode(units)
        exact = np.ones(len(units), np.int64)
        if not self.is_exact(units, ids_a, ids_b):
            for i in range(len(units)):
                if not self.is_exact(units[i : i + 1], ids_a[i : i + 1], ids_b[i : i + 1]):
                    exact[i], ids_a[i], ids_b[i] = 0, [], []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        found = align(a, b, np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        pieces, begin = self.write_groups(a, b, found)
        unit_a = np.concatenate([[0], np.cumsum(n_a)])
        group_at = np.searchsorted(found.first_a, unit_a)
        self.groups += ["".join(pieces[i:j]) for i, j in pairwise(begin[group_at].tolist())]
        self.counts = np.concatenate([self.counts, np.column_stack([exact, n_a, n_b, np.diff(group_at)])])
        ends = np.searchsorted(found.pair_a, unit_a[1:])
        self.pair_ends = np.concatenate([self.pair_ends, ends + len(self.pairs)])
        self.pairs = np.concatenate([self.pairs, found.pair])

    def number(self, units: list[str]) -> np.ndarray:
        """Number of each unit among the known ones, new ones learned."""
        new = list(dict.fromkeys(u for u in units if u not in self.known))
        if new:
            if len(self.known) + len(new) > KNOWN_UNITS:
                self.forget()
                new = list(dict.fromkeys(units))
            start = len(self.known)
            self.learn(new)
            self.known.update(zip(new, range(start, start + len(new)), strict=True))
        return np.fromiter((self.known[u] for u in units), np.int64, len(units))

    def whole(self, numbers: np.ndarray) -> Fragment:
        """The fragment of whole units, which begin and end at shared ends."""
        exact, n_a, n_b, n_groups = self.counts[numbers].sum(axis=0).tolist() if len(numbers) else (0, 0, 0, 0)
        if exact < len(numbers):
            return EDGE._replace(exact=False)
        begin = self.pair_ends[numbers]
        pairs, n = np.unique(self.pairs[ranges(begin, self.pair_ends[numbers + 1] - begin)], return_counts=True)
        groups = "".join([self.groups[i] for i in numbers.tolist()])[:-1]
        links = dict(zip(pairs.tolist(), n.tolist(), strict=True))
        return Fragment(True, True, [], [], [], [], n_a, n_b, n_groups, groups, links)

    def within(self, unit: str, start: int, stop: int) -> Fragment:
        """The fragment of the unit's tokens that end behind byte ``start`` and up to byte ``stop`` of it."""
        (a,), (b,) = self.encode([unit])
        if not self.is_exact([unit], [a], [b]):
            return EDGE._replace(exact=False)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        (a0, a1), (b0, b1) = (np.searchsorted(e, [start, stop], "right").tolist() for e in (end_a, end_b))
        shared = np.intersect1d(end_a[a0:a1], end_b[b0:b1], assume_unique=True)
        if not len(shared):
            return Fragment(True, False, a[a0:a1], b[b0:b1], [], [], 0, 0, 0, "", {})
        (a2, a3), (b2, b3) = (np.searchsorted(e, shared[[0, -1]], "right").tolist() for e in (end_a, end_b))
        middle = self.close(a[a2:a3], b[b2:b3])
        return middle._replace(head_a=a[a0:a2], head_b=b[b0:b2], tail_a=a[a3:a1], tail_b=b[b3:b1])

    def part(self, text: str, start: int, stop: int) -> Fragment:
        """The fragment of the tokens of a text part that end behind byte ``start`` and up to byte ``stop``.

        The part holds whole units and begins where its first one does. Bytes count the space
        before the part.
        """
        units = UNIT_BORDER.split(text)
        size = len(text.encode("utf-8", "surrogatepass")) + 1
        last_at = size - len(units[-1].encode("utf-8", "surrogatepass")) - 1
        if len(units) == 1:
            return self.within(units[0], start, stop)
        found = self.whole(self.number(units[1:-1]))
        if start:
            found = self.join(self.within(units[0], start, size), found)
        else:
            found = self.join(self.whole(self.number(units[:1])), found)
        return self.join(found, self.within(units[-1], 0, stop - last_at))


def cut_text(text: str, part_chars: int) -> list[tuple[str, int, int]]:
    """Cut a text into ranges of about ``part_chars`` characters: the units around each, and its bytes in them.

    Ranges begin anywhere, also within a unit. Only a unit longer than a range is left whole, so
    that it isn't encoded over and over.
    """
    units = np.fromiter((m.start() for m in UNIT_BORDER.finditer(text)), np.int64)
    units = np.concatenate([[0], units, [len(text)]])

    def around(at: int) -> tuple[int, int]:
        """Begin of the unit that ``at`` lies in or begins, and end of the one it lies in or ends."""
        return int(units[np.searchsorted(units, at, "right") - 1]), int(units[np.searchsorted(units, at)])

    borders = [0]
    for at in range(part_chars, len(text), part_chars):
        begin, end = around(at)
        at = begin if end - begin > part_chars else at
        if at > borders[-1]:
            borders.append(at)
    found = []
    for start, stop in pairwise([*borders, len(text)]):
        begin, end = around(start)[0], around(stop)[1]
        before, upto = (len(text[begin:i].encode("utf-8", "surrogatepass")) for i in (start, stop))
        if begin:
            found.append((text[begin + 1 : end], before, upto))
        else:
            # The space before the whole text counts, but isn't in it.
            found.append((text[:end], before + 1 if start else 0, upto + 1))
    return found


def _batch(fragments: list[Fragment]) -> list[pa.Array]:
    """Fragments as columns in the order of ``FRAGMENT_SCHEMA``."""
    columns = [pa.array([f[i] for f in fragments]) for i in range(2)]
    columns += [pa.array([f[i] for f in fragments], pa.list_(pa.int32())) for i in range(2, 6)]
    columns += [pa.array([f[i] for f in fragments], pa.int64()) for i in range(6, 9)]
    columns.append(pa.array([f.groups for f in fragments], pa.string()))
    offsets = np.cumsum([0] + [len(f.links) for f in fragments])
    pairs = pa.array(list(chain.from_iterable(f.links for f in fragments)), pa.int64())
    counts = pa.array(list(chain.from_iterable(f.links.values() for f in fragments)), pa.int64())
    links = pa.StructArray.from_arrays([pairs, counts], ["pair", "n"])
    return [*columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)]


_FRAGMENT_COLUMNS = list(Fragment._fields)


def align_texts(docs: DataFrame, tokenizers: TokenizerPair, part_chars: int = 100_000) -> DataFrame:
    """Align the tokens of both tokenizers over every whole text, which a space is put before.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (as ``a1,a2|b1;a3|b2``:
    ids in order) and ``links``, how often each pair of overlapping tokens occurs; see
    :func:`align` for how a pair is held. A text that is null or empty, or that some tokenizer
    doesn't give back byte by byte, has no tokens and no groups. Strings that look like special
    tokens are plain text. Repeated rows each get their row.

    A text of more than ``part_chars`` characters is cut into parts that are aligned in different
    tasks. Its groups, written out, have to fit into one string.
    """

    def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers)
        for batch in batches:
            for row, texts in text_runs(batch.column("text").to_pylist(), 1_000_000):
                units = [UNIT_BORDER.split(t) if t else [] for t in texts]
                numbers = aligner.number(list(chain.from_iterable(units)))
                borders = np.cumsum([0] + [len(u) for u in units]).tolist()
                found = [aligner.whole(numbers[i:j]) for i, j in pairwise(borders)]
                ids = batch.column("doc_id")[row : row + len(texts)]
                yield pa.RecordBatch.from_arrays([ids, *_batch(found)], ["doc_id", *_FRAGMENT_COLUMNS])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, text in zip(*(batch.column(c) for c in ("doc_id", "row", "text")), strict=True):
                parts = cut_text(text.as_py(), part_chars)
                for i, (part, start, stop) in enumerate(parts):
                    cells = [doc_id.as_py(), row.as_py(), i, part, start, stop]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c], t) for c, t in zip(cells, part_types, strict=True)], part_names
                    )

    def part_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers)
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                found = aligner.part(*(one.column(c)[0].as_py() for c in ("text", "start", "stop")))
                kept = [one.column(c) for c in ("doc_id", "row", "part")]
                yield pa.RecordBatch.from_arrays([*kept, *_batch([found])], ["doc_id", "row", "part", *_FRAGMENT_COLUMNS])

    def join_neighbours(table: pa.Table) -> pa.Table:
        joiner = FragmentJoiner(tokenizers)
        table = table.sort_by("part")
        total = None
        for record in table.select(_FRAGMENT_COLUMNS).to_pylist():
            record["links"] = {link["pair"]: link["n"] for link in record["links"]}
            total = Fragment(**record) if total is None else joiner.join(total, Fragment(**record))
        # The border before a text's first part closes what its head holds.
        first = table.column("part")[0].as_py()
        total = joiner.join(EDGE, total) if first == 0 else total
        kept = [table.column(c).slice(0, 1).combine_chunks() for c in ("doc_id", "row")]
        kept.append(pa.array([first // FAN_IN], pa.int32()))
        return pa.Table.from_arrays([*kept, *_batch([total])], ["doc_id", "row", "part", *_FRAGMENT_COLUMNS])

    part_names = ["doc_id", "row", "part", "text", "start", "stop"]
    part_types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    part_schema = "doc_id long, row long, part int"
    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.char_length("text") > part_chars, F.lit(False))

    short = held.where(~is_long).mapInArrow(whole_texts, f"doc_id long, {FRAGMENT_SCHEMA}")
    # Rows are numbered once and written, so that a part lost with its executor keeps its number.
    parts = staged(
        held.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut, f"{part_schema}, text string, start long, stop long"),
        "text-parts",
    )
    most = parts.agg(F.max("part") + 1).first()[0]
    levels = max(1, math.ceil(math.log(most, FAN_IN) - 1e-9)) if most else 0
    long = parts.repartition("row", "part").mapInArrow(part_fragments, f"{part_schema}, {FRAGMENT_SCHEMA}")
    for _ in range(levels):
        long = long.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(
            join_neighbours, f"{part_schema}, {FRAGMENT_SCHEMA}"
        )
    every = short.unionByName(long.drop("row", "part")) if levels else short
    return every.select("doc_id", "n_a", "n_b", "n_groups", "groups", "links")


def with_pair_counts(aligned: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Compare every link with how often its pair is linked in the whole corpus.

    Replaces ``links`` by ``n_links``, ``n_best`` (links whose pair is, for its B token, the most
    frequent of the corpus, ties included) and ``count_sum`` (the pairs' counts, summed over the
    links). Other columns stay. An empty table gives no rows.

    The corpus has far fewer distinct pairs than links. Up to ``most_broadcast`` of them are sent to
    all tasks, so that the links stay where they are; more are joined by a shuffle.
    """
    rows = staged(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.pair", "link.n")
    counts = links.groupBy("pair").agg(F.sum("n").alias("count"))
    token_b = F.col("pair").bitwiseAND(2**32 - 1)
    highest = counts.groupBy(token_b.alias("b")).agg(F.max("count").alias("highest"))
    rated = staged(
        counts.withColumn("b", token_b).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")),
        "pair-counts",
    )
    if rated.count() <= most_broadcast:
        rated = F.broadcast(rated)
    sums = (
        links.join(rated, "pair")
        .groupBy("_row")
        .agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum"),
        )
    )
    joined = rows.drop("links").join(sums, "_row", "left").drop("_row")
    return joined.fillna(0, ["n_links", "n_best", "count_sum"])
