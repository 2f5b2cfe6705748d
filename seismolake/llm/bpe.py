"""Byte-pair encoding by proposal and check: longest matches first, exact merging where they fail."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
NEVER = 2**30
# Words kept with their tokens before a task starts its list anew.
KNOWN_WORDS = 500_000
# Letters up to which words are merged together; longer ones are merged one by one with a queue.
SHORT_WORD = 64


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    ends = np.cumsum(count)
    return np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


class BpeModel:
    """Vocabulary and merges of a tokenizer file whose words end in a mark and know no white space.

    Letters that Unicode gained after version 15 may be split as symbols. It fits files of the ``tokenizers`` library with the normaliser NFC, white space to one
    blank, lower case; a split pattern; byte letters; and a BPE model with a word-end suffix.
    """

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        model = parsed["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or parsed["decoder"]:
            raise ValueError("the tokenizer is not a word BPE without a decoder")
        self.pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.ids = model["vocab"]
        names = {**{i: t for t, i in self.ids.items()}, **{i: t for t, i in self.special.items()}}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.merges = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self._trees()

    def merge(self, symbols: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
        """Merge by rising rank, the leftmost first; also gives the pairs in the order of merging."""
        symbols = list(symbols)
        following = [*range(1, len(symbols)), -1]
        previous = list(range(-1, len(symbols) - 1))
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and following[i] >= 0:
                pair = symbols[i], symbols[following[i]]
                if pair in self.merges:
                    heapq.heappush(queue, (self.merges[pair][0], i, *pair))

        for i in range(len(symbols) - 1):
            offer(i)
        done = []
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = following[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j] = self.merges[a, b][1], -1
            following[i] = following[j]
            if following[i] >= 0:
                previous[following[i]] = i
            done.append((a, b))
            offer(previous[i])
            offer(i)
        return [s for s in symbols if s >= 0], done

    def merge_many(self, symbols: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many words at once: their symbols one after another, and each word's number of them.

        Every step merges the best pair of each word. Words without a pair left go out of the
        work, so a long word costs only its own steps.
        """
        n, words = len(self.tokens), len(size)
        owner = np.repeat(np.arange(words), size)
        done_symbols, done_owner = [], []

        def lookup(i: np.ndarray) -> np.ndarray:
            """Place of the pairs that begin at ``i`` among the merges by rank; NEVER for none."""
            after = np.minimum(i + 1, len(symbols) - 1)
            key = symbols[i] * n + symbols[after]
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            merges = (self.pair_keys[at] == key) & (i < after) & (owner[i] == owner[after])
            return np.where(merges, self.pair_ranks[at], NEVER)

        rank = lookup(np.arange(len(symbols))) if len(symbols) else symbols
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), first)
            at, lowest = best & 0xFFFFFFFF, best >> 32
            over = np.repeat(lowest == NEVER, np.diff(np.concatenate([first, [len(symbols)]])))
            done_symbols.append(symbols[over])
            done_owner.append(owner[over])
            at = at[lowest < NEVER]
            symbols[at] = self.merged[rank[at]]
            keep = ~over
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            if len(symbols):
                rank[moved] = lookup(moved)
                before = moved[moved > 0] - 1
                rank[before] = lookup(before)
        owner = np.concatenate([np.zeros(0, np.int64), *done_owner])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([np.zeros(0, np.int64), *done_symbols])[order], np.bincount(owner, minlength=words)

    def letters(self, token: str) -> list[int]:
        """A token's or word's single letters as ids, the word-end mark belonging to the last."""
        ends = token.endswith(WORD_END)
        plain = list(token.removesuffix(WORD_END))
        return [self.ids[c] for c in plain[:-1]] + [self.ids[plain[-1] + WORD_END * ends]] if plain else []

    def _trees(self) -> None:
        """For each token the two it is merged from last, and the rank of that merge."""
        n = len(self.tokens)
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.rank = np.full(n, NEVER)
        self.reached = np.zeros(n, bool)
        for token, i in self.ids.items():
            result, pairs = self.merge(self.letters(token))
            self.reached[i] = result == [i]
            if pairs and self.reached[i]:
                self.left[i], self.right[i] = pairs[-1]
                self.rank[i] = self.merges[pairs[-1]][0]
        keys = np.array([a * n + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()])[order]
        self.merged = np.array([result for _, result in self.merges.values()])

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the letters of both tokens of each pair leaves them as they are.

        It doesn't if some token at the right edge of ``a`` and one at the left edge of ``b``
        merge before either is taken up by the next larger token on its own side.
        """
        n = len(self.tokens)
        good = self.reached[a] & self.reached[b]
        left_edge, left_taken, active = a.copy(), np.full(len(a), NEVER), np.flatnonzero(good)
        while len(active):
            right_edge, right_taken, inner = b[active], np.full(len(active), NEVER), np.arange(len(active))
            while len(inner):
                rows = active[inner]
                key = left_edge[rows] * n + right_edge[inner]
                at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER + 1)
                good[rows[(rank < left_taken[rows]) & (rank <= right_taken[inner])]] = False
                right_taken[inner] = self.rank[right_edge[inner]]
                right_edge[inner] = self.left[right_edge[inner]]
                inner = inner[right_edge[inner] >= 0]
            left_taken[active] = self.rank[left_edge[active]]
            left_edge[active] = self.right[left_edge[active]]
            active = active[(left_edge[active] >= 0) & good[active]]
        return good


class BpeCoder:
    """Encodes texts with a model; remembers the tokens of words it has met."""

    def __init__(self, model: BpeModel) -> None:
        self.model = model
        self.split = regex.compile(model.pattern).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, model.special)) + ")")
        self.names = pa.array(model.tokens, pa.string())
        self.byte_letters = {b: c for b, c in enumerate(_byte_letters())}
        self.longest = ahocorasick.Automaton()
        self.length = np.zeros(len(model.tokens), np.int64)
        for token, i in model.ids.items():
            form = self._form(token)
            self.length[i] = len(form)
            self.longest.add_word(form, i)
        self.longest.make_automaton()
        # By character: the id of a letter, and of one that ends a word.
        self.letter_ids = np.full(0x1200, -1)
        for letter in self.byte_letters.values():
            self.letter_ids[ord(letter)] = model.ids[letter]
            self.letter_ids[ord(letter) + 0x1000] = model.ids[letter + WORD_END]
        self._forget()

    @staticmethod
    def _form(token: str) -> str:
        """A token or word with its end mark drawn into its last letter."""
        if token.endswith(WORD_END):
            token = token.removesuffix(WORD_END)
            return token[:-1] + chr(ord(token[-1]) + 0x1000)
        return token

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        specials = self.model.special
        self.number.update({"\n" + s: i for i, s in enumerate(specials)})
        self.flat = np.array([*specials.values()], np.int64)
        self.begin, self.count = np.arange(len(specials)), np.ones(len(specials), np.int64)

    def words(self, text: str) -> list[str]:
        """Stretches between white space, normalised; special tokens stand alone."""
        if any(s in text for s in self.model.special):
            pieces = self.specials.split(text)
            # No word holds white space, so a line break tells a special token from its look-alikes.
            return [w for p in pieces for w in (["\n" + p] if p in self.model.special else self._plain(p))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            text = text.lower()
        else:
            # Letter by letter: a sigma that ends a word stays an ordinary one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not regex.search("[\x1c-\x1f]", text):
            return text.split()
        return regex.findall(r"[^\s]+", text)

    def _split(self, word: str) -> list[str]:
        """Parts of a stretch between white space by the tokenizer's pattern."""
        if word.isascii() or max(word) < "\u0530":
            return self.split(word)
        # Letters newer than the library's Unicode tables are symbols to it.
        known = "".join(["\ue000" if unicodedata.category(c) == "Cn" else c for c in word])
        ends = np.cumsum([len(p) for p in self.split(known)]).tolist()
        return [word[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words as the split pattern gives them, one after another, and each word's number of them.

        The longest token that fits is proposed at each place. The proposal is what merging
        gives if every two neighbours are compatible; the other words are merged exactly.
        """
        letters = self.byte_letters
        bare = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(letters) for w in words]
        size = np.fromiter(map(len, bare), np.int64, len(bare))
        stop = np.cumsum(size + 1) - 1
        characters = np.frombuffer((" ".join(bare) + " ").encode("utf-32-le"), "<u4").astype(np.int64)
        characters[stop - 1] += 0x1000
        joined = characters.astype("<u4").tobytes().decode("utf-32-le")
        matches = np.fromiter(chain.from_iterable(self.longest.iter_long(joined)), np.int64).reshape(-1, 2)
        last, token = matches[:, 0], matches[:, 1]
        bounds = np.searchsorted(last, np.concatenate([[0], stop]))
        count = np.diff(bounds)
        owner = np.repeat(np.arange(len(words)), count)
        wrong = np.bincount(owner, self.length[token], len(words)) != size
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(token[inside] * len(self.length) + token[inside + 1], return_inverse=True)
        fit = self.model.compatible(*np.divmod(pairs, len(self.length)))[where]
        wrong[owner[inside[~fit]]] = True
        wrong[owner[~self.model.reached[token]]] = True

        again = np.flatnonzero(wrong & (size <= SHORT_WORD))
        at = ranges(stop[again] - size[again], size[again])
        merged, merged_count = self.model.merge_many(self.letter_ids[characters[at]], size[again])
        begin, count = bounds[:-1].copy(), count.copy()
        begin[again] = len(token) + np.cumsum(merged_count) - merged_count
        count[again] = merged_count
        pool, used = [token, merged], len(token) + len(merged)
        for i in np.flatnonzero(wrong & (size > SHORT_WORD)).tolist():
            tokens = self.model.merge(self.model.letters(bare[i] + WORD_END))[0]
            begin[i], count[i] = used, len(tokens)
            pool.append(np.array(tokens))
            used += len(tokens)
        return np.concatenate(pool)[ranges(begin, count)], count

    def _learn(self, fresh: list[str]) -> None:
        parts = [[w] if w.isalpha() and w.isascii() else self._split(w) for w in fresh]
        distinct = {p: i for i, p in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        tokens, size = self.encode_words(list(distinct))
        number = np.fromiter(map(distinct.__getitem__, chain.from_iterable(parts)), np.int64)
        taken = size[number]
        total = np.concatenate([[0], np.cumsum(taken)])
        bounds = total[np.cumsum([0, *map(len, parts)])]
        self.number.update(zip(fresh, range(len(self.count), len(self.count) + len(fresh)), strict=True))
        self.begin = np.concatenate([self.begin, len(self.flat) + bounds[:-1]])
        self.count = np.concatenate([self.count, np.diff(bounds)])
        self.flat = np.concatenate([self.flat, tokens[ranges((np.cumsum(size) - size)[number], taken)]])

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known words of all texts, and the bounds of each text."""
        if len(self.number) > KNOWN_WORDS:
            self._forget()
        lists = [self.words(t) for t in texts]
        fresh = set().union(*lists) - self.number.keys()
        if fresh:
            self._learn(sorted(fresh))
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
        known = self.number.__getitem__
        return np.fromiter(map(known, chain.from_iterable(lists)), np.int64, int(bounds[-1])), bounds

    def count_tokens(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        numbers, bounds = self._numbers(texts)
        total = np.concatenate([[0], np.cumsum(self.count[numbers])])
        return total[bounds[1:]] - total[bounds[:-1]]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        numbers, bounds = self._numbers(texts)
        count = self.count[numbers]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.flat[ranges(self.begin[numbers], count)]
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list of ids, joined by blanks."""
        names = self.names.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names), " ")


def text_runs(texts: list[str | None], most_chars: int = 3_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of limited size with each run's first row; null counts as empty."""
    row, run, size = 0, [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= most_chars:
            yield row, run
            row, run, size = row + len(run), [], 0
    if run:
        yield row, run


def read_model(path: str) -> BpeModel:
    """The model in a tokenizer file, which only the driver needs to see."""
    with open(path, encoding="utf-8") as file:
        return BpeModel(file.read())


def encode_documents(docs: DataFrame, model: BpeModel, decode: bool = False) -> DataFrame:
    """Encode every text: ``doc_id``, ``ids`` and, if asked for, ``decoded``, the text the ids give back.

    A null text counts as empty and has no tokens. Strings that look like special tokens give
    those tokens, as the ``tokenizers`` library does by default.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BpeCoder(model)
        for batch in batches:
            for row, texts in text_runs(batch.column("text").to_pylist()):
                ids = coder.encode(texts)
                columns = [batch.column("doc_id")[row : row + len(texts)], ids]
                if decode:
                    columns.append(coder.decode(ids))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return held.mapInArrow(each, "doc_id long, ids array<int>" + ", decoded string" * decode)
