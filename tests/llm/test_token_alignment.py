"""Alignment of two tokenizers against a plain computation on whole texts."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seismolake.llm.token_alignment import Aligner, FragmentJoiner, TokenizerPair, align_texts, cut_text, with_pair_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SENTENCE = "Unbelievable  tokenization, isn't it? Größe 12½ 😀\n\tthe end <|endoftext|> </s> "
# Made up for the tests: null, empty and blank texts, repeats, odd letters, and the mark that one
# tokenizer writes for a space, which it doesn't give back.
TEXTS = [
    None, "", " ", "  x", "word", SENTENCE, SENTENCE, SENTENCE * 40, "a▁b", "long" * 700 + " " + SENTENCE * 5,
    "\x1c x \x85 y　 z", "x" * 3000, "fine " * 500 + "a▁b" + " fine" * 500,
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(*PATHS)


def plain(text, pair):
    """Groups and overlapping pairs, byte by byte."""
    model = Tokenizer.from_file(PATHS[0])
    model.encode_special_tokens = True
    a = model.encode(" " + text, add_special_tokens=False).ids if text else []
    b = SentencePieceProcessor(model_file=PATHS[1]).encode(text) if text else []
    want = (" " + text).encode()
    if want != b"".join(pair.bytes_a[i] for i in a) or want != b"".join(pair.bytes_b[i] for i in b):
        return 0, 0, "", []
    owner_a = [i for i, t in enumerate(a) for _ in pair.bytes_a[t]]
    owner_b = [i for i, t in enumerate(b) for _ in pair.bytes_b[t]]
    groups, links, at_a, at_b = [], [], 0, 0
    for i in range(len(want)):
        if i == 0 or (owner_a[i], owner_b[i]) != (owner_a[i - 1], owner_b[i - 1]):
            links.append((a[owner_a[i]], b[owner_b[i]]))
        last = i + 1 == len(want)
        if last or (owner_a[i + 1] != owner_a[i] and owner_b[i + 1] != owner_b[i]):
            left, right = a[at_a : owner_a[i] + 1], b[at_b : owner_b[i] + 1]
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            at_a, at_b = owner_a[i] + 1, owner_b[i] + 1
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("part_chars", [7, 500, 100_000])
def test_groups_and_counts(spark, pair, part_chars):
    rows = [(i if i % 4 else None, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    want = [(i, *plain(t or "", pair)) for i, t, _ in rows]
    corpus = Counter(linked for *_, links in want for linked in links)
    highest = {}
    for (_, b), n in corpus.items():
        highest[b] = max(n, highest.get(b, 0))
    sums = Counter(
        (i, n_a, n_b, groups.count("|"), groups, len(links),
         sum(corpus[k] == highest[k[1]] for k in links), sum(corpus[k] for k in links))
        for i, n_a, n_b, groups, links in want
    )
    found = with_pair_counts(align_texts(docs, pair, part_chars), most_broadcast=part_chars)
    assert Counter(map(tuple, found.collect())) == sums


def test_fragments_join_in_any_order(pair):
    aligner, joiner = Aligner(pair), FragmentJoiner(pair)
    text = "antidisestablishmentarianism ünïcödé tokenization Größenordnung " * 3
    fragments = [aligner.part(*part) for part in cut_text(text, 27)]
    assert any(f.tail_a or f.tail_b for f in fragments)
    assert any(f.head_a and f.head_b for f in fragments)
    left = right = None
    for f in fragments:
        left = f if left is None else joiner.join(left, f)
    for f in reversed(fragments):
        right = f if right is None else joiner.join(f, right)
    assert left == right


def test_empty_table(spark, pair):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert with_pair_counts(align_texts(none, pair)).count() == 0
