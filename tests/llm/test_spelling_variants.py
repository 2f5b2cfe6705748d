"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from seismolake.llm.spelling_variants import group_variants, letter_runs


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words, least_length=5, least_count=3):
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


@pytest.mark.parametrize("most_bytes", [8, 2**20])
def test_forms_and_roots(spark, most_bytes):
    """A filter of one block lets nearly everything pass and must not change the result."""
    pick = random.Random(5)
    words = ["aaaaa", "aaaaaa", "abcde", "ÿbcde", "straße", "strasse", "x" * 300, "x" * 301, "x" * 299 + "y"]
    words += ["".join(pick.choices("abé", k=pick.randint(4, 7))) for _ in range(250)]
    # Made up for the test: counts that double form long chains.
    rows = [w for w in words for _ in range(pick.choice([1, 2, 3, 3, 6, 7, 13, 30]))]
    for i, word in enumerate(["chain", "chains", "chainst", "chainsto", "chainston"]):
        rows += [word] * 3 * 2**i
    table = spark.createDataFrame([(w, 1) for w in [*rows, None, ""]], "word string, n int")
    found = group_variants(table, most_bytes=most_bytes).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(rows)


def test_letter_runs(spark):
    texts = [(1, "Don't ÉTÉ été2x"), (2, None), (3, ""), (None, "A×b")]
    found = letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(
        [(1, "don"), (1, "t"), (1, "ÉtÉ"), (1, "été"), (1, "x"), (None, "a×b")]
    )


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0
