"""Formatted conversations read back turn by turn."""

from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from seismolake.llm.chat_format import format_conversations, joined_text, read_turns, trained_text

# Chat turns made up for the test; many hold the marks of the format, whole, in part or escaped.
PARTS = ["### ", "</turn>", "\\", "#", "<", "\n", "/turn>", "## user", ""]
TEXTS = ["".join(p) for p in product(PARTS, repeat=3)] + ["x" * 200_000 + "### ", "$1 \\$1 😀"]
ROLES = ["user", "assistant", "tool call\n### ", None, "%41+"]


def read(turns):
    columns = [read_turns(joined_text(F.col("segments"))).alias("turns"), trained_text(F.col("segments")).alias("said")]
    return format_conversations(turns).select("conv_id", "n_turns", *columns).collect()


def test_turns_come_back(spark):
    rows = [(i // 7, i % 7, ROLES[i % 5], t, 0) for i, t in enumerate(TEXTS)]
    found = read(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int").repartition(5))
    want = {}
    for conv, _, role, text, _ in rows:
        want.setdefault(conv, []).append((role or "", text))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == want
    assert {r.conv_id: r.said for r in found} == {
        c: "".join(t for role, t in turns if role == "assistant") for c, turns in want.items()
    }
    assert all(r.n_turns == len(want[r.conv_id]) for r in found)


def test_plain_text_stays_as_it_is(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi #1 </b>")], "conv_id long, turn long, role string, text string")
    text = format_conversations(rows).select(joined_text(F.col("segments"))).first()[0]
    assert text == "### user\nHi #1 </b>\n</turn>\n"


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made up: no number, repeated rows, no text, no conversation.
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), (1, 2, "user", "a"), (1, 0, "assistant", None),
            (1, 2, "user", "b"), (None, 0, "user", "x"), (None, 0, "user", "x")]
    found = read(spark.createDataFrame(rows, schema))
    assert Counter((r.conv_id, tuple(t.text for t in r.turns)) for r in found) == Counter(
        [(1, ("", "a", "b", "b", "last")), (None, ("x",)), (None, ("x",))]
    )
    assert read(spark.createDataFrame([], schema)) == []
