"""Chat turns written as one text that can be read back turn by turn.

A turn reads ``### role``, a line break, its text, a line break and ``</turn>``. Formatting proves
itself: each turn is written and read again, and where the result differs from the source, the
marks inside its text are escaped, one kind after the other, until it doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADING = "### "
END = "</turn>"
MARKS = [HEADING, END]


def escape(text: Column, mark: str) -> Column:
    """Put a backslash behind the first character of a mark; marks already escaped get one more."""
    return F.regexp_replace(text, rf"{mark[0]}(\\*){mark[1:]}", rf"{mark[0]}\\$1{mark[1:]}")


def unescape(text: Column) -> Column:
    """Take away the backslash that each :func:`escape` has put into a mark."""
    for mark in MARKS:
        text = F.regexp_replace(text, rf"{mark[0]}\\(\\*){mark[1:]}", f"{mark[0]}$1{mark[1:]}")
    return text


def turn_pieces(role: Column, body: Column) -> list[Column]:
    """What a turn consists of: heading, text and end. Odd characters of a role are URL-encoded."""
    return [F.concat(F.lit(HEADING), F.url_encode(role), F.lit("\n")), body, F.lit(f"\n{END}\n")]


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``.

    A turn begins at every heading mark and its text ends at the first end mark behind it.
    """

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        rest = piece.substr(F.char_length(role) + 2, F.char_length(piece))
        text = F.substring_index(rest, END, 1)
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape(text.substr(F.lit(1), F.char_length(text) - 1)).alias("text"),
        )

    pieces = F.split(formatted, HEADING)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write every conversation as one text, in segments that are trained on or not.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``n_turns`` and ``segments``, an array of ``text`` and ``loss``. The segments put
    together are the formatted text, which :func:`read_turns` reads back; those with ``loss``
    hold the assistant's texts and nothing else.

    Turns follow their number, those without one last; turns of one number follow role and text,
    and repeated rows are repeated turns. A null role or text counts as empty. A turn without
    ``conv_id`` is a conversation of its own. A conversation has to fit into one string.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), text.alias("body"), alone.alias("alone"))
    source = F.array(F.struct("role", "text"))
    for mark in MARKS:
        again = read_turns(F.concat(*turn_pieces(F.col("role"), F.col("body"))))
        rows = rows.withColumn("body", F.when(again == source, F.col("body")).otherwise(escape(F.col("body"), mark)))
    heading, body, end = turn_pieces(F.col("role"), F.col("body"))
    trained = F.col("role") == "assistant"
    segments = F.array(
        *[F.struct(t.alias("text"), loss.alias("loss")) for t, loss in ((heading, F.lit(False)), (body, trained), (end, F.lit(False)))]
    )
    order = [F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"]
    return (
        rows.groupBy("conv_id", "alone")
        .agg(F.sort_array(F.collect_list(F.struct(*order, segments.alias("segments")))).alias("turns"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.flatten("turns.segments").alias("segments"))
    )


def joined_text(segments: Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text that is trained on, as the assistant said it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
