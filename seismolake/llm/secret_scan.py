"""Finding and removing secrets: known shapes, and tokens that pass a battery of randomness tests."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"\b[A-Za-z0-9+/_-]{20,}"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings, the narrowest first: the characters that show one, and its alphabet in order.
ENCODINGS = (
    ("[0-9a-f]+", DIGITS + LOWER[:6]),
    ("[0-9A-F]+", DIGITS + UPPER[:6]),
    ("[A-Z2-7]+", UPPER + DIGITS[2:8]),
    ("[A-Z0-9]+", UPPER + DIGITS),
    ("[a-z0-9]+", LOWER + DIGITS),
    (".+", UPPER + LOWER + DIGITS + "+/_-"),
)
# How much the tests' combined p-value weighs (at 1 not at all), and below which value a token is
# no random string.
TEST_POWER = 1.5
TEST_LEVEL = 1e-5
# How ordinary long tokens (names, paths, compounds) go on: the chance of an upper-case letter, a
# lower-case letter, a digit and a sign at the start and after each of these four.
SYMBOL_KINDS = (UPPER, LOWER, DIGITS, "+/_-")
FOLLOWS = (
    (0.25, 0.50, 0.20, 0.05),
    (0.60, 0.30, 0.04, 0.06),
    (0.05, 0.85, 0.02, 0.08),
    (0.05, 0.10, 0.70, 0.15),
    (0.15, 0.60, 0.20, 0.05),
)
# Letters by how often words use them, with the chance of each letter of the group.
LETTER_CHANCES = {"etaoinsrhl": 0.073, "dcumfpgwybvk": 0.0208, "jxqz": 0.005}
# Lengths at which a new band begins; discoveries are controlled within each band.
BANDS = (20, 32, 48, 96)
# Matches per block, and characters per piece, when positions in long texts are worked out.
BLOCK, PIECE = 256, 4096
# Steps of the evidence scale for one factor e of the p-value.
STEPS = 20


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, combine) -> Column:
    """``combine`` of each number of an array and all before it.

    Each step copies what a block has so far, so the blocks keep the time for long arrays low.
    """
    nothing = F.array().cast("array<bigint>")

    def scan(block: Column) -> Column:
        def step(done: Column, x: Column) -> Column:
            return F.concat(done, F.array(F.coalesce(combine(F.try_element_at(done, F.lit(-1)), x), x)))

        return F.aggregate(block, nothing, step)

    def in_blocks(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return _let(F.transform(starts, lambda at: scan(F.slice(whole, at, BLOCK))), joined)

    def joined(blocks: Column) -> Column:
        totals = scan(F.transform(F.filter(blocks, lambda b: F.size(b) > 0), lambda b: F.element_at(b, -1)))
        before = F.concat(F.array(F.lit(None).cast("bigint")), totals)
        whole = F.zip_with(
            blocks, before, lambda b, total: F.transform(b, lambda x: F.coalesce(combine(total, x), x))
        )
        return F.flatten(F.filter(whole, lambda b: b.isNotNull()))

    return _let(values, in_blocks)


def _located(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """All leftmost non-overlapping matches as structs (start, kind, end, value), in code points.

    The pieces between the matches give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else whole
    pairs = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), value.alias("value")),
        lambda p: F.struct(
            F.length(p["gap"]).cast("long").alias("gap"), F.length(p["match"]).alias("match"), p["value"].alias("value")
        ),
    )

    def spans(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda p: p["gap"] + F.coalesce(p["match"], F.lit(0))), lambda x, y: x + y)
        found = F.zip_with(
            pairs,
            ends,
            lambda p, end: F.struct(
                (end - p["match"]).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
                p["value"].alias("value"),
            ),
        )
        return F.filter(found, lambda s: s["start"].isNotNull())

    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    return F.when(text.rlike(pattern), _let(pairs, spans)).otherwise(nothing)


def _text_costs() -> list[float]:
    """-ln of the chance of each symbol in ordinary tokens: all symbols at the start, then after each kind."""
    letters = {c: chance for group, chance in LETTER_CHANCES.items() for c in group}
    return [
        -math.log(share * letters.get(c.lower(), 1 / len(symbols)))
        for shares in FOLLOWS
        for share, symbols in zip(shares, SYMBOL_KINDS, strict=True)
        for c in symbols
    ]


def evidence(token: Column) -> Column:
    """How strongly a token speaks for a random string, in steps of a twentieth of -ln(p).

    The chi-squared test of uniform use of the token's alphabet, the test of runs above and below the
    middle of the alphabet and the test of correlation between neighbours each give a p-value, and
    Fisher's method combines them into one, q, which is uniform for random strings. p is how much
    likelier the token is as ordinary text than as a random string, divided by ``TEST_POWER`` *
    q ** (``TEST_POWER`` - 1). That factor has a mean of 1 over random strings, so ordinary text still
    reaches a value of p or less with a chance of p at most, while a token with a pattern loses weight.
    Below a q of ``TEST_LEVEL`` it counts for nothing.
    """
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(f"^{pattern}$"), F.lit(letters)).otherwise(alphabet)
    return F.coalesce(_let(alphabet, lambda a: _steps(token, a)), F.lit(0)).cast("int")


def _log_tail(z: Column) -> Column:
    """ln of the chance that a normal variable lies above ``z``, from a rational approximation of erfc."""
    weights = (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592)

    def tail(z: Column) -> Column:
        x = F.abs(z) / math.sqrt(2)
        series = _let(1 / (1 + 0.3275911 * x), lambda t: reduce(lambda total, w: t * (total + w), weights, F.lit(0.0)))
        return F.when(z >= 0, F.log(series / 2) - x * x).otherwise(F.log(1 - series * F.exp(-x * x) / 2))

    return _let(z, tail)


def _log_combined(*logs: Column) -> Column:
    """ln of Fisher's combination of three p-values, given as logarithms."""
    return _let(-sum(logs), lambda h: F.log(1 + h + h * h / 2) - h)


def _steps(token: Column, alphabet: Column) -> Column:
    """Evidence of a token over its alphabet; null where the tests fail or can't be made."""
    letters = F.regexp_extract_all(token, F.lit("."), F.lit(0))
    n, size = F.length(token).cast("double"), F.length(alphabet).cast("double")
    squares = F.aggregate(
        F.array_distinct(letters),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    zero = F.struct(*[F.lit(0.0).alias(x) for x in ("sum", "square", "lagged", "last", "high", "runs", "cost", "kind")])
    costs = F.array(*[F.lit(c) for c in _text_costs()])
    places = F.transform(
        letters,
        lambda c: F.struct(
            F.instr(alphabet, c).cast("double").alias("x"), F.instr(F.lit("".join(SYMBOL_KINDS)), c).alias("symbol")
        ),
    )
    ends = [len("".join(SYMBOL_KINDS[:i])) for i in range(len(SYMBOL_KINDS))]

    def step(s: Column, place: Column) -> Column:
        x, symbol = place["x"], place["symbol"]
        is_high, was_high = x > size / 2, s["last"] > size / 2
        cost = F.element_at(costs, (s["kind"] * len("".join(SYMBOL_KINDS)) + symbol).cast("int"))
        return F.struct(
            (s["sum"] + x).alias("sum"),
            (s["square"] + x * x).alias("square"),
            (s["lagged"] + x * s["last"]).alias("lagged"),
            x.alias("last"),
            (s["high"] + is_high.cast("double")).alias("high"),
            (s["runs"] + ((s["last"] == 0) | (is_high != was_high)).cast("double")).alias("runs"),
            (s["cost"] + cost).alias("cost"),
            sum((symbol > end).cast("double") for end in ends).alias("kind"),
        )

    def result(s: Column) -> Column:
        mixed = 2 * s["high"] * (n - s["high"])
        runs_spread = F.sqrt(mixed * (mixed - n) / (n * n * (n - 1)))
        runs_z = F.try_divide(s["runs"] - 1 - mixed / n, runs_spread)
        mean = s["sum"] / n
        variance = s["square"] / n - mean * mean
        serial_z = F.try_divide(s["lagged"] / (n - 1) - mean * mean, variance) * F.sqrt(n)
        # Chi-squared by Wilson and Hilferty: its cube root is close to normal.
        free = size - 1
        uniform_z = (F.cbrt((squares * size / n - n) / free) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free))
        tests = _log_combined(
            _log_tail(uniform_z),
            math.log(2) + _log_tail(F.abs(runs_z)),
            math.log(2) + _log_tail(F.abs(serial_z)),
        )
        gain = s["cost"] - n * F.log(size) + math.log(TEST_POWER) + (TEST_POWER - 1) * tests
        steps = F.floor(F.least(F.greatest(gain, F.lit(0.0)), F.lit(690.0)) * STEPS)
        return F.when(tests > math.log(TEST_LEVEL), steps)

    return F.aggregate(places, zero, step, result)


def _band(length: Column) -> Column:
    return sum(((length >= low).cast("int") for low in BANDS[1:]), F.lit(0))


def evidence_needed(docs: DataFrame, rate: float = 0.05) -> list[int | None]:
    """Per length band, the least evidence at which at most ``rate`` of the finds are ordinary text.

    The step-up rule of Benjamini and Hochberg over the distinct candidates of all documents, on
    counts per evidence step; a band without any find has None. The result has one entry per band.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("token")).distinct()
    steps = tokens.groupBy(_band(F.length("token")).alias("band"), evidence(F.col("token")).alias("step")).count()
    band = Window.partitionBy("band")
    found = F.sum("count").over(band.orderBy(F.desc("step")))
    false_share = F.exp(-F.col("step") / STEPS) * F.sum("count").over(band) / found
    least = (
        steps.withColumn("false_share", false_share)
        .where((F.col("false_share") <= rate) & (F.col("step") > 0))
        .groupBy("band")
        .agg(F.min("step").alias("least"))
    )
    known = {row["band"]: row["least"] for row in least.collect()}
    return [known.get(b) for b in range(len(BANDS))]


def with_secret_spans(docs: DataFrame, name: str = "secrets", rate: float = 0.05) -> DataFrame:
    """Add the secrets of each text as an array of (start, kind, end, value), sorted by start.

    ``kind`` is a place in ``KINDS``: an assignment to a name like password whose value has 8 or
    more characters, an access key, a hexadecimal string of 32 or more digits, or a token that
    the randomness tests single out. Positions count code points, the end is excluded. A null or
    empty text has no secrets; all columns and rows of ``docs`` stay.
    """
    needed = evidence_needed(docs, rate)
    text = F.coalesce(F.col("text"), F.lit(""))
    assign = F.filter(_located(text, ASSIGN, "assign", 2), lambda s: F.length(s["value"]) >= 8)
    random = _located(text, CANDIDATE, "random")

    def convincing(span: Column) -> Column:
        band = _band(F.length(span["value"]))
        least = F.element_at(F.array(*[F.lit(x).cast("int") for x in needed]), band + 1)
        return F.coalesce(evidence(span["value"]) >= least, F.lit(False))

    return docs.withColumn(
        name,
        F.array_sort(
            F.concat(
                assign,
                _located(text, ACCESS, "access"),
                _located(text, HEX, "hex"),
                F.filter(random, convincing),
            )
        ),
    )


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])
        ),
        ",",
    )


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace the secrets in ``text`` by ``mark``; texts without secrets stay as they are.

    Spans that overlap are replaced as one. ``docs`` keeps its columns; a column ``n_chars``
    follows the new text.
    """
    text = F.col("text")

    def replaced(spans: Column, covered: Column, pieces: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first, last = F.floor(start / PIECE).cast("int"), F.floor((end - 1) / PIECE).cast("int")
            near = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
            return F.when(end > start, F.substring(near, (start % PIECE + 1).cast("int"), (end - start).cast("int"))).otherwise("")

        def marked(span: Column, i: Column) -> Column:
            done = F.when(i == 0, F.lit(0).cast("long")).otherwise(F.try_element_at(covered, i))
            return F.when(span["start"] >= done, F.concat(cut(done, span["start"]), F.lit(mark))).otherwise("")

        rest = cut(F.element_at(covered, -1), F.length(text).cast("long"))
        return F.concat(F.array_join(F.transform(spans, marked), ""), rest)

    # Finding a position in a text takes time in proportion to it, so it is cut from short pieces.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    cleaned = _let(
        F.col("_secrets"),
        lambda spans: _let(
            _running(F.transform(spans, lambda s: s["end"]), lambda x, y: F.when(x > y, x).otherwise(y)),
            lambda covered: _let(pieces, lambda p: replaced(spans, covered, p)),
        ),
    )
    cleaned = F.when(F.size("_secrets") > 0, cleaned).otherwise(text)
    out = with_secret_spans(docs, "_secrets").withColumn("text", cleaned).drop("_secrets")
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
