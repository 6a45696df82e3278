"""Credentials left in texts, found with Spark SQL functions alone.

Two ways find them. Patterns take assignments to names such as ``password``, access keys and long hex
strings. Other long strings are judged by their letters: a window slides over each candidate, the
counts of the two characters that enter and leave it are kept up to date, and the window's Shannon
entropy follows from them. Random keys have a high entropy in some window, words and paths do not.
Each character class has its own window and threshold. Strings of an allowed form, such as UUIDs, are
left out of this second way.

A pattern's matches have no positions in Spark SQL. They follow from the lengths of the matches and
of the stretches between them, which ``split`` gives.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"


class Pattern(NamedTuple):
    """A kind of secret: ``regex`` finds it, and its group ``group`` must have ``least`` characters."""

    kind: str
    regex: str
    group: int
    least: int


BASE_PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 16),
    Pattern("hex", r"[0-9a-f]{32,}", 0, 32),
)


class CharacterClass(NamedTuple):
    """Strings of ``characters`` with a digit, at least ``window`` long, and entropy ``bits`` or more in a window."""

    kind: str
    characters: str
    window: int
    bits: float


CLASSES = (
    CharacterClass("hex_entropy", "0-9a-f", 20, 3.3),
    CharacterClass("hex_entropy", "0-9A-F", 20, 3.3),
    CharacterClass("text_entropy", "A-Za-z0-9+/_=-", 24, 3.9),
)

#: Whole candidates of these forms are no secrets: UUIDs, and words or numbers between separators.
ALLOWED = (
    r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}",
    r"[+/_=-]*+(?:[A-Za-z]++|[0-9]++)(?:[+/_=-]++(?:[A-Za-z]++|[0-9]++))*+[+/_=-]*+",
)


def _runs(c: CharacterClass) -> str:
    """Whole runs of the class, each read once."""
    return rf"(?<![{c.characters}])[{c.characters}]{{{c.window},}}+"


def _spans(text: Column, regex: str, kind: str, rank: int, group: int, keep) -> Column:
    """The matches of ``regex`` whose ``group`` passes ``keep``, as ``SPANS``."""
    pattern = F.lit(regex)
    parts = F.arrays_zip(
        F.split(text, regex, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"),
    )
    start = lambda state, part: state.at + F.length(part["gap"])

    def add(state: Column, part: Column) -> Column:
        begin = start(state, part)
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(keep(part["value"]), F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct(F.coalesce(end, begin).alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(parts, none, add, lambda state: state.spans)


def window_entropy(text: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row of an ASCII ``text``."""
    letters = text.cast("binary")  # a part of a binary is found without reading what is before it
    # what a character adds to the sum of n * log2(n) when its count rises to n
    grow = [n * math.log2(n) - (n - 1) * math.log2(n - 1) if n > 1 else 0.0 for n in range(1, window + 1)]

    def slide(state: Column, i: Column) -> Column:
        """Let character ``i`` into the window, and the one before the window out."""
        first = F.greatest(F.lit(1), i - window + 1)
        between = F.substring(letters, first, i - first).cast("string")

        def change(at: Column) -> Column:
            others = F.length(F.replace(between, F.substring(letters, at, F.lit(1)).cast("string"), F.lit("")))
            return F.get(F.array(*map(F.lit, grow)), i - first - others)

        total = state.total + change(i) - F.when(i > window, change(i - window)).otherwise(0.0)
        entropy = F.when(i >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state.best, entropy).alias("best"))

    none = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), none, slide, lambda state: state.best)


def _clear_of_patterns(spans: Column, patterns: int) -> Column:
    """Of the sorted ``spans``, those of a rank of ``patterns`` or more that none of a lower rank overlaps.

    One pass compares each with where the matches before it end, another with where the next one begins.
    """
    matched = lambda s: s.rank < patterns
    state = lambda reach, kept: F.struct(reach.alias("reach"), kept.alias("kept"))
    none = F.array().cast(SPANS)
    behind = lambda a, s: state(
        F.when(matched(s), F.greatest(a.reach, s.end)).otherwise(a.reach),
        F.when(matched(s) | (s.start >= a.reach), F.concat(a.kept, F.array(s))).otherwise(a.kept),
    )
    ahead = lambda a, s: state(
        F.when(matched(s), s.start).otherwise(a.reach),
        F.when(~matched(s) & (s.end <= a.reach), F.concat(a.kept, F.array(s))).otherwise(a.kept),
    )
    kept = F.aggregate(spans, state(F.lit(0), none), behind, lambda a: a.kept)
    return F.sort_array(F.aggregate(F.reverse(kept), state(F.lit(2**31 - 1), none), ahead, lambda a: a.kept))


def scan(documents: DataFrame, classes=CLASSES, allowed=ALLOWED) -> DataFrame:
    """``documents`` with ``base`` and ``added``: the spans of the patterns, and those of high entropy.

    Spans are by start and then by the order of the kinds; ``end`` is exclusive, in code points.
    Strings that overlap a pattern's match are not added again. Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # one cheap pass tells the few texts with anything to look at
    may = text.rlike("|".join([*(p.regex for p in BASE_PATTERNS), *map(_runs, classes)]))
    none = F.array().cast(SPANS)
    base = [
        _spans(text, p.regex, p.kind, rank, p.group, lambda value, p=p: F.length(value) >= p.least)
        for rank, p in enumerate(BASE_PATTERNS)
    ]
    allow = "^(?:" + "|".join(allowed) + ")$" if allowed else "(?!)"
    high = [
        _spans(
            text, _runs(c), c.kind, len(base) + k, 0,
            lambda value, c=c: value.rlike("[0-9]") & ~value.rlike(allow) & (window_entropy(value, c.window) >= c.bits),
        )
        for k, c in enumerate(classes)
    ]
    found = documents.withColumn("base", F.when(may, F.sort_array(F.concat(*base))).otherwise(none))
    return found.withColumn("added", F.when(may, _clear_of_patterns(F.sort_array(F.concat("base", *high)), len(base))).otherwise(none))


def _as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: a count of each pattern's, their digest, and all spans."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(p.kind) for p in BASE_PATTERNS),
        F.sha2(_as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _as_text(F.sort_array(F.concat("base", "added"))).alias("spans"),
    )
