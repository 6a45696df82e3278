"""Keeping readable documents with a learned list of threshold rules, in Spark SQL alone.

Each document has a few statistics, such as its share of symbols or of repeated words. A bounded
sample of labelled documents gives rules by sequential covering: grow a conjunction of thresholds that
covers bad documents and as few good ones as it can, prune it on rows that it was not grown on, set
aside what it covers, and look for the next. The rules become one conditional expression that Spark
evaluates in the scan. They can be read, edited and stored as text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import materialize

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window whose repetition within a text counts.
WINDOW = 5

#: Labelled documents that rules are learned from, at most; each is read whole.
SAMPLE_ROWS = 20_000
#: Thresholds tried for each statistic.
THRESHOLDS = 24
#: Rules in a list and thresholds in a rule, at most.
MOST_RULES, MOST_TERMS = 8, 3
#: A rule needs this share of bad documents among those that it covers, also on rows that it wasn't grown on.
LEAST_PRECISION = 0.95

#: Statistics that rules set thresholds for.
FEATURES = {
    "word_length": "try_divide(word_chars, n_words)",
    "symbol_share": "try_divide(n_symbols, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "mark_share": "try_divide(n_marks, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
    "duplicate_lines": "double(n_dup_lines)",
}


class Term(NamedTuple):
    """``feature`` above ``threshold``, or at most that."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))


Rule = tuple[Term, ...]


def rule_holds(rule: Rule) -> Column:
    whole = F.lit(True)
    for term in rule:
        whole = whole & term.holds()
    return whole


def statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with counts of their words, characters and repetitions, and the ``FEATURES``.

    Words are the stretches between ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier one, and ``n_repeat_words`` the words in windows of five that occur twice or more,
    the first included. Null and empty texts have no words; shares of nothing are null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    rows = documents.withColumn("_words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \t-\r]+", -1)))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    at = lambda i, k: F.get(F.col("_words"), i + k)
    hashes = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*(at(i, k) for k in range(WINDOW))))
    rows = rows.withColumns({
        "_windows": F.when(F.size("_words") > WINDOW, hashes),
        "_lines": F.when(F.instr(text, "\n") > 0, lines),
        "n_words": F.size("_words").cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": without(SYMBOLS).cast("long"),
        "n_capitals": without(CAPITALS).cast("long"),
        "n_marks": without("!?").cast("long"),
    })
    # only texts with a repeated window go on to where the windows are
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumns({
        "_placed": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed),
        "n_dup_lines": F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long"),
    })
    beside = lambda i: F.get(F.col("_placed"), i).h
    again = F.filter("_placed", lambda w, i: F.coalesce(w.h == beside(i - 1), F.lit(False)) | F.coalesce(w.h == beside(i + 1), F.lit(False)))
    starts = F.sort_array(F.transform(again, lambda w: w.i))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s.n + i + WINDOW - F.greatest(i, s.end)).alias("n")),
        lambda s: s.n,
    )
    rows = rows.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_placed").isNotNull(), covered), F.lit(0)).cast("long"))
    return rows.drop("_words", "_windows", "_lines", "_placed").withColumns({f: F.expr(e) for f, e in FEATURES.items()})


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that cover bad rows of ``labelled``, which has the ``FEATURES``, ``doc_id`` and ``bad`` (0 or 1).

    One grouped count per step gathers the labels by feature and threshold: some hundred rows.
    """
    quantiles = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    row = labelled.agg(*(F.percentile_approx(f, quantiles, 1000).alias(f) for f in FEATURES)).first()
    cuts = {f: sorted(set(row[f] or [])) for f in FEATURES}
    number = lambda f: sum((F.when(F.col(f) > c, 1).otherwise(0) for c in cuts[f]), F.lit(0))
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    bins = F.array(*(F.struct(F.lit(f).alias("feature"), F.when(F.col(f).isNotNull(), number(f)).alias("bin")) for f in FEATURES))
    rows = materialize(labelled.select(*FEATURES, "bad", held_back.alias("held_back"), bins.alias("bins")))
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        left = rows.where(~F.coalesce(_any(rules), F.lit(False)))
        rule = _prune(left.where("held_back"), _grow(left.where("not held_back"), cuts))
        if not rule:
            break
        rules.append(rule)
    return rules


def _any(rules: list[Rule]) -> Column:
    whole = F.lit(False)
    for rule in rules:
        whole = whole | rule_holds(rule)
    return whole


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the threshold that gains most, until the rule covers bad rows alone."""
    rule: Rule = ()
    while len(rule) < MOST_TERMS:
        counts = (
            rows.where(rule_holds(rule)).select("bad", F.explode("bins").alias("b"))
            .groupBy("b.feature", "b.bin").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
        )
        one = [r for r in counts if r.feature == "duplicate_lines"]
        bad, good = sum(r.bad for r in one), sum(r.good for r in one)
        if not bad or not good:
            break
        best, gain = None, 0.0
        for feature, values in cuts.items():
            for k, cut in enumerate(values):
                for above in (True, False):
                    own = [r for r in counts if r.feature == feature and r.bin is not None and (r.bin > k) == above]
                    p, n = sum(r.bad for r in own), sum(r.good for r in own)
                    # bad rows kept, weighed by the rise of their share
                    value = p * ((p + 1) / (p + n + 2) - (bad + 1) / (bad + good + 2)) if p else 0.0
                    if value > gain:
                        best, gain = Term(feature, above, cut), value
        if best is None or best in rule:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The beginning of ``rule`` that does best on rows that it wasn't grown on; empty if none is precise."""
    if not rule:
        return ()
    sums = [F.sum(F.when(rule_holds(rule[:k]), value).otherwise(0)) for k in range(1, len(rule) + 1) for value in (F.col("bad"), 1 - F.col("bad"))]
    counts = [n or 0 for n in rows.agg(*sums).first()]
    scored = [(bad - good / (1 - LEAST_PRECISION), -k) for k, (bad, good) in enumerate(zip(counts[::2], counts[1::2], strict=True), 1) if bad]
    precise = [s for s in scored if s[0] > 0]
    return rule[: -max(precise)[1]] if precise else ()


def rule_list(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1; 0 if none does."""
    chosen = F.lit(0)
    for k, rule in reversed([*enumerate(rules, 1)]):
        chosen = F.when(rule_holds(rule), k).otherwise(chosen)
    return chosen


def learn_from_labels(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules from at most ``sample_rows`` documents with a ``quality`` label, chosen by a hash of their id."""
    chosen = labels.where("quality in (0, 1)").select("doc_id", (1 - F.col("quality")).alias("bad"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # the sample has a fixed bound, so it can be sent to every task
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return learn_rules(materialize(statistics(sample).select("doc_id", "bad", *FEATURES)))


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``documents`` with their ``statistics``, ``base_failed``, the ``rule`` that rejects them and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = statistics(documents).withColumns({"base_failed": failed, "rule": rule_list(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge(documents, learn_from_labels(documents, read_table(spark, data_dir, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are kept, with their own columns, whatever their names.

    Rules are learned from the labels in ``data_dir``.
    """
    rules = learn_from_labels(documents, read_table(spark, data_dir, "labels"))
    whole = documents.select("doc_id", "text", F.struct("*").alias("_document"))
    # Spark moves filters below the statistics and would repeat their expressions there; not below row numbers
    judged = judge(whole, rules).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("kept and _row >= 0").select("_document.*")
