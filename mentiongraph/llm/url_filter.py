"""Blocking web pages by rules for hosts and by what is known of pages with the same kind of path.

Curated rules decide first. For the other pages, the paths of each host form a tree of templates.
Segments that look like numbers or keys become wildcards, and so do those of a branch with many different
ones, except where pages are labelled: the labels of one section say nothing about the others. Branches beside
each other whose shares of bad pages do not differ by more than chance are merged. A template is rejected when
nearly all of its labelled pages are bad, smoothed so that a few labels prove nothing. Everything is grouped
sums and joins of Spark; pages are never gathered by host.

Pages have no labels of their own. A page that shows a labelled document, found by how its text begins, has that
document's label. Where there is none, a curated rule that fits the page serves as one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_reference
from ..sources.tables import read_table
from ..workspace import materialize


class Rule(NamedTuple):
    """``verdict`` for the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

#: Segments of a path that templates tell apart; deeper ones count as one.
DEPTH = 3
#: A branch with more different segments than this has a wildcard in place of those without labelled pages.
MOST_BRANCHES = 20
#: That wildcard; segments that look like numbers or keys have ``*``.
UNLABELLED = "**"
#: Smoothed share of bad pages from which a template is rejected.
REJECT_FROM = 0.9
#: Standard errors by which the shares of two branches must differ to be kept apart.
APART = 2.0

#: Letters at the beginning of a text by which a page and a document are known to be the same.
OPENING = 30
#: Characters in which those letters are looked for.
_BEGINNING = 1000
#: Labelled openings up to this number, about 100 MB, are sent to every task.
MOST_BROADCAST = 1_000_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VARIABLE = r"^(?:.*[0-9].*|[^/]{25,})$"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of ``url``; both are empty when it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    chosen = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def path_templates(pages: DataFrame) -> DataFrame:
    """Verdicts on the path templates of ``pages`` (host, path, bad), where ``bad`` is null if unknown.

    One row for each host and path form (``_host``, ``_s1`` to ``_s3``) with its ``template``, the
    labelled and bad pages of the merged branch, its smoothed ``purity`` of bad pages, and ``rejected``.
    """
    levels = [f"_s{d}" for d in range(1, DEPTH + 1)]
    forms = pages.groupBy(F.col("host").alias("_host"), *_segments(F.col("path"))).agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    tree = materialize(forms.withColumns({f"t{d}": F.col(s) for d, s in enumerate(levels, 1)}))
    for d in range(1, DEPTH + 1):
        parent = ["_host", *(f"t{k}" for k in range(1, d))]
        branches = materialize(tree.groupBy(*parent, f"t{d}").agg(F.sum("labelled").alias("known")))
        wide = branches.groupBy(parent).count().where(F.col("count") > MOST_BRANCHES)
        merged = branches.where((F.col("known") == 0) & (F.col(f"t{d}") != "")).join(wide, parent)
        merged = merged.select(*parent, f"t{d}", F.lit(UNLABELLED).alias("wildcard"))
        tree = tree.join(merged, [*parent, f"t{d}"], "left").withColumn(f"t{d}", F.coalesce("wildcard", f"t{d}")).drop("wildcard")
    parent, branch = ["_host", "t1"], ["_host", "t1", "t2", "t3"]
    sums = lambda keys, a, b: tree.groupBy(keys).agg(F.sum("labelled").alias(a), F.sum("bad").alias(b))
    leaves = sums(branch, "n", "n_bad").join(sums(parent, "all_n", "all_bad"), parent)
    share = F.try_divide("all_bad", "all_n")
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("n")))
    alike = (F.col("n") > 0) & (F.abs(F.try_divide("n_bad", "n") - share) <= APART * error)
    labelled, bad = F.when(alike, F.col("all_n")).otherwise(F.col("n")), F.when(alike, F.col("all_bad")).otherwise(F.col("n_bad"))
    verdicts = leaves.select(*branch, labelled.alias("labelled"), bad.alias("bad")).withColumn("purity", (F.col("bad") + 1) / (F.col("labelled") + 2))
    return tree.drop("labelled", "bad").join(verdicts, branch).select(
        "_host", *levels, F.concat_ws("/", F.lit(""), *(F.when(F.col(f"t{d}") != "", F.col(f"t{d}")) for d in range(1, DEPTH + 1))).alias("template"),
        "labelled", "bad", "purity", (F.col("purity") >= REJECT_FROM).alias("rejected"),
    )


def _segments(path: Column) -> list[Column]:
    """The first segments of ``path``, with a wildcard for those that look like numbers or keys."""
    found = F.filter(F.split(path, "/"), lambda s: s != "")
    segment = lambda d: F.coalesce(F.get(found, F.lit(d)), F.lit(""))
    return [F.when(segment(d).rlike(_VARIABLE), "*").otherwise(segment(d)).alias(f"_s{d + 1}") for d in range(DEPTH)]


def _opening(text: Column) -> Column:
    """The first ``OPENING`` letters of ``text``, in lower case; null if it has fewer."""
    letters = F.left(F.regexp_replace(F.lower(F.left(text, F.lit(_BEGINNING))), r"&[a-z]+;|[^\p{L}]", ""), F.lit(OPENING))
    return F.when(F.length(letters) == OPENING, letters)


def with_labels(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``bad``: 1 if they show a document of low quality or a toxic one, else 0.

    ``bad`` is null for pages whose title begins like no document with a label. Where documents begin alike, as copies
    do, most of them decide.
    """
    labels = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    # only the beginnings of texts take part in the joins
    begun = documents.select("doc_id", _opening(F.col("text")).alias("_opening")).where("_opening is not null")
    known = begun.join(labels.where("bad is not null"), "doc_id").groupBy("_opening").agg((F.avg("bad") > 0.5).cast("int").alias("bad"))
    title = F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1)
    titled = pages.select("page_id", "url", _opening(title).alias("_opening"))
    return join_reference(titled, materialize(known), "_opening", "left", MOST_BROADCAST).drop("_opening")


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template`` and ``verdict``, block or allow.

    ``pages`` has ``page_id``, ``url`` and, if labels are known, ``bad``. The pages that a rule decides are labelled by
    it where they have no label. A page whose URL is null or has no scheme has an empty host and path, and is allowed.
    """
    label = F.col("bad") if "bad" in pages.columns else F.lit(None).cast("int")
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("_label"))
    parts = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = (F.col("_rule.verdict") == "block").cast("int")
    templates = path_templates(parts.select("host", "path", F.coalesce("_label", by_rule).alias("bad")))
    keyed = parts.select("*", F.col("host").alias("_host"), *_segments(F.col("path")))
    judged = keyed.join(templates, ["_host", *(f"_s{d}" for d in range(1, DEPTH + 1))], "left")
    learned = F.when((F.col("host") != "") & F.col("rejected"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), learned).alias("verdict"), "template", "purity",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by the rules, and by path templates where no rule fits."""
    pages, documents, labels = (read_table(spark, data_dir, name) for name in ("pages", "documents", "labels"))
    return judge(materialize(with_labels(pages, documents.select("doc_id", "text"), labels)))
