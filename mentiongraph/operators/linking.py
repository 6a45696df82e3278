"""Substring linking: join dictionary names to the titles that contain them.

A name ``n`` is linked to a title ``t`` when ``t`` contains ``n`` as a literal substring, anywhere,
even inside a longer word. A null name or title links to nothing; an empty name links to every
non-null title; repeated rows on either side give repeated pairs.

A plain ``contains`` join is a nested loop: every title is tested against every name. Here it
becomes equi-joins instead. Titles repeat the same words over and over, so names are looked for in the
distinct words, and each title only looks up its words:

1. every name gets one *piece*: its longest part without a space, which must lie within one word of a title;
2. pieces are linked to the distinct words of all titles (see below);
3. titles are exploded into their distinct words and equi-joined to the words that hold a piece. A piece that
   several words of a title hold counts in the word where it comes first, so a pair is found once;
4. names are joined to their pieces, and each candidate pair is confirmed with ``contains``.

Pieces are linked to words by their beginnings, and so are names without a piece (empty or only spaces) to titles:

1. every name gets one *anchor*: its first ``k`` characters, ``k = min(len(name), anchor_len)``;
2. every text is exploded into its distinct substrings ("grams") of each anchor length in use;
3. grams are equi-joined to anchors and each candidate pair is confirmed with ``contains``.

No step gives a (title row, name row) pair twice, so no deduplication is needed. A table of names or words is
broadcast when a count proves it small (a dictionary does not grow with the feeds); otherwise
both sides are shuffled, and adaptive execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize

DEFAULT_ANCHOR_LEN = 4
# Tables of names or words with more rows than this are not broadcast; the join then shuffles both sides.
MAX_BROADCAST_ANCHORS = 2_000_000


def _grams(title: str, k: int):
    """Array of the substrings of length ``k`` at every position of ``title`` (``['']`` for k = 0).

    A zero-width look-ahead regex yields every (overlapping) window in one JVM pass; it runs
    about three times faster than a ``transform`` lambda over ``sequence`` positions.
    """
    if k == 0:
        return F.array(F.lit(""))
    return F.regexp_extract_all(F.col(title), F.lit(f"(?s)(?=(.{{{k}}}))"), F.lit(1))


def _link_by_anchor(names: DataFrame, texts: DataFrame, name_col: str, text_col: str, anchor_len: int,
                    max_broadcast: int) -> DataFrame:
    """Rows of ``names`` with the rows of ``texts`` that contain them, found by the names' first characters."""
    anchors = names.withColumn("_k", F.least(F.char_length(name_col), F.lit(anchor_len)))
    anchors = anchors.withColumn("_anchor", F.expr(f"substring({name_col}, 1, _k)"))

    # One small action on the names: which anchor lengths occur, and how many anchors.
    sizes = {row["_k"]: row["count"] for row in anchors.groupBy("_k").count().collect()}
    lengths = sorted(sizes)
    if not lengths:
        return names.join(texts, F.lit(False), "inner")

    gram_arrays = [_grams(text_col, k) for k in lengths]
    grams = gram_arrays[0] if len(gram_arrays) == 1 else F.concat(*gram_arrays)
    exploded = texts.withColumn("_gram", F.explode(F.array_distinct(grams)))
    pairs = exploded.join(_small(anchors.drop("_k"), sum(sizes.values()), max_broadcast), F.col("_gram") == F.col("_anchor"), "inner")
    return pairs.where(F.col(text_col).contains(F.col(name_col))).select(*names.columns, *texts.columns)


def _small(df: DataFrame, rows: int, max_broadcast: int) -> DataFrame:
    return F.broadcast(df) if rows <= max_broadcast else df


def _longest_piece(name: str):
    """The longest part of ``name`` without a space, the first of several; empty if there is none."""
    longer = lambda best, piece: F.when(F.char_length(piece) > F.char_length(best), piece).otherwise(best)
    return F.aggregate(F.split(name, " "), F.lit(""), longer)


def link_mentions(
    dictionary: DataFrame,
    publications: DataFrame,
    name_col: str = "drug",
    title_col: str = "title",
    anchor_len: int = DEFAULT_ANCHOR_LEN,
    max_broadcast_anchors: int = MAX_BROADCAST_ANCHORS,
) -> DataFrame:
    """Inner substring join of ``dictionary`` rows to ``publications`` rows.

    Returns every dictionary column followed by every publication column, one row per matching
    pair of rows. Column names of the two sides must not overlap.
    """
    names = dictionary.where(F.col(name_col).isNotNull()).withColumn("_piece", _longest_piece(name_col))
    titled = publications.where(F.col(title_col).isNotNull())
    n_names, n_blank = names.agg(F.count("*"), F.count_if(F.col("_piece") == "")).first()
    columns = [*dictionary.columns, *publications.columns]

    blank = names.where("_piece = ''").drop("_piece")
    if n_names == n_blank:
        return _link_by_anchor(blank, titled, name_col, title_col, anchor_len, max_broadcast_anchors).select(*columns)

    title_words = F.split(title_col, " ")
    words = titled.select(F.explode(title_words).alias("_word")).distinct()
    # few bytes, but much work: all tasks share it
    words = words.repartition(dictionary.sparkSession.sparkContext.defaultParallelism)
    pieces = names.where("_piece != ''").select("_piece").distinct()
    # written once: it is counted before it is joined
    held = materialize(_link_by_anchor(pieces, words, "_piece", "_word", anchor_len, max_broadcast_anchors))

    found = titled.withColumn("_word", F.explode(F.array_distinct(title_words)))
    found = found.join(_small(held, held.count(), max_broadcast_anchors), "_word")
    # the word around the place where the piece comes first in the title
    first = F.expr(f"instr({title_col}, _piece)")
    start = F.substring_index(F.substring(title_col, F.lit(1), first - 1), " ", -1)
    end = F.substring_index(F.substring(title_col, first, F.char_length(title_col)), " ", 1)
    found = found.where(F.concat(start, end) == F.col("_word"))
    matched = found.join(_small(names, n_names, max_broadcast_anchors), "_piece")
    matched = matched.where(F.col(title_col).contains(F.col(name_col))).select(*columns)
    if not n_blank:
        return matched
    return matched.unionByName(_link_by_anchor(blank, titled, name_col, title_col, anchor_len, max_broadcast_anchors).select(*columns))


def link_mentions_nested_loop(
    dictionary: DataFrame, publications: DataFrame, name_col: str = "drug", title_col: str = "title"
) -> DataFrame:
    """The same join as a broadcast nested loop; for a small dictionary and for testing."""
    cond = F.col(title_col).contains(F.col(name_col))
    return F.broadcast(dictionary).join(publications, cond, "inner").select(
        *dictionary.columns, *publications.columns
    )
