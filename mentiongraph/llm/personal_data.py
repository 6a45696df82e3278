"""Personal data in texts: mail and network addresses, card, phone and bank account numbers.

One automaton (Aho-Corasick) finds the anchors in a text: at-signs, plus signs, digits, schemes and
the cue ``IBAN``. At each anchor a small parser of its kind expands to both sides and validates what
it finds. So the costly rules run only where something can be.

Kinds: ``email``, ``ip``, ``card`` (12 to 19 digits with a right check digit), ``phone`` (``+`` and 9
to 15 digits), ``login`` (a user in a URL, ``scheme://user:password@host``) and ``iban`` (after its
cue, with right check digits). Matches of one kind never overlap; a match that fails its check is
passed over as a whole.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow import text_udf

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = re.compile(r"[A-Za-z]{2,}")
_USER = re.compile(r"[^\s/?#@]+@[^\s/?#@]+")
_IBAN = re.compile(r"[ :#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_DIGITS = frozenset("0123456789")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue in ("@", "+", "://", "IBAN", "Iban", "iban", *_DIGITS):
        automaton.add_word(cue, "0" if cue in _DIGITS else cue.lower())
    automaton.make_automaton()
    return automaton


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in _DIGITS)


def find_spans(text: str) -> list[Span]:
    """(kind, start, end) of each find, in code points, by start and then by the order of ``KINDS``."""
    found: list[Span] = []
    done = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, cue in _anchors().iter(text):
        if cue == "0":
            if last and text[last - 1] in _DIGITS:
                continue  # a match takes runs of digits whole, so only their first digits can begin one
            if last >= done["ip"] and (m := _IP.match(text, last)):
                take("ip", last, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
            if last >= done["card"] and (m := _CARD.match(text, last)):
                digits = _digits(m[0])
                take("card", last, m.end(), 12 <= len(digits) <= 19 and _passes_luhn(digits))
        elif cue == "@":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                take("email", start, m.end(), True)
        elif cue == "+":
            if last >= done["phone"] and (m := _PHONE.match(text, last)):
                take("phone", last, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif cue == "://":
            start = last - 2
            while start > done["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if _SCHEME.fullmatch(text, start, last - 2) and (m := _USER.match(text, last + 1)):
                take("login", start, m.end(), True)
        elif last >= done["iban"] and (m := _IBAN.match(text, last + 1)):
            account = m[1].replace(" ", "")
            while len(account) > 15 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 != 1:
                account = account[:-1]  # the number may run on into the next word
            end, left = m.start(1), len(account)
            while left:
                left -= text[end] != " "
                end += 1
            right = int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
            take("iban", m.start(1), end, right)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def personal_data(text: Column) -> Column:
    """The finds of ``find_spans`` as an array of structs; null and empty texts have none."""

    @text_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end")
        return pa.array([[dict(zip(names, s, strict=True)) for s in find_spans(t or "")] for t in texts.to_pylist()], _SPANS)

    return find(text)


def mask(text: Column) -> Column:
    """``text`` with each find replaced by its kind, such as ``<EMAIL>``; null stays null."""

    @text_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask_text(t) for t in texts.to_pylist()], pa.string())

    return replace(text)


def mask_text(text: str) -> str:
    """``text`` with each find replaced by its kind; where finds overlap, the first stands for all."""
    out: list[str] = []
    at = 0
    for kind, start, end in find_spans(text):
        if start >= at:
            out += (text[at:start], f"<{kind.upper()}>")
        at = max(at, end)
    return "".join((*out, text[at:]))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: a count of each base kind, their digest, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = spans_text(F.filter("found", lambda s: s.kind.isin(*BASE_KINDS)))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans")
    )
