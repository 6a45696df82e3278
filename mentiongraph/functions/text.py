"""Text cleanup for titles, journals and names.

Some feeds carry literal escape text such as ``\\xc3\\xa9`` (a backslash, an ``x`` and hex
digits) instead of the character it encodes. Cleanup deletes it rather than decoding it, and
the deletion is greedy: the whole run of hex digits after ``\\x`` goes, so ``r\\xc3\\xa9action``
becomes ``rtion``. ``two_digit=True`` deletes only two hex digits per escape instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPE_GREEDY = r"\\x[0-9a-fA-F]+"
ESCAPE_TWO_DIGIT = r"\\x[0-9a-fA-F]{1,2}"
# Java's \s: space, tab, line feed, carriage return, form feed, vertical tab (not U+00A0).
WHITESPACE_RUN = r"\s{2,}"
# A letter or digit in any script: the characters that make a name part of a longer word.
WORD_CHAR = r"[\p{L}\p{N}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_hex_escapes(c, two_digit: bool = False) -> Column:
    """Delete every literal ``\\x`` escape with the hex digits after it; null stays null."""
    return F.regexp_replace(_col(c), ESCAPE_TWO_DIGIT if two_digit else ESCAPE_GREEDY, "")


def has_escape(c) -> Column:
    """True when the text holds a backslash, an ``x`` and at least one hex digit."""
    return _col(c).rlike(r"\\x[0-9a-fA-F]")


def collapse_whitespace(c) -> Column:
    """Replace each run of two or more whitespace characters by one space, without trimming.

    A lone tab stays a tab; a value made only of blanks becomes one space.
    """
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def count_whitespace_runs(c) -> Column:
    """Number of runs of two or more whitespace characters."""
    return F.size(F.regexp_extract_all(_col(c), F.lit(r"(\s{2,})"), F.lit(1)))


def whole_word_pattern(name) -> Column:
    """A Java regex that matches the text of ``name`` literally, only where no letter or digit
    touches it on either side (``amine`` in ``an amine salt``, not in ``vitamine``).

    The name is quoted with ``\\Q...\\E`` so its dots, plus signs or brackets are plain text; a
    ``\\E`` inside the name is split out of the quote the way ``Pattern.quote`` does it.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace(_col(name), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(f"(?<!{WORD_CHAR})"), quoted, F.lit(f"(?!{WORD_CHAR})"))


# A byte written as text, and the byte sequences that are one well-formed UTF-8 character.
_HEX, _NEXT = "[0-9a-fA-F]", r"\\x[89abAB][0-9a-fA-F]"
ESCAPED_BYTE = rf"\\x{_HEX}{{2}}"
_ESCAPED_CHARACTER = "|".join([
    rf"\\x[0-7]{_HEX}",
    rf"\\x(?:[cC][2-9a-fA-F]|[dD]{_HEX}){_NEXT}",
    rf"\\x[eE]0\\x[abAB]{_HEX}{_NEXT}",
    rf"\\x[eE][1-9a-cA-CeEfF]{_NEXT}{_NEXT}",
    rf"\\x[eE][dD]\\x[89]{_HEX}{_NEXT}",
    rf"\\x[fF]0\\x[9abAB]{_HEX}{_NEXT}{_NEXT}",
    rf"\\x[fF][1-3]{_NEXT}{_NEXT}{_NEXT}",
    rf"\\x[fF]4\\x8{_HEX}{_NEXT}{_NEXT}",
])


def restore_hex_escapes(c) -> Column:
    """``c`` with escaped bytes replaced by the characters they encode in UTF-8; stray bytes are dropped."""
    pieces = F.regexp_extract_all(_col(c), F.lit(rf"{_ESCAPED_CHARACTER}|{ESCAPED_BYTE}|[^\\]+|\\"), F.lit(0))
    restored = F.transform(pieces, lambda p: F.when(
        F.regexp_like(p, F.lit(f"^(?:{_ESCAPED_CHARACTER})$")), F.decode(F.unhex(F.replace(p, F.lit("\\x"), F.lit(""))), "UTF-8")
    ).when(F.regexp_like(p, F.lit(f"^{ESCAPED_BYTE}$")), "").otherwise(p))
    return F.array_join(restored, "")
