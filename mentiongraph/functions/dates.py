"""Publication date parsing.

The feeds write dates in three accepted forms, tried in this order; the first that yields a
real calendar date wins:

    iso        yyyy-M-d          2021-03-04, 2021-3-4
    long       d MMMM yyyy       4 March 2021 (English month name, any case)
    day_first  d/M/yyyy          04/03/2021 is 4 March, never 3 April

Blank runs are squeezed to one space and the ends trimmed first. A shape check in front of
each pattern keeps the parse as strict as the written form (four-digit years, one or two digit
day and month) while ``try_to_date`` rejects impossible days such as 31/02/2021. Anything else,
null included, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (format name, shape of the squeezed text, Spark datetime pattern), in priority order.
ACCEPTED_FORMATS = (
    ("iso", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    ("long", r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$", "d MMMM yyyy"),
    ("day_first", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_date_text(c) -> Column:
    """Squeeze each blank run to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def _attempts(c):
    text = normalize_date_text(c)
    for name, shape, pattern in ACCEPTED_FORMATS:
        parsed = F.when(text.rlike(shape), F.try_to_date(text, pattern))
        yield name, parsed


def parse_publication_date(c) -> Column:
    """Raw date text -> ``date``; null when the text is null or matches no accepted form."""
    return F.coalesce(*[parsed for _, parsed in _attempts(c)])


def date_format_name(c) -> Column:
    """Name of the accepted form the raw text was read with ('iso', 'long', 'day_first'), or null."""
    branches = None
    for name, parsed in _attempts(c):
        branches = (F.when if branches is None else branches.when)(parsed.isNotNull(), F.lit(name))
    return branches


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def utc_midnight(c) -> Column:
    """The instant a date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("bigint") * 86_400)
