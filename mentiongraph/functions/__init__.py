"""Column expressions used by the jobs. All are built-in Spark expressions (no Python UDF)."""

from .dates import date_format_name, normalize_date_text, parse_publication_date, utc_date, utc_midnight
from .text import collapse_whitespace, count_whitespace_runs, has_escape, strip_hex_escapes

__all__ = [
    "collapse_whitespace",
    "count_whitespace_runs",
    "date_format_name",
    "has_escape",
    "normalize_date_text",
    "parse_publication_date",
    "strip_hex_escapes",
    "utc_date",
    "utc_midnight",
]
