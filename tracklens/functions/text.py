"""Lenient conversions of raw feed text, built from native Spark expressions.

Every conversion first checks the exact shape of the text with a regular expression
and only then casts, so bad text yields NULL whatever the session's ANSI setting is.
``\\d`` and ``\\s`` match ASCII digits and white space only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vessel-name words that mark rescue, patrol, pilot, tug and similar service craft.
DEFAULT_BLOCKLIST = ("KBV", "RESCUE", "SAR", "PILOT", "TUG", "SPARBANKEN", "SJÖMANSHUSET", "KUSTBEVAKNING")

# Accepted report-time layouts, in priority order.
TIME_FORMATS = ("dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")

_WHITESPACE = " \t\n\u000b\f\r"
_ID_RE = r"^\d+(\.\d+)?$"
_DECIMAL_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_TIME_RE = r"^(\d{2}/\d{2}/\d{4} |\d{4}-\d{2}-\d{2}[ T])\d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column | str) -> Column:
    """Text without surrounding ASCII white space (space, tab, line breaks, form feeds)."""
    return F.trim(_col(text), F.lit(_WHITESPACE))


def parse_id(text: Column | str, trim: bool = True) -> Column:
    """Digits, optionally followed by a dot and dropped digits, as a bigint; else NULL."""
    t = trimmed(text) if trim else _col(text)
    return F.when(t.rlike(_ID_RE), F.substring_index(t, ".", 1).try_cast("bigint"))


def parse_decimal(text: Column | str, trim: bool = True) -> Column:
    """A signed decimal number with a dot and optional exponent as a double; else NULL."""
    t = trimmed(text) if trim else _col(text)
    return F.when(t.rlike(_DECIMAL_RE), t.try_cast("double"))


def parse_report_time(text: Column | str, trim: bool = True) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss``, ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd'T'HH:mm:ss``.

    The whole trimmed text must match with a four-digit year and two-digit fields and
    name a real calendar time; it is read as UTC, so the instant does not depend on the
    session time zone. Anything else gives NULL. One shape test for all layouts, then one
    cast of the text with its year first, keeps the cost per row low.
    """
    t = trimmed(text) if trim else _col(text)
    turned = F.concat(t.substr(7, 4), F.lit("-"), t.substr(4, 2), F.lit("-"), t.substr(1, 2), t.substr(11, 9))
    year_first = F.when(t.substr(3, 1) == "/", turned).otherwise(t)
    return F.when(t.rlike(_TIME_RE), F.concat(year_first, F.lit("Z")).try_cast("timestamp"))


def contains_any(upper_text: Column, words: tuple[str, ...] | list[str]) -> Column:
    """True when ``upper_text`` contains any of ``words`` as a substring."""
    return reduce(lambda acc, w: acc | upper_text.contains(w), words[1:], upper_text.contains(words[0]))


def blocked_name(name: Column | str, words: tuple[str, ...] | list[str] = DEFAULT_BLOCKLIST) -> Column:
    """True when the upper-cased name contains a blocked word; NULL for a NULL name."""
    return contains_any(F.upper(_col(name)), [w.upper() for w in words])


def normalised_name(name: Column | str) -> Column:
    """Name without trailing ``@`` padding, trimmed and upper-cased; NULL when empty."""
    n = F.upper(F.regexp_replace(F.regexp_replace(_col(name), "@+$", ""), r"^\s+|\s+$", ""))
    return F.when(n != "", n)
