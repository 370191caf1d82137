"""Typing rules of the curated zone, written as Spark column expressions.

Each function takes and returns a Column, so Catalyst can fuse them into one
projection inside whole-stage code generation. Casts use ``try_cast``: a value
that does not fit becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optionally followed by a time (T or a blank as separator, seconds and
# fraction optional) and a zone designator (Z or a numeric offset).
_ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _canonical_utc(s: Column) -> Column:
    """True for text shaped exactly ``yyyy-MM-ddTHH:mm:ssZ`` (checked without a regex)."""
    return ((F.length(s) == 20) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
            & (F.substring(s, 11, 1) == "T") & (F.substring(s, 14, 1) == ":")
            & (F.substring(s, 17, 1) == ":") & (F.substring(s, 20, 1) == "Z"))


def utc_timestamp(c: Column | str) -> Column:
    """Parse ISO-8601 text as an instant, reading text without a zone as UTC.

    Accepts ``2024-03-01T10:00:00Z``, numeric offsets such as ``-03:00``, a blank in
    place of ``T`` and a date alone (midnight UTC). Anything else, including the
    empty string and impossible dates, is NULL. The text is rewritten to carry an
    explicit zone before the cast, so the result does not depend on the session
    time zone. Text already in the canonical UTC shape -- nearly all of it -- is
    cast directly; only the rest is matched against the full pattern.
    """
    s = _col(c)
    date = F.regexp_extract(s, _ISO_TIMESTAMP, 1)
    hm = F.regexp_extract(s, _ISO_TIMESTAMP, 2)
    sec = F.regexp_extract(s, _ISO_TIMESTAMP, 3)
    zone = F.regexp_extract(s, _ISO_TIMESTAMP, 4)
    canonical = F.concat(
        date, F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return (F.when(_canonical_utc(s), s.try_cast("timestamp"))
             .when(s.rlike(_ISO_TIMESTAMP), canonical.try_cast("timestamp")))


def int32(c: Column | str) -> Column:
    """32-bit integer value: fractions truncated, NULL when absent, NaN or out of range."""
    return _col(c).try_cast("int")


def owner_organization(full_name: Column | str) -> Column:
    """Owner part of ``owner/name`` in upper case; the whole text when it has no '/'."""
    return F.upper(F.substring_index(_col(full_name), "/", 1))


def request_name(login: Column | str) -> Column:
    """Organization name as the listing accepts it: white space (blanks, tabs, line breaks)
    stripped from both ends, lower-cased."""
    return F.lower(F.regexp_replace(_col(login), r"^\s+|\s+$", ""))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating two NULLs as equal."""
    return ~a.eqNullSafe(b)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
