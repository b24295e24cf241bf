"""Date parsing that returns NULL instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_from(year: Column, month: Column) -> Column:
    """First day of a month from integer columns; NULL unless 1 <= month <= 12."""
    ok = month.between(1, 12) & year.isNotNull()
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def parse_billing_period(c) -> Column:
    """First day of the billing month from the first format that parses.

    Formats tried in order: ``yyyy-MM``, ``MM/yyyy``, ``yyyyMM``, ``MMM-yyyy``
    (English abbreviation, any case).  Anything else is NULL.
    """
    s = F.regexp_replace(_col(c), r"^\s+|\s+$", "")

    def grab(pattern: str, group: int) -> Column:
        return F.regexp_extract(s, pattern, group).cast("int")

    iso = F.when(s.rlike(r"^\d{4}-\d{2}$"), month_from(grab(r"^(\d{4})-(\d{2})$", 1), grab(r"^(\d{4})-(\d{2})$", 2)))
    us = F.when(s.rlike(r"^\d{2}/\d{4}$"), month_from(grab(r"^(\d{2})/(\d{4})$", 2), grab(r"^(\d{2})/(\d{4})$", 1)))
    compact = F.when(s.rlike(r"^\d{6}$"), month_from(grab(r"^(\d{4})(\d{2})$", 1), grab(r"^(\d{4})(\d{2})$", 2)))
    abbrev = F.upper(F.regexp_extract(s, r"^([A-Za-z]{3})-(\d{4})$", 1))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), abbrev).cast("int")
    named = F.when(s.rlike(r"^[A-Za-z]{3}-\d{4}$") & (month_no > 0),
                   month_from(grab(r"^([A-Za-z]{3})-(\d{4})$", 2), month_no))
    return F.coalesce(iso, us, compact, named)


def parse_date(c, fmt: str) -> Column:
    """``try_to_date`` of trimmed text with a pattern; NULL when it does not parse."""
    return F.try_to_date(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), fmt)


def parse_iso_ts(c) -> Column:
    """ISO-8601 UTC text (``2024-01-01T02:39:14.900Z``) to a timestamp, NULL if unparseable."""
    s = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    ok = s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$")
    return F.when(ok, F.try_to_timestamp(s))


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(c))
