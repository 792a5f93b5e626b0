"""Time parsing and calendar labels.

Feed times are zone-less text with up to nine fractional digits, sometimes
date-only, indented or using ``T``.  Lottery times are epoch seconds that the
reports show as wall-clock time in a business zone.  All results here are
``timestamp_ntz`` and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropwise.functions.text import NUMBER_PATTERN, strip

DEFAULT_ZONE = "Europe/Berlin"

# Optional white space, a date, optionally ' ' or 'T' and a time with an
# optional fraction of one to nine digits, optional white space.
TIMESTAMP_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?)?\s*$"

# Largest epoch second that still maps to a four-digit year.
_MAX_EPOCH = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Parse feed time text into ``timestamp_ntz``; null if not a real time.

    Fractions are cut (not rounded) to microseconds.  A cast reads nearly all values that have
    the form, so they are taken apart only where it fails.
    """
    c = _col(c)
    date = F.regexp_extract(c, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(c, TIMESTAMP_PATTERN, 2)
    frac = F.regexp_extract(c, TIMESTAMP_PATTERN, 3)
    canonical = F.concat(
        date, F.lit(" "),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0"))
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.coalesce(c.try_cast("timestamp_ntz"), canonical.try_cast("timestamp_ntz")))


def epoch_seconds(c) -> Column:
    """Read a decimal number of epoch seconds, dropping the fraction."""
    s = strip(_col(c))
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,6)"))
    secs = value.try_cast("long")
    return F.when(F.abs(secs) <= F.lit(_MAX_EPOCH), secs)


def epoch_to_utc(c) -> Column:
    """Epoch seconds as UTC wall-clock ``timestamp_ntz``."""
    secs = epoch_seconds(c)
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(secs.isNotNull(), F.timestamp_add("SECOND", F.coalesce(secs, F.lit(0)), base))


def epoch_to_local(c, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds shown as wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc(c))


def year_text(ts) -> Column:
    return F.date_format(_col(ts), "yyyy")


def month_text(ts) -> Column:
    return F.date_format(_col(ts), "MM")


def day_text(ts) -> Column:
    return F.date_format(_col(ts), "dd")


def quarter_number(ts) -> Column:
    return F.quarter(_col(ts))


def monday_week(ts) -> Column:
    """Two-digit week of year with weeks starting on Monday.

    Days before the year's first Monday are week ``00`` (not the ISO week).
    """
    ts = _col(ts)
    week = F.floor((F.dayofyear(ts) + 6 - F.weekday(ts)) / 7).cast("int")
    return F.lpad(week.cast("string"), 2, "0")


def quarter_label(year, quarter) -> Column:
    """``2019-Q2`` from year text and quarter number; null if either is null."""
    return F.concat(_col(year), F.lit("-Q"), _col(quarter).cast("string"))


def month_label(year, month) -> Column:
    """``2019-05`` from year and month text; null if either is null."""
    return F.concat(_col(year), F.lit("-"), _col(month))


def month_name(month) -> Column:
    """Full English month name of a month number or zero-padded month text."""
    m = _col(month).try_cast("int")
    return F.when(m.between(1, 12), F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM"))
