"""Date expressions over booking text and event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "yyyy-MM-dd"
_ISO_DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Date text to a date; null unless it is exactly ``YYYY-MM-DD``.

    Only ASCII digits in that exact shape that name a real calendar day are
    read. Unpadded, spaced, suffixed, full-width, day-first and impossible
    dates (``2016-02-30``, ``2017-13-01``) all give null rather than an error,
    whatever the session's ANSI setting.
    """
    c = _col(text)
    well_formed = (F.length(c) == 10) & c.rlike(_ISO_DATE_SHAPE)
    return F.when(well_formed, F.try_to_date(c, ISO_DATE_PATTERN))


def month_blind_date(date: Column | str) -> Column:
    """The legacy reading of a date: January, same day of month, same year.

    An old job parsed ``yyyy-mm-dd`` with the month field read as minutes,
    which put every date in January. Use this to reproduce its figures.
    """
    d = _col(date)
    return F.make_date(F.year(d), F.lit(1), F.dayofmonth(d))


def legacy_epoch_seconds(date: Column | str) -> Column:
    """Epoch seconds of the legacy instant ``Y-01-D 00:M:00`` UTC.

    This is what the old month-as-minutes parse of a valid date returned:
    January day D of year Y, with the month number landing in the minutes.
    """
    d = _col(date)
    return (F.unix_date(month_blind_date(d)).cast("long") * 86_400
            + F.month(d).cast("long") * 60)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(
        F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(date: Column | str) -> Column:
    """The first instant of a UTC calendar day, independent of the session time zone."""
    return F.timestamp_micros(F.unix_date(_col(date)) * F.lit(MICROS_PER_DAY))


def month_start(date: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(date), "month")
