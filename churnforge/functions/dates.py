"""Calendar expressions: month starts, whole-month ages and UTC dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col, "MM")


def month_index(col: Column) -> Column:
    """Months since year 0 (year * 12 + month), for range frames over months."""
    return F.year(col) * 12 + F.month(col)


def calendar_month_diff(later: Column, earlier: Column) -> Column:
    """Calendar month difference ignoring days: (y1 - y2) * 12 + m1 - m2."""
    return month_index(later) - month_index(earlier)


def _full_months_forward(a: Column, b: Column) -> Column:
    # Whole months from b up to a (a >= b): one less when a's day is before b's day.
    return calendar_month_diff(a, b) - F.when(F.dayofmonth(a) < F.dayofmonth(b), 1).otherwise(0)


def full_months_between(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, truncated toward zero.

    Counts years*12 + months of the year/month/day interval, so Jan 31 to
    Feb 28 is 0 and a date a few days before ``earlier`` gives 0, never -1.
    """
    return F.when(later >= earlier, _full_months_forward(later, earlier)).otherwise(
        -_full_months_forward(earlier, later)
    )


def months_part_of_age(later: Column, earlier: Column) -> Column:
    """The months component (0..11) of the year/month/day interval from ``earlier`` to ``later``."""
    total = full_months_between(later, earlier)
    return F.when(total >= 0, F.pmod(total, F.lit(12))).otherwise(-F.pmod(-total, F.lit(12)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def micros_since_midnight_of(ts: Column, day: Column) -> Column:
    """Microseconds from midnight UTC of ``day`` to the timestamp ``ts``."""
    return F.unix_micros(ts) - F.unix_date(day).cast("long") * F.lit(86_400_000_000)
