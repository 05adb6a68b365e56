"""Calendar expressions: strict date parsing, ISO weekday, week and year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only an exact YYYY-MM-DD text names a date; the parser rejects impossible days.
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_exact_date(text: Column) -> Column:
    """Date of an exact ``YYYY-MM-DD`` text naming a real calendar day, else null.

    The pattern admits only the exact shape; the cast then rejects impossible
    days such as February 30 (and is cheaper than a pattern-based parser).
    """
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def iso_weekday(day: Column) -> Column:
    """ISO weekday, Monday 1 .. Sunday 7."""
    return F.weekday(day) + 1


def week_start(day: Column) -> Column:
    """Monday of the ISO week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def iso_week_year(day: Column) -> Column:
    """ISO week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start(day), 3))


def first_of_month(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def utc_day(instant: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
