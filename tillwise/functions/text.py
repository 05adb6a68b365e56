"""Text normalisation of holiday codes and promotion month lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# State holiday codes: none, public holiday, Easter, Christmas.
STATE_HOLIDAY_CODES = ["0", "a", "b", "c"]

# Month abbreviations accepted in a promotion interval (September is written Sept).
PROMO_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sept", "Oct", "Nov", "Dec"]


def state_holiday_code(value: Column) -> Column:
    """Trimmed lower-case code with ``0.0`` read as ``0`` (null stays null)."""
    cleaned = F.lower(F.trim(value))
    return F.when(cleaned == "0.0", F.lit("0")).otherwise(cleaned)


def clean_state_holiday(value: Column) -> Column:
    """Operational code: null, empty, ``nan`` and ``0.0`` become ``0``; other text passes."""
    code = state_holiday_code(value)
    return F.when(code.isNull() | code.isin("", "nan"), F.lit("0")).otherwise(code)


def promo_month_parts(value: Column) -> Column:
    """Comma parts, trimmed and title-cased (first letter upper, rest lower), blanks dropped."""
    parts = F.transform(F.split(value, ","), lambda p: F.trim(p))
    titled = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 20))))
    return F.filter(titled, lambda p: p != "")


def promo_interval_missing(value: Column) -> Column:
    trimmed = F.trim(value)
    return value.isNull() | (trimmed == "") | (trimmed == "0")


def clean_promo_interval(value: Column) -> Column:
    """Normalised month list joined with commas; ``0``, empty or null become null."""
    joined = F.array_join(promo_month_parts(value), ",")
    return F.when(~promo_interval_missing(value) & (joined != ""), joined)


def promo_interval_valid(value: Column) -> Column:
    """True when every normalised part is a known month abbreviation."""
    allowed = F.array(*[F.lit(m) for m in PROMO_MONTHS])
    return F.forall(promo_month_parts(value), lambda p: F.array_contains(allowed, p))
