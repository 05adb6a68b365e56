"""Exact money arithmetic and small helpers for one-row summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_decimal(value: Column, precision: int = 20, scale: int = 0) -> Column:
    return value.cast(f"decimal({precision},{scale})")


def rounded_ratio(numerator: Column, denominator: Column, out_type: str, scale: int = 2) -> Column:
    """``numerator / denominator`` in decimal arithmetic, rounded half away from zero.

    Null when the denominator is null or zero. Decimal division keeps at least
    six extra digits, so the final rounding sees the exact quotient for the
    magnitudes involved; a value too large for ``out_type`` becomes null
    instead of failing the job.
    """
    safe = F.when(denominator != 0, denominator)
    return F.round(numerator / safe, scale).try_cast(out_type)


def growth_pct(current: Column, earlier: Column, out_type: str = "decimal(10,2)") -> Column:
    """Percent change against an earlier value, null unless the earlier value is > 0."""
    return F.when(earlier > 0, rounded_ratio((current - earlier) * 100, earlier, out_type))


def clip(value: Column, low, high) -> Column:
    """Clamp into ``[low, high]``; null stays null (``least``/``greatest`` would skip it)."""
    return F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)


def flag01(value: Column, default: int) -> Column:
    """0/1 flag: null to ``default``, then clamp into 0..1."""
    return clip(F.coalesce(value, F.lit(default)), 0, 1)


def stack_counts(parts: list[tuple[str, DataFrame]], label: str, value: str) -> DataFrame:
    """Union one-row, one-column frames into (label, value) rows, one per named part."""
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias(label), F.col(df.columns[0]).cast("bigint").alias(value))
        out = row if out is None else out.unionByName(row)
    return out


def one_row(long: DataFrame, label: str, value: str, names: list[str]) -> DataFrame:
    """Pivot (label, value) rows into a single row with one column per name, in order."""
    return long.groupBy().pivot(label, names).agg(F.first(value)).select(*names)
