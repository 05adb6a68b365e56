"""Landing-order helpers shared by the sales and store feeds.

A feed row's place is its file order ``(received_at, src_file, src_line)``.
Rows equal in ``(src_file, src_line)`` are copies of one landed line (a file
landed twice), so they are collapsed to one row with a ``copies`` count
before any per-key work: a group of copies, however large, then costs one
row, and the count restores per-input-row results where they are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANDING_COLUMNS = ["src_file", "src_line", "received_at"]


def file_order() -> Column:
    return F.struct(F.col("received_at"), F.col("src_file"), F.col("src_line"))


def collapse_copies(feed: DataFrame) -> DataFrame:
    """One row per landed line with ``copies`` = how many times it was landed.

    Copies are equal in every column, so grouping by all columns is grouping
    by line; the count-only buffer keeps this a hash aggregate with map-side
    combining, so hot groups of copies shrink before the shuffle.
    """
    return feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))


def first_in_file_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mark each collapsed row that is the first of its key in file order.

    Adds ``is_first`` and ``key_rows`` (input rows sharing the key). Keys
    compare null-safe (null equals null). The earliest position per key is a
    partial aggregate; the join back lets adaptive execution split a hot key.
    Because it also sums ``copies``, the aggregate runs on the collapsed lines
    (reusing their shuffle) rather than on a second read of the feed.
    """
    first = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.min(file_order()).alias("_first"), F.sum("copies").alias("key_rows"))
    cond = [rows[k].eqNullSafe(first[f"_k_{k}"]) for k in keys]
    return rows.join(first, cond, "inner").withColumn("is_first", file_order() == F.col("_first")).drop(
        "_first", *[f"_k_{k}" for k in keys]
    )


def first_lines(feed: DataFrame, keys: list[str]) -> DataFrame:
    """``collapse_copies`` with ``is_first`` and ``key_rows`` as in ``first_in_file_order``, in a single shuffle and sort.

    Rows are dealt out by key, which also brings all copies of a line together, and sorted by key and line. Both are then found
    while reading on, so a task holds no table of its lines. Pass only the columns that later steps need.
    """
    line = Window.partitionBy(*keys, *[c for c in feed.columns if c not in keys]).orderBy(keys[0])
    copies = F.count(F.lit(1)).over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    lines = feed.repartition(*keys).select("*", copies.alias("copies"), F.row_number().over(line).alias("_copy")).filter("_copy = 1").drop("_copy")
    same = Window.partitionBy(*keys)
    return lines.withColumn("key_rows", F.sum("copies").over(same)).withColumn("is_first", file_order() == F.min(file_order()).over(same))


def last_per_key(rows: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Keep the last row per key in file order as one partial aggregate (``max_by``)."""
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), file_order()).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols])


#: Copies of a row that one task writes in a row.
REPEAT_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Expand each row ``count_col`` times (restores per-input-row output).

    Large counts are cut into chunks that are dealt out by line and chunk before they are
    expanded, so the copies of one row are written by many tasks.
    """
    count = F.col(count_col).cast("long")
    chunks = df.filter(count > 0).withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), count, F.lit(REPEAT_CHUNK).cast("long"))))
    last = F.least(count, F.col("_from") + REPEAT_CHUNK - 1)
    line = [c for c in LANDING_COLUMNS if c in df.columns]
    return chunks.repartition("_from", *line).withColumn("_rep", F.explode(F.sequence("_from", last))).drop("_rep", "_from")
