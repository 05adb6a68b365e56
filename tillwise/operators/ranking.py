"""Global positions and ranks computed without gathering all rows into one task.

Rows are range-partitioned on the sort order, written once, counted inside each range,
and offset by the sizes of the earlier ranges (one small row per range,
broadcast). Ranks with ties work on the distinct values with their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import new_work_dir


def _ranged_cumulative(df: DataFrame, order: list[Column], weight: Column, partitions: int | None) -> DataFrame:
    """Adds ``_cum``: the inclusive running sum of ``weight`` over the whole frame in ``order``."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range boundaries come from a sample, so they are drawn once: every later step reads the written ranges.
    path = new_work_dir(df.sparkSession, "ranges")
    df.withColumn("_w", weight).repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    local = ranged.withColumn("_local", F.sum("_w").over(
        Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    sizes = local.groupBy("_part").agg(F.sum("_w").alias("_size"))
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_total", F.sum("_size").over(everything))
    return local.join(F.broadcast(offsets.select("_part", "_offset", "_total")), "_part").withColumn(
        "_cum", F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def global_position(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total ``order``."""
    out = _ranged_cumulative(df, order, F.lit(1), partitions)
    return out.withColumn("position", F.col("_cum").cast("bigint")).drop("_w", "_cum", "_total")


def rank_desc(df: DataFrame, value: str, groups: list[str] | None = None, prefix: str = "",
              partitions: int | None = None) -> DataFrame:
    """Rank by ``value`` descending within ``groups`` (ties share, gaps follow).

    Adds ``{prefix}rank`` (1 + rows of the group with a higher value),
    ``{prefix}lower`` (rows with a lower value) and ``{prefix}size`` (rows of
    the group). Null group values form their own group.
    """
    groups = groups or []
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    order = [*[F.col(g).asc_nulls_first() for g in groups], F.col(value).desc()]
    cum = _ranged_cumulative(counts, order, F.col("_c"), partitions)
    if groups:
        starts = cum.groupBy(*[F.col(g).alias(f"_s_{g}") for g in groups]).agg(
            F.min(F.col("_cum") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))
        keyed = cum.join(starts, [F.col(g).eqNullSafe(F.col(f"_s_{g}")) for g in groups])
    else:
        # The whole frame is one group: it starts at 0 and its size is the running total's end.
        keyed = cum.withColumn("_start", F.lit(0)).withColumn("_n", F.col("_total"))
    ranks = keyed.select(
        *[F.col(c).alias(f"_r_{c}") for c in [*groups, value]],
        (F.col("_cum") - F.col("_c") - F.col("_start") + 1).cast("int").alias(f"{prefix}rank"),
        (F.col("_n") - (F.col("_cum") - F.col("_start"))).cast("bigint").alias(f"{prefix}lower"),
        F.col("_n").cast("bigint").alias(f"{prefix}size"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in [*groups, value]]
    return df.join(ranks, cond).drop(*[f"_r_{c}" for c in [*groups, value]])
