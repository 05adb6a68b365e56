"""Shards of near-equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.scratch import saved

#: Numbered cells of a shard that get their slots independently of each other.
CELLS = 512


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered groups into ``shards`` runs whose largest is as small as can be.

    Binary search finds the smallest capacity for which greedy filling needs no more than
    ``shards`` runs. Within that capacity each cut then lies as near as it can to an even
    share of what is left. Returns ``shards - 1`` ascending indexes of first groups.
    """
    ends = [0, *accumulate(sizes)]
    total, last = ends[-1], len(sizes)

    def fill(capacity: int) -> int:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at

    low, high = max([0, *sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(middle) == last else (middle + 1, high)
    earliest = [last]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = ends[at] + (total - ends[at]) / (left + 1)
        near = bisect_left(ends, even)
        near -= near > 0 and (near > last or even - ends[near - 1] < ends[near] - even)
        at = max(at, earliest[left], min(near, bisect_right(ends, ends[at] + low) - 1))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int, size: Column, group: Column, id_col: str = "doc_id", units: int = 1 << 16) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows with equal ``group`` land in one shard; the summed ``size`` of the shards is
    near equal. Groups are hashed into ``units`` ordered units, whose sizes are all that
    the driver sees; ``cut_points`` divides them. Null groups belong together, null sizes
    count nothing, an empty table stays empty. Former columns ``shard`` and ``slot`` are
    replaced. Slots follow a hash of the id, so that no shard is numbered in one task.
    """
    unit = F.pmod(F.xxhash64(group), F.lit(units))
    sizes = dict(docs.groupBy(unit.alias("unit")).agg(F.coalesce(F.sum(size), F.lit(0))).collect())
    cuts = cut_points([sizes.get(k, 0) for k in range(units)], shards)
    shard = sum(((unit >= cut).cast("int") for cut in cuts), F.lit(0))
    placed = docs.drop("slot").withColumn("shard", shard)
    placed = placed.withColumn("_cell", F.pmod(F.xxhash64(F.col(id_col), group), F.lit(CELLS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    firsts = saved(cells.select("shard", "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")), "shard-cells")
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(id_col))
    numbered = placed.withColumn("_within", within).join(firsts, ["shard", "_cell"])
    return numbered.withColumn("slot", F.col("_first") + F.col("_within") - 1).select(
        *[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")
