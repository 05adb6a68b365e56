"""Connected components of links between numbered items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for every linked item; ``root`` is the smallest item it reaches.

    ``links`` has two long columns ``a`` and ``b``, in any order, repeats allowed.
    Large-star and small-star steps take turns until every node hangs on its root:
    a step first finds each node's smallest neighbour by a partial aggregate, writes it
    and joins it back to the links, so no neighbour list is ever gathered and adaptive
    execution can split the join at a node with very many links.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        turned = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(turned.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "links")
        large = turned.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = saved(large.distinct(), "links")
        least = saved(large.groupBy("a").agg(F.min("b").alias("low")), "links")
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        small = saved(small.distinct(), "links")
        pending = small.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("a")
        roots = small.select(F.col("b").alias("a")).intersect(small.select("a"))
        if pending.unionAll(roots).isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        links = small
