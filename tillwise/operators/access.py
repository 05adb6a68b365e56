"""Access-scoped reads: which stores a user may read, and pages/totals over them.

Admins read every store by role and hold no grants; other users read the
stores granted to them. Admin results are computed once and joined to the
admin users by role, so admin rows never fan out through a per-user plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADMIN = "admin"


def members(users: DataFrame) -> DataFrame:
    return users.filter(F.col("role") != ADMIN).select("user_id", "role")


def admins(users: DataFrame) -> DataFrame:
    return users.filter(F.col("role") == ADMIN).select("user_id", "role")


def granted(users: DataFrame, grants: DataFrame) -> DataFrame:
    """(user_id, role, store_id) of non-admin users of ``users``; unknown users' grants drop out."""
    return grants.select("user_id", "store_id").distinct().join(members(users), "user_id", "inner")


def accessible_stores(users: DataFrame, grants: DataFrame, stores: DataFrame) -> DataFrame:
    """(user_id, role, store_id) pairs a user may read among existing ``stores``."""
    store_ids = stores.select("store_id").distinct()
    for_admins = admins(users).join(store_ids.withColumn("role", F.lit(ADMIN)), "role").select("user_id", "role", "store_id")
    for_members = granted(users, grants).join(store_ids, "store_id", "left_semi").select("user_id", "role", "store_id")
    return for_admins.unionByName(for_members)


def scoped_page(users: DataFrame, grants: DataFrame, rows: DataFrame, order: list[Column],
                first_pos: int, last_pos: int, with_total: bool = False) -> DataFrame:
    """Rows ``first_pos..last_pos`` of each user's visible rows in ``order``.

    ``rows`` carry ``store_id``; ``order`` must be a total order. A row
    beyond position ``last_pos`` within its own store can never reach a
    user's page, so each store first keeps only its leading ``last_pos``
    rows. The admin page is one distributed top-k shared by all admins.
    With ``with_total`` each row also carries ``total_count``, the user's
    number of visible rows before paging.
    """
    per_store = Window.partitionBy("store_id").orderBy(*order)
    candidates = rows.withColumn("_r", F.row_number().over(per_store)).filter(F.col("_r") <= last_pos).drop("_r")

    top = candidates.orderBy(*order).limit(last_pos)
    admin_page = top.withColumn("row_pos", F.row_number().over(Window.orderBy(*order))).withColumn("role", F.lit(ADMIN))
    admin_rows = admins(users).join(admin_page, "role").drop("role")

    user_rows = granted(users, grants).drop("role").join(candidates, "store_id").withColumn(
        "row_pos", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    paged = admin_rows.unionByName(user_rows).filter(F.col("row_pos").between(first_pos, last_pos))
    if not with_total:
        return paged
    per_store_count = rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("_n"))
    admin_total = per_store_count.agg(F.sum("_n").alias("total_count")).withColumn("role", F.lit(ADMIN))
    admin_totals = admins(users).join(admin_total, "role").select("user_id", "total_count")
    user_totals = granted(users, grants).join(per_store_count, "store_id").groupBy("user_id").agg(
        F.sum("_n").alias("total_count"))
    totals = admin_totals.unionByName(user_totals)
    return paged.join(totals, "user_id", "left").withColumn("total_count", F.col("total_count").cast("bigint"))


def scoped_totals(users: DataFrame, grants: DataFrame, per_store: DataFrame, sums: list[str],
                  count_stores: bool = True) -> DataFrame:
    """Per-user sums of per-store aggregates over the user's visible stores.

    ``per_store`` has one row per store (pre-aggregated, so a busy store is
    one row). Every user of ``users`` gets a row; nothing visible gives zeros.
    """
    aggs = [F.sum(c).alias(c) for c in sums]
    if count_stores:
        aggs.append(F.count(F.lit(1)).alias("store_count"))
    admin_vals = per_store.agg(*aggs).withColumn("role", F.lit(ADMIN))
    admin_rows = admins(users).join(admin_vals, "role").drop("role")
    user_rows = granted(users, grants).join(per_store, "store_id").groupBy("user_id").agg(*aggs)
    out_cols = sums + (["store_count"] if count_stores else [])
    result = users.select("user_id").join(admin_rows.unionByName(user_rows), "user_id", "left")
    return result.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in out_cols])


def grant_store_access(grants: DataFrame, users: DataFrame, stores: DataFrame, requested: DataFrame,
                       created_at) -> DataFrame:
    """Grants after adding ``requested`` (user_id, store_id) pairs.

    A pair is added only when its user and store exist and it is not granted
    yet, so re-running the same request changes nothing.
    """
    valid = requested.select("user_id", "store_id").distinct() \
        .join(users.select("user_id"), "user_id", "left_semi") \
        .join(stores.select("store_id"), "store_id", "left_semi") \
        .join(grants.select("user_id", "store_id"), ["user_id", "store_id"], "left_anti")
    return grants.unionByName(valid.withColumn("created_at", F.lit(created_at).cast("timestamp")).select(*grants.columns))
