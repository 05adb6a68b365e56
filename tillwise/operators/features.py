"""Forecasting inputs: prepared sales, calendar, lag and rolling features, model frames.

All per-store windows share one spec (store_id, ordered by sales_date), so
lags and rolling means cost one shuffle and one sort. Lags and rolling
windows count rows, not calendar days: a gap in dates is not filled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = (1, 7, 14, 28)
ROLLING = (7, 28)
MIN_HISTORY_DAYS = 90

STORE_TYPE_CODES = {"A": 0, "B": 1, "C": 2, "D": 3}
ASSORTMENT_CODES = {"a": 0, "b": 1, "c": 2}


def store_window() -> Window:
    return Window.partitionBy("store_id").orderBy("sales_date")


def prepared_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Operational sales with store attributes; sales of unknown stores drop out."""
    attrs = stores.select("store_id", "store_type", "assortment", "competition_distance", "promo2")
    return sales.join(attrs, "store_id", "inner").select(
        "store_id", "sales_date", "sales", "customers", "is_open", "promo", "state_holiday", "school_holiday",
        "store_type", "assortment", "competition_distance", "promo2")


def seasonal_columns(day: Column) -> list[Column]:
    weekday, month, dom = F.weekday(day), F.month(day), F.dayofmonth(day)
    two_pi = 2 * math.pi
    return [
        F.year(day).alias("year"), month.alias("month"), weekday.alias("weekday"),
        dom.alias("day_of_month"), F.dayofyear(day).alias("day_of_year"), F.weekofyear(day).alias("iso_week"),
        (weekday >= 5).cast("int").alias("is_weekend"),
        (dom <= 3).cast("int").alias("is_month_start"),
        (dom >= 28).cast("int").alias("is_month_end"),
        F.sin(two_pi * month / 12).alias("month_sin"), F.cos(two_pi * month / 12).alias("month_cos"),
        F.sin(two_pi * weekday / 7).alias("dow_sin"), F.cos(two_pi * weekday / 7).alias("dow_cos"),
    ]


def seasonal_features(prepared: DataFrame) -> DataFrame:
    return prepared.select("store_id", "sales_date", *seasonal_columns(F.col("sales_date")))


def lag_columns(value: str = "sales", lags=LAGS) -> list[Column]:
    return [F.lag(value, k).over(store_window()).alias(f"lag_{k}") for k in lags]


def rolling_columns(value: str = "sales", sizes=ROLLING) -> list[Column]:
    return [F.avg(F.col(value).cast("double")).over(store_window().rowsBetween(-(n - 1), 0)).alias(f"rolling_mean_{n}")
            for n in sizes]


def lag_features(prepared: DataFrame) -> DataFrame:
    return prepared.select("store_id", "sales_date", "sales", *lag_columns())


def rolling_features(prepared: DataFrame) -> DataFrame:
    return prepared.select("store_id", "sales_date", *rolling_columns())


def _flag(c: str) -> Column:
    return F.col(c).cast("int")


def _state_holiday_flag() -> Column:
    return (F.coalesce(F.col("state_holiday"), F.lit("0")) != "0").cast("int")


def additive_features(prepared: DataFrame) -> DataFrame:
    """Frame of the additive seasonal model: positive-sales days with regressor flags."""
    return prepared.filter(F.col("sales") > 0).select(
        "store_id", F.col("sales_date").alias("ds"), F.col("sales").cast("double").alias("y"),
        _flag("promo").alias("promo"), _flag("school_holiday").alias("school_holiday"),
        _state_holiday_flag().alias("state_holiday"))


def _code(value: Column, codes: dict[str, int]) -> Column:
    expr = None
    for key, code in codes.items():
        expr = F.when(value == key, F.lit(code)) if expr is None else expr.when(value == key, F.lit(code))
    return expr.cast("int")


def tree_features(prepared: DataFrame) -> DataFrame:
    """Frame of the boosted-tree model.

    Windows run over every prepared row (closed days included); only open
    days with positive sales are kept afterwards.
    """
    max_dist = F.max("competition_distance").over(Window.partitionBy("store_id"))
    full = prepared.select(
        "store_id", "sales_date", "sales", "customers", "is_open",
        F.weekday("sales_date").alias("weekday"), F.month("sales_date").alias("month"),
        _code(F.col("store_type"), STORE_TYPE_CODES).alias("store_type_code"),
        _code(F.col("assortment"), ASSORTMENT_CODES).alias("assortment_code"),
        F.when(max_dist > 0, F.col("competition_distance") / max_dist).otherwise(F.lit(0.0)).alias("competition_distance_norm"),
        _flag("promo").alias("promo"), _flag("school_holiday").alias("school_holiday"),
        _state_holiday_flag().alias("state_holiday"),
        *rolling_columns(), *lag_columns(),
    )
    return full.filter(F.col("is_open") & (F.col("sales") > 0)).drop("is_open")


def history_stats(prepared: DataFrame) -> DataFrame:
    """Per-store history: rows, positive rows, mean, sample std and cv."""
    stats = prepared.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days_of_history"),
        F.count_if(F.col("sales") > 0).alias("positive_days"),
        F.avg(F.col("sales").cast("double")).alias("mean_sales"),
        F.stddev_samp(F.col("sales").cast("double")).alias("std_sales"),
    )
    cv = F.when(F.col("mean_sales") == 0, F.lit(0.0)).otherwise(F.col("std_sales") / F.col("mean_sales"))
    return stats.withColumn("cv", cv)


def data_sufficiency(prepared: DataFrame, min_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    """Per-store verdict, first match wins: too short, too sparse, too volatile, else ok."""
    s = history_stats(prepared)
    status = (
        F.when(F.col("days_of_history") < min_days, "insufficient_history")
        .when(F.col("positive_days") / F.col("days_of_history") < 0.5, "sparse_data")
        .when((F.col("days_of_history") > 30) & (F.col("cv") > 2), "high_variance")
        .otherwise("ok")
    )
    return s.select("store_id", "days_of_history", "positive_days", "mean_sales", "std_sales", "cv",
                    status.alias("status")).withColumn(
        "warning_type", F.when(F.col("status") != "ok", F.col("status")))


def feature_summary(prepared: DataFrame, min_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    """Sufficiency verdict plus the store's additive and tree frame sizes when ok."""
    verdict = data_sufficiency(prepared, min_days).select("store_id", "status", "days_of_history", "warning_type")
    add_n = additive_features(prepared).groupBy("store_id").agg(F.count(F.lit(1)).alias("_add"))
    tree_n = tree_features(prepared).groupBy("store_id").agg(F.count(F.lit(1)).alias("_tree"))
    ok = F.col("status") == "ok"
    joined = verdict.join(add_n, "store_id", "left").join(tree_n, "store_id", "left")
    return joined.select(
        "store_id", "status", "days_of_history",
        F.when(ok, F.coalesce("_add", F.lit(0))).cast("bigint").alias("additive_rows"),
        F.when(ok, F.coalesce("_tree", F.lit(0))).cast("bigint").alias("tree_rows"),
        "warning_type")
