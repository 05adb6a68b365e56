"""Comparative marts: store rankings, promotion uplift, weekly year-over-year,
type rollups and mart consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import week_start
from tillwise.functions.numeric import as_decimal, growth_pct, rounded_ratio
from tillwise.operators.ranking import rank_desc


def store_comparison(daily: DataFrame, stores: DataFrame) -> DataFrame:
    """Total sales per store with overall rank, rank and percentile within store type.

    Ranks share ties and leave gaps. They are computed from per-store totals
    with range-partitioned running counts, so no step gathers every store
    into one task.
    """
    totals = daily.groupBy("store_id").agg(F.sum("total_sales").alias("total_sales"))
    ranked = totals.join(stores.select("store_id", "store_type"), "store_id")
    ranked = rank_desc(ranked, "total_sales", prefix="overall_")
    ranked = rank_desc(ranked, "total_sales", ["store_type"], prefix="type_")
    percentile = F.coalesce(
        rounded_ratio(as_decimal(F.col("type_lower")) * 100, F.col("type_size") - 1, "decimal(5,2)"),
        F.lit(0).cast("decimal(5,2)"))
    return ranked.select(
        "store_id", "store_type", F.col("total_sales").cast("decimal(24,2)").alias("total_sales"),
        F.col("overall_rank").alias("overall_rank"), F.col("type_rank").alias("type_rank"),
        percentile.alias("type_percentile"),
    )


def _uplift(sum_on: Column, n_on: Column, sum_off: Column, n_off: Column) -> Column:
    """(mean_on / mean_off - 1) * 100 in exact decimal arithmetic, rounded 2 places."""
    num = (as_decimal(sum_on) * n_off - as_decimal(sum_off) * n_on) * 100
    den = as_decimal(sum_off) * n_on
    ok = (n_on > 0) & (n_off > 0) & (sum_off > 0)
    return F.when(ok, rounded_ratio(num, den, "decimal(30,2)")).cast("double")


def promo_uplift(daily: DataFrame) -> DataFrame:
    """Promotion uplift and holiday effect per store and month over open days."""
    holiday = F.col("has_state_holiday") | F.col("has_school_holiday")
    sales = F.col("total_sales")
    agg = daily.filter(F.col("is_store_open")).groupBy(
        "store_id", F.year("kpi_date").alias("year"), F.month("kpi_date").alias("month")
    ).agg(
        F.count_if("is_promo_day").alias("promo_days"),
        F.sum(F.when(F.col("is_promo_day"), sales)).alias("_sp"),
        F.count_if(~F.col("is_promo_day")).alias("_np"),
        F.sum(F.when(~F.col("is_promo_day"), sales)).alias("_snp"),
        F.count_if(holiday).alias("holiday_days"),
        F.sum(F.when(holiday, sales)).alias("_sh"),
        F.count_if(~holiday).alias("_nh"),
        F.sum(F.when(~holiday, sales)).alias("_snh"),
    )
    return agg.select(
        "store_id", "year", "month", "promo_days", "holiday_days",
        _uplift(F.col("_sp"), F.col("promo_days"), F.col("_snp"), F.col("_np")).alias("promo_uplift_pct"),
        _uplift(F.col("_sh"), F.col("holiday_days"), F.col("_snh"), F.col("_nh")).alias("holiday_effect_pct"),
    )


def weekly_yoy(weekly: DataFrame) -> DataFrame:
    """Each store week against the same ISO week of the previous ISO year."""
    year_before = Window.partitionBy("store_id", "iso_week").orderBy("year").rangeBetween(-1, -1)
    previous = {f"prev_{c}": F.max(c).over(year_before) for c in ("total_sales", "total_customers")}
    return weekly.withColumns(previous).select(
        "store_id", "year", "iso_week", "total_sales", "prev_total_sales",
        growth_pct(F.col("total_sales"), F.col("prev_total_sales")).alias("yoy_sales_growth_pct"),
        growth_pct(as_decimal(F.col("total_customers")), as_decimal(F.col("prev_total_customers"))).alias("yoy_customers_growth_pct"),
    )


def type_rollup(monthly: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly sales per (store_type, store), type subtotals and grand total per month.

    One grouping-sets aggregate; ``level`` tells a null store type apart from
    a subtotal row.
    """
    joined = monthly.join(stores.select("store_id", "store_type"), "store_id")
    sets = [["year", "month", "store_type", "store_id"], ["year", "month", "store_type"], ["year", "month"]]
    agg = joined.groupingSets(sets, "year", "month", "store_type", "store_id").agg(
        (F.grouping("store_type") * 2 + F.grouping("store_id")).alias("_gid"),
        F.count(F.lit(1)).alias("store_count"),
        F.sum("total_sales").cast("decimal(24,2)").alias("total_sales"),
        F.sum("total_customers").cast("bigint").alias("total_customers"),
    )
    level = F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "type").otherwise("all")
    return agg.select("year", "month", level.alias("level"), "store_type", "store_id", "store_count",
                      "total_sales", "total_customers")


def mart_consistency(sales: DataFrame, daily: DataFrame, weekly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each mart row against its sources; correct marts give 0 mismatches."""
    src = sales.groupBy("store_id", F.col("sales_date").alias("kpi_date")).agg(F.sum("sales").alias("_src"))
    d = daily.join(src, ["store_id", "kpi_date"], "left").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.coalesce(F.col("total_sales") == F.col("_src"), F.lit(False))).alias("mismatches"))
    by_week = daily.groupBy("store_id", week_start(F.col("kpi_date")).alias("week_start_date")).agg(F.sum("total_sales").alias("_src"))
    w = weekly.join(by_week, ["store_id", "week_start_date"], "left").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.coalesce(F.col("total_sales") == F.col("_src"), F.lit(False))).alias("mismatches"))
    by_month = daily.groupBy("store_id", F.year("kpi_date").alias("year"), F.month("kpi_date").alias("month")).agg(
        F.sum("total_sales").alias("_src"))
    m = monthly.join(by_month, ["store_id", "year", "month"], "left").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.coalesce(F.col("total_sales") == F.col("_src"), F.lit(False))).alias("mismatches"))
    start = F.col("week_start_date")
    bounds = weekly.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if((F.col("week_end_date") != F.date_add(start, 6)) | (F.weekday(start) != 0)).alias("mismatches"))
    both = F.col("best_sales_amount").isNotNull() & F.col("worst_sales_amount").isNotNull()
    best = weekly.agg(
        F.count_if(both).alias("checked"),
        F.count_if(both & (F.col("best_sales_amount") < F.col("worst_sales_amount"))).alias("mismatches"))
    parts = [("daily_total", d), ("weekly_total", w), ("monthly_total", m), ("week_bounds", bounds), ("best_ge_worst", best)]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check_name"), F.col("checked").cast("bigint"), F.col("mismatches").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out
