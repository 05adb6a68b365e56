"""Daily, weekly and monthly KPI marts and their summaries.

Weekly and monthly marts are rolled up from the daily mart, never from raw
rows. All money is decimal; averages and ratios round half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import iso_week_year, iso_weekday, week_start
from tillwise.functions.numeric import as_decimal, growth_pct, rounded_ratio

DAILY_COLUMNS = [
    "store_id", "kpi_date", "day_of_week", "total_sales", "total_customers", "transactions",
    "avg_sales_per_transaction", "sales_per_customer", "is_promo_day", "has_state_holiday",
    "has_school_holiday", "is_store_open",
]


def build_daily_kpis(sales: DataFrame) -> DataFrame:
    """Daily KPI mart: one row per (store_id, kpi_date) of operational sales.

    ``transactions`` counts open rows (a day counter, not baskets).
    """
    daily = sales.groupBy("store_id", F.col("sales_date").alias("kpi_date")).agg(
        F.sum("sales").alias("_sales"),
        F.sum(F.coalesce("customers", F.lit(0))).alias("_customers"),
        F.count_if("is_open").alias("_open"),
        F.bool_or(F.coalesce("promo", F.lit(False))).alias("is_promo_day"),
        F.bool_or(F.coalesce(F.col("state_holiday"), F.lit("0")) != "0").alias("has_state_holiday"),
        F.bool_or(F.coalesce("school_holiday", F.lit(False))).alias("has_school_holiday"),
        F.bool_or(F.coalesce("is_open", F.lit(False))).alias("is_store_open"),
    )
    return daily.select(
        "store_id", "kpi_date",
        iso_weekday(F.col("kpi_date")).alias("day_of_week"),
        as_decimal(F.col("_sales"), 14, 2).alias("total_sales"),
        F.col("_customers").cast("bigint").alias("total_customers"),
        F.col("_open").cast("int").alias("transactions"),
        rounded_ratio(as_decimal(F.col("_sales")), F.col("_open"), "decimal(12,2)").alias("avg_sales_per_transaction"),
        rounded_ratio(as_decimal(F.col("_sales")), F.col("_customers"), "decimal(12,2)").alias("sales_per_customer"),
        "is_promo_day", "has_state_holiday", "has_school_holiday", "is_store_open",
    )


def daily_from_sales(sales: DataFrame) -> DataFrame:
    """Daily mart of operational sales that are already one row per store and day.

    Same values as :func:`build_daily_kpis` without the grouping shuffle.
    """
    return sales.select(
        "store_id",
        F.col("sales_date").alias("kpi_date"),
        iso_weekday(F.col("sales_date")).alias("day_of_week"),
        as_decimal(F.col("sales"), 14, 2).alias("total_sales"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("total_customers"),
        F.col("is_open").cast("int").alias("transactions"),
        F.when(F.col("is_open"), as_decimal(F.col("sales"), 12, 2)).alias("avg_sales_per_transaction"),
        rounded_ratio(as_decimal(F.col("sales")), F.coalesce("customers", F.lit(0)), "decimal(12,2)").alias("sales_per_customer"),
        F.coalesce("promo", F.lit(False)).alias("is_promo_day"),
        (F.coalesce(F.col("state_holiday"), F.lit("0")) != "0").alias("has_state_holiday"),
        F.coalesce("school_holiday", F.lit(False)).alias("has_school_holiday"),
        F.coalesce("is_open", F.lit(False)).alias("is_store_open"),
    )


def _is_holiday() -> Column:
    return F.col("has_state_holiday") | F.col("has_school_holiday")


def _period_measures() -> list[Column]:
    """Aggregates shared by the weekly and monthly marts."""
    open_day = F.col("is_store_open")
    return [
        F.sum("total_sales").alias("_sales"),
        F.sum("total_customers").alias("_customers"),
        F.sum("transactions").alias("_transactions"),
        F.count(F.lit(1)).alias("_days"),
        F.count_if("is_promo_day").cast("int").alias("promo_days_count"),
        F.count_if(_is_holiday()).cast("int").alias("holiday_days_count"),
        F.count_if(open_day).cast("int").alias("open_days_count"),
        F.count_if(~open_day).cast("int").alias("closed_days_count"),
        # Highest sales, earliest date on ties.
        F.min_by("kpi_date", F.struct(-F.col("total_sales"), F.col("kpi_date"))).alias("best_sales_day_date"),
        F.max("total_sales").alias("best_sales_amount"),
        # Lowest sales among open days only, earliest on ties; null when none open.
        F.min_by(F.when(open_day, F.col("kpi_date")), F.when(open_day, F.struct(F.col("total_sales"), F.col("kpi_date")))).alias("worst_sales_day_date"),
        F.min(F.when(open_day, F.col("total_sales"))).alias("worst_sales_amount"),
    ]


def build_weekly_kpis(daily: DataFrame) -> DataFrame:
    """Weekly KPI mart by store and Monday-start ISO week."""
    weekly = daily.groupBy("store_id", week_start(F.col("kpi_date")).alias("week_start_date")).agg(*_period_measures())
    start = F.col("week_start_date")
    return weekly.select(
        "store_id", "week_start_date",
        F.date_add(start, 6).alias("week_end_date"),
        F.weekofyear(start).alias("iso_week"),
        iso_week_year(start).alias("year"),
        F.col("_sales").cast("decimal(14,2)").alias("total_sales"),
        F.col("_customers").cast("bigint").alias("total_customers"),
        F.col("_transactions").cast("bigint").alias("total_transactions"),
        rounded_ratio(F.col("_sales"), F.col("_days"), "decimal(14,2)").alias("avg_daily_sales"),
        rounded_ratio(as_decimal(F.col("_customers")), F.col("_days"), "decimal(14,2)").alias("avg_daily_customers"),
        rounded_ratio(as_decimal(F.col("_transactions")), F.col("_days"), "decimal(14,2)").alias("avg_daily_transactions"),
        "promo_days_count", "holiday_days_count", "open_days_count", "closed_days_count",
        "best_sales_day_date", F.col("best_sales_amount").cast("decimal(14,2)").alias("best_sales_amount"),
        "worst_sales_day_date", F.col("worst_sales_amount").cast("decimal(14,2)").alias("worst_sales_amount"),
    )


def monthly_measures(daily: DataFrame) -> DataFrame:
    """Monthly measures per (store_id, year, month) before growth."""
    monthly = daily.groupBy(
        "store_id", F.year("kpi_date").alias("year"), F.month("kpi_date").alias("month")
    ).agg(*_period_measures(), F.count_distinct(week_start(F.col("kpi_date"))).cast("int").alias("active_weeks_count"))
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return monthly.select(
        "store_id", "year", "month",
        F.date_format(first, "MMMM").alias("month_name"),
        F.dayofmonth(F.last_day(first)).alias("days_in_month"),
        F.col("_sales").cast("decimal(14,2)").alias("total_sales"),
        F.col("_customers").cast("bigint").alias("total_customers"),
        F.col("_transactions").cast("bigint").alias("total_transactions"),
        rounded_ratio(F.col("_sales"), F.col("_days"), "decimal(14,2)").alias("avg_daily_sales"),
        "promo_days_count", "holiday_days_count", "open_days_count", "closed_days_count",
        "active_weeks_count", "best_sales_day_date", "worst_sales_day_date",
    )


def add_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year growth over each store's month rows.

    Rows, not calendar: the earlier row is 1 (or 12) rows back in (year, month)
    order, so a gap shifts it. One window spec, so both lags share one sort.
    """
    w = Window.partitionBy("store_id").orderBy("year", "month")
    sales, customers = F.col("total_sales"), as_decimal(F.col("total_customers"))
    return monthly.select(
        *monthly.columns,
        growth_pct(sales, F.lag(sales, 1).over(w)).alias("mom_sales_growth_pct"),
        growth_pct(customers, F.lag(customers, 1).over(w)).alias("mom_customers_growth_pct"),
        growth_pct(sales, F.lag(sales, 12).over(w)).alias("yoy_sales_growth_pct"),
        growth_pct(customers, F.lag(customers, 12).over(w)).alias("yoy_customers_growth_pct"),
    )


def build_monthly_kpis(daily: DataFrame) -> DataFrame:
    return add_growth(monthly_measures(daily))


def date_window(df: DataFrame, column: str, start: dt.date | None = None, end: dt.date | None = None,
                store_id: int | None = None) -> DataFrame:
    """Optional inclusive date range and store filter (pushed down to the scan)."""
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(end))
    if store_id is not None:
        df = df.filter(F.col("store_id") == F.lit(store_id))
    return df


def daily_stats(daily: DataFrame) -> DataFrame:
    """Per-store statistics over the daily mart."""
    stats = daily.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if("is_store_open").alias("open_days"),
        F.count_if("is_promo_day").alias("promo_days"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_customers").alias("total_customers"),
        F.sum("avg_sales_per_transaction").alias("_apt_sum"),
        F.count("avg_sales_per_transaction").alias("_apt_n"),
        F.min("total_sales").alias("min_daily_sales"),
        F.max("total_sales").alias("max_daily_sales"),
    )
    return stats.select(
        "store_id", "total_days", "open_days", "promo_days",
        F.col("total_sales").cast("decimal(24,2)").alias("total_sales"),
        F.col("total_customers").cast("bigint").alias("total_customers"),
        rounded_ratio(F.col("_apt_sum"), F.col("_apt_n"), "decimal(12,2)").alias("avg_sales_per_transaction"),
        F.col("min_daily_sales").cast("decimal(14,2)").alias("min_daily_sales"),
        F.col("max_daily_sales").cast("decimal(14,2)").alias("max_daily_sales"),
    )


def daily_summary(daily: DataFrame) -> DataFrame:
    """One-row summary over selected daily rows; counts and sums are 0 when empty."""
    agg = daily.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.sum("total_sales").alias("_sales"),
        F.sum("total_customers").alias("_customers"),
        F.count_if("is_promo_day").alias("promo_days"),
        F.count_if(_is_holiday()).alias("holiday_days"),
    )
    return agg.select(
        "total_days",
        F.coalesce(F.col("_sales"), F.lit(0)).cast("decimal(24,2)").alias("total_sales"),
        F.coalesce(F.col("_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        rounded_ratio(F.col("_sales"), F.col("total_days"), "decimal(14,2)").alias("avg_daily_sales"),
        "promo_days", "holiday_days",
    )


def sales_summary(sales: DataFrame) -> DataFrame:
    """Per-store summary of operational rows; closed days count in the average."""
    agg = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("sales").alias("total_sales"),
        F.sum("customers").alias("total_customers"),
        F.count_if("is_open").alias("open_days"),
        F.count_if("promo").alias("promo_days"),
        F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
    )
    return agg.select(
        "store_id", "record_count",
        F.col("total_sales").cast("bigint").alias("total_sales"),
        F.col("total_customers").cast("bigint").alias("total_customers"),
        rounded_ratio(as_decimal(F.col("total_sales")), F.col("record_count"), "decimal(14,2)").alias("avg_daily_sales"),
        "open_days", "promo_days", "first_date", "last_date",
    )


def refresh_status(daily: DataFrame, weekly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Freshness per mart: rows, distinct stores and date span."""
    def one(name: str, df: DataFrame, day: Column) -> DataFrame:
        return df.agg(
            F.lit(name).alias("mart_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("store_id").alias("store_count"),
            F.min(day).alias("min_date"),
            F.max(day).alias("max_date"),
        )
    return (
        one("daily", daily, F.col("kpi_date"))
        .unionByName(one("weekly", weekly, F.col("week_start_date")))
        .unionByName(one("monthly", monthly, F.make_date("year", "month", F.lit(1))))
    )
