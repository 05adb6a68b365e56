"""Cleaning and KPI mart jobs over the landed sales and store feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import clean, kpis
from tillwise.plans.reference_sql import (
    DAILY_KPI, NORMALIZED_SALES, NORMALIZED_STORES, PERIOD_KPIS, half_up_avg, with_ctes,
)
from tillwise.session import new_work_dir
from tillwise.sources import tables


def normalized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_sales(tables.sales_feed(spark, data_dir))


def stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """``normalized_sales`` written once and read back, for jobs that go over them several times."""
    path = new_work_dir(spark, "cleaned-sales")
    normalized_sales(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def normalized_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_stores(tables.store_feed(spark, data_dir))


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_from_sales(normalized_sales(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sf, tf = tables.sales_feed(spark, data_dir), tables.store_feed(spark, data_dir)
    return clean.cleaning_summary(sf, tf, clean.normalize_sales(sf), clean.normalize_stores(tf))


def approx_store_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.approx_store_medians(tables.sales_feed(spark, data_dir))


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_mart(spark, data_dir)


def kpi_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.build_weekly_kpis(daily_mart(spark, data_dir))


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.build_monthly_kpis(daily_mart(spark, data_dir))


# Window of the daily KPI window report, both ends inclusive.
DAILY_WINDOW = (dt.date(2014, 11, 1), dt.date(2014, 12, 31))


def kpi_daily_window(spark: SparkSession, data_dir: str, start: dt.date = DAILY_WINDOW[0],
                     end: dt.date = DAILY_WINDOW[1], store_id: int | None = None) -> DataFrame:
    daily = kpis.date_window(daily_mart(spark, data_dir), "kpi_date", start, end, store_id)
    return daily.select("store_id", "kpi_date", "total_sales", "total_customers", "transactions", "is_store_open")


def kpi_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_stats(daily_mart(spark, data_dir))


# Period of the KPI summary report, both ends inclusive.
SUMMARY_PERIOD = (dt.date(2015, 1, 1), dt.date(2015, 3, 31))


def kpi_summary(spark: SparkSession, data_dir: str, start: dt.date = SUMMARY_PERIOD[0],
                end: dt.date = SUMMARY_PERIOD[1], store_ids: list[int] | None = None) -> DataFrame:
    daily = kpis.date_window(daily_mart(spark, data_dir), "kpi_date", start, end)
    if store_ids is not None:
        daily = daily.filter(F.col("store_id").isin(store_ids))
    return kpis.daily_summary(daily)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.sales_summary(normalized_sales(spark, data_dir))


def kpi_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_mart(spark, data_dir)
    return kpis.refresh_status(daily, kpis.build_weekly_kpis(daily), kpis.build_monthly_kpis(daily))


NORMALIZE_SALES_SQL = with_ctes(NORMALIZED_SALES, "SELECT * FROM normalized_sales")

NORMALIZE_STORES_SQL = with_ctes(NORMALIZED_STORES, "SELECT * FROM normalized_stores")

CLEANING_SUMMARY_SQL = with_ctes(NORMALIZED_SALES + "," + NORMALIZED_STORES, """
SELECT s.sales_rows_before, s2.sales_rows_after, s.sales_rows_before - s2.sales_rows_after AS sales_removed,
  s2.null_sales AS sales_null_sales_after, s2.null_customers AS sales_null_customers_after,
  t.store_rows_before, t2.store_rows_after, t.store_rows_before - t2.store_rows_after AS stores_removed,
  t2.with_competition AS stores_with_competition, t2.with_promo2 AS stores_with_promo2
FROM (SELECT count(*) AS sales_rows_before FROM sales_feed) s,
     (SELECT count(*) AS sales_rows_after, count(*) FILTER (WHERE sales IS NULL) AS null_sales,
             count(*) FILTER (WHERE customers IS NULL) AS null_customers FROM normalized_sales) s2,
     (SELECT count(*) AS store_rows_before FROM store_feed) t,
     (SELECT count(*) AS store_rows_after, count(*) FILTER (WHERE competition_distance <> 999999) AS with_competition,
             count(*) FILTER (WHERE promo2) AS with_promo2 FROM normalized_stores) t2
""")

KPI_DAILY_SQL = with_ctes(DAILY_KPI, "SELECT * FROM daily_kpi")

KPI_WEEKLY_SQL = with_ctes(PERIOD_KPIS, "SELECT * FROM weekly_kpi")

KPI_MONTHLY_SQL = with_ctes(PERIOD_KPIS, "SELECT * FROM monthly_kpi")

KPI_DAILY_WINDOW_SQL = with_ctes(DAILY_KPI, """
SELECT store_id, kpi_date, total_sales, total_customers, transactions, is_store_open FROM daily_kpi
WHERE kpi_date BETWEEN DATE '2014-11-01' AND DATE '2014-12-31'
""")

KPI_DAILY_STATS_SQL = with_ctes(DAILY_KPI, """
SELECT store_id, count(*) AS total_days, count(*) FILTER (WHERE is_store_open) AS open_days,
  count(*) FILTER (WHERE is_promo_day) AS promo_days, sum(total_sales)::DECIMAL(24,2) AS total_sales,
  sum(total_customers)::BIGINT AS total_customers,
  CASE WHEN count(avg_sales_per_transaction) > 0 THEN
    (((2 * sum(avg_sales_per_transaction * 100)::BIGINT + count(avg_sales_per_transaction))
      // (2 * count(avg_sales_per_transaction))) / 100.0)::DECIMAL(12,2) END AS avg_sales_per_transaction,
  min(total_sales)::DECIMAL(14,2) AS min_daily_sales, max(total_sales)::DECIMAL(14,2) AS max_daily_sales
FROM daily_kpi GROUP BY store_id
""")

KPI_SUMMARY_SQL = with_ctes(DAILY_KPI, f"""
SELECT count(*) AS total_days, coalesce(sum(total_sales), 0)::DECIMAL(24,2) AS total_sales,
  coalesce(sum(total_customers), 0)::BIGINT AS total_customers,
  CASE WHEN count(*) > 0 THEN {half_up_avg('sum(total_sales)::BIGINT', 'count(*)')}::DECIMAL(14,2) END AS avg_daily_sales,
  count(*) FILTER (WHERE is_promo_day) AS promo_days,
  count(*) FILTER (WHERE has_state_holiday OR has_school_holiday) AS holiday_days
FROM daily_kpi WHERE kpi_date BETWEEN DATE '2015-01-01' AND DATE '2015-03-31'
""")

SALES_SUMMARY_SQL = with_ctes(NORMALIZED_SALES, f"""
SELECT store_id, count(*) AS record_count, sum(sales)::BIGINT AS total_sales,
  sum(customers)::BIGINT AS total_customers,
  {half_up_avg('sum(sales)', 'count(*)')}::DECIMAL(14,2) AS avg_daily_sales,
  count(*) FILTER (WHERE is_open) AS open_days, count(*) FILTER (WHERE promo) AS promo_days,
  min(sales_date) AS first_date, max(sales_date) AS last_date
FROM normalized_sales GROUP BY store_id
""")

KPI_REFRESH_STATUS_SQL = with_ctes(PERIOD_KPIS, """
SELECT 'daily' AS mart_name, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       min(kpi_date) AS min_date, max(kpi_date) AS max_date FROM daily_kpi
UNION ALL
SELECT 'weekly', count(*), count(DISTINCT store_id), min(week_start_date), max(week_start_date) FROM weekly_kpi
UNION ALL
SELECT 'monthly', count(*), count(DISTINCT store_id), min(make_date(year, month, 1)), max(make_date(year, month, 1))
FROM monthly_kpi
""")
