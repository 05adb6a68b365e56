"""Delivery jobs: issue counts per day and store system, restated sales figures, missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import deliveries
from tillwise.plans.forecasting import PREPARED_SALES_SQL, prepared
from tillwise.plans.quality_jobs import ALL_ISSUES, all_issue_hits
from tillwise.plans.reference_sql import CLEAN_SALES_ROWS, with_ctes
from tillwise.sources import tables


def store_issues_by_delivery_day(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, stores = tables.sales_feed(spark, data_dir), tables.store_feed(spark, data_dir)
    return deliveries.issues_by_delivery_day(sales, stores, all_issue_hits(sales, stores))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.restatements(tables.sales_feed(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.missing_days(prepared(spark, data_dir))


STORE_ISSUES_BY_DELIVERY_DAY_SQL = with_ctes(ALL_ISSUES + """,
counted AS (
  SELECT 'sales' AS table_name, src_file, received_at, 1 AS r,
    (bad IS NOT NULL OR (Store IS NOT NULL AND Store NOT IN (SELECT Store FROM store_feed WHERE Store IS NOT NULL)))::INT AS er,
    0 AS e, 0 AS w
  FROM sales_checked LEFT JOIN (SELECT DISTINCT src_file, src_line, rn, 1 AS bad FROM sales_issue_rows WHERE severity = 'error')
    USING (src_file, src_line, rn)
  UNION ALL
  SELECT 'stores', src_file, received_at, 1, (bad IS NOT NULL)::INT, 0, 0
  FROM stores_checked LEFT JOIN (SELECT DISTINCT src_file, src_line, rn, 1 AS bad FROM store_issue_rows WHERE severity = 'error')
    USING (src_file, src_line, rn)
  UNION ALL
  SELECT table_name, src_file, received_at, 0, 0, (severity = 'error')::INT, (severity = 'warning')::INT FROM all_issues
)""", """
SELECT table_name, received_at::DATE AS delivery_day,
  regexp_replace(regexp_extract(src_file, '(?s)^(.*)/', 1), '(^|/)[0-9]{8}$', '') AS store_system,
  sum(r)::BIGINT AS rows_read, sum(er)::BIGINT AS error_rows, sum(e)::BIGINT AS error_count, sum(w)::BIGINT AS warning_count
FROM counted GROUP BY ALL
""")

KPI_RESTATEMENTS_SQL = with_ctes(CLEAN_SALES_ROWS + """,
figures AS (
  SELECT store_id, sales_date,
    last(sales ORDER BY received_at, src_file, src_line) FILTER (received_at::DATE < sales_date + 2) AS published_sales,
    last(sales ORDER BY received_at, src_file, src_line) AS current_sales
  FROM clean_rows WHERE sales IS NOT NULL GROUP BY ALL
)""", """
SELECT store_id, sales_date, CASE WHEN published_sales IS NULL THEN 'late' ELSE 'corrected' END AS change_type,
  published_sales, current_sales, current_sales - coalesce(published_sales, 0) AS sales_change
FROM figures WHERE published_sales IS DISTINCT FROM current_sales
""")

# Lists every calendar day and numbers the missing ones; days of one run share the difference to their number.
DELIVERY_GAPS_SQL = f"""
WITH input AS (
  SELECT store_id, sales_date FROM ({PREPARED_SALES_SQL}) WHERE sales_date BETWEEN DATE '2013-01-01' AND DATE '2015-12-31'
),
calendar AS (
  SELECT store_id, unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS day FROM input GROUP BY store_id
),
missing AS (
  SELECT store_id, day, (day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INT)::DATE AS run
  FROM calendar c WHERE NOT EXISTS (SELECT 1 FROM input i WHERE i.store_id = c.store_id AND i.sales_date = c.day)
)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days FROM missing GROUP BY store_id, run
"""
