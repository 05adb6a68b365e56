"""Access-scoped reads and comparative reports over the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numeric import rounded_ratio
from tillwise.operators import access, compare, kpis
from tillwise.plans import marts
from tillwise.plans.reference_sql import (
    DAILY_KPI, NORMALIZED_STORES, PERIOD_KPIS, half_away_growth, with_ctes,
)
from tillwise.sources import tables

YEAR_2015 = (dt.date(2015, 1, 1), dt.date(2015, 12, 31))


def _people(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.user_profiles(spark, data_dir), tables.store_access(spark, data_dir)


def stores_accessible(spark: SparkSession, data_dir: str) -> DataFrame:
    users, grants = _people(spark, data_dir)
    return access.accessible_stores(users, grants, marts.normalized_stores(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: visible store counts by type, mean competition distance, promo2 stores."""
    users, grants = _people(spark, data_dir)
    stores = marts.normalized_stores(spark, data_dir)
    per_store = stores.select(
        "store_id",
        *[(F.col("store_type") == t).cast("bigint").alias(f"type_{t.lower()}") for t in "ABCD"],
        F.col("competition_distance").cast("bigint").alias("_dist"),
        F.col("promo2").cast("bigint").alias("promo2_stores"),
    )
    sums = ["type_a", "type_b", "type_c", "type_d", "_dist", "promo2_stores"]
    totals = access.scoped_totals(users, grants, per_store.fillna(0, ["type_a", "type_b", "type_c", "type_d"]), sums)
    return totals.select(
        "user_id", F.col("store_count").cast("bigint").alias("total_stores"),
        *[F.col(c).cast("bigint").alias(c) for c in ("type_a", "type_b", "type_c", "type_d")],
        rounded_ratio(F.col("_dist").cast("decimal(30,0)"), F.col("store_count"), "decimal(14,2)").alias("avg_competition_distance"),
        F.col("promo2_stores").cast("bigint").alias("promo2_stores"),
    )


def sales_page(spark: SparkSession, data_dir: str) -> DataFrame:
    users, grants = _people(spark, data_dir)
    rows = kpis.date_window(marts.normalized_sales(spark, data_dir), "sales_date", *YEAR_2015)
    page = access.scoped_page(users, grants, rows, [F.col("sales_date").desc(), F.col("store_id").asc()], 51, 100)
    return page.select("user_id", F.col("row_pos").cast("int").alias("row_pos"), "store_id", "sales_date",
                       "day_of_week", "sales", "customers", "is_open", "promo")


def kpi_daily_page(spark: SparkSession, data_dir: str) -> DataFrame:
    users, grants = _people(spark, data_dir)
    rows = kpis.date_window(marts.daily_mart(spark, data_dir), "kpi_date", dt.date(2015, 6, 1), dt.date(2015, 12, 31))
    page = access.scoped_page(users, grants, rows, [F.col("kpi_date").desc(), F.col("store_id").asc()], 1, 30, True)
    return page.select("user_id", F.col("row_pos").cast("int").alias("row_pos"), "store_id", "kpi_date",
                       "total_sales", "total_customers", "total_count")


def kpi_weekly_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole weeks only: the week must start and end inside the range."""
    users, grants = _people(spark, data_dir)
    weekly = marts.kpi_weekly(spark, data_dir).filter(
        (F.col("week_start_date") >= F.lit(YEAR_2015[0])) & (F.col("week_end_date") <= F.lit(YEAR_2015[1])))
    page = access.scoped_page(users, grants, weekly, [F.col("week_start_date").desc(), F.col("store_id").asc()], 1, 52, True)
    return page.select("user_id", F.col("row_pos").cast("int").alias("row_pos"), "store_id", "week_start_date",
                       "total_sales", "total_count")


def kpi_monthly_page(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    users, grants = _people(spark, data_dir)
    monthly = marts.kpi_monthly(spark, data_dir).filter(F.col("year") == year)
    order = [F.col("year").desc(), F.col("month").desc(), F.col("store_id").asc()]
    page = access.scoped_page(users, grants, monthly, order, 1, 12, True)
    return page.select("user_id", F.col("row_pos").cast("int").alias("row_pos"), "store_id", "year", "month",
                       "total_sales", "total_count")


def kpi_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals over visible daily KPI rows; empty grant sets give zeros."""
    users, grants = _people(spark, data_dir)
    per_store = marts.daily_mart(spark, data_dir).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_days"), F.sum("total_sales").alias("total_sales"),
        F.sum("total_customers").alias("total_customers"), F.count_if("is_store_open").alias("open_days"))
    totals = access.scoped_totals(users, grants, per_store, ["total_days", "total_sales", "total_customers", "open_days"])
    return totals.select(
        "user_id", F.col("store_count").cast("bigint").alias("store_count"),
        F.col("total_days").cast("bigint"), F.col("total_sales").cast("decimal(24,2)"),
        F.col("total_customers").cast("bigint"), F.col("open_days").cast("bigint"))


def batch_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested stores (store 1 and every store id divisible by 3) intersected with readable ones."""
    users, grants = _people(spark, data_dir)
    readable = access.accessible_stores(users, grants, marts.normalized_stores(spark, data_dir))
    allowed = readable.filter((F.col("store_id") == 1) | (F.col("store_id") % 3 == 0)).select(
        "user_id", "store_id", F.lit(False).alias("denied"))
    denied = users.join(allowed, "user_id", "left_anti").select(
        "user_id", F.lit(None).cast("bigint").alias("store_id"), F.lit(True).alias("denied"))
    return allowed.unionByName(denied)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = marts.normalized_sales(spark, data_dir)
    daily = kpis.daily_from_sales(sales)
    registry = tables.model_registry(spark, data_dir)
    published = tables.forecast_results(spark, data_dir).filter(F.col("is_published")).join(
        registry.filter(F.col("is_active")).select("model_id"), "model_id", "left_semi")

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("object_name"), F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct("store_id").alias("store_count"))
    return (count("sales", sales).unionByName(count("kpi_daily", daily))
            .unionByName(count("kpi_weekly", kpis.build_weekly_kpis(daily)))
            .unionByName(count("kpi_monthly", kpis.build_monthly_kpis(daily)))
            .unionByName(count("published_forecasts", published)))


def type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.type_rollup(marts.kpi_monthly(spark, data_dir), marts.normalized_stores(spark, data_dir))


def store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = kpis.date_window(marts.daily_mart(spark, data_dir), "kpi_date", *YEAR_2015)
    return compare.store_comparison(daily, marts.normalized_stores(spark, data_dir))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.promo_uplift(marts.daily_mart(spark, data_dir))


def weekly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.weekly_yoy(marts.kpi_weekly(spark, data_dir))


def mart_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = marts.stored_sales(spark, data_dir)
    daily = kpis.daily_from_sales(sales)
    return compare.mart_consistency(sales, daily, kpis.build_weekly_kpis(daily), kpis.build_monthly_kpis(daily))


# Users with the stores they may read: admins every store of a given set, others their grants.
VISIBLE_GRANTS = """
member_grants AS (
  SELECT DISTINCT g.user_id, u.role, g.store_id FROM store_access g JOIN user_profiles u USING (user_id)
  WHERE u.role <> 'admin'
)"""

STORES_ACCESSIBLE_SQL = with_ctes(NORMALIZED_STORES + "," + VISIBLE_GRANTS, """
SELECT u.user_id, u.role, s.store_id FROM user_profiles u, normalized_stores s WHERE u.role = 'admin'
UNION ALL
SELECT user_id, role, store_id FROM member_grants WHERE store_id IN (SELECT store_id FROM normalized_stores)
""")

STORE_SUMMARY_SQL = with_ctes(NORMALIZED_STORES + "," + VISIBLE_GRANTS + """,
visible AS (
  SELECT u.user_id, s.* FROM user_profiles u, normalized_stores s WHERE u.role = 'admin'
  UNION ALL
  SELECT g.user_id, s.* FROM member_grants g JOIN normalized_stores s USING (store_id)
)""", """
SELECT u.user_id, count(v.store_id) AS total_stores,
  count(*) FILTER (WHERE v.store_type = 'A') AS type_a, count(*) FILTER (WHERE v.store_type = 'B') AS type_b,
  count(*) FILTER (WHERE v.store_type = 'C') AS type_c, count(*) FILTER (WHERE v.store_type = 'D') AS type_d,
  CASE WHEN count(v.store_id) > 0 THEN
    (((200 * sum(v.competition_distance) + count(v.store_id)) // (2 * count(v.store_id))) / 100.0)::DECIMAL(14,2) END
    AS avg_competition_distance,
  count(*) FILTER (WHERE v.promo2) AS promo2_stores
FROM user_profiles u LEFT JOIN visible v USING (user_id) GROUP BY u.user_id
""")


def _page_sql(rows_cte: str, order: str, first: int, last: int, cols: str, total: bool) -> str:
    total_col = ", count(*) OVER (PARTITION BY user_id) AS total_count" if total else ""
    return f"""
visible_rows AS (
  SELECT u.user_id, r.* FROM user_profiles u, {rows_cte} r WHERE u.role = 'admin'
  UNION ALL
  SELECT g.user_id, r.* FROM member_grants g JOIN {rows_cte} r USING (store_id)
),
paged AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {order}) AS row_pos{total_col} FROM visible_rows
)
SELECT user_id, row_pos::INT AS row_pos, {cols} FROM paged WHERE row_pos BETWEEN {first} AND {last}
"""


SALES_PAGE_SQL = "WITH " + (DAILY_KPI + "," + VISIBLE_GRANTS + """,
sales_2015 AS (SELECT * FROM normalized_sales WHERE sales_date BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'),"""
                            ).strip() + _page_sql("sales_2015", "sales_date DESC, store_id", 51, 100,
                                                  "store_id, sales_date, day_of_week, sales, customers, is_open, promo", False)

KPI_DAILY_PAGE_SQL = "WITH " + (DAILY_KPI + "," + VISIBLE_GRANTS + """,
daily_h2 AS (SELECT * FROM daily_kpi WHERE kpi_date BETWEEN DATE '2015-06-01' AND DATE '2015-12-31'),"""
                                ).strip() + _page_sql("daily_h2", "kpi_date DESC, store_id", 1, 30,
                                                      "store_id, kpi_date, total_sales, total_customers, total_count::BIGINT AS total_count", True)

KPI_WEEKLY_PAGE_SQL = "WITH " + (PERIOD_KPIS + "," + VISIBLE_GRANTS + """,
weeks_2015 AS (SELECT * FROM weekly_kpi WHERE week_start_date >= DATE '2015-01-01' AND week_end_date <= DATE '2015-12-31'),"""
                                 ).strip() + _page_sql("weeks_2015", "week_start_date DESC, store_id", 1, 52,
                                                       "store_id, week_start_date, total_sales, total_count::BIGINT AS total_count", True)

KPI_MONTHLY_PAGE_SQL = "WITH " + (PERIOD_KPIS + "," + VISIBLE_GRANTS + """,
months_2015 AS (SELECT * FROM monthly_kpi WHERE year = 2015),"""
                                  ).strip() + _page_sql("months_2015", "year DESC, month DESC, store_id", 1, 12,
                                                        "store_id, year, month, total_sales, total_count::BIGINT AS total_count", True)

KPI_SCOPED_SQL = with_ctes(DAILY_KPI + "," + VISIBLE_GRANTS + """,
visible AS (
  SELECT u.user_id, d.* FROM user_profiles u, daily_kpi d WHERE u.role = 'admin'
  UNION ALL
  SELECT g.user_id, d.* FROM member_grants g JOIN daily_kpi d USING (store_id)
)""", """
SELECT u.user_id, count(DISTINCT v.store_id) AS store_count, count(v.store_id) AS total_days,
  coalesce(sum(v.total_sales), 0)::DECIMAL(24,2) AS total_sales, coalesce(sum(v.total_customers), 0)::BIGINT AS total_customers,
  count(*) FILTER (WHERE v.is_store_open) AS open_days
FROM user_profiles u LEFT JOIN visible v USING (user_id) GROUP BY u.user_id
""")

BATCH_SCOPE_SQL = with_ctes(NORMALIZED_STORES + "," + VISIBLE_GRANTS + """,
readable AS (
  SELECT u.user_id, s.store_id FROM user_profiles u, normalized_stores s WHERE u.role = 'admin'
  UNION ALL
  SELECT user_id, store_id FROM member_grants WHERE store_id IN (SELECT store_id FROM normalized_stores)
),
allowed AS (SELECT user_id, store_id FROM readable WHERE store_id = 1 OR store_id % 3 = 0)""", """
SELECT user_id, store_id, false AS denied FROM allowed
UNION ALL
SELECT user_id, NULL::BIGINT, true FROM user_profiles WHERE user_id NOT IN (SELECT user_id FROM allowed)
""")

ROW_COUNTS_SQL = with_ctes(PERIOD_KPIS, """
SELECT 'sales' AS object_name, count(*) AS row_count, count(DISTINCT store_id) AS store_count FROM normalized_sales
UNION ALL SELECT 'kpi_daily', count(*), count(DISTINCT store_id) FROM daily_kpi
UNION ALL SELECT 'kpi_weekly', count(*), count(DISTINCT store_id) FROM weekly_kpi
UNION ALL SELECT 'kpi_monthly', count(*), count(DISTINCT store_id) FROM monthly_kpi
UNION ALL SELECT 'published_forecasts', count(*), count(DISTINCT store_id) FROM forecast_results
  WHERE is_published AND model_id IN (SELECT model_id FROM model_registry WHERE is_active)
""")

TYPE_ROLLUP_SQL = with_ctes(PERIOD_KPIS + "," + NORMALIZED_STORES, """
SELECT year, month, CASE grouping(store_type, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'type' ELSE 'all' END AS level,
  store_type, store_id, count(*) AS store_count, sum(total_sales)::DECIMAL(24,2) AS total_sales,
  sum(total_customers)::BIGINT AS total_customers
FROM monthly_kpi JOIN normalized_stores USING (store_id)
GROUP BY GROUPING SETS ((year, month, store_type, store_id), (year, month, store_type), (year, month))
""")

STORE_COMPARISON_SQL = with_ctes(DAILY_KPI + "," + NORMALIZED_STORES + """,
totals AS (
  SELECT store_id, store_type, sum(total_sales)::BIGINT AS total FROM daily_kpi JOIN normalized_stores USING (store_id)
  WHERE kpi_date BETWEEN DATE '2015-01-01' AND DATE '2015-12-31' GROUP BY store_id, store_type
)""", """
SELECT store_id, store_type, total::DECIMAL(24,2) AS total_sales,
  (SELECT 1 + count(*) FROM totals b WHERE b.total > a.total)::INT AS overall_rank,
  (SELECT 1 + count(*) FROM totals b WHERE b.store_type IS NOT DISTINCT FROM a.store_type AND b.total > a.total)::INT AS type_rank,
  CASE WHEN n_type > 1 THEN (((20000 * lower_n + (n_type - 1)) // (2 * (n_type - 1))) / 100.0)::DECIMAL(5,2)
       ELSE 0::DECIMAL(5,2) END AS type_percentile
FROM (SELECT a.*,
        (SELECT count(*) FROM totals b WHERE b.store_type IS NOT DISTINCT FROM a.store_type AND b.total < a.total) AS lower_n,
        (SELECT count(*) FROM totals b WHERE b.store_type IS NOT DISTINCT FROM a.store_type) AS n_type
      FROM totals a) a
""")


def _uplift_sql(s_on: str, n_on: str, s_off: str, n_off: str) -> str:
    num = f"(({s_on}) * ({n_off}) - ({s_off}) * ({n_on})) * 10000"
    den = f"(({s_off}) * ({n_on}))"
    return (f"CASE WHEN ({n_on}) > 0 AND ({n_off}) > 0 AND ({s_off}) > 0 THEN "
            f"(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) / 100.0)::DOUBLE END")


PROMO_UPLIFT_SQL = with_ctes(DAILY_KPI + """,
m AS (
  SELECT store_id, year(kpi_date)::INT AS year, month(kpi_date)::INT AS month,
    count(*) FILTER (WHERE is_promo_day) AS promo_days,
    coalesce(sum(total_sales::HUGEINT) FILTER (WHERE is_promo_day), 0) AS sp,
    count(*) FILTER (WHERE NOT is_promo_day) AS np,
    coalesce(sum(total_sales::HUGEINT) FILTER (WHERE NOT is_promo_day), 0) AS snp,
    count(*) FILTER (WHERE has_state_holiday OR has_school_holiday) AS holiday_days,
    coalesce(sum(total_sales::HUGEINT) FILTER (WHERE has_state_holiday OR has_school_holiday), 0) AS sh,
    count(*) FILTER (WHERE NOT (has_state_holiday OR has_school_holiday)) AS nh,
    coalesce(sum(total_sales::HUGEINT) FILTER (WHERE NOT (has_state_holiday OR has_school_holiday)), 0) AS snh
  FROM daily_kpi WHERE is_store_open GROUP BY ALL
)""", f"""
SELECT store_id, year, month, promo_days, holiday_days,
  {_uplift_sql('sp', 'promo_days', 'snp', 'np')} AS promo_uplift_pct,
  {_uplift_sql('sh', 'holiday_days', 'snh', 'nh')} AS holiday_effect_pct
FROM m
""")

WEEKLY_YOY_SQL = with_ctes(PERIOD_KPIS, f"""
SELECT w.store_id, w.year, w.iso_week, w.total_sales, p.total_sales AS prev_total_sales,
  {half_away_growth('w.total_sales::BIGINT', 'p.total_sales::BIGINT')} AS yoy_sales_growth_pct,
  {half_away_growth('w.total_customers', 'p.total_customers')} AS yoy_customers_growth_pct
FROM weekly_kpi w LEFT JOIN weekly_kpi p ON p.store_id = w.store_id AND p.iso_week = w.iso_week AND p.year = w.year - 1
""")

MART_CONSISTENCY_SQL = with_ctes(PERIOD_KPIS, """
SELECT 'daily_total' AS check_name, count(*) AS checked,
  count(*) FILTER (WHERE d.total_sales IS DISTINCT FROM (SELECT sum(sales) FROM normalized_sales s
                   WHERE s.store_id = d.store_id AND s.sales_date = d.kpi_date)) AS mismatches FROM daily_kpi d
UNION ALL
SELECT 'weekly_total', count(*), count(*) FILTER (WHERE w.total_sales IS DISTINCT FROM (SELECT sum(total_sales) FROM daily_kpi d
  WHERE d.store_id = w.store_id AND d.kpi_date BETWEEN w.week_start_date AND w.week_end_date)) FROM weekly_kpi w
UNION ALL
SELECT 'monthly_total', count(*), count(*) FILTER (WHERE m.total_sales IS DISTINCT FROM (SELECT sum(total_sales) FROM daily_kpi d
  WHERE d.store_id = m.store_id AND year(d.kpi_date) = m.year AND month(d.kpi_date) = m.month)) FROM monthly_kpi m
UNION ALL
SELECT 'week_bounds', count(*), count(*) FILTER (WHERE week_end_date <> week_start_date + 6 OR isodow(week_start_date) <> 1)
FROM weekly_kpi
UNION ALL
SELECT 'best_ge_worst', count(*) FILTER (WHERE best_sales_amount IS NOT NULL AND worst_sales_amount IS NOT NULL),
  count(*) FILTER (WHERE best_sales_amount < worst_sales_amount) FROM weekly_kpi
""")
