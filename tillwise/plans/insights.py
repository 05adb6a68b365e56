"""Report jobs over the sales history: unusual days, nearby competition and the demand plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baseline, insights
from tillwise.operators.quality import SALES_DATE_SPAN
from tillwise.plans import marts
from tillwise.plans.forecasting import PREPARED_SALES, baseline_ctes, prepared
from tillwise.plans.publication import money
from tillwise.plans.reference_sql import DAILY_KPI, NORMALIZED_STORES, half_away_growth, with_ctes
from tillwise.session import new_work_dir


def valid_history(history: DataFrame) -> DataFrame:
    """Rows dated within the span that the validation rules allow."""
    return history.filter(F.col("sales_date").between(*map(F.lit, SALES_DATE_SPAN)))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.sales_anomalies(marts.kpi_daily(spark, data_dir))


def competition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.competition_impact(marts.kpi_daily(spark, data_dir), marts.normalized_stores(spark, data_dir))


def demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan from baseline forecasts; the cleaned history is written once for forecasts and comparison."""
    path = new_work_dir(spark, "demand-history")
    baseline.eligible(valid_history(prepared(spark, data_dir))).select("store_id", "sales_date", "sales").write.parquet(path)
    history = spark.read.parquet(path)
    forecasts = baseline.forecast(*baseline.fit(history)).filter(~F.isnan("predicted_sales"))
    forecasts = forecasts.withColumn("predicted_sales", money(F.col("predicted_sales")))
    return insights.demand_plan(forecasts, history, marts.normalized_stores(spark, data_dir))


SALES_ANOMALIES_SQL = with_ctes(DAILY_KPI + """,
usual AS (
  SELECT *, median(total_sales::DOUBLE) OVER alike AS usual_sales, count(*) OVER alike AS days
  FROM daily_kpi WHERE is_store_open WINDOW alike AS (PARTITION BY store_id, day_of_week, is_promo_day)
),
spreads AS (
  SELECT *, median(abs(total_sales::DOUBLE - usual_sales)) OVER (PARTITION BY store_id, day_of_week, is_promo_day) AS spread FROM usual
)""", """
SELECT store_id, kpi_date, total_sales, usual_sales, spread, CASE WHEN total_sales > usual_sales THEN 'high' ELSE 'low' END AS direction
FROM spreads WHERE days >= 10 AND spread > 0 AND abs(total_sales::DOUBLE - usual_sales) > 5 * spread
""")


def _mean_sales(whose: str, months: str) -> str:
    """Mean sales of ``open_days`` rows of some stores in a span of months around an opening."""
    return f"""(SELECT avg(d.total_sales::DOUBLE) FROM open_days d WHERE {whose}
      AND date_trunc('month', d.kpi_date) BETWEEN o.opening_month + INTERVAL ({months.split()[0]}) MONTH AND o.opening_month + INTERVAL ({months.split()[1]}) MONTH)"""


_PEER = "d.quiet AND d.store_type IS NOT DISTINCT FROM o.store_type"
COMPETITION_IMPACT_SQL = with_ctes(DAILY_KPI + "," + NORMALIZED_STORES + f""",
known AS (
  SELECT store_id, store_type, competition_open_since_year AS y, competition_open_since_month AS m FROM normalized_stores
),
open_days AS (
  SELECT k.*, d.kpi_date, d.total_sales, NOT coalesce(k.y BETWEEN 2013 AND 2015 AND k.m IS NOT NULL, false) AS quiet
  FROM daily_kpi d JOIN known k USING (store_id) WHERE d.is_store_open
),
openings AS (
  SELECT store_id, store_type, make_date(y, m, 1) AS opening_month FROM known WHERE y * 12 + m BETWEEN 2013 * 12 + 7 AND 2015 * 12 + 6
),
means AS (
  SELECT store_id, opening_month, {_mean_sales('d.store_id = o.store_id', '-6 -1')} AS sales_before,
    {_mean_sales('d.store_id = o.store_id', '1 6')} AS sales_after,
    {_mean_sales(_PEER, '-6 -1')} AS peer_before, {_mean_sales(_PEER, '1 6')} AS peer_after
  FROM openings o
)""", """
SELECT *, ((nullif(sales_after, 0) / nullif(sales_before, 0)) / (nullif(peer_after, 0) / nullif(peer_before, 0)) - 1) * 100 AS impact_pct FROM means
""")

VALID_HISTORY = PREPARED_SALES + """,
valid_history AS (SELECT * FROM prepared_sales WHERE sales_date BETWEEN DATE '2013-01-01' AND DATE '2015-12-31'),
long_history AS (
  SELECT * FROM valid_history WHERE store_id IN (SELECT store_id FROM valid_history GROUP BY store_id HAVING count(*) >= 60)
)"""

DEMAND_PLAN_SQL = with_ctes(VALID_HISTORY + "," + baseline_ctes("long_history", 42, "b") + """,
planned AS (
  SELECT t.store_type, (f.forecast_date - (isodow(f.forecast_date) - 1)::INT)::DATE AS week_start, f.store_id,
    (200 * f.wsum + f.wn) // (2 * f.wn) AS cents, h.sales AS earlier
  FROM b_forecast f JOIN normalized_stores t USING (store_id)
  LEFT JOIN long_history h ON h.store_id = f.store_id AND h.sales_date = f.forecast_date - 364
  WHERE f.n > 0
),
weeks AS (
  SELECT store_type, week_start, count(DISTINCT store_id) AS stores, sum(cents) AS cents,
    coalesce(sum(cents) FILTER (WHERE earlier IS NOT NULL), 0) AS matched, coalesce(sum(earlier), 0) * 100 AS before
  FROM planned GROUP BY ALL
)""", f"""
SELECT store_type, week_start, stores, (cents / 100)::DECIMAL(24,2) AS forecast_sales, (matched / 100)::DECIMAL(24,2) AS matched_forecast,
  (before / 100)::DECIMAL(24,2) AS last_year_sales, {half_away_growth('matched', 'before')}::DECIMAL(14,2) AS growth_pct
FROM weeks
""")
