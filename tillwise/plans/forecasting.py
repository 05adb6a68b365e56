"""Forecasting jobs: features, sufficiency, baseline forecasts and backtests,
forecast scoring, model selection and forecast reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import access, baseline, evaluate, features
from tillwise.plans import marts
from tillwise.plans.reads import batch_scope
from tillwise.plans.reference_sql import NORMALIZED_SALES, NORMALIZED_STORES, with_ctes
from tillwise.sources import tables

EVALUATION_WINDOW = (dt.date(2014, 1, 1), dt.date(2015, 12, 31))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.prepared_sales(marts.normalized_sales(spark, data_dir), marts.normalized_stores(spark, data_dir))


def prepared_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir)


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.seasonal_features(prepared(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(prepared(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_features(prepared(spark, data_dir))


def additive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.additive_features(prepared(spark, data_dir))


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tree_features(prepared(spark, data_dir))


def data_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.data_sufficiency(prepared(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_summary(prepared(spark, data_dir))


def low_data_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.low_data_warnings(prepared(spark, data_dir))


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.baseline_forecast(prepared(spark, data_dir))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.backtest(prepared(spark, data_dir))


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.backtest_summary(baseline.backtest(prepared(spark, data_dir)))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.forecast_accuracy(tables.forecast_results(spark, data_dir), marts.normalized_sales(spark, data_dir))


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.forecast_drift(tables.forecast_results(spark, data_dir), marts.normalized_sales(spark, data_dir))


def evaluate_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.evaluate_all_models(tables.forecast_results(spark, data_dir), tables.model_registry(spark, data_dir),
                                        marts.normalized_sales(spark, data_dir), *EVALUATION_WINDOW)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.compare_models(evaluate_all_models(spark, data_dir))


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.evaluation_summary(tables.model_evaluations(spark, data_dir), tables.model_registry(spark, data_dir))


def rank_models(spark: SparkSession, data_dir: str, metric: str = "mape") -> DataFrame:
    return evaluate.rank_models(tables.model_evaluations(spark, data_dir), metric)


def select_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.select_active_model(tables.model_evaluations(spark, data_dir), tables.model_registry(spark, data_dir))


def fallback_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.fallback_flags(tables.model_evaluations(spark, data_dir))


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.active_models(tables.model_registry(spark, data_dir))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.latest_evaluations(tables.model_evaluations(spark, data_dir), tables.model_registry(spark, data_dir))


def published_forecast_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.published_pages(tables.forecast_results(spark, data_dir), tables.model_registry(spark, data_dir),
                                    tables.model_evaluations(spark, data_dir))


def forecast_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.forecast_constraint_violations(tables.forecast_results(spark, data_dir),
                                                   tables.model_registry(spark, data_dir))


def store_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active low-data warnings of the stores each user may read."""
    users, grants = tables.user_profiles(spark, data_dir), tables.store_access(spark, data_dir)
    readable = access.accessible_stores(users, grants, marts.normalized_stores(spark, data_dir))
    warnings = baseline.low_data_warnings(prepared(spark, data_dir)).filter(F.col("is_active"))
    return readable.join(warnings, "store_id").select("user_id", "store_id", "warning_type", "days_of_history")


def batch_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published forecast pages of each user's requested and readable stores, warnings attached."""
    allowed = batch_scope(spark, data_dir).filter(~F.col("denied")).select("user_id", "store_id")
    pages = published_forecast_page(spark, data_dir)
    warned = baseline.low_data_warnings(prepared(spark, data_dir)).filter(F.col("is_active")).select(
        "store_id", F.lit(True).alias("_warned"))
    return allowed.join(pages, "store_id").join(warned, "store_id", "left").select(
        "user_id", "store_id", "row_pos", "model_id", "forecast_date", "predicted_sales",
        F.coalesce("_warned", F.lit(False)).alias("has_warning"))


PREPARED_SALES = NORMALIZED_SALES + "," + NORMALIZED_STORES + """,
prepared_sales AS (
  SELECT s.store_id, s.sales_date, s.sales, s.customers, s.is_open, s.promo, s.state_holiday, s.school_holiday,
         t.store_type, t.assortment, t.competition_distance, t.promo2
  FROM normalized_sales s JOIN normalized_stores t USING (store_id)
)"""

_LAGS = """lag(sales, 1) OVER w AS lag_1, lag(sales, 7) OVER w AS lag_7, lag(sales, 14) OVER w AS lag_14,
  lag(sales, 28) OVER w AS lag_28"""
_ROLLS = """avg(sales) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7,
  avg(sales) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS rolling_mean_28"""

FEATURE_FRAMES = PREPARED_SALES + f""",
tree_all AS (
  SELECT store_id, sales_date, sales, customers, is_open, (isodow(sales_date) - 1)::INT AS weekday,
    month(sales_date)::INT AS month,
    (CASE store_type WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3 END)::INT AS store_type_code,
    (CASE assortment WHEN 'a' THEN 0 WHEN 'b' THEN 1 WHEN 'c' THEN 2 END)::INT AS assortment_code,
    CASE WHEN max(competition_distance) OVER (PARTITION BY store_id) > 0
         THEN competition_distance / max(competition_distance) OVER (PARTITION BY store_id) ELSE 0.0 END
      AS competition_distance_norm,
    promo::INT AS promo, school_holiday::INT AS school_holiday, (state_holiday <> '0')::INT AS state_holiday,
    {_ROLLS}, {_LAGS}
  FROM prepared_sales WINDOW w AS (PARTITION BY store_id ORDER BY sales_date)
),
tree_frame AS (SELECT * EXCLUDE (is_open) FROM tree_all WHERE is_open AND sales > 0),
additive_frame AS (
  SELECT store_id, sales_date AS ds, sales::DOUBLE AS y, promo::INT AS promo, school_holiday::INT AS school_holiday,
         (state_holiday <> '0')::INT AS state_holiday
  FROM prepared_sales WHERE sales > 0
),
sufficiency AS (
  SELECT *, CASE WHEN status = 'ok' THEN NULL ELSE status END AS warning_type FROM (
    SELECT *, CASE WHEN days_of_history < 90 THEN 'insufficient_history'
                   WHEN positive_days / days_of_history < 0.5 THEN 'sparse_data'
                   WHEN days_of_history > 30 AND cv > 2 THEN 'high_variance' ELSE 'ok' END AS status
    FROM (SELECT *, CASE WHEN mean_sales = 0 THEN 0.0 ELSE std_sales / mean_sales END AS cv FROM (
      SELECT store_id, count(*) AS days_of_history, count(*) FILTER (WHERE sales > 0) AS positive_days,
             avg(sales::DOUBLE) AS mean_sales, stddev_samp(sales::DOUBLE) AS std_sales
      FROM prepared_sales GROUP BY store_id)))
)"""

PREPARED_SALES_SQL = with_ctes(PREPARED_SALES, "SELECT * FROM prepared_sales")

SEASONAL_FEATURES_SQL = with_ctes(PREPARED_SALES, """
SELECT store_id, sales_date, year(sales_date)::INT AS year, month(sales_date)::INT AS month,
  (isodow(sales_date) - 1)::INT AS weekday, day(sales_date)::INT AS day_of_month, dayofyear(sales_date)::INT AS day_of_year,
  week(sales_date)::INT AS iso_week, (isodow(sales_date) - 1 >= 5)::INT AS is_weekend,
  (day(sales_date) <= 3)::INT AS is_month_start, (day(sales_date) >= 28)::INT AS is_month_end,
  sin(2 * pi() * month(sales_date) / 12) AS month_sin, cos(2 * pi() * month(sales_date) / 12) AS month_cos,
  sin(2 * pi() * (isodow(sales_date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(sales_date) - 1) / 7) AS dow_cos
FROM prepared_sales
""")

LAG_FEATURES_SQL = with_ctes(PREPARED_SALES, f"""
SELECT store_id, sales_date, sales, {_LAGS} FROM prepared_sales WINDOW w AS (PARTITION BY store_id ORDER BY sales_date)
""")

ROLLING_FEATURES_SQL = with_ctes(PREPARED_SALES, f"""
SELECT store_id, sales_date, {_ROLLS} FROM prepared_sales WINDOW w AS (PARTITION BY store_id ORDER BY sales_date)
""")

ADDITIVE_FEATURES_SQL = with_ctes(FEATURE_FRAMES, "SELECT * FROM additive_frame")

TREE_FEATURES_SQL = with_ctes(FEATURE_FRAMES, "SELECT * FROM tree_frame")

DATA_SUFFICIENCY_SQL = with_ctes(FEATURE_FRAMES, """
SELECT store_id, days_of_history, positive_days, mean_sales, std_sales, cv, status, warning_type FROM sufficiency
""")

FEATURE_SUMMARY_SQL = with_ctes(FEATURE_FRAMES, """
SELECT s.store_id, s.status, s.days_of_history,
  CASE WHEN s.status = 'ok' THEN (SELECT count(*) FROM additive_frame a WHERE a.store_id = s.store_id) END AS additive_rows,
  CASE WHEN s.status = 'ok' THEN (SELECT count(*) FROM tree_frame t WHERE t.store_id = s.store_id) END AS tree_rows,
  s.warning_type
FROM sufficiency s
""")

LOW_DATA_WARNINGS_SQL = with_ctes(PREPARED_SALES, """
SELECT store_id, 'insufficient_history' AS warning_type, count(*) AS days_of_history, true AS is_active,
  'Store has ' || count(*) || ' days of history; at least 60 are needed to publish a forecast' AS warning_message
FROM prepared_sales GROUP BY store_id HAVING count(*) < 60
""")


def baseline_ctes(history: str, horizon: int, prefix: str) -> str:
    """Reference baseline fit and forecast over a history CTE (columns store_id, sales_date, sales)."""
    return f"""
{prefix}_level AS (
  SELECT store_id, coalesce(avg(sales::DOUBLE) FILTER (WHERE sales > 0), 'NaN'::DOUBLE) AS mean,
    sum(sales) FILTER (WHERE sales > 0) AS psum,
    coalesce(stddev_samp(sales::DOUBLE) FILTER (WHERE sales > 0), 'NaN'::DOUBLE) AS std,
    count(*) FILTER (WHERE sales > 0) AS n, max(sales_date) AS last_date
  FROM {history} GROUP BY store_id
),
{prefix}_weekday AS (
  SELECT store_id, isodow(sales_date) AS dow, avg(sales::DOUBLE) AS wmean, sum(sales) AS wsum, count(*) AS wn
  FROM {history} GROUP BY ALL
),
{prefix}_forecast AS (
  SELECT l.store_id, (l.last_date + h.i::INT)::DATE AS forecast_date,
    CASE WHEN l.n = 0 THEN 'NaN'::DOUBLE ELSE greatest(coalesce(w.wmean, l.mean), 0.0) END AS predicted_sales,
    l.std * 1.96 / sqrt(l.n::DOUBLE) AS margin,
    coalesce(w.wsum, l.psum) AS wsum, coalesce(w.wn, l.n) AS wn, l.n
  FROM {prefix}_level l CROSS JOIN range(1, {horizon + 1}) h(i)
  LEFT JOIN {prefix}_weekday w ON w.store_id = l.store_id AND w.dow = isodow((l.last_date + h.i::INT)::DATE)
)"""


ELIGIBLE = PREPARED_SALES + """,
eligible AS (
  SELECT * FROM prepared_sales WHERE store_id IN (SELECT store_id FROM prepared_sales GROUP BY store_id HAVING count(*) >= 60)
)"""

BASELINE_FORECAST_SQL = with_ctes(ELIGIBLE + "," + baseline_ctes("eligible", 42, "b"), """
SELECT store_id, forecast_date, predicted_sales, greatest(predicted_sales - margin, 0.0) AS lower_bound,
  predicted_sales + margin AS upper_bound, 95.0::DOUBLE AS confidence_level
FROM b_forecast
""")

BACKTEST = ELIGIBLE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sales_date DESC) AS pos FROM eligible),
train AS (SELECT * FROM ranked WHERE pos > 14),
holdout AS (SELECT * FROM ranked WHERE pos <= 14),""" + baseline_ctes("train", 14, "t") + """,
backtest AS (
  SELECT h.store_id, min(h.sales_date) AS holdout_start, max(h.sales_date) AS holdout_end,
    count(f.predicted_sales) AS matched_days,
    CASE WHEN count(f.predicted_sales) = 0 THEN 'NaN'::DOUBLE
         ELSE avg(abs(h.sales - f.predicted_sales) / greatest(h.sales, 1.0)) * 100 END AS mape,
    CASE WHEN count(f.predicted_sales) = 0 THEN 'NaN'::DOUBLE
         ELSE sqrt(avg((h.sales - f.predicted_sales) ^ 2)) END AS rmse,
    CASE WHEN count(f.predicted_sales) = 0 THEN 'NaN'::DOUBLE ELSE avg(abs(h.sales - f.predicted_sales)) END AS mae
  FROM holdout h LEFT JOIN t_forecast f ON f.store_id = h.store_id AND f.forecast_date = h.sales_date
  GROUP BY h.store_id
)"""

BASELINE_BACKTEST_SQL = with_ctes(BACKTEST, "SELECT * FROM backtest")

BACKTEST_METRICS_SQL = with_ctes(BACKTEST, """
SELECT count(*) AS stores_evaluated,
  coalesce(avg(mape) FILTER (WHERE NOT (NOT isfinite(mape) AND NOT isinf(mape))), 'NaN'::DOUBLE) AS mape,
  coalesce(avg(rmse) FILTER (WHERE NOT (NOT isfinite(rmse) AND NOT isinf(rmse))), 'NaN'::DOUBLE) AS rmse,
  coalesce(avg(mae) FILTER (WHERE NOT (NOT isfinite(mae) AND NOT isinf(mae))), 'NaN'::DOUBLE) AS mae
FROM backtest
""")


def _score_sql(keys: str, count_name: str, source: str) -> str:
    return f"""
SELECT {keys}, count(a) AS {count_name},
  CASE WHEN count(a) = 0 THEN 'NaN'::DOUBLE WHEN count(a) FILTER (WHERE a > 0) = 0 THEN 'Infinity'::DOUBLE
       ELSE avg(abs(a - p) / a) FILTER (WHERE a > 0) * 100 END AS mape,
  CASE WHEN count(a) = 0 THEN 'NaN'::DOUBLE ELSE sqrt(avg((a - p) ^ 2) FILTER (WHERE a IS NOT NULL)) END AS rmse,
  CASE WHEN count(a) = 0 THEN 'NaN'::DOUBLE ELSE avg(abs(a - p)) FILTER (WHERE a IS NOT NULL) END AS mae
FROM {source} GROUP BY {keys}
"""


FORECAST_ACCURACY_SQL = with_ctes(NORMALIZED_SALES + """,
joined AS (
  SELECT f.model_id, f.store_id, s.sales::DOUBLE AS a, f.predicted_sales::DOUBLE AS p
  FROM forecast_results f LEFT JOIN normalized_sales s ON s.store_id = f.store_id AND s.sales_date = f.forecast_date
)""", _score_sql("model_id, store_id", "matched_days", "joined"))

FORECAST_DRIFT_SQL = with_ctes(NORMALIZED_SALES + """,
joined AS (
  SELECT f.model_id, ((f.forecast_date - min(f.forecast_date) OVER (PARTITION BY f.model_id, f.store_id)) // 7 + 1)::INT
           AS horizon_week,
         s.sales::DOUBLE AS a, f.predicted_sales::DOUBLE AS p
  FROM forecast_results f LEFT JOIN normalized_sales s ON s.store_id = f.store_id AND s.sales_date = f.forecast_date
)""", _score_sql("model_id, horizon_week", "matched_rows", "joined").replace(
    "SELECT model_id, horizon_week, count(a)", "SELECT model_id, horizon_week, count(*) AS forecast_rows, count(a)"))

EVALUATED_MODELS = NORMALIZED_SALES + """,
typed AS (
  SELECT r.model_type, s.sales::DOUBLE AS a, f.predicted_sales::DOUBLE AS p
  FROM forecast_results f JOIN model_registry r USING (model_id)
  LEFT JOIN normalized_sales s ON s.store_id = f.store_id AND s.sales_date = f.forecast_date
  WHERE f.forecast_date BETWEEN DATE '2014-01-01' AND DATE '2015-12-31'
),
evaluated AS (""" + _score_sql("model_type", "matched_rows", "typed") + ")"

EVALUATE_ALL_MODELS_SQL = with_ctes(EVALUATED_MODELS, "SELECT * FROM evaluated")

COMPARE_MODELS_SQL = with_ctes(EVALUATED_MODELS + """,
long AS (UNPIVOT evaluated ON mape, rmse, mae INTO NAME metric VALUE value)""", """
SELECT metric, first(model_type ORDER BY value, model_type) AS best_model_type, min(value) AS best_value
FROM long WHERE NOT (NOT isfinite(value) AND NOT isinf(value)) GROUP BY metric
""")

EVALUATION_SUMMARY_SQL = """
SELECT r.model_type, count(*) AS evaluations,
  avg(e.mape) FILTER (WHERE NOT (NOT isfinite(e.mape) AND NOT isinf(e.mape))) AS avg_mape, avg(e.rmse) FILTER (WHERE NOT (NOT isfinite(e.rmse) AND NOT isinf(e.rmse))) AS avg_rmse,
  avg(e.mae) FILTER (WHERE NOT (NOT isfinite(e.mae) AND NOT isinf(e.mae))) AS avg_mae, min(e.mape) FILTER (WHERE NOT (NOT isfinite(e.mape) AND NOT isinf(e.mape))) AS min_mape
FROM model_evaluations e JOIN model_registry r USING (model_id) GROUP BY r.model_type
"""

RANK_MODELS_SQL = """
SELECT evaluation_id, model_id, store_id, mape, row_number() OVER (ORDER BY mape, evaluation_id) AS position
FROM model_evaluations WHERE mape IS NOT NULL AND NOT (NOT isfinite(mape) AND NOT isinf(mape))
"""

FALLBACK_FLAGS_SQL = """
SELECT evaluation_id, mape, coalesce(NOT (NOT isfinite(mape) AND NOT isinf(mape)) AND mape < 15, false) AS acceptable,
  coalesce(NOT (NOT isfinite(mape) AND NOT isinf(mape)) AND mape > 15, false) AS use_fallback
FROM model_evaluations
"""

SELECT_ACTIVE_MODEL_SQL = """
WITH per_type AS (
  SELECT e.store_id, r.model_type, count(*) AS n, avg(e.mape) FILTER (WHERE NOT (NOT isfinite(e.mape) AND NOT isinf(e.mape))) AS m
  FROM model_evaluations e JOIN model_registry r USING (model_id) GROUP BY ALL
),
per_store AS (
  SELECT store_id, sum(n) AS n, count(m) AS known,
    max(m) FILTER (WHERE model_type = 'xgboost') AS pref,
    first(model_type ORDER BY m, model_type) FILTER (WHERE m < 15) AS best_type,
    min(m) FILTER (WHERE m < 15) AS best,
    max(m) FILTER (WHERE model_type = 'baseline') AS fb
  FROM per_type GROUP BY store_id
)
SELECT store_id,
  CASE WHEN n < 1 OR known = 0 THEN 'baseline' WHEN pref < 15 THEN 'xgboost'
       WHEN best_type IS NOT NULL THEN best_type ELSE 'baseline' END AS selected_model_type,
  CASE WHEN n < 1 OR known = 0 THEN fb WHEN pref < 15 THEN pref WHEN best_type IS NOT NULL THEN best ELSE fb END AS selected_mape,
  (n < 1 OR known = 0 OR (coalesce(pref < 15, false) = false AND best_type IS NULL)) AS used_fallback
FROM per_store
"""

ACTIVE_MODEL_SQL = """
SELECT model_type, first(model_id ORDER BY published_at DESC, model_id) AS model_id,
  first(model_name ORDER BY published_at DESC, model_id) AS model_name,
  first(version ORDER BY published_at DESC, model_id) AS version, max(published_at) AS published_at
FROM model_registry WHERE is_active GROUP BY model_type
"""

LATEST_EVALUATIONS = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, row_number() OVER (PARTITION BY model_id ORDER BY evaluation_date DESC, evaluation_id) AS rn
    FROM model_evaluations e WHERE model_id IN (SELECT model_id FROM model_registry)) WHERE rn = 1
)"""

MODEL_ACCURACY_SQL = with_ctes(LATEST_EVALUATIONS, """
SELECT model_id, evaluation_id, evaluation_period_start, evaluation_period_end, mape, rmse, mae FROM latest
""")

PUBLISHED_PAGES = LATEST_EVALUATIONS + """,
pages AS (
  SELECT store_id, row_pos::INT AS row_pos, model_id, forecast_date, predicted_sales, lower_bound, upper_bound,
    (SELECT mape FROM latest l WHERE l.model_id = p.model_id) AS model_mape,
    min(forecast_date) OVER (PARTITION BY store_id) AS page_start, max(forecast_date) OVER (PARTITION BY store_id) AS page_end
  FROM (SELECT f.*, row_number() OVER (PARTITION BY store_id ORDER BY forecast_date, model_id) AS row_pos
        FROM forecast_results f WHERE is_published AND model_id IN (SELECT model_id FROM model_registry WHERE is_active)) p
  WHERE row_pos <= 100
)"""

PUBLISHED_FORECAST_PAGE_SQL = with_ctes(PUBLISHED_PAGES, "SELECT * FROM pages")

FORECAST_CONSTRAINT_VIOLATIONS_SQL = """
SELECT * FROM (VALUES
  ('predicted_nonneg', (SELECT count(*) FROM forecast_results WHERE predicted_sales < 0)),
  ('bounds_nonneg', (SELECT count(*) FROM forecast_results WHERE lower_bound < 0 OR upper_bound < 0)),
  ('bounds_ordered', (SELECT count(*) FROM forecast_results WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL
                        AND (lower_bound > predicted_sales OR predicted_sales > upper_bound))),
  ('confidence_range', (SELECT count(*) FROM forecast_results WHERE confidence_level IS NOT NULL
                          AND NOT (confidence_level > 0 AND confidence_level <= 100))),
  ('forecast_key_unique', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT model_id, store_id, forecast_date
                                                                   FROM forecast_results)) FROM forecast_results)),
  ('model_known', (SELECT count(*) FROM forecast_results WHERE model_id NOT IN (SELECT model_id FROM model_registry)
                     OR model_id IS NULL)),
  ('one_active_per_type', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM model_registry
                                                                WHERE is_active GROUP BY model_type)))
) v(constraint_name, violations)
"""

_READABLE = """
member_grants AS (
  SELECT DISTINCT g.user_id, u.role, g.store_id FROM store_access g JOIN user_profiles u USING (user_id)
  WHERE u.role <> 'admin'
),
readable AS (
  SELECT u.user_id, s.store_id FROM user_profiles u, normalized_stores s WHERE u.role = 'admin'
  UNION ALL
  SELECT user_id, store_id FROM member_grants WHERE store_id IN (SELECT store_id FROM normalized_stores)
)"""

STORE_WARNINGS_SQL = with_ctes(PREPARED_SALES + "," + _READABLE + """,
warnings AS (SELECT store_id, count(*) AS days_of_history FROM prepared_sales GROUP BY store_id HAVING count(*) < 60)""",
                               """
SELECT r.user_id, r.store_id, 'insufficient_history' AS warning_type, w.days_of_history
FROM readable r JOIN warnings w USING (store_id)
""")

BATCH_FORECASTS_SQL = with_ctes(PREPARED_SALES + "," + _READABLE + "," + PUBLISHED_PAGES + """,
warnings AS (SELECT store_id FROM prepared_sales GROUP BY store_id HAVING count(*) < 60),
allowed AS (SELECT user_id, store_id FROM readable WHERE store_id = 1 OR store_id % 3 = 0)""", """
SELECT a.user_id, a.store_id, p.row_pos, p.model_id, p.forecast_date, p.predicted_sales,
  a.store_id IN (SELECT store_id FROM warnings) AS has_warning
FROM allowed a JOIN pages p USING (store_id)
""")
