"""The table behind the store dashboard, and reads of a single store from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import clean, evaluate, kpis
from tillwise.plans import forecasting
from tillwise.plans.forecasting import ACTIVE_MODEL_SQL, LOW_DATA_WARNINGS_SQL, SELECT_ACTIVE_MODEL_SQL
from tillwise.plans.reference_sql import DAILY_KPI, NORMALIZED_STORES, with_ctes
from tillwise.plans.service import NotFound
from tillwise.session import new_work_dir
from tillwise.sources import tables
from tillwise.sources.warehouse import Warehouse

TABLE = "store_dashboard"
#: Days that the dashboard shows when it opens.
OPENING_RANGE = (dt.date(2015, 7, 1), dt.date(2015, 7, 31))


def shown_forecasts(forecasts: DataFrame, registry: DataFrame, selected: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store, the published forecast of its selected model type, or of the baseline if that type has none."""
    active = evaluate.active_models(registry).select("model_id", "model_type")
    by_type = forecasts.filter("is_published").join(active, "model_id").groupBy("store_id", "model_type").agg(
        F.sum("predicted_sales").cast("decimal(22,2)").alias("forecast_sales"), F.min("forecast_date").alias("forecast_start"), F.max("forecast_date").alias("forecast_end"))
    wanted = stores.select("store_id").join(selected.select("store_id", F.col("selected_model_type").alias("wanted")), "store_id", "left")
    candidates = by_type.join(wanted, "store_id").filter(F.col("model_type").isin("baseline") | (F.col("model_type") == F.col("wanted")))
    first = F.coalesce(F.col("model_type") == F.col("wanted"), F.lit(False)).cast("int")
    shown = F.struct("model_type", "forecast_sales", "forecast_start", "forecast_end")
    return candidates.groupBy("store_id").agg(F.max_by(shown, first).alias("f")).select("store_id", "f.*")


def dashboard(stores: DataFrame, daily: DataFrame, forecasts: DataFrame, warnings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per store: attributes, KPIs of ``start..end``, the shown forecast and whether it has a data warning."""
    recent = daily.filter(F.col("kpi_date").between(F.lit(start), F.lit(end))).groupBy("store_id").agg(
        F.sum("total_sales").alias("total_sales"), F.sum("total_customers").alias("total_customers"),
        F.count_if("is_store_open").alias("open_days"), F.count_if("is_promo_day").alias("promo_days"))
    warned = warnings.select("store_id").distinct().withColumn("has_warning", F.lit(True))
    joined = stores.join(recent, "store_id", "left").join(forecasts, "store_id", "left").join(warned, "store_id", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return joined.select(
        "store_id", "store_type", "assortment", "competition_distance", "promo2",
        F.coalesce("total_sales", F.lit(0)).cast("decimal(24,2)").alias("total_sales"), count("total_customers"), count("open_days"), count("promo_days"),
        "model_type", "forecast_sales", "forecast_start", "forecast_end", F.coalesce("has_warning", F.lit(False)).alias("has_warning"))


def write_dashboard(wh: Warehouse, rows: DataFrame) -> None:
    """Store the dashboard sorted by store, so that file statistics lead a read of one store to one small file."""
    wh.commit({TABLE: rows.repartitionByRange("store_id").sortWithinPartitions("store_id")})


def store_row(wh: Warehouse, store_id: int) -> dict:
    """The dashboard row of one store; raises :class:`NotFound` for an unknown one."""
    row = wh.read(TABLE).filter(F.col("store_id") == store_id).first()
    if row is None:
        raise NotFound(f"no store {store_id}")
    return row.asDict()


def store_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "dashboard"))
    stores = clean.normalize_stores(tables.store_feed(spark, data_dir))
    daily = kpis.daily_from_sales(clean.normalize_sales(tables.sales_feed(spark, data_dir)))
    forecasts = shown_forecasts(tables.forecast_results(spark, data_dir), tables.model_registry(spark, data_dir), forecasting.select_active_model(spark, data_dir), stores)
    write_dashboard(wh, dashboard(stores, daily, forecasts, forecasting.low_data_warnings(spark, data_dir), *OPENING_RANGE))
    return wh.read(TABLE)


STORE_DASHBOARD_SQL = with_ctes(DAILY_KPI + "," + NORMALIZED_STORES + f""",
selected AS ({SELECT_ACTIVE_MODEL_SQL}),
active AS ({ACTIVE_MODEL_SQL}),
warned AS ({LOW_DATA_WARNINGS_SQL}),
recent AS (
  SELECT store_id, sum(total_sales) AS total_sales, sum(total_customers) AS total_customers,
    count(*) FILTER (WHERE is_store_open) AS open_days, count(*) FILTER (WHERE is_promo_day) AS promo_days
  FROM daily_kpi WHERE kpi_date BETWEEN '{OPENING_RANGE[0]}' AND '{OPENING_RANGE[1]}' GROUP BY store_id
),
by_type AS (
  SELECT f.store_id, a.model_type, sum(f.predicted_sales) AS forecast_sales, min(forecast_date) AS forecast_start, max(forecast_date) AS forecast_end
  FROM forecast_results f JOIN active a USING (model_id) WHERE f.is_published GROUP BY ALL
),
shown AS (
  SELECT b.* FROM by_type b LEFT JOIN selected s USING (store_id)
  WHERE b.model_type = CASE WHEN EXISTS (SELECT 1 FROM by_type x WHERE x.store_id = b.store_id AND x.model_type = s.selected_model_type)
                            THEN s.selected_model_type ELSE 'baseline' END
)""", """
SELECT s.store_id, store_type, assortment, competition_distance, promo2, coalesce(total_sales, 0)::DECIMAL(24,2) AS total_sales,
  coalesce(total_customers, 0)::BIGINT AS total_customers, coalesce(open_days, 0)::BIGINT AS open_days, coalesce(promo_days, 0)::BIGINT AS promo_days,
  model_type, forecast_sales::DECIMAL(22,2) AS forecast_sales, forecast_start, forecast_end,
  s.store_id IN (SELECT store_id FROM warned) AS has_warning
FROM normalized_stores s LEFT JOIN recent USING (store_id) LEFT JOIN shown USING (store_id)
""")
