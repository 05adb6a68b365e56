"""Forecasts for stores whose history is too short for the regular publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baseline
from tillwise.plans import marts
from tillwise.plans.forecasting import baseline_ctes
from tillwise.plans.insights import VALID_HISTORY, valid_history
from tillwise.plans.loading import OPS_SALES, OPS_STORES
from tillwise.plans.reference_sql import with_ctes
from tillwise.session import new_work_dir
from tillwise.sources.history import sales_history
from tillwise.sources.warehouse import Warehouse

FORECASTS, SKIPPED = "low_data_forecasts", "stores_without_forecast"
#: Rows from which a store's own days carry a forecast.
MIN_OWN_ROWS = 30
#: First forecast day of a store without any sales.
FIRST_DAY = dt.date(2016, 1, 1)
#: What makes stores alike, best first: the basis of a forecast and the attributes that must be equal.
LIKENESS = {"type_assortment": ["store_type", "assortment"], "type": ["store_type"], "all": []}


def low_data_forecasts(history: DataFrame, stores: DataFrame, horizon_days: int = baseline.HORIZON_DAYS) -> DataFrame:
    """Forecasts of the ``stores`` that have too few rows in ``history`` to be published.

    A store with ``MIN_OWN_ROWS`` rows and a sale is forecast from its own days. Any other takes the mean forecast of the same
    weekday over the most alike stores with enough history. Peers are reduced to a mean per attributes and weekday
    before they meet a store, so no store is paired with its peers.
    """
    counts = history.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("sales_date").alias("last_date"), F.count_if(F.col("sales") > 0).alias("with_sales"))
    short = stores.join(counts, "store_id", "left").filter(F.coalesce("rows", F.lit(0)) < baseline.MIN_PUBLISH_ROWS)
    has_own = F.coalesce((F.col("rows") >= MIN_OWN_ROWS) & (F.col("with_sales") > 0), F.lit(False))
    own = baseline.forecast(*baseline.fit(history.join(short.filter(has_own).select("store_id"), "store_id", "left_semi")), horizon_days).select(
        "store_id", "forecast_date", "predicted_sales", F.lit("own").alias("basis"), F.lit(0).cast("bigint").alias("peers"))

    # Seven days ahead hold each weekday once.
    week = baseline.forecast(*baseline.fit(baseline.eligible(history)), 7).filter(~F.isnan("predicted_sales")).join(stores, "store_id")
    start = F.coalesce(F.date_add("last_date", 1), F.lit(FIRST_DAY))
    days = short.filter(~has_own).select("store_id", "store_type", "assortment", F.explode(F.sequence(start, F.date_add(start, horizon_days - 1))).alias("forecast_date"))
    for basis, keys in LIKENESS.items():
        mean = F.struct(F.avg("predicted_sales").alias("predicted_sales"), F.lit(basis).alias("basis"), F.count(F.lit(1)).alias("peers"))
        means = week.groupBy(F.weekday("forecast_date").alias("_weekday"), *[F.col(k).alias(f"_{k}") for k in keys]).agg(mean.alias(f"by_{basis}"))
        alike = F.weekday("forecast_date") == F.col("_weekday")
        for k in keys:
            alike &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        days = days.join(means, alike, "left").drop("_weekday", *[f"_{k}" for k in keys])
    best = days.withColumn("best", F.coalesce(*[f"by_{basis}" for basis in LIKENESS])).filter("best IS NOT NULL")
    return own.unionByName(best.select("store_id", "forecast_date", "best.*"))


def forecast_low_data(wh: Warehouse) -> DataFrame:
    """Forecast the stores without enough history from the first tables that hold sales; returns the committed rows.

    ``stores_without_forecast`` lists the stores that are left out and why.
    """
    history, stores = sales_history(wh)
    history = valid_history(history)
    wh.commit({FORECASTS: low_data_forecasts(history, stores)})
    rows = wh.read(FORECASTS)
    enough = history.groupBy("store_id").count().filter(F.col("count") >= baseline.MIN_PUBLISH_ROWS)
    left = stores.select("store_id").join(enough, "store_id", "left_anti").join(rows, "store_id", "left_anti")
    wh.commit({SKIPPED: left.withColumn("reason", F.lit("too few days of its own and no store with enough history"))})
    return rows


def low_data_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "low-data"))
    wh.commit({OPS_SALES: marts.normalized_sales(spark, data_dir), OPS_STORES: marts.normalized_stores(spark, data_dir)})
    return forecast_low_data(wh)


def _by_likeness(keys: str) -> str:
    return f"SELECT {keys} isodow(forecast_date) AS dow, avg(predicted_sales) AS predicted_sales, count(*) AS peers FROM peer_week GROUP BY ALL"


LOW_DATA_FORECAST_SQL = with_ctes(VALID_HISTORY + "," + baseline_ctes("long_history", 7, "p") + "," + baseline_ctes("valid_history", 42, "o") + f""",
peer_week AS (SELECT f.forecast_date, f.predicted_sales, t.store_type, t.assortment FROM p_forecast f JOIN normalized_stores t USING (store_id) WHERE f.n > 0),
by_both AS ({_by_likeness('store_type, assortment,')}),
by_type AS ({_by_likeness('store_type,')}),
by_all AS ({_by_likeness('')}),
short AS (
  SELECT t.store_id, t.store_type, t.assortment, h.last_date, coalesce(h.rows >= 30 AND h.with_sales > 0, false) AS has_own
  FROM normalized_stores t LEFT JOIN (
    SELECT store_id, count(*) AS rows, max(sales_date) AS last_date, count(*) FILTER (WHERE sales > 0) AS with_sales
    FROM valid_history GROUP BY store_id) h USING (store_id)
  WHERE coalesce(h.rows, 0) < 60
),
days AS (
  SELECT *, (coalesce(last_date + 1, DATE '2016-01-01') + i::INT)::DATE AS forecast_date FROM short CROSS JOIN range(42) r(i) WHERE NOT has_own
)""", """
SELECT store_id, forecast_date, predicted_sales, 'own' AS basis, 0::BIGINT AS peers FROM o_forecast WHERE store_id IN (SELECT store_id FROM short WHERE has_own)
UNION ALL
SELECT d.store_id, d.forecast_date, coalesce(b.predicted_sales, t.predicted_sales, a.predicted_sales),
  CASE WHEN b.peers > 0 THEN 'type_assortment' WHEN t.peers > 0 THEN 'type' ELSE 'all' END, coalesce(b.peers, t.peers, a.peers)
FROM days d JOIN by_all a ON a.dow = isodow(d.forecast_date)
LEFT JOIN by_type t ON t.dow = a.dow AND t.store_type IS NOT DISTINCT FROM d.store_type
LEFT JOIN by_both b ON b.dow = a.dow AND b.store_type IS NOT DISTINCT FROM d.store_type AND b.assortment IS NOT DISTINCT FROM d.assortment
""")
