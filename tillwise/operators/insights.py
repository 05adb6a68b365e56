"""Reports on the sales history: unusual days, nearby competition, and forecast demand against last year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import week_start
from tillwise.functions.numeric import growth_pct

#: Months before and after a competitor's opening that are compared.
SIDE_MONTHS = 6


def month_number(year: Column, month: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return year.cast("bigint") * 12 + month - 1


def sales_anomalies(daily: DataFrame, times_spread: float = 5.0, min_days: int = 10) -> DataFrame:
    """Open days whose sales lie more than ``times_spread`` median deviations from the store's usual sales.

    A day is compared with the store's other open days of the same weekday and promotion state. These are at most
    one row for each calendar week, so the exact medians need little memory, and both come from one shuffle.
    Groups of fewer than ``min_days`` days or without any deviation are not judged.
    """
    alike = Window.partitionBy("store_id", "day_of_week", "is_promo_day")
    sales = F.col("total_sales").cast("double")
    days = daily.filter("is_store_open").withColumn("usual_sales", F.median(sales).over(alike))
    away = F.abs(sales - F.col("usual_sales"))
    days = days.withColumn("spread", F.median(away).over(alike)).withColumn("_days", F.count(F.lit(1)).over(alike))
    unusual = days.filter((F.col("_days") >= min_days) & (F.col("spread") > 0) & (away > times_spread * F.col("spread")))
    return unusual.select("store_id", "kpi_date", "total_sales", "usual_sales", "spread",
                          F.when(sales > F.col("usual_sales"), "high").otherwise("low").alias("direction"))


def competition_impact(daily: DataFrame, stores: DataFrame, first_month: tuple[int, int] = (2013, 7), last_month: tuple[int, int] = (2015, 6),
                       quiet_years: tuple[int, int] = (2013, 2015)) -> DataFrame:
    """Mean daily sales before and after a competitor opened near a store, against stores of its type.

    Peers have no known opening within ``quiet_years``. Sales are summed by store and month first, and by store type and month
    for the peers, so each opening meets two short lists of months instead of its peers' days.
    """
    opened = month_number(F.col("competition_open_since_year"), F.col("competition_open_since_month"))
    known = stores.select("store_id", "store_type", opened.alias("opened"))
    months = daily.filter("is_store_open").groupBy("store_id", month_number(F.year("kpi_date"), F.month("kpi_date")).alias("month")).agg(
        F.sum("total_sales").alias("sales"), F.count(F.lit(1)).alias("days"))

    quiet = F.col("opened").isNull() | ~F.col("opened").between(quiet_years[0] * 12, quiet_years[1] * 12 + 11)
    peers = months.join(known.filter(quiet), "store_id").groupBy(F.col("store_type").alias("_type"), F.col("month").alias("_month")).agg(
        F.sum("sales").alias("peer_sales"), F.sum("days").alias("peer_days"))

    span = [year * 12 + month - 1 for year, month in (first_month, last_month)]
    around = F.explode(F.array(*[F.lit(k) for k in range(-SIDE_MONTHS, SIDE_MONTHS + 1) if k]))
    openings = known.filter(F.col("opened").between(*span)).withColumn("_side", around).withColumn("month", F.col("opened") + F.col("_side"))
    joined = openings.join(months, ["store_id", "month"], "left").join(
        peers, (F.col("month") == F.col("_month")) & F.col("store_type").eqNullSafe(F.col("_type")), "left")

    def mean(sales: str, days: str, side: Column) -> Column:
        return F.sum(F.when(side, F.col(sales))).cast("double") / F.sum(F.when(side, F.col(days)))

    before, after = F.col("_side") < 0, F.col("_side") > 0
    found = joined.groupBy("store_id", "opened").agg(
        mean("sales", "days", before).alias("sales_before"), mean("sales", "days", after).alias("sales_after"),
        mean("peer_sales", "peer_days", before).alias("peer_before"), mean("peer_sales", "peer_days", after).alias("peer_after"))
    change = lambda later, earlier: F.nullif(F.col(later), F.lit(0.0)) / F.nullif(F.col(earlier), F.lit(0.0))
    return found.select(
        "store_id", F.make_date(F.floor(F.col("opened") / 12).cast("int"), (F.col("opened") % 12 + 1).cast("int"), F.lit(1)).alias("opening_month"),
        "sales_before", "sales_after", "peer_before", "peer_after",
        ((change("sales_after", "sales_before") / change("peer_after", "peer_before") - 1) * 100).alias("impact_pct"))


def demand_plan(forecasts: DataFrame, history: DataFrame, stores: DataFrame) -> DataFrame:
    """Forecast sales per store type and week beside the sales of the same weekdays a year (364 days) earlier.

    Growth compares only forecast days whose earlier day was delivered, so a new store does not count as growth.
    """
    earlier = history.select("store_id", F.date_add("sales_date", 364).alias("forecast_date"), F.col("sales").alias("earlier_sales"))
    days = forecasts.select("store_id", "forecast_date", "predicted_sales").join(earlier, ["store_id", "forecast_date"], "left").join(
        stores.select("store_id", "store_type"), "store_id")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(24,2)")
    weeks = days.groupBy("store_type", week_start(F.col("forecast_date")).alias("week_start")).agg(
        F.count_distinct("store_id").alias("stores"), total(F.col("predicted_sales")).alias("forecast_sales"),
        total(F.when(F.col("earlier_sales").isNotNull(), F.col("predicted_sales"))).alias("matched_forecast"),
        total(F.col("earlier_sales")).alias("last_year_sales"))
    return weeks.withColumn("growth_pct", growth_pct(F.col("matched_forecast"), F.col("last_year_sales"), "decimal(14,2)"))
