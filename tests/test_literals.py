"""Small hand-built inputs with known answers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tillwise.operators import evaluate, features, kpis, ranking

SALES_SCHEMA = ("store_id bigint, sales_date date, day_of_week int, sales bigint, customers bigint, is_open boolean, "
                "promo boolean, state_holiday string, school_holiday boolean")


def _week(spark):
    start = dt.date(2023, 7, 3)
    rows = []
    for i in range(7):
        day = start + dt.timedelta(days=i)
        rows.append((1, day, day.isoweekday(), 1000 + 100 * i, 100 + 10 * i, True, i in (1, 4),
                     "a" if i == 5 else "0", i == 2))
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_daily_week_and_month_of_a_known_week(spark):
    daily = kpis.daily_from_sales(_week(spark))
    day3 = daily.filter(F.col("kpi_date") == dt.date(2023, 7, 5)).first()
    assert (float(day3["total_sales"]), day3["total_customers"], day3["transactions"]) == (1200.0, 120, 1)
    assert float(day3["sales_per_customer"]) == 10.0
    week = kpis.build_weekly_kpis(daily).first()
    assert week["week_start_date"] == dt.date(2023, 7, 3) and week["week_end_date"] == dt.date(2023, 7, 9)
    assert (float(week["total_sales"]), week["total_customers"], week["total_transactions"]) == (9100.0, 910, 7)
    assert (week["promo_days_count"], week["holiday_days_count"], week["open_days_count"]) == (2, 2, 7)
    assert week["best_sales_day_date"] == dt.date(2023, 7, 9) and week["worst_sales_day_date"] == dt.date(2023, 7, 3)
    assert float(week["avg_daily_sales"]) == 1300.0 and week["iso_week"] == 27 and week["year"] == 2023
    month = kpis.build_monthly_kpis(daily).first()
    assert (month["month_name"], month["days_in_month"], month["active_weeks_count"]) == ("July", 31, 1)
    assert month["mom_sales_growth_pct"] is None and month["yoy_sales_growth_pct"] is None


def test_growth_is_row_based_and_rounds_half_away(spark):
    rows = [(1, dt.date(2015, m, 1), 1, s, 10, True, False, "0", False)
            for m, s in [(1, 3), (2, 4), (4, 1)]]
    monthly = kpis.build_monthly_kpis(kpis.daily_from_sales(spark.createDataFrame(rows, SALES_SCHEMA)))
    got = {r["month"]: r["mom_sales_growth_pct"] for r in monthly.collect()}
    assert got[1] is None
    assert float(got[2]) == 33.33
    assert float(got[4]) == -75.0  # April compares with the previous row (February), not March


def test_sales_per_customer_rounds_half_away_from_zero(spark):
    rows = [(1, dt.date(2015, 1, 5), 1, 1, 8, True, False, "0", False),
            (1, dt.date(2015, 1, 6), 2, 1, 0, True, False, "0", False)]
    daily = {r["kpi_date"].day: r for r in kpis.daily_from_sales(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    assert float(daily[5]["sales_per_customer"]) == 0.13
    assert daily[6]["sales_per_customer"] is None


def _series(spark, values, store=1, start=dt.date(2015, 1, 1)):
    rows = [(store, start + dt.timedelta(days=i), int(v), 0, True, False, "0", False, "A", "a", 100, False)
            for i, v in enumerate(values)]
    schema = ("store_id bigint, sales_date date, sales bigint, customers bigint, is_open boolean, promo boolean, "
              "state_holiday string, school_holiday boolean, store_type string, assortment string, "
              "competition_distance int, promo2 boolean")
    return spark.createDataFrame(rows, schema)


def test_sufficiency_verdicts(spark):
    ok = _series(spark, [100 + i % 7 for i in range(100)], store=1)
    short = _series(spark, [100] * 50, store=2)
    sparse = _series(spark, [100 if i % 3 == 0 else 0 for i in range(150)], store=3)
    volatile = _series(spark, [0] * 30 + [100000] + [1] * 69, store=4)
    verdict = {r["store_id"]: r for r in features.data_sufficiency(ok.union(short).union(sparse).union(volatile)).collect()}
    assert verdict[1]["status"] == "ok" and verdict[1]["warning_type"] is None
    assert verdict[2]["status"] == "insufficient_history"
    assert verdict[3]["status"] == "sparse_data"
    assert verdict[4]["status"] == "high_variance"


def test_lags_and_rolling_means_count_rows(spark):
    prepared = _series(spark, range(1, 41))
    lagged = {r["sales_date"]: r for r in features.lag_features(prepared).collect()}
    first = dt.date(2015, 1, 1)
    assert lagged[first]["lag_1"] is None
    assert lagged[first + dt.timedelta(days=28)]["lag_28"] == 1
    rolled = {r["sales_date"]: r for r in features.rolling_features(prepared).collect()}
    assert rolled[first]["rolling_mean_7"] == 1.0
    assert rolled[first + dt.timedelta(days=6)]["rolling_mean_7"] == 4.0


EVAL_SCHEMA = ("evaluation_id string, model_id string, store_id bigint, mape double, rmse double, mae double, "
               "evaluation_date timestamp")
REG_SCHEMA = "model_id string, model_type string, is_active boolean, published_at timestamp, model_name string, version string"


def _registry(spark):
    now = dt.datetime(2016, 1, 1)
    return spark.createDataFrame([("x", "xgboost", True, now, "x", "1"), ("b", "baseline", True, now, "b", "1"),
                                  ("p", "prophet", True, now, "p", "1")], REG_SCHEMA)


def test_threshold_is_strict(spark):
    evals = spark.createDataFrame([("e1", "x", 1, 15.0, 1.0, 1.0, None), ("e2", "x", 1, float("nan"), 1.0, 1.0, None),
                                   ("e3", "x", 1, 14.99, 1.0, 1.0, None), ("e4", "x", 1, 15.01, 1.0, 1.0, None)],
                                  EVAL_SCHEMA)
    flags = {r["evaluation_id"]: (r["acceptable"], r["use_fallback"]) for r in evaluate.fallback_flags(evals).collect()}
    assert flags == {"e1": (False, False), "e2": (False, False), "e3": (True, False), "e4": (False, True)}


def test_selection_ladder(spark):
    rows = [
        ("a1", "x", 1, 10.0), ("a2", "b", 1, 5.0),          # good preferred wins over a better baseline
        ("b1", "x", 2, 30.0), ("b2", "p", 2, 12.0),         # poor preferred, good alternative
        ("c1", "x", 3, 30.0), ("c2", "p", 3, 40.0),         # all poor -> fallback
        ("d1", "x", 4, float("nan")),                       # nothing usable -> fallback
        ("e1", "x", 5, 15.0), ("e2", "b", 5, 15.0),         # exactly at threshold is not under it
    ]
    evals = spark.createDataFrame([(i, m, s, v, 0.0, 0.0, None) for i, m, s, v in rows], EVAL_SCHEMA)
    got = {r["store_id"]: (r["selected_model_type"], r["used_fallback"])
           for r in evaluate.select_active_model(evals, _registry(spark)).collect()}
    assert got == {1: ("xgboost", False), 2: ("prophet", False), 3: ("baseline", True), 4: ("baseline", True),
                   5: ("baseline", True)}


def test_scores_without_overlap_or_positive_actuals(spark):
    fc = spark.createDataFrame([("m", 1, dt.date(2015, 1, 1), 5.0), ("m", 2, dt.date(2015, 1, 1), 5.0)],
                               "model_id string, store_id bigint, forecast_date date, predicted_sales double")
    sales = spark.createDataFrame([(2, dt.date(2015, 1, 1), 0)], "store_id bigint, sales_date date, sales bigint")
    got = {r["store_id"]: r for r in evaluate.forecast_accuracy(fc, sales).collect()}
    assert got[1]["matched_days"] == 0 and math.isnan(got[1]["mape"]) and math.isnan(got[1]["rmse"])
    assert got[2]["matched_days"] == 1 and math.isinf(got[2]["mape"]) and got[2]["mae"] == 5.0


def test_global_position_matches_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1009).alias("v"), F.col("id").cast("string").alias("k"))
    got = ranking.global_position(df, [F.col("v"), F.col("k")], partitions=7)
    ref = df.withColumn("position", F.row_number().over(Window.orderBy("v", "k")))
    assert sorted(got.collect()) == sorted(ref.collect())


def test_rank_desc_matches_window_rank(spark):
    from pyspark.sql import Window

    df = spark.range(0, 3000).select(F.col("id"), (F.col("id") % 97).alias("v"),
                                     F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 3).alias("g"))
    got = ranking.rank_desc(df, "v", ["g"], partitions=6).select("id", "rank", "lower", "size")
    w = Window.partitionBy("g")
    ref = df.select("id", F.rank().over(w.orderBy(F.col("v").desc())).alias("rank"),
                    (F.rank().over(w.orderBy("v")) - 1).cast("bigint").alias("lower"),
                    F.count(F.lit(1)).over(w).alias("size"))
    assert sorted(got.collect()) == sorted(ref.collect())
    overall = ranking.rank_desc(df, "v", partitions=4).select("id", "rank")
    ref_all = df.select("id", F.rank().over(Window.orderBy(F.col("v").desc())).alias("rank"))
    assert sorted(overall.collect()) == sorted(ref_all.collect())
