"""Scoring stored forecasts, summarising recorded evaluations and choosing models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import stack_counts
from tillwise.operators.ranking import global_position


METRICS = ("mape", "rmse", "mae")
MAPE_THRESHOLD = 15.0


def _nan() -> Column:
    return F.lit(float("nan"))


def score(joined: DataFrame, keys: list[str], count_name: str = "matched_days", total_name: str | None = None) -> DataFrame:
    """MAPE over positive actuals (infinity when none), RMSE and MAE per key.

    ``joined`` holds forecast rows left-joined to actuals (``actual`` null when
    unmatched, ``predicted`` double). All metrics are NaN without matches.
    """
    hit = F.col("actual").isNotNull()
    err = F.col("actual") - F.col("predicted")
    positive = hit & (F.col("actual") > 0)
    totals = [F.count(F.lit(1)).alias(total_name)] if total_name else []
    agg = joined.groupBy(*keys).agg(
        *totals,
        F.count_if(hit).alias(count_name),
        F.count_if(positive).alias("_pos"),
        F.avg(F.when(positive, F.abs(err) / F.col("actual"))).alias("_mape"),
        F.avg(F.when(hit, err * err)).alias("_mse"),
        F.avg(F.when(hit, F.abs(err))).alias("_mae"),
    )
    none = F.col(count_name) == 0
    return agg.select(
        *keys, *([total_name] if total_name else []), count_name,
        F.when(none, _nan()).when(F.col("_pos") == 0, F.lit(float("inf"))).otherwise(F.col("_mape") * 100).alias("mape"),
        F.when(none, _nan()).otherwise(F.sqrt("_mse")).alias("rmse"),
        F.when(none, _nan()).otherwise(F.col("_mae")).alias("mae"),
    )


def with_actuals(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    actual = sales.select("store_id", F.col("sales_date").alias("forecast_date"), F.col("sales").cast("double").alias("actual"))
    return forecasts.join(actual, ["store_id", "forecast_date"], "left").withColumn(
        "predicted", F.col("predicted_sales").cast("double"))


def forecast_accuracy(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Stored forecasts against actual sales per (model_id, store_id)."""
    return score(with_actuals(forecasts, sales), ["model_id", "store_id"])


def forecast_drift(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Forecast error by week of horizon per model, to see how accuracy decays with lead time.

    The horizon week of a forecast row counts from the first forecast date of
    its (model, store): days 0-6 are week 1 (a model's horizon per store is a
    few weeks of rows, so the window stays small). Scores as in
    :func:`forecast_accuracy`, over every store of the model.
    """
    first = F.min("forecast_date").over(Window.partitionBy("model_id", "store_id"))
    weeks = forecasts.withColumn("horizon_week", (F.floor(F.datediff(F.col("forecast_date"), first) / 7) + 1).cast("int"))
    scored = score(with_actuals(weeks, sales), ["model_id", "horizon_week"], "matched_rows", "forecast_rows")
    return scored.select("model_id", "horizon_week", "forecast_rows", "matched_rows", "mape", "rmse", "mae")


def evaluate_all_models(forecasts: DataFrame, registry: DataFrame, sales: DataFrame, start, end) -> DataFrame:
    """Score each model type's forecasts in an inclusive date window."""
    typed = forecasts.filter(F.col("forecast_date").between(F.lit(start), F.lit(end))).join(
        registry.select("model_id", "model_type"), "model_id")
    return score(with_actuals(typed, sales), ["model_type"], "matched_rows")


def compare_models(evaluated: DataFrame) -> DataFrame:
    """Best model type per metric (lowest value, ties to the alphabetically first), NaN ignored."""
    long = evaluated.unpivot(["model_type"], list(METRICS), "metric", "value").filter(~F.isnan("value"))
    return long.groupBy("metric").agg(
        F.min_by("model_type", F.struct("value", "model_type")).alias("best_model_type"),
        F.min("value").alias("best_value"))


def evaluation_summary(evaluations: DataFrame, registry: DataFrame) -> DataFrame:
    """Recorded metrics averaged by model type (NaN and null excluded)."""
    def clean(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))
    joined = evaluations.join(registry.select("model_id", "model_type"), "model_id")
    return joined.groupBy("model_type").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.avg(clean("mape")).alias("avg_mape"), F.avg(clean("rmse")).alias("avg_rmse"),
        F.avg(clean("mae")).alias("avg_mae"), F.min(clean("mape")).alias("min_mape"))


def rank_models(evaluations: DataFrame, metric: str = "mape") -> DataFrame:
    """Evaluations ordered by a metric (ties by evaluation_id), NaN and null dropped."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    kept = evaluations.filter(F.col(metric).isNotNull() & ~F.isnan(metric)).select(
        "evaluation_id", "model_id", "store_id", metric)
    return global_position(kept, [F.col(metric).asc(), F.col("evaluation_id").asc()])


def fallback_flags(evaluations: DataFrame, threshold: float = MAPE_THRESHOLD) -> DataFrame:
    """Acceptable when mape < threshold, fallback when mape > threshold; NaN/null neither."""
    m = F.col("mape")
    known = m.isNotNull() & ~F.isnan(m)
    return evaluations.select("evaluation_id", "mape", (known & (m < threshold)).alias("acceptable"),
                              (known & (m > threshold)).alias("use_fallback"))


def select_active_model(evaluations: DataFrame, registry: DataFrame, preferred: str = "xgboost",
                        fallback: str = "baseline", threshold: float = MAPE_THRESHOLD,
                        min_evaluations: int = 1) -> DataFrame:
    """Model type to serve per store, by the ladder: too little evidence, preferred, best, fallback."""
    typed = evaluations.join(registry.select("model_id", "model_type"), "model_id")
    m = F.col("mape")
    per_type = typed.groupBy("store_id", "model_type").agg(
        F.count(F.lit(1)).alias("_rows"), F.avg(F.when(~F.isnan(m), m)).alias("_mean"))
    under = F.col("_mean") < threshold
    per_store = per_type.groupBy("store_id").agg(
        F.sum("_rows").alias("_rows"),
        F.count("_mean").alias("_known"),
        F.max(F.when(F.col("model_type") == preferred, F.col("_mean"))).alias("_preferred"),
        F.min_by(F.when(under, F.col("model_type")), F.when(under, F.struct("_mean", "model_type"))).alias("_best_type"),
        F.min(F.when(under, F.col("_mean"))).alias("_best"),
        F.max(F.when(F.col("model_type") == fallback, F.col("_mean"))).alias("_fallback"),
    )
    few = (F.col("_rows") < min_evaluations) | (F.col("_known") == 0)
    pref_ok = F.col("_preferred") < threshold
    best_ok = F.col("_best_type").isNotNull()
    chosen = F.when(few, F.lit(fallback)).when(pref_ok, F.lit(preferred)).when(best_ok, F.col("_best_type")).otherwise(F.lit(fallback))
    mape = F.when(few, F.col("_fallback")).when(pref_ok, F.col("_preferred")).when(best_ok, F.col("_best")).otherwise(F.col("_fallback"))
    used = few | (~pref_ok.eqNullSafe(True) & ~best_ok)
    reason = (
        F.when(few, F.format_string("fewer than %d usable evaluations; using %s", F.lit(min_evaluations), F.lit(fallback)))
        .when(pref_ok, F.format_string("preferred %s has mean MAPE %.2f below %.1f", F.lit(preferred), F.col("_preferred"), F.lit(threshold)))
        .when(best_ok, F.format_string("%s has the lowest mean MAPE %.2f below %.1f", F.col("_best_type"), F.col("_best"), F.lit(threshold)))
        .otherwise(F.format_string("no model under MAPE %.1f; using %s", F.lit(threshold), F.lit(fallback)))
    )
    return per_store.select("store_id", chosen.alias("selected_model_type"), mape.alias("selected_mape"),
                            used.alias("used_fallback"), reason.alias("reason"))


def active_models(registry: DataFrame) -> DataFrame:
    """Per model type, the active row with the latest published_at (ties by model_id)."""
    order = F.struct(-F.unix_micros("published_at"), F.col("model_id"))
    picked = registry.filter(F.col("is_active")).groupBy("model_type").agg(
        F.min_by(F.struct("model_id", "model_name", "version", "published_at"), order).alias("m"))
    return picked.select("model_type", "m.model_id", "m.model_name", "m.version", "m.published_at")


def latest_evaluations(evaluations: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered model, its evaluation with the latest date (ties by smallest id)."""
    order = F.struct(-F.unix_micros(F.col("evaluation_date").cast("timestamp")), F.col("evaluation_id"))
    picked = evaluations.join(registry.select("model_id"), "model_id", "left_semi").groupBy("model_id").agg(
        F.min_by(F.struct("evaluation_id", "evaluation_period_start", "evaluation_period_end", "mape", "rmse", "mae"),
                 order).alias("e"))
    return picked.select("model_id", "e.evaluation_id", "e.evaluation_period_start", "e.evaluation_period_end",
                         "e.mape", "e.rmse", "e.mae")


def published_pages(forecasts: DataFrame, registry: DataFrame, evaluations: DataFrame, size: int = 100) -> DataFrame:
    """First page of published active-model forecasts per store with model accuracy and page span."""
    active = registry.filter(F.col("is_active")).select("model_id")
    rows = forecasts.filter(F.col("is_published")).join(active, "model_id", "left_semi")
    w = Window.partitionBy("store_id").orderBy("forecast_date", "model_id")
    page = rows.withColumn("row_pos", F.row_number().over(w)).filter(F.col("row_pos") <= size)
    acc = latest_evaluations(evaluations, registry).select("model_id", F.col("mape").alias("model_mape"))
    span = Window.partitionBy("store_id")
    return page.join(acc, "model_id", "left").select(
        "store_id", F.col("row_pos").cast("int").alias("row_pos"), "model_id", "forecast_date",
        "predicted_sales", "lower_bound", "upper_bound", "model_mape",
        F.min("forecast_date").over(span).alias("page_start"), F.max("forecast_date").over(span).alias("page_end"))


def register_model(registry: DataFrame, model_id: str, model_name: str, model_type: str, version: str,
                   published_at) -> DataFrame:
    """Registry after adding a new active model: earlier models of its type are deactivated."""
    spark = registry.sparkSession
    kept = registry.withColumn("is_active", F.when(F.col("model_type") == model_type, F.lit(False)).otherwise(F.col("is_active")))
    new = spark.createDataFrame([(model_id, model_name, model_type, version, True, published_at)],
                                "model_id string, model_name string, model_type string, version string, "
                                "is_active boolean, published_at timestamp")
    for name in registry.columns:
        if name not in new.columns:
            new = new.withColumn(name, F.lit(None).cast(registry.schema[name].dataType))
    new = new.withColumn("created_at", F.col("published_at"))
    return kept.unionByName(new.select(*registry.columns))


def forecast_constraint_violations(forecasts: DataFrame, registry: DataFrame) -> DataFrame:
    """Violations of the forecast and registry table constraints, one row per constraint."""
    p, lo, hi, c = (F.col(x) for x in ("predicted_sales", "lower_bound", "upper_bound", "confidence_level"))

    def count_if(cond: Column) -> DataFrame:
        return forecasts.agg(F.count_if(cond).alias("v"))

    def beyond_first(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))

    return stack_counts([
        ("predicted_nonneg", count_if(p < 0)),
        ("bounds_nonneg", count_if((lo < 0) | (hi < 0))),
        ("bounds_ordered", count_if(lo.isNotNull() & hi.isNotNull() & ((lo > p) | (p > hi)))),
        ("confidence_range", count_if(c.isNotNull() & ~((c > 0) & (c <= 100)))),
        ("forecast_key_unique", beyond_first(forecasts, ["model_id", "store_id", "forecast_date"])),
        ("model_known", forecasts.join(registry.select("model_id"), "model_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))),
        ("one_active_per_type", beyond_first(registry.filter(F.col("is_active")), ["model_type"])),
    ], "constraint_name", "violations")
