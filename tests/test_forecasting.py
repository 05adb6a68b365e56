import pytest

from tests.sql_check import assert_same
from tillwise.plans import forecasting as f

CASES = [
    ("prepared_sales", f.prepared_sales, f.PREPARED_SALES_SQL),
    ("seasonal_features", f.seasonal_features, f.SEASONAL_FEATURES_SQL),
    ("lag_features", f.lag_features, f.LAG_FEATURES_SQL),
    ("rolling_features", f.rolling_features, f.ROLLING_FEATURES_SQL),
    ("additive_features", f.additive_features, f.ADDITIVE_FEATURES_SQL),
    ("tree_features", f.tree_features, f.TREE_FEATURES_SQL),
    ("data_sufficiency", f.data_sufficiency, f.DATA_SUFFICIENCY_SQL),
    ("feature_summary", f.feature_summary, f.FEATURE_SUMMARY_SQL),
    ("low_data_warnings", f.low_data_warnings, f.LOW_DATA_WARNINGS_SQL),
    ("baseline_forecast", f.baseline_forecast, f.BASELINE_FORECAST_SQL),
    ("baseline_backtest", f.baseline_backtest, f.BASELINE_BACKTEST_SQL),
    ("backtest_metrics", f.backtest_metrics, f.BACKTEST_METRICS_SQL),
    ("forecast_accuracy", f.forecast_accuracy, f.FORECAST_ACCURACY_SQL),
    ("evaluate_all_models", f.evaluate_all_models, f.EVALUATE_ALL_MODELS_SQL),
    ("forecast_drift", f.forecast_drift, f.FORECAST_DRIFT_SQL),
    ("compare_models", f.compare_models, f.COMPARE_MODELS_SQL),
    ("evaluation_summary", f.evaluation_summary, f.EVALUATION_SUMMARY_SQL),
    ("rank_models", f.rank_models, f.RANK_MODELS_SQL),
    ("fallback_flags", f.fallback_flags, f.FALLBACK_FLAGS_SQL),
    ("active_model", f.active_model, f.ACTIVE_MODEL_SQL),
    ("model_accuracy", f.model_accuracy, f.MODEL_ACCURACY_SQL),
    ("published_forecast_page", f.published_forecast_page, f.PUBLISHED_FORECAST_PAGE_SQL),
    ("forecast_constraint_violations", f.forecast_constraint_violations, f.FORECAST_CONSTRAINT_VIOLATIONS_SQL),
    ("store_warnings", f.store_warnings, f.STORE_WARNINGS_SQL),
    ("batch_forecasts", f.batch_forecasts, f.BATCH_FORECASTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    # Means of many doubles differ in the last digits with summation order; compare to 4 places.
    assert_same(job(spark, data_dir), sql, data_dir, places=4) >= 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_select_active_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = f.select_active_model(spark, data_dir).drop("reason")
    assert_same(got, f.SELECT_ACTIVE_MODEL_SQL, data_dir)
