"""Physical plan checks: no pairwise joins, and scans read only the columns a job needs.

Access-scoped reads are left out of the pairwise check on purpose: every admin
reads the same page or totals, so their rows are the admin users times a
bounded page (at most page-size rows, or one totals row).
"""

import pytest

from tillwise.plans import forecasting, marts, quality_jobs, reads

JOBS = [
    marts.normalized_sales, marts.kpi_monthly, marts.cleaning_summary, quality_jobs.validation_report,
    quality_jobs.constraint_violations, quality_jobs.issue_samples, reads.store_comparison, reads.type_rollup,
    reads.promo_uplift, reads.weekly_yoy, forecasting.baseline_backtest, forecasting.forecast_constraint_violations,
    forecasting.rank_models, forecasting.forecast_drift, forecasting.tree_features,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairwise_joins(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_median_branch_reads_only_needed_columns(spark, data_root):
    from tillwise.operators import clean
    from tillwise.sources import tables

    rows = clean.clean_sales_rows(tables.sales_feed(spark, f"{data_root}/sf0.001"))
    plan = _plan(clean.store_medians(rows))
    assert "src_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_sales_rules_shuffle_the_feed_once(spark, data_root):
    from tillwise.operators import quality
    from tillwise.sources import tables

    plan = _plan(quality.sales_hits(tables.sales_feed(spark, f"{data_root}/sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Customers" not in plan.split("Exchange hashpartitioning")[0]


def test_cleaning_does_not_sort_the_feed_before_its_shuffle(spark, data_root):
    from tillwise.operators import clean
    from tillwise.sources import tables

    plan = _plan(clean.normalize_sales(tables.sales_feed(spark, f"{data_root}/sf0.001")))
    before_shuffle = plan.split("REPARTITION_BY_COL")[1].split("ReadSchema")[0]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_cleaning_and_daily_figures_need_one_shuffle_and_sort(spark, data_root):
    plan = _plan(marts.kpi_daily(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_COL") == plan.count("Sort [") == 1


def test_sales_lines_are_sorted_once_and_not_hashed(spark, data_root):
    from tillwise.operators import quality
    from tillwise.sources import tables

    plan = _plan(quality.sales_hits(tables.sales_feed(spark, f"{data_root}/sf0.001")))
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


@pytest.mark.parametrize("job", [reads.weekly_yoy, forecasting.baseline_forecast], ids=["weekly_yoy", "baseline_forecast"])
def test_cleaned_sales_are_shuffled_once(spark, data_root, job):
    """A second use of the same rows is a reused shuffle in the plan that ran."""
    rows = job(spark, f"{data_root}/sf0.001")
    rows.collect()
    plan = _plan(rows).split("== Initial Plan ==")[0]
    assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") <= 1


@pytest.mark.parametrize("job", [reads.mart_consistency, quality_jobs.constraint_violations], ids=["mart_consistency", "constraint_violations"])
def test_checks_start_from_stored_sales(spark, data_root, job):
    """Several checks go over the cleaned sales, so none of them cleans the feed again."""
    assert "sales_feed.parquet" not in _plan(job(spark, f"{data_root}/sf0.001"))


def test_report_checks_the_sales_lines_once(spark, data_root):
    """Counting all rows is left; the rules themselves do not run again when the report is read."""
    plan = _plan(quality_jobs.validation_report(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan and "DayOfWeek" not in plan
