import pytest

from tests.sql_check import assert_same
from tillwise.plans import marts

CASES = [
    ("normalize_sales", marts.normalized_sales, marts.NORMALIZE_SALES_SQL),
    ("normalize_stores", marts.normalized_stores, marts.NORMALIZE_STORES_SQL),
    ("cleaning_summary", marts.cleaning_summary, marts.CLEANING_SUMMARY_SQL),
    ("kpi_daily", marts.kpi_daily, marts.KPI_DAILY_SQL),
    ("kpi_weekly", marts.kpi_weekly, marts.KPI_WEEKLY_SQL),
    ("kpi_monthly", marts.kpi_monthly, marts.KPI_MONTHLY_SQL),
    ("kpi_daily_window", marts.kpi_daily_window, marts.KPI_DAILY_WINDOW_SQL),
    ("kpi_daily_stats", marts.kpi_daily_stats, marts.KPI_DAILY_STATS_SQL),
    ("kpi_summary", marts.kpi_summary, marts.KPI_SUMMARY_SQL),
    ("sales_summary", marts.sales_summary, marts.SALES_SUMMARY_SQL),
    ("kpi_refresh_status", marts.kpi_refresh_status, marts.KPI_REFRESH_STATUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir) > 0
