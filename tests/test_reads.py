import pytest

from tests.sql_check import assert_same
from tillwise.plans import reads as r

CASES = [
    ("stores_accessible", r.stores_accessible, r.STORES_ACCESSIBLE_SQL),
    ("store_summary", r.store_summary, r.STORE_SUMMARY_SQL),
    ("sales_page", r.sales_page, r.SALES_PAGE_SQL),
    ("kpi_daily_page", r.kpi_daily_page, r.KPI_DAILY_PAGE_SQL),
    ("kpi_weekly_page", r.kpi_weekly_page, r.KPI_WEEKLY_PAGE_SQL),
    ("kpi_monthly_page", r.kpi_monthly_page, r.KPI_MONTHLY_PAGE_SQL),
    ("kpi_scoped", r.kpi_scoped, r.KPI_SCOPED_SQL),
    ("batch_scope", r.batch_scope, r.BATCH_SCOPE_SQL),
    ("row_counts", r.row_counts, r.ROW_COUNTS_SQL),
    ("type_rollup", r.type_rollup, r.TYPE_ROLLUP_SQL),
    ("store_comparison", r.store_comparison, r.STORE_COMPARISON_SQL),
    ("promo_uplift", r.promo_uplift, r.PROMO_UPLIFT_SQL),
    ("weekly_yoy", r.weekly_yoy, r.WEEKLY_YOY_SQL),
    ("mart_consistency", r.mart_consistency, r.MART_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir) >= 0
