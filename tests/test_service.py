import datetime as dt

import pytest

from tillwise.operators import kpis
from tillwise.plans import marts
from tillwise.plans.service import AccessDenied, NotFound, Reader, validate_range
from tillwise.sources import tables


@pytest.fixture(scope="module")
def reader(spark, sf01):
    daily = marts.daily_mart(spark, sf01).cache()
    return Reader(
        users=tables.user_profiles(spark, sf01), grants=tables.store_access(spark, sf01), daily=daily,
        weekly=kpis.build_weekly_kpis(daily), monthly=kpis.build_monthly_kpis(daily),
        sales=marts.normalized_sales(spark, sf01), forecasts=tables.forecast_results(spark, sf01),
        registry=tables.model_registry(spark, sf01), evaluations=tables.model_evaluations(spark, sf01))


def _member(spark, sf01):
    grants = tables.store_access(spark, sf01).join(tables.user_profiles(spark, sf01), "user_id")
    row = grants.filter("role <> 'admin'").orderBy("user_id", "store_id").first()
    return row["user_id"], row["role"], row["store_id"]


def test_validation_rejects_bad_arguments():
    with pytest.raises(ValueError):
        validate_range(dt.date(2015, 2, 1), dt.date(2015, 1, 1))
    with pytest.raises(ValueError):
        validate_range(page=0)
    with pytest.raises(ValueError):
        validate_range(page_size=1001)
    with pytest.raises(ValueError):
        validate_range(year=2012)
    with pytest.raises(ValueError):
        validate_range(horizon_weeks=13)


def test_grain_dispatch_and_scope(spark, sf01, reader):
    user, role, store = _member(spark, sf01)
    page = reader.kpis(user, role, "daily", start=dt.date(2015, 1, 1), end=dt.date(2015, 1, 31), page_size=10)
    stores = {r["store_id"] for r in page.rows.collect()}
    granted = {r["store_id"] for r in tables.store_access(spark, sf01).filter(f"user_id = '{user}'").collect()}
    assert stores <= granted and page.total >= len(stores)
    assert page.summary["total_days"] == page.total
    with pytest.raises(ValueError):
        reader.kpis(user, role, "hourly")
    monthly = reader.kpis("any-admin", "admin", "monthly", year=2015)
    assert monthly.rows.count() == min(12, monthly.total)


def test_denied_store_and_empty_grants(spark, sf01, reader):
    user, role, _ = _member(spark, sf01)
    with pytest.raises(AccessDenied):
        reader.kpis(user, role, "daily", store_id=999999)
    empty = reader.kpis("no-such-user", "store_manager", "daily")
    assert empty.total == 0 and empty.rows.count() == 0
    assert reader.sales_summary("no-such-user", "store_manager")["record_count"] == 0
    with pytest.raises(NotFound):
        reader.daily_summary("no-such-user", "store_manager")


def test_forecast_reads(spark, sf01, reader):
    with pytest.raises(NotFound):
        reader.published_forecasts(999999)
    with pytest.raises(NotFound):
        reader.model_accuracy("no-such-model")
    with pytest.raises(AccessDenied):
        reader.batch_forecasts("no-such-user", "store_manager", [1, 2, 3])
