"""Access-scoped reads as a serving layer would call them.

Each call resolves the caller's stores (admins all, others their grants),
checks arguments, applies the store scope as a semi join before paging or
aggregating, and returns a page with its total count and summary. Denials
raise :class:`AccessDenied`; missing forecasts or evaluations raise
:class:`NotFound`; bad arguments raise ``ValueError``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators import access, evaluate, kpis

GRAINS = ("daily", "weekly", "monthly")
MAX_PAGE_SIZE = 1000
FIRST_YEAR = 2013


class AccessDenied(PermissionError):
    """The caller may not read the requested store(s)."""


class NotFound(LookupError):
    """Nothing matches the request."""


def validate_range(start: dt.date | None = None, end: dt.date | None = None, page: int = 1, page_size: int = 100,
                   store_id: int | None = None, year: int | None = None, horizon_weeks: int | None = None) -> None:
    """Argument checks of every read: ordered dates, page bounds, store id, year and horizon."""
    if start is not None and end is not None and start > end:
        raise ValueError("start date must not be after end date")
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page size must be between 1 and {MAX_PAGE_SIZE}")
    if store_id is not None and store_id < 1:
        raise ValueError("store id must be at least 1")
    if year is not None and year < FIRST_YEAR:
        raise ValueError(f"year must be {FIRST_YEAR} or later")
    if horizon_weeks is not None and not 1 <= horizon_weeks <= 12:
        raise ValueError("forecast horizon must be 1 to 12 weeks")


@dataclass
class Page:
    rows: DataFrame
    total: int
    summary: dict | None = None


@dataclass
class Reader:
    """Tables a serving process reads: marts, operational sales, grants and forecasts."""

    users: DataFrame
    grants: DataFrame
    daily: DataFrame | None = None
    weekly: DataFrame | None = None
    monthly: DataFrame | None = None
    sales: DataFrame | None = None
    forecasts: DataFrame | None = None
    registry: DataFrame | None = None
    evaluations: DataFrame | None = None
    warnings: DataFrame | None = None

    def stores_for(self, user_id: str, role: str, store_id: int | None = None) -> DataFrame | None:
        """Store ids the caller may read, or None for every store (admin without a store filter)."""
        if role == access.ADMIN:
            return None if store_id is None else self.users.sparkSession.createDataFrame([(store_id,)], "store_id bigint")
        granted = self.grants.filter(F.col("user_id") == user_id).select("store_id").distinct()
        if store_id is not None:
            if granted.filter(F.col("store_id") == store_id).isEmpty():
                raise AccessDenied(f"user {user_id} may not read store {store_id}")
            return granted.filter(F.col("store_id") == store_id)
        return granted

    @staticmethod
    def _scoped(df: DataFrame, stores: DataFrame | None) -> DataFrame:
        return df if stores is None else df.join(stores, "store_id", "left_semi")

    def _page(self, df: DataFrame, order: list[Column], page: int, page_size: int) -> Page:
        filtered = df
        total = filtered.count()
        rows = filtered.orderBy(*order).offset((page - 1) * page_size).limit(page_size)
        return Page(rows, total)

    def kpis(self, user_id: str, role: str, grain: str, store_id: int | None = None, start: dt.date | None = None,
             end: dt.date | None = None, year: int | None = None, page: int = 1, page_size: int | None = None) -> Page:
        """Daily, weekly or monthly KPI page of the caller's stores, with total and (daily) summary."""
        if grain not in GRAINS:
            raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
        size = page_size or {"daily": 100, "weekly": 52, "monthly": 12}[grain]
        validate_range(start, end, page, size, store_id, year)
        stores = self.stores_for(user_id, role, store_id)
        if grain == "daily":
            rows = self._scoped(kpis.date_window(self.daily, "kpi_date", start, end), stores)
            result = self._page(rows, [F.col("kpi_date").desc(), F.col("store_id")], page, size)
            result.summary = kpis.daily_summary(rows).first().asDict()
            return result
        if grain == "weekly":
            rows = self.weekly
            if start is not None:
                rows = rows.filter(F.col("week_start_date") >= F.lit(start))
            if end is not None:
                rows = rows.filter(F.col("week_end_date") <= F.lit(end))
            return self._page(self._scoped(rows, stores), [F.col("week_start_date").desc(), F.col("store_id")], page, size)
        rows = self.monthly if year is None else self.monthly.filter(F.col("year") == year)
        return self._page(self._scoped(rows, stores), [F.col("year").desc(), F.col("month").desc(), F.col("store_id")],
                          page, size)

    def daily_summary(self, user_id: str, role: str, store_id: int | None = None, start: dt.date | None = None,
                      end: dt.date | None = None) -> dict:
        """Summary of the caller's daily KPIs; no rows is a not-found case."""
        validate_range(start, end, store_id=store_id)
        rows = self._scoped(kpis.date_window(self.daily, "kpi_date", start, end), self.stores_for(user_id, role, store_id))
        summary = kpis.daily_summary(rows).first().asDict()
        if summary["total_days"] == 0:
            raise NotFound("no KPI rows in the requested range")
        return summary

    def sales_summary(self, user_id: str, role: str, store_id: int | None = None, start: dt.date | None = None,
                      end: dt.date | None = None) -> dict:
        """Sales totals of the caller's stores; an empty result is zeros, not an error."""
        validate_range(start, end, store_id=store_id)
        rows = self._scoped(kpis.date_window(self.sales, "sales_date", start, end), self.stores_for(user_id, role, store_id))
        out = rows.agg(F.count(F.lit(1)).alias("record_count"), F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"),
                       F.coalesce(F.sum("customers"), F.lit(0)).alias("total_customers")).first().asDict()
        out["avg_daily_sales"] = round(out["total_sales"] / out["record_count"], 2) if out["record_count"] else 0.0
        return out

    def published_forecasts(self, store_id: int, start: dt.date | None = None, end: dt.date | None = None,
                            limit: int = 100, offset: int = 0) -> Page:
        """A store's published active-model forecasts with model accuracy and the page's date span."""
        validate_range(start, end, 1, limit, store_id)
        active = self.registry.filter(F.col("is_active")).select("model_id")
        rows = kpis.date_window(self.forecasts.filter(F.col("is_published") & (F.col("store_id") == store_id)),
                                "forecast_date", start, end).join(active, "model_id", "left_semi")
        page = rows.orderBy("forecast_date", "model_id").offset(offset).limit(limit)
        if page.isEmpty():
            raise NotFound(f"no published forecasts for store {store_id}")
        span = page.agg(F.min("forecast_date").alias("start"), F.max("forecast_date").alias("end"),
                        F.first("model_id").alias("model_id")).first()
        summary = {"start_date": span["start"], "end_date": span["end"], "model_id": span["model_id"]}
        latest = evaluate.latest_evaluations(self.evaluations, self.registry).filter(F.col("model_id") == span["model_id"]).first()
        summary["mape"] = None if latest is None else latest["mape"]
        return Page(page, rows.count(), summary)

    def model_accuracy(self, model_id: str) -> dict:
        """Latest evaluation of a model; a model without evaluations is not found."""
        latest = evaluate.latest_evaluations(self.evaluations, self.registry).filter(F.col("model_id") == model_id).first()
        if latest is None:
            raise NotFound(f"model {model_id} has no evaluations")
        return latest.asDict()

    def batch_forecasts(self, user_id: str, role: str, store_ids: list[int], per_store: int = 100) -> DataFrame:
        """Forecast pages of the requested stores the caller may read; none readable is a denial."""
        requested = self.users.sparkSession.createDataFrame([(int(s),) for s in store_ids], "store_id bigint")
        readable = self.stores_for(user_id, role)
        allowed = requested if readable is None else requested.join(readable, "store_id", "left_semi")
        if allowed.isEmpty():
            raise AccessDenied(f"user {user_id} may read none of the requested stores")
        pages = evaluate.published_pages(self.forecasts.join(allowed, "store_id", "left_semi"), self.registry,
                                         self.evaluations, per_store)
        if self.warnings is None:
            return pages
        warned = self.warnings.filter(F.col("is_active")).select("store_id").distinct().withColumn("has_warning", F.lit(True))
        return pages.join(warned, "store_id", "left").fillna(False, ["has_warning"])


def forecast_job(jobs: DataFrame, job_id: str) -> dict:
    """Job record lookup by id."""
    row = jobs.filter(F.col("job_id") == job_id).first()
    if row is None:
        raise NotFound(f"no forecast job {job_id}")
    return row.asDict()
