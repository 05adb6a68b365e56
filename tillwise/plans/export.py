"""Bulk hand-out of the sales table in pages that continue after the last row seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import clean
from tillwise.operators.ranking import global_position
from tillwise.plans.reference_sql import NORMALIZED_SALES, with_ctes
from tillwise.sources import tables
from tillwise.sources.warehouse import Warehouse

#: Rows of a page, the largest page that reads allow.
PAGE_ROWS = 1000


def sales_order() -> list:
    """Latest day first, then by store."""
    return [F.col("sales_date").desc(), F.col("store_id").asc()]


def page_index(sales: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """One row for each page of all ``sales``: its first and last key, row count and total.

    Rows are numbered by range-partitioned running counts, so no task sees the whole table.
    """
    placed = global_position(sales.select("sales_date", "store_id", "sales"), sales_order())
    key = F.struct((-F.unix_date("sales_date")).alias("day"), "store_id", "sales_date")
    pages = placed.groupBy(F.floor((F.col("position") - 1) / page_rows).alias("page")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("row_count"), F.sum("sales").alias("total_sales"))
    return pages.select(
        (F.col("page") + 1).cast("bigint").alias("page_no"), F.col("first.sales_date").alias("first_date"), F.col("first.store_id").alias("first_store_id"),
        F.col("last.sales_date").alias("last_date"), F.col("last.store_id").alias("last_store_id"), "row_count", "total_sales")


def page_after(wh: Warehouse, table: str, last_date: dt.date | None = None, last_store_id: int | None = None, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The page that follows a given last row, or the first page without one.

    ``table`` is stored by month (``yyyy-MM``). Months are read from the last row's on until the page is full, so a
    page costs the same wherever it lies.
    """
    months = sorted(wh.partitions(table), reverse=True)
    after = F.lit(True)
    if last_date is not None:
        months = [m for m in months if m <= f"{last_date:%Y-%m}"]
        after = (F.col("sales_date") < F.lit(last_date)) | ((F.col("sales_date") == F.lit(last_date)) & (F.col("store_id") > last_store_id))
    page = wh.read(table, []).filter(after)
    found: list = []
    for month in months:
        if len(found) == page_rows:
            break
        found += wh.read(table, [month]).filter(after).orderBy(*sales_order()).limit(page_rows - len(found)).collect()
    return wh.spark.createDataFrame(found, page.schema)


def sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_index(clean.normalize_sales(tables.sales_feed(spark, data_dir)))


SALES_EXPORT_SQL = with_ctes(NORMALIZED_SALES + """,
placed AS (SELECT *, row_number() OVER (ORDER BY sales_date DESC, store_id) - 1 AS p FROM normalized_sales)""", f"""
SELECT (p // {PAGE_ROWS} + 1)::BIGINT AS page_no, first(sales_date ORDER BY p) AS first_date, first(store_id ORDER BY p) AS first_store_id,
  last(sales_date ORDER BY p) AS last_date, last(store_id ORDER BY p) AS last_store_id, count(*) AS row_count, sum(sales)::BIGINT AS total_sales
FROM placed GROUP BY p // {PAGE_ROWS}
""")
