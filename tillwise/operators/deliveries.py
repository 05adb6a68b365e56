"""Reports on how the feeds were delivered: issues by day, restated figures and missing days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_day
from tillwise.operators.clean import clean_sales_rows
from tillwise.operators.feed import file_order
from tillwise.operators.quality import SALES_DATE_SPAN


def store_system(src_file: Column) -> Column:
    """Folder of a landed file without a last part that names the day (eight digits)."""
    return F.regexp_replace(F.regexp_extract(src_file, r"(?s)\A(.*)/", 1), r"(\A|/)[0-9]{8}\z", "")


def issues_by_delivery_day(sales_feed: DataFrame, store_feed: DataFrame, hits: DataFrame) -> DataFrame:
    """Rows, rows with an error, errors and warnings per received day and store system of both feeds.

    Days without issues are included. A row counts once among the rows with an error,
    however many rules it breaks.
    """
    place = [utc_day(F.col("received_at")).alias("delivery_day"), store_system(F.col("src_file")).alias("store_system")]
    keys = ["table_name", "delivery_day", "store_system"]
    read = None
    for table, feed in (("sales", sales_feed), ("stores", store_feed)):
        rows = feed.groupBy(F.lit(table).alias("table_name"), *place).agg(F.count(F.lit(1)).alias("rows_read"))
        read = rows if read is None else read.unionByName(rows)
    errors, warnings = (F.when(F.col("severity") == s, F.col("n")) for s in ("error", "warning"))
    lines = hits.groupBy("table_name", "src_file", "src_line", "received_at").agg(
        F.max(errors).alias("error_rows"), F.sum(errors).alias("error_count"), F.sum(warnings).alias("warning_count"))
    counts = ["error_rows", "error_count", "warning_count"]
    found = lines.groupBy("table_name", *place).agg(*[F.sum(c).alias(c) for c in counts])
    return read.join(found, keys, "left").select(
        *keys, "rows_read", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def restatements(feed: DataFrame, days_to_publish: int = 2) -> DataFrame:
    """Store days whose sales figure changed after it was published.

    A figure is published ``days_to_publish`` days after its sales day, from the rows
    received by then; the last row in file order counts.
    """
    rows = clean_sales_rows(feed).filter(F.col("sales").isNotNull())
    in_time = utc_day(F.col("received_at")) < F.date_add("sales_date", days_to_publish)
    figures = rows.groupBy("store_id", "sales_date").agg(
        F.max_by("sales", F.when(in_time, file_order())).alias("published_sales"),
        F.max_by("sales", file_order()).alias("current_sales"))
    published, current = F.col("published_sales"), F.col("current_sales")
    return figures.filter(~published.eqNullSafe(current)).select(
        "store_id", "sales_date", F.when(published.isNull(), "late").otherwise("corrected").alias("change_type"),
        "published_sales", "current_sales", (current - F.coalesce(published, F.lit(0))).alias("sales_change"))


def missing_days(sales: DataFrame, span: tuple[dt.date, dt.date] = SALES_DATE_SPAN) -> DataFrame:
    """Runs of days without a row between a store's first and last day within ``span``.

    ``sales`` has one row per store and day, so a store's window holds at most one row
    for each calendar day of the span.
    """
    following = F.lead("sales_date").over(Window.partitionBy("store_id").orderBy("sales_date"))
    days = sales.filter(F.col("sales_date").between(*map(F.lit, span))).select("store_id", "sales_date", following.alias("next"))
    missing = F.date_diff("next", "sales_date") - 1
    return days.filter(missing > 0).select(
        "store_id", F.date_add("sales_date", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"), missing.alias("missing_days"))
