"""Cleaning of the raw feeds into operational store and sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import iso_weekday, parse_exact_date
from tillwise.functions.numeric import clip, flag01, one_row, stack_counts
from tillwise.functions.text import clean_promo_interval, clean_state_holiday
from tillwise.operators.feed import last_per_key

# Competition distance recorded for stores without a known competitor.
NO_COMPETITOR_DISTANCE = 999999

SALES_COLUMNS = [
    "store_id", "sales_date", "day_of_week", "sales", "customers",
    "is_open", "promo", "state_holiday", "school_holiday",
]
STORE_COLUMNS = [
    "store_id", "store_type", "assortment", "competition_distance",
    "competition_open_since_month", "competition_open_since_year",
    "promo2", "promo2_since_week", "promo2_since_year", "promo_interval",
]


def clean_sales_rows(feed: DataFrame) -> DataFrame:
    """Per-row sales cleaning, before imputation and de-duplication.

    Drops rows without store or parsable date, recomputes the ISO weekday,
    clips negatives to 0, coerces the flags and zeroes closed days. Landing
    columns are kept for file order.
    """
    rows = feed.withColumn("sales_date", parse_exact_date(F.col("Date"))).filter(
        F.col("Store").isNotNull() & F.col("sales_date").isNotNull()
    )
    is_open = flag01(F.col("Open"), 1)
    return rows.select(
        F.col("Store").alias("store_id"),
        "sales_date",
        iso_weekday(F.col("sales_date")).alias("day_of_week"),
        F.when(is_open == 0, F.lit(0)).when(F.col("Sales") < 0, F.lit(0)).otherwise(F.col("Sales")).cast("bigint").alias("sales"),
        F.when(is_open == 0, F.lit(0)).when(F.col("Customers") < 0, F.lit(0)).otherwise(F.col("Customers")).cast("bigint").alias("customers"),
        (is_open == 1).alias("is_open"),
        (flag01(F.col("Promo"), 0) == 1).alias("promo"),
        clean_state_holiday(F.col("StateHoliday")).alias("state_holiday"),
        (flag01(F.col("SchoolHoliday"), 0) == 1).alias("school_holiday"),
        "received_at", "src_file", "src_line",
    )


def store_medians(rows: DataFrame) -> DataFrame:
    """Exact per-store medians of sales and customers over all cleaned rows.

    ``median`` aggregates a value -> count map per store with map-side
    combining, so a store holding a large share of rows costs memory in its
    distinct values, not its rows.
    """
    return rows.groupBy("store_id").agg(
        F.median("sales").alias("median_sales"), F.median("customers").alias("median_customers")
    )


def normalize_sales(feed: DataFrame) -> DataFrame:
    """One operational row per (store_id, sales_date).

    Missing sales/customers take the store's median over all its cleaned rows
    (duplicates and closed zeros included), rounded half to even, else 0; the
    last row per store and day in file order wins.
    """
    # All rows of a store meet in one task and are sorted once, by day and file order. The median, the last row of a day and
    # per-store steps after this one all read them as they are.
    newest_first = [F.desc("received_at"), F.desc("src_file"), F.desc("src_line")]
    rows = clean_sales_rows(feed).repartition("store_id").sortWithinPartitions("store_id", "sales_date", *newest_first)
    store, day = Window.partitionBy("store_id"), Window.partitionBy("store_id", "sales_date").orderBy(*newest_first)
    filled = rows.select("*", F.median("sales").over(store).alias("median_sales"), F.median("customers").over(store).alias("median_customers"),
                         F.row_number().over(day).alias("_place")).filter(F.col("_place") == 1)
    return filled.select(
        "store_id", "sales_date", "day_of_week",
        F.coalesce("sales", F.bround("median_sales", 0).cast("bigint"), F.lit(0).cast("bigint")).alias("sales"),
        F.coalesce("customers", F.bround("median_customers", 0).cast("bigint"), F.lit(0).cast("bigint")).alias("customers"),
        "is_open", "promo", "state_holiday", "school_holiday",
    )


def clean_store_rows(feed: DataFrame) -> DataFrame:
    """Per-row store cleaning (landing columns kept for file order)."""
    promo2 = flag01(F.col("Promo2"), 0) == 1
    distance = F.when(F.col("CompetitionDistance") < 0, F.lit(0.0)).otherwise(F.col("CompetitionDistance"))
    return feed.filter(F.col("Store").isNotNull()).select(
        F.col("Store").alias("store_id"),
        F.nullif(F.upper(F.trim("StoreType")), F.lit("")).alias("store_type"),
        F.nullif(F.lower(F.trim("Assortment")), F.lit("")).alias("assortment"),
        F.coalesce(F.bround(distance, 0).cast("int"), F.lit(NO_COMPETITOR_DISTANCE)).alias("competition_distance"),
        clip(F.col("CompetitionOpenSinceMonth"), 1, 12).cast("int").alias("competition_open_since_month"),
        F.col("CompetitionOpenSinceYear").cast("int").alias("competition_open_since_year"),
        promo2.alias("promo2"),
        F.when(promo2, clip(F.col("Promo2SinceWeek"), 1, 52)).cast("int").alias("promo2_since_week"),
        F.when(promo2, F.col("Promo2SinceYear")).cast("int").alias("promo2_since_year"),
        F.when(promo2, clean_promo_interval(F.col("PromoInterval"))).alias("promo_interval"),
        "received_at", "src_file", "src_line",
    )


def normalize_stores(feed: DataFrame) -> DataFrame:
    """One operational row per store: the last cleaned row in file order."""
    return last_per_key(clean_store_rows(feed), ["store_id"], STORE_COLUMNS[1:])


def cleaning_summary(sales_feed: DataFrame, store_feed: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Before/after counts of cleaning both feeds (one row)."""
    def count(df: DataFrame, cond=None) -> DataFrame:
        return df.agg((F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias("v"))

    parts = [
        ("sales_rows_before", count(sales_feed)),
        ("sales_rows_after", count(sales)),
        ("sales_null_sales_after", count(sales, F.col("sales").isNull())),
        ("sales_null_customers_after", count(sales, F.col("customers").isNull())),
        ("store_rows_before", count(store_feed)),
        ("store_rows_after", count(stores)),
        ("stores_with_competition", count(stores, F.col("competition_distance") != NO_COMPETITOR_DISTANCE)),
        ("stores_with_promo2", count(stores, F.col("promo2"))),
    ]
    names = [n for n, _ in parts]
    row = one_row(stack_counts(parts, "metric", "value"), "metric", "value", names)
    return row.select(
        "sales_rows_before", "sales_rows_after",
        (F.col("sales_rows_before") - F.col("sales_rows_after")).alias("sales_removed"),
        "sales_null_sales_after", "sales_null_customers_after",
        "store_rows_before", "store_rows_after",
        (F.col("store_rows_before") - F.col("store_rows_after")).alias("stores_removed"),
        "stores_with_competition", "stores_with_promo2",
    )


def approx_store_medians(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-store medians for very large stores (exact counts).

    ``percentile_approx`` keeps a bounded quantile sketch per store and merges
    sketches map-side, so memory does not grow with a store's row count. The
    rank error is at most n / accuracy.
    """
    rows = clean_sales_rows(feed)
    return rows.groupBy("store_id").agg(
        F.count("sales").alias("n_sales"),
        F.percentile_approx("sales", 0.5, accuracy).cast("double").alias("median_sales"),
        F.count("customers").alias("n_customers"),
        F.percentile_approx("customers", 0.5, accuracy).cast("double").alias("median_customers"),
    )
