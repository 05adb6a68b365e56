"""Write jobs: atomic commits, idempotent upserts, window refresh, ingestion gate, landing failures."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tillwise.operators import clean, kpis, quality
from tillwise.sources import tables


SALES_HEADER = "Store,DayOfWeek,Date,Sales,Customers,Open,Promo,StateHoliday,SchoolHoliday\n"
STORE_HEADER = ("Store,StoreType,Assortment,CompetitionDistance,CompetitionOpenSinceMonth,CompetitionOpenSinceYear,"
                "Promo2,Promo2SinceWeek,Promo2SinceYear,PromoInterval\n")


def _files(files: dict) -> str:
    root = tempfile.mkdtemp(prefix="landing-test-")
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    return root


def _clean_sales_text(store=1):
    # Made-up store sales lines for the test.
    return SALES_HEADER + f"{store},5,2015-07-31,5263,555,1,1,0,1\n{store},4,2015-07-30,5020,546,1,1,0,1\n"


def _clean_feeds(spark):
    ts = dt.datetime(2015, 8, 1)
    sales = [(1, 4, "2015-07-30", 5020, 546, 1, 1, "0", 1, "f1.csv", 2, ts),
             (1, 5, "2015-07-31", 5263, 555, 1, 1, "0", 1, "f1.csv", 3, ts),
             (2, 5, "2015-07-31", 6064, 625, 1, 1, "0", 1, "f1.csv", 4, ts)]
    stores = [(1, "c", "a", 1270.0, 9, 2008, 0, None, None, None, "s.csv", 2, ts),
              (2, "a", "a", 570.0, 11, 2007, 1, 13, 2010, "Jan,Apr,Jul,Oct", "s.csv", 3, ts)]
    s_schema = ("Store bigint, DayOfWeek int, Date string, Sales int, Customers int, Open int, Promo int, "
                "StateHoliday string, SchoolHoliday int, src_file string, src_line bigint, received_at timestamp")
    t_schema = ("Store bigint, StoreType string, Assortment string, CompetitionDistance double, "
                "CompetitionOpenSinceMonth int, CompetitionOpenSinceYear int, Promo2 int, Promo2SinceWeek int, "
                "Promo2SinceYear int, PromoInterval string, src_file string, src_line bigint, received_at timestamp")
    return spark.createDataFrame(sales, s_schema), spark.createDataFrame(stores, t_schema)


def test_constraint_gate_raises(spark):
    sales, stores = _clean_feeds(spark)
    bad_stores = clean.normalize_stores(stores).withColumn("store_type", F.lit("Z"))
    with pytest.raises(quality.ConstraintViolation):
        quality.assert_no_violations(quality.constraint_violations(bad_stores, clean.normalize_sales(sales)))


def test_grants_are_added_once_and_only_for_known_parents(spark, sf01):
    from tillwise.operators.access import grant_store_access
    from tillwise.plans import marts

    users, grants = tables.user_profiles(spark, sf01), tables.store_access(spark, sf01)
    stores = marts.normalized_stores(spark, sf01)
    user = users.orderBy("user_id").first()["user_id"]
    store = stores.orderBy("store_id").first()["store_id"]
    req = spark.createDataFrame([(user, store), (user, 999999), ("nobody", store)], "user_id string, store_id bigint")
    once = grant_store_access(grants, users, stores, req, dt.datetime(2016, 1, 1))
    twice = grant_store_access(once, users, stores, req, dt.datetime(2016, 1, 2))
    assert once.count() == twice.count() <= grants.count() + 1
    assert once.filter((F.col("user_id") == user) & (F.col("store_id") == store)).count() == 1
