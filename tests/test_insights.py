"""Reports over the sales history, forecasts for stores with little data, and the scheduled load chains."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same
from tillwise.plans import low_data
from tillwise.sources import tables


@pytest.fixture(scope="module")
def short_histories(spark, odd, tmp_path_factory):
    """The odd feeds with few or no days for some stores, and an attribute pair that only one of them has."""
    folder = str(tmp_path_factory.mktemp("short"))
    sales, stores = tables.sales_feed(spark, odd), tables.store_feed(spark, odd)
    from_day = F.when(F.col("Store") == 2, "2015-11-20").when(F.col("Store") == 3, "2015-12-20").when(F.col("Store") == 4, "9").otherwise("")
    sales.filter(F.col("Date") >= from_day).write.parquet(f"{folder}/sales_feed.parquet")
    alone = F.col("Store") == 3
    stores.withColumn("StoreType", F.when(alone, "q").otherwise(F.col("StoreType"))).write.parquet(f"{folder}/store_feed.parquet")
    return folder


def test_stores_with_little_data(spark, short_histories):
    got = low_data.low_data_forecast(spark, short_histories)
    sql = low_data.LOW_DATA_FORECAST_SQL
    folder = short_histories
    for name in ("sales_feed", "store_feed"):
        sql = sql.replace(f"FROM {name}", f"FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    assert assert_same(got, sql, folder, places=4) >= 3 * 42
    assert {r["basis"] for r in got.select("basis").distinct().collect()} >= {"own", "all"}
