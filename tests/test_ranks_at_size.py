"""Ranks over many rows equal a plain window, whatever other columns the rows carry."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_exact_date
from tillwise.operators.feed import REPEAT_CHUNK, repeat_rows
from tillwise.operators.ranking import global_position, rank_desc


def test_positions_and_ranks_of_fifty_thousand_rows(spark):
    rows = spark.range(50_000).select(
        "id", (F.xxhash64("id") % 9973).alias("value"), (F.col("id") % 4).alias("kind"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    order = [F.col("value").asc(), F.col("id").asc()]
    placed = global_position(rows, order, 8).withColumn("expected", F.row_number().over(Window.orderBy(*order)))
    assert placed.filter("position <> expected").isEmpty() and placed.count() == 50_000
    window = Window.partitionBy("kind").orderBy(F.desc("value"))
    ranked = rank_desc(rows, "value", ["kind"], partitions=8).withColumn("expected", F.rank().over(window))
    assert ranked.filter("rank <> expected").isEmpty() and ranked.count() == 50_000


def test_repeats_beyond_one_chunk(spark):
    rows = spark.createDataFrame([("a", 2 * REPEAT_CHUNK + 5), ("b", 1), ("c", 0)], "name string, n long")
    assert dict(repeat_rows(rows, "n").groupBy("name").count().collect()) == {"a": 2 * REPEAT_CHUNK + 5, "b": 1}


def test_date_with_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2014-06-03",), ("2014-06-03\n",)], "day string")
    assert [r[0] is None for r in rows.select(parse_exact_date(F.col("day"))).collect()] == [False, True]
