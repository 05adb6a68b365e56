"""Readers for the landed tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_FEED = "sales_feed"
STORE_FEED = "store_feed"
USER_PROFILES = "user_profiles"
STORE_ACCESS = "store_access"
MODEL_REGISTRY = "model_registry"
MODEL_EVALUATIONS = "model_evaluations"
FORECAST_RESULTS = "forecast_results"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_FEED)


def store_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE_FEED)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_PROFILES)


def store_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE_ACCESS)


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_REGISTRY)


def model_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_EVALUATIONS)


def forecast_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECAST_RESULTS)
