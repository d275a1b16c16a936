"""Readers of the stored Parquet tables the jobs run on.

Each reader selects only the columns its jobs use, so the Parquet scan prunes the
rest (``ReadSchema`` in the plan) and filters written after it are pushed into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names inside a data folder.
NAME_RECORDS = "name_records"
NAME_FEED = "name_feed"
BATCH_PROGRESS = "batch_progress"
RUN_SETTINGS = "run_settings"
WATCH_LIST = "watch_list"
BIRTH_REGISTER = "birth_register"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, table))
    return df.select(*columns) if columns else df


def name_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Typed count reports: state, gender, year, name, number."""
    return read_table(spark, data_dir, NAME_RECORDS, *columns)


def name_feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Raw feed lines: file_name, line_no, value, written_at."""
    return read_table(spark, data_dir, NAME_FEED, *columns)


def batch_progress(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Progress records of finished micro-batches."""
    return read_table(spark, data_dir, BATCH_PROGRESS, *columns)


def run_settings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Stream configurations, one row per config."""
    return read_table(spark, data_dir, RUN_SETTINGS, *columns)


def watch_list(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Names followed around a TV series premiere."""
    return read_table(spark, data_dir, WATCH_LIST, *columns)


def birth_register(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Typed count reports of a second register: name, gender, year, number."""
    return read_table(spark, data_dir, BIRTH_REGISTER, *columns)
