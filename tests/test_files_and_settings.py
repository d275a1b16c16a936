"""Chunk files, the CSV history round trip, text sinks and configuration checks."""

import os

import pytest
from pyspark.sql import functions as F
from tallyspark.sources.history_csv import load_history_csv, save_history_csv
from tallyspark.sources.tables import name_records, run_settings
from tallyspark.streaming.settings import StreamSettings, storage_level, validate_settings


def test_csv_round_trip_keeps_nulls_empties_and_spaces(spark, odd_dir, tmp_path):
    records = name_records(spark, odd_dir, "state", "gender", "year", "name", "number")
    folder = str(tmp_path / "csv")
    save_history_csv(records, folder)
    back = load_history_csv(spark, folder)
    assert [f.dataType.simpleString() for f in back.schema] == ["string", "string", "int", "string", "int"]
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0


def test_csv_without_source_fails(spark):
    with pytest.raises(ValueError):
        load_history_csv(spark, None)


def test_settings_validation(spark, small_dir):
    checked = {r.config: (r.valid, r.reason) for r in validate_settings(run_settings(spark, small_dir)).collect()}
    assert checked["cfg_01"] == (True, None)
    assert checked["cfg_26"] == (False, "unknown_operation")
    assert checked["cfg_28"] == (False, "unknown_operation")
    assert checked["cfg_27"] == (False, "unknown_persistence")
    assert checked["cfg_30"] == (False, "unknown_persistence")
    with pytest.raises(ValueError):
        StreamSettings("x", "countByName", 0)
    with pytest.raises(ValueError):
        StreamSettings("x", "countByName", 1000, persistence="OFF_HEAP")
    assert StreamSettings("x", "top100Names", 1000).effective_partitions == 12
    with pytest.raises(ValueError):
        storage_level("disk_only")


def test_scans_prune_columns(spark, small_dir):
    from tallyspark.plans import history

    plan = history.count_by_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<year:int,number:int>" in plan
    top = history.most_common_names(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top


def test_gender_partitioned_sums_before_spreading(spark, small_dir):
    from tallyspark.plans import history

    df = history.predict_gender_partitioned(spark, small_dir, 5)
    plan = df._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange")
    assert "HashAggregate" in plan[first_exchange:], plan
    assert "PythonUDF" not in plan
    assert df.where(F.col("share").isNotNull()).count() > 0


def test_partitioned_sums_keep_each_key_in_one_partition(spark, small_dir):
    from tallyspark.plans import history

    for fn, key in ((history.count_by_year_partitioned, "year"), (history.count_by_gender_partitioned, "gender")):
        for n in (3, 12):
            df = fn(spark, small_dir, n)
            assert df.rdd.getNumPartitions() == n
            parts = df.rdd.glom().collect()
            seen = {}
            for i, part in enumerate(parts):
                for r in part:
                    assert seen.setdefault(r[key], i) == i
            plain = {r[key]: r.total for r in (history.count_by_year if key == "year" else history.count_by_gender)(spark, small_dir).collect()}
            assert {r[key]: r.total for p in parts for r in p} == plain


def test_count_text_lines_matches_written_feed(spark, small_dir, tmp_path):
    from tallyspark.sources.files import count_text_lines, write_line_files
    from tallyspark.sources.tables import name_feed

    feed = name_feed(spark, small_dir)
    folder = str(tmp_path / "feed")
    written = write_line_files(feed, folder, "file_name", "line_no", "value").collect()
    row = count_text_lines(spark, folder).first()
    assert row.n_lines == feed.count() == sum(r.n_lines for r in written)
    assert row.n_files == feed.select("file_name").distinct().count() == len(os.listdir(folder))
