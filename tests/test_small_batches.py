"""Streams of small files: no shuffle within a batch, few state partitions, settings left alone."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyspark.operators.totals import sum_by
from tallyspark.streaming import jobs, runner
from tallyspark.streaming.runner import StreamPaths, run_stream

PARTITIONS = "spark.sql.shuffle.partitions"
KEPT = "spark.sql.streaming.numRecentProgressUpdates"


@pytest.fixture
def paths(tmp_path):
    watched = tmp_path / "watched"
    watched.mkdir()
    for i in range(2):
        (watched / f"part_{i}").write_text(f"TX,F,1990,Ada,{i + 1}\nTX,F,1990,Bo,5")
        os.utime(watched / f"part_{i}", (1_000 + i, 1_000 + i))
    return StreamPaths(str(watched), str(tmp_path / "output"), str(tmp_path / "checkpoint"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sums_of_a_one_file_batch_need_no_shuffle(spark, paths):
    plans = []
    records = jobs._records(jobs.observed_lines(spark, paths.input_dir))
    run_stream(records, lambda batch, _: plans.append(_plan(sum_by(batch, ["name"]))), paths.checkpoint_dir)
    assert len(plans) == 2
    assert not any("Exchange" in plan for plan in plans)


def test_state_has_no_more_partitions_than_tasks_run_at_once(spark, paths):
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, "40")
    try:
        jobs.cumulative_job(spark, paths, jobs.all_totals)
        assert spark.conf.get(PARTITIONS) == "40"
    finally:
        spark.conf.set(PARTITIONS, before)
    kept = [name for name in os.listdir(f"{paths.checkpoint_dir}/state/0") if name.isdecimal()]
    assert len(kept) == spark.sparkContext.defaultParallelism
    rows = {(r.batch_id, r.name): r.total for r in jobs.read_totals(spark, paths.output_dir).collect()}
    assert rows == {(0, "Ada"): 1, (0, "Bo"): 5, (1, "Ada"): 3, (1, "Bo"): 10}


def test_streams_side_by_side_leave_the_settings_as_they_were(spark, paths):
    before = spark.conf.get(PARTITIONS), spark.conf.get(KEPT)

    def run(i: int) -> int:
        own = paths.with_output(str(i))
        jobs.cumulative_job(spark, own, jobs.all_totals)
        return jobs.read_totals(spark, own.output_dir).count()

    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(run, range(3))) == [4, 4, 4]
    assert (spark.conf.get(PARTITIONS), spark.conf.get(KEPT)) == before


def test_local_checkpoints_use_the_plain_file_manager_unless_another_is_set(spark, paths):
    key, chosen = runner._FILE_MANAGER, runner._LOCAL_FILE_MANAGER.replace("FileSystemBased", "FileContextBased")
    lines = jobs.observed_lines(spark, paths.input_dir)
    seen = []
    run_stream(lines, lambda *_: seen.append(spark.conf.get(key)), paths.checkpoint_dir)
    assert spark.conf.get(key, None) is None
    spark.conf.set(key, chosen)
    try:
        run_stream(lines, lambda *_: seen.append(spark.conf.get(key)), f"{paths.checkpoint_dir}-2")
        assert spark.conf.get(key) == chosen
    finally:
        spark.conf.unset(key)
    assert seen == [runner._LOCAL_FILE_MANAGER] * 2 + [chosen] * 2
