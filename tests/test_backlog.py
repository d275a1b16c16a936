"""Files that wait in a watched folder are read by several streams, with the batches of a single one."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from tallyspark.streaming import jobs
from tallyspark.streaming.runner import StreamPaths


def _add(paths: StreamPaths, number: int, name: str, text: str) -> None:
    path = os.path.join(paths.input_dir, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def _totals(spark, paths: StreamPaths) -> list[tuple]:
    return sorted((r.batch_id, r.name, r.total) for r in jobs.read_totals(spark, paths.output_dir).collect())


def _wait_for_each_other(monkeypatch, module) -> None:
    """Let a batch of ``module`` go on only while another one is being worked on."""
    both, number_lines = threading.Barrier(2), module.number_lines

    def numbered(lines):
        both.wait(60)
        return number_lines(lines)

    monkeypatch.setattr(module, "number_lines", numbered)


@pytest.fixture
def paths(tmp_path):
    return StreamPaths(str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "check"))


OPERATIONS = {
    "plain": jobs.count_by_name,
    "by total": jobs.count_by_name_by_total,
    "in buckets": jobs.count_by_name_partition_sorted(100),
    "by name": jobs.count_by_name_sorted,
    "by year": jobs.count_by_key("year"),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_waiting_files_are_read_at_the_same_time(spark, paths, name):
    for i in range(4):
        _add(paths, i, f"part_{i}", f"CA,F,2000,N{i},{i}\nCA,F,2000,Ann,1")
    both = threading.Barrier(2)

    def operation(records):
        both.wait(60)  # ends only if another batch is being worked on
        return OPERATIONS[name](records)

    jobs.per_batch_job(spark, paths, operation)
    want = [(i, "2000", i + 1) for i in range(4)] if name == "by year" else [row for i in range(4) for row in ((i, f"N{i}", i), (i, "Ann", 1))]
    assert _totals(spark, paths) == sorted(want)


def test_waiting_lines_are_stored_at_the_same_time(spark, paths, monkeypatch):
    _wait_for_each_other(monkeypatch, jobs)
    for i in range(4):
        _add(paths, i, f"part_{i}", f"first {i}\n\nlast")
    jobs.lines_capture_job(spark, paths)
    got = sorted(map(tuple, jobs.read_captured_lines(spark, paths.output_dir).collect()))
    assert got == [(i, f"part_{i}", n, value) for i in range(4) for n, value in enumerate((f"first {i}", "", "last"), 1)]


def test_batches_are_numbered_on_over_parts_and_restarts(spark, paths):
    names = ["b", "sub/b", "{x,y}", "empty", "a b", "_hidden/b", "z"]
    for i, name in enumerate(names):
        _add(paths, i, name, "" if name == "empty" else f"CA,F,2000,N{i},{i}")
    failing = [True]

    def operation(records):
        if failing and records.where("name = 'N4'").count():
            raise RuntimeError("made up for the test")
        return jobs.count_by_name(records)

    with pytest.raises(RuntimeError):
        jobs.per_batch_job(spark, paths, operation)
    failing.clear()
    _add(paths, 20, "later", "CA,F,2000,Late,9")
    jobs.per_batch_job(spark, paths, operation)
    want = [(0, "N0", 0), (1, "N1", 1), (2, "N2", 2), (4, "N4", 4), (5, "N6", 6), (6, "Late", 9)]
    assert _totals(spark, paths) == want
    assert jobs.per_batch_job(spark, paths, operation) == []  # nothing is read twice
    with pytest.raises(ValueError):
        jobs.per_batch_job(spark, paths, operation, interval_ms=100, drain=True)


def test_a_checkpoint_of_a_single_stream_goes_on_as_one(spark, paths):
    _add(paths, 0, "part_0", "CA,F,2000,Ann,5")
    jobs.per_batch_job(spark, paths, jobs.count_by_name, interval_ms=100, drain=True)
    _add(paths, 1, "part_1", "CA,F,2000,Bo,1")
    jobs.per_batch_job(spark, paths, jobs.count_by_name)
    assert _totals(spark, paths) == [(0, "Ann", 5), (1, "Bo", 1)]
