"""Hand-computed results on small tables with unusual rows, all made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tallyspark.operators import ranking
from tallyspark.sources.files import batch_folder, read_batch_lines, parse_pair_lines, write_batch_lines
from tallyspark.sources.history_csv import load_history_csv, save_history_csv
from tallyspark.streaming import jobs
from tallyspark.streaming.runner import StreamPaths

RECORDS = "state string, gender string, year int, name string, number int"


@pytest.mark.parametrize("inner", ["\r", "\u0085", " ", ","])
def test_result_lines_keep_unusual_characters(spark, tmp_path, inner):
    root = str(tmp_path / "out")
    write_batch_lines(spark.createDataFrame([(f"(A{inner}b,-5)",)], "value string"), root, 0)
    row = parse_pair_lines(read_batch_lines(spark, root)).first()
    assert (row["name"], row["total"]) == (f"A{inner}b", -5)


def test_a_batch_rewritten_empty_loses_its_lines(spark, tmp_path):
    root = str(tmp_path / "out")
    line = spark.createDataFrame([("(A,1)",)], "value string")
    write_batch_lines(line, root, 0)
    write_batch_lines(line, root, 1)
    write_batch_lines(line.limit(0), root, 1)
    assert [r.batch_id for r in read_batch_lines(spark, root).collect()] == [0]


def test_ranks_share_ties_and_follow_negative_sums(spark):
    totals = spark.createDataFrame([(1, "a", 9), (1, "b", 9), (1, "c", -2), (2, "a", 0)], "year int, name string, total long")
    got = {(r.year, r.total): r["rank"] for r in ranking.ranks_in_year(totals).collect()}
    assert got == {(1, 9): 1, (1, -2): 3, (2, 0): 1}


def test_csv_round_trip_keeps_line_breaks(spark, tmp_path):
    names = ["a\nb", "a\rb", "a\\nb", "50%0A", "%", "\0", "a\0b", "", None]
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, number int")
    save_history_csv(rows, str(tmp_path / "csv"), escape_breaks=True)
    got = load_history_csv(spark, str(tmp_path / "csv"), escaped_breaks=True).orderBy("number").collect()
    assert [r.name for r in got] == names


def _feed(folder, files: int) -> str:
    os.makedirs(folder)
    for i in range(files):
        path = os.path.join(folder, f"part_{i}")
        with open(path, "w") as f:
            f.write("\n".join(f"CA,F,2000,name{i}x{j},{j}" for j in range(20)))
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return str(folder)


def test_running_totals_are_written_by_several_tasks(spark, tmp_path):
    paths = StreamPaths(_feed(tmp_path / "in", 1), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    jobs.cumulative_job(spark, paths, jobs.all_totals, persistence="MEMORY_ONLY")
    parts = [f for f in os.listdir(batch_folder(paths.output_dir, 0)) if f.startswith("part-")]
    assert len(parts) > 1
    assert jobs.read_totals(spark, paths.output_dir).count() == 20


def test_all_progress_records_are_returned(spark, tmp_path):
    paths = StreamPaths(_feed(tmp_path / "in", 104), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    progress = jobs.per_batch_job(spark, paths, jobs.count_by_name)
    assert len({p["batchId"] for p in progress if p["numInputRows"]}) == 104
