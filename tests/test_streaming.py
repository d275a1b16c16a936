"""A three-batch stream built by the test: per-batch and running totals, top
lists, a restart on the same checkpoint, storage levels and the rejects table.

All rows are made up for the test. Batch 1 skips Ben (running totals must keep
him) and Ada and Ben tie at the cut in batch 2.
"""

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.streaming import jobs
from tallyspark.streaming.runner import StreamPaths
from tallyspark.streaming.settings import STORAGE_LEVELS

BATCHES = [
    "state,gender,year,name,number\nCA,F,2010,Ada,10\nTX,F,2010,Ada,5\nCA,M,2010,Ben,12\nCA,F,2010,Sam,4\nTX,M,2010,Sam,6",
    "CA,F,2011,Ada,7\nCA,F,2011,Zoe,22\nTX,M,2011,Sam,3\nTX,M,oops,Ben,9",
    "NY,F,2012,Zoe,8\nNY,M,2012,Ben,10\nNY,F,2012,Sam,5",
]
PER_BATCH = [
    {"Ada": 15, "Ben": 12, "Sam": 10},
    {"Ada": 7, "Sam": 3, "Zoe": 22},
    {"Ben": 10, "Sam": 5, "Zoe": 8},
]
RUNNING = [
    {"Ada": 15, "Ben": 12, "Sam": 10},
    {"Ada": 22, "Ben": 12, "Sam": 13, "Zoe": 22},
    {"Ada": 22, "Ben": 22, "Sam": 18, "Zoe": 30},
]
BASE_MS = 1_700_000_000_000


def stage(folder, upto=len(BATCHES), start=0):
    os.makedirs(folder, exist_ok=True)
    for i in range(start, upto):
        path = os.path.join(folder, f"part_{i + 1}")
        with open(path, "w") as fh:
            fh.write(BATCHES[i])
        ns = (BASE_MS + i * 60_000) * 1_000_000
        os.utime(path, ns=(ns, ns))


@pytest.fixture()
def paths(tmp_path):
    folder = str(tmp_path / "in")
    stage(folder)
    return StreamPaths(folder, str(tmp_path / "out"), str(tmp_path / "ck"))


def by_batch(df, key="name"):
    out = {}
    for r in df.collect():
        out.setdefault(r.batch_id, {})[r[key]] = r.total
    return [out.get(b, {}) for b in range(len(BATCHES))]


def test_per_batch_totals(spark, paths):
    jobs.per_batch_job(spark, paths, jobs.count_by_name)
    rows = jobs.read_totals(spark, paths.output_dir)
    assert by_batch(rows) == PER_BATCH
    assert {r.value for r in rows.where("batch_id = 0").collect()} == {"(Ada,15)", "(Ben,12)", "(Sam,10)"}


def test_single_ordered_file_per_batch(spark, paths):
    jobs.per_batch_job(spark, paths, jobs.count_by_name_by_total)
    rows = jobs.read_totals(spark, paths.output_dir)
    files = rows.groupBy("batch_id").agg(F.countDistinct("value").alias("n"), F.count("*").alias("c"))
    assert all(r.n == r.c for r in files.collect())
    first = [r.name for r in rows.where("batch_id = 1").orderBy("pos").collect()]
    assert first == ["Zoe", "Ada", "Sam"]
    for b in range(3):
        folder = os.path.join(paths.output_dir, f"batch_id={b}")
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1


def test_running_totals_and_top(spark, paths, tmp_path):
    jobs.cumulative_job(spark, paths, jobs.all_totals)
    assert by_batch(jobs.read_totals(spark, paths.output_dir)) == RUNNING
    top = paths.with_output("top")
    jobs.cumulative_job(spark, top, jobs.top_names(2))
    rows = jobs.read_totals(spark, top.output_dir).orderBy("batch_id", "pos").collect()
    assert [(r.batch_id, r.name, r.total, r.pos) for r in rows] == [
        (0, "Ada", 15, 1), (0, "Ben", 12, 2),
        (1, "Ada", 22, 1), (1, "Zoe", 22, 2),
        (2, "Zoe", 30, 1), (2, "Ada", 22, 2),
    ]
    part = paths.with_output("part")
    jobs.cumulative_job(spark, part, jobs.top_names_partitioned(2, 3))
    prow = jobs.read_totals(spark, part.output_dir).orderBy("batch_id", "pos").collect()
    assert [(r.batch_id, r.name, r.pos) for r in prow] == [(r.batch_id, r.name, r.pos) for r in rows]


@pytest.mark.parametrize("level", ["NONE", "MEMORY_ONLY"])
def test_top_lists_from_buckets_follow_falling_totals(spark, tmp_path, level):
    from tallyspark.operators.ranking import last_digit_first

    folder = tmp_path / "in"
    folder.mkdir()
    # Names leave the lists when their totals fall; the last batch has no record at all.
    batches = [{f"N{i}": 10 + i for i in range(40)}, {"N39": -45, "N38": 1}, {"N37": -100, "N0": 500}, {}, {"Ñ": 47}]
    for i, batch in enumerate(batches):
        (folder / f"part_{i}").write_text("\n".join(["no record", *[f"CA,F,2010,{name},{n}" for name, n in batch.items()]]))
        os.utime(folder / f"part_{i}", (1_700_000_000 + i, 1_700_000_000 + i))
    orders = {"top": (jobs.top_names(3), None, lambda r: (-r[1], r[0])), "head": (jobs.bucket_head(3), last_digit_first(), lambda r: (r[1] % 10, r[1], r[0]))}
    for name, (operation, order, key) in orders.items():
        paths = StreamPaths(str(folder), str(tmp_path / name), str(tmp_path / f"{name}-check"))
        jobs.top_list_job(spark, paths, operation, order, 3, persistence=level)
        got = {}
        for r in jobs.read_totals(spark, paths.output_dir).orderBy("batch_id", "pos").collect():
            got.setdefault(r.batch_id, []).append((r.name, r.total))
        totals = {}
        for i, batch in enumerate(batches):
            for n, x in batch.items():
                totals[n] = totals.get(n, 0) + x
            assert got[i] == sorted(totals.items(), key=key)[:3], (name, i)


def test_bucket_head_is_not_a_top_list(spark, paths):
    jobs.cumulative_job(spark, paths, jobs.bucket_head(2))
    rows = jobs.read_totals(spark, paths.output_dir).orderBy("batch_id", "pos").collect()
    assert [(r.batch_id, r.name, r.total) for r in rows] == [
        (0, "Sam", 10), (0, "Ben", 12),
        (1, "Ben", 12), (1, "Ada", 22),
        (2, "Zoe", 30), (2, "Ada", 22),
    ]


def test_restart_equals_uninterrupted(spark, tmp_path):
    folder = str(tmp_path / "in")
    stage(folder, upto=2)
    paths = StreamPaths(folder, str(tmp_path / "out"), str(tmp_path / "ck"))
    jobs.cumulative_job(spark, paths, jobs.all_totals)
    assert by_batch(jobs.read_totals(spark, paths.output_dir))[:2] == RUNNING[:2]
    stage(folder, start=2)
    jobs.cumulative_job(spark, paths, jobs.all_totals)
    assert by_batch(jobs.read_totals(spark, paths.output_dir)) == RUNNING


def test_every_storage_level_gives_the_same_rows(spark, paths):
    for level in STORAGE_LEVELS:
        p = paths.with_output(level.lower())
        jobs.per_batch_job(spark, p, jobs.count_by_name, persistence=level)
        assert by_batch(jobs.read_totals(spark, p.output_dir)) == PER_BATCH


def test_unknown_storage_level_refused_before_reading(spark, paths):
    with pytest.raises(ValueError):
        jobs.per_batch_job(spark, paths, jobs.count_by_name, persistence="memory_only")
    assert not os.path.exists(paths.checkpoint_dir)


def test_line_numbers_and_empty_last_line(spark, tmp_path):
    from tallyspark.sources.files import read_line_files

    folder = tmp_path / "f"
    folder.mkdir()
    (folder / "part_1").write_text("a\n\nb\n")
    rows = sorted((r.line_no, r.value) for r in read_line_files(spark, str(folder)).collect())
    assert rows == [(1, "a"), (2, ""), (3, "b"), (4, "")]


def test_line_numbers_across_splits(spark, tmp_path):
    from tallyspark.sources.files import read_line_files

    folder = tmp_path / "big"
    folder.mkdir()
    lines = [f"CA,F,2010,N{i},{i}" if i % 7 else "" for i in range(1, 2001)]
    (folder / "part_1").write_text("\n".join(lines))
    (folder / "part_2").write_text("x\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_line_files(spark, str(folder))
        assert df.rdd.getNumPartitions() > 4
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = sorted((r.file_name, r.line_no, r.value) for r in rows)
    want = sorted([("part_1", i + 1, v) for i, v in enumerate(lines)] + [("part_2", 1, "x"), ("part_2", 2, "y"), ("part_2", 3, "")])
    assert got == want


def test_configured_run_refuses_invalid_settings(spark, paths):
    from tallyspark.streaming.settings import StreamSettings

    with pytest.raises(ValueError):
        jobs.operation_job(spark, paths, StreamSettings("bad", "countbyname", 1000))
    assert not os.path.exists(paths.checkpoint_dir)


def test_stop_after_batch_then_resume(spark, paths):
    first = jobs.cumulative_job(spark, paths, jobs.all_totals, stop_after_batch=0)
    assert [p["batchId"] for p in first if p["numInputRows"]] == [0]
    assert [f for f in os.listdir(os.path.join(paths.checkpoint_dir, "commits")) if f.isdigit()] == ["0"]
    assert by_batch(jobs.read_totals(spark, paths.output_dir))[0] == RUNNING[0]
    jobs.cumulative_job(spark, paths, jobs.all_totals)
    assert by_batch(jobs.read_totals(spark, paths.output_dir)) == RUNNING
