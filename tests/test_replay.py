"""Feeds replayed by intervals, request times, and results replaced in one step. All rows are made up."""

from __future__ import annotations

import os

import pytest

from tallyspark.sources import attempts
from tallyspark.sources.files import read_batch_lines, write_batch_lines, write_batches_lines

START_S = 1_700_000_400  # at a full minute


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), "batch_id long, value string")


def read(spark, root):
    return sorted((r.batch_id, r.value) for r in read_batch_lines(spark, root).collect())


@pytest.mark.parametrize("step", ["write", "move", "mark"])
def test_interrupted_rewrite_leaves_the_old_lines(spark, tmp_path, monkeypatch, step):
    root = str(tmp_path / "out")
    write_batch_lines(lines(spark, (0, "(a,1)"), (0, "(b,1)")), root, 0)

    def cut_off(spark, attempt_dir, folder):
        """Stops where a crash could, with all, some or none of the files moved."""
        files, to_path = attempts.file_system(spark, folder)
        parts = [s.getPath() for s in files.listStatus(to_path(attempt_dir)) if s.getPath().getName().startswith("part-")]
        for i, part in enumerate(parts if step == "mark" else parts[:1] if step == "move" else []):
            files.rename(part, to_path(f"{folder}/part-00001-{i:05d}.txt"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr("tallyspark.sources.files.publish", cut_off)
        write_batch_lines(lines(spark, (0, "(c,1)"), (0, "(d,1)")), root, 0, single_file=False)
    assert read(spark, root) == [(0, "(a,1)"), (0, "(b,1)")]
    write_batch_lines(lines(spark, (0, "(e,1)")), root, 0)
    assert read(spark, root) == [(0, "(e,1)")]


def test_a_batch_without_lines_replaces_its_old_ones(spark, tmp_path):
    root = str(tmp_path / "out")
    write_batches_lines(lines(spark, (0, "(a,1)"), (1, "(b,1)"), (2, "(c,1)")), root)
    write_batches_lines(lines(spark, (0, "(a,2)")), root, batches=lines(spark, (0, ""), (1, "")))
    assert read(spark, root) == [(0, "(a,2)"), (2, "(c,1)")]
