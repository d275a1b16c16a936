"""Balanced partitions and birth-year ranges, on made-up rows and the stored tables."""

from __future__ import annotations

import random

import pytest
from tallyspark.plans.history import balanced_name_partitions
from tallyspark.sources.tables import name_records


def check_bound(rows, n):
    """Partitions of several names pass an even share by the rarest name's rows at most."""
    total, parts = sum(r.n_rows for r in rows), {}
    for r in rows:
        parts.setdefault(r.partition, []).append(r.n_rows)
    assert len({r.name for r in rows}) == len(rows) and all(0 <= p < n for p in parts)
    assert all(len(sizes) == 1 or sum(sizes) <= total / n + min(sizes) for sizes in parts.values())
    return parts


@pytest.mark.parametrize("n", [1, 2, 7, 40])
def test_partitions_stay_within_an_even_share(spark, tmp_path, n):
    rng = random.Random(n)
    sizes = [900, 300, 290, *[rng.randint(1, 30) for _ in range(60)], *[1] * 50]
    rows = [("CA", "F", 2000, f"n{i}", None if i == 5 else 2) for i, size in enumerate(sizes) for _ in range(size)] + [("CA", "F", 2000, None, 1)] * 40
    spark.createDataFrame(rows, "state string, gender string, year int, name string, number int").write.parquet(str(tmp_path / "name_records.parquet"))
    got = balanced_name_partitions(spark, str(tmp_path), n).collect()
    assert {r.name: (r.n_rows, r.total) for r in got} == {f"n{i}": (size, 0 if i == 5 else 2 * size) for i, size in enumerate(sizes)}
    assert len(check_bound(got, n)) == n
