"""Global positions come out in physical order and are 1..N without gaps."""
from tallyspark.operators.ranking import partition_sorted, sorted_by_total


def test_total_order_ties_by_name(spark):
    totals = spark.createDataFrame(
        [("Ben", 22), ("Ada", 22), ("Zoe", 30), ("Sam", 18), ("", 0), (" Ada", 22)], "name string, total long"
    )
    rows = sorted_by_total(totals).collect()
    assert [(r.name, r.pos) for r in rows] == [("Zoe", 1), (" Ada", 2), ("Ada", 3), ("Ben", 4), ("Sam", 5), ("", 6)]


def test_partition_sorted_layout(spark):
    names = [f"n{i}" for i in range(300)] + ["Zoë", "", "ada", "Ada "]
    totals = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, total long")
    out = partition_sorted(totals, 7)
    assert out.rdd.getNumPartitions() == 7
    per_part = out.rdd.glom().collect()
    for idx, part in enumerate(per_part):
        assert all(r.bucket == idx for r in part)
        assert [r.name for r in part] == sorted(r.name for r in part)
        assert [r.pos for r in part] == list(range(1, len(part) + 1))
    assert sum(len(p) for p in per_part) == len(names)
