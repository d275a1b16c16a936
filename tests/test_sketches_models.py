"""Approximate answers against brute force, and the name-letter models."""

from collections import defaultdict

from pyspark.sql import functions as F
from tallyspark.plans import history
from tallyspark.sources.tables import name_records


def test_approx_top_names_bounds(spark, mid_dir):
    top = history.approx_top_names(spark, mid_dir).collect()
    rows = name_records(spark, mid_dir, "name", "number").where("name is not null and number is not null").collect()
    totals = defaultdict(int)
    mass = 0
    for r in rows:
        totals[r.name] += r.number
        mass += abs(r.number)
    e = 0.001 * mass
    t100 = sorted(totals.values(), reverse=True)[min(99, len(totals) - 1)]
    names = {r.name for r in top}
    assert len(top) == min(100, len(totals)) == len(names)
    assert all(totals[r.name] >= t100 - e for r in top)
    assert all(n in names for n, v in totals.items() if v > t100 + e)
    assert all(abs(r.total_est - totals[r.name]) <= e for r in top)


def test_approx_distinct_within_bound(spark, mid_dir):
    est = {r.year: r for r in history.approx_distinct_names_by_year(spark, mid_dir).collect()}
    recs = name_records(spark, mid_dir, "year", "gender", "name").where("year is not null and name is not null")
    exact = recs.groupBy("year").agg(
        F.countDistinct(F.when(F.col("gender") == "F", F.col("name"))).alias("f"),
        F.countDistinct(F.when(F.col("gender") == "M", F.col("name"))).alias("m"),
        F.countDistinct("name").alias("a"),
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        g = est[r.year]
        for want, have in ((r.f, g.female_est), (r.m, g.male_est), (r.a, g.all_est)):
            assert have == 0 if want == 0 else abs(have - want) <= 0.08 * want
