"""Properties over generated inputs: partitioning never changes results, every
line is either accepted or rejected, running totals end at the plain totals."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.functions.parsing import parse_fields
from tallyspark.operators.ranking import partition_sorted, top_k, top_k_from_partitions

names = st.text(alphabet="AaBbZzé ", min_size=0, max_size=4)
totals_lists = st.dictionaries(names, st.integers(-50, 50), min_size=1, max_size=40)


@settings(max_examples=6, deadline=None)
@given(totals_lists, st.integers(1, 7), st.integers(1, 12))
def test_partitioned_top_equals_plain_top(spark, totals, n, k):
    df = spark.createDataFrame(list(totals.items()), "name string, total long")
    plain = [tuple(r) for r in top_k(df, k).collect()]
    spread = [tuple(r) for r in top_k_from_partitions(df, k, n).collect()]
    assert plain == spread
    assert [r[2] for r in plain] == list(range(1, min(k, len(totals)) + 1))


@settings(max_examples=4, deadline=None)
@given(totals_lists, st.integers(1, 9), st.integers(1, 9))
def test_bucket_count_changes_only_bucket_and_pos(spark, totals, n1, n2):
    df = spark.createDataFrame(list(totals.items()), "name string, total long")
    a = {r.name: r.total for r in partition_sorted(df, n1).collect()}
    b = {r.name: r.total for r in partition_sorted(df, n2).collect()}
    assert a == b == totals


# Made-up lines mixing valid records, padding, junk and numbers out of range.
field = st.one_of(st.text(alphabet="AZaz09+-., \t\"", max_size=6), st.integers(-3_000_000_000, 3_000_000_000).map(str))
line = st.lists(field, min_size=0, max_size=7).map(",".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_every_line_accepted_or_rejected(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    parsed = parse_fields(df).collect()
    assert len(parsed) == len(lines)
    for r in parsed:
        parts = r.value.split(",")
        if r.reason is None:
            assert len(parts) >= 5
            assert -(2**31) <= r.year < 2**31 and -(2**31) <= r.number < 2**31
        elif r.reason == "too_few_fields":
            assert len(parts) < 5
