"""Batch jobs over the count-report history (``name_records``).

Names are compared exactly as stored (case, accents and surrounding spaces
matter); rows with a null in a column a job needs are ignored; repeated rows add;
every sum is a 64-bit ``total``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import insights, profiling, ranking, sketches
from tallyspark.operators.balance import spread_by_balanced_names
from tallyspark.operators.totals import delivered_by_key, name_totals, sum_by
from tallyspark.plans.sqlbits import NAME_TOTALS_CTE, bucket_sql
from tallyspark.sources.tables import name_records, watch_list

# Default hash-partition count of the partitioned operations.
DEFAULT_PARTITIONS = 12
# Partition count the partitioned top list spreads the totals over.
TOP_LIST_PARTITIONS = 10
# List length of the per-year and per-state top lists.
PER_GROUP_K = 10


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_totals(name_records(spark, data_dir, "name", "number"))


# --- per-name totals and their orderings ------------------------------------

COUNT_BY_NAME_SQL = f"WITH {NAME_TOTALS_CTE} SELECT name, total FROM name_totals"


def count_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of number per name over the whole history."""
    return _totals(spark, data_dir)


COUNT_BY_NAME_SORTED_SQL = f"""WITH {NAME_TOTALS_CTE}
SELECT name, total, (row_number() OVER (ORDER BY name DESC))::INT AS pos FROM name_totals"""


def count_by_name_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name totals in one list ordered by name descending; ``pos`` is the place."""
    return ranking.sorted_by_name_desc(_totals(spark, data_dir))


COUNT_BY_NAME_PARTITION_SORTED_SQL = f"""WITH {NAME_TOTALS_CTE}, b AS (
  SELECT name, total, {bucket_sql('name', DEFAULT_PARTITIONS)} AS bucket FROM name_totals)
SELECT name, total, bucket, (row_number() OVER (PARTITION BY bucket ORDER BY name))::INT AS pos FROM b"""


def count_by_name_partition_sorted(spark: SparkSession, data_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Per-name totals in ``n`` Java-hash buckets of the name, sorted by name in each."""
    return ranking.partition_sorted(_totals(spark, data_dir), n)


COUNT_BY_NAME_BY_TOTAL_SQL = f"""WITH {NAME_TOTALS_CTE}
SELECT name, total, (row_number() OVER (ORDER BY total DESC, name))::INT AS pos FROM name_totals"""


def count_by_name_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name totals fully ordered by total descending, ties by name."""
    return ranking.sorted_by_total(_totals(spark, data_dir))


MOST_COMMON_NAMES_SQL = f"""WITH {NAME_TOTALS_CTE}
SELECT name, total, (row_number() OVER (ORDER BY total DESC, name))::INT AS pos
FROM name_totals ORDER BY total DESC, name LIMIT 100"""


def most_common_names(spark: SparkSession, data_dir: str, k: int = ranking.TOP_K) -> DataFrame:
    """The ``k`` names with the largest totals."""
    return ranking.top_k(_totals(spark, data_dir), k)


TOP_NAMES_SEMI_JOIN_SQL = f"""WITH {NAME_TOTALS_CTE}
SELECT name, total FROM name_totals WHERE name IN (
  SELECT name FROM name_totals ORDER BY total DESC, name LIMIT 100)"""


def top_names_semi_join(spark: SparkSession, data_dir: str, k: int = ranking.TOP_K) -> DataFrame:
    """Totals rows whose name is on the top-``k`` list."""
    return ranking.semi_join_top(_totals(spark, data_dir), k)


TOP_NAMES_PARTITIONED_SQL = MOST_COMMON_NAMES_SQL


def top_names_partitioned(
    spark: SparkSession, data_dir: str, k: int = ranking.TOP_K, n: int = TOP_LIST_PARTITIONS
) -> DataFrame:
    """Top ``k`` names merged from per-partition top lists over ``n`` partitions."""
    return ranking.top_k_from_partitions(_totals(spark, data_dir), k, n)


BUCKET_HEAD_SQL = f"""WITH {NAME_TOTALS_CTE}
SELECT name, total,
  (row_number() OVER (ORDER BY ((total % 10) + 10) % 10, total, name))::INT AS pos
FROM name_totals ORDER BY pos LIMIT 100"""


def bucket_head(spark: SparkSession, data_dir: str, k: int = ranking.TOP_K) -> DataFrame:
    """First ``k`` totals by last digit, then size - not a top list."""
    return ranking.bucket_head(_totals(spark, data_dir), k)


# --- sums per other keys ------------------------------------------------------

COUNT_BY_NAME_YEAR_SQL = """SELECT name, year, sum(number)::BIGINT AS total FROM name_records
WHERE name IS NOT NULL AND year IS NOT NULL AND number IS NOT NULL GROUP BY name, year"""


def count_by_name_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of number per (name, year): the series behind popularity-over-time views."""
    return sum_by(name_records(spark, data_dir, "name", "year", "number"), ["name", "year"])


COUNT_BY_STATE_SQL = """SELECT state, sum(number)::BIGINT AS total FROM name_records
WHERE number IS NOT NULL GROUP BY state"""


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of number per state code as stored."""
    return sum_by(name_records(spark, data_dir, "state", "number"), ["state"])


COUNT_BY_YEAR_SQL = """SELECT year, sum(number)::BIGINT AS total FROM name_records
WHERE year IS NOT NULL AND number IS NOT NULL GROUP BY year"""


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of number per birth year."""
    return sum_by(name_records(spark, data_dir, "year", "number"), ["year"])


COUNT_BY_YEAR_PARTITIONED_SQL = COUNT_BY_YEAR_SQL


def count_by_year_partitioned(spark: SparkSession, data_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Per-year sums delivered in ``n`` partitions, each year wholly in one.

    The sum runs first (partial sums in every input task), so only one row per
    year is hash-partitioned into the ``n`` output partitions.
    """
    return delivered_by_key(count_by_year(spark, data_dir), n, "year")


COUNT_BY_GENDER_SQL = """SELECT gender, sum(number)::BIGINT AS total FROM name_records
WHERE gender IS NOT NULL AND number IS NOT NULL GROUP BY gender"""


def count_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of number per gender code exactly as stored."""
    return sum_by(name_records(spark, data_dir, "gender", "number"), ["gender"])


COUNT_BY_GENDER_PARTITIONED_SQL = COUNT_BY_GENDER_SQL


def count_by_gender_partitioned(spark: SparkSession, data_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Per-gender sums delivered in ``n`` partitions, each code wholly in one.

    Repartitioning the raw rows by gender would push all input through two or
    three tasks; summing first keeps the input spread over every task.
    """
    return delivered_by_key(count_by_gender(spark, data_dir), n, "gender")


# --- questions -------------------------------------------------------------------

PREDICT_BIRTH_YEAR_SQL = """WITH ny AS (
  SELECT name, year, sum(number) AS t FROM name_records
  WHERE name IS NOT NULL AND year IS NOT NULL AND number IS NOT NULL GROUP BY name, year)
SELECT name, year, CASE WHEN s = 0 THEN NULL ELSE t::DOUBLE / s END AS share FROM (
  SELECT name, year, t, sum(t) OVER (PARTITION BY name) AS s,
         row_number() OVER (PARTITION BY name ORDER BY t DESC, year) AS rn FROM ny)
WHERE rn = 1"""


def predict_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, the year with the most babies and its share of the name's total."""
    return insights.predict_birth_year(name_records(spark, data_dir, "name", "year", "number"))


PREDICT_GENDER_SQL = """WITH g AS (
  SELECT name, coalesce(sum(number) FILTER (WHERE gender = 'F'), 0) AS f,
         coalesce(sum(number) FILTER (WHERE gender = 'M'), 0) AS m
  FROM name_records WHERE gender IN ('F', 'M') AND name IS NOT NULL AND number IS NOT NULL
  GROUP BY name)
SELECT name, CASE WHEN f >= m THEN 'F' ELSE 'M' END AS gender,
       CASE WHEN f + m = 0 THEN NULL ELSE greatest(f, m)::DOUBLE / (f + m) END AS share FROM g"""


def predict_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, the majority of F and M by babies ('F' on a tie) and its share."""
    return insights.predict_gender(name_records(spark, data_dir, "name", "gender", "number"))


PREDICT_GENDER_PARTITIONED_SQL = PREDICT_GENDER_SQL


def predict_gender_partitioned(spark: SparkSession, data_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """``predict_gender`` on input spread over ``n`` partitions by name."""
    return insights.predict_gender_spread(name_records(spark, data_dir, "name", "gender", "number"), n)


MOST_COMMON_FEMALE_NAMES_SQL = """SELECT name, total, (row_number() OVER (ORDER BY total DESC, name))::INT AS pos
FROM (SELECT name, sum(number)::BIGINT AS total FROM name_records
      WHERE gender = 'F' AND name IS NOT NULL AND number IS NOT NULL GROUP BY name)
ORDER BY total DESC, name LIMIT 100"""


def most_common_female_names(spark: SparkSession, data_dir: str, k: int = ranking.TOP_K) -> DataFrame:
    """The ``k`` most common names over rows with gender exactly 'F'."""
    records = name_records(spark, data_dir, "gender", "name", "number").where(F.col("gender") == "F")
    return ranking.top_k(name_totals(records), k)


DISTINCT_NAMES_BY_GENDER_SQL = """SELECT year::INT AS birth_year,
  count(DISTINCT name) FILTER (WHERE gender = 'F') AS female_names,
  count(DISTINCT name) FILTER (WHERE gender = 'M') AS male_names,
  female_names - male_names AS margin
FROM name_records WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY year
UNION ALL
SELECT -1, count(DISTINCT name) FILTER (WHERE gender = 'F'), count(DISTINCT name) FILTER (WHERE gender = 'M'),
  count(DISTINCT name) FILTER (WHERE gender = 'F') - count(DISTINCT name) FILTER (WHERE gender = 'M')
FROM name_records WHERE name IS NOT NULL"""


def distinct_names_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct female and male names per birth year, and overall as year -1."""
    return insights.distinct_names_by_gender(name_records(spark, data_dir, "year", "gender", "name"))


FEMALE_MARGIN_NAMES_SQL = """SELECT name, female, male, female - male AS margin FROM (
  SELECT name, coalesce(sum(number) FILTER (WHERE gender = 'F'), 0)::BIGINT AS female,
         coalesce(sum(number) FILTER (WHERE gender = 'M'), 0)::BIGINT AS male
  FROM name_records WHERE name IS NOT NULL AND number IS NOT NULL GROUP BY name)
WHERE female > 2 * male"""


def female_margin_names(spark: SparkSession, data_dir: str, ratio: float = 2) -> DataFrame:
    """Names whose female sum is more than ``ratio`` times the male sum."""
    return insights.female_margin_names(name_records(spark, data_dir, "name", "gender", "number"), ratio)


_IMPACT_CTE = """pairs AS (SELECT series, name, min(premiere_year) AS p FROM watch_list GROUP BY series, name),
impact AS (
  SELECT series, w.name, p AS premiere_year,
    coalesce(sum(r.number) FILTER (WHERE r.year BETWEEN p - 3 AND p - 1), 0)::BIGINT AS total_before,
    coalesce(sum(r.number) FILTER (WHERE r.year BETWEEN p AND p + 2), 0)::BIGINT AS total_after
  FROM pairs w LEFT JOIN name_records r ON r.name = w.name AND r.number IS NOT NULL
       AND r.year BETWEEN p - 3 AND p + 2
  GROUP BY series, w.name, p)"""

EVENT_IMPACT_SQL = f"""WITH {_IMPACT_CTE}
SELECT series, name, premiere_year, total_before, total_after,
       CASE WHEN total_before = 0 THEN NULL ELSE total_after::DOUBLE / total_before END AS lift FROM impact"""


def event_impact(spark: SparkSession, data_dir: str, w: int = 3) -> DataFrame:
    """Per watched (series, name): babies before and from the premiere, and the lift."""
    records = name_records(spark, data_dir, "name", "year", "number")
    return insights.event_impact(records, watch_list(spark, data_dir, "series", "name", "premiere_year"), w)


SERIES_IMPACT_SQL = f"""WITH {_IMPACT_CTE}
SELECT series, sum(total_before)::BIGINT AS total_before, sum(total_after)::BIGINT AS total_after,
       CASE WHEN sum(total_before) = 0 THEN NULL ELSE sum(total_after)::DOUBLE / sum(total_before) END AS lift
FROM impact GROUP BY series"""


def series_impact(spark: SparkSession, data_dir: str, w: int = 3) -> DataFrame:
    """Per series: summed babies of its names before and from the premiere, and the lift."""
    records = name_records(spark, data_dir, "name", "year", "number")
    return insights.series_impact(records, watch_list(spark, data_dir, "series", "name", "premiere_year"), w)


WATCHED_NAME_RANKS_SQL = """WITH yt AS (
  SELECT year, name, sum(number)::BIGINT AS total FROM name_records
  WHERE year IS NOT NULL AND name IS NOT NULL AND number IS NOT NULL GROUP BY year, name),
ranked AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY total DESC) AS rk FROM yt),
pairs AS (SELECT series, name, min(premiere_year) AS p FROM watch_list GROUP BY series, name),
wanted AS (SELECT series, name, unnest(range(p - 3, p + 3)) AS year FROM pairs WHERE p IS NOT NULL)
SELECT w.series, w.name, w.year::INT AS year, coalesce(r.total, 0)::BIGINT AS total, r.rk::BIGINT AS rank
FROM wanted w LEFT JOIN ranked r ON r.name = w.name AND r.year = w.year"""


def watched_name_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity rank of each watched name in each year around its premiere."""
    records = name_records(spark, data_dir, "name", "year", "number")
    return insights.watched_name_ranks(records, watch_list(spark, data_dir, "series", "name", "premiere_year"))


TOP_NAMES_PER_YEAR_SQL = """SELECT year, name, total, rank FROM (
  SELECT year, name, total, (row_number() OVER (PARTITION BY year ORDER BY total DESC, name))::INT AS rank
  FROM (SELECT year, name, sum(number)::BIGINT AS total FROM name_records
        WHERE year IS NOT NULL AND name IS NOT NULL AND number IS NOT NULL GROUP BY year, name))
WHERE rank <= 10"""


def top_names_per_year(spark: SparkSession, data_dir: str, k: int = PER_GROUP_K) -> DataFrame:
    """The ``k`` most common names of each birth year."""
    by_year = sum_by(name_records(spark, data_dir, "year", "name", "number"), ["year", "name"])
    return ranking.top_k_per_group(by_year, "year", k).select("year", "name", "total", "rank")


TOP_NAMES_PER_STATE_SQL = """SELECT state, name, total, rank FROM (
  SELECT state, name, total, (row_number() OVER (PARTITION BY state ORDER BY total DESC, name))::INT AS rank
  FROM (SELECT state, name, sum(number)::BIGINT AS total FROM name_records
        WHERE name IS NOT NULL AND number IS NOT NULL GROUP BY state, name))
WHERE rank <= 10"""


def top_names_per_state(spark: SparkSession, data_dir: str, k: int = PER_GROUP_K) -> DataFrame:
    """The ``k`` most common names of each state over all years."""
    by_state = sum_by(name_records(spark, data_dir, "state", "name", "number"), ["state", "name"])
    return ranking.top_k_per_group(by_state, "state", k).select("state", "name", "total", "rank")


PARTITION_BALANCE_SQL = f"""WITH p AS (
  SELECT n_parts, {bucket_sql('name', 'n_parts').replace('::INT', '')} AS part, count(*) AS n
  FROM name_records, (VALUES (12), (100), (600)) t(n_parts) WHERE name IS NOT NULL GROUP BY ALL)
SELECT n_parts::INT AS n_parts, count(*) AS used_parts, max(n)::BIGINT AS max_rows,
       max(n) * n_parts / sum(n)::DOUBLE AS skew FROM p GROUP BY n_parts"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and skew of the name key hashed into 12, 100 or 600 partitions."""
    return profiling.partition_balance(name_records(spark, data_dir, "name"))


def balanced_name_partitions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Per name, the one of ``n`` partitions that its records were moved to, its rows and
    its sum of number, both counted where they ended up."""
    moved = spread_by_balanced_names(name_records(spark, data_dir, "name", "number"), n)
    placed = moved.select("name", F.spark_partition_id().alias("partition"), "number")
    return placed.groupBy("name", "partition").agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(F.col("number").cast("long")), F.lit(0)).alias("total")
    )


def approx_distinct_names_by_year(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per birth year, estimated distinct female, male and all names (HyperLogLog++)."""
    records = name_records(spark, data_dir, "year", "gender", "name").where(
        F.col("year").isNotNull() & F.col("name").isNotNull()
    )
    filters = {
        "female_est": F.col("gender") == "F",
        "male_est": F.col("gender") == "M",
        "all_est": F.lit(True),
    }
    est = sketches.approx_distinct_by(records, "year", "name", filters, rsd)
    return est.select(
        "year",
        F.coalesce("female_est", F.lit(0.0)).alias("female_est"),
        F.coalesce("male_est", F.lit(0.0)).alias("male_est"),
        "all_est",
    )


def approx_top_names(spark: SparkSession, data_dir: str, k: int = ranking.TOP_K) -> DataFrame:
    """Approximate ``k`` most common names in one pass with bounded memory per task."""
    return sketches.approx_top(name_records(spark, data_dir, "name", "number"), "name", "number", k)
