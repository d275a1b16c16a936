"""Shared fragments of the reference SQL (DuckDB dialect)."""


def java_hash_sql(expr: str) -> str:
    """DuckDB expression: ``String.hashCode`` of ``expr`` as a signed 32-bit value.

    Code points above U+FFFF are split into their two UTF-16 surrogate units.
    """
    unsigned = (
        "list_reduce(flatten([CASE WHEN u < 65536 THEN [u] "
        "ELSE [55296 + (u - 65536) // 1024, 56320 + (u - 65536) % 1024] END "
        f"FOR u IN [unicode(ch)::BIGINT FOR ch IN string_split({expr}, '') IF ch <> '']]), "
        "lambda a, b: (a * 31 + b) % 4294967296, 0::BIGINT)"
    )
    return f"(CASE WHEN {unsigned} >= 2147483648 THEN {unsigned} - 4294967296 ELSE {unsigned} END)"


def bucket_sql(expr: str, n: int) -> str:
    """DuckDB expression: non-negative remainder of the Java hash of ``expr`` by ``n``."""
    return f"((({java_hash_sql(expr)} % {n}) + {n}) % {n})::INT"


# Per-name totals over name_records (null names and numbers ignored).
NAME_TOTALS_CTE = """name_totals AS (
  SELECT name, sum(number)::BIGINT AS total FROM name_records
  WHERE name IS NOT NULL AND number IS NOT NULL GROUP BY name)"""


def _trimmed(i: int) -> str:
    return f"regexp_replace(f[{i}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int32(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


# Every feed line with its five trimmed fields, typed year/number and reject reason.
FEED_PARSED_CTE = f"""feed_split AS (
  SELECT file_name, line_no, value, written_at, string_split(value, ',') AS f FROM name_feed),
feed_typed AS (
  SELECT file_name, line_no, value, written_at, len(f) AS n_fields,
         {_trimmed(1)} AS state, {_trimmed(2)} AS gender, {_trimmed(3)} AS year_s,
         {_trimmed(4)} AS name, {_trimmed(5)} AS number_s FROM feed_split),
feed_parsed AS (
  SELECT file_name, line_no, value, written_at, state, gender, name,
         {_int32('year_s')} AS year, {_int32('number_s')} AS number,
         CASE WHEN n_fields < 5 THEN 'too_few_fields'
              WHEN {_int32('year_s')} IS NULL THEN 'bad_year'
              WHEN {_int32('number_s')} IS NULL THEN 'bad_number' END AS reason
  FROM feed_typed),
feed_files AS (
  SELECT file_name, written_at,
         (row_number() OVER (ORDER BY written_at, file_name) - 1)::BIGINT AS batch_id
  FROM (SELECT file_name, min(written_at) AS written_at FROM name_feed GROUP BY file_name)),
feed_records AS (
  SELECT b.batch_id, p.* EXCLUDE (reason) FROM feed_parsed p JOIN feed_files b USING (file_name)
  WHERE p.reason IS NULL)"""
