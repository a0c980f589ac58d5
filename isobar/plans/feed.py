"""Batch jobs over the feed table: quarantine of unusable records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.functions.parsing import ASCII_DIGITS, UNICODE_DIGITS
from isobar.operators import reconciliation
from isobar.operators.ingest import feed_quarantine as quarantine_records
from isobar.operators.ingest import parse_feed, parse_observations
from isobar.session import scratch_path
from isobar.sources import tables
from isobar.sources.filesystem import path_exists


def feed_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Feed records that cannot become observations, with the reason, added to the quarantine table.

    The table keeps every record as received (key and value untouched) so
    it can be repaired and replayed.  Records that it holds already, by their
    feed position, are not added again.  Returns the table's rows.
    """
    path = quarantine_path or scratch_path(spark, "quarantine")
    bad = quarantine_records(tables.feed_records_spread(spark, tables_dir))
    if path_exists(spark, path):
        bad = bad.join(spark.read.parquet(path), ["kafka_partition", "kafka_offset"], "left_anti")
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Expected-result SQL (DuckDB, over views named after the tables), checked by the tests.

_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _strict_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def _digits(expr: str) -> str:
    return f"translate({expr}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"


_FIELDS = ["year", "month", "day", "hour", "air_temperature", "dew_temperature", "sea_level_pressure",
           "wind_direction", "wind_speed_rate", "sky_condition", "liqd_per_dept_dimen_hr", "liqd_per_dept_dimen_6hr"]


def parsed_lines_cte(source: str) -> str:
    """CTEs ``split_lines`` and ``parsed_lines`` over a relation with ``name`` and ``value`` columns.

    ``parsed_lines`` adds stationNumber (from the name), the twelve values,
    ``leading_ws`` and ``n_tokens``.
    """
    values = ",\n    ".join(f"{_strict_int(f't[{i + 1}]')} AS {f}" for i, f in enumerate(_FIELDS))
    return f"""
split_lines AS (
  SELECT *, regexp_split_to_array(rtrim({_digits('value')}, {_WS}), '[ \\t\\n\\x0B\\f\\r]+') AS t,
         {_strict_int(_digits("split_part(name, '-', 1)"))} AS stationNumber
  FROM ({source})),
parsed_lines AS (
  SELECT * EXCLUDE (t),
    {values},
    regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]') AS leading_ws,
    len(t) AS n_tokens
  FROM split_lines)
"""


_ANY_BAD_TOKEN = " OR ".join(f"{f} IS NULL" for f in _FIELDS)
_ANY_MISSING = " OR ".join(f"{f} = -9999" for f in _FIELDS[4:])

# Feed records with their reject reason (NULL when good) and parsed values.
FEED_PARSED_CTE = parsed_lines_cte("SELECT *, msg_key AS name FROM feed_records") + f""",
feed_parsed AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value' WHEN msg_key IS NULL THEN 'null_key'
         WHEN stationNumber IS NULL THEN 'bad_key'
         WHEN leading_ws OR n_tokens < 12 OR {_ANY_BAD_TOKEN} THEN 'malformed_line' END AS reason,
    NOT ({_ANY_MISSING}) AS no_missing
  FROM parsed_lines)
"""

FEED_QUARANTINE_SQL = f"""
WITH {FEED_PARSED_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts, msg_key, value, reason FROM feed_parsed WHERE reason IS NOT NULL
"""


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay of good feed records per station and broker day."""
    from isobar.operators.quality import feed_delivery_lag as lag_profile
    from isobar.streaming.feed import good_records_with_event_time

    return lag_profile(good_records_with_event_time(tables.feed_records_spread(spark, tables_dir)))


def feed_archive_reconciliation(spark: SparkSession, tables_dir: str, discrepancy_path: str | None = None) -> DataFrame:
    """Station-hours of the archive and the feed per station and year, and how many agree.

    Each station-hour that one source lacks, or that conflicts, is written to
    ``discrepancy_path`` (replaced by every run), to be requested again.
    """
    lines, records = tables.obs_lines_spread(spark, tables_dir), tables.feed_records_spread(spark, tables_dir)
    staged = scratch_path(spark, "compared-hours")
    reconciliation.compared_hours(
        parse_observations(lines), parse_feed(records).where("reject_reason is null")).write.parquet(staged)
    hours = spark.read.parquet(staged)
    counts = reconciliation.hours_by_station_year(hours)
    reconciliation.discrepancies(hours, counts).write.mode("overwrite").parquet(
        discrepancy_path or scratch_path(spark, "discrepancies"))
    return counts


_REAL_HOUR = """year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23
  AND TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day) AS DATE) IS NOT NULL"""

_READINGS = f"""
{FEED_PARSED_CTE},
{parsed_lines_cte("SELECT regexp_extract(file_path, '[^/]*$') AS name, value FROM obs_lines")
    .replace("split_lines", "split_archive").replace("parsed_lines", "parsed_archive")},
a AS (SELECT DISTINCT stationNumber, {", ".join(_FIELDS)} FROM parsed_archive WHERE {_REAL_HOUR}),
f AS (SELECT DISTINCT stationNumber, {", ".join(_FIELDS)} FROM feed_parsed WHERE reason IS NULL AND {_REAL_HOUR}),
ah AS (SELECT DISTINCT stationNumber, year, month, day, hour FROM a),
fh AS (SELECT DISTINCT stationNumber, year, month, day, hour FROM f),
eh AS (SELECT DISTINCT stationNumber, year, month, day, hour FROM (SELECT * FROM a INTERSECT SELECT * FROM f)),
h AS (
  SELECT *, (stationNumber, year, month, day, hour) IN (SELECT (stationNumber, year, month, day, hour) FROM ah) AS in_archive,
         (stationNumber, year, month, day, hour) IN (SELECT (stationNumber, year, month, day, hour) FROM fh) AS in_feed,
         (stationNumber, year, month, day, hour) IN (SELECT (stationNumber, year, month, day, hour) FROM eh) AS equal
  FROM (SELECT * FROM ah UNION SELECT * FROM fh)),
n AS (
  SELECT stationNumber, year, count(*) FILTER (WHERE in_archive) AS archive_hours,
         count(*) FILTER (WHERE in_feed) AS feed_hours, count(*) FILTER (WHERE in_archive AND in_feed) AS shared_hours,
         count(*) FILTER (WHERE equal) AS equal_hours
  FROM h GROUP BY stationNumber, year)
"""

FEED_ARCHIVE_RECONCILIATION_SQL = f"WITH {_READINGS} SELECT * FROM n"

DISCREPANCIES_SQL = f"""
WITH {_READINGS}
SELECT stationNumber, year, month, day, hour,
       CASE WHEN NOT in_archive THEN 'missing_in_archive' WHEN NOT in_feed THEN 'missing_in_feed' ELSE 'conflict' END AS problem
FROM h JOIN n USING (stationNumber, year)
WHERE NOT equal AND archive_hours > 0 AND feed_hours > 0
"""
