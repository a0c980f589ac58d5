"""Jobs over the run history: snapshot selection, counts, differences and the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import quality as Q
from isobar.operators import snapshots as SN
from isobar.functions.calendar import run_date
from isobar.operators.history import snapshot_dates
from isobar.operators.ingest import clean_feed
from isobar.plans.feed import FEED_PARSED_CTE
from isobar.schema import MEASUREMENTS, OBS_COLUMNS, RUN_DATE
from isobar.session import scratch_path
from isobar.sources.current_table import current_version, read_current, write_version
from isobar.sources import tables
from isobar.sources.history_table import add_snapshot, build_history, history_dates, read_history


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest run, chosen by calendar date rather than string order."""
    return SN.latest_snapshot(tables.refined_obs(spark, tables_dir))


def snapshot_row_counts(spark, tables_dir):
    """Per run date: rows, stations and distinct observations."""
    return SN.snapshot_row_counts(tables.refined_obs(spark, tables_dir))


def snapshot_diff(spark, tables_dir):
    """Observations added and removed by each run relative to the previous one."""
    return SN.snapshot_diff(tables.refined_obs(spark, tables_dir))


def dedup_latest_observations(spark, tables_dir):
    """One row per station-hour from the latest run that holds it, with its number of versions."""
    return SN.dedup_latest_observations(tables.refined_obs(spark, tables_dir))


def snapshot_station_churn(spark, tables_dir):
    """Stations appearing in or vanishing from each run compared with the previous run."""
    return SN.snapshot_station_churn(tables.refined_obs(spark, tables_dir))


def station_counts_by_snapshot(spark, tables_dir):
    """Rows per station in each run."""
    return SN.station_counts_by_snapshot(tables.refined_obs(spark, tables_dir))


def invalid_timestamps(spark, tables_dir):
    """Rows per run, station and reason whose time is not a real calendar hour."""
    return Q.invalid_timestamps(tables.refined_obs(spark, tables_dir))


def feed_updates(records: DataFrame) -> DataFrame:
    """Clean feed observations with a version that orders deliveries (kafka_ts, partition, offset)."""
    return clean_feed(records).select(
        *OBS_COLUMNS, F.struct("kafka_ts", "kafka_partition", "kafka_offset").alias("_version")
    )


def upsert_feed_into_refined(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge clean feed observations into the current-observation table, the newest delivery winning.

    The table (one row per station-hour) starts as the latest snapshot
    holding each key.  The merge replaces or inserts the newest clean feed
    record per key and is written as the table's next version, i.e. the
    table is updated in place by key.  The table keeps each row's delivery, so
    batches of the feed may be merged again or in any order.  Returns the
    table's current rows.
    """
    path = table_path or scratch_path(spark, "current-observations")
    base = current_version(spark, path)
    if base is None:
        current = SN.dedup_latest_observations(tables.refined_obs(spark, tables_dir))
        base = write_version(current.select(*OBS_COLUMNS, F.lit("snapshot").alias("origin")), path)
    updates = feed_updates(tables.feed_records_spread(spark, tables_dir))
    write_version(SN.upsert_observations(read_current(spark, path), updates), path, base)
    return read_current(spark, path).drop("delivered")


def snapshot_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every observation once, with the run dates it held; any snapshot can be rebuilt from it.

    The first run folds all snapshots into a new table.  Later runs with the same
    ``table_path`` add those that came since, oldest first.  Returns the table's rows.
    """
    path, refined = table_path or scratch_path(spark, "snapshot-history"), tables.refined_obs(spark, tables_dir)
    known = history_dates(spark, path)
    if not known:
        build_history(refined, path)
    else:
        for date in snapshot_dates(refined):
            if date > known[-1]:
                add_snapshot(refined.where(run_date(F.col(RUN_DATE)) == F.lit(date)), path, date)
    return read_history(spark, path)


# Expected-result SQL (DuckDB, over views named after the tables), checked by the tests.

# The newest snapshot: rows whose run date is the greatest valid dd-MM-yyyy date.
LATEST_SNAPSHOT_SQL = """
SELECT * FROM refined_obs
WHERE as_of_date = (
  SELECT as_of_date FROM refined_obs
  WHERE regexp_full_match(as_of_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND try_strptime(as_of_date, '%d-%m-%Y') IS NOT NULL
  ORDER BY try_strptime(as_of_date, '%d-%m-%Y') DESC
  LIMIT 1)
"""

SNAPSHOT_ROW_COUNTS_SQL = """
SELECT as_of_date,
       CASE WHEN regexp_full_match(as_of_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(as_of_date, '%d-%m-%Y') AS DATE) END AS run_date,
       count(*) AS n_rows,
       count(DISTINCT stationNumber) AS n_stations,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM refined_obs r2 WHERE r2.as_of_date = r.as_of_date)) AS n_distinct
FROM refined_obs r
GROUP BY as_of_date
"""

STATION_COUNTS_BY_SNAPSHOT_SQL = """
SELECT stationNumber, as_of_date, count(*) AS n_rows FROM refined_obs GROUP BY stationNumber, as_of_date
"""

INVALID_TIMESTAMPS_SQL = """
SELECT as_of_date, stationNumber, reason, count(*) AS n_rows FROM (
  SELECT as_of_date, stationNumber,
    CASE WHEN year NOT BETWEEN 1 AND 9999 THEN 'bad_year'
         WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
         WHEN day NOT BETWEEN 1 AND CASE WHEN month = 2 THEN
               CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29 ELSE 28 END
             WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END THEN 'bad_day'
         WHEN hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' END AS reason
  FROM refined_obs) t
WHERE reason IS NOT NULL
GROUP BY as_of_date, stationNumber, reason
"""

SNAPSHOT_DIFF_SQL = """
WITH dates AS (
  SELECT as_of_date, lag(as_of_date) OVER (ORDER BY d) AS prev_date FROM (
    SELECT DISTINCT as_of_date, try_strptime(as_of_date, '%d-%m-%Y') AS d FROM refined_obs
    WHERE regexp_full_match(as_of_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(as_of_date, '%d-%m-%Y') IS NOT NULL)),
counts AS (
  SELECT stationNumber, year, month, day, hour, air_temperature, dew_temperature, sea_level_pressure,
         wind_direction, wind_speed_rate, sky_condition, liqd_per_dept_dimen_hr, liqd_per_dept_dimen_6hr,
         as_of_date, count(*) AS c
  FROM refined_obs GROUP BY ALL),
cur AS (SELECT c.* FROM counts c JOIN dates d USING (as_of_date) WHERE d.prev_date IS NOT NULL),
prev AS (SELECT c.* EXCLUDE (as_of_date), d.as_of_date FROM counts c JOIN dates d ON c.as_of_date = d.prev_date),
j AS (
  SELECT coalesce(a.as_of_date, b.as_of_date) AS as_of_date,
         coalesce(a.stationNumber, b.stationNumber) AS stationNumber, coalesce(a.year, b.year) AS year,
         coalesce(a.month, b.month) AS month, coalesce(a.day, b.day) AS day, coalesce(a.hour, b.hour) AS hour,
         coalesce(a.air_temperature, b.air_temperature) AS air_temperature,
         coalesce(a.dew_temperature, b.dew_temperature) AS dew_temperature,
         coalesce(a.sea_level_pressure, b.sea_level_pressure) AS sea_level_pressure,
         coalesce(a.wind_direction, b.wind_direction) AS wind_direction,
         coalesce(a.wind_speed_rate, b.wind_speed_rate) AS wind_speed_rate,
         coalesce(a.sky_condition, b.sky_condition) AS sky_condition,
         coalesce(a.liqd_per_dept_dimen_hr, b.liqd_per_dept_dimen_hr) AS liqd_per_dept_dimen_hr,
         coalesce(a.liqd_per_dept_dimen_6hr, b.liqd_per_dept_dimen_6hr) AS liqd_per_dept_dimen_6hr,
         coalesce(a.c, 0) - coalesce(b.c, 0) AS delta
  FROM cur a FULL OUTER JOIN prev b
    ON a.as_of_date = b.as_of_date AND a.stationNumber = b.stationNumber AND a.year = b.year
   AND a.month = b.month AND a.day = b.day AND a.hour = b.hour AND a.air_temperature = b.air_temperature
   AND a.dew_temperature = b.dew_temperature AND a.sea_level_pressure = b.sea_level_pressure
   AND a.wind_direction = b.wind_direction AND a.wind_speed_rate = b.wind_speed_rate
   AND a.sky_condition = b.sky_condition AND a.liqd_per_dept_dimen_hr = b.liqd_per_dept_dimen_hr
   AND a.liqd_per_dept_dimen_6hr = b.liqd_per_dept_dimen_6hr)
SELECT as_of_date, CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change,
       stationNumber, year, month, day, hour, air_temperature, dew_temperature, sea_level_pressure,
       wind_direction, wind_speed_rate, sky_condition, liqd_per_dept_dimen_hr, liqd_per_dept_dimen_6hr,
       CAST(abs(delta) AS BIGINT) AS n
FROM j WHERE delta <> 0
"""

# One row per station-hour from the latest snapshot holding it; among several
# observations of that snapshot, the smallest measurement tuple.
DEDUP_LATEST_OBSERVATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM refined_obs WHERE try_strptime(as_of_date, '%d-%m-%Y') IS NOT NULL),
per AS (
  SELECT stationNumber, year, month, day, hour, as_of_date, count(*) AS n_versions,
         min((air_temperature, dew_temperature, sea_level_pressure, wind_direction, wind_speed_rate,
              sky_condition, liqd_per_dept_dimen_hr, liqd_per_dept_dimen_6hr)) AS obs,
         try_strptime(as_of_date, '%d-%m-%Y') AS rd
  FROM d GROUP BY stationNumber, year, month, day, hour, as_of_date),
best AS (
  SELECT *, row_number() OVER (PARTITION BY stationNumber, year, month, day, hour ORDER BY rd DESC) AS rn FROM per)
SELECT stationNumber, year, month, day, hour,
       obs[1] AS air_temperature, obs[2] AS dew_temperature, obs[3] AS sea_level_pressure,
       obs[4] AS wind_direction, obs[5] AS wind_speed_rate, obs[6] AS sky_condition,
       obs[7] AS liqd_per_dept_dimen_hr, obs[8] AS liqd_per_dept_dimen_6hr, as_of_date, n_versions
FROM best WHERE rn = 1
"""

UPSERT_FEED_INTO_REFINED_SQL = f"""
WITH t AS ({DEDUP_LATEST_OBSERVATIONS_SQL}),
{FEED_PARSED_CTE},
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stationNumber, year, month, day, hour
                                 ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
    FROM feed_parsed WHERE reason IS NULL AND no_missing) WHERE rn = 1)
SELECT coalesce(s.stationNumber, t.stationNumber) AS stationNumber, coalesce(s.year, t.year) AS year,
       coalesce(s.month, t.month) AS month, coalesce(s.day, t.day) AS day, coalesce(s.hour, t.hour) AS hour,
       {", ".join(f"CASE WHEN s.stationNumber IS NOT NULL THEN s.{m} ELSE t.{m} END AS {m}" for m in MEASUREMENTS)},
       CASE WHEN s.stationNumber IS NOT NULL THEN 'feed' ELSE 'snapshot' END AS origin
FROM t FULL OUTER JOIN s
  ON t.stationNumber = s.stationNumber AND t.year = s.year AND t.month = s.month AND t.day = s.day AND t.hour = s.hour
"""

SNAPSHOT_STATION_CHURN_SQL = """
WITH dates AS (
  SELECT as_of_date, lag(as_of_date) OVER (ORDER BY d) AS prev_date FROM (
    SELECT DISTINCT as_of_date, try_strptime(as_of_date, '%d-%m-%Y') AS d FROM refined_obs
    WHERE regexp_full_match(as_of_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(as_of_date, '%d-%m-%Y') IS NOT NULL)),
c AS (SELECT as_of_date, stationNumber, count(*) AS n FROM refined_obs GROUP BY ALL)
SELECT d.as_of_date, d.prev_date AS prev_as_of_date, coalesce(a.stationNumber, b.stationNumber) AS stationNumber,
       CASE WHEN b.n IS NULL THEN 'appeared' ELSE 'disappeared' END AS change, coalesce(a.n, b.n) AS n_rows
FROM dates d
JOIN (SELECT d2.as_of_date, d2.prev_date, x.stationNumber FROM dates d2 JOIN c x ON x.as_of_date = d2.as_of_date
      UNION SELECT d3.as_of_date, d3.prev_date, y.stationNumber FROM dates d3 JOIN c y ON y.as_of_date = d3.prev_date) k
  ON k.as_of_date = d.as_of_date
LEFT JOIN c a ON a.as_of_date = d.as_of_date AND a.stationNumber = k.stationNumber
LEFT JOIN c b ON b.as_of_date = d.prev_date AND b.stationNumber = k.stationNumber
WHERE d.prev_date IS NOT NULL AND (a.n IS NULL OR b.n IS NULL)
"""

# Numbered runs of snapshots that hold an observation equally often: run number minus rank is the same within one.
SNAPSHOT_HISTORY_SQL = f"""
WITH d AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS i, lead(run_date) OVER (ORDER BY run_date) AS next_date
  FROM (SELECT DISTINCT CAST(try_strptime(as_of_date, '%d-%m-%Y') AS DATE) AS run_date FROM refined_obs
        WHERE regexp_full_match(as_of_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}'))
  WHERE run_date IS NOT NULL),
c AS (
  SELECT {", ".join(OBS_COLUMNS)}, i, run_date, next_date, count(*) AS n_copies
  FROM refined_obs JOIN d ON as_of_date = strftime(run_date, '%d-%m-%Y') GROUP BY ALL),
g AS (
  SELECT *, i - row_number() OVER (PARTITION BY {", ".join(OBS_COLUMNS)}, n_copies ORDER BY i) AS stretch FROM c)
SELECT {", ".join(OBS_COLUMNS)}, n_copies, min(run_date) AS valid_from,
       CASE WHEN max(i) < (SELECT max(i) FROM d) THEN max(next_date) END AS valid_to
FROM g GROUP BY {", ".join(OBS_COLUMNS)}, n_copies, stretch
"""
