"""Jobs over the raw archive lines: parsing, validation and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.operators import ingest as I
from isobar.operators import quality as Q
from isobar.operators import timeseries as TS
from isobar.plans.feed import parsed_lines_cte
from isobar.schema import TOKEN_COLUMNS as FIELDS
from isobar.sources import tables


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive line as a typed observation; a malformed line fails the job."""
    return I.parse_observations(tables.obs_lines_spread(spark, tables_dir))


def clean_observation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed archive lines without the rows that miss a measurement: the rows a snapshot holds."""
    return I.drop_missing(I.parse_observations(tables.obs_lines_spread(spark, tables_dir)))


def stamped_observations(spark: SparkSession, tables_dir: str, as_of_date: str | None = None) -> DataFrame:
    """Clean archive rows stamped with a run date (default today, UTC), as written to a snapshot."""
    from isobar.plans.ingest import today_run_date

    return I.stamp_snapshot(clean_observation_rows(spark, tables_dir), as_of_date or today_run_date())


def validate_raw_lines(spark, tables_dir):
    """Archive lines and feed records the parser would reject, with the reason."""
    return I.validate_raw_lines(tables.obs_lines_spread(spark, tables_dir), tables.feed_records_spread(spark, tables_dir))


def station_from_filename(spark, tables_dir):
    """Every archive file with its base name and station number."""
    return I.station_from_filename(tables.obs_lines(spark, tables_dir))


def missing_value_profile(spark, tables_dir):
    """Per station: lines, lines missing each measurement and lines the cleaning drops."""
    return Q.missing_value_profile(I.parse_observations(tables.obs_lines_spread(spark, tables_dir)))


def station_id_collisions(spark, tables_dir):
    """Station numbers that several station ids (USAF-WBAN) map to."""
    return Q.station_id_collisions(tables.obs_lines(spark, tables_dir))


def file_inventory(spark, tables_dir):
    """One row of facts per archive file: station, year, size, kept lines, years found."""
    return Q.file_inventory(I.parse_observations(tables.obs_lines_spread(spark, tables_dir), keep=["file_path", "file_mtime"]))


def duplicate_station_hours(spark, tables_dir):
    """Station-hours reported by more than one line: lines, distinct readings, files."""
    return Q.duplicate_station_hours(I.parse_observations(tables.obs_lines_spread(spark, tables_dir), keep=["file_path"]))


def gap_fill_temperature(spark, tables_dir):
    """Linear interpolation of station-hours whose temperatures are all missing."""
    return TS.gap_fill_temperature(I.parse_observations(tables.obs_lines_spread(spark, tables_dir)))


# Expected-result SQL (DuckDB, over views named after the tables), checked by the tests.  The archive
# holds ASCII digits only, so the expected-result parse is a plain split and cast.

_PARSED = """
parsed AS (
  SELECT file_path, file_mtime, value,
         CAST(split_part(regexp_extract(file_path, '[^/]*$'), '-', 1) AS INTEGER) AS stationNumber,
         regexp_split_to_array(rtrim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                               '[ \\t\\n\\x0B\\f\\r]+') AS t
  FROM obs_lines),
obs AS (
  SELECT file_path, file_mtime, stationNumber,
         CAST(t[1] AS INTEGER) AS year, CAST(t[2] AS INTEGER) AS month, CAST(t[3] AS INTEGER) AS day,
         CAST(t[4] AS INTEGER) AS hour, CAST(t[5] AS INTEGER) AS air_temperature,
         CAST(t[6] AS INTEGER) AS dew_temperature, CAST(t[7] AS INTEGER) AS sea_level_pressure,
         CAST(t[8] AS INTEGER) AS wind_direction, CAST(t[9] AS INTEGER) AS wind_speed_rate,
         CAST(t[10] AS INTEGER) AS sky_condition, CAST(t[11] AS INTEGER) AS liqd_per_dept_dimen_hr,
         CAST(t[12] AS INTEGER) AS liqd_per_dept_dimen_6hr
  FROM parsed)
"""

_ANY_MISSING = """
(air_temperature = -9999 OR dew_temperature = -9999 OR sea_level_pressure = -9999 OR wind_direction = -9999
 OR wind_speed_rate = -9999 OR sky_condition = -9999 OR liqd_per_dept_dimen_hr = -9999
 OR liqd_per_dept_dimen_6hr = -9999)
"""

PARSE_OBSERVATIONS_SQL = f"""
WITH {_PARSED}
SELECT stationNumber, year, month, day, hour, air_temperature, dew_temperature, sea_level_pressure,
       wind_direction, wind_speed_rate, sky_condition, liqd_per_dept_dimen_hr, liqd_per_dept_dimen_6hr
FROM obs
"""

MISSING_VALUE_PROFILE_SQL = f"""
WITH {_PARSED}
SELECT stationNumber, count(*) AS n_lines,
  count(*) FILTER (WHERE air_temperature = -9999) AS missing_air_temperature,
  count(*) FILTER (WHERE dew_temperature = -9999) AS missing_dew_temperature,
  count(*) FILTER (WHERE sea_level_pressure = -9999) AS missing_sea_level_pressure,
  count(*) FILTER (WHERE wind_direction = -9999) AS missing_wind_direction,
  count(*) FILTER (WHERE wind_speed_rate = -9999) AS missing_wind_speed_rate,
  count(*) FILTER (WHERE sky_condition = -9999) AS missing_sky_condition,
  count(*) FILTER (WHERE liqd_per_dept_dimen_hr = -9999) AS missing_liqd_per_dept_dimen_hr,
  count(*) FILTER (WHERE liqd_per_dept_dimen_6hr = -9999) AS missing_liqd_per_dept_dimen_6hr,
  count(*) FILTER (WHERE {_ANY_MISSING}) AS n_dropped
FROM obs GROUP BY stationNumber
"""

STATION_FROM_FILENAME_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       CAST(split_part(regexp_extract(file_path, '[^/]*$'), '-', 1) AS INTEGER) AS stationNumber
FROM (SELECT DISTINCT file_path FROM obs_lines)
"""

STATION_ID_COLLISIONS_SQL = """
WITH f AS (
  SELECT file_path, count(*) AS n,
         regexp_replace(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\\.gz$', ''), '-[^-]*$', '') AS station_id,
         CAST(split_part(regexp_extract(file_path, '[^/]*$'), '-', 1) AS INTEGER) AS stationNumber
  FROM obs_lines GROUP BY file_path)
SELECT stationNumber, count(DISTINCT station_id) AS n_ids, count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n_lines
FROM f GROUP BY stationNumber HAVING count(DISTINCT station_id) > 1
"""

FILE_INVENTORY_SQL = f"""
WITH {_PARSED}, f AS (
  SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
         CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), '-([^-]*?)(\\.gz)?$', 1) AS INTEGER) AS name_year,
         max(file_mtime) AS file_mtime, any_value(stationNumber) AS stationNumber, count(*) AS n_lines,
         count(*) FILTER (WHERE NOT {_ANY_MISSING}) AS n_kept, min(year) AS min_year, max(year) AS max_year,
         list(year) AS years
  FROM obs GROUP BY file_path)
SELECT file_path, file_name, ends_with(file_name, '.gz') AS compressed, stationNumber, name_year, file_mtime,
       n_lines, n_kept, min_year, max_year,
       CAST(len(list_filter(years, lambda y: y <> name_year)) AS BIGINT) AS n_off_year
FROM f
"""

DUPLICATE_STATION_HOURS_SQL = f"""
WITH {_PARSED}
SELECT stationNumber, year, month, day, hour, count(*) AS n_lines,
       count(DISTINCT (air_temperature, dew_temperature, sea_level_pressure, wind_direction, wind_speed_rate,
                       sky_condition, liqd_per_dept_dimen_hr, liqd_per_dept_dimen_6hr)) AS n_distinct,
       count(DISTINCT file_path) AS n_files
FROM obs GROUP BY stationNumber, year, month, day, hour HAVING count(*) > 1
"""

GAP_FILL_TEMPERATURE_SQL = f"""
WITH {_PARSED},
valid AS (SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS ts FROM obs
          WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23
            AND day BETWEEN 1 AND CASE WHEN month = 2 THEN
                  CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29 ELSE 28 END
                WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END),
h AS (SELECT stationNumber, ts, avg(air_temperature) FILTER (WHERE air_temperature <> -9999) AS v
      FROM valid GROUP BY stationNumber, ts),
n AS (SELECT stationNumber, ts, v,
        max(CASE WHEN v IS NOT NULL THEN ts END) OVER (PARTITION BY stationNumber ORDER BY ts
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_time,
        min(CASE WHEN v IS NOT NULL THEN ts END) OVER (PARTITION BY stationNumber ORDER BY ts
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_time
      FROM h)
SELECT n.stationNumber, n.ts AS obs_time,
       p.v + (q.v - p.v) * (epoch(n.ts) - epoch(n.prev_time)) / (epoch(n.next_time) - epoch(n.prev_time)) AS filled,
       n.prev_time, n.next_time
FROM n JOIN h p ON p.stationNumber = n.stationNumber AND p.ts = n.prev_time
       JOIN h q ON q.stationNumber = n.stationNumber AND q.ts = n.next_time
WHERE n.v IS NULL AND n.ts - n.prev_time <= INTERVAL 6 HOUR AND n.next_time - n.ts <= INTERVAL 6 HOUR
"""

VALIDATE_RAW_LINES_SQL = f"""
WITH {parsed_lines_cte(
    "SELECT 'archive' AS source, regexp_extract(file_path, '[^/]*$') AS name, value FROM obs_lines "
    "UNION ALL SELECT 'feed' AS source, msg_key AS name, value FROM feed_records WHERE value IS NOT NULL")},
r AS (
  SELECT source, name, value,
    CASE WHEN name IS NULL OR stationNumber IS NULL THEN 'bad_name'
         WHEN leading_ws THEN 'leading_space'
         WHEN n_tokens < 12 THEN 'short_line'
         WHEN {" OR ".join(f"{f} IS NULL" for f in FIELDS)} THEN 'bad_token' END AS reason
  FROM parsed_lines)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def archive_file_arrivals(spark, tables_dir):
    """Arrival delay of every archive file after its year, and files delivered both plain and gzip."""
    return Q.archive_file_arrivals(tables.obs_lines(spark, tables_dir))


ARCHIVE_FILE_ARRIVALS_SQL = """
WITH f AS (
  SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, max(file_mtime) AS file_mtime
  FROM obs_lines GROUP BY file_path),
g AS (
  SELECT *, regexp_replace(file_name, '\\.gz$', '') AS stem,
         TRY_CAST(regexp_extract(regexp_replace(file_name, '\\.gz$', ''), '-([^-]*)$', 1) AS INTEGER) AS name_year
  FROM f)
SELECT file_path, file_name, name_year, file_mtime,
       CASE WHEN name_year BETWEEN 1 AND 9998 THEN
         (epoch_us(file_mtime) - epoch_us(make_timestamptz(name_year + 1, 1, 1, 0, 0, 0, 'UTC'))) / 86400000000.0 END
         AS days_after_year,
       count(*) OVER (PARTITION BY stem) > 1 AS delivered_twice
FROM g
"""


def station_hour_consensus(spark, tables_dir):
    """Median of each measurement across the conflicting reports of a station-hour."""
    return Q.station_hour_consensus(I.parse_observations(tables.obs_lines_spread(spark, tables_dir)))


STATION_HOUR_CONSENSUS_SQL = f"""
WITH {_PARSED},
c AS (
  SELECT stationNumber, year, month, day, hour, count(*) AS n_lines,
         count(DISTINCT (air_temperature, dew_temperature, sea_level_pressure, wind_direction, wind_speed_rate,
                         sky_condition, liqd_per_dept_dimen_hr, liqd_per_dept_dimen_6hr)) AS n_distinct,
         {", ".join(f"median({m}) FILTER (WHERE {m} <> -9999)::DOUBLE AS median_{m}" for m in FIELDS[4:])}
  FROM obs GROUP BY stationNumber, year, month, day, hour)
SELECT * FROM c WHERE n_distinct > 1
"""


def station_hour_cleaned(spark, tables_dir):
    """One row per station-hour of the archive, with repeated and conflicting reports reconciled."""
    return Q.station_hour_cleaned(I.parse_observations(tables.obs_lines_spread(spark, tables_dir)))


STATION_HOUR_CLEANED_SQL = f"""
WITH {_PARSED}
SELECT stationNumber, year, month, day, hour,
       {", ".join(f"median(obs.{m}) FILTER (WHERE obs.{m} <> -9999)::DOUBLE AS {m}" for m in FIELDS[4:])},
       count(*) AS n_lines,
       count(DISTINCT ({", ".join(f"obs.{m}" for m in FIELDS[4:])})) AS n_reports
FROM obs GROUP BY stationNumber, year, month, day, hour
"""
