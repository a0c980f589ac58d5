"""Climate and time-series jobs over the newest snapshot of the refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.operators import climate as C
from isobar.operators import stats as S
from isobar.operators import timeseries as TS
from isobar.operators.snapshots import latest_snapshot
from isobar.operators.trend import station_trends
from isobar.operators.typical_year import typical_year
from isobar.sources import tables


def latest(spark: SparkSession, tables_dir: str, as_of_date: str | None = None) -> DataFrame:
    """Rows of the newest run (or of ``as_of_date``) of the refined table."""
    return latest_snapshot(tables.refined_obs(spark, tables_dir), as_of_date)


def daily_station_summary(spark, tables_dir):
    """Per station and UTC day: rows, min/max/mean temperature, precipitation total (trace as 0), mean wind."""
    return C.daily_station_summary(latest(spark, tables_dir))


def monthly_station_climate(spark, tables_dir):
    """Per station, year and month: rows and mean temperature, dew point, pressure and wind speed."""
    return C.monthly_station_climate(latest(spark, tables_dir))


def precipitation_totals(spark, tables_dir):
    """Per station and year: hourly precipitation total (trace as 0), wet hours, trace hours, rows."""
    return C.precipitation_totals(latest(spark, tables_dir))


def wind_rose(spark, tables_dir):
    """Per station: share of rows in each wind sector and speed class (calm rows apart)."""
    return C.wind_rose(latest(spark, tables_dir))


def relative_humidity(spark, tables_dir):
    """Per station, year and month: mean relative humidity from temperature and dew point."""
    return C.relative_humidity(latest(spark, tables_dir))


def degree_days(spark, tables_dir):
    """Per station, year and month: heating and cooling degree days (base 18 C) from daily mean temperature."""
    return C.degree_days(latest(spark, tables_dir))


def diurnal_temperature_range(spark, tables_dir):
    """Per station, year and month: mean and largest daily temperature range."""
    return C.diurnal_temperature_range(latest(spark, tables_dir))


def temperature_extremes_top_k(spark, tables_dir, k: int = 10):
    """The k hottest rows of each year, ranked."""
    return C.temperature_extremes_top_k(latest(spark, tables_dir), k)


def station_rank_by_year(spark, tables_dir):
    """Dense rank of every station's mean temperature within each year, 1 for the warmest."""
    return C.station_rank_by_year(latest(spark, tables_dir))


def hourly_temperature_anomaly(spark, tables_dir):
    """Every row's departure from its station's mean for that month and hour of day."""
    return C.hourly_temperature_anomaly(latest(spark, tables_dir))


def rollup_record_counts(spark, tables_dir):
    """Rows and mean temperature per station, year and month, with rollup subtotals."""
    return C.rollup_record_counts(latest(spark, tables_dir))


def sky_label_frequency(spark, tables_dir):
    """Per station: rows and share of each sky label."""
    return C.sky_label_frequency(latest(spark, tables_dir))


def invalid_sky_codes(spark, tables_dir):
    """Per station: rows with each sky code outside 0-19."""
    return C.invalid_sky_codes(latest(spark, tables_dir))


def monthly_normals_pivot(spark, tables_dir):
    """One wide row per station: mean temperature of each calendar month."""
    return C.monthly_normals_pivot(latest(spark, tables_dir))


def hourly_profile_pivot(spark, tables_dir):
    """All snapshots pooled, like the hourly report."""
    return C.hourly_profile_pivot(tables.refined_obs(spark, tables_dir))


def station_year_coverage(spark, tables_dir):
    """Per station and year: share of the year's hours with an observation."""
    return TS.station_year_coverage(latest(spark, tables_dir))


def observation_gaps(spark, tables_dir):
    """Stretches of more than six hours without an observation at a station."""
    return TS.observation_gaps(latest(spark, tables_dir))


def rolling_24h_mean_temperature(spark, tables_dir):
    """Trailing 24-hour mean temperature at every observed station-hour."""
    return TS.rolling_24h_mean_temperature(latest(spark, tables_dir))


def pressure_tendency_3h(spark, tables_dir):
    """Hourly pressure and its change since three hours earlier, per station."""
    return TS.pressure_tendency_3h(latest(spark, tables_dir))


def longest_dry_spell(spark, tables_dir):
    """Per station and start year: longest run of consecutive dry observed hours and its start."""
    return TS.longest_dry_spell(latest(spark, tables_dir))


def approx_temperature_quantiles(spark, tables_dir):
    """Per station: rows and approximate 10th, 50th and 90th percentile temperature."""
    return S.approx_temperature_quantiles(latest(spark, tables_dir))


def approx_distinct_station_hours(spark, tables_dir):
    """All snapshots: repeats and snapshots do not add distinct hours."""
    return S.approx_distinct_station_hours(tables.refined_obs(spark, tables_dir))


def sigma_clip_outliers(spark, tables_dir):
    """Per station and month: iterative 3-sigma clipping of temperatures, with passes and final mean and spread."""
    return S.sigma_clip_outliers(latest(spark, tables_dir))


def typical_weather_year(spark, tables_dir):
    """Hours of each station's most representative real month for every calendar month, for building simulation."""
    return typical_year(latest(spark, tables_dir))


def station_warming_trend(spark, tables_dir):
    """Temperature trend per decade of every station, with a rank test of its evidence."""
    return station_trends(latest(spark, tables_dir))


# Expected-result SQL (DuckDB, over views named after the tables), checked by the tests.

_LATEST = """
latest AS (
  SELECT * FROM refined_obs
  WHERE as_of_date = (
    SELECT as_of_date FROM refined_obs
    WHERE regexp_full_match(as_of_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(as_of_date, '%d-%m-%Y') IS NOT NULL
    ORDER BY try_strptime(as_of_date, '%d-%m-%Y') DESC LIMIT 1))
"""

# Predicate: year, month, day and hour form a real calendar hour.
_REAL_HOUR = """
(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23
 AND day BETWEEN 1 AND CASE WHEN month = 2 THEN
       CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29 ELSE 28 END
     WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END)
"""

_VALID = f"valid AS (SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS ts FROM latest WHERE {_REAL_HOUR})"

DAILY_STATION_SUMMARY_SQL = f"""
WITH {_LATEST}, {_VALID}
SELECT stationNumber, make_date(year, month, day) AS obs_date, count(*) AS n_rows,
       min(air_temperature) AS min_air_temperature, max(air_temperature) AS max_air_temperature,
       avg(air_temperature) AS mean_air_temperature,
       CAST(sum(CASE WHEN liqd_per_dept_dimen_hr = -1 THEN 0 ELSE liqd_per_dept_dimen_hr END) AS BIGINT) AS precip_total,
       avg(wind_speed_rate) AS mean_wind_speed
FROM valid GROUP BY stationNumber, make_date(year, month, day)
"""

MONTHLY_STATION_CLIMATE_SQL = f"""
WITH {_LATEST}
SELECT stationNumber, year, month, count(*) AS n_rows, avg(air_temperature) AS mean_air_temperature,
       avg(dew_temperature) AS mean_dew_temperature, avg(sea_level_pressure) AS mean_sea_level_pressure,
       avg(wind_speed_rate) AS mean_wind_speed_rate
FROM latest GROUP BY stationNumber, year, month
"""

PRECIPITATION_TOTALS_SQL = f"""
WITH {_LATEST}
SELECT stationNumber, year,
       CAST(sum(CASE WHEN liqd_per_dept_dimen_hr = -1 THEN 0 ELSE liqd_per_dept_dimen_hr END) AS BIGINT) AS precip_total,
       count(*) FILTER (WHERE liqd_per_dept_dimen_hr > 0) AS wet_hours,
       count(*) FILTER (WHERE liqd_per_dept_dimen_hr = -1) AS trace_hours,
       count(*) AS n_rows
FROM latest GROUP BY stationNumber, year
"""

WIND_ROSE_SQL = f"""
WITH {_LATEST}, c AS (
  SELECT stationNumber,
    CASE WHEN wind_speed_rate = 0 OR wind_direction = 0 THEN 'CALM'
         WHEN wind_direction < 0 OR wind_direction > 360 THEN 'INVALID'
         WHEN wind_direction > 337.5 OR wind_direction < 22.5 THEN 'N'
         WHEN wind_direction < 67.5 THEN 'NE' WHEN wind_direction < 112.5 THEN 'E'
         WHEN wind_direction < 157.5 THEN 'SE' WHEN wind_direction < 202.5 THEN 'S'
         WHEN wind_direction < 247.5 THEN 'SW' WHEN wind_direction < 292.5 THEN 'W'
         ELSE 'NW' END AS sector,
    CASE WHEN wind_speed_rate = 0 OR wind_direction = 0 THEN 'calm'
         WHEN wind_speed_rate < 20 THEN '0-2' WHEN wind_speed_rate < 50 THEN '2-5'
         WHEN wind_speed_rate < 100 THEN '5-10' ELSE '10+' END AS speed_bin
  FROM latest)
SELECT stationNumber, sector, speed_bin, count(*) AS n_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY stationNumber) AS share
FROM c GROUP BY stationNumber, sector, speed_bin
"""

RELATIVE_HUMIDITY_SQL = f"""
WITH {_LATEST}
SELECT stationNumber, year, month,
       avg(100 * exp(17.625 * (dew_temperature / 10.0) / (243.04 + dew_temperature / 10.0))
               / exp(17.625 * (air_temperature / 10.0) / (243.04 + air_temperature / 10.0))) AS mean_rh,
       count(*) AS n_rows
FROM latest GROUP BY stationNumber, year, month
"""

DEGREE_DAYS_SQL = f"""
WITH {_LATEST}, {_VALID},
daily AS (SELECT stationNumber, year, month, day, avg(air_temperature / 10.0) AS t FROM valid GROUP BY ALL)
SELECT stationNumber, year, month, count(*) AS n_days,
       sum(greatest(0, 18 - t)) AS hdd, sum(greatest(0, t - 18)) AS cdd
FROM daily GROUP BY stationNumber, year, month
"""

DIURNAL_TEMPERATURE_RANGE_SQL = f"""
WITH {_LATEST}, {_VALID},
daily AS (SELECT stationNumber, year, month, day, max(air_temperature) - min(air_temperature) AS r
          FROM valid GROUP BY ALL)
SELECT stationNumber, year, month, count(*) AS n_days, avg(r) AS mean_dtr, max(r) AS max_dtr
FROM daily GROUP BY stationNumber, year, month
"""

TEMPERATURE_EXTREMES_TOP_K_SQL = f"""
WITH {_LATEST}, r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY air_temperature DESC, stationNumber,
                                        month, day, hour) AS INTEGER) AS rank,
         stationNumber, month, day, hour, air_temperature
  FROM latest)
SELECT * FROM r WHERE rank <= 10
"""

STATION_RANK_BY_YEAR_SQL = f"""
WITH {_LATEST}, m AS (
  SELECT year, stationNumber, count(*) AS n_rows, avg(air_temperature) AS mean_air_temperature
  FROM latest GROUP BY year, stationNumber)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY mean_air_temperature DESC) AS INTEGER) AS temp_rank
FROM m
"""

HOURLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH {_LATEST}
SELECT stationNumber, year, month, day, hour, air_temperature,
       avg(air_temperature) OVER (PARTITION BY stationNumber, month, hour) AS baseline,
       air_temperature - avg(air_temperature) OVER (PARTITION BY stationNumber, month, hour) AS anomaly
FROM latest
"""

ROLLUP_RECORD_COUNTS_SQL = f"""
WITH {_LATEST}
SELECT stationNumber, year, month, count(*) AS n_rows, avg(air_temperature) AS mean_air_temperature
FROM latest GROUP BY ROLLUP (stationNumber, year, month)
"""

SKY_LABEL_FREQUENCY_SQL = f"""
WITH {_LATEST}, l AS (
  SELECT stationNumber,
    CASE WHEN sky_condition BETWEEN 0 AND 19 THEN
      ['None', 'One_okta', 'Two_okta', 'three_okta', 'foru_okta', 'five_okta', 'six_okta', 'seven_okta',
       'eight_okta', 'Sky_obscured', 'Partial_obscuration', 'Thin_scattered', 'Scattered', 'Dark_scattered',
       'Thin_broken', 'Broken', 'Dark_broken', 'Thin_overcast', 'Overcast', 'Dark_overcast'][sky_condition + 1]
    ELSE 'Not_valid' END AS skyCondtn
  FROM latest)
SELECT stationNumber, skyCondtn, count(*) AS n_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY stationNumber) AS share
FROM l GROUP BY stationNumber, skyCondtn
"""

INVALID_SKY_CODES_SQL = f"""
WITH {_LATEST}
SELECT stationNumber, sky_condition, count(*) AS n_rows FROM latest
WHERE sky_condition < 0 OR sky_condition > 19 GROUP BY stationNumber, sky_condition
"""

MONTHLY_NORMALS_PIVOT_SQL = f"""
WITH {_LATEST}
SELECT stationNumber,
  {", ".join(f'avg(air_temperature) FILTER (WHERE month = {m}) AS "{m}"' for m in range(1, 13))}
FROM latest GROUP BY stationNumber
"""

HOURLY_PROFILE_PIVOT_SQL = f"""
SELECT stationNumber,
  {", ".join(f'avg(air_temperature) FILTER (WHERE hour = {h}) AS "{h}"' for h in range(24))}
FROM refined_obs GROUP BY stationNumber
"""

STATION_YEAR_COVERAGE_SQL = f"""
WITH {_LATEST}, h AS (SELECT DISTINCT stationNumber, year, month, day, hour FROM latest WHERE {_REAL_HOUR})
SELECT stationNumber, year, count(*) AS n_hours,
       CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END AS hours_in_year,
       count(*) / (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END) AS coverage
FROM h GROUP BY stationNumber, year
"""

OBSERVATION_GAPS_SQL = f"""
WITH {_LATEST}, {_VALID},
h AS (SELECT DISTINCT stationNumber, ts FROM valid),
l AS (SELECT stationNumber, lag(ts) OVER (PARTITION BY stationNumber ORDER BY ts) AS gap_start, ts AS gap_end FROM h)
SELECT stationNumber, gap_start, gap_end,
       CAST(date_diff('hour', gap_start, gap_end) - 1 AS BIGINT) AS missing_hours
FROM l WHERE date_diff('hour', gap_start, gap_end) > 6
"""

ROLLING_24H_MEAN_TEMPERATURE_SQL = f"""
WITH {_LATEST}, {_VALID},
h AS (SELECT stationNumber, ts, avg(air_temperature) AS v FROM valid GROUP BY stationNumber, ts)
SELECT stationNumber, ts AS obs_time,
       avg(v) OVER w AS roll_mean, count(v) OVER w AS n_hours
FROM h
WINDOW w AS (PARTITION BY stationNumber ORDER BY ts RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
"""

PRESSURE_TENDENCY_3H_SQL = f"""
WITH {_LATEST}, {_VALID},
h AS (SELECT stationNumber, ts, avg(sea_level_pressure) AS p FROM valid GROUP BY stationNumber, ts)
SELECT a.stationNumber, a.ts AS obs_time, a.p AS sea_level_pressure, a.p - b.p AS tendency_3h
FROM h a LEFT JOIN h b ON a.stationNumber = b.stationNumber AND b.ts = a.ts - INTERVAL 3 HOUR
"""

LONGEST_DRY_SPELL_SQL = f"""
WITH {_LATEST}, {_VALID},
h AS (SELECT stationNumber, ts, bool_and(liqd_per_dept_dimen_hr IN (0, -1)) AS dry FROM valid GROUP BY ALL),
d AS (SELECT stationNumber, ts, epoch(ts) / 3600 AS hi FROM h WHERE dry),
g AS (SELECT stationNumber, ts, hi - row_number() OVER (PARTITION BY stationNumber ORDER BY hi) AS grp FROM d),
s AS (SELECT stationNumber, min(ts) AS spell_start, count(*) AS len FROM g GROUP BY stationNumber, grp),
r AS (SELECT stationNumber, CAST(year(spell_start) AS INTEGER) AS year, spell_start, len,
             row_number() OVER (PARTITION BY stationNumber, year(spell_start) ORDER BY len DESC, spell_start) AS rn
      FROM s)
SELECT stationNumber, year, CAST(len AS BIGINT) AS longest_hours, spell_start FROM r WHERE rn = 1
"""

_COMPARED = ["air_temperature", "dew_temperature", "wind_speed_rate"]

# Each year's cumulative share at every pooled value, from the values up to it.
TYPICAL_WEATHER_YEAR_SQL = f"""
WITH {_LATEST}, {_VALID},
h AS (
  SELECT stationNumber, year, month, day, hour, avg(air_temperature) AS air_temperature,
         avg(dew_temperature) AS dew_temperature, avg(sea_level_pressure) AS sea_level_pressure,
         avg(wind_speed_rate) AS wind_speed_rate
  FROM valid WHERE NOT (month = 2 AND day = 29) GROUP BY ALL),
v AS ({" UNION ALL ".join(f"SELECT stationNumber, month, year, '{c}' AS what, {c} AS x FROM h" for c in _COMPARED)}),
y AS (SELECT DISTINCT stationNumber, month, what, year FROM v),
lists AS (SELECT stationNumber, month, what, list(x) AS pooled FROM v GROUP BY ALL),
own AS (SELECT stationNumber, month, what, year, list(x) AS xs FROM v GROUP BY ALL),
d AS (
  SELECT stationNumber, month, year, sum(list_avg(list_transform(pooled, lambda p: abs(
           len(list_filter(xs, lambda q: q <= p)) / len(xs) - len(list_filter(pooled, lambda q: q <= p)) / len(pooled))))) AS distance
  FROM own JOIN lists USING (stationNumber, month, what) GROUP BY ALL),
best AS (SELECT stationNumber, month, min(distance) AS least FROM d GROUP BY ALL),
chosen AS (SELECT stationNumber, month, min(year) AS year FROM d JOIN best USING (stationNumber, month)
           WHERE distance <= least + 1e-9 GROUP BY ALL)
SELECT stationNumber, month, day, hour, year AS source_year, air_temperature, dew_temperature, sea_level_pressure, wind_speed_rate
FROM h JOIN chosen USING (stationNumber, month, year)
"""

STATION_WARMING_TREND_SQL = f"""
WITH {_LATEST}, {_VALID},
m AS (SELECT stationNumber, year, month, avg(air_temperature) AS value FROM valid GROUP BY ALL),
a AS (SELECT *, value - avg(value) OVER (PARTITION BY stationNumber, month) AS anomaly FROM m),
y AS (SELECT stationNumber, year, avg(anomaly) AS anomaly FROM a GROUP BY ALL),
n AS (SELECT stationNumber, count(*) AS n FROM y GROUP BY ALL),
p AS (SELECT stationNumber, b.anomaly - a.anomaly AS rise, b.year - a.year AS span
      FROM y a JOIN y b USING (stationNumber) WHERE b.year > a.year),
s AS (SELECT stationNumber, 10 * median(rise / span) AS trend,
             count(*) FILTER (WHERE rise > 1e-9) - count(*) FILTER (WHERE rise < -1e-9) AS s FROM p GROUP BY ALL)
SELECT stationNumber, n AS n_years, CASE WHEN abs(trend) > 1e-9 THEN trend ELSE 0 END AS trend_per_decade, s,
       (s - sign(s)) / sqrt(n * (n - 1) * (2 * n + 5) / 18) AS z
FROM s JOIN n USING (stationNumber)
"""
