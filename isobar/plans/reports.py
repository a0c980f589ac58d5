"""The station reports over all snapshots, the labelled SQL view and the sky-label jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.sky import sky_label, sky_label_spaced
from isobar.operators import reports as R
from isobar.operators.joins import join_summary
from isobar.session import scratch_path
from isobar.sources import tables


def _written(spark: SparkSession, report: DataFrame, name: str, out_dir: str | None, num_files: int | None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "reports")
    path = R.write_report(report, f"{out_dir.rstrip('/')}/{R.REPORT_DIRS[name]}", num_files)
    return spark.read.parquet(path)


def avg_temperature_by_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean temperature per station and hour of day, written as 10 Parquet files and read back."""
    report = R.avg_temperature_by_hour(tables.refined_obs(spark, tables_dir))
    return _written(spark, report, "avg_temperature_by_hour", out_dir, R.HOURLY_REPORT_FILES)


def record_count_by_station(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per station over all snapshots, written as Parquet and read back."""
    report = R.record_count_by_station(tables.refined_obs(spark, tables_dir))
    return _written(spark, report, "record_count_by_station", out_dir, None)


def temperature_by_sky_pivot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Temperature sum per station and sky code (one column per code), written and read back."""
    report = R.temperature_by_sky_pivot(tables.refined_obs(spark, tables_dir))
    return _written(spark, report, "temperature_by_sky_pivot", out_dir, None)


def avg_wind_by_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean wind speed per station and calendar month, written and read back."""
    report = R.avg_wind_by_month(tables.refined_obs(spark, tables_dir))
    return _written(spark, report, "avg_wind_by_month", out_dir, None)


def pressure_by_sky_pivot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean pressure per station, year and sky label (through the SQL view), written and read back."""
    labelled = R.labelled_view(spark, tables.refined_obs(spark, tables_dir))
    return _written(spark, R.pressure_by_sky_pivot(labelled), "pressure_by_sky_pivot", out_dir, None)


def labelled_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the SQL view WeatherTable with sky codes replaced by report labels."""
    return R.labelled_view(spark, tables.refined_obs(spark, tables_dir))


def sky_label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sky code of the refined table with its report label."""
    codes = tables.refined_obs(spark, tables_dir).select("sky_condition").distinct()
    return codes.select("sky_condition", sky_label(F.col("sky_condition")).alias("sky_label"))


def sky_label_spaced_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sky code of the refined table with its spaced display label."""
    codes = tables.refined_obs(spark, tables_dir).select("sky_condition").distinct()
    return codes.select("sky_condition", sky_label_spaced(F.col("sky_condition")).alias("sky_label"))


# Largest code table broadcast to every task; the sky-code list has 20 rows.
MAX_BROADCAST_CODES = 100_000


def sky_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refined row with the display label of its sky code from the code table (NULL if absent).

    The code table is broadcast after its row count is checked; a larger one
    falls back to a shuffled join.
    """
    refined = tables.refined_obs(spark, tables_dir)
    codes = tables.sky_codes(spark, tables_dir).select("sky_condition", "sky_label")
    joined = join_summary(refined, codes, ["sky_condition"], "left", MAX_BROADCAST_CODES)
    return joined.select(*refined.columns, "sky_label")


def run_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read all snapshots once, cache them, write the five reports; return (report, path, rows).

    Only the eight columns the reports read are cached.  The cache is
    released even when a write fails.
    """
    out_dir = (out_dir or scratch_path(spark, "reports")).rstrip("/")
    refined = tables.refined_obs(spark, tables_dir).select(
        "stationNumber", "year", "month", "hour", "air_temperature",
        "sea_level_pressure", "wind_speed_rate", "sky_condition",
    )
    cached = refined.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        labelled = cached.withColumn("skyCondtn", sky_label(F.col("sky_condition")))
        reports = {
            "avg_temperature_by_hour": (R.avg_temperature_by_hour(cached), R.HOURLY_REPORT_FILES),
            "record_count_by_station": (R.record_count_by_station(cached), None),
            "temperature_by_sky_pivot": (R.temperature_by_sky_pivot(cached), None),
            "avg_wind_by_month": (R.avg_wind_by_month(cached), None),
            "pressure_by_sky_pivot": (R.pressure_by_sky_pivot(labelled), None),
        }
        written = []
        for name, (report, files) in reports.items():
            path = R.write_report(report, f"{out_dir}/{R.REPORT_DIRS[name]}", files)
            written.append((name, path))
    finally:
        cached.unpersist()
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows"
        )
        for name, path in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected-result SQL (DuckDB, over views named after the tables), checked by the tests.

AVG_TEMPERATURE_BY_HOUR_SQL = """
SELECT stationNumber, hour, avg(air_temperature) AS avg_temperature FROM refined_obs GROUP BY stationNumber, hour
"""

RECORD_COUNT_BY_STATION_SQL = """
SELECT stationNumber, count(air_temperature) AS Total_Records FROM refined_obs GROUP BY stationNumber
"""

AVG_WIND_BY_MONTH_SQL = """
SELECT stationNumber, month, avg(wind_speed_rate) AS sum_wid_spd FROM refined_obs GROUP BY stationNumber, month
"""

TEMPERATURE_BY_SKY_PIVOT_SQL = """
PIVOT (SELECT stationNumber, sky_condition, air_temperature FROM refined_obs)
ON sky_condition USING CAST(sum(air_temperature) AS BIGINT) GROUP BY stationNumber
"""

# Report label of a sky code, written out as a CASE for the expected-result queries.
SKY_LABEL_CASE_SQL = """
CASE WHEN sky_condition IS NULL THEN NULL
     WHEN sky_condition = 0 THEN 'None' WHEN sky_condition = 1 THEN 'One_okta'
     WHEN sky_condition = 2 THEN 'Two_okta' WHEN sky_condition = 3 THEN 'three_okta'
     WHEN sky_condition = 4 THEN 'foru_okta' WHEN sky_condition = 5 THEN 'five_okta'
     WHEN sky_condition = 6 THEN 'six_okta' WHEN sky_condition = 7 THEN 'seven_okta'
     WHEN sky_condition = 8 THEN 'eight_okta' WHEN sky_condition = 9 THEN 'Sky_obscured'
     WHEN sky_condition = 10 THEN 'Partial_obscuration' WHEN sky_condition = 11 THEN 'Thin_scattered'
     WHEN sky_condition = 12 THEN 'Scattered' WHEN sky_condition = 13 THEN 'Dark_scattered'
     WHEN sky_condition = 14 THEN 'Thin_broken' WHEN sky_condition = 15 THEN 'Broken'
     WHEN sky_condition = 16 THEN 'Dark_broken' WHEN sky_condition = 17 THEN 'Thin_overcast'
     WHEN sky_condition = 18 THEN 'Overcast' WHEN sky_condition = 19 THEN 'Dark_overcast'
     ELSE 'Not_valid' END
"""

PRESSURE_BY_SKY_PIVOT_SQL = f"""
PIVOT (SELECT stationNumber, year, {SKY_LABEL_CASE_SQL} AS skyCondtn, sea_level_pressure FROM refined_obs)
ON skyCondtn USING avg(sea_level_pressure) GROUP BY stationNumber, year
"""

LABELLED_VIEW_SQL = f"""
SELECT stationNumber, year, month, day, hour, air_temperature, dew_temperature, sea_level_pressure,
       wind_direction, wind_speed_rate, {SKY_LABEL_CASE_SQL} AS skyCondtn,
       liqd_per_dept_dimen_hr, liqd_per_dept_dimen_6hr
FROM refined_obs
"""

SKY_LABEL_SQL = f"""
SELECT sky_condition, {SKY_LABEL_CASE_SQL} AS sky_label FROM (SELECT DISTINCT sky_condition FROM refined_obs)
"""

SKY_LABEL_SPACED_SQL = f"""
SELECT sky_condition,
       CASE WHEN sky_condition BETWEEN 0 AND 19 THEN replace({SKY_LABEL_CASE_SQL}, '_', ' ')
            ELSE {SKY_LABEL_CASE_SQL} END AS sky_label
FROM (SELECT DISTINCT sky_condition FROM refined_obs)
"""

SKY_LOOKUP_JOIN_SQL = """
SELECT r.*, s.sky_label FROM refined_obs r LEFT JOIN sky_codes s ON r.sky_condition = s.sky_condition
"""
