"""The five station reports and the labelled SQL view they are built on.

All reports read every snapshot, so a row repeated within or across
snapshots counts each time.  Grouped aggregates run map-side first (partial
aggregation), so a station holding a large share of the rows does not
overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.sky import register_sky_label_function
from isobar.schema import OBS_COLUMNS

# Directory names of the five reports under an output root.
REPORT_DIRS = {
    "avg_temperature_by_hour": "cstnAvgTempHourWise",
    "record_count_by_station": "stnWiseCount",
    "temperature_by_sky_pivot": "pivotedData",
    "avg_wind_by_month": "avgwindSpdRatestnmnthWise",
    "pressure_by_sky_pivot": "skycndtnMap",
}

# The hourly report is written as this many files; the others keep Spark's count.
HOURLY_REPORT_FILES = 10

# More distinct sky codes than this are no codes; each would be a column of the report.
MAX_SKY_CODES = 1000

VIEW_NAME = "WeatherTable"


def avg_temperature_by_hour(refined: DataFrame) -> DataFrame:
    """Mean air temperature per station and hour of day, pooled over all dates."""
    return refined.groupBy("stationNumber", "hour").agg(F.avg("air_temperature").alias("avg_temperature"))


def record_count_by_station(refined: DataFrame) -> DataFrame:
    """Rows per station; stations sharing a number are one station."""
    return refined.groupBy("stationNumber").agg(F.count("air_temperature").alias("Total_Records"))


def sky_codes_present(refined: DataFrame) -> list[int]:
    """Distinct sky codes of the input; more than ``MAX_SKY_CODES`` are an error, and none is dropped."""
    codes = refined.select("sky_condition").where("sky_condition is not null").distinct().limit(MAX_SKY_CODES + 1).collect()
    if len(codes) > MAX_SKY_CODES:
        raise ValueError(f"more than {MAX_SKY_CODES} distinct sky codes; name the codes that should become columns")
    return sorted(r[0] for r in codes)


def temperature_by_sky_pivot(refined: DataFrame, codes: list[int] | None = None) -> DataFrame:
    """Sum of air temperature per station, one column per sky code, named by the code.

    Without ``codes`` the columns are the codes present in the data (one
    small distinct query); with ``codes`` only those columns are made.
    """
    codes = sky_codes_present(refined) if codes is None else codes
    if not codes:
        return refined.select("stationNumber").distinct()
    return refined.groupBy("stationNumber").agg(
        *[
            F.sum(F.when(F.col("sky_condition") == c, F.col("air_temperature"))).alias(str(c))
            for c in codes
        ]
    )


def avg_wind_by_month(refined: DataFrame) -> DataFrame:
    """Mean wind speed per station and calendar month (named ``sum_wid_spd`` for compatibility)."""
    return refined.groupBy("stationNumber", "month").agg(F.avg("wind_speed_rate").alias("sum_wid_spd"))


def labelled_view(spark: SparkSession, refined: DataFrame, view_name: str = VIEW_NAME) -> DataFrame:
    """SQL view of the refined table with the sky code replaced by its report label.

    Registers ``view_name`` and the SQL label function, then selects the
    observation columns with ``skyCondtn`` in the sky code's place; the run
    date is dropped.
    """
    refined.createOrReplaceTempView(view_name)
    fn = register_sky_label_function(spark)
    cols = ", ".join(
        f"{fn}(sky_condition) AS skyCondtn" if c == "sky_condition" else f"`{c}`" for c in OBS_COLUMNS
    )
    return spark.sql(f"SELECT {cols} FROM {view_name}")


def sky_labels_present(labelled: DataFrame) -> list[str]:
    """Distinct sky labels of a labelled table (at most 21)."""
    return sorted(r[0] for r in labelled.select("skyCondtn").distinct().collect() if r[0] is not None)


def pressure_by_sky_pivot(labelled: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Mean sea-level pressure per station and year, one column per sky label present."""
    labels = sky_labels_present(labelled) if labels is None else labels
    if not labels:
        return labelled.select("stationNumber", "year").distinct()
    return labelled.groupBy("stationNumber", "year").agg(
        *[
            F.avg(F.when(F.col("skyCondtn") == lab, F.col("sea_level_pressure"))).alias(lab)
            for lab in labels
        ]
    )


def write_report(report: DataFrame, path: str, num_files: int | None = None) -> str:
    """Replace the directory ``path`` with the report as Parquet, optionally as ``num_files`` files."""
    if num_files:
        report = report.repartition(num_files)
    report.write.mode("overwrite").parquet(path)
    return path
