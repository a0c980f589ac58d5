"""Climate summaries per station: daily, monthly and yearly aggregates, wind rose, rankings.

Inputs are refined rows (usually one snapshot).  Every summary is a grouped
aggregate with partial aggregation before the shuffle; rankings and shares
are computed on the already-aggregated rows, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import is_real_hour
from isobar.functions.sky import sky_label
from isobar.operators.joins import join_summary
from isobar.schema import TRACE

# Base temperature of heating and cooling degree days, degrees C.
DEGREE_DAY_BASE_C = 18.0


def _c(name: str) -> Column:
    return F.col(name)


def real_hours(refined: DataFrame) -> DataFrame:
    """Rows whose year, month, day and hour form a real UTC calendar hour."""
    return refined.where(is_real_hour(_c("year"), _c("month"), _c("day"), _c("hour")))


def precip_amount(col: str = "liqd_per_dept_dimen_hr") -> Column:
    """Precipitation with trace (-1) counted as 0."""
    return F.when(_c(col) == TRACE, F.lit(0)).otherwise(_c(col))


def daily_station_summary(refined: DataFrame) -> DataFrame:
    """Per station and UTC date: count, min/max/mean temperature, precipitation total, mean wind."""
    rows = real_hours(refined).withColumn("obs_date", F.make_date("year", "month", "day"))
    return rows.groupBy("stationNumber", "obs_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("air_temperature").alias("min_air_temperature"),
        F.max("air_temperature").alias("max_air_temperature"),
        F.avg("air_temperature").alias("mean_air_temperature"),
        F.sum(precip_amount()).cast("long").alias("precip_total"),
        F.avg("wind_speed_rate").alias("mean_wind_speed"),
    )


def monthly_station_climate(refined: DataFrame) -> DataFrame:
    """Monthly means of temperature, dew point, pressure and wind per station and year."""
    return refined.groupBy("stationNumber", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[
            F.avg(c).alias(f"mean_{c}")
            for c in ("air_temperature", "dew_temperature", "sea_level_pressure", "wind_speed_rate")
        ],
    )


def precipitation_totals(refined: DataFrame) -> DataFrame:
    """Yearly hourly-precipitation total (trace as 0), wet hours, trace hours and rows."""
    p = _c("liqd_per_dept_dimen_hr")
    return refined.groupBy("stationNumber", "year").agg(
        F.sum(precip_amount()).cast("long").alias("precip_total"),
        F.count(F.when(p > 0, 1)).alias("wet_hours"),
        F.count(F.when(p == TRACE, 1)).alias("trace_hours"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# Compass sectors of 45 degrees, clockwise from north; each covers [start, start + 45).
WIND_SECTORS = ["NE", "E", "SE", "S", "SW", "W", "NW"]


def wind_sector(direction: Column, speed: Column) -> Column:
    """'CALM' when speed or direction is 0, 'INVALID' outside 0-360, else a compass sector."""
    d = direction.cast("double")
    sector = F.when((d > 337.5) | (d < 22.5), F.lit("N"))
    for i, name in enumerate(WIND_SECTORS):
        lo = 22.5 + 45 * i
        sector = sector.when((d >= lo) & (d < lo + 45), F.lit(name))
    return (
        F.when((speed == 0) | (direction == 0), F.lit("CALM"))
        .when((direction < 0) | (direction > 360), F.lit("INVALID"))
        .otherwise(sector)
    )


def wind_speed_bin(direction: Column, speed: Column) -> Column:
    """'calm', or a class of the speed in tenths of m/s: '0-2', '2-5', '5-10', '10+'."""
    return (
        F.when((speed == 0) | (direction == 0), F.lit("calm"))
        .when(speed < 20, F.lit("0-2"))
        .when(speed < 50, F.lit("2-5"))
        .when(speed < 100, F.lit("5-10"))
        .otherwise(F.lit("10+"))
    )


def with_station_share(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add each row's share of its station's total, over already-aggregated rows."""
    total = F.sum(count_col).over(Window.partitionBy("stationNumber"))
    return counts.withColumn(share_col, _c(count_col) / total)


def wind_rose(refined: DataFrame) -> DataFrame:
    """Share of hours per wind sector and speed class for each station."""
    d, s = _c("wind_direction"), _c("wind_speed_rate")
    counts = refined.groupBy(
        "stationNumber", wind_sector(d, s).alias("sector"), wind_speed_bin(d, s).alias("speed_bin")
    ).agg(F.count(F.lit(1)).alias("n_hours"))
    return with_station_share(counts, "n_hours")


# Magnus-formula coefficients for saturation vapour pressure over water.
MAGNUS_A = 17.625
MAGNUS_B_C = 243.04


def relative_humidity_pct(temp_tenths: Column, dew_tenths: Column) -> Column:
    """Relative humidity in percent from temperature and dew point in tenths of a degree C."""
    t = temp_tenths / 10.0
    td = dew_tenths / 10.0
    return 100.0 * F.exp(MAGNUS_A * td / (MAGNUS_B_C + td)) / F.exp(MAGNUS_A * t / (MAGNUS_B_C + t))


def relative_humidity(refined: DataFrame) -> DataFrame:
    """Monthly mean relative humidity per station and year (not capped at 100)."""
    rh = relative_humidity_pct(_c("air_temperature"), _c("dew_temperature"))
    return refined.groupBy("stationNumber", "year", "month").agg(
        F.avg(rh).alias("mean_rh"), F.count(F.lit(1)).alias("n_rows")
    )


def _daily(refined: DataFrame) -> DataFrame:
    return real_hours(refined).groupBy("stationNumber", "year", "month", "day").agg(
        F.avg("air_temperature").alias("mean_t"),
        F.min("air_temperature").alias("min_t"),
        F.max("air_temperature").alias("max_t"),
    )


def degree_days(refined: DataFrame, base_c: float = DEGREE_DAY_BASE_C) -> DataFrame:
    """Monthly heating and cooling degree days from daily mean temperature."""
    t = _c("mean_t") / 10.0
    return _daily(refined).groupBy("stationNumber", "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.greatest(F.lit(0.0), F.lit(base_c) - t)).alias("hdd"),
        F.sum(F.greatest(F.lit(0.0), t - F.lit(base_c))).alias("cdd"),
    )


def diurnal_temperature_range(refined: DataFrame) -> DataFrame:
    """Mean and largest daily temperature range per station and month."""
    dtr = _c("max_t") - _c("min_t")
    return _daily(refined).groupBy("stationNumber", "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(dtr).alias("mean_dtr"),
        F.max(dtr).alias("max_dtr"),
    )


def temperature_extremes_top_k(refined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest rows of each year, ranked 1..k (ties by station, month, day, hour).

    Filtering ``row_number() <= k`` lets Spark insert a per-partition group
    limit before the shuffle, so at most ``k`` rows per year leave each task.
    """
    w = Window.partitionBy("year").orderBy(
        F.desc("air_temperature"), "stationNumber", "month", "day", "hour"
    )
    return (
        refined.select("year", "stationNumber", "month", "day", "hour", "air_temperature")
        .withColumn("rank", F.row_number().over(w))
        .where(_c("rank") <= k)
        .select("year", "rank", "stationNumber", "month", "day", "hour", "air_temperature")
    )


def station_rank_by_year(refined: DataFrame) -> DataFrame:
    """Dense rank of each station's mean temperature within its year, 1 for the warmest."""
    means = refined.groupBy("year", "stationNumber").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("air_temperature").alias("mean_air_temperature")
    )
    w = Window.partitionBy("year").orderBy(F.desc("mean_air_temperature"))
    return means.withColumn("temp_rank", F.dense_rank().over(w))


def hourly_temperature_anomaly(refined: DataFrame) -> DataFrame:
    """Each row's departure from its station's mean for that month and hour of day.

    The baseline is a grouped aggregate (partial aggregation first) joined
    back on its key; it has one row per station, month and hour, so it is
    broadcast after its size is checked and the rows never shuffle.
    """
    keys = ["stationNumber", "month", "hour"]
    rows = refined.select("stationNumber", "year", "month", "day", "hour", "air_temperature")
    baseline = rows.groupBy(*keys).agg(F.avg("air_temperature").alias("baseline"))
    return join_summary(rows, baseline, keys).select(
        "stationNumber", "year", "month", "day", "hour", "air_temperature", "baseline",
        (_c("air_temperature") - _c("baseline")).alias("anomaly"),
    )


def rollup_record_counts(refined: DataFrame) -> DataFrame:
    """Row counts and mean temperature per station/year/month with rollup subtotals."""
    return refined.rollup("stationNumber", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("air_temperature").alias("mean_air_temperature")
    )


def sky_label_frequency(refined: DataFrame) -> DataFrame:
    """Rows per station and sky label, with the label's share of the station's rows."""
    counts = refined.groupBy("stationNumber", sky_label(_c("sky_condition")).alias("skyCondtn")).agg(
        F.count(F.lit(1)).alias("n_hours")
    )
    return with_station_share(counts, "n_hours")


def invalid_sky_codes(refined: DataFrame) -> DataFrame:
    """Rows per station and sky code outside 0-19."""
    return (
        refined.where(~_c("sky_condition").between(0, 19))
        .groupBy("stationNumber", "sky_condition")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def profile_pivot(refined: DataFrame, key: str, values: list[int], measure: str = "air_temperature") -> DataFrame:
    """Mean of ``measure`` per station for each listed value of ``key``, as one wide row.

    Rows with other values of ``key`` add no cell, but their station still
    gets a row.  One pass with conditional aggregates; no distinct query.
    """
    return refined.groupBy("stationNumber").agg(
        *[F.avg(F.when(_c(key) == v, _c(measure))).alias(str(v)) for v in values]
    )


def hourly_profile_pivot(refined: DataFrame) -> DataFrame:
    """Mean temperature for each hour of day 0-23, one wide row per station."""
    return profile_pivot(refined, "hour", list(range(24)))


def monthly_normals_pivot(refined: DataFrame) -> DataFrame:
    """Mean temperature for each calendar month 1-12, all years pooled, one wide row per station."""
    return profile_pivot(refined, "month", list(range(1, 13)))
