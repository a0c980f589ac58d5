"""A typical weather year per station, put together from its most representative real months."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.calendar import is_real_hour
from isobar.schema import HOUR_KEY, TIME_COLUMNS

# The grouped function travels to the executors with its tasks, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AVERAGED = ["air_temperature", "dew_temperature", "sea_level_pressure", "wind_speed_rate"]
COMPARED = ["air_temperature", "dew_temperature", "wind_speed_rate"]
TIE = 1e-9  # distances this close to the smallest are equal to it


def hourly_means(observations: DataFrame) -> DataFrame:
    """One row per real station-hour with the mean of each measurement; 29 February is left out."""
    leap_day = (F.col("month") == 2) & (F.col("day") == 29)
    return (observations.where(is_real_hour(*(F.col(c) for c in TIME_COLUMNS)) & ~leap_day)
            .groupBy(*HOUR_KEY).agg(*[F.avg(c).alias(c) for c in AVERAGED]))


def representative_year(hours: pd.DataFrame) -> int:
    """The year whose values are distributed most like those of all years, for one station and calendar month.

    The distance of two distributions is the mean difference of their cumulative shares
    over all pooled values; those of the compared measurements are added up.
    """
    year = hours["year"].to_numpy()
    years = np.unique(year)
    distance = np.zeros(len(years))
    for column in COMPARED:
        values = hours[column].to_numpy()
        pooled = np.sort(values)
        share = np.searchsorted(pooled, pooled, "right") / len(pooled)
        for i, y in enumerate(years):
            own = np.sort(values[year == y])
            distance[i] += np.abs(np.searchsorted(own, pooled, "right") / len(own) - share).mean()
    return int(years[(distance <= distance.min() + TIE).argmax()])


def typical_year(observations: DataFrame) -> DataFrame:
    """The hours of each station's most representative months: ``source_year`` is the year they come from.

    A group holds one station's hours of one calendar month, so its size depends on the
    years covered and not on how many rows report an hour.
    """
    hours = hourly_means(observations)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        return group[["stationNumber", "month"]].head(1).assign(year=representative_year(group))

    chosen = hours.select("stationNumber", "month", "year", *COMPARED).groupBy("stationNumber", "month").applyInPandas(
        choose, "stationNumber int, month int, year int")
    return hours.join(chosen, ["stationNumber", "month", "year"]).select(
        "stationNumber", "month", "day", "hour", F.col("year").alias("source_year"), *AVERAGED)
