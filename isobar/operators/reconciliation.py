"""Comparison of the station archive with the message feed, hour by hour.

Both sources are reduced to distinct readings before anything is compared, so repeated
lines and redelivered records change nothing, and no station-hour becomes a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.calendar import is_real_hour
from isobar.operators.joins import join_summary
from isobar.schema import HOUR_KEY, MEASUREMENTS, OBS_COLUMNS, TIME_COLUMNS


def compared_hours(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per station-hour in either source: ``in_archive``, ``in_feed`` and ``equal``.

    Both inputs have the observation columns.  ``equal`` means that some reading, all
    eight measurements of it, is in both.  Rows without a real calendar hour don't count.
    """
    sides = [df.where(is_real_hour(*(F.col(c) for c in TIME_COLUMNS))).select(
        *OBS_COLUMNS, F.lit(side == 0).alias("in_archive"), F.lit(side == 1).alias("in_feed"))
        for side, df in enumerate((archive, feed))]
    readings = sides[0].unionByName(sides[1]).groupBy(*HOUR_KEY, *MEASUREMENTS).agg(
        F.max("in_archive").alias("in_archive"), F.max("in_feed").alias("in_feed"))
    return readings.groupBy(*HOUR_KEY).agg(
        F.max(F.col("in_archive") & F.col("in_feed")).alias("equal"),
        F.max("in_archive").alias("in_archive"), F.max("in_feed").alias("in_feed"))


def hours_by_station_year(hours: DataFrame) -> DataFrame:
    """Station-hours of each source, those in both, and those with an equal reading, per station and year."""
    return hours.groupBy("stationNumber", "year").agg(
        F.count_if("in_archive").alias("archive_hours"), F.count_if("in_feed").alias("feed_hours"),
        F.count_if(F.col("in_archive") & F.col("in_feed")).alias("shared_hours"), F.count_if("equal").alias("equal_hours"))


def discrepancies(hours: DataFrame, counts: DataFrame) -> DataFrame:
    """Station-hours to request again, each with its ``problem``.

    'missing_in_archive' and 'missing_in_feed' name the source that lacks the hour;
    'conflict' means that both have it, but no equal reading.  Only station-years that
    both sources cover (``counts``) are compared: the feed started long after the archive.
    """
    covered = counts.where("archive_hours > 0 and feed_hours > 0").select("stationNumber", "year")
    problem = (F.when(~F.col("in_archive"), "missing_in_archive").when(~F.col("in_feed"), "missing_in_feed")
               .otherwise("conflict"))
    return join_summary(hours.where(~F.col("equal")), covered, ["stationNumber", "year"]).select(
        *HOUR_KEY, problem.alias("problem"))
