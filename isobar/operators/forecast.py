"""Forecast of each station's air temperature 24 hours ahead, by a model that is trained once and stored.

All features of a forecast come from the station's own readings up to the issue time and
from the calendar, so stations that training never saw are forecast alike, and no later
reading can change a forecast.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import hour_index, hour_timestamp
from isobar.schema import TIME_COLUMNS

AHEAD = 24  # hours from issue to target
RECENT_DAYS = 30  # days whose readings at the same hour tell what is usual now
TRAIN_BEFORE = (dt.date(2021, 1, 1) - dt.date(1970, 1, 1)).days * 24  # hour index

FEATURES = ["now", "usual", "week", "doubt", "moisture", "pressure", "season_sin", "season_cos", "doubt_now"]


def forecast_features(hours: DataFrame) -> DataFrame:
    """Features of every real station-hour with a temperature; ``hours`` has one row per station-hour.

    ``usual`` is the mean temperature at this hour of the day over the last 30 days, today
    included, ``week`` the same over 7 days, and ``doubt`` is the greater the fewer days
    there are.
    """
    rows = hours.withColumn("h", hour_index(*(F.col(c) for c in TIME_COLUMNS))).where("h is not null and air_temperature is not null")
    # One station's readings at one hour of the day: at most one for each day on record.
    recent = Window.partitionBy("stationNumber", "hour").orderBy("h").rangeBetween(-24 * RECENT_DAYS, 0)
    week = Window.partitionBy("stationNumber", "hour").orderBy("h").rangeBetween(-24 * 7, 0)
    temperature = F.col("air_temperature").cast("double")
    season = 2 * math.pi * F.dayofyear(F.make_date("year", "month", "day")) / 365.25
    return (rows.withColumn("usual", F.avg(temperature).over(recent)).withColumn("week", F.avg(temperature).over(week))
            .withColumn("doubt", 1 / F.count("*").over(recent))
            .select("stationNumber", "h", temperature.alias("now"), "usual", "week", "doubt",
                    F.coalesce(temperature - F.col("dew_temperature"), F.lit(0.0)).alias("moisture"),
                    F.coalesce((F.col("sea_level_pressure") - 10130) / 100, F.lit(0.0)).alias("pressure"),
                    F.sin(season).alias("season_sin"), F.cos(season).alias("season_cos"),
                    (F.col("doubt") * temperature).alias("doubt_now")))


def forecast_pairs(features: DataFrame) -> DataFrame:
    """Features with ``actual``, the temperature 24 hours later, where the station has one, and both times."""
    later = features.select("stationNumber", (F.col("h") - AHEAD).alias("h"), F.col("now").alias("actual"))
    return features.join(later, ["stationNumber", "h"]).select(
        "*", hour_timestamp(F.col("h")).alias("issue_time"), hour_timestamp(F.col("h") + AHEAD).alias("target_time"))


def train_forecast(pairs: DataFrame, model_path: str) -> None:
    """Fit the model to ``pairs`` and store it at ``model_path``, replacing one that is there."""
    regression = LinearRegression(featuresCol="features", labelCol="actual", regParam=1e-3, elasticNetParam=0.0)
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    Pipeline(stages=steps).fit(pairs).write().overwrite().save(model_path)


def forecast(features: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted``, the temperature 24 hours ahead, by the stored model; no training takes place."""
    return PipelineModel.load(model_path).transform(features).withColumnRenamed("prediction", "predicted").drop("features")
