import math

import pytest
from pyspark.sql import functions as F

from isobar.operators import forecast as FC
from isobar.plans.archive import station_hour_cleaned


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    cleaned = station_hour_cleaned(spark, f"{data_root}/sf0.01").cache()
    yield cleaned
    cleaned.unpersist()


def expected_pairs(cleaned):
    """Temperatures now and 24 hours later, by station and issue hour."""
    day = F.expr("unix_date(try_to_date(format_string('%04d-%02d-%02d', year, month, day))) * 24L + hour")
    rows = cleaned.where("year > 0 and hour between 0 and 23 and air_temperature is not null").select("stationNumber", day.alias("h"), "air_temperature")
    known = {(r.stationNumber, r.h): r.air_temperature for r in rows.where("h is not null").collect()}
    return {k: (t, known[k[0], k[1] + 24]) for k, t in known.items() if (k[0], k[1] + 24) in known and k[1] >= FC.TRAIN_BEFORE}


def test_later_readings_change_no_forecast(cleaned):
    at = F.col("year") * 100 + F.col("month")
    other = cleaned.withColumn("air_temperature", F.when(at >= 202206, F.lit(999.0)).otherwise(F.col("air_temperature"))).where(at < 202212)
    before = [FC.forecast_features(x).where(F.col("h") < 459_000) for x in (cleaned, other)]  # up to May 2022
    assert before[0].count() > 1000 and before[0].exceptAll(before[1]).count() == 0


def test_missing_readings_and_unknown_stations(spark, cleaned, tmp_path):
    path = str(tmp_path / "model")
    FC.train_forecast(FC.forecast_pairs(FC.forecast_features(cleaned)), path)
    rows = spark.createDataFrame([(-5, 2022, 1, 1, 0, 10.0, None, None), (-5, 2022, 1, 2, 0, None, 1.0, 1.0), (-5, 2022, 2, 30, 0, 1.0, 1.0, 1.0)],
                                 "stationNumber int, year int, month int, day int, hour int, air_temperature double, "
                                 "dew_temperature double, sea_level_pressure double")
    (found,) = FC.forecast(FC.forecast_features(rows), path).collect()
    assert math.isfinite(found.predicted)
