"""Column names, types and sentinels of the observation tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Observation time, as four integers in the order the text lines carry them.
TIME_COLUMNS = ["year", "month", "day", "hour"]

# The eight measurements; a row missing any of them (-9999) is dropped on ingest.
MEASUREMENTS = [
    "air_temperature",
    "dew_temperature",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed_rate",
    "sky_condition",
    "liqd_per_dept_dimen_hr",
    "liqd_per_dept_dimen_6hr",
]

# The twelve whitespace-separated tokens of a line, in line order.
TOKEN_COLUMNS = TIME_COLUMNS + MEASUREMENTS

# The observation columns of the refined table, in table order.
OBS_COLUMNS = ["stationNumber"] + TOKEN_COLUMNS

# Key of one station-hour.
HOUR_KEY = ["stationNumber"] + TIME_COLUMNS

RUN_DATE = "as_of_date"
RUN_DATE_FORMAT = "dd-MM-yyyy"
REFINED_COLUMNS = OBS_COLUMNS + [RUN_DATE]

MISSING = -9999
TRACE = -1

OBS_SCHEMA = T.StructType([T.StructField(c, T.IntegerType(), True) for c in OBS_COLUMNS])
REFINED_SCHEMA = T.StructType(OBS_SCHEMA.fields + [T.StructField(RUN_DATE, T.StringType(), True)])

OBS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("file_mtime", T.TimestampType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

SKY_CODES_SCHEMA = T.StructType(
    [
        T.StructField("sky_condition", T.IntegerType(), True),
        T.StructField("sky_label", T.StringType(), True),
    ]
)
