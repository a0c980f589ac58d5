"""The observation feed as a stream: reading it and turning records into observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import hour_index, hour_timestamp
from isobar.operators.ingest import missing_any, parse_feed
from isobar.schema import FEED_SCHEMA

FEED_TOPIC = "isd-lite-hourly"
# Bounds of one micro-batch when reading a backlog.
DEFAULT_OFFSETS_PER_TRIGGER = 10_000_000
DEFAULT_FILES_PER_TRIGGER = 1000
# A file stream forgets files that are much older than the newest one; files may arrive years late.
MAX_FILE_AGE = "36500d"


def read_feed_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """The feed as a streaming DataFrame with the columns of ``feed_records``.

    With ``kafka_options`` (for example ``kafka.bootstrap.servers`` and
    ``subscribe``) it reads the topic through Spark's Kafka source, starting at
    the earliest offsets unless the options say otherwise; the Kafka source
    package must be on the classpath.  With ``path`` it reads Parquet files of
    feed records as they land in that folder, oldest first.  Micro-batches are
    bounded (offsets or files per trigger) so a backlog is worked off in steps.
    """
    if kafka_options is not None:
        opts = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(DEFAULT_OFFSETS_PER_TRIGGER),
            **kafka_options,
        }
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("topic"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Good parsed records with a real calendar hour, plus ``event_time`` and a ``clean`` flag."""
    y, m, d, h = (F.col(c) for c in ("year", "month", "day", "hour"))
    idx = hour_index(y, m, d, h)
    return (
        parsed.where(F.col("reject_reason").isNull())
        .withColumn("_h", idx)
        .where(F.col("_h").isNotNull())
        .withColumn("event_time", hour_timestamp(F.col("_h")))
        .withColumn("clean", ~missing_any())
        .drop("_h")
    )


def good_records_with_event_time(records: DataFrame) -> DataFrame:
    """Parse feed records and keep the good ones with a real calendar hour, adding ``event_time`` and ``clean``."""
    return with_event_time(parse_feed(records))


def lateness_hours(kafka_ts, event_time):
    """Hours from an observation's hour to its broker time."""
    return (F.unix_micros(kafka_ts) - F.unix_micros(event_time)) / 3_600_000_000.0
