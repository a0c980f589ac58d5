"""Streaming jobs over the feed: ingest, hourly statistics, deduplication, latest per station.

Every job keeps its progress and state in a checkpoint folder, so a stopped
job restarts where it left off; outputs are committed once per micro-batch
(see :mod:`isobar.streaming.commit`).  ``trigger`` takes the keyword of
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` to
process what is there and stop, or ``{"processingTime": "1 minute"}``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isobar.functions.calendar import format_run_date, utc_date
from isobar.operators.ingest import missing_any, parse_feed
from isobar.schema import OBS_COLUMNS, RUN_DATE
from isobar.sources.filesystem import path_exists, remove_own_path
from isobar.streaming.commit import commit_batch, query_id
from isobar.streaming.feed import lateness_hours, with_event_time

# A clean record is late when it reaches the broker more than this many hours after its hour.
LATENESS_HOURS = 48

QUARANTINE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value", "reason"]


def _start(df_writer, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def start_feed_ingest(
    feed: DataFrame,
    refined_root: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append clean feed observations to the snapshot root and bad records to quarantine.

    Clean rows are stamped with the UTC date of their broker time as
    ``as_of_date`` and land in that partition of the refined root; records
    that are not good go to the quarantine table with their reason; good
    records with a missing measurement are dropped.  Each micro-batch is
    committed exactly once to both outputs, so restarts neither lose nor
    repeat records.
    """
    parsed = parse_feed(feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(F.col("reject_reason").isNull())
            clean = good.where(~missing_any())
            rows = clean.select(*OBS_COLUMNS, format_run_date(utc_date(F.col("kafka_ts"))).alias(RUN_DATE))
            # About one writer task per run date (large dates are split), so a backlog spanning
            # many dates does not make every task write a small file into every date.
            rows = rows.hint("rebalance", RUN_DATE)
            writer = query_id(batch.sparkSession, checkpoint)
            commit_batch(rows, refined_root, writer, batch_id, partition_by=[RUN_DATE])
            bad = batch.where(F.col("reject_reason").isNotNull()).select(
                *QUARANTINE_COLUMNS[:-1], F.col("reject_reason").alias("reason")
            )
            commit_batch(bad, quarantine_path, writer, batch_id)
        finally:
            batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(write), checkpoint, trigger, None)


# Sums of the hours that were open at a micro-batch, and how far the feed has been read (times in microseconds).
OPEN_HOURS_SCHEMA = ("stationNumber int, event_time timestamp, n_records bigint, total_air_temperature bigint, "
                     "min_air_temperature int, max_air_temperature int")
PROGRESS_SCHEMA = "reached map<int, bigint>, closed_before bigint"


def _feed_progress(batch: DataFrame, reached: dict[int, int], closed_before: int, partitions: list[int]) -> DataFrame:
    """One row: the newest broker time of every feed partition, and the time before which all hours are closed."""
    newest = batch.where("kafka_partition is not null and kafka_ts is not null").groupBy("kafka_partition").agg(
        F.max(F.unix_micros("kafka_ts")))
    for partition, at in newest.collect():
        reached[partition] = max(at, reached.get(partition, at))
    if reached and set(partitions) <= set(reached):
        closed_before = max(closed_before, min(reached.values()) - LATENESS_HOURS * 3_600_000_000)
    return batch.sparkSession.createDataFrame([(reached, closed_before)], PROGRESS_SCHEMA)


def start_hourly_station_stats(
    feed: DataFrame, stats_path: str, late_path: str, checkpoint: str, partitions: list[int], trigger: dict | None = None
) -> StreamingQuery:
    """Write statistics per station and hour, each once, and the late records beside them.

    Broker times only grow within a feed partition, so an hour is complete once
    every partition has been read past it by the lateness allowance.  Neither a
    wrong observation date nor a partition that is read ahead of the others
    closes it earlier.  ``partitions`` names all partitions of the feed, as one
    that has not delivered anything yet must hold the hours open too.

    Late clean records (broker time more than the allowance after their hour) go
    to ``late_path``, and so would any record whose hour is closed already.  Sums
    of open hours are kept in the checkpoint, one folder per micro-batch.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, writer = batch.sparkSession, query_id(batch.sparkSession, checkpoint)
        before, now = (f"{checkpoint.rstrip('/')}/open_hours/{i:012d}" for i in (batch_id - 1, batch_id))
        if not path_exists(spark, now):
            made.append(now)
        batch = batch.persist()
        try:
            if batch_id:
                hours = spark.read.schema(OPEN_HOURS_SCHEMA).parquet(f"{before}/hours")
                reached, closed = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{before}/progress").first()
            else:
                hours, reached, closed = spark.createDataFrame([], OPEN_HOURS_SCHEMA), {}, -(2**62)
            # Committed first and read back, so a replay closes the same hours whatever ``partitions`` is by then.
            commit_batch(_feed_progress(batch, reached, closed, partitions), f"{now}/progress", writer, batch_id)
            closing = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{now}/progress").first().closed_before

            clean = with_event_time(batch).where("clean").withColumn(
                "lateness_hours", lateness_hours(F.col("kafka_ts"), F.col("event_time")))
            hour = F.unix_micros("event_time")
            is_late = (F.col("lateness_hours") > LATENESS_HOURS) | (hour < closed)
            late = clean.where(is_late).select(
                "kafka_partition", "kafka_offset", "stationNumber", "event_time", "kafka_ts", "lateness_hours")
            temperature = F.col("air_temperature")
            added = clean.where(~is_late).select(
                "stationNumber", "event_time", F.lit(1).cast("long").alias("n_records"),
                temperature.cast("long").alias("total_air_temperature"),
                temperature.alias("min_air_temperature"), temperature.alias("max_air_temperature"))
            hours = hours.where(hour >= closed).unionByName(added).groupBy("stationNumber", "event_time").agg(
                F.sum("n_records").alias("n_records"), F.sum("total_air_temperature").alias("total_air_temperature"),
                F.min("min_air_temperature").alias("min_air_temperature"),
                F.max("max_air_temperature").alias("max_air_temperature"))
            commit_batch(hours, f"{now}/hours", writer, batch_id)
            stats = spark.read.schema(OPEN_HOURS_SCHEMA).parquet(f"{now}/hours").where(hour < closing).select(
                "stationNumber", "event_time", "n_records",
                (F.col("total_air_temperature") / F.col("n_records")).alias("mean_air_temperature"),
                "min_air_temperature", "max_air_temperature")
            commit_batch(stats, stats_path, writer, batch_id)
            commit_batch(late, late_path, writer, batch_id)
        finally:
            batch.unpersist()
        # A replay of this batch needs the sums of the one before it, and no older ones.
        while len(made) > 2:
            remove_own_path(spark, made.pop(0))

    return _start(parse_feed(feed).writeStream.foreachBatch(write), checkpoint, trigger, None)


def dedup_feed(feed: DataFrame) -> DataFrame:
    """Per distinct (msg_key, value), the earliest delivery and the number of copies (streaming aggregate).

    Records whose key or value is NULL are never copies of anything; each is
    grouped on its own position.
    """
    whole = F.col("msg_key").isNotNull() & F.col("value").isNotNull()
    solo = F.when(~whole, F.struct("kafka_partition", "kafka_offset"))
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic"))
    return (
        feed.groupBy("msg_key", "value", solo.alias("_solo"))
        .agg(first.alias("f"), F.count(F.lit(1)).alias("n_copies"))
        .select(
            F.col("f.topic").alias("topic"),
            F.col("f.kafka_partition").alias("kafka_partition"),
            F.col("f.kafka_offset").alias("kafka_offset"),
            F.col("f.kafka_ts").alias("kafka_ts"),
            "msg_key", "value", "n_copies",
            F.to_json(F.struct("msg_key", "value", "_solo")).alias("_key"),
        )
    )


DEDUP_SCHEMA = ("_key string, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                "msg_key string, value string, n_copies bigint")


def start_dedup_feed(feed: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the deduplicated feed as a keyed table; state survives restarts in the checkpoint."""
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.withColumn("_batch", F.lit(batch_id).cast("long")), table_path,
                     query_id(batch.sparkSession, checkpoint), batch_id)

    return _start(dedup_feed(feed).writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, None)


STATION_LATEST_COLUMNS = ["event_time", "air_temperature", "dew_temperature", "sea_level_pressure",
                          "wind_direction", "wind_speed_rate", "sky_condition", "kafka_ts"]


def station_latest(feed: DataFrame) -> DataFrame:
    """Newest clean observation per station: greatest event time, then broker time, partition, offset."""
    clean = with_event_time(parse_feed(feed)).where(F.col("clean"))
    best = F.max(F.struct("event_time", "kafka_ts", "kafka_partition", "kafka_offset",
                          *[c for c in STATION_LATEST_COLUMNS if c not in ("event_time", "kafka_ts")]))
    return clean.groupBy("stationNumber").agg(best.alias("b")).select(
        "stationNumber", *[F.col(f"b.{c}").alias(c) for c in STATION_LATEST_COLUMNS]
    )


STATION_LATEST_SCHEMA = ("stationNumber int, event_time timestamp, air_temperature int, dew_temperature int, "
                         "sea_level_pressure int, wind_direction int, wind_speed_rate int, sky_condition int, "
                         "kafka_ts timestamp")


def start_station_latest(feed: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest observation of every station as a keyed table, updated per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.withColumn("_batch", F.lit(batch_id).cast("long")), table_path,
                     query_id(batch.sparkSession, checkpoint), batch_id)

    return _start(station_latest(feed).writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, None)


