"""Streaming feed jobs: stop part-way, restart, and compare with the batch result."""

import os
import shutil

from pyspark.sql import functions as F

from isobar.functions.calendar import format_run_date, utc_date
from isobar.operators.ingest import clean_feed, feed_quarantine
from isobar.schema import OBS_COLUMNS
from isobar.sources import tables
from isobar.sources.snapshots import read_snapshots
from isobar.streaming import jobs
from isobar.streaming.commit import read_batches, read_changelog
from isobar.streaming.feed import read_feed_stream
from tests.frames import assert_same_rows


def split_feed(spark, tables_dir, folder, n=4):
    feed = tables.feed_records(spark, tables_dir)
    feed.repartitionByRange(n, "kafka_ts", "kafka_partition", "kafka_offset").write.parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(folder, f), (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
    return feed, parts


def land(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy2(os.path.join(src, n), os.path.join(dst, n))


def test_feed_ingest_survives_restart(spark, odd, tmp_path):
    src, landing = str(tmp_path / "src"), str(tmp_path / "landing")
    feed, parts = split_feed(spark, odd, src)
    root, quarantine, ckpt = str(tmp_path / "root"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    for names in (parts[:2], parts[2:], []):
        land(src, landing, names)
        jobs.start_feed_ingest(read_feed_stream(spark, landing, max_files_per_trigger=1), root, quarantine,
                               ckpt).awaitTermination()
    expected = clean_feed(feed).select(*OBS_COLUMNS, format_run_date(utc_date(F.col("kafka_ts"))).alias("as_of_date"))
    assert_same_rows(read_snapshots(spark, root).toPandas(), expected.toPandas())
    assert_same_rows(read_batches(spark, quarantine).toPandas(), feed_quarantine(feed).toPandas())


def test_dedup_state_survives_restart(spark, odd, tmp_path):
    src, landing = str(tmp_path / "src"), str(tmp_path / "landing")
    feed, parts = split_feed(spark, odd, src)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "ckpt")
    for names in (parts[:1], parts[1:3], parts[3:]):
        land(src, landing, names)
        jobs.start_dedup_feed(read_feed_stream(spark, landing, max_files_per_trigger=1), table, ckpt).awaitTermination()
    got = read_changelog(spark, table, jobs.DEDUP_SCHEMA, ["_key"]).drop("_key")
    whole = F.col("msg_key").isNotNull() & F.col("value").isNotNull()
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic"))
    expected = (
        feed.where(whole).groupBy("msg_key", "value").agg(first.alias("f"), F.count(F.lit(1)).alias("n_copies"))
        .select("f.topic", "f.kafka_partition", "f.kafka_offset", "f.kafka_ts", "msg_key", "value", "n_copies")
        .unionByName(feed.where(~whole).withColumn("n_copies", F.lit(1).cast("long")))
    )
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_station_latest_survives_restart(spark, odd, tmp_path):
    src, landing = str(tmp_path / "src"), str(tmp_path / "landing")
    feed, parts = split_feed(spark, odd, src)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "ckpt")
    for names in (parts[:2], parts[2:]):
        land(src, landing, names)
        jobs.start_station_latest(read_feed_stream(spark, landing, max_files_per_trigger=1), table, ckpt).awaitTermination()
    got = read_changelog(spark, table, jobs.STATION_LATEST_SCHEMA, ["stationNumber"])
    assert_same_rows(got.toPandas(), jobs.station_latest(feed).toPandas())


def test_upsert_is_in_place_and_idempotent(spark, sf001, tmp_path):
    from isobar.plans.history import upsert_feed_into_refined
    from isobar.sources.current_table import current_version

    path = str(tmp_path / "current")
    first = upsert_feed_into_refined(spark, sf001, path).toPandas()
    second = upsert_feed_into_refined(spark, sf001, path).toPandas()
    assert current_version(spark, path) == 3
    assert_same_rows(second, first)
    assert set(first.origin) == {"feed", "snapshot"}


def test_hourly_stats_survive_restart(spark, sf001, tmp_path):
    import datetime as dt

    from isobar.operators.ingest import parse_feed
    from isobar.schema import FEED_SCHEMA
    from isobar.streaming.feed import lateness_hours, with_event_time

    src, landing = str(tmp_path / "src"), str(tmp_path / "landing")
    feed, parts = split_feed(spark, sf001, src)
    partitions = [r[0] for r in feed.select("kafka_partition").distinct().collect()]
    # Made-up closing records far after the feed, missing their temperature: they only move broker time.
    closing = spark.createDataFrame(
        [("isd-lite-hourly", p, -1, dt.datetime(2030, 1, 1),
          "999999-99999-2030", "2030 01 01 00 -9999 0 10000 0 0 0 0 0") for p in partitions], FEED_SCHEMA)
    closing.coalesce(1).write.parquet(str(tmp_path / "closing"))
    last = [f for f in os.listdir(tmp_path / "closing") if f.startswith("part-")]
    stats, late, ckpt = str(tmp_path / "stats"), str(tmp_path / "late"), str(tmp_path / "ckpt")
    for folder, names in ((src, parts[:1]), (src, parts[1:]), (str(tmp_path / "closing"), last)):
        land(folder, landing, names)
        jobs.start_hourly_station_stats(read_feed_stream(spark, landing, max_files_per_trigger=1),
                                        stats, late, ckpt, partitions).awaitTermination()
    events = with_event_time(parse_feed(feed)).where("clean").withColumn(
        "lag", lateness_hours(F.col("kafka_ts"), F.col("event_time")))
    expected = events.where("lag <= 48").groupBy("stationNumber", "event_time").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("air_temperature").alias("mean_air_temperature"),
        F.min("air_temperature").alias("min_air_temperature"), F.max("air_temperature").alias("max_air_temperature"))
    assert_same_rows(spark.read.parquet(stats).toPandas(), expected.toPandas())
    late_expected = events.where("lag > 48").select(
        "kafka_partition", "kafka_offset", "stationNumber", "event_time", "kafka_ts", F.col("lag").alias("lateness_hours"))
    assert_same_rows(spark.read.parquet(late).toPandas(), late_expected.toPandas())


def test_hours_wait_for_every_partition_and_not_for_observation_dates(spark, tmp_path):
    import datetime as dt

    from isobar.schema import FEED_SCHEMA

    landing, stats, late, ckpt = (str(tmp_path / n) for n in ("landing", "stats", "late", "ckpt"))

    def deliver(partition, day, hour, observed, temperature):
        """Land one made-up record of station 1 as a file, and process it."""
        at = dt.datetime(2024, 1, day, hour, 30, tzinfo=dt.timezone.utc)
        row = ("isd-lite-hourly", partition, day * 24 + hour, at, "1-99999-2024", f"{observed} {temperature} 0 10000 0 0 0 0 0")
        spark.createDataFrame([row], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_hourly_station_stats(read_feed_stream(spark, landing), stats, late, ckpt, [0, 1]).awaitTermination()
        return sorted((r.event_time.strftime("%d %H"), r.n_records, r.mean_air_temperature)
                      for r in spark.read.parquet(stats).collect())

    assert deliver(0, 1, 1, "2024 01 01 01", 10) == []
    assert deliver(0, 1, 2, "2034 01 01 00", 99) == []
    assert deliver(0, 1, 3, "2024 01 01 02", 20) == []
    assert deliver(0, 9, 0, "2024 01 09 00", 30) == []
    assert deliver(1, 1, 4, "2024 01 01 01", 40) == []
    assert deliver(1, 3, 1, "2024 01 01 02", 50) == [("01 01", 2, 25.0)]
    assert deliver(1, 9, 0, "2024 01 09 00", 60) == [("01 01", 2, 25.0), ("01 02", 2, 35.0)]
    assert spark.read.parquet(late).count() == 0
