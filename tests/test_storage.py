"""What ingest jobs keep when they share a root, fail, repeat or race."""

import os

import pytest
from pyspark.sql import functions as F

from isobar.operators.ingest import clean_feed, stamp_snapshot
from isobar.operators.snapshots import upsert_observations
from isobar.plans.feed import feed_quarantine
from isobar.plans.ingest import (export_station_files, ingest_raw_snapshot, ingested_files,
                                 start_incremental_file_ingest)
from isobar.schema import OBS_COLUMNS
from isobar.sources import snapshots, tables
from isobar.sources.catalog import register_weather_table
from isobar.sources.current_table import write_version
from isobar.sources.raw_files import scan_raw_gzip, scan_raw_text
from isobar.sources.snapshots import read_snapshots, write_snapshot
from isobar.streaming import commit, jobs
from isobar.streaming.feed import read_feed_stream
from tests.frames import assert_same_rows

LINE = "2016 01 01 {:02d}   -10   -30 10100   140    50     8     0     0\n"  # a made-up observation


def add_file(folder, name, hour, mtime=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(LINE.format(hour))
    if mtime:
        os.utime(path, (mtime, mtime))


def observations(spark, *temperatures):
    rows = [(10010, 2016, 1, 1, hour, t, 0, 10000, 0, 0, 8, 0, 0) for hour, t in enumerate(temperatures)]
    return spark.createDataFrame(rows, ", ".join(f"{c} int" for c in OBS_COLUMNS))


def test_two_ingests_share_a_root_and_a_date(spark, odd, tmp_path):
    raw, root, landing = str(tmp_path / "raw"), str(tmp_path / "root"), str(tmp_path / "feed")
    feed = tables.feed_records(spark, odd)
    feed.coalesce(1).write.parquet(landing)
    clean = clean_feed(feed)
    date = clean.select(F.date_format("kafka_ts", "dd-MM-yyyy")).first()[0]
    jobs.start_feed_ingest(read_feed_stream(spark, landing), root, str(tmp_path / "q"), str(tmp_path / "c1")).awaitTermination()
    for hour, mtime in ((1, None), (2, 1_000_000_000)):  # the second file arrives with a very old date
        add_file(raw, f"010010-99999-20{hour:02d}", hour, mtime)
        start_incremental_file_ingest(spark, raw, root, str(tmp_path / "c2"), date).awaitTermination()
    assert ingested_files(spark, str(tmp_path / "c2")).count() == 2
    assert read_snapshots(spark, root).count() == clean.count() + 2
    table = register_weather_table(spark, root, "storage_test_db")
    assert_same_rows(table.toPandas(), read_snapshots(spark, root).toPandas())


def test_a_batch_that_failed_half_way_is_completed(spark, tmp_path, monkeypatch):
    table, moved, real = str(tmp_path / "t"), [], commit.move

    def failing(session, source, target):
        if "part-" in source and len(moved) >= 2:
            raise OSError("made-up failure")
        moved.append(target)
        real(session, source, target)

    rows = spark.range(8, numPartitions=4)
    monkeypatch.setattr(commit, "move", failing)
    with pytest.raises(OSError):
        commit.commit_batch(rows, table, "w", 0)
    monkeypatch.setattr(commit, "move", real)
    for _ in range(2):
        commit.commit_batch(rows, table, "w", 0)
    assert sorted(r.id for r in commit.read_batches(spark, table).collect()) == list(range(8))


def test_plain_scan_takes_files_of_any_ending(spark, tmp_path):
    raw = str(tmp_path / "raw")
    names = ["010010-99999-2016", "010010-99999-2016.op", "010010-99999-2016.v1", "x.txtz", "y.tgz", "zgz", "gz", "z"]
    for name in names:
        add_file(raw, name, 1)
    spark.range(1).select(F.lit(LINE.format(2))).coalesce(1).write.option("compression", "gzip").text(str(tmp_path / "gz"))
    part = next(f for f in os.listdir(tmp_path / "gz") if f.endswith(".gz") and f[0] != ".")
    os.rename(tmp_path / "gz" / part, os.path.join(raw, "010010-99999-2017.gz"))
    found = {r.file_path.rsplit("/", 1)[1] for r in scan_raw_text(spark, raw).collect()}
    assert found == set(names)
    assert {r.file_path.rsplit("/", 1)[1] for r in scan_raw_gzip(spark, raw).collect()} == {"010010-99999-2017.gz"}


def test_a_failed_swap_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    root, real = str(tmp_path / "root"), snapshots.move
    write_snapshot(observations(spark, 1, 2), root, "01-01-2020")

    def failing(session, source, target):
        if "/_new-" in source:
            raise OSError("made-up failure")
        real(session, source, target)

    monkeypatch.setattr(snapshots, "move", failing)
    with pytest.raises(OSError):
        write_snapshot(observations(spark, 3), root, "01-01-2020")
    assert sorted(r.air_temperature for r in read_snapshots(spark, root).collect()) == [1, 2]
    monkeypatch.setattr(snapshots, "move", real)
    write_snapshot(observations(spark, 3), root, "01-01-2020")
    assert [r.air_temperature for r in read_snapshots(spark, root).collect()] == [3]


def test_a_run_that_died_between_its_renames_loses_no_rows(spark, tmp_path, monkeypatch):
    root, real = str(tmp_path / "root"), snapshots.move
    write_snapshot(observations(spark, 1, 2), root, "01-01-2020")

    def dying(session, source, target):
        if "/_new-" in source:
            raise KeyboardInterrupt  # as when the process is killed: nothing else runs
        real(session, source, target)

    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "move", dying)
        with pytest.raises(KeyboardInterrupt):
            write_snapshot(observations(spark, 3), root, "01-01-2020")
    assert not os.path.exists(f"{root}/as_of_date=01-01-2020")
    assert [r.air_temperature for r in read_snapshots(spark, root).collect()] == [3]


def test_a_failing_parse_leaves_the_root_as_it_was(spark, tmp_path):
    root = str(tmp_path / "root")
    write_snapshot(observations(spark, 1), root, "01-01-2020")
    broken = observations(spark, 3).withColumn("hour", F.raise_error(F.lit("made-up failure")).cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        write_snapshot(broken, root, "01-01-2020")
    assert [r.air_temperature for r in read_snapshots(spark, root).collect()] == [1]
    assert not [f for f in os.listdir(root) if f.startswith("_new-")]


def test_exported_files_can_be_ingested_again(spark, odd, tmp_path):
    files, root = str(tmp_path / "files"), str(tmp_path / "root")
    lines = export_station_files(spark, odd, files)
    back = ingest_raw_snapshot(spark, files, root, "01-01-2020")
    assert back.count() == lines.count() > 0
    assert {f for f in os.listdir(files) if f[0] not in "._"} == {r.file_name for r in lines.select("file_name").distinct().collect()}


def test_quarantine_takes_each_record_once(spark, odd, tmp_path):
    path = str(tmp_path / "q")
    first = feed_quarantine(spark, odd, path).toPandas()
    assert len(first) and len(feed_quarantine(spark, odd, path).toPandas()) == len(first)


def test_merges_in_any_order_give_the_same_table(spark):
    table = observations(spark, 1, 2)
    early, late = (observations(spark, t).withColumn("_version", F.lit(v)) for t, v in ((11, 1), (22, 2)))
    one = upsert_observations(upsert_observations(table, early), late)
    two = upsert_observations(upsert_observations(upsert_observations(table, late), early), late)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    assert sorted((r.air_temperature, r.origin) for r in two.collect()) == [(2, "snapshot"), (22, "feed")]


def test_the_second_of_two_racing_writers_fails(spark, tmp_path):
    path = str(tmp_path / "t")
    base = write_version(observations(spark, 1), path)
    write_version(observations(spark, 2), path, base)
    with pytest.raises(RuntimeError):
        write_version(observations(spark, 3), path, base)


def test_stamp_adds_the_run_date(spark):
    stamped = stamp_snapshot(observations(spark, 5), "01-02-2020")
    assert stamped.columns == [*OBS_COLUMNS, "as_of_date"] and stamped.first().as_of_date == "01-02-2020"
