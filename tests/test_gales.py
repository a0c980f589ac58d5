import datetime as dt
import random

import pytest

from isobar.schema import FEED_SCHEMA
from isobar.streaming import gales
from isobar.streaming.feed import read_feed_stream

START = dt.datetime(2024, 2, 28, 20)


def record(offset, station, hour, wind, delay=0.1):
    """A made-up feed record of ``hour`` hours after the start."""
    at = START + dt.timedelta(hours=hour)
    line = f"{at:%Y %m %d %H}" + "%6d" * 8 % (-9999, 0, 10000, 0, wind, 0, 0, 0)
    return ("isd-lite-hourly", 0, offset, at + dt.timedelta(hours=delay), f"{station}-99999-2024", line)


def run(spark, folder, batches, name, restart=False):
    """Episodes and changes after reading ``batches`` of records one by one."""
    landing, table, checkpoint = (str(folder / f"{name}-{x}") for x in ("feed", "table", "checkpoint"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if restart or i == len(batches) - 1:
            for _ in range(2):  # the second start finds nothing new
                gales.start_gale_warnings(read_feed_stream(spark, landing, max_files_per_trigger=1), table, checkpoint).awaitTermination()
    warnings = gales.read_gale_warnings(spark, table)
    return sorted(map(tuple, gales.gale_episodes(warnings).collect())), warnings.orderBy("batch", "episode_start").collect()


def test_episodes_are_extended_joined_and_corrected(spark, tmp_path):
    batches = [[record(0, 10, 0, 172)], [record(1, 10, 12, 180)], [record(2, 10, 6, 200)], [record(2, 10, 6, 200)],
               [record(3, 10, 19, 300), record(4, 10, 20, 171), record(5, 11, 0, -9999), record(6, 11, 0, 300, 48.01)]]
    found, warnings = run(spark, tmp_path, batches, "steps", restart=True)
    hour = lambda h, delay=0.0: START + dt.timedelta(hours=h + delay)
    assert found == [(10, hour(0), hour(12), 3, 200, hour(0, 0.1)), (10, hour(19), hour(19), 1, 300, hour(19, 0.1))]
    assert [(r.change, (r.episode_start - START).seconds // 3600) for r in warnings] == [
        ("warning", 0), ("warning", 12), ("correction", 0), ("withdrawn", 12), ("warning", 19)]


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_redeliveries_change_nothing(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = [record(i, rng.choice((10, 20)), rng.randrange(150), rng.choice((100, 172, 190, 250)), rng.random() * 60)
            for i in range(160)]
    whole, _ = run(spark, tmp_path, [rows], "whole")
    mixed = rows + rng.sample(rows, 60)
    rng.shuffle(mixed)
    parts = [mixed[i::4] for i in range(4)]
    assert whole and run(spark, tmp_path, parts, "mixed", restart=True)[0] == whole


def test_no_warnings_yet(spark, tmp_path):
    assert gales.gale_episodes(gales.read_gale_warnings(spark, str(tmp_path / "none"))).count() == 0
