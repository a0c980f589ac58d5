"""Gale warnings from the live feed: one record per station and gale episode.

A station's gale hours are kept as streaming state, so an episode is known from its
first record on, and later ones extend it or join it with its neighbour.  Records of the
same hour are merged, and episodes follow from the set of hours alone.  Neither the order
of reading nor redeliveries therefore make a difference.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from isobar.functions.calendar import hour_timestamp, timestamp_hour_index
from isobar.operators.ingest import parse_feed
from isobar.sources.filesystem import path_exists
from isobar.streaming.feed import lateness_hours, with_event_time
from isobar.streaming.jobs import LATENESS_HOURS

# The state function travels to the executors with its tasks, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GALE_FORCE = 172  # tenths of m/s
CALM_HOURS = 6  # gale hours further apart belong to different episodes

HOURS_STATE = "hours array<bigint>, peaks array<int>, alerts array<bigint>"
CHANGES = "stationNumber int, start bigint, end bigint, gale_hours bigint, peak_wind_speed int, alert bigint, change string"
WARNINGS_SCHEMA = ("stationNumber int, episode_start timestamp, episode_end timestamp, gale_hours bigint, "
                   "peak_wind_speed int, first_alert timestamp, change string, batch bigint")


def gale_records(feed: DataFrame) -> DataFrame:
    """Feed records of gale force that arrived in time: station, hour index, wind speed and broker time (microseconds)."""
    on_time = lateness_hours(F.col("kafka_ts"), F.col("event_time")) <= LATENESS_HOURS
    return with_event_time(parse_feed(feed)).where((F.col("wind_speed_rate") >= GALE_FORCE) & on_time).select(
        "stationNumber", timestamp_hour_index(F.col("event_time")).alias("hour"), "wind_speed_rate",
        F.unix_micros("kafka_ts").alias("alert"))


def episodes(hours: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int, int, int]]:
    """Episodes by first hour: last hour, number of hours, peak wind speed and first alert.

    ``hours`` has the peak wind speed and the earliest broker time of every gale hour.
    """
    found: dict[int, tuple[int, int, int, int]] = {}
    start = None
    for hour in sorted(hours):
        peak, alert = hours[hour]
        if start is None or hour - found[start][0] > CALM_HOURS:
            start = hour
            found[start] = (hour, 1, peak, alert)
        else:
            _, n, highest, earliest = found[start]
            found[start] = (hour, n + 1, max(highest, peak), min(earliest, alert))
    return found


def episode_changes(before: dict, after: dict) -> list[tuple]:
    """New and corrected episodes, and starts that now lie within another one, each with its ``change``."""
    changes = []
    for start, episode in after.items():
        if before.get(start) != episode:
            known = any(start <= s <= episode[0] for s in before)
            changes.append((start, *episode, "correction" if known else "warning"))
    return changes + [(start, *before[start], "withdrawn") for start in before if start not in after]


def _update_station(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    hours = {h: (p, a) for h, p, a in zip(*state.get)} if state.exists else {}
    before = episodes(hours)
    for batch in batches:
        for hour, peak, alert in batch.groupby("hour").agg({"wind_speed_rate": "max", "alert": "min"}).itertuples():
            known = hours.get(hour, (peak, alert))
            hours[int(hour)] = (int(max(peak, known[0])), int(min(alert, known[1])))
    ordered = sorted(hours)
    state.update((ordered, [hours[h][0] for h in ordered], [hours[h][1] for h in ordered]))
    changes = episode_changes(before, episodes(hours))
    yield pd.DataFrame([(key[0], *c) for c in changes],
                       columns=["stationNumber", "start", "end", "gale_hours", "peak_wind_speed", "alert", "change"])


def start_gale_warnings(feed: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every new, corrected or withdrawn gale episode to ``table_path`` as soon as its record is read.

    ``change`` is 'warning' for a new episode, 'correction' when later records extended
    it, joined it with another one or raised its peak, and 'withdrawn' for a start that now
    lies within a longer episode.  A record counts if it has gale force, a real calendar
    hour, and reached the broker at most 48 hours after it.

    Each micro-batch overwrites a folder of its own, so a batch that is repeated after a
    failure replaces itself.  A new checkpoint therefore needs a new table.  State holds one
    entry for each station and gale hour, however many records report it.
    """
    changes = gale_records(feed).groupBy("stationNumber").applyInPandasWithState(
        _update_station, CHANGES, HOURS_STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("stationNumber", hour_timestamp(F.col("start")).alias("episode_start"),
                     hour_timestamp(F.col("end")).alias("episode_end"), "gale_hours", "peak_wind_speed",
                     F.timestamp_micros("alert").alias("first_alert"), "change",
                     ).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")

    return (changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_gale_warnings(spark: SparkSession, table_path: str) -> DataFrame:
    """Every warning, correction and withdrawal so far, with the micro-batch that raised it."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], WARNINGS_SCHEMA)
    return spark.read.schema(WARNINGS_SCHEMA).parquet(table_path)


def gale_episodes(warnings: DataFrame) -> DataFrame:
    """The episodes as they stand: the latest word on each start, unless it was withdrawn."""
    facts = ["episode_end", "gale_hours", "peak_wind_speed", "first_alert"]
    latest = warnings.groupBy("stationNumber", "episode_start").agg(
        F.max_by(F.struct(*facts, "change"), "batch").alias("latest"))
    return latest.where("latest.change != 'withdrawn'").select(
        "stationNumber", "episode_start", *[F.col(f"latest.{c}").alias(c) for c in facts])
