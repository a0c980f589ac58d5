"""The stored snapshot history, extended by one snapshot at a time.

Folders of the table:

- ``closed/valid_to=<date>``: rows that ended when the snapshot of that date came;
- ``open/slot=<0 or 1>``: rows that reach the newest snapshot, or the one before it;
- ``runs/run_date=<date>``: one row for each snapshot added, naming its slot.

Adding a snapshot reads the newest slot and writes the other one, so closed rows are
never rewritten and storage doesn't grow with every snapshot.  The row in ``runs`` is
written last.  Until then readers use the snapshots before, and a run that failed is
simply started again: it overwrites what it left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.history import HISTORY_SCHEMA, fold_next_snapshot, fold_snapshots, snapshot_dates
from isobar.session import scratch_path
from isobar.sources.filesystem import path_exists

_OPEN_SCHEMA = HISTORY_SCHEMA.removesuffix(", valid_to date")


def _runs(spark: SparkSession, path: str) -> list[tuple[dt.date, int]]:
    """Run dates in the table and their slots, oldest first."""
    if not path_exists(spark, f"{path}/runs"):
        return []
    rows = spark.read.schema("slot int, run_date date").parquet(f"{path}/runs").collect()
    return sorted((r.run_date, r.slot) for r in rows)


def history_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """Run dates of the snapshots in the table, in order."""
    return [date for date, _ in _runs(spark, path.rstrip("/"))]


def _add_run(spark: SparkSession, path: str, date: dt.date, slot: int) -> None:
    spark.range(1).select(F.lit(slot).alias("slot")).write.mode("overwrite").parquet(f"{path}/runs/run_date={date}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All history rows as of the newest snapshot that was added completely."""
    path, runs = path.rstrip("/"), _runs(spark, path.rstrip("/"))
    if not runs:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    newest, slot = runs[-1]
    ended = spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}/closed").where(F.col("valid_to") <= F.lit(newest))
    going = spark.read.schema(_OPEN_SCHEMA).parquet(f"{path}/open/slot={slot}")
    return ended.unionByName(going.withColumn("valid_to", F.lit(None).cast("date")))


def build_history(refined: DataFrame, path: str) -> None:
    """Start the table at ``path``, which must be new, from all snapshots of ``refined`` at once."""
    spark, path = refined.sparkSession, path.rstrip("/")
    if _runs(spark, path):
        raise ValueError(f"{path} already holds a history")
    dates = snapshot_dates(refined)
    if not dates:
        return
    _store(fold_snapshots(refined, dates), path, None, 0)
    # The newest date comes last: it is the one that readers look for.
    for date in dates:
        _add_run(spark, path, date, 0 if date == dates[-1] else 1)


def add_snapshot(snapshot: DataFrame, path: str, date: dt.date) -> None:
    """Add the ``snapshot`` of run date ``date``, later than all in the table, or replace the one added last."""
    spark, path = snapshot.sparkSession, path.rstrip("/")
    runs = _runs(spark, path)
    newest, held = runs[-1] if runs else (date, 0)
    if date < newest:
        raise ValueError(f"{path} already holds the snapshot of {newest}; {date} must be added before it")
    slot = held if date == newest else 1 - held
    if [d for d, _ in runs if d < date]:
        before = f"{path}/open/slot={1 - slot}"
        if not path_exists(spark, before):
            raise ValueError(f"{path} was built with the snapshot of {date}; build it anew to replace that one")
        current = spark.read.schema(_OPEN_SCHEMA).parquet(before)
    else:
        current = spark.createDataFrame([], _OPEN_SCHEMA)
    _store(fold_next_snapshot(current, snapshot, date), path, date, slot)
    _add_run(spark, path, date, slot)


def _store(rows: DataFrame, path: str, date: dt.date | None, slot: int) -> None:
    """Write closed and open rows; with a ``date``, that is when all closed ones ended."""
    spark = rows.sparkSession
    staged = scratch_path(spark, "history-rows")
    rows.write.parquet(staged)
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(staged)
    ended = rows.where("valid_to is not null")
    if date:
        ended.drop("valid_to").write.mode("overwrite").parquet(f"{path}/closed/valid_to={date}")
    else:
        ended.hint("rebalance", "valid_to").write.mode("overwrite").partitionBy("valid_to").parquet(f"{path}/closed")
    rows.where("valid_to is null").drop("valid_to").write.mode("overwrite").parquet(f"{path}/open/slot={slot}")
