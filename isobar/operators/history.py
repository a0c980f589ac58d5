"""The history of all snapshots: every observation once, with the run dates it held.

A history row is an observation, its number of copies and the longest run of
consecutive snapshots that hold it that often.  ``valid_from`` is the date of the
run's first snapshot, ``valid_to`` that of the next one after the run, or null while
the run reaches the newest snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import format_run_date, run_date
from isobar.schema import OBS_COLUMNS, RUN_DATE

HISTORY_SCHEMA = ", ".join(f"{c} int" for c in OBS_COLUMNS) + ", n_copies bigint, valid_from date, valid_to date"


def snapshot_dates(refined: DataFrame) -> list[dt.date]:
    """The run dates present, in calendar order; texts that are no dd-MM-yyyy date are left out."""
    dates = refined.select(RUN_DATE).distinct().select(run_date(F.col(RUN_DATE)).alias("d")).where("d is not null")
    return sorted({r.d for r in dates.collect()})


def fold_snapshots(refined: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The history of all snapshots, in one pass.  ``dates`` are their run dates in order."""
    if not dates:
        return refined.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    calendar = F.array(*[F.lit(d) for d in dates])
    held = (refined.groupBy(*OBS_COLUMNS, RUN_DATE).agg(F.count(F.lit(1)).alias("n_copies"))
            .withColumn("run", F.array_position(calendar, run_date(F.col(RUN_DATE)))).where("run > 0"))
    earlier = Window.partitionBy(*OBS_COLUMNS).orderBy("run")
    goes_on = (F.lag("run").over(earlier) == F.col("run") - 1) & (F.lag("n_copies").over(earlier) == F.col("n_copies"))
    stretches = held.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("stretch", F.sum("starts").over(earlier))
    return (stretches.groupBy(*OBS_COLUMNS, "stretch").agg(
                F.first("n_copies").alias("n_copies"), F.min("run").alias("first"), F.max("run").alias("last"))
            .select(*OBS_COLUMNS, "n_copies", F.get(calendar, F.col("first").cast("int") - 1).alias("valid_from"),
                    F.get(calendar, F.col("last").cast("int")).alias("valid_to")))


def fold_next_snapshot(current: DataFrame, snapshot: DataFrame, date: dt.date) -> DataFrame:
    """What becomes of the history's open rows when the snapshot of ``date`` follows.

    ``current`` holds the rows without ``valid_to``.  The result has them all again,
    closed at ``date`` or still open, and a new row for every observation whose number
    of copies is new.  Closed rows of earlier dates never change.
    """
    before = current.select(*OBS_COLUMNS, F.col("n_copies").alias("n_before"), "valid_from", F.lit(None).cast("long").alias("n_now"))
    now = snapshot.groupBy(*OBS_COLUMNS).agg(F.count(F.lit(1)).alias("n_now"))
    # Grouping, unlike a join, also matches missing values.
    both = (before.unionByName(now, allowMissingColumns=True).groupBy(*OBS_COLUMNS)
            .agg(F.max("n_before").alias("n_before"), F.max("valid_from").alias("valid_from"), F.max("n_now").alias("n_now")))
    day, same = F.lit(date), F.col("n_before").eqNullSafe(F.col("n_now"))
    old = F.struct(F.col("n_before").alias("n_copies"), F.col("valid_from"), F.when(~same, day).alias("valid_to"))
    new = F.struct(F.col("n_now").alias("n_copies"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    rows = F.array_compact(F.array(F.when(F.col("n_before").isNotNull(), old), F.when(F.col("n_now").isNotNull() & ~same, new)))
    return both.select(*OBS_COLUMNS, F.inline(rows))


def snapshot_at(history: DataFrame, date: dt.date) -> DataFrame:
    """The snapshot of run date ``date``, rebuilt from the history, repeats and all."""
    day = F.lit(date)
    return (history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_copies"))))
            .select(*OBS_COLUMNS, format_run_date(day).alias(RUN_DATE)))
