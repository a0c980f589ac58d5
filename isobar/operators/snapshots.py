"""Run-date aware operators over the refined table (all snapshots stacked).

Run dates are dd-MM-yyyy strings, which do not sort by time, so every
comparison goes through the calendar date.  The latest run date is found
with one small aggregate whose single-row result comes back to the driver;
the snapshot is then selected with a literal filter that pushes into the
Parquet scan (and prunes partitions on a partitioned root).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.calendar import run_date
from isobar.schema import HOUR_KEY, MEASUREMENTS, OBS_COLUMNS, RUN_DATE


def latest_run_date(refined: DataFrame) -> str | None:
    """The run date that is the greatest as a calendar date; invalid dates never win."""
    rd = run_date(F.col(RUN_DATE))
    row = refined.select(RUN_DATE).where(rd.isNotNull()).agg(F.max_by(RUN_DATE, rd).alias("d")).first()
    return row["d"] if row else None


def latest_snapshot(refined: DataFrame, as_of_date: str | None = None) -> DataFrame:
    """Rows of the newest snapshot (or of ``as_of_date``), all columns, repeats kept."""
    date = as_of_date if as_of_date is not None else latest_run_date(refined)
    if date is None:
        return refined.where(F.lit(False))
    return refined.where(F.col(RUN_DATE) == F.lit(date))


def run_dates_in_order(refined: DataFrame) -> list[str]:
    """Distinct valid run dates in calendar order (one entry per run, a small list)."""
    rows = (
        refined.select(RUN_DATE).distinct()
        .select(RUN_DATE, run_date(F.col(RUN_DATE)).alias("d"))
        .where(F.col("d").isNotNull())
        .orderBy("d")
        .collect()
    )
    return [r[RUN_DATE] for r in rows]


def snapshot_row_counts(refined: DataFrame) -> DataFrame:
    """Per run date: rows, distinct stations and distinct observations."""
    per_obs = refined.groupBy(RUN_DATE, *OBS_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_station = per_obs.groupBy(RUN_DATE, "stationNumber").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("d")
    )
    return per_station.groupBy(RUN_DATE).agg(
        F.sum("c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("d").cast("long").alias("n_distinct"),
    ).select(RUN_DATE, run_date(F.col(RUN_DATE)).alias("run_date"), "n_rows", "n_stations", "n_distinct")


def station_counts_by_snapshot(refined: DataFrame) -> DataFrame:
    """Rows per station in each snapshot, repeats counted."""
    return refined.groupBy("stationNumber", RUN_DATE).agg(F.count(F.lit(1)).alias("n_rows"))


def snapshot_diff(refined: DataFrame) -> DataFrame:
    """Multiset difference of each snapshot against the previous one in calendar order.

    Each snapshot is reduced to (observation, count); the previous snapshot's
    counts are relabelled with the next run date and the two are full-outer
    joined on (run date, observation).  The run-date map has one row per run
    (its length is known on the driver) and is broadcast.
    """
    spark = refined.sparkSession
    dates = run_dates_in_order(refined)
    pairs = list(zip(dates[1:], dates[:-1]))
    next_of = spark.createDataFrame(pairs, "as_of_date string, prev_date string")
    counts = refined.groupBy(RUN_DATE, *OBS_COLUMNS).agg(F.count(F.lit(1)).alias("n_now"))
    current = counts.join(F.broadcast(next_of.select(RUN_DATE)), RUN_DATE)
    previous = (
        counts.withColumnRenamed(RUN_DATE, "prev_date")
        .withColumnRenamed("n_now", "n_before")
        .join(F.broadcast(next_of), "prev_date")
        .drop("prev_date")
    )
    joined = current.join(previous, [RUN_DATE, *OBS_COLUMNS], "full_outer")
    delta = F.coalesce(F.col("n_now"), F.lit(0)) - F.coalesce(F.col("n_before"), F.lit(0))
    return (
        joined.withColumn("delta", delta)
        .where(F.col("delta") != 0)
        .select(
            RUN_DATE,
            F.when(F.col("delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
            *OBS_COLUMNS,
            F.abs(F.col("delta")).cast("long").alias("n"),
        )
    )


def dedup_latest_observations(refined: DataFrame) -> DataFrame:
    """One row per station-hour, from the latest snapshot that holds it.

    ``n_versions`` counts the distinct observations of the key in that
    snapshot.  The data is shuffled once, by the station-hour key; the three
    aggregation steps that follow all reuse that partitioning.
    """
    measurements = F.struct(*MEASUREMENTS)
    by_key = refined.select(*OBS_COLUMNS, RUN_DATE).repartition(*HOUR_KEY)
    distinct_rows = by_key.select(*HOUR_KEY, RUN_DATE, *MEASUREMENTS).distinct()
    per_snapshot = distinct_rows.groupBy(*HOUR_KEY, RUN_DATE).agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(measurements).alias("obs")
    )
    best = per_snapshot.groupBy(*HOUR_KEY).agg(
        F.max_by(F.struct(RUN_DATE, "n_versions", "obs"), run_date(F.col(RUN_DATE))).alias("best")
    )
    return best.where(F.col("best").isNotNull()).select(
        *HOUR_KEY,
        *[F.col(f"best.obs.{m}").alias(m) for m in MEASUREMENTS],
        F.col(f"best.{RUN_DATE}").alias(RUN_DATE),
        F.col("best.n_versions").alias("n_versions"),
    )


def upsert_observations(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge keyed observation updates into a current-observation table.

    ``updates`` holds the observation columns plus an ordering column
    ``_version`` (greater wins); the newest update per station-hour is
    inserted, or replaces a row that came from a snapshot or an earlier
    delivery.  The result carries ``origin`` ('feed' or 'snapshot') and
    ``delivered``, the ``_version`` of feed rows.  Updates may be applied
    again or in any order: the table comes out the same.
    """
    newest = updates.groupBy(*HOUR_KEY).agg(
        F.max_by(F.struct(*MEASUREMENTS), F.col("_version")).alias("u"), F.max("_version").alias("v")
    )
    origin = F.col("origin") if "origin" in current.columns else F.lit("snapshot")
    delivered = F.col("delivered") if "delivered" in current.columns else F.lit(None).cast(updates.schema["_version"].dataType)
    table = current.select(*OBS_COLUMNS, origin.alias("_origin"), delivered.alias("_delivered"))
    merged = table.alias("t").join(newest.alias("s"), HOUR_KEY, "full_outer")
    take_update = F.col("u").isNotNull() & (F.col("_delivered").isNull() | (F.col("v") >= F.col("_delivered")))
    return merged.select(
        *HOUR_KEY,
        *[F.when(take_update, F.col(f"u.{m}")).otherwise(F.col(f"t.{m}")).alias(m) for m in MEASUREMENTS],
        F.when(take_update, F.lit("feed")).otherwise(F.col("_origin")).alias("origin"),
        F.when(take_update, F.col("v")).otherwise(F.col("_delivered")).alias("delivered"),
    )


def snapshot_station_churn(refined: DataFrame) -> DataFrame:
    """Stations that appear in or disappear from each snapshot relative to the previous run (calendar order).

    One row per (as_of_date, stationNumber) whose presence changed: change
    'appeared' with the station's rows in this snapshot, or 'disappeared'
    with its rows in the previous one.  Station counts per run are small
    (one row per station and run), so the comparison is cheap at any scale.
    """
    spark = refined.sparkSession
    dates = run_dates_in_order(refined)
    pairs = spark.createDataFrame(list(zip(dates[1:], dates[:-1])), "as_of_date string, prev_date string")
    counts = refined.groupBy(RUN_DATE, "stationNumber").agg(F.count(F.lit(1)).alias("n_rows"))
    now = counts.join(F.broadcast(pairs), RUN_DATE)
    before = (
        counts.withColumnRenamed(RUN_DATE, "prev_date")
        .withColumnRenamed("n_rows", "n_before")
        .join(F.broadcast(pairs), "prev_date")
    )
    joined = now.join(before, [RUN_DATE, "prev_date", "stationNumber"], "full_outer")
    return joined.where(F.col("n_rows").isNull() | F.col("n_before").isNull()).select(
        RUN_DATE,
        F.col("prev_date").alias("prev_as_of_date"),
        "stationNumber",
        F.when(F.col("n_before").isNull(), F.lit("appeared")).otherwise(F.lit("disappeared")).alias("change"),
        F.coalesce(F.col("n_rows"), F.col("n_before")).alias("n_rows"),
    )
