"""Approximate and robust statistics of temperature per station."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.session import checkpoint_root

# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# log2 of the HLL sketch's register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Clip threshold in population standard deviations.
SIGMA = 3


def approx_temperature_quantiles(refined: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate 10th/50th/90th percentile temperature per station.

    percentile_approx keeps a mergeable quantile summary per group, built
    map-side, so a very large station costs no more memory than a small one.
    """
    q = F.percentile_approx("air_temperature", [0.1, 0.5, 0.9], accuracy)
    return (
        refined.groupBy("stationNumber")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select(
            "stationNumber", "n_rows",
            F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
        )
    )


def approx_distinct_station_hours(refined: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct (month, day, hour) per station and year, from an HLL sketch.

    The sketch is exact for small counts (it stores hashes directly until it
    grows) and fixed-size for large ones; sketches merge, so per-snapshot
    sketches could be stored and combined later.
    """
    key = F.xxhash64("month", "day", "hour")
    return refined.groupBy("stationNumber", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("approx_hours")
    )


def sigma_clip_outliers(refined: DataFrame, sigma: int = SIGMA) -> DataFrame:
    """Iterative sigma clipping of temperature per (station, month).

    Clipping depends only on each group's multiset of values, so the rows are
    first reduced to a histogram (value, count) per group, bounded by the
    distinct temperatures.  Each pass is a DataFrame job over that histogram:
    exact integer sums give the mean and population variance, and the test
    |x - m| > k s is evaluated exactly as (n x - S1)^2 > k^2 (n S2 - S1^2)
    in 38-digit decimals.  A group's kept set only shrinks, and once a pass
    removes nothing from it nothing is removed later, so its pass count is
    one more than its last removing pass.  Lineage is cut after every pass.
    """
    checkpoint_root(refined.sparkSession)
    keys = ["stationNumber", "month"]
    dec = "decimal(38,0)"
    hist = (
        refined.groupBy(*keys, F.col("air_temperature").alias("x"))
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("removed_at", F.lit(None).cast("int"))
        .checkpoint()
    )
    n, s1, s2, x = (F.col(c).cast(dec) for c in ("n", "s1", "s2", "x"))

    def kept_sums(h: DataFrame) -> DataFrame:
        kept = h.where(F.col("removed_at").isNull())
        return kept.groupBy(*keys).agg(
            F.sum(F.col("c").cast(dec)).alias("n"),
            F.sum(F.col("c").cast(dec) * F.col("x").cast(dec)).alias("s1"),
            F.sum(F.col("c").cast(dec) * F.col("x").cast(dec) * F.col("x").cast(dec)).alias("s2"),
        )

    for p in itertools.count(1):
        outlier = (n * x - s1) * (n * x - s1) > F.lit(sigma * sigma).cast(dec) * (n * s2 - s1 * s1)
        hist = (
            hist.join(kept_sums(hist), keys, "left")
            .withColumn(
                "removed_at",
                F.when(F.col("removed_at").isNull() & outlier, F.lit(p)).otherwise(F.col("removed_at")),
            )
            .select(*keys, "x", "c", "removed_at")
            .checkpoint()
        )
        if hist.where(F.col("removed_at") == p).isEmpty():
            break

    final = kept_sums(hist)
    totals = hist.groupBy(*keys).agg(
        F.sum("c").cast("long").alias("n_rows"),
        (F.coalesce(F.max("removed_at"), F.lit(0)) + 1).cast("int").alias("iterations"),
    )
    mean = s1.cast("double") / n.cast("double")
    var = (n * s2 - s1 * s1).cast("double") / (n * n).cast("double")
    return totals.join(final, keys, "left").select(
        *keys,
        "n_rows",
        F.col("n").cast("long").alias("n_kept"),
        "iterations",
        mean.alias("mean_kept"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_kept"),
    )
