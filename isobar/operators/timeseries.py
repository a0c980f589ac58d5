"""Per-station time series over observed hours: coverage, gaps, rolling means,
tendencies, dry spells and gap filling.

Rows are first collapsed to one value per station-hour (a partially
aggregated group-by), which bounds every series by the hours in its time
span however many lines share a station number.  Windows then run per
(station, year) bucket, never over a whole station: a few boundary rows are
copied into the next year's bucket (a halo), or per-bucket summaries are
stitched across year ends through a small per-station-year table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import hour_index, hour_timestamp, hours_in_year, is_real_hour
from isobar.schema import MISSING, TRACE

# Hours between consecutive observations above which a stretch counts as a gap.
GAP_HOURS = 6
# Width of the trailing mean window, in hours (the current hour included).
ROLLING_HOURS = 24
# Lag of the pressure tendency, in hours.
TENDENCY_HOURS = 3
# Largest distance, in hours, of a neighbour used for interpolation.
FILL_REACH_HOURS = 6
# Hour indexes of years 1-9999 lie within +-2^27 of the epoch; shifted by 2^27 they fit in 28 bits.
_START_OFFSET = 1 << 27
_START_BITS = 28


def _c(name: str) -> Column:
    return F.col(name)


def with_hour_index(rows: DataFrame) -> DataFrame:
    """Keep rows that form a real calendar hour and add ``h``, their hour index."""
    y, m, d, hr = _c("year"), _c("month"), _c("day"), _c("hour")
    return rows.where(is_real_hour(y, m, d, hr)).withColumn("h", hour_index(y, m, d, hr))


def _year_start_hour(year: Column) -> Column:
    return F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long") * 24


def _year_of_hour(h: Column) -> Column:
    return F.year(F.date_from_unix_date(F.floor(h / 24).cast("int")))


def _previous_hour(hours: DataFrame) -> DataFrame:
    """Add ``prev_h``, the station's previous hour in ``hours`` (station, year, h), across year ends.

    Within a (station, year) bucket a window lag gives it; for a bucket's
    first hour it is the last hour of the station's latest earlier year,
    taken from a per-station-year summary.
    """
    w = Window.partitionBy("stationNumber", "year").orderBy("h")
    within = hours.withColumn("prev_h", F.lag("h").over(w))
    last = hours.groupBy("stationNumber", "year").agg(F.max("h").alias("last_h"))
    wy = Window.partitionBy("stationNumber").orderBy("year")
    carry = last.select("stationNumber", "year", F.lag("last_h").over(wy).alias("carry_h"))
    return within.join(carry, ["stationNumber", "year"]).select(
        *[c for c in hours.columns], F.coalesce(_c("prev_h"), _c("carry_h")).alias("prev_h")
    )


def station_year_coverage(refined: DataFrame) -> DataFrame:
    """Share of the hours of each year with at least one observation, per station."""
    hours = with_hour_index(refined).select("stationNumber", "year", "h").distinct()
    return (
        hours.groupBy("stationNumber", "year")
        .agg(F.count(F.lit(1)).alias("n_hours"))
        .withColumn("hours_in_year", hours_in_year(_c("year")))
        .withColumn("coverage", _c("n_hours") / _c("hours_in_year"))
    )


def observation_gaps(refined: DataFrame, min_gap_hours: int = GAP_HOURS) -> DataFrame:
    """Stretches of more than ``min_gap_hours`` hours between consecutive observed hours of a station."""
    hours = with_hour_index(refined).select("stationNumber", "year", "h").distinct()
    return (
        _previous_hour(hours)
        .where(_c("h") - _c("prev_h") > min_gap_hours)
        .select(
            "stationNumber",
            hour_timestamp(_c("prev_h")).alias("gap_start"),
            hour_timestamp(_c("h")).alias("gap_end"),
            (_c("h") - _c("prev_h") - 1).cast("long").alias("missing_hours"),
        )
    )


def hourly_values(refined: DataFrame, measure: str, name: str = "v") -> DataFrame:
    """One row per observed station-hour: (stationNumber, year, h, mean of ``measure``)."""
    return with_hour_index(refined).groupBy("stationNumber", "year", "h").agg(F.avg(measure).alias(name))


def rolling_24h_mean_temperature(refined: DataFrame, hours: int = ROLLING_HOURS) -> DataFrame:
    """Trailing mean of hourly temperature over (t - hours, t] at every observed station-hour.

    Each year's bucket also receives the last ``hours - 1`` hours of the
    previous year as halo rows, so the window never has to look outside its
    bucket; halo rows are dropped from the output.
    """
    hourly = hourly_values(refined, "air_temperature")
    own = hourly.withColumn("bucket", _c("year")).withColumn("halo", F.lit(False))
    next_start = F.when(_c("year") < 9999, _year_start_hour(_c("year") + 1))
    halo = (
        hourly.where(_c("h") > next_start - hours)
        .withColumn("bucket", _c("year") + 1)
        .withColumn("halo", F.lit(True))
    )
    w = Window.partitionBy("stationNumber", "bucket").orderBy("h").rangeBetween(-(hours - 1), 0)
    return (
        own.unionByName(halo)
        .select(
            "stationNumber", "h", "halo",
            F.avg("v").over(w).alias("roll_mean"),
            F.count("v").over(w).alias("n_hours"),
        )
        .where(~_c("halo"))
        .select("stationNumber", hour_timestamp(_c("h")).alias("obs_time"), "roll_mean", "n_hours")
    )


def pressure_tendency_3h(refined: DataFrame, lag_hours: int = TENDENCY_HOURS) -> DataFrame:
    """Hourly mean sea-level pressure and its change since exactly ``lag_hours`` earlier.

    The earlier value is found by an equi-join on (station, hour index), which
    spreads evenly over tasks whatever the station sizes.
    """
    hourly = hourly_values(refined, "sea_level_pressure", "p").select("stationNumber", "h", "p")
    earlier = hourly.select("stationNumber", (_c("h") + lag_hours).alias("h"), _c("p").alias("p_before"))
    return hourly.join(earlier, ["stationNumber", "h"], "left").select(
        "stationNumber",
        hour_timestamp(_c("h")).alias("obs_time"),
        _c("p").alias("sea_level_pressure"),
        (_c("p") - _c("p_before")).alias("tendency_3h"),
    )


def longest_dry_spell(refined: DataFrame) -> DataFrame:
    """Longest run of consecutive dry observed hours per station and start year.

    A station-hour is dry when all its rows have hourly precipitation 0 or
    trace.  Spell starts are dry hours whose previous dry hour is not the hour
    before; each dry hour is assigned the latest start at or before it (a
    running max per station-year, carried across year ends through a small
    per-station-year table), and spell lengths are counted by start.
    """
    p = _c("liqd_per_dept_dimen_hr")
    dry_flag = F.min(F.when((p == 0) | (p == TRACE), F.lit(1)).otherwise(F.lit(0)))
    hourly = with_hour_index(refined).groupBy("stationNumber", "year", "h").agg(dry_flag.alias("dry"))
    dry = hourly.where(_c("dry") == 1).select("stationNumber", "year", "h")
    starts = _previous_hour(dry).withColumn(
        "start", F.when(_c("prev_h").isNull() | (_c("prev_h") != _c("h") - 1), _c("h"))
    )
    running = Window.partitionBy("stationNumber", "year").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    in_year = starts.withColumn("run_start", F.max("start").over(running))
    last_start = starts.groupBy("stationNumber", "year").agg(F.max("start").alias("last_start"))
    earlier = Window.partitionBy("stationNumber").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_start.select(
        "stationNumber", "year", F.last("last_start", ignorenulls=True).over(earlier).alias("carry_start")
    )
    spells = (
        in_year.join(carry, ["stationNumber", "year"])
        .select("stationNumber", F.coalesce(_c("run_start"), _c("carry_start")).alias("spell_h"))
        .groupBy("stationNumber", "spell_h")
        .agg(F.count(F.lit(1)).alias("length"))
    )
    # Longest first, then earliest start, packed into one long so a hash aggregate can pick it:
    # the length above bit 28, the start hour (shifted to be non-negative) inverted below it.
    low = (1 << _START_BITS) - 1
    start = _c("spell_h") + _START_OFFSET
    rank = _c("length").cast("long") * (1 << _START_BITS) + (F.lit(low) - start)
    best = F.max(rank)
    return (
        spells.groupBy("stationNumber", _year_of_hour(_c("spell_h")).alias("year"))
        .agg(best.alias("b"))
        .select(
            "stationNumber", "year",
            F.shiftright(_c("b"), _START_BITS).alias("longest_hours"),
            hour_timestamp(F.lit(low) - _c("b").bitwiseAND(F.lit(low)) - _START_OFFSET).alias("spell_start"),
        )
    )


def gap_fill_temperature(observations: DataFrame, reach: int = FILL_REACH_HOURS) -> DataFrame:
    """Linearly interpolate station-hours whose temperatures are all missing.

    Each missing hour looks for valued hours at most ``reach`` hours before
    and after it: the candidates are made by offsetting the missing hour
    (2 x reach rows per missing hour) and equi-joining on (station, hour).
    """
    t = _c("air_temperature")
    hourly = with_hour_index(observations).groupBy("stationNumber", "h").agg(
        F.avg(F.when(t != MISSING, t)).alias("v")
    )
    missing = hourly.where(_c("v").isNull()).select("stationNumber", _c("h").alias("t"))
    valued = hourly.where(_c("v").isNotNull())
    offsets = F.array(*[F.lit(o) for o in list(range(-reach, 0)) + list(range(1, reach + 1))])
    candidates = missing.select("stationNumber", "t", F.explode(offsets).alias("off")).withColumn(
        "h", _c("t") + _c("off")
    )
    near = candidates.join(valued, ["stationNumber", "h"])
    earlier = F.when(_c("off") < 0, _c("h"))
    later = F.when(_c("off") > 0, _c("h"))
    pair = near.groupBy("stationNumber", "t").agg(
        F.max(earlier).alias("ph"), F.max_by("v", earlier).alias("pv"),
        F.min(later).alias("nh"), F.min_by("v", later).alias("nv"),
    )
    ph, pv, nh, nv = _c("ph"), _c("pv"), _c("nh"), _c("nv")
    return pair.where(ph.isNotNull() & nh.isNotNull()).select(
        "stationNumber",
        hour_timestamp(_c("t")).alias("obs_time"),
        (pv + (nv - pv) * (_c("t") - ph) / (nh - ph)).alias("filled"),
        hour_timestamp(ph).alias("prev_time"),
        hour_timestamp(nh).alias("next_time"),
    )
