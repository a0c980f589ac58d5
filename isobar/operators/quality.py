"""Data-quality checks over the raw archive and the refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.calendar import timestamp_problem
from isobar.functions.parsing import base_name, parse_int32
from isobar.operators.ingest import missing_any
from isobar.schema import HOUR_KEY, MEASUREMENTS, MISSING, RUN_DATE


def missing_value_profile(observations: DataFrame) -> DataFrame:
    """Per station: lines, lines missing each measurement, and lines the cleaning rule drops."""
    return observations.groupBy("stationNumber").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count(F.when(F.col(m) == MISSING, 1)).alias(f"missing_{m}") for m in MEASUREMENTS],
        F.count(F.when(missing_any(), 1)).alias("n_dropped"),
    )


def station_id_collisions(lines: DataFrame) -> DataFrame:
    """Station numbers that several distinct station ids (USAF-WBAN) map to.

    Lines are first counted per file (partial aggregation), so the per-number
    step works on one row per file.
    """
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    name = base_name(F.col("file_path"))
    stem = F.regexp_replace(name, "\\.gz$", "")
    station_id = F.regexp_replace(stem, "-[^-]*$", "")
    numbered = per_file.select(
        "n_lines",
        "file_path",
        station_id.alias("station_id"),
        parse_int32(F.substring_index(name, "-", 1)).alias("stationNumber"),
    )
    return (
        numbered.groupBy("stationNumber")
        .agg(
            F.count_distinct("station_id").alias("n_ids"),
            F.count(F.lit(1)).alias("n_files"),
            F.sum("n_lines").cast("long").alias("n_lines"),
        )
        .where(F.col("n_ids") > 1)
    )


def file_inventory(parsed_lines: DataFrame) -> DataFrame:
    """One row of facts per raw file, in a single grouped aggregate.

    ``parsed_lines`` holds ``file_path``, ``file_mtime`` and the parsed
    observation columns of each line.  The year in the file name is a
    function of the path, so lines off that year are counted in the same pass.
    """
    name = base_name(F.col("file_path"))
    name_year = parse_int32(F.regexp_extract(name, "-([^-]*?)(\\.gz)?$", 1))
    per_file = parsed_lines.groupBy("file_path").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.first("stationNumber").alias("stationNumber"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~missing_any(), 1)).alias("n_kept"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count(F.when(F.col("year") != name_year, 1)).alias("n_off_year"),
    )
    return per_file.select(
        "file_path",
        name.alias("file_name"),
        name.endswith(".gz").alias("compressed"),
        "stationNumber",
        name_year.alias("name_year"),
        "file_mtime",
        "n_lines",
        "n_kept",
        "min_year",
        "max_year",
        "n_off_year",
    )


def by_station_hour(observations: DataFrame) -> DataFrame:
    """``observations`` shuffled once so that all lines of a station-hour are in one task.

    Groupings by the station-hour and more columns then need no further
    shuffle.  The partition count is explicit (the session's shuffle
    partitions): merged by their compressed size, these rows would fill a
    task's memory.
    """
    partitions = int(observations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return observations.repartition(partitions, *HOUR_KEY)


def duplicate_station_hours(parsed_lines: DataFrame) -> DataFrame:
    """Station-hours with more than one line: lines, distinct parsed tuples, distinct files.

    Every line is counted under its reading and under its file, so the two
    exact distinct counts are plain counts of groups.
    """
    reading, file = F.struct(*MEASUREMENTS), F.col("file_path")
    entries = F.array(F.struct(reading.alias("reading"), F.lit(None).cast("string").alias("file")),
                      F.struct(F.lit(None).cast(parsed_lines.select(reading).schema[0].dataType).alias("reading"), file.alias("file")))
    counted = (by_station_hour(parsed_lines).select(*HOUR_KEY, F.inline(entries))
               .groupBy(*HOUR_KEY, "reading", "file").agg(F.count(F.lit(1)).alias("c")))
    return (
        counted.groupBy(*HOUR_KEY)
        .agg(
            F.sum(F.when(F.col("reading").isNotNull(), F.col("c"))).cast("long").alias("n_lines"),
            F.count("reading").alias("n_distinct"),
            F.count("file").alias("n_files"),
        )
        .where(F.col("n_lines") > 1)
    )


def invalid_timestamps(refined: DataFrame) -> DataFrame:
    """Rows per run date, station and reason whose time is not a real calendar hour."""
    reason = timestamp_problem(*[F.col(c) for c in ("year", "month", "day", "hour")])
    return (
        refined.select(RUN_DATE, "stationNumber", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy(RUN_DATE, "stationNumber", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )




def feed_delivery_lag(events: DataFrame, allowance_hours: int = 48, accuracy: int = 10000) -> DataFrame:
    """Per station and UTC broker date: records, delay percentiles and records past the allowance.

    ``events`` are good feed records with ``event_time`` (see
    :func:`isobar.streaming.feed.good_records_with_event_time`); delay is
    broker time minus observation hour, in hours.
    """
    from isobar.functions.calendar import utc_date
    from isobar.streaming.feed import lateness_hours

    lag = lateness_hours(F.col("kafka_ts"), F.col("event_time"))
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (
        events.withColumn("lag_hours", lag)
        .groupBy("stationNumber", utc_date(F.col("kafka_ts")).alias("broker_date"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            q.alias("q"),
            F.max("lag_hours").alias("max_lag_hours"),
            F.count(F.when(F.col("lag_hours") > allowance_hours, 1)).alias("n_past_allowance"),
        )
        .select(
            "stationNumber", "broker_date", "n_records",
            F.col("q")[0].alias("p50_lag_hours"), F.col("q")[1].alias("p90_lag_hours"),
            "max_lag_hours", "n_past_allowance",
        )
    )


def archive_file_arrivals(lines: DataFrame) -> DataFrame:
    """Per archive file: its year, arrival time, days after its year ended, and whether it came twice.

    A file "came twice" when the same station-year was delivered both plain
    and gzip-compressed (two files whose names differ only by '.gz').
    """
    per_file = lines.groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))
    name = base_name(F.col("file_path"))
    stem = F.regexp_replace(name, "\\.gz$", "")
    year = parse_int32(F.regexp_extract(stem, "-([^-]*)$", 1))
    files = per_file.select(
        "file_path", name.alias("file_name"), stem.alias("stem"), year.alias("name_year"), "file_mtime"
    )
    copies = files.groupBy("stem").agg(F.count(F.lit(1)).alias("n_copies"))
    year_end = F.make_timestamp(F.col("name_year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    delay = F.when(
        F.col("name_year").between(1, 9998),
        (F.unix_micros(F.col("file_mtime")) - F.unix_micros(year_end)) / 86_400_000_000.0,
    )
    return files.join(copies, "stem").select(
        "file_path", "file_name", "name_year", "file_mtime",
        delay.alias("days_after_year"), (F.col("n_copies") > 1).alias("delivered_twice"),
    )


def station_hour_cleaned(observations: DataFrame) -> DataFrame:
    """One row per station-hour, with the exact median of each measurement over all its lines.

    Missing values (-9999) are left out; a measurement that every line misses
    is NULL.  An even number of values gives the mean of the two middle ones.
    ``n_lines`` counts the lines, ``n_reports`` the distinct readings among
    them.  Lines are first counted per distinct reading, so repeats cost
    nothing in the medians.
    """
    readings = by_station_hour(observations).groupBy(*HOUR_KEY, *MEASUREMENTS).agg(F.count(F.lit(1)).alias("n"))
    return readings.groupBy(*HOUR_KEY).agg(
        *[F.percentile(F.when(F.col(m) != MISSING, F.col(m)), F.lit(0.5), F.col("n")).alias(m) for m in MEASUREMENTS],
        F.sum("n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def station_hour_consensus(observations: DataFrame) -> DataFrame:
    """The station-hours of :func:`station_hour_cleaned` whose lines hold more than one distinct reading."""
    return station_hour_cleaned(observations).where(F.col("n_reports") > 1).select(
        *HOUR_KEY, "n_lines", F.col("n_reports").alias("n_distinct"),
        *[F.col(m).alias(f"median_{m}") for m in MEASUREMENTS],
    )
