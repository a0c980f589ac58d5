"""From raw lines to typed observations: parse, check, clean, stamp.

A line holds at least twelve integer tokens separated by runs of ASCII
whitespace: year, month, day, hour and the eight measurements.  The station
number comes from the file name.  Parsing is strict: a line that does not
parse fails the job, naming the file and the line, and no column pruning can
skip the check (the parsed row is built as one struct that is either complete
or an error, then expanded by a generator).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.parsing import (
    base_name,
    line_reject_reason,
    line_tokens,
    station_from_path,
    station_number,
    token_values,
)
from isobar.schema import MEASUREMENTS, MISSING, OBS_COLUMNS, RUN_DATE, TOKEN_COLUMNS


def parse_observations(
    lines: DataFrame,
    path_col: str = "file_path",
    value_col: str = "value",
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Typed observations from ``(file_path, value)`` lines, one row per line.

    Missing values (-9999), impossible dates, odd sky codes and trace (-1)
    are kept as they are.  The split happens once per line and at most
    thirteen pieces are made, so long tails of extra tokens cost nothing.
    Columns named in ``keep`` are carried through in front of the values.
    """
    tokens = lines.select(
        *[F.col(k) for k in keep],
        F.col(path_col).alias("_path"),
        F.col(value_col).alias("_value"),
        line_tokens(F.col(value_col)).alias("_tokens"),
    )
    values = tokens.select(
        *keep,
        "_path",
        "_value",
        station_from_path(F.col("_path")).alias("stationNumber"),
        *[v.alias(n) for v, n in zip(token_values(F.col("_tokens")), TOKEN_COLUMNS)],
    )
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["stationNumber", *TOKEN_COLUMNS]])
    row = F.struct(*[F.col(k) for k in keep], *[F.col(c) for c in ["stationNumber", *TOKEN_COLUMNS]])
    error = F.raise_error(
        F.concat(
            F.lit("malformed station line in file "),
            F.coalesce(F.col("_path"), F.lit("<null>")),
            F.lit(": '"),
            F.coalesce(F.col("_value"), F.lit("<null>")),
            F.lit("'"),
        )
    )
    checked = F.when(complete, row).otherwise(error)
    return values.select(F.inline(F.array(checked)))


def fence(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Select ``columns`` through a one-row generator, so later filters cannot be pushed below it.

    Catalyst pushes filters through projections by copying the projected
    expressions into the filter; for an expensive parse that means parsing
    twice.  A generator's output is opaque to that rewrite.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def missing_any(columns: list[str] = MEASUREMENTS) -> Column:
    """True when any of ``columns`` holds the missing-value sentinel."""
    return reduce(lambda a, b: a | b, [F.col(c) == MISSING for c in columns])


def drop_missing(observations: DataFrame, columns: list[str] = MEASUREMENTS) -> DataFrame:
    """Keep a row only if none of the measurements is -9999; time and station are not tested."""
    return observations.where(~missing_any(columns))


def stamp_snapshot(observations: DataFrame, as_of_date: str) -> DataFrame:
    """Add the run date (dd-MM-yyyy) as ``as_of_date``."""
    return observations.select(*OBS_COLUMNS, F.lit(as_of_date).alias(RUN_DATE))


def clean_observations(lines: DataFrame) -> DataFrame:
    """Parse and drop rows with a missing measurement: the rows a snapshot holds."""
    return drop_missing(parse_observations(lines))


def parse_feed(records: DataFrame) -> DataFrame:
    """Feed records with ``reject_reason`` (NULL when good), ``stationNumber`` and the twelve values.

    Reasons, first that applies: 'null_value', 'null_key', 'bad_key' (the key
    up to its first '-' is not a 32-bit integer), 'malformed_line' (leading
    whitespace, under twelve tokens or a bad token).  Unlike the archive,
    the feed never fails: bad records are routed to quarantine.
    """
    tokens = records.select("*", line_tokens(F.col("value")).alias("_tokens"))
    values = tokens.select(
        *records.columns,
        "_tokens",
        station_number(F.col("msg_key")).alias("stationNumber"),
        *[v.alias(n) for v, n in zip(token_values(F.col("_tokens")), TOKEN_COLUMNS)],
    )
    value, key = F.col("value"), F.col("msg_key")
    line_reason = line_reject_reason(value, F.col("_tokens"), [F.col(c) for c in TOKEN_COLUMNS])
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(key.isNull(), F.lit("null_key"))
        .when(F.col("stationNumber").isNull(), F.lit("bad_key"))
        .when(line_reason.isNotNull(), F.lit("malformed_line"))
    )
    return fence(
        values,
        [F.col(c) for c in records.columns]
        + [reason.alias("reject_reason"), F.col("stationNumber")]
        + [F.col(c) for c in TOKEN_COLUMNS],
    )


def clean_feed(records: DataFrame) -> DataFrame:
    """Good feed records with no missing measurement, parsed into observation columns."""
    parsed = parse_feed(records)
    return parsed.where(F.col("reject_reason").isNull() & ~missing_any())


def feed_quarantine(records: DataFrame) -> DataFrame:
    """Feed records that cannot become observations, with the reason; copies kept separately."""
    return (
        parse_feed(records)
        .where(F.col("reject_reason").isNotNull())
        .select(
            "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value",
            F.col("reject_reason").alias("reason"),
        )
    )


def validate_raw_lines(lines: DataFrame | None = None, records: DataFrame | None = None) -> DataFrame:
    """Every archive line or feed record the parser would reject, with the reason.

    Archive lines are named by their file's base name, feed records by their
    key (records without a value are not lines and are skipped).  Reasons,
    first that applies: 'bad_name', 'leading_space', 'short_line', 'bad_token'.
    """
    parts = []
    if lines is not None:
        parts.append(lines.select(F.lit("archive").alias("source"), base_name(F.col("file_path")).alias("name"), "value"))
    if records is not None:
        parts.append(
            records.where(F.col("value").isNotNull()).select(
                F.lit("feed").alias("source"), F.col("msg_key").alias("name"), "value"
            )
        )
    both = reduce(DataFrame.unionAll, parts)
    tokens = both.select("source", "name", "value", line_tokens(F.col("value")).alias("_tokens"))
    values = tokens.select(
        "source", "name", "value", "_tokens",
        station_number(F.col("name")).alias("_station"),
        *[v.alias(n) for v, n in zip(token_values(F.col("_tokens")), TOKEN_COLUMNS)],
    )
    line_reason = line_reject_reason(F.col("value"), F.col("_tokens"), [F.col(c) for c in TOKEN_COLUMNS])
    reason = F.when(F.col("name").isNull() | F.col("_station").isNull(), F.lit("bad_name")).otherwise(line_reason)
    return fence(values, [F.col("source"), F.col("name"), F.col("value"), reason.alias("reason")]).where(
        F.col("reason").isNotNull()
    )


def station_from_filename(paths: DataFrame) -> DataFrame:
    """One row per distinct file path with its base name and station number.

    A first part that is not an integer fails the job, naming the file.  The
    row is built as a struct that is either complete or the error, so the
    check holds even when only some columns (or only the count) are used.
    """
    files = paths.select("file_path").distinct()
    name = base_name(F.col("file_path"))
    station = station_number(name)
    row = F.struct(F.col("file_path"), name.alias("file_name"), station.alias("stationNumber"))
    error = F.raise_error(F.concat(F.lit("file name does not start with a station number: "), F.col("file_path")))
    return files.select(F.inline(F.array(F.when(station.isNotNull(), row).otherwise(error))))
