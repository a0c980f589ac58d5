"""The input tables, one Parquet dataset each under a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (lazy; columns and filters push down)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def refined_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined_obs table (all snapshots stacked)."""
    return read_table(spark, tables_dir, "refined_obs")


def obs_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The obs_lines table (raw archive lines)."""
    return read_table(spark, tables_dir, "obs_lines")


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed_records table."""
    return read_table(spark, tables_dir, "feed_records")


def sky_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sky_codes table (code list with display labels)."""
    return read_table(spark, tables_dir, "sky_codes")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance a scan over all cores when it has fewer partitions than the cluster has.

    A Parquet scan parallelises by row group, so a table stored as one
    large row group is read by one task; before CPU-heavy work such as line
    parsing, its rows are hash-distributed on ``keys`` to every core (a hash
    on cheap keys needs no sort, unlike a round-robin split).  Inputs that
    already span many files or row groups are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def obs_lines_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines, spread over the cores by file (a file is one station-year, a bounded unit)."""
    return spread(obs_lines(spark, tables_dir), "file_path")


def feed_records_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records, spread over the cores by their (partition, offset) position."""
    return spread(feed_records(spark, tables_dir), "kafka_partition", "kafka_offset")
