"""Scan of raw station files: plain text or gzip, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_station_files(spark: SparkSession, raw_dir: str, path_glob: str | None = None) -> DataFrame:
    """Every line of every file in ``raw_dir`` as ``(file_path, value)``.

    The codec follows each file's extension, so plain and ``.gz`` files mix in
    one directory; each gzip file is read whole by one task, plain files are
    split.  ``file_path`` is the file's full URI, taken from the scan's
    metadata column, so it costs no extra pass.  Lines keep their spaces, tabs
    and length; empty files give no rows.
    """
    reader = spark.read
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.text(raw_dir).select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))


def scan_station_files_with_mtime(spark: SparkSession, raw_dir: str) -> DataFrame:
    """As :func:`scan_station_files`, plus the file's modification time as ``file_mtime``."""
    return spark.read.text(raw_dir).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
    )


def scan_raw_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines of the plain station files of a folder (all whose name doesn't end in ``.gz``), tagged with their file."""
    return scan_station_files(spark, raw_dir, path_glob="{*[!z],*[!g]z,*[!.]gz,z,gz}")


def scan_raw_gzip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines of the gzip station files (``*.gz``) of a folder, tagged with their file; each file is one task."""
    return scan_station_files(spark, raw_dir, path_glob="*.gz")
