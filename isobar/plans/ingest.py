"""Batch and incremental ingest of raw station files into the snapshot root, and text export."""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isobar.llm.archive_files import create_file, move_file
from isobar.llm.documents import written
from isobar.operators.ingest import clean_observations
from isobar.operators.snapshots import latest_snapshot
from isobar.schema import MEASUREMENTS, OBS_COLUMNS, RUN_DATE
from isobar.session import scratch_path
from isobar.sources import tables
from isobar.sources.filesystem import hadoop_fs
from isobar.sources.raw_files import scan_station_files
from isobar.sources.snapshots import DEFAULT_SNAPSHOT_FILES, read_snapshots, write_snapshot
from isobar.streaming.commit import commit_batch, query_id, read_batches
from isobar.streaming.feed import MAX_FILE_AGE


# Most files one micro-batch of the incremental ingest takes.
DEFAULT_FILES_PER_BATCH = 1000


def today_run_date() -> str:
    """Today's date (UTC) as a run date, dd-MM-yyyy."""
    return dt.datetime.now(dt.timezone.utc).strftime("%d-%m-%Y")


def ingest_raw_snapshot(
    spark: SparkSession,
    raw_dir: str,
    root: str,
    as_of_date: str | None = None,
    num_files: int | None = DEFAULT_SNAPSHOT_FILES,
) -> DataFrame:
    """Turn a directory of raw station files into run date ``as_of_date`` of the snapshot root.

    Every line is parsed (a malformed line fails the run, naming its file and
    line, before the root is touched), rows with a missing measurement are
    dropped, and the rest replace partition ``as_of_date`` (default today) as
    ``num_files`` Parquet files; other run dates are kept.  Running it again
    for the same date gives the same root, so a failed or repeated run is
    repaired by rerunning.  Returns the rows of the written partition.
    """
    date = as_of_date or today_run_date()
    observations = clean_observations(scan_station_files(spark, raw_dir))
    write_snapshot(observations, root, date, num_files)
    return read_snapshots(spark, root, date)


def start_incremental_file_ingest(
    spark: SparkSession,
    raw_dir: str,
    root: str,
    checkpoint: str,
    as_of_date: str | None = None,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest raw files not yet ingested, oldest first, appending their clean rows to the root.

    The file stream's checkpoint records every file taken, so each run (or a
    restart after a stop) continues with the files that arrived since; a file
    is ingested once, however old its modification time.  Each micro-batch's
    rows are committed once to partition ``as_of_date`` (see
    :mod:`isobar.streaming.commit`), and the files it took are listed in
    ``<checkpoint>/ingested_files``.  A malformed line fails its batch, which
    is retried on the next run.  ``files_per_batch`` bounds a micro-batch, so a
    first run over a large backlog proceeds in bounded steps.
    """
    date, stream = as_of_date or today_run_date(), f"{checkpoint.rstrip('/')}/stream"
    reader = spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.load(raw_dir).select(F.col("_metadata.file_path").alias("file_path"), "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            writer = query_id(spark, stream)
            rows = clean_observations(batch).select(*OBS_COLUMNS, F.lit(date).alias(RUN_DATE))
            commit_batch(rows, root, writer, batch_id, partition_by=[RUN_DATE])
            files = batch.select("file_path").distinct().withColumn("batch_id", F.lit(batch_id).cast("long"))
            commit_batch(files, f"{checkpoint.rstrip('/')}/ingested_files", writer, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", stream)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingested_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Files taken by the incremental ingest, with the micro-batch that took them."""
    return read_batches(spark, f"{checkpoint.rstrip('/')}/ingested_files", "file_path string, batch_id long")


def isd_lines(rows: DataFrame) -> DataFrame:
    """Observation rows rendered as ISD-Lite text: (file_name, line, and the time columns for ordering).

    ``file_name`` is the station number as six digits, '-99999-' and the year;
    ``line`` is year, month, day, hour (with leading zeros) and the eight
    measurements, so the ingest parser reads each line back to the same row.
    """
    fmt = "%04d %02d %02d %02d" + " %5d" * len(MEASUREMENTS)
    return rows.select(
        F.concat(F.format_string("%06d", "stationNumber"), F.lit("-99999-"), F.col("year").cast("string")).alias("file_name"),
        F.format_string(fmt, "year", "month", "day", "hour", *MEASUREMENTS).alias("line"),
        "year", "month", "day", "hour",
    )


def write_station_files(lines: DataFrame, out_dir: str) -> str:
    """Write one text file per file name, ``out_dir/<name>``, its lines in time order.

    Rows are hash-partitioned by file name, so each name's lines are in one
    task and become exactly one file, sorted by time inside the task.  The
    partition count is explicit (the session's shuffle partitions) so that
    adaptive execution does not merge small inputs into one task that would
    then create every file in turn.  The tasks write the files to a hidden
    folder and, once all are complete, move them to their names; a name that
    exists already is an error.
    """
    spark = lines.sparkSession
    fs, folder = hadoop_fs(spark, out_dir.rstrip("/"))
    fs.mkdirs(folder)
    target = fs.makeQualified(folder).toString()
    incoming = f"{target}/_incoming-{uuid.uuid4().hex}"

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, files = (part for batch in batches for part in batch.groupby("file_name", sort=False)), []
        for name, same_name in itertools.groupby(parts, key=lambda part: part[0]):
            path, out = create_file(incoming, ".txt")
            with out:
                for _, part in same_name:
                    out.write("".join(part["line"] + "\n").encode())
            files.append((path, name))
        yield pd.DataFrame(files, columns=["path", "file_name"])

    ordered = (lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name")
               .sortWithinPartitions("file_name", "year", "month", "day", "hour").select("file_name", "line"))
    files = written(ordered.mapInPandas(store, "path string, file_name string"), "station-file-list")
    files.foreach(lambda file: move_file(file["path"], f"{target}/{file['file_name']}"))
    return out_dir.rstrip("/")


def export_station_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the newest snapshot back out as ISD-Lite station files and return (file_name, line) as written."""
    out_dir = out_dir or scratch_path(spark, "station-files")
    write_station_files(isd_lines(latest_snapshot(tables.refined_obs(spark, tables_dir))), out_dir)
    return spark.read.text(out_dir).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
