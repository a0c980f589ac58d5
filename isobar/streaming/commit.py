"""Exactly-once output of micro-batches into plain Parquet tables.

A micro-batch is first written to a hidden folder (``_batches``, skipped by
every Spark reader).  One rename marks it as ready; its files then move into
the table, next to those of other writers, named after the streaming query and
the batch.  A last rename marks it as done.  When a batch is replayed after a
failure, a batch that is done writes nothing, and one that is ready moves the
files that are left.  So nothing is lost or repeated, wherever the failure was.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.sources.filesystem import hadoop_fs, list_files, move, path_exists

MOVES_AT_ONCE = 16


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query that owns ``checkpoint``; it survives restarts."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def commit_batch(df: DataFrame, table: str, writer: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Add one micro-batch of the query ``writer`` to the Parquet table at ``table`` exactly once (see module docs)."""
    spark, table = df.sparkSession, table.rstrip("/")
    name = f"{writer}-{batch_id:012d}"
    ready, done = f"{table}/_batches/{name}-ready", f"{table}/_batches/{name}-done"
    if path_exists(spark, done):
        return
    if not path_exists(spark, ready):
        incoming = f"{table}/_batches/{name}-incoming-{uuid.uuid4().hex}"
        (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(incoming)
        move(spark, incoming, ready)
    files = [f for f in list_files(spark, ready) if f.rsplit("/", 1)[-1].startswith("part-")]
    fs, _ = hadoop_fs(spark, table)
    for folder in {f.rpartition("/")[0] for f in files}:
        fs.mkdirs(hadoop_fs(spark, f"{table}/{folder}" if folder else table)[1])

    def place(file: str) -> None:
        folder, _, part = file.rpartition("/")
        move(spark, f"{ready}/{file}", f"{table}/{folder + '/' if folder else ''}{name}-{part}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(place, files))
    move(spark, ready, done)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All committed batches of an unpartitioned table."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_changelog(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Current rows of a keyed table kept as a log of update batches: per key, the row of the latest batch."""
    log = spark.read.schema(f"{schema}, _batch long").option("recursiveFileLookup", "true").parquet(path)
    latest = F.max_by(F.struct(*[c for c in log.columns if c not in keys and c != "_batch"]), F.col("_batch"))
    return log.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*")
