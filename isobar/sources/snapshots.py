"""The snapshot root: one Parquet directory ``as_of_date=<dd-MM-yyyy>`` per run date.

Readers recover ``as_of_date`` from the directory names and always keep it a
string.  The writer replaces exactly one run date's directory and leaves the
others alone.  It writes the new rows beside the old ones and then swaps the two
directories, so a failed run leaves the old rows readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.schema import OBS_COLUMNS, REFINED_SCHEMA, RUN_DATE
from isobar.sources.filesystem import hadoop_fs, move, path_exists, remove_own_path

DEFAULT_SNAPSHOT_FILES = 10


def read_snapshots(spark: SparkSession, root: str, as_of_date: str | None = None) -> DataFrame:
    """All snapshots under ``root``, or only run date ``as_of_date`` (no rows if it has none).

    The schema is given, so ``as_of_date`` stays the directory's text
    ('01-01-2025' keeps its leading zero).  A chosen date becomes a filter on
    the partition column, which Spark turns into partition pruning: only that
    directory is listed and read.
    """
    finish_swaps(spark, root)
    df = spark.read.schema(REFINED_SCHEMA).option("basePath", root).parquet(root)
    if as_of_date is not None:
        df = df.where(F.col(RUN_DATE) == F.lit(as_of_date))
    return df


def write_snapshot(
    observations: DataFrame,
    root: str,
    as_of_date: str,
    num_files: int | None = DEFAULT_SNAPSHOT_FILES,
) -> str:
    """Write observation rows as run date ``as_of_date`` under ``root``; return the partition path.

    The rows are written once, as ``num_files`` files, to a hidden folder of the root.
    An error while they are computed ends the run there and leaves the partition as
    it was.  Then the new folder takes the old one's place.  The replaced directory
    stays in the hidden folder ``_replaced`` until someone clears it.  Cached readers
    of the root are refreshed afterwards.
    """
    spark, root, run = observations.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    finish_swaps(spark, root)
    target, new, old = (f"{root}/{name}" for name in (
        f"{RUN_DATE}={as_of_date}", f"_new-{run}", f"_replaced/{as_of_date}-{run}"))
    rows = observations.select(*OBS_COLUMNS)
    try:
        (rows.repartition(num_files) if num_files else rows).write.parquet(new)
    except Exception:
        remove_own_path(spark, new)
        raise
    replaces = path_exists(spark, target)
    if replaces:
        fs, parent = hadoop_fs(spark, f"{root}/_replaced")
        fs.mkdirs(parent)
        move(spark, target, old)
    try:
        move(spark, new, target)
    except Exception:
        # A reader may have finished the swap; otherwise the old rows return.
        if path_exists(spark, new):
            if replaces:
                move(spark, old, target)
            raise
    spark.catalog.refreshByPath(root)
    return target


def finish_swaps(spark: SparkSession, root: str) -> None:
    """Put new rows in place where a run ended after it had moved the old ones away.

    Such a run left its finished folder beside the replaced one of the same name, and
    its run date without a partition.
    """
    root = root.rstrip("/")
    if not path_exists(spark, f"{root}/_replaced"):
        return
    fs, folder = hadoop_fs(spark, f"{root}/_replaced")
    for status in fs.listStatus(folder):
        date, _, run = status.getPath().getName().rpartition("-")
        new, target = f"{root}/_new-{run}", f"{root}/{RUN_DATE}={date}"
        if path_exists(spark, new) and not path_exists(spark, target):
            move(spark, new, target)
