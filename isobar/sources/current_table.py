"""A keyed table updated in place by whole-table versions.

Parquet files cannot be rewritten while they are read, so each update
writes the new content as ``version=<n+1>`` next to the current one
(through a hidden folder renamed into place, so it appears whole) and
readers take the highest version.  Older versions stay for readers that
started before an update.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from isobar.sources.filesystem import hadoop_fs, move


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest version of the table, or None before the first write."""
    v = _versions(spark, path)
    return v[-1] if v else None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of the table."""
    v = current_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no version of {path} has been written")
    return spark.read.parquet(f"{path.rstrip('/')}/version={v:08d}")


def write_version(df: DataFrame, path: str, base: int | None = None) -> int:
    """Write ``df``, made from version ``base`` (None: from nothing), as the next version and return its number.

    Only one writer can follow a version: each claims the next one by creating
    a hidden file, and a writer that comes second gets an error, so no merge
    overwrites another one.  After a writer that died between its claim and
    the rename, remove the claim file that the error names.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    v = (base or 0) + 1
    incoming = f"{path}/_incoming-{v:08d}-{uuid.uuid4().hex}"
    df.write.parquet(incoming)
    claim = f"{path}/_claim-{v:08d}"
    fs, file = hadoop_fs(spark, claim)
    try:
        claimed = fs.createNewFile(file)
    except Py4JJavaError:
        claimed = False
    if not claimed:
        raise RuntimeError(f"another writer made version {v} of {path} first ({claim})")
    move(spark, incoming, f"{path}/version={v:08d}")
    return v
