"""Small file-system operations through Hadoop's FileSystem API, so they work on any Spark file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a scratch path this library created earlier in the same run."""
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``; a target that exists or a failed rename is an error."""
    fs, src = hadoop_fs(spark, source)
    _, dst = hadoop_fs(spark, target)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files below ``folder``, relative to it."""
    fs, top = hadoop_fs(spark, folder)
    base = fs.makeQualified(top).toUri().getPath().rstrip("/") + "/"
    found, files = fs.listFiles(top, True), []
    while found.hasNext():
        files.append(found.next().getPath().toUri().getPath().removeprefix(base))
    return files
