"""What operators on whole corpora share: keyed texts, and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.session import scratch_path


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, one row per ``doc_id``.

    Rows that share a ``doc_id`` count as one document, with the greatest of
    their texts; rows without a ``doc_id`` are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    if docs.groupBy("doc_id").count().where("count > 1").limit(1).count():
        return docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    return docs


def one_task_each(df: DataFrame, column: str) -> DataFrame:
    """A short list of files spread so that every file is read by a task of its own.

    The number of tasks is explicit, as adaptive execution would otherwise
    judge the list by its own few bytes and give it to one task.
    """
    return df.repartitionByRange(max(1, df.count()), column)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch area and read back, so later steps never recompute it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
