"""From raw documents to token ids: grade, deduplicate, redact, mix, encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it left, and the folder of the other tables; each but the last
returns rows with the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import byte_pairs, mixing, near_duplicates, quality, secrets
from isobar.llm.documents import written
from isobar.sources.tables import read_table


def grade(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate."""
    field = quality.fit_line_field(docs, read_table(spark, tables_dir, "labels"))
    return quality.grade_documents(docs, field).where("kept").select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates (5-word shingles, 80 % alike).

    Of rows that share a ``doc_id`` the one with the greatest text stays.  Rows
    without an id belong to no group and all stay.
    """
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    rows = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count():
        order = ["text", *[c for c in docs.columns if c not in ("doc_id", "text")]]
        rows = (rows.groupBy("doc_id").agg(F.max(F.struct(*order)).alias("row"))
                .select("doc_id", "row.*").select(*docs.columns))
    return rows.unionByName(docs.where("doc_id is null"))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return secrets.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, and shuffle them."""
    sized = mixing.with_sizes(docs)
    mixed = mixing.mix_sources(sized, mixing.source_targets(sized))
    return mixing.shuffled_shards(mixed).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the texts into token ids, and check that the ids give each text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return byte_pairs.encode_texts(docs, ranks).select("doc_id", "lang", "source", "n_tokens", "ids",
                                                       same.alias("round_trip"))


STAGES = [
    ("quality rules", grade),
    ("near duplicates", deduplicate),
    ("secret scan", redact),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
