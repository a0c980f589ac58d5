"""Exact top-k search by inner product, with pruning of whole blocks.

Candidates lie in blocks of neighbouring ids, each stored as a forward index (one
matrix) with the greatest and smallest value of every dimension.  For a query
these give an upper bound on any score in a block.  Blocks are scored in the order
of their bounds until a bound falls below the k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.sources.tables import read_table

BLOCK = 256  # vectors of a block
SHARD = 1 << 18  # most vectors that one task holds


def integer_vectors(vectors: DataFrame, factor: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, each component x turned into floor(``factor`` * x).

    Vectors that are missing, empty or hold a missing or non-finite component,
    and rows without an id, are left out.  Rows that share an id count once,
    with the smallest of their vectors.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & whole)
            .select(F.col("vec_id").cast("long"),
                    F.transform("embedding", lambda x: F.floor(F.lit(factor) * x.cast("double"))).alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


class Shard:
    """Blocks of candidates of one dimension, in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.starts = np.arange(0, len(ids), BLOCK)
        self.most = np.maximum.reduceat(self.rows, self.starts)
        self.least = np.minimum.reduceat(self.rows, self.starts)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates other than the query itself; ties go to the smaller id."""
        bounds = np.maximum(query, 0) @ self.most.T + np.minimum(query, 0) @ self.least.T
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if len(scores) == k and bounds[block] < scores[-1]:
                break
            part = slice(self.starts[block], self.starts[block] + BLOCK)
            found, names = self.rows[part] @ query, self.ids[part]
            use = names != query_id
            if len(scores) == k:
                use &= found >= scores[-1]
            if use.any():
                ids, scores = np.concatenate([ids, names[use]]), np.concatenate([scores, found[use]])
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]
        return ids, scores


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates of the highest inner product for every query.

    Both tables hold integer vectors (``vec_id``, ``v``) as ``integer_vectors``
    makes them.  A query is never its own candidate, and only meets vectors of
    its length.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.  Scores are exact up to 2**53.
    """
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    shards = max(cores, math.ceil(candidates.count() / SHARD))
    # Only the queries are copied to every shard; each shard then streams them past its blocks.
    rows = (candidates.select(F.expr(f"cast(pmod(xxhash64(vec_id div {BLOCK}), {shards}) as int)").alias("shard"),
                              F.lit(0).alias("kind"), "vec_id", "v")
            .unionByName(queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                        F.lit(1).alias("kind"), "vec_id", "v")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, index = None, [], None
        for batch in batches:
            for (shard, kind), part in batch.groupby(["shard", "kind"], sort=True):
                if shard != current:
                    current, held, index = shard, [], None
                ids = part["vec_id"].to_numpy()
                if kind == 0:
                    held.append((ids, part["v"].tolist()))
                    continue
                if index is None:
                    index = _by_length(held)
                    held = []
                found = []
                for query_id, v in zip(ids, part["v"]):
                    if len(v) in index:
                        names, scores = index[len(v)].best(query_id, np.asarray(v, float), k)
                        found.append((np.full(len(names), query_id), names, scores.astype(np.int64)))
                if found:
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    met = (rows.repartition(shards, "shard").sortWithinPartitions("shard", "kind", "vec_id")
           .mapInPandas(search, "query_id long, vec_id long, score long"))
    # Every shard offers its k best, so a query has at most k rows for each shard.
    merged = met.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("lost"), "vec_id"))), 1, k).alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.lost")).alias("score"))


def _by_length(parts: list[tuple[np.ndarray, list]]) -> dict[int, Shard]:
    ids = np.concatenate([i for i, _ in parts]) if parts else np.zeros(0, np.int64)
    vectors = [v for _, rows in parts for v in rows]
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    return {int(n): Shard(ids[lengths == n], np.array([v for v in vectors if len(v) == n], float))
            for n in np.unique(lengths)}


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
