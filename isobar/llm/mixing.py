"""Mixing sources to target weights.

Every source gets a target number of words.  Its documents, in a permuted order, form
blocks, and as many blocks are drawn as meet the target; a source whose target exceeds its
size is drawn more than once.  A splitting tree deals these exact quotas out to the
output shards: at every node a multivariate hypergeometric draw decides how many blocks of
each source go left.  The shards then take that many of the blocks, none of them twice, and
each shard is shuffled by itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.documents import written
from isobar.operators.joins import join_summary
from isobar.sources.tables import read_table

SLOTS = 4096  # hash ranges that cut a source into blocks, at least
SLOT_WORDS = 20_000_000  # words of a hash range in a source that is larger
SHARDS = 32  # output shards, at least
SHARD_WORDS = 50_000_000  # words of a shard in a corpus that is larger
TREE_SOURCES = 100  # sources whose quotas one tree splits
BROADCAST_SLOTS = 10_000_000  # hash ranges, of all sources and size classes, whose shards are sent whole to every task


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks out to ``shards`` of equal size; returns one row of counts per shard."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(taken, left, rng), split_quotas(blocks - taken, shards - left, rng)])


def choose_blocks(slots: pd.DataFrame, wanted: float) -> pd.DataFrame:
    """Pick blocks of one source whose sizes add up close to ``wanted`` words.

    A block holds the documents of one hash range and one size class.

    Works through the size classes from the longest documents down.  Each class
    gives its proportional share, and what it misses or exceeds is made up for
    by the next smaller class.
    """
    total, debt, picked = float(slots["words"].sum()), 0.0, []
    for _, part in slots.sort_values(["_class", "_slot"], ascending=[False, True]).groupby("_class", sort=False):
        goal = wanted * float(part["words"].sum()) / total + debt
        reached = np.r_[0.0, np.cumsum(part["words"].to_numpy(float))]
        n = int(np.abs(reached - goal).argmin())
        picked.append(part.iloc[:n])
        debt = goal - reached[n]
    return pd.concat(picked) if picked else slots.iloc[:0]


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words in ``text`` (0 where it is missing)."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.withColumn("size", F.coalesce(words, F.lit(0)).cast("long"))


def source_targets(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, both in words.

    Sources in the order of their code points, the missing one last, weigh
    ``weights`` in turn and share all words.  No source gets over ``most`` times its
    size; what is left is shared anew.  ``docs`` has ``source`` and ``size``.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    sizes = written(docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights))), "source-sizes")
    used, limit = sizes.where("source_size > 0"), F.col("source_size") * F.lit(float(most))
    rate, full, before = 0.0, F.lit(False), -1
    while True:
        # Sources that reach their limit leave words over, which raises the rate of the others.
        free, left, n = used.agg(F.sum(F.when(~full, F.col("weight"))),
                                 F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.count_if(full)).first()
        if not free or n == before:
            break
        rate, before = left / free, n
        full = F.col("weight") * rate > limit
    target = F.when(F.col("source_size") > 0, F.least(limit, F.col("weight") * rate)).otherwise(0.0)
    return written(sizes.select("source", "source_size", target.alias("target")), "source-targets")


def _dealt(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """The shard of every drawn block, by source ``_key`` and number ``_n``; ``quotas`` has each source's ``blocks``."""

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_key")
        counts = split_quotas(rows["blocks"].to_numpy(), shards, np.random.default_rng([seed, int(rows["tree"].iloc[0])]))
        parts = [pd.DataFrame({"_key": key, "_n": np.arange(1, own.sum() + 1), "shard": np.repeat(np.arange(shards), own)})
                 for key, own in zip(rows["_key"], counts.T)]
        return pd.concat(parts)

    trees = math.ceil(quotas.count() / TREE_SOURCES) or 1
    return (quotas.withColumn("tree", F.expr(f"cast(pmod(xxhash64(_key), {trees}) as int)")).groupBy("tree")
            .applyInPandas(deal, "_key string, _n int, shard int"))


def _join_dealt(spots: DataFrame, dealt: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``copy`` and ``shard`` to the rows of ``spots`` whose block is in ``dealt``, once for every draw.

    The shards of a size class of a source become one array with a place for
    each hash range, so their size doesn't follow the number of documents.  Such
    arrays are broadcast, and whole texts stay where they are.  Only where
    sources are so many that the arrays get too large are rows shuffled instead.
    """
    lists = dealt.select("_key", "_class", "copy").distinct().join(slots, "_key")
    if (lists.agg(F.sum("_slots")).first()[0] or 0) > BROADCAST_SLOTS:
        return spots.join(dealt, ["_key", "_class", "_slot"])

    def by_slot(rows: pd.DataFrame) -> pd.DataFrame:
        shards = np.full(int(rows["_slot"].max()) + 1, -1, np.int32)
        shards[rows["_slot"]] = rows["shard"]
        return rows[["_key", "_class", "copy"]].head(1).assign(_shards=[shards])

    arrays = dealt.groupBy("_key", "_class", "copy").applyInPandas(by_slot, "_key string, _class int, copy int, _shards array<int>")
    return (spots.join(F.broadcast(arrays), ["_key", "_class"])
            .withColumn("shard", F.get("_shards", "_slot")).where("shard >= 0").drop("_shards"))


def mix_sources(docs: DataFrame, targets: DataFrame, shards: int | None = None, seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs`` repeated or left out so that each source meets its target.

    ``docs`` has ``doc_id``, ``source`` and ``size``, ``targets`` comes from
    ``source_targets``.  A source whose target exceeds its size repeats all its
    documents; the rest of the target is met by part of them.  Adds ``copy``
    (from 1), ``shard`` and ``place``, which orders a shard at random.  The number
    of shards follows the size of the mix unless ``shards`` sets it.  Runs over
    the same rows with the same ``seed`` agree.  Rows that share a ``doc_id``
    are taken together; texts without words are taken as often as whole passes
    go.  Columns of ``docs`` that have a result's name are replaced.
    """
    docs = docs.drop("copy", "shard", "place")
    key = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    if shards is None:
        shards = max(SHARDS, math.ceil((targets.agg(F.sum("target")).first()[0] or 0) / SHARD_WORDS))
    plan = targets.where("source_size > 0").select(
        key("source").alias("_key"), "target", "source_size", F.floor(F.col("target") / F.col("source_size") + 1e-9).cast("int").alias("_full"),
        F.greatest(F.lit(SLOTS), F.ceil(F.col("source_size") / SLOT_WORDS)).alias("_slots"))
    spots = join_summary(docs.select(F.struct("*").alias("_row"), key("source").alias("_key")), plan.select("_key", "_slots"), ["_key"]).select(
        "_row", "_key", F.floor(F.log2(F.col("_row.size") + 1)).cast("int").alias("_class"),
        F.expr(f"cast(pmod(xxhash64({seed}, _row.doc_id), _slots) as int)").alias("_slot"))

    def choose(slots: pd.DataFrame) -> pd.DataFrame:
        full = int(slots["_full"].iloc[0])
        more = choose_blocks(slots[slots["words"] > 0], slots["target"].iloc[0] - full * slots["source_size"].iloc[0]).index
        return slots[["_key", "_class", "_slot"]].assign(copies=full + slots.index.isin(more))

    # A source comes together here as sums of its blocks, however many documents it has.
    blocks = written(spots.groupBy("_key", "_class", "_slot").agg(F.sum("_row.size").alias("words"))
                     .join(plan.drop("_slots"), "_key").groupBy("_key")
                     .applyInPandas(choose, "_key string, _class int, _slot int, copies int").where("copies > 0")
                     .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies"), "drawn-blocks")
    permuted = Window.partitionBy("_key").orderBy(F.xxhash64(F.lit(seed + 1), "_class", "_slot", "copy"), "_class", "_slot", "copy")
    quotas = blocks.groupBy("_key").agg(F.count("*").alias("blocks"))
    # Rows of dealt blocks compress so well that Spark takes them for a small table; they are not.
    dealt = _dealt(quotas, shards, seed).hint("merge")
    drawn = blocks.withColumn("_n", F.row_number().over(permuted)).join(dealt, ["_key", "_n"]).drop("_n")
    return _join_dealt(spots, written(drawn, "dealt-blocks"), plan.select("_key", "_slots")).select(
        "_row.*", "copy", "shard", F.xxhash64(F.lit(seed + 2), "_row.doc_id", "copy").alias("place"))


def shuffled_shards(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` shard by shard, each shard in its own random order."""
    return mixed.repartition("shard").sortWithinPartitions("shard", "place")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all documents takes, and where its first copy stands.

    ``shard`` and ``position`` (from 1) are those of the shuffled mix, or null for a document left out.
    """
    docs = written(with_sizes(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "size"), "sizes")
    targets = source_targets(docs)
    order = Window.partitionBy("shard").orderBy("place", "doc_id", "copy")
    copies = (shuffled_shards(mix_sources(docs, targets)).withColumn("position", F.row_number().over(order)).groupBy("doc_id")
              .agg(F.max("copy").alias("copies"), F.min(F.struct("copy", "shard", "position")).alias("first")))
    named = join_summary(docs.withColumn("_of", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), targets.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_of"), "source_size", "target"), ["_of"])
    return (named.join(copies, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"), "first.shard", "first.position"))
