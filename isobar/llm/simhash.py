"""Near-duplicate documents by SimHash: a binary trie of fingerprints joined with itself.

A trie holds the distinct fingerprints, one bit to a level.  Pairs of its nodes
are walked together from the root down: a pair splits into pairs of children,
differing bits add up, and a pair over its error budget is dropped with all that
lies below it.

Fingerprints within ``distance`` bits of each other are close in at least one of
``distance + 1`` tries, each starting at another segment of the bits: going
around the segments from the right one, the first s of them never differ in more
than s - 1 bits.  So every trie spends its budget segment by segment, and only
fingerprints that share their whole first segment ever meet.  That segment deals
the work out to tasks; where very many fingerprints share it, Spark walks the
upper levels of their subtree itself and deals out the smaller node pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.components import connected_components
from isobar.llm.documents import keyed_texts, written
from isobar.llm.words import text_bytes
from isobar.sources.tables import read_table

BITS = 64
SEED = 42  # of the hashes of shingles
LEAF = 4096  # most fingerprints of a node pair that one task walks
STEP = 4  # levels that Spark descends at once in crowded subtrees
WIDE = 1 << 20  # node pairs walked side by side in a task
PAIR = ["trie", "a", "b"]


def fingerprint(text: str | None, size: int = 3) -> int:
    """The SimHash of a text's runs of ``size`` words, in lower case (ASCII letters), repeats included.

    A shorter text counts as one run; one without words has fingerprint zero.
    """
    words = text_bytes(text).lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(size, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(text, size) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": codes.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(build, "doc_id long, code long")


def _budget(depth: int, distance: int) -> int:
    """Most bits in which fingerprints may differ ``depth`` levels below the root of a trie."""
    return (depth - 1) * (distance + 1) // BITS


def _united(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` names the first member of everyone's group; join the groups of ``a`` and ``b`` pairwise."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def walk_pairs(codes: np.ndarray, nodes: np.ndarray, distance: int) -> np.ndarray:
    """Walk pairs of trie nodes down together; return the first member of everyone's linked group.

    ``nodes`` has the columns start and end of one node and start and end of the
    other, as ranges of ``codes`` that are sorted and share their first segment.
    A node paired with itself finds the links inside it.
    """
    label = np.arange(len(codes))
    todo = [(BITS // (distance + 1), nodes, np.zeros(len(nodes), np.int8))]
    while todo:
        depth, pairs, errors = todo.pop()
        if len(pairs) > WIDE:
            todo += [(depth, pairs[WIDE:], errors[WIDE:]), (depth, pairs[:WIDE], errors[:WIDE])]
            continue
        a0, a1, b0, b1 = pairs.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            linked = np.bitwise_count(codes[a] ^ codes[b]) <= distance
            label = _united(label, a[linked], b[linked])
            a0, a1, b0, b1 = pairs[~single].T
            errors = errors[~single]
        if not len(a0):
            continue
        ones = np.r_[0, np.cumsum((codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # within one node, the two mixed pairs of children are the same
        children = np.concatenate([np.c_[a0, am, b0, bm], np.c_[am, a1, bm, b1], np.c_[a0, am, bm, b1],
                                   np.c_[am, a1, b0, bm][other]])
        errors = np.concatenate([errors, errors, errors + 1, errors[other] + 1]).astype(np.int8)
        alive = ((errors <= _budget(depth + 1, distance)) & (children[:, 0] < children[:, 1])
                 & (children[:, 2] < children[:, 3])
                 & ((children[:, 0] != children[:, 2]) | (children[:, 1] - children[:, 0] > 1)))
        todo.append((depth + 1, children[alive], errors[alive]))
    return label


def _walked(members: DataFrame, distance: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect what is linked across each node pair.

    ``members`` has the pair (``trie``, ``a``, ``b``), the ``side`` of a
    fingerprint in it (0: node ``a``, 1: node ``b``), its ``code`` and ``id``.
    """

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        place = rows[[*PAIR, "side"]].to_numpy()
        new = np.r_[True, (place[1:] != place[:-1]).any(1)]
        starts = np.flatnonzero(new)
        ends, side = np.r_[starts[1:], len(rows)], place[starts, 3]
        # Side 1 follows its side 0; a pair without side 1 is a node with itself.
        crossed = np.r_[side[1:] == 1, False]
        first, ids = side == 0, rows["id"].to_numpy()
        with_, until = np.where(crossed, np.roll(starts, -1), starts), np.where(crossed, np.roll(ends, -1), ends)
        nodes = np.c_[starts, ends, with_, until][first]
        to = walk_pairs(rows["code"].to_numpy().view(np.uint64), nodes, distance)
        moved = to != np.arange(len(to))
        return pd.DataFrame({"a": ids[to[moved]], "b": ids[moved]})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(rows):
                # The last pair may go on in the next batch.
                last = int((rows[PAIR] == rows[PAIR].iloc[-1]).all(axis=1).to_numpy().argmax())
                if last:
                    yield edges(rows.iloc[:last])
                held = rows.iloc[last:]
        if held is not None:
            yield edges(held)

    # A code's highest bit is its sign, so bits are flipped to sort as a trie does.
    return (members.repartition(*PAIR)
            .sortWithinPartitions(*PAIR, "side", F.col("code").bitwiseXOR(F.lit(-(1 << (BITS - 1)))))
            .mapInPandas(walk, "a long, b long"))


def _node(depth: int) -> F.Column:
    return F.shiftrightunsigned("code", BITS - depth) if depth < BITS else F.col("code")


def _crowded_members(points: DataFrame, crowded: DataFrame, distance: int) -> list[DataFrame]:
    """Members of node pairs of at most ``LEAF`` fingerprints, below the nodes (``trie``, ``node``) of ``crowded``."""
    depth = BITS // (distance + 1)
    points = written(points.join(crowded, ["trie", "node"], "left_semi").select("trie", "code", "id"), "crowded-nodes")
    pairs, members = crowded.select("trie", F.col("node").alias("a"), F.col("node").alias("b")), []
    while pairs.limit(1).count():
        depth = min(BITS, depth + STEP)
        children = points.groupBy("trie", _node(depth - STEP).alias("parent"), _node(depth).alias("node")).count()
        a, b = (children.select("trie", F.col("parent").alias(side), F.col("node").alias(f"{side}_next"),
                                F.col("count").alias(f"{side}_n")) for side in "ab")
        below = written(
            pairs.join(a, ["trie", "a"]).join(b, ["trie", "b"])
            .where((F.col("a") != F.col("b")) | (F.col("a_next") <= F.col("b_next")))
            .where(F.bit_count(F.col("a_next").bitwiseXOR(F.col("b_next"))) <= _budget(depth, distance))
            .select("trie", F.col("a_next").alias("a"), F.col("b_next").alias("b"),
                    F.expr("a_n + if(a_next = b_next, 0, b_n)").alias("n")), "node-pairs")
        pairs, small = below.where(F.col("n") > LEAF), below.where(F.col("n").between(2, LEAF))
        placed = points.withColumn("node", _node(depth))
        for side, kept in enumerate((small, small.where("a != b"))):
            members.append(placed.join(kept.withColumn("node", F.col("ab"[side])), ["trie", "node"])
                           .select(F.lit(depth).alias("depth"), *PAIR, F.lit(side).alias("side"), "code", "id"))
    return members


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints (``code``, distinct, with an ``id``) within ``distance`` bits."""
    segments = distance + 1
    if distance < 0 or BITS % segments:
        raise ValueError("distance must be 0, 1, 3, 7, 15, 31 or 63")
    width = BITS // segments
    turned = [F.struct(F.lit(s).alias("trie"), F.shiftleft("code", s * width).bitwiseOR(
        F.shiftrightunsigned("code", BITS - s * width) if s else F.lit(0)).alias("code")) for s in range(segments)]
    points = prints.select("id", F.explode(F.array(*turned)).alias("at")).select("id", "at.*").withColumn("node", _node(width))
    sizes = points.groupBy("trie", "node").count()
    crowded = written(sizes.where(F.col("count") > LEAF).select("trie", "node"), "crowded")
    if crowded.limit(1).count() == 0:
        shared = points.select("trie", F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).alias("side"), "code", "id")
        return _walked(shared, distance)
    calm = points.join(crowded, ["trie", "node"], "left_anti").select(
        "trie", F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).alias("side"), "code", "id")
    # Node pairs of different depths are walked apart, as their numbers may be equal.
    by_depth = [_walked(m0.unionByName(m1).drop("depth"), distance)
                for m0, m1 in (lambda m: zip(m[::2], m[1::2]))(_crowded_members(points, crowded, distance))]
    return reduce(DataFrame.unionByName, by_depth, _walked(calm, distance))


def similar_fingerprints(docs: DataFrame, size: int = 3, distance: int = 3) -> DataFrame:
    """Group documents connected by fingerprints that differ in at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` in the group.  Texts that are
    missing or have no word have fingerprint zero and are linked like any other.
    Rows that share a ``doc_id`` count as one document, with the greatest of
    their texts; rows without one are left out.
    """
    prints = written(_fingerprints(keyed_texts(docs), size), "fingerprints")
    classes = written(prints.groupBy("code").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes, distance)).withColumnRenamed("node", "id")
    named = classes.join(groups, "id", "left").select("code", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), BITS // 4, "0").alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word runs differ in at most 3 bits."""
    return similar_fingerprints(read_table(spark, tables_dir, "documents"))
