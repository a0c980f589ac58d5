"""Near-duplicate documents by a MinHash LSH forest, with exact links.

Every distinct shingle set gets a MinHash signature.  The forest sorts all
signatures in several orders, each starting at other hash values.  Neighbours in
an order that share at least ``DEPTH`` leading values are candidates; where a
region is crowded, its sorted neighbours share longer prefixes, so the depth
adapts to the region.  Candidates whose signatures agree well form clusters, and
within clusters the full shingle sets decide which documents are linked.  A few
orders come first; the others only look for candidates that are still apart, so
a large group does not return the same edges from every order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.components import connected_components
from isobar.llm.documents import keyed_texts, written
from isobar.llm.words import WordHashes, scramble, text_bytes
from isobar.sources.tables import read_table

HASHES = 66  # hash functions of a signature
DEPTH = 3  # leading values that candidates share: HASHES / DEPTH orders
FIRST = 3  # orders that are searched before the others
AGREEMENT = 0.55  # share of equal signature values at which candidates join a cluster
REGION = 512  # neighbours of one region looked at together
BLOCK = 512  # documents of one cluster compared together

FILTER_BITS = 1 << 26  # a broadcast filter of 8 MB at most, whatever the number of documents

GROUPS = "array<struct<kind: int, i: int, j: int>>"


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = scramble(out + hashes[k : k + len(out)] + np.uint64(size))
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a non-empty set."""
    seeds = scramble(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    low = (shingles >> np.uint64(32)) ^ shingles
    return np.array([int(((low * s) >> np.uint64(32)).min()) for s in seeds], np.uint32)


def _joined(near: np.ndarray) -> np.ndarray:
    """For a symmetric relation with true diagonal, the first member of each row's connected group."""
    label = near.argmax(1)
    while True:
        nxt = np.where(near, label[None, :], len(label)).min(1)
        nxt = nxt[nxt]
        if (nxt == label).all():
            return label
        label = nxt


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(known.of(text_bytes(text).lower().split()), size)
                filled = len(shingles) > 0
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()) if filled else None,
                             signature(shingles).tobytes() if filled else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "signature"])

    return docs.mapInPandas(build, "doc_id long, n_shingles long, digest binary, signature binary")


def forest_candidates(signatures: DataFrame, orders: range) -> DataFrame:
    """Edges (``a``, ``b``) between the labels of forest neighbours whose signatures agree well.

    ``signatures`` has ``label`` and ``signature``; ``orders`` are the first
    hash values of the sorted orders to search.  Within a region the edges only
    span each connected group, so their number never exceeds the rows.
    """

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sig = np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(-1, HASHES)
            short = (sig ^ (sig >> np.uint32(16))).astype(np.uint8)
            for first in orders:
                key = np.full(len(sig), first, np.uint64)
                for k in range(DEPTH):
                    key = scramble(key + sig[:, first + k])
                path = np.ascontiguousarray(np.roll(short, -first, axis=1))
                yield pd.DataFrame({"region": key.view(np.int64), "path": [r.tobytes() for r in path],
                                    "label": batch["label"].to_numpy()})

    def compare(ids: np.ndarray, paths: np.ndarray) -> Iterator[pd.DataFrame]:
        for start in range(0, max(1, len(ids) - REGION // 2), REGION // 2):
            who, p = ids[start : start + REGION], paths[start : start + REGION]
            near = np.zeros((len(who), len(who)), np.uint8)
            for column in p.T:
                near += column[:, None] == column[None, :]
            other = who[_joined(near >= AGREEMENT * HASHES)]
            apart = other != who
            if apart.any():
                yield pd.DataFrame({"a": other[apart], "b": who[apart]}).drop_duplicates()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keep = None
        for batch in batches:
            rows = batch if keep is None else pd.concat([keep, batch], ignore_index=True)
            region, ids = rows["region"].to_numpy(), rows["label"].to_numpy()
            starts = np.r_[np.flatnonzero(np.r_[True, region[1:] != region[:-1]]), len(region)]
            # The last region may go on in the next batch; of a long one, half a window is carried over.
            last = starts[-2]
            crowded = len(region) - last > 4 * REGION
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1 and (a != last or crowded):
                    yield from compare(ids[a:b], _matrix(rows["path"].iloc[a:b]))
            keep = rows.iloc[-(REGION // 2) :] if crowded else rows.iloc[last:]
        if keep is not None and len(keep) > 1:
            yield from compare(keep["label"].to_numpy(), _matrix(keep["path"]))

    # Ranges of the sorted order, so that a crowded region spreads over tasks.
    planted = signatures.select("label", "signature").mapInPandas(plant, "region long, path binary, label long")
    return (planted.repartitionByRange("region", "path").sortWithinPartitions("region", "path")
            .mapInPandas(scan, "a long, b long").distinct())


def forest_clusters(signatures: DataFrame) -> DataFrame:
    """``doc_id`` and ``cluster`` of every document that has a candidate; ``signatures`` has ``doc_id`` and ``signature``."""
    orders = range(0, HASHES, DEPTH)
    near = connected_components(forest_candidates(signatures.withColumnRenamed("doc_id", "label"), orders[:FIRST]))
    named = written(signatures.join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "signature", F.coalesce("component", "doc_id").alias("label"),
        F.col("component").isNotNull().alias("met")), "labelled-signatures")
    far = connected_components(forest_candidates(named, orders[FIRST:])).withColumnRenamed("node", "label")
    return written(named.select("doc_id", "label", "met").join(far, "label", "left").where("met or component is not null")
                   .select("doc_id", F.coalesce("component", "label").alias("cluster")), "clusters")


def _matrix(paths: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(paths), np.uint8).reshape(-1, HASHES)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected with by links of Jaccard similarity ``percent`` % or more."""
    n, lengths = len(sets), np.array([len(s) for s in sets], np.int64)
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), lengths)
    shared = np.bincount(column, minlength=len(tokens)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column, common, width = row[order], column[order], np.zeros((n, n)), 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((n, width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = lengths[:, None] + lengths[None, :] - common
    return _joined((100 * common >= percent * union) | np.eye(n, dtype=bool))


def likely_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    The ids are marked in a bit map of fixed size, so that a join with ``ids``
    need not shuffle the texts of all documents.  The more ids there are, the
    more other rows pass; none that belongs is ever lost.
    """
    place = f"pmod(xxhash64(doc_id), {FILTER_BITS})"
    marked = (ids.selectExpr(f"{place} as place").groupBy(F.expr("place div 32768 as page"))
              .agg(F.bitmap_construct_agg(F.expr("place % 32768")).alias("bits")))
    byte = f"cast(conv(hex(substring(bits, cast({place} % 32768 div 8 as int) + 1, 1)), 16, 10) as int)"
    return docs.join(F.broadcast(marked), F.expr(
        f"{place} div 32768 = page and getbit({byte}, cast({place} % 8 as int)) = 1"), "left_semi")


def _links_within(docs: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that connect the linked documents of each group.

    ``placed`` names the groups of a document: ``doc_id``, ``cluster`` and
    ``groups``, an array of (``kind``, ``i``, ``j``) structs.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            sets = [shingle_set(known.of(text_bytes(t).lower().split()), size).tobytes() for t in batch["text"]]
            yield batch.drop(columns="text").assign(shingles=sets)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        to = linked_groups([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        other = to != np.arange(len(to))
        return pd.DataFrame({"a": ids[to[other]], "b": ids[other]})

    members = likely_members(docs, placed).join(placed, "doc_id").select("cluster", F.to_json("groups").alias("groups"), "doc_id", "text")
    return (members.mapInPandas(gather, "cluster long, groups string, doc_id long, shingles binary")
            .withColumn("group", F.explode(F.from_json("groups", GROUPS)))
            .select("cluster", "group.*", "doc_id", "shingles")
            .groupBy("cluster", "kind", "i", "j").applyInPandas(link, "a long, b long"))


def _verified_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that connect exactly the linked documents of each cluster (``doc_id``, ``cluster``).

    A cluster of over ``BLOCK`` documents is dealt into blocks twice, by two
    hashes, which connects nearly all of a group of copies in linear time.
    Whatever is not yet part of its cluster's largest group is then compared
    with every other document of the cluster, block by block.
    """
    counts = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = written(clusters.join(counts, "cluster"), "placed")
    deal = "struct({0} as kind, cast(pmod(xxhash64(doc_id, {0}), blocks) as int) as i, 0 as j)"
    dealt = placed.select("doc_id", "cluster", F.expr(
        f"if(blocks = 1, array({deal.format(0)}), array({deal.format(0)}, {deal.format(1)}))").alias("groups"))
    links = written(_links_within(docs, dealt, size, percent), "links")
    large = placed.where("blocks > 1")
    if large.limit(1).count() == 0:
        return links

    grouped = connected_components(links).withColumnRenamed("node", "doc_id")
    large = written(large.join(grouped, "doc_id", "left")
                    .select("doc_id", "cluster", F.coalesce("component", "doc_id").alias("part")), "large-clusters")
    parts = large.groupBy("cluster", "part").agg(F.count("*").alias("n"))
    apart = (parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.max(F.struct("n", "part")).alias("most"))
             .where("n > most.n").select("cluster", F.col("most.part").alias("main"), F.expr(
                 f"cast(ceil(most.n / {BLOCK}) as int)").alias("mains"), F.expr(
                 f"cast(ceil((n - most.n) / {BLOCK}) as int)").alias("others")))
    block = "cast(pmod(xxhash64(doc_id), {}) as int)"
    # Kind 2: a block of the largest group with a block of the others.  Kind 3: two blocks of the others.
    rest = large.join(apart, "cluster").select("doc_id", "cluster", F.expr(f"""if(part = main,
        transform(sequence(0, others - 1), o -> struct(2 as kind, {block.format("mains")} as i, o as j)),
        concat(transform(sequence(0, mains - 1), m -> struct(2 as kind, m as i, {block.format("others")} as j)),
               transform(sequence(0, others - 1), o -> struct(3 as kind, least(o, {block.format("others")}) as i,
                                                              greatest(o, {block.format("others")}) as j))))""").alias("groups"))
    return links.unionByName(written(_links_within(docs, rest, size, percent), "further-links"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are connected by links of high Jaccard similarity.

    A document's set holds its distinct runs of ``shingle_words`` words, in
    lower case (ASCII letters); two documents are linked when their sets have a
    similarity of ``percent`` % or more.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``kept`` (whether the
    document is that one).  Texts that are missing or have no word are linked
    with nothing.  Rows that share a ``doc_id`` count as one document, with the
    greatest of their texts; rows without one are left out.
    """
    docs = keyed_texts(docs)
    prints = written(_fingerprints(docs, shingle_words), "fingerprints")
    classes = written(prints.where("digest is not null").groupBy("digest")
                      .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")), "classes")
    clusters = forest_clusters(classes.select("doc_id", "signature"))
    links = _verified_links(docs, clusters, shingle_words, percent)
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    firsts = classes.select("digest", F.col("doc_id").alias("first_id"))
    named = firsts.join(groups, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("group_id"))
    return (prints.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by sets of 2-word shingles that are 80 % alike."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)
