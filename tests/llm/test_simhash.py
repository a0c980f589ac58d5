import random

import numpy as np
import pytest
import xxhash

from isobar.llm import simhash
from isobar.llm.simhash import fingerprint, fingerprint_groups, fingerprint_links, similar_fingerprints
from isobar.sources.tables import read_table

from .rows import documents, odd_texts, prose, words
from .test_near_duplicates import LOWER


def plain_fingerprint(text, size=3):
    """The fingerprint, bit by bit."""
    w = words((text or "").translate(LOWER))
    runs = [" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups_of(codes, distance=3):
    """``{id: smallest connected id}`` by comparing every pair of ``{id: code}``."""
    ids = np.array(sorted(codes))
    values = np.array([codes[i] for i in ids.tolist()], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    label = np.arange(len(ids))
    while True:
        new = np.where(near, label[None, :], len(ids)).min(1)
        if (new == label).all():
            return dict(zip(ids.tolist(), ids[label].tolist()))
        label = new


def as_dict(result):
    rows = result.collect()
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert len(found) == len(rows)
    return found


def expected(texts, size=3):
    codes = {}
    for i, t in sorted(texts, key=lambda x: x[1] or ""):
        if i is not None:
            codes[i] = plain_fingerprint(t, size)
    groups = groups_of(codes)
    return {i: (f"{codes[i]:016x}", groups[i]) for i in codes}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    assert as_dict(fingerprint_groups(spark, tables)) == expected([tuple(r) for r in rows])


def test_odd_rows_and_near_copies(spark):
    texts = odd_texts()
    for group in range(20):
        base = prose(50 + group, 400)
        for k in range(8):
            copy = list(base)
            copy[10 * k] = "changed"
            texts.append((100 + 10 * group + k, " ".join(copy)))
    docs = documents(spark, texts).selectExpr("*", "1 as code", "'x' as fingerprint", "2 as component")
    assert as_dict(similar_fingerprints(docs)) == expected(texts)


def test_long_texts_are_counted_in_parts():
    text = " ".join(prose(3, 70_000))
    assert fingerprint(text) == plain_fingerprint(text)


def test_empty_table(spark):
    assert similar_fingerprints(documents(spark, [])).count() == 0


def scattered(seed, near, far):
    """Codes in chains and balls of small changes, and others at random."""
    rng = random.Random(seed)
    codes = {rng.getrandbits(64) for _ in range(far)}
    for _ in range(near // 40):
        code = rng.getrandbits(64)
        for _ in range(40):
            code ^= sum(1 << rng.randrange(64) for _ in range(rng.choice((1, 2, 3, 4, 5))))
            codes.add(code & (1 << 64) - 1)
    return dict(enumerate(sorted(codes)))


def linked(spark, codes, distance):
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    edges = fingerprint_links(spark.createDataFrame(rows, "id long, code long"), distance).collect()
    near = {i: i for i in codes}

    def find(i):
        while near[i] != i:
            i = near[i]
        return i

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        near[high] = low
    return {i: find(i) for i in codes}


@pytest.mark.parametrize("distance", [0, 1, 3, 7])
def test_links_within_any_distance(spark, distance):
    codes = scattered(distance, 1200, 300)
    assert linked(spark, codes, distance) == groups_of(codes, distance)


def test_crowded_subtrees_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 12)
    rng = random.Random(8)
    # Everything shares three of its four segments in part, and one ball is far larger than a leaf.
    codes = {0xABCD_0000_1234_0000 ^ rng.getrandbits(6) << 16 ^ rng.getrandbits(6) for _ in range(500)}
    codes |= {(1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(64)}
    codes = dict(enumerate(sorted(codes)))
    assert linked(spark, codes, 3) == groups_of(codes)


def test_wide_walks_are_taken_in_parts(monkeypatch):
    codes = np.array(sorted({(1 << a) ^ (1 << b) for a in range(48) for b in range(48)} - {0}), np.uint64)
    whole = simhash.walk_pairs(codes, np.array([[0, len(codes), 0, len(codes)]]), 3)
    monkeypatch.setattr(simhash, "WIDE", 50)
    assert (simhash.walk_pairs(codes, np.array([[0, len(codes), 0, len(codes)]]), 3) == whole).all()
    assert (whole == 0).all()
