import numpy as np
import pytest

from isobar.llm.components import connected_components
from isobar.llm.near_duplicates import document_groups, likely_members, near_duplicate_groups
from isobar.sources.tables import read_table

from .rows import documents, odd_texts, prose, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grouped(texts, size, percent=80):
    """Groups by comparing every pair of documents."""
    sets = {}
    for i, t in sorted(texts, key=lambda x: x[1] or ""):
        w = words((t or "").translate(LOWER))
        if i is not None:
            sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    ids = sorted(sets)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= percent * (len(x) + len(y) - common):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def as_dict(groups):
    rows = groups.collect()
    result = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    assert as_dict(document_groups(spark, tables)) == grouped([tuple(r) for r in rows], 2)


def edited(text, share, seed):
    rng = np.random.default_rng(seed)
    return [f"new{seed}x{i}" if rng.random() < share else w for i, w in enumerate(text)]


def test_odd_rows_and_near_copies(spark):
    texts = odd_texts()
    for group in range(30):
        base = prose(1000 + group, 40 + 20 * group)
        texts += [(100 + 10 * group + k, " ".join(edited(base, 0.015 * k, 10 * group + k))) for k in range(10)]
    docs = documents(spark, texts).selectExpr("*", "1 as component_id", "'x' as signature")
    assert as_dict(near_duplicate_groups(docs)) == grouped(texts, 5)


def test_a_large_group_spans_several_blocks(spark):
    base = prose(5, 120)
    texts = [(i, " ".join(edited(base, 0.02, i))) for i in range(700)]
    assert as_dict(near_duplicate_groups(documents(spark, texts), 2)) == grouped(texts, 2)


def test_a_crowded_region_loses_no_link(spark):
    # 5,000 texts share most words; only members of one family are alike enough to be linked.
    n, length = 5000, 200
    rng, place = np.random.default_rng(3), np.arange(length)
    families = [np.where(rng.random(length) < 0.16, 1000 + f * length + place, place) for f in range(1000)]
    texts = np.stack([np.where(rng.random(length) < 0.04, 10**7 + i * length + place, families[rng.integers(1000)])
                      for i in range(n)])
    # Every word has its own place, so the common words of two texts are the places where they agree.
    common = [(texts == text).sum(1) for text in texts]
    linked = [np.flatnonzero(100 * c >= 80 * (2 * length - c)) for c in common]
    first = np.full(n, -1)
    for i in range(n):
        reached = [i] if first[i] < 0 else []
        while reached:
            at = reached.pop()
            first[at] = i
            reached += [j for j in linked[at] if first[j] < 0]
    docs = documents(spark, [(i, " ".join(f"w{x}" for x in text)) for i, text in enumerate(texts)])
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 1).collect()}
    assert found == dict(enumerate(first.tolist()))


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_filter_keeps_all_members_and_few_others(spark):
    docs, ids = spark.range(-5000, 5000).toDF("doc_id"), spark.range(-5000, 5000, 7).toDF("doc_id")
    kept = {r.doc_id for r in likely_members(docs, ids).collect()}
    assert kept >= set(range(-5000, 5000, 7))
    assert len(kept) < 1500


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 300)]
    edges = spark.createDataFrame(chain[::-1] + star + star + [(5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 300)]}
