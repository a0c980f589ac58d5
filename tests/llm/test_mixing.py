import numpy as np
import pytest

from isobar.llm import mixing
from isobar.llm.mixing import mix_sources, mixed_documents, shuffled_shards, source_targets, split_quotas, with_sizes
from isobar.sources.tables import read_table

from .rows import documents, odd_texts, prose, words


def target_words(sizes, weights, most=3.0):
    """Hand out the words in small steps by weight, to every source that is not full yet."""
    low, high = 0.0, 1e15
    for _ in range(200):
        rate = (low + high) / 2
        given = np.minimum(most * sizes, rate * weights)
        low, high = (rate, high) if given.sum() < sizes.sum() else (low, rate)
    return given


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text").collect()
    sizes = {}
    for r in docs:
        sizes[r.source] = sizes.get(r.source, 0) + len(words(r.text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, target_words(np.array([sizes[s] for s in order], float),
                                           np.resize([1.0, 2.0, 3.0], len(order)))))
    rows = mixed_documents(spark, tables).collect()
    assert sorted((str(r.doc_id), r["size"]) for r in rows) == sorted((str(r.doc_id), len(words(r.text))) for r in docs)
    assert all(r.taken <= 3 * r["size"] for r in rows)
    assert {r.source_size for r in rows} <= set(sizes.values())
    if folder == "sf001":  # ids are unique there
        source, taken = {r.doc_id: r.source for r in docs}, dict.fromkeys(sizes, 0)
        for r in rows:
            assert r.target == pytest.approx(targets[source[r.doc_id]])
            taken[source[r.doc_id]] += r.taken
        longest = {s: max(len(words(r.text)) for r in docs if r.source == s) for s in sizes}
        for s in sizes:
            assert abs(taken[s] - targets[s]) <= max(0.02 * targets[s], longest[s])
    assert sorted(map(str, rows)) == sorted(map(str, mixed_documents(spark, tables).collect()))


def test_targets_stop_at_three_times_the_size(spark):
    rows = spark.createDataFrame([("a", 60), ("a", 40), ("b", 10), ("c", 1000), (None, 0)], "source string, size long")
    found = {r.source: (r.source_size, r.target) for r in source_targets(rows, (1.0, 5.0, 1.0, 9.0)).collect()}
    assert found == {"a": (100, 300.0), "b": (10, 30.0), "c": (1000, 780.0), None: (0, 0.0)}
    assert [r.target for r in source_targets(rows.where("size = 0")).collect()] == [0.0]


def test_tree_deals_every_block_once():
    blocks = np.array([1000, 30, 1, 0])
    quotas = split_quotas(blocks, 13, np.random.default_rng(5))
    assert quotas.shape == (13, 4) and (quotas.sum(0) == blocks).all()
    assert np.ptp(quotas.sum(1)) <= 1 + 13  # shards of nearly equal size


def test_odd_rows(spark):
    docs = (documents(spark, odd_texts()).union(documents(spark, [(60 + i, " ".join(prose(i, 20))) for i in range(50)], None))
            .union(documents(spark, [(200, ""), (201, None)], "empty")).selectExpr("*", "1 as shard", "'x' as target", "3 as block", "4 as _key",
                                                                                 "5 as words"))
    sized = with_sizes(docs)
    mixed = mix_sources(sized, source_targets(sized))
    rows = shuffled_shards(mixed).collect()
    assert rows and all(0 <= r.shard < 32 and 1 <= r.copy <= 3 for r in rows)
    assert {r.source for r in rows} == {"made/up", None}
    assert {(r.block, r._key, r.words, r.target) for r in rows} == {(3, 4, 5, "x")}


def test_shards_take_disjoint_blocks_of_exact_quotas(spark, monkeypatch):
    monkeypatch.setattr(mixing, "TREE_SOURCES", 2)
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('s', id % 7 div 2) as source", "100 + id % 50 as size")
    targets = source_targets(docs)
    rows = mix_sources(docs, targets, shards=9).collect()
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows)  # no document is drawn twice in one pass
    words = np.zeros(9)
    for r in rows:
        words[r.shard] += r["size"]
    assert 0.8 * words.mean() < words.min() and words.max() < 1.2 * words.mean()
    for t in targets.collect():
        assert sum(r["size"] for r in rows if r.source == t.source) == pytest.approx(t.target, abs=150)


def test_shards_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2000)
    docs = spark.range(3000).selectExpr("id as doc_id", "'s' as source", "100L as size")
    assert {r.shard for r in mix_sources(docs, source_targets(docs)).select("shard").distinct().collect()} == set(range(150))


def test_whole_texts_are_shuffled_once(spark, monkeypatch):
    docs = with_sizes(documents(spark, [(i, " ".join(prose(i, 5 + i % 60))) for i in range(400)], "a").union(
        documents(spark, [(i, " ".join(prose(i, 30))) for i in range(400, 500)], None)))
    targets = source_targets(docs)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        mixed = shuffled_shards(mix_sources(docs, targets))
        assert "SortMergeJoin" not in mixed._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(str, mixed.collect()))
        monkeypatch.setattr(mixing, "BROADCAST_SLOTS", 0)
        assert rows and rows == sorted(map(str, shuffled_shards(mix_sources(docs, targets)).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_empty_table(spark):
    sized = with_sizes(documents(spark, []))
    assert mix_sources(sized, source_targets(sized)).count() == 0
