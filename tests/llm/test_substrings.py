import hashlib
from collections import Counter

import pytest

from isobar.llm.substrings import passage_dedup, remove_repeats
from isobar.sources.tables import read_table

from .rows import documents, odd_texts, prose, words


def without_repeats(texts, length):
    """Kept words per document, by counting every window of the corpus."""
    texts = {i: words(t) for i, t in sorted(texts, key=lambda x: x[1] or "") if i is not None}
    windows = Counter(tuple(w[i : i + length]) for w in texts.values() for i in range(len(w) - length + 1))
    kept = {}
    for doc_id, w in texts.items():
        gone = set()
        for i in range(len(w) - length + 1):
            if windows[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        kept[doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return kept


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    expected = {i: (n, gone, hashlib.sha256(text.encode()).hexdigest())
                for i, (n, gone, text) in without_repeats([tuple(r) for r in rows], 35).items()}
    result = passage_dedup(spark, tables).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in result} == expected
    assert len(result) == len(expected)


@pytest.mark.parametrize("length", [1, 5, 35])
def test_odd_rows(spark, length):
    shared, tail = prose(7, 60), prose(8, 50)
    texts = odd_texts() + [
        (30, " ".join(prose(9, 40) + shared + prose(10, 40))),
        (31, " ".join(shared + tail)),
        (32, " ".join(tail[:34] + ["other"])),  # one word short of a window
        (33, " ".join(shared[:34] + ["cut"] + shared[20:])),
        (34, " ".join(tail * 3)),  # repeats inside one document
        (35, "same " * 200),
    ]
    result = remove_repeats(documents(spark, texts).selectExpr("*", "1 as n_words", "'x' as runs"), length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in result} == without_repeats(texts, length)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
