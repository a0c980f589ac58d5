import re
import zlib
from collections import Counter, defaultdict

import pytest

from isobar.llm.spelling import counted_words, neighbours, spelling_variants, word_forms
from isobar.sources.tables import read_table

from .rows import documents, odd_texts
from .test_near_duplicates import LOWER

RUN = re.compile("[A-Za-zÀ-ÿ]+")
FIELDS = "form", "root", "n", "n_near", "form_n"


def plain_counts(texts, shortest=6, fewest=5, slip=199):
    """Word counts, one word at a time."""
    docs = {}
    for i, t in texts:
        if i is not None:
            docs[i] = max(docs.get(i, ""), t or "")
    total = Counter()
    for i, t in docs.items():
        for run in RUN.findall(t):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            if slip and h % slip == 0:
                k = h % len(run)
                run = run[:k] + run[k + 1 :]
            total[run] += 1
    return {w: n for w, n in total.items() if len(w) >= shortest and n >= fewest}


def near_words(words):
    """Pairs one edit apart, through every way to leave out or mask a letter."""
    near, masked = defaultdict(set), defaultdict(set)
    for w in words:
        for k in range(len(w)):
            shorter = w[:k] + w[k + 1 :]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
            masked[w[:k], w[k + 1 :]].add(w)
    for group in masked.values():
        for w in group:
            near[w] |= group - {w}
    return near


def plain_forms(counts, times=5):
    near = near_words(counts)
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= times * n else None
    result = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, n, len(near[w]), form[w] and counts[form[w]])
    return result


def as_dict(result):
    rows = result.collect()
    found = {r.word: tuple(r[f] for f in FIELDS) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    expected = plain_forms(plain_counts([tuple(r) for r in rows]))
    assert as_dict(word_forms(spark, tables)) == expected
    assert any(v[0] for v in expected.values())


def test_odd_texts(spark):
    texts = odd_texts() + [(100 + i, "Straße straße STRASSE, grüßen grußen×÷ 😀".encode(
        "utf-16", "surrogatepass").decode("utf-16")) for i in range(400)] + [(600 + i, "grossen groessen") for i in range(50)]
    docs = documents(spark, texts).selectExpr("*", "1 as word", "2 as n")
    assert as_dict(spelling_variants(counted_words(docs))) == plain_forms(plain_counts(texts))


def test_chains_ties_and_short_words(spark):
    counts = {"a": 1, "b": 1, "": 3, "ab": 5, "abc": 25, "abcd": 125, "abcde": 625, "xbcde": 625, "aabcde": 3, "aaaa": 7, "aaa": 35,
              "aaaaa": 2, "aba": 4, "bab": 4, "banana": 9, "bananana": 9, "banaana": 1, "long" * 3000: 5, "long" * 2999 + "lon": 30}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert as_dict(spelling_variants(words)) == plain_forms(counts)


def test_every_pair_of_short_words_is_found(spark):
    words = {f"{a}{b}{c}{d}".strip("-") for a in "abc" for b in "ab-" for c in "abc" for d in "ab-"}
    words = {w.replace("-", "") for w in words}
    found = [tuple(r) for r in neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(w, o) for w, others in near_words(words).items() for o in others}


def test_no_words(spark):
    assert spelling_variants(counted_words(documents(spark, [(1, None), (2, "")]))).count() == 0
