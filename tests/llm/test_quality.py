import re

import numpy as np
import pytest

from isobar.llm.quality import LineField, document_quality, fit_line_field, grade_documents, line_features
from isobar.llm.words import text_bytes
from isobar.sources.tables import read_table

from .rows import documents, odd_texts, prose, words


def counted(text):
    """Word, character, symbol, repeated-line and repeated-window counts, straight from their definitions."""
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    seen, twice = set(), set()
    for x in windows:
        (twice if x in seen else seen).add(x)
    covered = {i + k for i, x in enumerate(windows) if x in twice for k in range(3)}
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), failed)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def assert_counts(graded, texts):
    got = sorted((str(r.doc_id), *[r[c] for c in COUNTS]) for r in graded)
    assert got == sorted((str(i), *counted(t)) for i, t in texts)
    assert not any(r.kept for r in graded if r.base_failed)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_of_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = [(r.doc_id, r.text) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    graded = document_quality(spark, tables).collect()
    assert_counts(graded, texts)
    labels = {r.doc_id: r.quality for r in read_table(spark, tables, "labels").collect()}
    judged = [(labels[r.doc_id], r.kept) for r in graded if labels.get(r.doc_id) is not None and not r.base_failed]
    good = [kept for q, kept in judged if q == 1]
    assert np.mean(good) > 0.95


def test_odd_rows_and_clashing_columns(spark):
    texts = odd_texts() + [(20, "menu | home\n" * 40), (21, "a $ b\na $ b\n\n\nc")]
    docs = documents(spark, texts).selectExpr("*", "1 as kept", "'x' as n_words", "2 as _other")
    graded = grade_documents(docs, LineField())
    assert_counts(graded.collect(), texts)
    assert "_other" in graded.columns and graded.columns.count("kept") == 1


def test_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert grade_documents(docs, fit_line_field(docs, labels)).count() == 0


def test_viterbi_finds_the_best_of_all_label_sequences():
    rng = np.random.default_rng(3)
    for _ in range(50):
        field = LineField(rng.normal(size=10), rng.normal(size=(2, 2)))
        lines = rng.normal(size=(6, 10))
        emit = lines @ field.weights

        def score(labels):
            return sum(e for e, y in zip(emit, labels) if y) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))

        best = max((tuple(map(int, f"{i:06b}")) for i in range(64)), key=score)
        assert tuple(field.decode(lines)) == best


def test_field_learns_boilerplate_lines(spark):
    plain = [(i, "\n".join(" ".join(prose(100 * i + k, 12)) for k in range(8))) for i in range(40)]
    junk = [(i, "\n".join(f"CLICK {w} >> | HOME | {w} $$$ !!! {k}" for k, w in enumerate(prose(i, 20)))) for i in range(40, 80)]
    docs = documents(spark, plain + junk)
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int")
    graded = {r.doc_id: r for r in grade_documents(docs, fit_line_field(docs, labels)).collect()}
    assert all(graded[i].kept == (i < 40) for i in range(80))


def test_lines_of_joined_texts_get_their_own_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = read_table(spark, tables, "documents").join(read_table(spark, tables, "labels"), "doc_id").where(
        "quality is not null").orderBy("doc_id").select("text", "quality").collect()
    texts = [(line_features(text_bytes(r.text))[0], r.quality) for r in rows]
    texts = [(lines, quality) for lines, quality in texts if len(lines)]
    fit, held = texts[::2], texts[1::2]
    field = LineField().fit([lines for lines, _ in fit], [1 - quality for _, quality in fit])
    good, bad = ([lines for lines, quality in held if quality == q] for q in (1, 0))
    right = total = 0
    for i, (a, b) in enumerate(zip(good, bad)):
        first, second = ((a, 0), (b, 1))[:: 1 if i % 2 else -1]
        labels = field.decode(np.concatenate([first[0], second[0]]))
        right += (labels == np.repeat([first[1], second[1]], [len(first[0]), len(second[0])])).sum()
        total += len(labels)
    assert right > 0.9 * total > 1000


def test_a_boilerplate_footer_leaves_a_page_its_content(spark):
    plain = {i: [" ".join(prose(100 * i + k, 12)) for k in range(8)] for i in range(40)}
    junk = {i: [f"CLICK {w} >> | HOME | {w} $$$ !!! {k}" for k, w in enumerate(prose(i, 20))] for i in range(40, 80)}
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int")
    field = fit_line_field(documents(spark, [(i, "\n".join(t)) for i, t in {**plain, **junk}.items()]), labels)
    pages = [(i, "\n".join(plain[i] + junk[i + 40][:5])) for i in range(40)]
    for row in grade_documents(documents(spark, pages), field).collect():
        assert row.kept and row.content_words == 96
