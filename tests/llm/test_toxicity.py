import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.llm.toxicity import ToxicityModel, document_toxicity, fit_toxicity, score_toxicity, tokens
from isobar.sources.tables import read_table

from .rows import documents, odd_texts, prose


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic")
    rows = document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    toxic, calm = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    ranked = np.mean([(a > b) + 0.5 * (a == b) for a in toxic for b in calm])
    assert ranked > 0.9
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9


def test_every_row_of_odd_tables_is_scored(spark, odd):
    rows = document_toxicity(spark, odd)
    assert rows.count() == read_table(spark, odd, "documents").count()
    assert rows.where("score is null or score < 0 or score > 1 or predicted != int(score >= 0.3)").count() == 0


def test_segments_are_the_maximal_ones():
    rng = np.random.default_rng(2)
    model = ToxicityModel({str(i).encode(): float(s) for i, s in enumerate(rng.normal(size=20))}, drift=0.0)
    for _ in range(100):
        words = [str(i).encode() for i in rng.integers(0, 20, 25)]
        scores = [model.scores[w] for w in words]

        def split(a, b):
            """The best segment of a range, then those of what lies left and right of it."""
            total = np.r_[0, np.cumsum(scores[a:b])]
            best = max(((total[j] - total[i], -(j - i), i, j) for i in range(b - a) for j in range(i + 1, b - a + 1)), default=(0,))
            if best[0] <= 0:
                return []
            return [*split(a, a + best[2]), (a + best[2], a + best[3]), *split(a + best[3], b)]

        assert [(a, b) for a, b, _ in model.segments(words)] == split(0, len(words))


def test_segments_of_a_long_harmless_text_take_linear_time():
    # Every mild word starts a segment that undercuts all earlier ones.
    model = ToxicityModel({b"mild": 1.0, b"calm": -2.0}, drift=0.0)
    start = time.process_time()
    assert len(model.segments([b"calm", b"mild"] * 300_000)) == 300_000
    assert time.process_time() - start < 60


def test_toxic_passage_is_found_in_a_long_text(spark):
    # The insults are invented words.
    rude = ["grubfoot", "snarlbag", "mudwit", "crankle", "dolthead", "vilejaw"]
    rng = np.random.default_rng(1)
    texts = []
    for i in range(200):
        text = prose(i, 120, 400)
        if i % 4 == 0:
            text[50:50] = rng.choice(rude, 8).tolist()
        texts.append((i, " ".join(text)))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(150)], "doc_id long, quality int, toxic int")
    model = fit_toxicity(docs, labels)
    scored = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all(scored[i].predicted == int(i % 4 == 0) for i in range(200))
    long = prose(999, 9000, 400)
    long[7000:7000] = rude * 2
    (row,) = score_toxicity(documents(spark, [(1, " ".join(long))]), model).collect()
    assert row.predicted == 1 and any(p.start <= 7002 and p.end >= 7010 for p in row.passages)


def test_calibration_counts_every_passage_of_a_long_text(spark):
    # The insults are invented words; one long text full of them is labelled harmless.
    rude, texts, labels = ["grubfoot", "snarlbag", "mudwit"], [], []
    for i in range(120):
        passages = 60 + i if i % 12 == 1 else i % 2
        parts = [prose(1000 * i + k, 200, 400) + rude * min(passages, 1) for k in range(max(passages, 1))]
        texts.append((i, " ".join(w for part in parts for w in part)))
        labels.append((i, 1, int(i % 2 and i != 109)))
    model = fit_toxicity(documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    expected = sum(model.probability(model.evidence(tokens(t.encode()))) for _, t in texts)
    assert expected == pytest.approx(sum(t for *_, t in labels), abs=0.01)


@pytest.mark.parametrize("labelled", [[], [(4, 1, 1)], [(4, None, None), (None, 1, 1)]])
def test_odd_rows_and_missing_labels(spark, labelled):
    docs = documents(spark, odd_texts()).selectExpr("*", "1 as score", "'x' as toxic")
    labels = spark.createDataFrame(labelled, "doc_id long, quality int, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    assert scored.where(F.col("score").between(0, 1)).count() == docs.count()
    assert score_toxicity(documents(spark, []), ToxicityModel()).count() == 0
