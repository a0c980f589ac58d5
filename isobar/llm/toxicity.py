"""Toxic passages: maximum-scoring segments of word log-odds, calibrated by extreme-value statistics.

Word scores are log-odds between toxic and other training texts, smoothed by a
Dirichlet prior taken from both.  One linear scan finds all maximal segments of
positive total score, wherever in a text they lie.  The best of them are judged
against the Gumbel distribution that harmless texts of the same length follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.words import text_bytes
from isobar.sources.tables import read_table

EDGE_MARKS = b".,;:!?\"'()[]*_"
EULER_GAMMA = 0.5772156649015329


def tokens(data: bytes) -> list[bytes]:
    """Words in lower case (ASCII letters) without punctuation at their ends."""
    return [w.strip(EDGE_MARKS) for w in data.lower().split()]


def forms(word: bytes) -> list[bytes]:
    """A word and its beginnings of 7 to 4 bytes (marked ``*``), which stand for its inflected forms."""
    return [word, *(word[:k] + b"*" for k in (7, 6, 5, 4) if len(word) > k)]


class WordScores(dict):
    """Scores by word: that of the longest form with a known score, or None.

    Remembers at most ``limit`` words at a time; results do not depend on it.
    """

    def __init__(self, scores: dict[bytes, float], limit: int = 400_000):
        super().__init__()
        self.scores, self.limit = scores, limit

    def __missing__(self, word: bytes) -> float | None:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = next((self.scores[f] for f in forms(word) if f in self.scores), None)
        return value


@dataclass
class ToxicityModel:
    """Word scores, the drift of all other words, and the calibration of segment scores."""

    scores: dict[bytes, float] = field(default_factory=dict)
    drift: float = 0.1
    location: float = 0.0
    scale: float = 1.0
    intercept: float = -3.0
    slope: float = 0.0
    cut: float = 0.3

    def __post_init__(self):
        self.known = WordScores(self.scores)

    def __reduce__(self):
        return ToxicityModel, (self.scores, self.drift, self.location, self.scale, self.intercept, self.slope, self.cut)

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal segments (start, end, score) of positive score, in linear time.

        Each candidate is merged leftwards while an earlier one begins at a
        lower running total and ends below its own end.
        """
        get, drift = self.known.__getitem__, self.drift
        found: list[tuple[int, int, float, float]] = []
        # Places in ``found`` with rising totals; a segment that a later one undercuts is never looked at again.
        rising: list[int] = []
        total, last = 0.0, -1
        for i, s in [(i, s) for i, s in enumerate(map(get, words)) if s is not None]:
            total -= drift * (i - last - 1)
            last = i
            before, total = total, total + s - drift
            if total <= before:
                continue
            start, left = i, before
            while True:
                while rising and found[rising[-1]][2] >= left:
                    rising.pop()
                if not rising or found[rising[-1]][3] >= total:
                    rising.append(len(found))
                    found.append((start, i + 1, left, total))
                    break
                j = rising.pop()
                start, left = found[j][0], found[j][2]
                del found[j:]
        return [(a, b, right - left) for a, b, left, right in found]

    def evidence(self, words: list[bytes]) -> float:
        """How far the best segments exceed what harmless text of this length reaches, in Gumbel scales.

        Every segment that is significant by itself adds its excess, so
        several toxic passages weigh more than one.
        """
        expected = self.location + self.scale * np.log(max(len(words), 1))
        excess = sorted(((s - expected) / self.scale for _, _, s in self.segments(words)), reverse=True)
        if not excess:
            return float(-expected / self.scale)
        return float(excess[0] + sum(x for x in excess[1:] if x > 0))

    def probability(self, evidence: float) -> float:
        """Calibrated probability that a text with this evidence is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * evidence, -40, 40))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 16_000, max_words: int = 50_000,
                 prior_texts: float = 20.0) -> ToxicityModel:
    """Learn word scores and calibration from labelled documents (``toxic`` 0 or 1).

    Uses at most ``max_docs`` labelled documents, in the order of a hash of
    their ids and each text once, and keeps the ``max_words`` words with the
    clearest log-odds.
    Without labelled documents of both kinds every text scores the same low value.
    """
    sample = (labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    chosen = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
              .dropDuplicates())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[bytes, int], int] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for word in {f for w in set(tokens(text_bytes(text))) for f in forms(w)}:
                    seen[word, toxic] = seen.get((word, toxic), 0) + 1
            yield pd.DataFrame({"word": [w for w, _ in seen], "toxic": [t for _, t in seen], "n": list(seen.values())})

    sizes = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    hits, rest = F.col("hits").cast("double"), F.col("rest").cast("double")
    counts = (chosen.mapInPandas(count, "word binary, toxic int, n long").groupBy("word")
              .agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("hits"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("rest")))
    prior = prior_texts * (hits + rest) / float(sum(sizes.values()))

    def odds(n: Column, total: int) -> Column:
        return F.log((n + prior + 0.01) / (total + prior_texts - n - prior + 0.01))

    delta = odds(hits, sizes[1]) - odds(rest, sizes[0])
    spread = F.sqrt(1 / (hits + prior + 0.01) + 1 / (rest + prior + 0.01))
    clear = (counts.select("word", delta.alias("score"), (delta / spread).alias("z"))
             .withColumn("score", F.col("score") * (1 - 1 / F.abs("z")))
             .where("abs(z) > 3 and abs(score) > 2.5 and length(word) > 0").orderBy(F.abs("z").desc(), "word").limit(max_words))
    model = ToxicityModel(scores={bytes(r.word): r.score for r in clear.collect()})

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = tokens(text_bytes(text))
                found.append((toxic, len(words), max((s for *_, s in model.segments(words)), default=0.0)))
            yield pd.DataFrame(found, columns=["toxic", "n", "best"])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"],
                                "evidence": [model.evidence(tokens(text_bytes(t))) for t in batch["text"]]})

    _fit_extremes(model, chosen.mapInPandas(best, "toxic int, n long, best double").collect())
    _fit_probability(model, chosen.mapInPandas(weigh, "toxic int, evidence double").collect())
    return model


def _fit_extremes(model: ToxicityModel, rows: list) -> None:
    """Fit the Gumbel distribution to the best segments of harmless texts."""
    lengths = np.log([max(r.n, 1) for r in rows])
    top = np.array([r.best for r in rows])
    calm = np.array([r.toxic == 0 for r in rows])
    scale = max(0.25, float(np.std(top[calm])) * np.sqrt(6) / np.pi)
    location = float(np.mean(top[calm] - scale * lengths[calm])) - EULER_GAMMA * scale
    model.location, model.scale = location, scale


def _fit_probability(model: ToxicityModel, rows: list) -> None:
    """Fit a logistic curve to the evidence of all texts."""
    x = np.array([r.evidence for r in rows])
    toxic = np.array([r.toxic for r in rows], float)
    # Texts of both kinds weigh by their true frequency; the penalty keeps separable data finite.
    mean, width = float(x.mean()), float(x.std()) or 1.0
    z, a, b = (x - mean) / width, float(np.log(toxic.mean() / (1 - toxic.mean()))), 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * z, -40, 40)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([np.sum(toxic - p), np.sum((toxic - p) * z) - 0.1 * b])
        curve = np.array([[np.sum(w), np.sum(w * z)], [np.sum(w * z), np.sum(w * z * z) + 0.1]])
        step = np.clip(np.linalg.solve(curve + 1e-6 * np.eye(2), gradient), -2, 2)
        a, b = a + step[0], b + step[1]
    model.slope, model.intercept = b / width, a - b * mean / width


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and the toxic ``passages`` to every row of ``docs``.

    Only ``text`` is looked at.  ``passages`` lists the significant segments
    as word positions (``start`` inclusive, ``end`` exclusive) with their
    scores.  A missing or empty text gets the score of a text without
    evidence.  Columns of ``docs`` that have a result's name are replaced.
    """
    fields = "score double, predicted int, passages array<struct<start: long, end: long, score: double>>"

    @F.pandas_udf(fields)
    def apply(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = tokens(text_bytes(text))
            p = model.probability(model.evidence(words))
            bar = model.location + model.scale * (np.log(max(len(words), 1)) + 3)
            found = [{"start": a, "end": b, "score": s} for a, b, s in model.segments(words) if s > bar]
            rows.append((p, int(p >= model.cut), found))
        return pd.DataFrame(rows, columns=["score", "predicted", "passages"])

    scored = docs.drop("score", "predicted", "passages").withColumn("_toxicity", apply("text"))
    return scored.select("*", "_toxicity.*").drop("_toxicity")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted",
                         F.size("passages").alias("n_passages"))
