"""Document quality: counts per document, and line labels from a conditional random field.

A linear-chain conditional random field labels each line that has a word as
content or boilerplate; Viterbi decoding finds the best label sequence, and a
document is kept when enough of its words lie in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.words import WHITESPACE, WordHashes, text_bytes
from isobar.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
MARKS = b"!?"

LINE_FEATURES = ("bias", "upper", "symbols", "marks", "digits", "echo", "variety", "repeated", "short", "length")

COUNT_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _count(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def repeated_words(hashes: np.ndarray) -> int:
    """Words lying in a 3-word window that the text holds twice or more."""
    if len(hashes) < 4:
        return 0
    h = hashes * np.uint64(0x9E3779B97F4A7C15)
    key = (h[:-2] ^ (h[:-2] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key + h[1:-1]) * np.uint64(0x94D049BB133111EB)
    key ^= key >> np.uint64(32)
    key = (key + h[2:]) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for shift in range(3):
        covered[shift : shift + len(key)] |= twice
    return int(covered.sum())


def line_features(data: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Feature rows and word counts of the lines that have a word, and how many of them repeat an earlier line."""
    rows, weights, seen, repeats = [], [], set(), 0
    for line in data.split(b"\n"):
        words = line.split()
        n = len(words)
        if not n:
            continue
        repeated = line in seen
        repeats += repeated
        seen.add(line)
        letters = _count(line, LETTERS) or 1
        rows.append((
            1.0,
            _count(line, UPPER) / letters,
            min(2.0, _count(line, SYMBOLS) / n),
            min(2.0, _count(line, MARKS) / n),
            _count(line, DIGITS) / len(line),
            sum(map(eq, words, words[1:])) / n,
            len(set(words)) / n,
            float(repeated),
            float(n < 4),
            min(8.0, float(np.log(n))) / 8.0,
        ))
        weights.append(n)
    return np.array(rows, float).reshape(-1, len(LINE_FEATURES)), np.array(weights, np.int64), repeats


def joined_chains(texts: list[np.ndarray], labels: list[int], piece: int = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chains of lines, each a piece of a text of one label followed by one of the other.

    Returns features, which places hold a line, and labels.  Pieces have at most ``piece``
    lines; every piece is used, those of the rarer label more than once.
    """
    pieces = [[f[i : i + piece] for f, y in zip(texts, labels) if y == label for i in range(0, len(f), piece)]
              for label in (0, 1)]
    n = max(map(len, pieces)) if all(pieces) else 0
    x, real = np.zeros((n, 2 * piece, len(LINE_FEATURES))), np.zeros((n, 2 * piece), bool)
    y = np.zeros((n, 2 * piece), int)
    for i in range(n):
        at = 0
        for label in (i % 2, 1 - i % 2):
            lines = pieces[label][i % len(pieces[label])]
            x[i, at : at + len(lines)], real[i, at : at + len(lines)], y[i, at : at + len(lines)] = lines, True, label
            at += len(lines)
    return x, real, y


def _expected(emit: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 for each line, and expected label-to-label moves of each chain, by forward-backward passes."""
    forward, backward = np.zeros_like(emit), np.zeros_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(1, emit.shape[1]):
        nxt = np.logaddexp(forward[:, t - 1, 0, None] + moves[0], forward[:, t - 1, 1, None] + moves[1])
        forward[:, t] = np.where(real[:, t, None], nxt + emit[:, t], forward[:, t - 1])
    for t in range(emit.shape[1] - 2, -1, -1):
        after = emit[:, t + 1] + backward[:, t + 1]
        back = np.logaddexp(after[:, 0, None] + moves[:, 0], after[:, 1, None] + moves[:, 1])
        backward[:, t] = np.where(real[:, t + 1, None], back, 0.0)
    total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
    joint = np.exp(forward[:, :-1, :, None] + moves + (emit + backward)[:, 1:, None, :] - total[:, None, None, None])
    return (np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * real,
            (joint * real[:, 1:, None, None]).sum(1))


class LineField:
    """Two-label linear-chain field: per-line weights for "boilerplate", and label-to-label scores."""

    def __init__(self, weights: np.ndarray | None = None, moves: np.ndarray | None = None):
        self.weights = np.zeros(len(LINE_FEATURES)) if weights is None else weights
        self.moves = np.zeros((2, 2)) if moves is None else moves

    def fit(self, texts: list[np.ndarray], labels: list[int], steps: int = 100, rate: float = 0.15,
            penalty: float = 0.01) -> LineField:
        """Maximise the penalised conditional likelihood by forward-backward passes over all chains at once.

        ``labels`` are known for whole texts only (1: boilerplate), yet a page may mix both
        kinds of lines.  So the field is trained on chains that join a text of each kind,
        and learns where lines change as well as where they don't.  First every line
        carries its text's label.  Later the lines that the field itself would label
        otherwise count as unknown: it only has to explain the rest of the text.
        """
        if len(set(labels)) < 2:
            return self
        x, real, y = joined_chains(texts, labels)
        share = 1 / len(x) / real.sum(1)
        width = len(LINE_FEATURES)
        params, mean, square = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
        other = np.stack([y == 1, y == 0], axis=2) * -1e3  # rules out the label that a line doesn't have
        for step in range(1, steps + 1):
            emit = np.zeros((*real.shape, 2))
            emit[:, :, 1] = x @ params[:width]
            moves = params[width:].reshape(2, 2)
            free, free_moves = _expected(emit, moves, real)
            if step == steps // 2:
                other = other * (np.abs(y - free) < 0.5)[:, :, None]
            known, known_moves = _expected(emit + other, moves, real)
            gradient = np.concatenate([np.einsum("n,nt,ntf->f", share, known - free, x),
                                       np.einsum("n,nij->ij", share, known_moves - free_moves).ravel()]) - penalty * params / 10
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            params = params + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return LineField(params[:width], params[width:].reshape(2, 2))

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best label sequence (1: boilerplate) by the Viterbi recursion; ties go to content."""
        if not len(features):
            return np.zeros(0, int)
        (cc, cb), (bc, bb) = self.moves.tolist()
        scores = (features @ self.weights).tolist()
        content, boiler, back = 0.0, scores[0], []
        for s in scores[1:]:
            stay, leave = content + cc, boiler + bc
            enter, remain = content + cb, boiler + bb
            back.append((stay < leave, enter < remain))
            content, boiler = max(stay, leave), max(enter, remain) + s
        label = int(boiler > content)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1])


def fit_line_field(docs: DataFrame, labels: DataFrame, max_docs: int = 2000) -> LineField:
    """Fit the line labels to documents with a known quality (0: boilerplate).

    Trains on at most ``max_docs`` labelled documents, half of each quality,
    taken in the order of a hash of their ids.  Without documents of both
    qualities the field calls every line content.
    """
    ids = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)").distinct()
    part = lambda q: ids.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2)
    chosen = docs.select("doc_id", "text").join(F.broadcast(part(0).unionByName(part(1))), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [line_features(text_bytes(t))[0].astype("<f4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "lines": rows})

    rows = chosen.mapInPandas(features, "doc_id long, quality int, lines binary").collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, r.quality, bytes(r.lines)))
    chains = [np.frombuffer(r.lines, "<f4").reshape(-1, len(LINE_FEATURES)).astype(float) for r in rows]
    return LineField().fit(chains, [1 - r.quality for r in rows])


def grade_documents(docs: DataFrame, field: LineField, min_words: int = 50, max_repeat_share: float = 0.5,
                    min_content_share: float = 0.5) -> DataFrame:
    """Add quality counts and the decision ``kept`` to every row of ``docs`` (any columns beside ``text``).

    ``base_failed`` marks texts of fewer than ``min_words`` words or with over
    ``max_repeat_share`` of the words in repeated 3-word windows.  Other texts
    are kept when at least ``min_content_share`` of their words lie in lines
    that the field labels content.  A missing text counts as one without
    words.  Columns of ``docs`` that have a result's name are replaced.
    """
    field_weights, field_moves = field.weights, field.moves
    fields = (f"{COUNT_SCHEMA}, content_words long, base_failed boolean, kept boolean")
    names = [f.split()[0] for f in fields.split(", ")]

    @F.pandas_udf(fields)
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, model = WordHashes(), LineField(field_weights, field_moves)
        for texts in batches:
            rows = []
            for text in texts:
                data = text_bytes(text)
                features, weights, dup_lines = line_features(data)
                hashes = known.of(data.split())
                repeats, n = repeated_words(hashes), len(hashes)
                content = int(weights[model.decode(features) == 0].sum())
                failed = n < min_words or repeats > max_repeat_share * n
                chars = (len(text) if isinstance(text, str) else 0) - _count(data, WHITESPACE)
                rows.append((n, chars, _count(data, SYMBOLS), dup_lines, repeats, content, failed,
                             not failed and content >= min_content_share * n))
            yield pd.DataFrame(rows, columns=names)

    graded = docs.drop(*names).withColumn("_grade", grade("text"))
    return graded.select("*", "_grade.*").drop("_grade")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the keep decision for every document."""
    docs = read_table(spark, tables_dir, "documents")
    field = fit_line_field(docs, read_table(spark, tables_dir, "labels"))
    return grade_documents(docs.select("doc_id", "text"), field).drop("text")
