"""Removal of repeated passages by grouping content-defined blocks.

Every text is cut into blocks by content: each window of ``length`` words
belongs to the phrase of ``PHRASE`` words in it whose hash is smallest, and
neighbouring windows of one phrase form a block.  All blocks of the corpus are
grouped by their phrase and hash.  A block that recurs is repeated as a whole; in
the others, windows are compared one by one where they may recur in part.  Runs of
repeated windows that touch are then joined to factors.  Equal
passages cut the same blocks wherever they stand, so no repeated window is missed
and no two texts are ever compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.documents import keyed_texts, written
from isobar.llm.words import Windows, WordHashes, text_bytes
from isobar.sources.tables import read_table

PHRASE = 8

BLOCKS = "doc_id long, phrase long, block long, start int, windows int"


def cut_blocks(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrase hash, block hash, first window and number of windows of each block of one text."""
    n = len(hashes) - length + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    windows, span = Windows(hashes), min(PHRASE, length)
    at = np.arange(len(hashes) - span + 1)
    phrases = windows.between(at, at + span)
    choice = np.lib.stride_tricks.sliding_window_view(phrases, length - span + 1).argmin(1) + np.arange(n)
    start = np.flatnonzero(np.r_[True, choice[1:] != choice[:-1]])
    count = np.diff(np.r_[start, n])
    blocks = windows.between(start, start + count + length - 1)
    return phrases[choice[start]].view(np.int64), blocks.view(np.int64), start, count


def _text_blocks(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            parts, ids = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = cut_blocks(known.of(text_bytes(text).split()), length)
                parts.append(found)
                ids.append(np.full(len(found[0]), doc_id, np.int64))
            columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in zip(*parts)] or [[]] * 4
            yield pd.DataFrame(dict(zip(("doc_id", "phrase", "block", "start", "windows"),
                                        [np.concatenate(ids) if ids else [], *columns])))

    return docs.mapInPandas(cut, BLOCKS)


def repeated_windows(docs: DataFrame, length: int = 35) -> DataFrame:
    """Per document, the runs of windows of ``length`` words that also start anywhere else.

    Returns ``doc_id`` and ``runs``, an array of (first window, number of
    windows) structs.  ``docs`` must hold one row per ``doc_id``.
    """
    blocks = written(_text_blocks(docs, length), "text-blocks")

    # The index: phrases that stand in the corpus more than once, and whether all their blocks are equal.
    # It is written, like the other grouped tables below, so that a join with it can split a frequent phrase.
    index = written(blocks.groupBy("phrase").agg(F.count("*").alias("n"), F.min("block").alias("a"), F.max("block").alias("b"))
             .where("n > 1").select("phrase", (F.col("a") != F.col("b")).alias("mixed")), "phrase-index")
    met = written(blocks.join(index, "phrase"), "repeated-blocks")
    whole = met.where("not mixed").select("doc_id", F.struct("start", "windows").alias("run"))

    # Factor boundaries: blocks with an equal phrase that differ somewhere.  One copy of each is looked at.
    edges = (met.where("mixed").groupBy("phrase", "block")
             .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("at")))
    sought = (edges.select("at.doc_id", F.struct("phrase", "block", "at.start", "at.windows").alias("edge"))
              .groupBy("doc_id").agg(F.collect_list("edge").alias("edges")))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for text, edges in zip(batch["text"], batch["edges"]):
                windows = Windows(known.of(text_bytes(text).split()))
                phrase, block, start, count = (np.array([e[k] for e in edges], np.int64)
                                               for k in ("phrase", "block", "start", "windows"))
                row = np.repeat(np.arange(len(count)), count)
                step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = start[row] + step
                yield pd.DataFrame({"phrase": phrase[row], "block": block[row], "step": step,
                                    "window": windows.between(first, first + length).view(np.int64)})

    spelled = written(docs.join(sought, "doc_id").select("text", "edges").mapInPandas(
        spell, "phrase long, block long, step int, window long"), "boundary-windows")
    shared = written(spelled.groupBy("phrase", "window").agg(F.count("*").alias("n")).where("n > 1")
                     .select("phrase", "window"), "shared-windows")
    steps = (spelled.join(shared, ["phrase", "window"]).groupBy("phrase", "block")
             .agg(F.collect_list("step").alias("steps")))
    parts = written(edges.join(steps, ["phrase", "block"], "left").where("n > 1 or steps is not null")
                    .select("phrase", "block", (F.col("n") > 1).alias("copied"), "steps"), "repeated-parts")
    partial = (met.where("mixed").join(parts, ["phrase", "block"])
               .select("doc_id", F.explode(F.expr(
                   "if(copied, array(struct(start, windows)),"
                   " transform(steps, s -> struct(start + s as start, 1 as windows)))")).alias("run")))
    return whole.unionByName(partial).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))


def greedy_factors(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Join runs of repeated windows to factors: the longest word spans (start, end) that they cover."""
    factors: list[tuple[int, int]] = []
    for start, count in sorted(runs):
        end = start + count - 1 + length
        if factors and start <= factors[-1][1]:
            factors[-1] = (factors[-1][0], max(factors[-1][1], end))
        else:
            factors.append((start, end))
    return factors


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """The words of every document without those in passages that recur in the corpus.

    A word goes when it lies in a window of ``length`` words whose sequence also
    starts at any other place, in the same document or another one.  Windows
    are judged on the input, so all copies of a passage go.  Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``factors`` (word spans, end
    exclusive) and ``kept_text`` (kept words joined by one space).  A missing
    text has no words.  Rows that share a ``doc_id`` count as one document,
    with the greatest of their texts; rows without one are left out.
    """
    docs = keyed_texts(docs)
    runs = repeated_windows(docs, length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                words = text_bytes(text).split()
                factors = greedy_factors([(r["start"], r["windows"]) for r in runs] if runs is not None else [], length)
                kept, last = [], 0
                for start, end in factors:
                    kept += words[last:start]
                    last = end
                kept += words[last:]
                rows.append((doc_id, len(words), len(words) - len(kept),
                             [{"start": a, "end": b} for a, b in factors], b" ".join(kept).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "factors", "kept_text"])

    return docs.join(runs, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, factors array<struct<start: long, end: long>>, kept_text string")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 35-word passages that recur anywhere in the corpus."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
                          F.size("factors").alias("n_factors"))
