"""Spelling variants: words one edit away from a far more frequent word.

Neighbours are found by a frontier of states that walks down a trie of all words.  The
trie is a table of edges; an edge's label is a run of letters without a branch, so the
walk takes as many joins as there are branchings on the way, however long words are.  A
state names a word, how much of it is read and the node reached.  Two words part at
exactly one node, and there lies their edit.  Unedited states are therefore the nodes on
a word's own path.  At each of them a state may skip or replace one letter, and must then
read the rest as it stands.  When it has read its whole word and stands at the end of
another one, it has found a neighbour.

A second trie holds the words backwards.  An edit in the first half of a word is one in
its second half there, so no state starts near a root, where nodes have many branches and
every word would try them all.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.documents import keyed_texts, written
from isobar.sources.tables import read_table

# One byte for each character up to U+00FF: A-Z in lower case, the letters a-z and
# U+00C0 to U+00FF as they are, anything else a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
HELD = 500_000  # distinct words that a task counts before it passes them on


def _table(total: Counter[bytes]) -> pd.DataFrame:
    return pd.DataFrame({"word": np.array([w.decode("latin-1") for w in total], object),
                         "n": np.fromiter(total.values(), np.int64, len(total))})


def counted_words(docs: DataFrame, shortest: int = 6, fewest: int = 5, slip: int | None = 199) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case, of at least ``shortest`` letters and ``fewest`` occurrences.  With ``slip``, a
    checksum of document and word makes about one in so many distinct words of a
    document lose a letter: reproducible typing errors, known beforehand, to measure
    how well variants are found.  Missing texts have no words.  Rows that share a
    ``doc_id`` count as one document, with the greatest of their texts; rows without
    one are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if not isinstance(text, str):
                    continue
                start = zlib.crc32(b"%d:" % doc_id)
                for word, n in Counter(text.encode("latin-1", "replace").translate(LETTERS).split()).items():
                    if len(word) < shortest:
                        continue
                    if slip:
                        check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                        if check % slip == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1 :]
                    total[word] += n
                if len(total) >= HELD:
                    yield _table(total)
                    total.clear()
        yield _table(total)

    return (keyed_texts(docs).mapInPandas(count, "word string, n long").where(F.length("word") >= shortest)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def trie_steps(words: DataFrame) -> DataFrame:
    """Every beginning of every word in the second half of its letters, in both tries.

    Returns ``way`` (1: the word is backwards), ``word``, ``at`` (letters of the
    beginning), its ``node`` and the letter that comes ``next`` (empty at the end).
    Words that differ by one edit may differ by one letter in length, so a word of
    even length starts one letter early.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ways, words, ats, nodes, letters = [], [], [], [], []
            for forwards in batch["word"]:
                for way, word in enumerate((forwards, forwards[::-1])):
                    first = max(0, (len(word) - 1) // 2)
                    state = xxhash.xxh3_64(word[:first].encode(), seed=way)
                    for at in range(first, len(word)):
                        nodes.append(state.intdigest())
                        state.update(word[at].encode())
                    nodes.append(state.intdigest())
                    steps = len(word) + 1 - first
                    ways += [way] * steps
                    words += [word] * steps
                    ats += range(first, len(word) + 1)
                    letters += [*word[first:], ""]
            yield pd.DataFrame({"way": np.array(ways, np.int32), "word": np.array(words, object), "at": np.array(ats, np.int32),
                                "node": np.array(nodes, np.uint64).view(np.int64), "next": np.array(letters, object)})

    return words.select("word").mapInPandas(read, "way int, word string, at int, node long, next string")


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: all pairs of distinct words that differ by one inserted, deleted or replaced letter."""
    steps = written(trie_steps(words), "trie-steps")
    # A node is where words end or go on with different letters; an end is the least of all letters.
    nodes = steps.groupBy("node").agg(F.min("next").alias("least"), F.max("next").alias("most")).where(
        "least = '' or least != most").select("node")
    paths = written(steps.join(nodes, "node", "left_semi").groupBy("way", "word")
                    .agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("path")), "trie-paths")
    ends = paths.select(F.expr("path[size(path) - 1].node").alias("node"), F.col("word").alias("near"))
    edges = written(
        paths.select("word", F.expr("""explode(transform(slice(path, 1, size(path) - 1), (p, i) ->
            struct(p.node as node, p.at as at, path[i + 1].at as until, path[i + 1].node as child)))""").alias("edge"))
        .select("edge.node", F.expr("substring(word, edge.at + 1, edge.until - edge.at)").alias("label"), "edge.child")
        .distinct().withColumn("letter", F.substring("label", 1, 1)), "trie-edges")

    here = paths.select("way", "word", F.explode("path").alias("p")).select("way", "word", "p.*").where("at >= length(word) div 2")
    letter = F.expr("substring(word, at + 1, 1)")
    # Skip a letter, unless skipping the one after it comes to the same.
    skipped = here.where("at < length(word)").where(letter != F.expr("substring(word, at + 2, 1)")).select(
        "way", "word", (F.col("at") + 1).alias("at"), "node")
    # Replace a letter by a later one of the alphabet; the other word of such a pair would find the same.
    replaced = here.join(edges, "node").where(F.col("letter") > letter).where("at < length(word)").where(
        "substring(label, 2) = substring(word, at + 2, length(label) - 1)").select(
        "way", "word", F.expr("at + length(label)").alias("at"), F.col("child").alias("node"))

    found, states = [], written(skipped.unionByName(replaced), "edited-states")
    while states.limit(1).count():
        found.append(states.where("at = length(word)").join(ends, "node").select("way", "word", "near"))
        states = written(
            states.withColumn("letter", letter).join(edges, ["node", "letter"])
            .where("substring(word, at + 1, length(label)) = label")
            .select("way", "word", F.expr("at + length(label)").alias("at"), F.col("child").alias("node")), "edited-states")
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    # Nodes are known by 64-bit hashes, so the words themselves have the last say.
    pairs = (reduce(DataFrame.unionByName, found)
             .select(*(F.when(F.col("way") == 1, F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")))
             .where(F.levenshtein("word", "near", 1) == 1).distinct())
    pairs = written(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Name the usual form of every word (``word``, ``n``: distinct words and how often they occur).

    A word's form is the most frequent of the words one edit away (ties: the first in
    code-point order), if that is at least ``times`` as frequent.  Returns ``word``,
    ``form`` (or null), ``root`` (the last form when following forms; the word itself
    without one), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (neighbours(words).join(counts, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("lost"), "near")).alias("best")))
    usual = F.col("near_n") >= times * F.col("n")
    named = written(
        words.join(best, "word", "left").withColumn("near_n", -F.col("best.lost")).select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("near_n")).alias("form_n")), "word-forms")
    # Forms grow more frequent at every step, so following them ends; each pass doubles the steps taken.
    to = written(named.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = to.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(to.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                              F.col("further").isNotNull().alias("moved")), "roots")
        to = moved.select("word", "root")
        if moved.where("moved").limit(1).count() == 0:
            break
    return named.join(to, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual forms of all words of at least 6 letters that occur at least 5 times in the documents."""
    return spelling_variants(written(counted_words(read_table(spark, tables_dir, "documents")), "words"))
