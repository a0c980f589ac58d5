"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

The merge ranks are a literal lookup table.  A word starts as a string of byte
tokens, and a fold merges the adjacent pair of the lowest rank until none is left.
Decoding looks up each id's bytes and concatenates them.  Frequent words are folded
and decoded once and kept in a literal dictionary; all others are where they stand.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.archive_files import create_file
from isobar.session import scratch_path
from isobar.sources.tables import read_table

# How texts are split before merging: contractions, then runs of letters,
# numbers or other characters with one space before them, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
                 r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
NO_RANK = "\U0010ffff"  # follows all ranks
ROOM = 5  # places in the table of pairs for each pair


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(ranks: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """Every pair of tokens whose bytes together are a token, as (left id, right id, id of both)."""
    return [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks]


def two_place_slots(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray | None:
    """A slot for every key, at its first or second place; keys give way to each other.  None if they do not fit."""
    slots = np.full(size, -1, np.int64)
    places = np.stack([first, second], 1)
    for key in range(len(first)):
        at, moving = int(places[key, 0]), key
        for _ in range(500):
            slots[at], moving = moving, int(slots[at])
            if moving < 0:
                break
            a, b = places[moving]
            at = int(b if at == a else a)
        else:
            return None
    return slots


def with_literals(df: DataFrame, arrays: dict[str, np.ndarray | pa.Array | list[str]], name: str,
                  use: Callable[[dict[str, Column]], Column]) -> DataFrame:
    """Add the column ``name``, computed by ``use`` from literal arrays.

    The arrays come from a scalar subquery of a single row, so plans need not
    spell out their values.  They are named once only: Catalyst then puts them
    straight into the expression, and no row ever carries them.  The row comes
    from a file, as plans over local rows keep several copies of them on the driver.
    """
    def each(row: Column, names: list[str], known: dict[str, Column]) -> Column:
        if not names:
            return use(known)
        return let(row[names[0]], lambda array: each(row, names[1:], known | {names[0]: array}))

    path, out = create_file(scratch_path(df.sparkSession, "literals"), ".parquet")
    with out:
        pq.write_table(pa.table({k: pa.ListArray.from_arrays([0, len(v)], pa.array(v)) for k, v in arrays.items()}),
                       out, use_dictionary=False)
    row = df.sparkSession.read.parquet(path)
    return (df.withColumn("_literals", row.select(F.struct(*arrays)).scalar())
            .withColumn(name, let(F.col("_literals"), lambda row: each(row, list(arrays), {}))).drop("_literals"))


class PairRanks:
    """The rank of a pair of ids, all as characters, from one literal table in which every left id has its own offset.

    The entry of a pair is at the offset of its left id plus its right id.
    Offsets are such that no two pairs meet, and each entry names its left id.
    """

    def __init__(self, pairs: list[tuple[int, int, int]]):
        left, right, rank = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
        lefts, start, count = np.unique(left, return_index=True, return_counts=True)
        room = ROOM * len(left) + 1
        used = np.zeros(room + int(right.max(initial=0)), bool)
        offsets = np.full(int(left.max(initial=0)) + 1, -(1 << 30), np.int32)
        rng = np.random.default_rng(1)
        for i in np.argsort(-count, kind="stable"):  # those with many pairs first, while there is room
            own = right[start[i] : start[i] + count[i]]
            for _ in range(2000):
                at = int(rng.integers(room))
                if not used[own + at].any():
                    break
            else:
                at = len(used)
                used = np.append(used, np.zeros(own[-1] + 1, bool))
            used[own + at] = True
            offsets[lefts[i]] = at
        places = offsets[left] + right
        owners, ranks = np.full(len(used), -1, np.int32), np.full(len(used), "", "U1")
        owners[places], ranks[places] = left, [chr(r) for r in rank]
        self.arrays = {"offsets": offsets, "owners": owners, "ranks": ranks}

    @staticmethod
    def rank(known: dict[str, Column], left: Column, right: Column) -> Column:
        return let(F.ascii(left), lambda owner: let(F.get(known["offsets"], owner) + F.ascii(right), lambda place: F.when(
            F.get(known["owners"], place) == owner, F.get(known["ranks"], place)).otherwise(F.lit(NO_RANK))))


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` evaluated once.

    It is the last step of an empty fold, as results of ``transform`` would be copied.
    """
    return F.aggregate(F.array().cast("array<int>"), value, lambda kept, _: kept, use)


def fold_word(word: Column, byte_ids: Column, rank: Callable[[Column, Column], Column]) -> Column:
    """The ids of one word: its bytes, merged pair by pair in the order of ``rank``.

    The fold carries the ranks of all neighbours, so a merge looks up only the
    two new ones.  Ids and ranks are strings with a character for each, which
    Spark cuts and joins faster than arrays.  A pair's rank is its merged id.
    Once no pair can merge, the pairs are dropped and the steps left do nothing.
    """
    rest = F.lit((1 << 31) - 1)
    letters = F.split(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), "")

    def started(ids: Column) -> Column:
        pairs = F.when(F.size(ids) > 1, F.zip_with(F.slice(ids, F.lit(1), F.size(ids) - 1),
                                                   F.slice(ids, F.lit(2), F.size(ids) - 1), rank))
        return F.struct(F.array_join(ids, "").alias("ids"), F.coalesce(F.array_join(pairs, ""), F.lit("")).alias("pairs"))

    def merge(state: Column, low: Column, at: Column) -> Column:
        ids, pairs = state["ids"], state["pairs"]
        before = F.when(at > 1, rank(F.substring(ids, at - 1, F.lit(1)), low)).otherwise("")
        after = F.when(at < F.length(pairs), rank(low, F.substring(ids, at + 2, F.lit(1)))).otherwise("")
        return F.struct(
            F.concat(F.substring(ids, F.lit(1), at - 1), low, F.substring(ids, at + 2, rest)).alias("ids"),
            F.concat(F.substring(pairs, F.lit(1), at - 2), before, after, F.substring(pairs, at + 2, rest)).alias("pairs"))

    def step(state: Column, _: Column) -> Column:
        return F.when(state["pairs"] == "", state).otherwise(let(F.array_min(F.split(state["pairs"], "")), lambda low: F.when(
            low == NO_RANK, F.struct(state["ids"].alias("ids"), F.lit("").alias("pairs"))).otherwise(let(
                F.instr(state["pairs"], low), lambda at: merge(state, low, at)))))

    start = let(F.transform(letters, lambda c: F.get(byte_ids, F.ascii(c))), started)
    return F.aggregate(letters, start, step, lambda s: s["ids"])


class BytePairs:
    """Encoding and decoding expressions for one rank file of up to 55,296 tokens.

    Within Spark the ids of a text are a string with one character per id, whose
    code point is the id.
    """

    def __init__(self, path: str):
        tokens = read_ranks(path)
        by_id = {i: t for t, i in tokens.items()}
        ids = range(max(by_id) + 1)
        self.arrays = PairRanks(merge_pairs(tokens)).arrays | {
            "bytes": [chr(tokens[bytes([b])]) for b in range(256)], "pieces": [by_id.get(i, b"").hex() for i in ids]}
        self.word_bits: int | None = None

    def fold(self, word: Column, known: dict[str, Column]) -> Column:
        """The ids of a word as characters, and the bytes that they stand for; ``known`` holds the literal arrays."""
        def decode(ids: Column) -> Column:
            return F.unhex(F.array_join(F.transform(F.split(ids, ""), lambda i: F.get(known["pieces"], F.ascii(i))), ""))

        return let(fold_word(word, known["bytes"], lambda left, right: PairRanks.rank(known, left, right)), lambda ids: F.struct(
            ids.alias("ids"), decode(ids).cast("string").alias("decoded")))

    def learn_words(self, docs: DataFrame, max_docs: int = 20_000, max_words: int = 200_000) -> None:
        """Fold and decode the ``max_words`` most frequent distinct words once, for all texts.

        They are counted in ``max_docs`` documents, in the order of a hash of
        their ids.  This saves work and never changes a result.
        """
        ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(max_docs)
        counts = (docs.join(F.broadcast(ids), "doc_id").select(F.explode(text_words(F.col("text"))).alias("word"))
                  .groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(max_words))
        spread = counts.repartition(docs.sparkSession.sparkContext.defaultParallelism, "word")
        code, low = F.xxhash64("word"), F.lit((1 << 30) - 1)
        # The words stay in Arrow columns: as Python objects they would take many times the memory.
        rows = with_literals(spread.select("word", code.bitwiseAND(low).alias("a"), F.shiftrightunsigned(code, 34).alias("b")), self.arrays,
                             "coded", lambda known: self.fold(F.col("word"), known)).select("word", "coded.*", "a", "b").toArrow()
        if not rows.num_rows:
            return
        first, second = (rows[k].to_numpy() for k in ("a", "b"))
        bits, slots = int(2 * rows.num_rows).bit_length(), None
        while slots is None:
            slots = two_place_slots(first % (1 << bits), second % (1 << bits), 1 << bits)
            bits += slots is None
        self.word_bits = bits
        entries = rows.select(["word", "ids", "decoded"]).to_struct_array()
        self.arrays["words"] = pa.chunked_array(entries).combine_chunks().take(pa.array(slots, mask=slots < 0))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``_coded``: the ids of ``text`` as characters, and the bytes that they stand for."""
        def coded(words: Column, known: dict[str, Column]) -> Column:
            if self.word_bits is None:
                return F.transform(words, lambda word: self.fold(word, known))
            low = F.lit((1 << self.word_bits) - 1)

            def found(code: Column, word: Column, other: Callable[[], Column]) -> Column:
                return let(F.get(known["words"], code.bitwiseAND(low).cast("int")), lambda entry: F.when(
                    entry["word"] == word, F.struct(entry["ids"].alias("ids"), entry["decoded"].alias("decoded"))).otherwise(other()))

            return F.transform(words, lambda word: found(F.xxhash64(word), word, lambda: found(
                F.shiftrightunsigned(F.xxhash64(word), 34), word, lambda: self.fold(word, known))))

        words = text_words(F.coalesce("text", F.lit("")))
        return with_literals(docs, self.arrays, "_coded", lambda known: let(coded(words, known), lambda parts: F.struct(
            F.array_join(parts["ids"], "").alias("ids"), F.array_join(parts["decoded"], "").cast("binary").alias("decoded"))))


def text_words(text: Column) -> Column:
    """The parts of a text that are merged separately."""
    return F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), F.lit(0))


def little_endian(ids: Column) -> Column:
    """Ids given as characters, as little-endian unsigned 32-bit integers."""
    wide = F.when(F.length(ids) > 0, F.concat(F.array_join(F.split(ids, ""), "\0"), F.lit("\0"))).otherwise("")
    return F.encode(wide, "UTF-16LE")


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` to every row of ``docs``.

    ``decoded`` holds the bytes that the ids give back.  A missing text is
    empty.  Columns of ``docs`` that have a result's name are replaced.
    """
    pairs = BytePairs(ranks_path)
    pairs.learn_words(docs)
    rows = pairs.round_trip(docs.drop("n_tokens", "ids", "decoded"))
    return (rows.withColumn("n_tokens", F.length("_coded.ids").cast("long"))
            .withColumn("ids", little_endian(F.col("_coded.ids")))
            .withColumn("decoded", F.col("_coded.decoded")).drop("_coded"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and report digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, path).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                           F.sha2("decoded", 256).alias("decoded_sha256"))
