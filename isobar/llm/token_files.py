"""Token ids in compressed files: an adaptive context-mixing range coder in independent blocks.

Each id is predicted by the id that last followed the previous two ids, by the
one that last followed the previous id, and by how often every id has occurred.
The three predictions are mixed by their success so far, and a range coder spends
few bits on what they expect.  A block starts without any knowledge and carries
a checksum, so it can be read by itself.  Its ids form many equally long lanes that
are coded side by side, which lets NumPy work on a whole column at a time.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.archive_files import create_file, open_file
from isobar.llm.documents import keyed_texts, one_task_each, written
from isobar.session import scratch_path
from isobar.sources.tables import read_table

MAGIC = b"IDS1"
BLOCK_IDS = 1 << 20
LANE = 128  # ids of a lane
SYMBOLS = 1 << 16
SCALE = 1 << 22  # the coder's probabilities are multiples of 1 / SCALE
SCALE_BITS = np.uint64(22)
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
U16, U48 = np.uint64(16), np.uint64(48)
# The characters that byte-level vocabularies write for the 256 bytes: printable ones as they are, others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = "".join(chr(b if b in PRINTABLE else 256 + sum(x not in PRINTABLE for x in range(b))) for b in range(256))
# Words of Latin or Cyrillic letters, which byte-level tokenizers never split before merging.
PLAIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u048a-\u052f]+$"


class _Mixture:
    """The predictions shared by all lanes of a block, and their weights."""

    def __init__(self, lanes: int):
        self.after_one = np.zeros(SYMBOLS, np.int64)
        self.after_two = np.zeros(SYMBOLS, np.int64)
        self.counts = np.full(SYMBOLS, 1 / 64)
        self.hits = np.array([0.02, 0.02])
        self.coded, self.recent, self.step = 1.0, [], 0
        self.one = self.two = np.zeros(lanes, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        first, second = np.minimum(self.hits / self.coded, 0.49) * SCALE
        self.second_at = int(first) + 1
        self.rest_at = self.second_at + int(second) + 1
        # Every id keeps at least one unit, whatever has been seen.
        total = np.cumsum(self.counts)
        spare = SCALE - self.rest_at - SYMBOLS
        self.bounds = np.zeros(SYMBOLS + 1, np.int64)
        self.bounds[1:] = (total * (spare / total[-1])).astype(np.int64) + np.arange(1, SYMBOLS + 1)
        self.bounds[-1] = SCALE - self.rest_at

    def predictions(self) -> tuple[np.ndarray, np.ndarray]:
        self.place = ((self.two * 40503) ^ (self.one * 9973)) & (SYMBOLS - 1)
        return self.after_two[self.place], self.after_one[self.one]

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        self.after_two[self.place] = ids
        self.after_one[self.one] = ids
        self.two, self.one = self.one, ids
        self.hits += [np.count_nonzero(by_two), np.count_nonzero(by_one)]
        self.coded += len(ids)
        self.recent.append(ids)
        self.step += 1
        if self.step % 16 == 0 or self.step in (1, 2, 4, 8):
            self.counts += np.bincount(np.concatenate(self.recent), minlength=SYMBOLS)
            self.recent = []
            self._refresh()


def _settled(low: np.ndarray, span: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shift out the leading 16 bits of every lane where they are settled, as often as it takes.

    Yields the lanes and their bits, and updates ``low`` and ``span``.  A range
    that has become too narrow across a border is cut so that its bits settle.
    """
    at = np.flatnonzero(((low ^ (low + span)) < TOP) | (span < BOTTOM))
    while len(at):
        l, s = low[at], span[at]
        s = np.where((l ^ (l + s)) < TOP, s, (~l + np.uint64(1)) & (BOTTOM - np.uint64(1)))
        yield at, l >> U48
        l, s = l << U16, s << U16
        low[at], span[at] = l, s
        at = at[((l ^ (l + s)) < TOP) | (s < BOTTOM)]


def encode_block(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as one self-contained block."""
    lanes = -(-len(ids) // LANE)
    columns = np.zeros(lanes * LANE, np.int64)
    columns[: len(ids)] = ids
    columns = np.ascontiguousarray(columns.reshape(lanes, LANE).T)
    mix = _Mixture(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    out, filled = np.zeros((lanes, 3 * LANE + 4), np.uint16), np.zeros(lanes, np.int64)
    for column in columns:
        two, one = mix.predictions()
        by_two = column == two
        by_one = (column == one) & ~by_two
        start = mix.bounds[column] + mix.rest_at
        width = mix.bounds[column + 1] - mix.bounds[column]
        start[by_one], width[by_one] = mix.second_at, mix.rest_at - mix.second_at
        start[by_two], width[by_two] = 0, mix.second_at
        unit = span >> SCALE_BITS
        low += start.view(np.uint64) * unit
        span = width.view(np.uint64) * unit
        for at, units in _settled(low, span):
            out[at, filled[at]] = units
            filled[at] += 1
        mix.learn(column, by_two, by_one)
    for _ in range(4):
        out[np.arange(lanes), filled] = low >> U48
        filled += 1
        low <<= U16
    body = out[np.arange(out.shape[1]) < filled[:, None]]
    return filled.astype("<u2").tobytes() + body.astype("<u2").tobytes()


def decode_block(data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block made by ``encode_block``."""
    lanes = -(-n // LANE)
    filled = np.frombuffer(data, "<u2", lanes).astype(np.int64)
    body = np.concatenate([np.frombuffer(data, "<u2", offset=2 * lanes), np.zeros(4, "<u2")]).astype(np.uint64)
    at_unit = np.cumsum(filled) - filled
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << U16) | body[at_unit]
        at_unit += 1
    mix = _Mixture(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    columns = np.zeros((LANE, lanes), np.int64)
    for step in range(LANE):
        two, one = mix.predictions()
        unit = span >> SCALE_BITS
        point = np.minimum((code - low) // unit, np.uint64(SCALE - 1)).view(np.int64)
        by_two = point < mix.second_at
        by_one = (point < mix.rest_at) & ~by_two
        column = np.where(by_two, two, one)
        start = np.where(by_two, 0, mix.second_at)
        width = np.where(by_two, mix.second_at, mix.rest_at - mix.second_at)
        rest = np.flatnonzero(point >= mix.rest_at)
        # A search for sorted points is much faster; each carries its lane in its lower half.
        ordered = np.sort(((point[rest] - mix.rest_at) << 32) | rest)
        rest = ordered & 0xFFFFFFFF
        found = np.searchsorted(mix.bounds, ordered >> 32, "right") - 1
        first = mix.bounds[found]
        column[rest], start[rest], width[rest] = found, first + mix.rest_at, mix.bounds[found + 1] - first
        low += start.view(np.uint64) * unit
        span = width.view(np.uint64) * unit
        for at, _ in _settled(low, span):
            code[at] = (code[at] << U16) | body[at_unit[at]]
            at_unit[at] += 1
        columns[step] = column
        mix.learn(column, by_two, by_one)
    return columns.T.reshape(-1)[:n]


def write_blocks(out: BinaryIO, documents: Iterator[tuple[int, np.ndarray]]) -> int:
    """Write (doc_id, ids) pairs as blocks of at most ``BLOCK_IDS`` ids; long documents span blocks.  Returns the ids written."""
    out.write(MAGIC)
    names: list[int] = []
    sizes: list[int] = []
    held: list[np.ndarray] = []
    room, total = BLOCK_IDS, 0

    def close() -> None:
        ids = np.concatenate(held) if held else np.zeros(0, np.int64)
        body = encode_block(ids) if len(ids) else b""
        table = np.array(names, "<i8").tobytes() + np.array(sizes, "<u4").tobytes()
        checksum = zlib.crc32(table + ids.astype("<u4").tobytes())
        out.write(struct.pack("<IIII", len(names), len(ids), len(body), checksum) + table + body)

    for doc_id, ids in documents:
        total += len(ids)
        while True:
            part, ids = ids[:room], ids[room:]
            names.append(doc_id)
            sizes.append(len(part))
            held.append(part)
            room -= len(part)
            if room == 0 or len(names) >= BLOCK_IDS:
                close()
                names, sizes, held, room = [], [], [], BLOCK_IDS
            if not len(ids):
                break
    if names:
        close()
    return total


def read_blocks(stream: BinaryIO) -> Iterator[tuple[int, np.ndarray]]:
    """The (doc_id, ids) pairs of a file; a part of a document that spans blocks comes as a pair of its own."""
    if stream.read(4) != MAGIC:
        raise ValueError("not a file of token ids")
    while head := stream.read(16):
        n_names, n, size, checksum = struct.unpack("<IIII", head)
        table, body = stream.read(12 * n_names), stream.read(size)
        try:
            ids = decode_block(body, n) if n else np.zeros(0, np.int64)
        except IndexError as error:  # damaged data can lead past its end
            raise ValueError("a block is damaged") from error
        if zlib.crc32(table + ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block does not match its checksum")
        sizes = np.frombuffer(table, "<u4", offset=8 * n_names).astype(np.int64)
        yield from zip(np.frombuffer(table, "<i8", n_names).tolist(), np.split(ids, np.cumsum(sizes)[:-1]))


class CachedTokenizer:
    """A byte-level tokenizer that remembers the ids of pieces it has met.

    Tokens never reach across a space that follows a character other than white
    space, so texts are cut there and each distinct piece is encoded once.  When
    ``limit`` pieces are known, those not met again are forgotten step by step.
    """

    TOGETHER = 100  # new pieces encoded in one go

    def __init__(self, path: str, limit: int = 500_000):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.limit = limit
        self.blank = re.compile(r"\s ")
        self.border = re.compile(r"(?<=\S)(?= )")
        self.opens = np.zeros(SYMBOLS, bool)  # ids whose token begins with a space
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        split = self.tokenizer.pre_tokenizer
        self.model = self.tokenizer.model
        # Whether a plain word can go straight to the model, as nothing before the model changes or splits it.
        self.direct = (isinstance(self.model, models.BPE) and self.tokenizer.normalizer is None
                       and isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
                       and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values()))

    def _cut(self, text: str) -> bytes:
        """The text with its borders marked by a byte that UTF-8 never uses."""
        if self.blank.search(text) or text.startswith(" "):
            return b"\xff".join(piece.encode() for piece in self.border.split(text))
        return text.encode().replace(b" ", b"\xff ")

    def _learn(self, pieces: pa.Array) -> None:
        if self.direct:
            plain = pc.match_substring_regex(pieces.cast(pa.large_string()), PLAIN_WORD)
            self._learn_words(pieces.filter(plain).to_pylist())
            pieces = pieces.filter(pc.invert(plain))
        names = pieces.to_pylist()
        for start in range(0, len(names), 20_000):
            self._learn_mixed(names[start : start + 20_000])

    def _learn_words(self, words: list[bytes]) -> None:
        spelled = codecs.charmap_decode(b"\n".join(words), "strict", BYTE_LETTERS)[0].split(BYTE_LETTERS[10])
        merge = self.model.tokenize
        self.known.update((word, array("H", [token.id for token in merge(letters)]).tobytes())
                          for word, letters in zip(words, spelled))

    def _learn_mixed(self, pieces: list[bytes]) -> None:
        texts = [p.decode() for p in pieces]
        # Pieces of one space, at their start, can follow each other: the next token with a space opens the next piece.
        joined = [t.startswith(" ") and t.count(" ") == 1 and not t[-1].isspace() for t in texts]
        for chain in (True, False):
            names = [p for p, j in zip(pieces, joined) if j == chain]
            parts = [t for t, j in zip(texts, joined) if j == chain]
            step = self.TOGETHER if chain else 1
            groups = ["".join(parts[i : i + step]) for i in range(0, len(parts), step)]
            found = [np.array(e.ids, np.uint16) for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
            if chain and found:
                ids = np.concatenate(found)
                at, data = (2 * np.append(np.flatnonzero(self.opens[ids]), len(ids))).tolist(), ids.tobytes()
                self.known.update((p, data[a:b]) for p, a, b in zip(names, at[:-1], at[1:], strict=True))
            else:
                self.known.update((p, ids.tobytes()) for p, ids in zip(names, found))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        if not texts:
            return []
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        cut = pc.split_pattern(pa.array(map(self._cut, texts), pa.large_binary()), b"\xff")
        pieces = cut.flatten().dictionary_encode()
        distinct, place = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        found = list(map(self.known.get, distinct))
        new = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            if (ids := self.older.get(distinct[i])) is None:
                new.append(i)
            else:
                found[i] = self.known[distinct[i]] = ids
        self._learn(pieces.dictionary.take(pa.array(new, pa.int64())))
        for i in new:
            found[i] = self.known[distinct[i]]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 2
        first, length = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.cumsum(length)
        ids = np.frombuffer(b"".join(found), np.uint16)[np.repeat(first - ends + length, length) + np.arange(ends[-1])]
        last = np.cumsum(pc.list_value_length(cut).to_numpy()) - 1
        return np.split(ids.astype(np.int64), ends[last[:-1]])


def text_parts(batch: pd.DataFrame, characters: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows of a batch in parts whose texts have about ``characters`` characters each."""
    before = batch["text"].str.len().fillna(0).cumsum() // characters
    for _, part in batch.groupby(before, sort=False):
        yield part


@functools.lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of a Python worker, which keeps its pieces from one task to the next."""
    return CachedTokenizer(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts and write their ids, in ascending ``doc_id`` order over all files.

    Each document ends with ``end_id``; a missing text is empty.  Returns the
    list of files with their number of ids and the ids before them.  Rows that
    share a ``doc_id`` count as one document, with the greatest of their texts;
    rows without one are left out.
    """

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = worker_tokenizer(tokenizer)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for part in text_parts(batch):
                    texts = [t if isinstance(t, str) else "" for t in part["text"]]
                    for doc_id, ids in zip(part["doc_id"].tolist(), tool.encode(texts)):
                        yield doc_id, np.append(ids, end_id)

        rows = documents()
        first = next(rows, None)
        if first is None:
            return
        path, out = create_file(folder, ".ids")
        with out:
            n = write_blocks(out, (x for part in ([first], rows) for x in part))
        yield pd.DataFrame({"file": [path], "first_doc": [first[0]], "n_ids": [n]})

    ordered = keyed_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = written(ordered.mapInPandas(store, "file string, first_doc long, n_ids long"), "token-files")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: place of its first id in the corpus, number of ids and their checksum."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["before"].tolist()):
                rows: list[list[int]] = []
                with open_file(path) as stream:
                    for doc_id, ids in read_blocks(stream):
                        data = ids.astype("<u4").tobytes()
                        if rows and rows[-1][0] == doc_id:
                            rows[-1][2] += len(ids)
                            rows[-1][3] = zlib.crc32(data, rows[-1][3])
                        else:
                            if len(rows) >= 100_000:
                                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                                rows = []
                            rows.append([doc_id, start, len(ids), zlib.crc32(data)])
                        start += len(ids)
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_task_each(files.select("file", "before"), "file").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to token files and report each document as read back from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = write_token_files(read_table(spark, tables_dir, "documents"), scratch_path(spark, "token-files"),
                              os.path.join(folder, "byte_bpe_50k.json"), end_id=2)
    return read_token_files(files)
