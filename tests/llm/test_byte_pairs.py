import os
import struct
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from isobar.llm.byte_pairs import PairRanks, encode_texts, encoded_documents, merge_pairs, read_ranks, with_literals
from isobar.sources.tables import read_table

from .rows import documents, odd_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, encoding, folder):
    tables = request.getfixturevalue(folder)
    expected = []
    for r in read_table(spark, tables, "documents").select("doc_id", "text").collect():
        ids = encoding.encode_ordinary(r.text or "")
        expected.append((str(r.doc_id), len(ids), sha256(packed(ids)).hexdigest(),
                         sha256((r.text or "").encode()).hexdigest()))
    got = [(str(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encoded_documents(spark, tables).collect()]
    assert sorted(got) == sorted(expected)


def test_odd_rows(spark, ranks, encoding):
    texts = odd_texts() + [
        (40, "<|endoftext|> we'll I'D  　　x\r\n\r\n\ty ​﻿"), (41, "İǅ ½Ⅷ é"),
        (42, "".join(map(chr, range(0x20, 0x3000, 7)))), (43, " " * 300 + "end" + "\n" * 50), (44, " ᠎\x1c\x1d\x85 z"),
    ]
    encoded = encode_texts(documents(spark, texts).selectExpr("*", "1 as ids", "2 as _other"), ranks)
    got = sorted((str(r.doc_id), r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in encoded.collect())
    ids = [(str(i), encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts]
    assert got == sorted((i, len(x), packed(x), data) for i, x, data in ids)
    assert "_other" in encoded.columns


@pytest.mark.parametrize("crowded", [False, True])
def test_every_pair_has_a_place_of_its_own(ranks, crowded):
    pairs = [(a, b, 1000 + a) for a in range(300) for b in range(0, 720, 2)] if crowded else merge_pairs(read_ranks(ranks))
    table = PairRanks(pairs).arrays
    places = {int(table["offsets"][a]) + b: (a, rank) for a, b, rank in pairs}
    assert len(places) == len(pairs)
    assert all(table["owners"][i] == a and table["ranks"][i] == chr(rank) for i, (a, rank) in places.items())
    assert (table["owners"] >= 0).sum() == len(pairs)  # other pairs find no entry


def test_empty_table(spark, ranks):
    assert encode_texts(documents(spark, []), ranks).count() == 0


def test_plans_hold_no_local_copies_of_literals(spark):
    df = with_literals(spark.range(2), {"squares": np.arange(5, 9) ** 2}, "square",
                       lambda known: F.get(known["squares"], F.col("id").cast("int")))
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(0, 25), (1, 36)]
    assert "Local" not in df._jdf.queryExecution().toString()


def test_a_pair_is_looked_up_once_for_its_rank():
    known = {name: F.col(name) for name in ("offsets", "owners", "ranks")}
    rank = str(PairRanks.rank(known, F.col("left_id"), F.col("right_id")))
    assert rank.count("left_id") == rank.count("right_id") == 1
