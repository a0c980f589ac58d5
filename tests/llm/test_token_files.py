import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from isobar.llm.token_files import (CachedTokenizer, decode_block, encode_block, read_blocks, read_token_files,
                                    tokenized_documents, write_blocks, write_token_files)
from isobar.session import scratch_path
from isobar.sources.tables import read_table

from .rows import documents, odd_texts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def listed(texts, model):
    """Start, length and checksum of every document's ids, from the tokenizer alone."""
    tool = Tokenizer.from_file(model)
    tool.encode_special_tokens = True
    texts = {i: t for i, t in sorted(texts, key=lambda x: x[1] or "") if i is not None}
    rows, start = {}, 0
    for i in sorted(texts):
        ids = [*tool.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        rows[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


def as_dict(result):
    rows = result.collect()
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, model, folder):
    tables = request.getfixturevalue(folder)
    texts = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    assert as_dict(tokenized_documents(spark, tables)) == listed(texts, model)


def test_odd_rows(spark, model):
    texts = odd_texts() + [(50, "<|endoftext|> and  two spaces \n  then"), (51, " lead"), (52, "tail "), (-3, "negative id")]
    docs = documents(spark, texts).selectExpr("*", "'x' as file", "1 as n_ids")
    files = write_token_files(docs, scratch_path(spark, "ids"), model, 2)
    assert as_dict(read_token_files(files)) == listed(texts, model)


def test_empty_table(spark, model):
    files = write_token_files(documents(spark, []), scratch_path(spark, "ids"), model, 2)
    assert read_token_files(files).count() == 0


@pytest.mark.parametrize("n", [1, 127, 128, 129, 5000, 100_000])
def test_blocks_give_back_their_ids(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 1 << 16, n), np.minimum(rng.zipf(1.3, n), 65_535), np.zeros(n, np.int64),
                np.tile([5, 9, 65_535], n)[:n]):
        assert (decode_block(encode_block(ids), n) == ids).all()


def test_predictable_ids_take_little_room():
    ids = np.minimum(np.random.default_rng(1).zipf(1.5, 200_000), 50_000)
    assert len(encode_block(ids)) < 1.2 * len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_a_changed_byte_is_noticed():
    out = io.BytesIO()
    write_blocks(out, iter([(1, np.arange(500)), (2, np.zeros(0, np.int64)), (3, np.arange(300_000) % 1000)]))
    data = bytearray(out.getvalue())
    sizes = {}
    for i, ids in read_blocks(io.BytesIO(bytes(data))):
        sizes[i] = sizes.get(i, 0) + len(ids)
    assert sizes == {1: 500, 2: 0, 3: 300_000}
    data[len(data) // 2] ^= 255
    with pytest.raises(ValueError):
        list(read_blocks(io.BytesIO(bytes(data))))


def test_cached_pieces_encode_like_whole_texts(model):
    tool, plain = CachedTokenizer(model), Tokenizer.from_file(model)
    plain.encode_special_tokens = True
    texts = ["a  b", " a b ", "a\n b", "  x y　 z", "don't 's  ok", "", " ", "a ́b", "x\x1c y\x85 z"]
    assert [x.tolist() for x in tool.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_plain_words_encode_like_whole_texts(model):
    tool, plain = CachedTokenizer(model), Tokenizer.from_file(model)
    letters = [chr(i) for i in range(0x41, 0x530) if chr(i).isalpha()]
    text = " ".join("".join(letters[i : i + 5]) for i in range(len(letters))) + " naïveté Straße, Москва don't the2nd"
    assert tool.direct
    assert tool.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_in_use_are_not_forgotten(model, monkeypatch):
    tool, learned = CachedTokenizer(model, limit=3), []
    learn = tool._learn
    monkeypatch.setattr(tool, "_learn", lambda pieces: (learned.extend(map(str, pieces)), learn(pieces)))
    for i in range(20):
        tool.encode([f"often word{i} other{i}, more{i}"])
    assert len(learned) == len(set(learned)) == 61
    assert len(tool.known) + len(tool.older) < 12
