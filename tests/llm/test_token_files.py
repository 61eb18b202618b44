"""Token files: exact round trips, random access, and the order of documents."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterline.llm import token_files
from meterline.llm.token_files import TextEncoder, TokenFile, TokenWriter, pack_ids, read_token_files, store_tokens, unpack_ids, with_starts, write_token_files


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 31, 32])
def test_packing_takes_the_given_bits_and_gives_the_ids_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (unpack_ids(np.frombuffer(packed, np.uint8), bits, 1001) == ids).all()


def test_any_span_and_document_of_a_file_can_be_read(tmp_dir):
    luck = np.random.default_rng(2)
    documents = [luck.integers(0, 50_000, n).astype(np.uint32) for n in (0, 3, 70_000, 0, 131_072, 1)]
    path = os.path.join(tmp_dir, "one.tokens")
    with open(path, "wb") as out:
        writer = TokenWriter(out, 16)
        for number, ids in enumerate(documents):
            writer.add(number, ids)
        writer.close(pa.int64())
    file = TokenFile(np.memmap(path, mode="r"))
    whole = np.concatenate(documents)
    assert file.count == len(whole) and all((file.document(i) == d).all() for i, d in enumerate(documents))
    for start, stop in [(0, 0), (5, 6), (65_535, 65_537), (60_000, 200_000), (len(whole) - 1, len(whole))]:
        assert (file.ids(start, stop) == whole[start:stop]).all()


def test_ids_too_large_for_the_width_are_refused():
    with pytest.raises(ValueError, match="needs more than 4 bits"):
        TokenWriter(io.BytesIO(), 4).add(1, np.array([16]))


def test_documents_come_back_in_order_with_their_ids(spark, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(7, "Seven taxis"), (None, "no id"), (2, None), (9, ""), (3, "long " * 30_000), (7, "Seven taxis"), (7, "another seven"), (-4, "first")]
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, ids string, tie int").repartition(3)
    folder = f"{tmp_dir}/tokens"
    store_tokens(docs, folder, path)
    found = sorted(with_starts(read_token_files(spark, folder), folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -4, 2, 3, 7, 7, 7, 9]
    encode = Tokenizer.from_file(path).encode
    expected = sorted([*encode(text or "", add_special_tokens=False).ids, 1] for _, text in texts)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert sorted(ids) == expected
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()


def test_many_small_files_and_an_empty_table(spark, tmp_dir):
    rows = [(i, np.full(i, i, "<u4").tobytes()) for i in range(40)]
    tokens = spark.createDataFrame(rows, "doc_id int, ids binary").coalesce(1)
    write_token_files(tokens, f"{tmp_dir}/small", 6, file_ids=50)
    found = with_starts(read_token_files(spark, f"{tmp_dir}/small"), f"{tmp_dir}/small")
    assert {(r.doc_id, r.start, bytes(r.ids)) for r in found.collect()} == {(i, i * (i - 1) // 2, ids) for i, ids in rows}
    assert spark.read.parquet(f"{tmp_dir}/small/index").count() > 10
    store_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_dir}/none", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert with_starts(read_token_files(spark, f"{tmp_dir}/none"), f"{tmp_dir}/none").collect() == []


def test_files_left_by_a_repeated_task_do_not_count(spark, tmp_dir):
    tokens = spark.createDataFrame([(1, np.array([5], "<u4").tobytes())], "doc_id int, ids binary").coalesce(1)
    write_token_files(tokens, f"{tmp_dir}/once", 4)
    with open(f"{tmp_dir}/once/data/left-over.tokens", "wb") as out:
        writer = TokenWriter(out, 4)
        writer.add(1, np.array([5]))
        writer.close(pa.int32())
    assert read_token_files(spark, f"{tmp_dir}/once").count() == 2
    assert with_starts(read_token_files(spark, f"{tmp_dir}/once"), f"{tmp_dir}/once").count() == 1
    assert token_files.BLOCK % 8 == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_get_the_ids_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["It's  9 o'clock,\tisn't\r\nit?\f", "\u00a0odd\u2003blanks \u0301 \u0130\u03a3 \u03a3", "", None, "<|endoftext|> a<|endoftext|>b", "x" * 500, "\u4e2d\u6587 \U0001f695"]
    encode = Tokenizer.from_file(path).encode
    assert TextEncoder(path).by_word == name.startswith("word")
    found = [np.frombuffer(ids, "<u4").tolist() for ids in TextEncoder(path).encode(pa.array(texts))]
    assert found == [encode(t or "", add_special_tokens=False).ids for t in texts]


def test_plain_words_are_encoded_once_whatever_their_case_and_marks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, asked = TextEncoder(path), []
    once = encoder._ids_of_plain_words
    encoder._ids_of_plain_words = lambda words: asked.extend(words) or once(words)
    # Made-up words with marks, accents, and tokens that look special but aren't.
    texts = ["Taxi taxi, TAXI. (taxi taxi!! d'or \u00c9t\u00e9. \u00e9t\u00e9 taxi.%%%", "<|ENDOFTEXT|> taxi<|endoftext|>. H\u0331. " + "Long" * 30 + ", " + "long" * 30]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    encode = Tokenizer.from_file(path).encode
    assert found == [encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(asked) == [b"long" * 30, b"taxi", "\u00e9t\u00e9".encode()]
    assert all(len(word) <= 64 for word in encoder.known)
