"""Store token ids in files of fixed-width bit-packed blocks, and read them back.

Every id takes as many bits as the largest id of the vocabulary needs. Ids
follow each other in blocks of equal number, each beginning at a byte; the end
of a file holds where its blocks begin, which documents it has and where their
ids end. So any span of ids is read by unpacking only the blocks that hold it,
and a memory-mapped file serves random access without being loaded.

File layout: blocks, block offsets (unsigned 64-bit, little-endian), documents
(an Arrow stream of ``doc_id`` and ``end``), trailer.
"""

from __future__ import annotations

import gc
import os
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.catalog import read_table
from meterline.llm.words import SLICE_BYTES, slices
from meterline.session import full_path, work_dir

# Ids in a block; a multiple of 8, so every block fills whole bytes whatever the width.
BLOCK = 1 << 16
# A file ends with the document that brings it to so many ids.
FILE_IDS = 1 << 24
END_OF_DOCUMENT = 1

# Magic, bits per id, ids in a block, ids, where the block offsets begin, where the documents begin.
_TRAILER = struct.Struct("<4sIQQQQ")
_MAGIC = b"TOKF"
_BATCH_BYTES = 1 << 23
# Words up to so many bytes are remembered with their ids, so many at a time.
_SHORT_WORD, _REMEMBERED = 64, 1 << 19
# Letters of western European languages, then marks; of the marks, those up to so many characters are remembered.
_PLAIN_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@]*)")
_SHORT_MARK = 3


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids as ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack_ids(data: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids in ``data`` (bytes), as unsigned 32-bit numbers."""
    if bits == 16:
        return np.frombuffer(data[: 2 * count].tobytes(), "<u2").astype("<u4")
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(data, count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4")[:, 0]


class TokenFile:
    """Random access to one file, given as bytes or a memory map: ``TokenFile(numpy.memmap(path, mode="r"))``."""

    def __init__(self, data: bytes | np.ndarray) -> None:
        self.data = np.frombuffer(data, np.uint8)
        magic, self.bits, self.block, self.count, offsets, documents = _TRAILER.unpack(self.data[-_TRAILER.size :].tobytes())
        if magic != _MAGIC:
            raise ValueError("this is no token file")
        self.offsets = self.data[offsets:documents].view("<u8")
        table = pa.ipc.open_stream(pa.py_buffer(self.data[documents : -_TRAILER.size].tobytes())).read_all().combine_chunks()
        self.doc_id = table.column("doc_id")
        self.ends = table.column("end").to_numpy()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the blocks that hold them are read."""
        parts = [np.zeros(0, np.uint32)]
        for block in range(start // self.block, -(-stop // self.block)) if stop > start else ():
            first = block * self.block
            whole = unpack_ids(self.data[self.offsets[block] :], self.bits, min(self.block, self.count - first))
            parts.append(whole[max(0, start - first) : stop - first])
        return np.concatenate(parts)

    def document(self, number: int) -> np.ndarray:
        """Ids of one document, counted from 0 within the file."""
        return self.ids(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))


class TokenWriter:
    """Writes one file; ids wait until they fill a block."""

    def __init__(self, out: BinaryIO, bits: int) -> None:
        self.out, self.bits = out, bits
        self.offsets: list[int] = []
        self.doc_id: list = []
        self.ends: list[int] = []
        self.size = self.count = 0
        self.waiting = np.zeros(0, np.uint32)

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"id {ids.max()} needs more than {self.bits} bits")
        self.count += len(ids)
        self.doc_id.append(doc_id)
        self.ends.append(self.count)
        self.waiting = np.concatenate((self.waiting, ids.astype(np.uint32)))
        full = len(self.waiting) // BLOCK * BLOCK
        for at in range(0, full, BLOCK):
            self._block(self.waiting[at : at + BLOCK])
        self.waiting = self.waiting[full:]

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.size)
        packed = pack_ids(ids, self.bits)
        self.out.write(packed)
        self.size += len(packed)

    def close(self, id_type: pa.DataType) -> None:
        if len(self.waiting):
            self._block(self.waiting)
        table = pa.table({"doc_id": pa.array(self.doc_id, id_type), "end": pa.array(self.ends, pa.int64())})
        documents = pa.BufferOutputStream()
        with pa.ipc.new_stream(documents, table.schema) as stream:
            stream.write_table(table)
        self.out.write(np.array(self.offsets, "<u8").tobytes())
        self.out.write(documents.getvalue())
        self.out.write(_TRAILER.pack(_MAGIC, self.bits, BLOCK, self.count, self.size, self.size + 8 * len(self.offsets)))
        self.out.close()


class TextEncoder:
    """Encodes whole texts with a tokenizer file; ids are little-endian unsigned 32-bit numbers.

    If the tokenizer drops white space, a text's ids are those of its words one
    after the other, so each different word is encoded once. If it also puts
    letters in lower case and parts them from the marks behind them, words of
    common letters go straight to its model, and the marks are encoded apart.
    """

    def __init__(self, path: str) -> None:
        # Spark fills the cores with tasks, so each one encodes in a single thread.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_word = self._drops_white_space()
        self.marks = {"": b""}
        self.letters: dict[int, str] = {}
        self.plain = self.by_word and self._takes_plain_words()
        self.known: dict[bytes, bytes] = {}

    def _drops_white_space(self) -> bool:
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        return all(ids(blank.join(("One", "two's", "3"))) == ids("One") + ids("two's") + ids("3") == ids(f"{blank}One{blank}two's{blank * 2}3{blank}")
                   for blank in " \t\n\v\f\r")

    def _takes_plain_words(self) -> bool:
        if any(_PLAIN_WORD.fullmatch("a" + token.content) for token in self.tokenizer.get_added_tokens_decoder().values()):
            return False  # such a token could lie within a plain word
        normalizer, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        for letter in filter(_PLAIN_WORD.fullmatch, map(chr, range(256))):
            pieces = parts.pre_tokenize_str(normalizer.normalize_str(letter) if normalizer else letter) if parts else [(letter, None)]
            self.letters[ord(letter)] = "".join(piece for piece, _ in pieces)
        words = ["one", "Two", "THREE", "straightforwardness", "McQxzvkj", "i", "".join(map(chr, self.letters)), "\u00c9t\u00e9", "ll", "s"]
        if any(self.letters[ord(letter)] != (letter.lower() if letter.isascii() else self.letters[ord(letter.lower())]) for letter in map(chr, self.letters)):
            return False
        ids, marks = list(self._ids_of_plain_words([word.lower().encode() for word in words])), ["", ",", ".", "!!", ".%%%", ")$&*#"]
        return all([own + self._ids_of_mark(mark) for own in ids] == list(self._ids_of_words([(word + mark).encode() for word in words])) for mark in marks)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        whole = [t or "" for t in texts.to_pylist()]
        if not self.by_word:
            for found in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()
            return
        words = [text.encode().split() for text in whole]
        if len(self.known) > _REMEMBERED:  # common words come early, so the first half is worth most
            self.known = dict(islice(self.known.items(), _REMEMBERED // 2))
        new = set().union(*words).difference(self.known)
        long = self._learn(new)
        for own in words:
            yield b"".join(map(self.known.__getitem__, own))
        for word in long:
            del self.known[word]

    def _learn(self, new: set[bytes]) -> list[bytes]:
        """Add the ids of these words to the known ones; returns those too long to be kept."""
        known, marks = self.known, self.marks
        plain = [(word, match[1].lower().encode(), match[2]) for word in new if (match := _PLAIN_WORD.fullmatch(word.decode()))] if self.plain else []
        bare = list({own for _, own, _ in plain}.difference(known))
        known.update(zip(bare, self._ids_of_plain_words(bare), strict=True))
        for word, own, mark in plain:
            known[word] = known[own] + (marks[mark] if mark in marks else self._ids_of_mark(mark)) if mark else known[own]
        others = list(new.difference(word for word, _, _ in plain))
        for at in range(0, len(others), 1000):
            self.known.update(zip(others[at : at + 1000], self._ids_of_words(others[at : at + 1000]), strict=True))
        return [word for word in new.union(bare) if len(word) > _SHORT_WORD]

    def _ids_of_mark(self, mark: str) -> bytes:
        if mark in self.marks:
            return self.marks[mark]
        (ids,) = self._ids_of_words([mark.encode()])
        if len(mark) <= _SHORT_MARK:
            self.marks[mark] = ids
        return ids

    def _ids_of_plain_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words of common letters in lower case without looking for parts in them."""
        tokenize, letters = self.model.tokenize, self.letters
        found = [[token.id for token in tokenize(word.decode() if word.isascii() else word.decode().translate(letters))] for word in words]
        return _parts(np.fromiter(chain.from_iterable(found), "<u4"), np.cumsum([len(ids) for ids in found], dtype=np.int64))

    def _ids_of_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode many words as one text and part the ids by where their characters lie."""
        text = [word.decode() for word in words]
        found = self.tokenizer.encode(" ".join(text), add_special_tokens=False)
        place = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found.ids))
        return _parts(np.array(found.ids, "<u4"), np.searchsorted(place, np.cumsum([len(word) + 1 for word in text])))


def _parts(ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """The bytes of the ids up to each end."""
    data, limits = ids.tobytes(), (4 * ends).tolist()
    return map(data.__getitem__, map(slice, [0, *limits], limits))


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """Kept by each Python worker with the words it has encoded."""
    return TextEncoder(path)


def _encode_texts(tokenizer: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts (``doc_id``, ``text``) into ids, a slice of the texts at a time."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.array([end], "<u4").tobytes()
        # Words and ids hold no reference cycles, and looking for some takes a tenth of the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            for batch in batches:
                for row, part in slices(batch.column("text"), SLICE_BYTES // 2):
                    ids = pa.array((own + last for own in _encoder(tokenizer).encode(part)), pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(part)), ids], names=["doc_id", "ids"])
        finally:
            if collecting:
                gc.enable()

    return encode


def _write_files(folder: str, bits: int, file_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pa.fs.FileSystem.from_uri(folder)
        part, number, writer, id_type = TaskContext.get().partitionId(), 0, None, pa.null()

        def finish() -> pa.RecordBatch:
            writer.close(id_type)
            system.move(f"{path}/.{name}", f"{path}/{name}")
            row = {"file": name, "part": part, "number": number, "n_ids": writer.count, "n_documents": len(writer.ends)}
            columns = [pa.array([v]) for v in row.values()]
            return pa.RecordBatch.from_arrays([*columns, pa.array(writer.doc_id[:1], id_type)], names=[*row, "first_id"])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                if writer is None:
                    # Every attempt at a task has files of its own; readers skip names that begin with a dot.
                    name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
                    writer = TokenWriter(system.open_output_stream(f"{path}/.{name}"), bits)
                writer.add(doc_id, np.frombuffer(ids.as_buffer(), "<u4"))
                if writer.count >= file_ids:
                    yield finish()
                    writer, number = None, number + 1
        if writer is not None:
            yield finish()

    return write


def write_token_files(tokens: DataFrame, folder: str, bits: int, file_ids: int = FILE_IDS, encode: Callable | None = None) -> None:
    """Write ``tokens`` below ``folder``, in the order its partitions have.

    They have ``doc_id`` and ``ids``, little-endian unsigned 32-bit numbers, or
    else columns that ``encode`` makes these of, batch by batch, in the tasks that write.

    ``folder`` must not exist yet and be one that all executors can write to.
    The files go to ``data``. ``index`` lists those that count, in order, with
    the numbers of their ids and documents and the first document's id; what a
    lost or repeated task left behind isn't listed. An empty table gives an
    empty index.
    """
    uri = full_path(tokens.sparkSession, folder)
    system, path = pa.fs.FileSystem.from_uri(uri)
    system.create_dir(f"{path}/data", recursive=True)
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    write = _write_files(f"{uri}/data", bits, file_ids)
    written = tokens.mapInArrow(
        (lambda batches: write(encode(batches))) if encode else write, f"file string, part long, number long, n_ids long, n_documents long, first_id {id_type}")
    written.write.parquet(f"{folder}/index")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each file, a few megabytes of ids at a time."""
    for batch in batches:
        for name, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
            file = TokenFile(np.frombuffer(content.as_buffer(), np.uint8))
            begins = np.append(0, file.ends[:-1])
            at = 0
            while at < len(file.ends):
                to = max(at + 1, int(np.searchsorted(file.ends, begins[at] + _BATCH_BYTES // 4, side="right")))
                data = pa.py_buffer(file.ids(int(begins[at]), int(file.ends[to - 1])).astype("<u4"))
                limits = pa.py_buffer((4 * (np.append(begins[at:to], file.ends[to - 1]) - begins[at])).astype(np.int64))
                ids = pa.Array.from_buffers(pa.large_binary(), to - at, [None, limits, data]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * (to - at)), file.doc_id.slice(at, to - at).combine_chunks(), pa.array(begins[at:to]), ids],
                    names=["file", "doc_id", "at", "ids"])
                at = to


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of all files below ``folder``: ``file``, ``doc_id``, ``at`` (place in the file) and ``ids``."""
    id_type = spark.read.parquet(f"{folder}/index").schema["first_id"].dataType.simpleString()
    files = spark.read.format("binaryFile").load(f"{folder}/data").select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInArrow(_read_files, f"file string, doc_id {id_type}, at long, ids binary")


def with_starts(documents: DataFrame, folder: str) -> DataFrame:
    """Replace ``file`` and ``at`` by ``start``, the ids in all files before a document; drops files that don't count."""
    index = documents.sparkSession.read.parquet(f"{folder}/index")
    before = F.sum("n_ids").over(Window.orderBy("part", "number")) - F.col("n_ids")  # one row per file
    starts = index.select("file", before.alias("before"))
    return documents.join(starts, "file").withColumn("start", F.col("before") + F.col("at")).drop("file", "at", "before")


def store_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode all ``docs`` (``doc_id``, ``text``) and write their ids to files below ``folder``, in ascending order of doc_id.

    Null ids come first. Rows that repeat an id are ordered by a hash of their
    text; they and equal rows are all written. Null and empty texts have only
    the end id. Texts are encoded whole; unless the tokenizer drops white space,
    this takes some 50 times their size in memory. Other columns are ignored.
    """
    # The last two keys part rows that repeat an id, so that not even those of one id have to meet in one task.
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"), F.monotonically_increasing_id().alias("row"))
    ordered = ordered.repartitionByRange("doc_id", "tie", "row").sortWithinPartitions("doc_id", "tie", "row")
    bits = max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end).bit_length()
    write_token_files(ordered.select("doc_id", "text"), folder, bits, encode=_encode_texts(tokenizer, end))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and list, from these, where each document lies and a checksum of its ids.

    ``tokenizer`` is a file of the tokenizers library; by default the
    49,408-piece one in the folder that the environment variable TOKENIZER_DIR
    names.
    """
    folder = work_dir(spark, "tokens", uuid.uuid4().hex)
    store_tokens(read_table(spark, tables_dir, "documents"), folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = read_token_files(spark, folder).select(
        "file", "at", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return with_starts(found, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
