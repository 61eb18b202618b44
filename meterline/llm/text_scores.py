"""Score texts by online logistic context mixing, beside a word-frequency base.

Common words, the end of a text and "another word" are coded in the bits of a
Huffman code. Three predictors guess each bit from hashed contexts: none, the
last very common word (which gives away language and style), and the previous
word. Their counts come from the training texts. A mixer adds their logits; how
often the context was seen gates which set of weights it uses. The weights are
corrected on the text itself, block by block, always after a block has been
scored. Words that are not common add their share of all such words, so the
whole is the probability of the text's tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.llm.words import SLICE_BYTES, mix, slices, words_of
from meterline.session import reliable_checkpoint

PREDICTORS = 3
# Slots per predictor, as a power of two; the model's size depends on this alone.
SLOT_BITS = 21
# Words at least this common, as a share of all, have a code of their own; there are at most 2^17 of them.
COMMON = 2.0**-17
# So many of the most common words serve as contexts of all that follows them.
TELLING = 64
# Times a bit was seen after the previous word, from which each next set of weights is used.
GATES = (4, 64)
# First weights of the three predictors, for each gate.
FIRST_WEIGHTS = ((0.1, 0.9, 0.0), (0.1, 0.8, 0.1), (0.1, 0.6, 0.3))
# Bits scored with the same weights, and how far one bit moves them.
BLOCK = 256
RATE = 0.002

_CHUNK = 1 << 14


class Code(NamedTuple):
    """A binary code of symbols. Symbols are the common words, by hash, then "another word", then the end of a text."""

    words: np.ndarray
    telling: np.ndarray
    length: np.ndarray
    begin: np.ndarray  # where a symbol's bits and tree nodes begin
    bits: np.ndarray
    nodes: np.ndarray


def huffman_code(words: np.ndarray, counts: np.ndarray, others: int, ends: int) -> Code:
    """The code with the fewest bits for ``words`` (sorted hashes) that occur ``counts`` times."""
    weight = [*counts.tolist(), others, ends]
    heap = [(n + 1, symbol) for symbol, n in enumerate(weight)]
    heapq.heapify(heap)
    above: dict[int, tuple[int, int]] = {}
    for node in range(len(weight), 2 * len(weight) - 1):
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        above[low[1]], above[high[1]] = (node, 0), (node, 1)
        heapq.heappush(heap, (low[0] + high[0], node))
    bits, nodes, length = [], [], []
    for symbol in range(len(weight)):
        path, at = [], symbol
        while at in above:
            at, bit = above[at]
            path.append((bit, at))
        length.append(len(path))
        bits += [bit for bit, _ in reversed(path)]
        nodes += [node for _, node in reversed(path)]
    least = np.sort(counts)[-TELLING] if len(counts) >= TELLING else 0
    size = np.array(length)
    return Code(words, np.append(counts >= least, [False, False]), size, np.cumsum(size) - size, np.array(bits, np.uint8), np.array(nodes, np.uint64))


def _symbols(words: np.ndarray, code: Code) -> np.ndarray:
    """Symbol of each word hash."""
    if not len(code.words):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(code.words, words), len(code.words) - 1)
    return np.where(code.words[at] == words, at, len(code.words))


def _coded(column: pa.Array, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every bit of the texts, its slot for each predictor, the bits of each text, and the words not common with their text."""
    words = words_of(column, lower=True)
    own = words.code.view(np.int64)
    symbol = np.full(len(own) + len(column), len(code.words) + 1)
    place = np.arange(len(own)) + words.text
    symbol[place] = found = _symbols(own, code)
    token = np.zeros(len(symbol), np.uint64)
    token[place] = words.code
    first = words.first[:-1] + np.arange(len(column))  # a text's first token
    before = np.append(np.uint64(1), token[:-1])[: len(token)]
    before[first] = 1
    # The latest telling word before each token of the same text; the text's start where there is none.
    here = np.arange(len(symbol))
    latest = np.append(0, np.maximum.accumulate(np.where(code.telling[symbol], here, -1))[:-1])[: len(symbol)]
    start = np.repeat(first, np.diff(np.append(first, len(symbol))))
    told = np.where(latest >= start, token[latest], np.uint64(2))

    length = code.length[symbol]
    owner = np.repeat(here, length)
    upto = np.append(0, np.cumsum(length))
    at = np.arange(len(owner)) - np.repeat(upto[:-1] - code.begin[symbol], length)
    node = code.nodes[at] * np.uint64(0x9E3779B97F4A7C15)
    shift = np.uint64(64 - SLOT_BITS)
    slots = np.stack([mix(node) >> shift, mix(node ^ told[owner]) >> shift, mix(node ^ before[owner]) >> shift])
    other = found == len(code.words)
    return code.bits[at], slots.astype(np.int64), np.diff(upto[np.append(first, len(symbol))]), own[other], words.text[other]


def _count_bits(code: Code):
    """Zeros and ones seen in every slot by one task, in chunks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((PREDICTORS, 2 << SLOT_BITS), np.uint32)
        for batch in batches:
            for _, part in slices(batch.column(0), 2 * SLICE_BYTES):
                bit, slots, *_ = _coded(part, code)
                for k in range(PREDICTORS):
                    seen[k] += np.bincount(slots[k] * 2 + bit, minlength=2 << SLOT_BITS).astype(np.uint32)
        chunks = seen.reshape(-1, _CHUNK)
        for at in np.flatnonzero(chunks.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([chunks[at].tobytes()], pa.binary())], names=["chunk", "seen"])

    return count


def _add_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Logit and gate of every slot, from the counts of all tasks."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, seen in zip(batch.column("chunk").to_pylist(), batch.column("seen").to_pylist(), strict=True):
            total[at] = total.get(at, 0) + np.frombuffer(seen, np.uint32).astype(np.float64)
    for at, seen in total.items():
        zeros, ones = seen[::2], seen[1::2]
        logit = np.log((ones + 0.4) / (zeros + 0.4)).astype(np.float32)
        gate = np.searchsorted(GATES, zeros + ones, side="right").astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([logit.tobytes()], pa.binary()), pa.array([gate.tobytes()], pa.binary())],
                                         names=["chunk", "logit", "gate"])


class BitModel(NamedTuple):
    """What the predictors have learned: the code, a logit for every slot, and a gate for every slot of the last one."""

    code: Code
    logit: np.ndarray
    gate: np.ndarray


def learn_bits(texts: DataFrame, code: Code) -> BitModel:
    """Learn from the column ``text`` of all training texts. The model has under 40 MB however much text there is."""
    counted = texts.select("text").mapInArrow(_count_bits(code), "chunk long, seen binary")
    summed = counted.repartition("chunk").mapInArrow(_add_chunks, "chunk long, logit binary, gate binary")
    logit = np.zeros(((PREDICTORS << SLOT_BITS) * 2 // _CHUNK, _CHUNK // 2), np.float32)
    gate = np.zeros(logit.shape, np.uint8)
    for row in summed.toLocalIterator():
        logit[row.chunk] = np.frombuffer(row.logit, np.float32)
        gate[row.chunk] = np.frombuffer(row.gate, np.uint8)
    return BitModel(code, logit.reshape(PREDICTORS, -1), gate.reshape(PREDICTORS, -1)[-1].copy())


def text_log2(column: pa.Array, model: BitModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log2 probability of each text's coded bits, and its words that are not common with their text's number.

    Texts advance side by side, one block at a time, each with its own weights.
    """
    bit, slots, sizes, others, of = _coded(column, model.code)
    sign = bit.astype(np.float32) * 2 - 1
    guess = np.stack([model.logit[k][slots[k]] for k in range(PREDICTORS)], axis=1) * sign[:, None]
    gate = model.gate[slots[-1]]
    begin = np.cumsum(sizes) - sizes
    weights = np.tile(np.array(FIRST_WEIGHTS, np.float32), (len(column), 1, 1))
    total = np.zeros(len(column))
    order = np.argsort(-sizes, kind="stable")
    for done in range(0, int(sizes.max(initial=0)), BLOCK):
        live = order[: np.searchsorted(-sizes[order], -done)]
        inside = done + np.arange(BLOCK) < sizes[live][:, None]
        place = np.where(inside, begin[live][:, None] + done + np.arange(BLOCK), 0)
        seen, chosen = guess[place], gate[place]
        mixed = np.einsum("dbk,dbk->db", seen, weights[live[:, None], chosen])
        # The chance given to the bit that came is 1 / (1 + e^-mixed); what it lacks to 1 drives the correction.
        shrink = np.exp(-np.abs(mixed))
        total[live] -= np.where(inside, np.maximum(-mixed, 0) + np.log1p(shrink), 0).sum(axis=1, dtype=np.float64) / np.log(2)
        miss = np.where(inside, np.where(mixed > 0, shrink, 1) / (1 + shrink), 0).astype(np.float32)
        for g in range(len(FIRST_WEIGHTS)):
            weights[live, g] += RATE * np.einsum("db,dbk->dk", miss * (chosen == g), seen)
    return total, others, of


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes and how often they occur, added up per slice of text."""
    for batch in batches:
        for _, part in slices(batch.column(0), 8 * SLICE_BYTES):
            code, n = np.unique(words_of(part, lower=True).code.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], names=["word", "n"])


def _score(text: Column, model, counts) -> Column:
    """Struct per text: words, log2 probability of its bits, what common words add to the base, hashes of all other words."""

    def score(texts: pa.Array) -> pa.Array:
        code, logs = model.value.code, np.log10(counts.value + 1.0)
        n, bits, base = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
        rest, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for _, part in slices(texts, SLICE_BYTES // 2):
            words = words_of(part, lower=True)
            symbol = _symbols(words.code.view(np.int64), code)
            common = symbol < len(code.words)
            log2, others, of = text_log2(part, model.value)
            n.append(np.diff(words.first))
            bits.append(log2)
            base.append(np.bincount(words.text[common], logs[symbol[common]], len(part)))
            rest.append(others)
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(of, minlength=len(part))))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n), pa.int64()), pa.array(np.concatenate(bits)), pa.array(np.concatenate(base)),
             pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(rest)))],
            names=["n", "bits", "base", "rest"])

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "n long, bits double, base double, rest array<long>").asNondeterministic()(text)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score all ``docs`` (``doc_id``, ``text``) by models learned from the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (sum of log10 of
    add-one word frequencies), ``score`` (log10 probability by context mixing)
    and ``bits_per_byte``. Both scores treat all words never seen in training
    as one word. A null text counts as empty: it has only its end. Rows are
    scored one by one, so repeated rows and ids do no harm. Without training
    rows every bit has even odds and no token is known.
    """
    context = docs.sparkSession.sparkContext
    learned = docs.where(training).select("text")
    counts = reliable_checkpoint(learned.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = learned.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = words + ends, distinct + (ends > 0)
    is_common = F.col("n") >= max(1.0, words * COMMON)
    often = counts.where(is_common).orderBy("word").toPandas()
    often_n = often["n"].to_numpy(np.int64)
    code = huffman_code(often["word"].to_numpy(np.int64), often_n, words - int(often_n.sum()), ends)
    model = context.broadcast(learn_bits(learned, code))

    # The row number is stored with the rows, so it stays the same when a task is repeated later.
    size = F.octet_length(F.coalesce("text", F.lit("")))
    scored = docs.select("doc_id", size.alias("bytes"), _score(F.col("text"), model, context.broadcast(often_n)).alias("s"))
    scored = reliable_checkpoint(scored.select("doc_id", "bytes", "s.*", F.monotonically_increasing_id().alias("row")))
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts.where(~is_common), "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("rare"), F.count("*").alias("n_rare"))
    joined = scored.select("*", F.size("rest").alias("others")).drop("rest").join(rare, "row", "left").na.fill(0, ["rare", "n_rare"])

    log10 = lambda x: float(np.log10(x))
    n_tokens = F.col("n") + 1
    base = F.col("base") + F.col("rare") + log10(ends + 1) - n_tokens * log10(tokens + kinds + 1)
    # Add-one shares among the words that are not common, the unknown word included.
    share = F.col("rare") - F.col("others") * log10(words - int(often_n.sum()) + distinct - len(often_n) + 1)
    score = F.col("bits") * log10(2) + share
    known = F.col("n") - F.col("others") + F.col("n_rare") + int(ends > 0)
    return joined.select(
        "doc_id", n_tokens.alias("n_tokens"), known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), score.alias("score"), (-score / log10(2) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; one in seven, by a hash of the id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
