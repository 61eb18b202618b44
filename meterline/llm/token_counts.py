"""Count the tokens a unigram tokenizer makes, without making them.

An Aho-Corasick automaton lists every vocabulary piece that ends at a
character; dynamic programming keeps the best score and the number of pieces up
to there. Of equal scores the path whose last piece begins first wins, as in
the tokenizer itself, so counts agree exactly.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.catalog import read_table

# Stands for a blank, and begins every word of the vocabulary.
BLANK = "▁"
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Words whose counts a Python worker remembers; beyond that it forgets all and goes on.
_REMEMBERED = 400_000

Vocabulary = tuple[tuple[str, float], ...]


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and log probabilities of a sentencepiece model file, without control symbols.

    A BPE model file has merge ranks in place of probabilities; its n-th piece
    then gets the logarithm of 1 / n, as word frequencies fall with rank.
    Byte pieces are left out: they only stand in for unknown characters.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s <= 0 and float(s).is_integer() for s in scores):
        scores = [-math.log(n) for n in range(1, len(ids) + 1)]
    return tuple((model.id_to_piece(i), s) for i, s in zip(ids, scores, strict=True))


class TokenCounter:
    """Counts pieces of one vocabulary; unknown characters count one piece per UTF-8 byte."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.letters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Pieces of a text. A blank is put before it, and each blank begins a word of its own."""
        if not text:
            return 0
        known, total = self.known, 0
        for word in text.replace(BLANK, " ").split(" "):
            n = known.get(word)
            if n is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                n = known[word] = self.count_word(BLANK + word)
            total += n
        return total

    def count_word(self, word: str) -> int:
        """Pieces on the best path through one word."""
        best: list[float] = [0.0] + [-math.inf] * len(word)
        pieces = [0] * (len(word) + 1)
        found: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self.pieces.iter(word):
            found[last + 1].append(piece)
        for end in range(1, len(word) + 1):
            for length, score in found[end]:  # the longest first, so that it wins a tie
                if best[end - length] + score > best[end]:
                    best[end], pieces[end] = best[end - length] + score, pieces[end - length] + 1
            letter = word[end - 1]
            if letter not in self.letters and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                pieces[end] = pieces[end - 1] + len(letter.encode("utf-8", "replace"))
        return pieces[-1]


@lru_cache(maxsize=1)
def _counter(vocabulary: Vocabulary) -> TokenCounter:
    """Kept by each Python worker with the words it has counted."""
    return TokenCounter(vocabulary)


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of each text; 0 for null and empty texts. Texts of any length are counted whole."""

    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "long").asNondeterministic()(text)


def document_token_counts(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, and characters per token, for budgeting a training run.

    ``model`` is a sentencepiece model file; by default the 32,000-piece model
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").withColumn("n_tokens", token_count(F.col("text"), vocabulary))
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", "n_tokens", length.alias("n_characters"),
                       F.try_divide(length, F.col("n_tokens")).alias("characters_per_token"))
