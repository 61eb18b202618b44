"""Language identification by rank-order profiles of character n-grams.

Each language keeps its most frequent n-grams in order. A text is compared by
out-of-place distance: for each of its own most frequent n-grams, how far its
rank lies from the rank in the profile, or the full profile length where the
profile lacks it. The nearest profile names the language.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.catalog import read_table

PROFILE_SIZE = 300
# Labelled rows that each profile is learned from, about; ranks of the first few hundred n-grams settle long before.
FIT_ROWS = 40_000
# Texts are sampled in so many parts of a language.
_PARTS = 1 << 16
UNDETERMINED = "und"
# Texts are cut into n-grams in pieces of this many characters while profiles are counted.
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point -> itself where it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)), np.int64, sys.maxunicode + 1)


def _ngrams(text: str) -> np.ndarray:
    """Packed n-grams of one to three characters; each word has a blank (0) on both sides."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate(([0], _letters()[points], [0]))
    blank = letters == 0
    letters = letters[~(blank & np.concatenate(([False], blank[:-1])))]
    one, two, three = letters, letters[1:], letters[2:]
    pairs = one[:-1] | (two << 21)
    triples = one[:-2] | (two[:-1] << 21) | (three << 42)
    return np.concatenate((one[one > 0], pairs, triples[two[:-1] > 0]))


def _counted(grams: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        return np.unique(grams, return_counts=True)
    values, where = np.unique(grams, return_inverse=True)
    return values, np.bincount(where, weights, len(values)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language over a whole partition before anything is shuffled."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def settle(lang: str) -> None:
        grams, counts = _counted(np.concatenate(waiting.pop(lang)))
        if lang in totals:
            old, old_counts = totals[lang]
            grams, counts = _counted(np.concatenate((old, grams)), np.concatenate((old_counts, counts)))
        totals[lang] = grams, counts

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            whole = text.as_py()
            for at in range(0, len(whole), _PIECE):
                waiting.setdefault(lang, []).append(_ngrams(whole[at : at + _PIECE]))
                if sum(map(len, waiting[lang])) > 4 * _PIECE:
                    settle(lang)
    for lang in list(waiting):
        settle(lang)
    for lang, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                         names=["lang", "gram", "n"])


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, fit_rows: int = FIT_ROWS) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    ``labelled`` has columns ``text`` and ``lang``; rows where either is null
    teach nothing. A language with up to ``fit_rows`` rows is learned from all
    of them. Of any other, parts by a hash of the text are taken until they
    have that many rows; their texts count whole. Equal counts are ordered by
    the packed n-gram, so the same rows always give the same profiles. What
    comes back is ``size`` numbers per language.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(_PARTS))
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    parts = known.groupBy("lang", part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("part")) - F.col("n")
    last = parts.withColumn("before", before).where(F.col("before") < fit_rows).groupBy("lang").agg(F.max("part").alias("last"))
    known = known.join(F.broadcast(last), "lang").where(part <= F.col("last")).select("lang", "text")
    counts = known.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def nearest_language(profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to its language and a score from 0 to 1.

    The score is one minus the distance as a share of the largest possible
    distance. A text that is null or has no letter, or a model without any
    profile, gives ``und`` and 0. Equal distances go to the first language by
    name.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in names])) if names else np.zeros(0, np.int64)
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)  # the last row stands for n-grams in no profile
    for column, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), column] = np.arange(len(profiles[name]))

    def detect(text: str | None) -> tuple[str, float]:
        grams, counts = np.unique(_ngrams(text), return_counts=True) if text and names else (np.zeros(0, np.int64),) * 2
        if not (grams > 0).any():
            return UNDETERMINED, 0.0
        top = grams[np.lexsort((grams, -counts))[:size]] if len(grams) <= size else _most_frequent(grams, counts, size)
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        found = ranks[np.where(known[at] == top, at, len(known))]
        apart = np.where(found < 0, size, np.abs(found - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return names[best], float(1 - apart[best] / (size * len(top)))

    return detect


def _most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` n-grams by falling count, then by value, sorting only those that can be among them."""
    least = np.partition(counts, len(counts) - size)[len(counts) - size]
    some = counts >= least
    grams, counts = grams[some], counts[some]
    return grams[np.lexsort((grams, -counts))[:size]]


def detect_language(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """Struct (lang, score) for a text column; see :func:`nearest_language`. Other columns never matter."""

    def predict(texts: pa.Array) -> pa.Array:
        detect = nearest_language(profiles, size)
        found = [detect(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Documents whose crc32(doc_id as text) leaves 2 when divided by 4 are held
    out: they teach nothing, so their predictions measure the accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language_profiles(docs.where(~F.col("held_out")))
    found = docs.withColumn("found", detect_language(F.col("text"), profiles))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
