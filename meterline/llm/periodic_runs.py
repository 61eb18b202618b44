"""Find and collapse periodic runs of words with string synchronising sets.

At every dyadic scale a few positions are selected by hashes of the words that
follow them, so equal passages select equal positions. Two selected positions
that are followed by the same words propose their distance as a period. Inside
stretches of a much smaller period nothing is selected: those are known from
smaller scales, and where two of them meet they propose the periods that the
selected positions leave out. Each proposal is then extended as far as it holds.
So all runs are found, in time close to linear in the number of words.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import SLICE_BYTES, mix, slices, words_of

# Shortest run reported, in words.
SHORTEST = 12

_RESULT = "n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_PRIME = np.uint64((1 << 61) - 1)
_BASE = 0x1B873593CC9E2D51
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64((1 << 64) - 1)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product modulo 2^61 - 1, from halves of 32 bits."""
    low, high, half = np.uint64(0xFFFFFFFF), np.uint64(32), np.uint64((1 << 29) - 1)
    a0, a1, b0, b1 = a & low, a >> high, b & low, b >> high
    middle, least = a1 * b0 + a0 * b1, a0 * b0
    total = (a1 * b1 << np.uint64(3)) + (middle >> np.uint64(29)) + ((middle & half) << high) + (least & _PRIME) + (least >> np.uint64(61))
    return _rest(total)


def _rest(x: np.ndarray) -> np.ndarray:
    x = (x & _PRIME) + (x >> np.uint64(61))
    return np.where(x >= _PRIME, x - _PRIME, x)


@lru_cache(maxsize=1)
def _powers(bits: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate((out, _times(out, np.uint64(pow(_BASE, 1 << k, int(_PRIME))))))
    return out


class _Passages:
    """Compares passages of a sequence of word codes by fingerprints of its beginnings."""

    def __init__(self, code: np.ndarray) -> None:
        self.power = _powers(len(code).bit_length())
        terms = _times(_rest(code), self.power[: len(code)])
        low, high = np.cumsum(terms & np.uint64(0x7FFFFFFF)), np.cumsum(terms >> np.uint64(31))
        self.upto = np.append(np.uint64(0), _rest(_rest(low) + _times(_rest(high), np.uint64(1 << 31))))

    def equal(self, at: np.ndarray, later: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        one = _rest(self.upto[at + length] + _PRIME - self.upto[at])
        other = _rest(self.upto[later + length] + _PRIME - self.upto[later])
        return _times(one, self.power[later - at]) == other

    def extend(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest stretch around each place in which words ``period`` apart agree: its first word and its end."""
        end = len(self.upto) - 1
        first, last = at.copy(), at + period
        for backwards in (False, True):
            # The step doubles as long as any place follows, then halves back to one word.
            live, step = np.arange(len(at)), 1
            while len(live):
                begin = first[live] - step if backwards else last[live] - period[live]
                inside = (begin >= 0) if backwards else (begin + period[live] + step <= end)
                live, begin = live[inside], begin[inside]
                live = live[self.equal(begin, begin + period[live], step)]
                if backwards:
                    first[live] -= step
                else:
                    last[live] += step
                if len(live):
                    step *= 2
            while step > 1:
                step //= 2
                begin = first - step if backwards else last - period
                live = np.flatnonzero((begin >= 0) if backwards else (begin + period + step <= end))
                live = live[self.equal(begin[live], begin[live] + period[live], step)]
                if backwards:
                    first[live] -= step
                else:
                    last[live] += step
        return first, last


class Runs(NamedTuple):
    """Maximal stretches of words by their smallest period, at least twice as long as it."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _smallest(found: list[Runs]) -> Runs:
    """Each stretch once, with its smallest period."""
    start, end, period = (np.concatenate([r[i] for r in found]) for i in range(3))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    return Runs(start[new], end[new], period[new])


def _adjacent(code: np.ndarray, period: int) -> Runs:
    """Runs of a very small period, from comparing all words with those ``period`` later."""
    same = np.concatenate(([False], code[:-period] == code[period:], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= 2 * period
    return Runs(start[long], end[long], np.full(int(long.sum()), period))


def _selected(ids: np.ndarray, scale: int, known: Runs) -> np.ndarray:
    """Places whose own hash, or that of the place ``scale`` later, is the smallest between the two.

    ``ids`` are hashes of the next ``scale`` words. Words with a period of up to a third of the scale are passed over.
    """
    small = (3 * known.period <= scale) & (known.end - known.start >= scale)
    if small.any():
        change = np.zeros(len(ids) + 1, np.int32)
        np.add.at(change, known.start[small], 1)
        np.add.at(change, known.end[small] - scale + 1, -1)
        ids = np.where(np.cumsum(change[:-1]) > 0, _NONE, ids)
    least, span = ids, 1
    while span < scale:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    here, later = ids[:-scale], ids[scale:]
    least = np.minimum(least[: len(here)], later)
    return np.flatnonzero((least != _NONE) & ((here == least) | (later == least)))


def _proposed(places: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from 3 up to 6 scales, at which the same context comes again."""
    at, period, lag = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    while lag < len(places):
        apart = places[lag:] - places[:-lag]
        near = apart < 6 * scale
        if not near.any():
            break
        same = np.flatnonzero(near & (apart >= 3 * scale) & (context[lag:] == context[:-lag]))
        at.append(places[same])
        period.append(apart[same])
        lag += 1
    return np.concatenate(at), np.concatenate(period)


def _where_regions_meet(passages: _Passages, known: Runs, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, from 3 up to 6 scales, of runs that reach from one region of a small period into the next.

    Two such regions have the same words in the same order but are out of step where they meet.
    """
    order = np.lexsort((known.start, known.period))
    a, b = order[:-1], order[1:]
    length = np.minimum(known.end[a] - known.start[a], known.end[b] - known.start[b])
    meet = (known.period[a] == known.period[b]) & (3 * known.period[a] <= scale) & (known.start[b] <= known.end[a]) & (length >= 3 * scale)
    a, b, length = a[meet], b[meet], length[meet]
    small = known.period[a]
    # How far the second region is out of step with the first: one of as many places as the small period has words.
    pair = np.repeat(np.arange(len(a)), small)
    shift = np.arange(len(pair)) - np.repeat(np.cumsum(small) - small, small)
    agree = passages.equal(known.start[a][pair], known.start[b][pair] + shift, small[pair])
    pair, shift = pair[agree], shift[agree]
    a, b, length, small = a[pair], b[pair], length[pair], small[pair]
    first = 3 * scale + (known.start[b] + shift - known.start[a] - 3 * scale) % small
    count = np.maximum(0, -(-(np.minimum(length + 1, 6 * scale) - first) // small))
    pair = np.repeat(np.arange(len(a)), count)
    period = first[pair] + small[pair] * (np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count))
    a, b = a[pair], b[pair]
    at = np.maximum(known.start[a], known.start[b] - period)
    long = np.minimum(known.end[a], known.end[b] - period) - at >= period
    return at[long], period[long]


def find_runs(code: np.ndarray, longest: int) -> Runs:
    """All runs of a sequence of word codes that has no run over more than ``longest`` words."""
    known = _smallest([_adjacent(code, 1), _adjacent(code, 2)] if len(code) > 2 else [Runs(*np.zeros((3, 0), np.int64))])
    passages, ids, scale = _Passages(code), code, 1
    while 6 * scale <= longest:
        context = mix(ids[:-scale] * _ODD + ids[scale:])
        places = _selected(ids, scale, known)
        at, period = (np.concatenate(x) for x in zip(
            _proposed(places, context[places], scale), _where_regions_meet(passages, known, scale), strict=True))
        if len(at):
            # Places with the same period and overlapping contexts belong to one run; the first stands for all.
            order = np.lexsort((at, period))
            at, period = at[order], period[order]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(period) != 0) | (np.diff(at) > 2 * scale)
            at, period = at[new], period[new]
            start, end = passages.extend(at, period)
            long = end - start >= 2 * period
            known = _smallest([known, Runs(start[long], end[long], period[long])])
        ids, scale = context, 2 * scale
    return known


def _of_texts(texts: pa.Array, shortest: int) -> pa.StructArray:
    """The runs of each text, and its words without the repetitions in them."""
    words = words_of(texts)
    counts = np.diff(words.first)
    # An end that no other place equals follows each text, so no run crosses it.
    ends = words.first[1:] + np.arange(len(texts))
    code = np.zeros(len(words.code) + len(texts), np.uint64)
    code[ends] = mix(mix(np.arange(1, len(texts) + 1, dtype=np.uint64)) ^ _ODD)
    code[np.arange(len(words.code)) + words.text] = words.code
    runs = find_runs(code, int(counts.max(initial=0)))
    order = np.lexsort((runs.period, runs.start))
    order = order[(runs.end - runs.start)[order] >= shortest]
    start, end, period = (x[order] for x in runs)
    change = np.zeros(len(code) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    stays = np.cumsum(change[:-1]) == 0

    collapsed, begins = [], ends - counts
    for value, first, last in zip(texts, begins.tolist(), ends.tolist(), strict=True):
        own = (value.as_py() or "").encode("utf-8", "replace").split()
        here = stays[first:last]
        collapsed.append(b" ".join(own if here.all() else compress(own, here.tolist())))
    text = np.searchsorted(ends, start)
    parts = [pa.array(x, pa.int64()) for x in (start - begins[text], end - start, period)]
    limits = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts)))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(limits), pa.StructArray.from_arrays(parts, names=["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                      names=["n_words", "runs", "collapsed"])


def word_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """Struct per text: ``n_words``, its ``runs`` and ``collapsed``; see :func:`collapse_runs`."""

    def find(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_of_texts(part, shortest) for _, part in slices(texts, SLICE_BYTES)] or [_of_texts(texts, shortest)])

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, _RESULT).asNondeterministic()(text)


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find the periodic runs in the words of every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``runs`` and ``collapsed``. A run is a
    stretch of at least ``shortest`` words and two periods, as long as its
    smallest period holds; it has ``start`` (word number from 0), ``length``
    and ``period``, and runs are in order of start, then period. ``collapsed``
    keeps the first period of every run and all words outside runs, joined by
    one blank. Words are parted by white space and compared as they stand. A
    null or empty text has no words and no runs; rows are handled one by one,
    so repeated rows and ids do no harm. Texts are read whole; working memory
    is some 30 times the longest text. Other columns are ignored.
    """
    found = docs.select("doc_id", word_runs(F.col("text"), shortest).alias("found"))
    return found.select("doc_id", "found.*")
