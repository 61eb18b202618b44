"""Find passages of benchmark items in a corpus with one Aho-Corasick automaton.

Every run of ``window`` words of an item is a pattern. Texts are normalised in
one pass over their bytes, scanned once, and each match is mapped back to word
numbers and to character positions of the original text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.session import reliable_checkpoint

WINDOW = 10
# Most bytes of item text in one automaton; it takes some hundred times as much memory.
AUTOMATON_BYTES = 1 << 20

# Lower-cases A-Z and turns ASCII other than letters and digits into blanks; other bytes belong to words.
_NORMAL = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

_RESULT = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"


def normal_words(text: str | None) -> list[bytes]:
    """Words as compared here: ASCII letters and digits and all other characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _haystack(words: list[bytes]) -> str:
    """Words between single blanks, one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


@dataclass
class PassageFinder:
    """The automaton over all windows of some items. Items of fewer words than a window are one window."""

    automaton: ahocorasick.Automaton

    @classmethod
    def of(cls, items: Iterable[tuple[str | None, str | None]], window: int) -> PassageFinder:
        owners: dict[str, tuple[int, set[str]]] = {}
        for item, text in items:
            words = normal_words(text)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                part = words[at : at + window]
                owners.setdefault(_haystack(part), (len(part), set()))[1].update({item} - {None})
        automaton = ahocorasick.Automaton()
        for pattern, owner in owners.items():
            automaton.add_word(pattern, owner)
        if owners:
            automaton.make_automaton()
        return cls(automaton)

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, word ranges hit (merged, in order) and items found."""
        words = normal_words(text)
        if not words or not len(self.automaton):
            return len(words), [], set()
        ends: list[tuple[int, int]] = []
        items: set[str] = set()
        line = _haystack(words)
        for position, (length, owners) in self.automaton.iter(line):
            ends.append((position, length))
            items |= owners
        if not ends:
            return len(words), [], set()
        blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        ranges = sorted((int(last) - length, int(last)) for last, (_, length) in zip(
            np.searchsorted(blanks, [p for p, _ in ends]), ends, strict=True))
        return len(words), _merged(ranges), items


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[str | None, str | None], ...], window: int) -> PassageFinder:
    """Kept by each Python worker, so later tasks of the same scan don't build it again."""
    return PassageFinder.of(items, window)


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges given in order of their start."""
    out: list[tuple[int, int]] = []
    for start, end in ranges:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _characters(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as character ranges of the original text."""
    raw = text.encode("utf-8", "replace")
    solid = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False])).astype(np.int8)))
    # Bytes 0x80 to 0xBF continue a character; counting the others turns byte positions into characters.
    lead = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return [{"start": int(lead[edges[2 * a]]), "end": int(lead[edges[2 * b - 1]])} for a, b in ranges]


def _ranges_of(text: str, spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """The reverse of :func:`_characters`."""
    return [(len(normal_words(text[: s["start"]])), len(normal_words(text[: s["end"]]))) for s in spans]


def _scan(text: Column, before: Column, items: tuple[tuple[str | None, str | None], ...], window: int) -> Column:
    """Struct of findings per text, added to what an earlier automaton found."""

    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        finder = _finder(items, window)
        out = []
        for value, old in zip(texts, earlier, strict=True):
            whole, old = value.as_py(), old.as_py()
            n_words, ranges, found = finder.find(whole)
            if old and old["spans"]:
                ranges, found = _merged(sorted(ranges + _ranges_of(whole, old["spans"]))), found | set(old["items"])
            out.append({"n_words": n_words, "n_hit": sum(b - a for a, b in ranges), "items": sorted(found),
                        "spans": _characters(whole, ranges) if ranges else []})
        return pa.array(out, _ARROW)

    scan.__annotations__ = {"texts": pa.Array, "earlier": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, _RESULT).asNondeterministic()(text, before)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, result: str = "passages",
                  automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Add a column ``result`` to ``docs``: which words belong to passages of ``benchmark`` items.

    It is a struct of ``n_words``; ``n_hit``, the words inside any occurrence
    of a window; ``items``, the ids of items with an occurring window, sorted
    as strings; and ``spans``, the merged character ranges hit in the original
    text. ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; further columns are kept, and a column already named ``result``
    is replaced. Null and empty texts have no words and hit nothing. Items
    without id count as hits but are not listed; rows that share an id are
    one item. Items are read in blocks of at most about ``automaton_bytes``,
    one scan per block, so a large benchmark costs more scans, not more memory.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // automaton_bytes) or 1
    found = docs.withColumn(result, F.lit(None).cast(_RESULT))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = tuple(sorted({(r.item_id, r.text) for r in part.collect()}, key=str))
        if block:
            found = reliable_checkpoint(found)
        found = found.withColumn(result, _scan(F.col("text"), F.col(result), rows, window))
    return found


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items those are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.col("passages.items")
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("passages.n_hit") > 0).alias("contaminated"))
