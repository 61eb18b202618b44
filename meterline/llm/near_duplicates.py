"""Near-duplicate documents by one-permutation hashing.

Each text's 5-word shingles are hashed once and dealt to bins by their value;
the smallest value of every bin is the signature, and empty bins borrow from
full ones by a fixed random walk (optimal densification). Bands of the
signature put similar texts into common buckets. In every bucket the members
are compared with one centre, a star, so that large groups cost as many pairs
as they have members; those that stay apart are compared with their whole
bucket in blocks. All links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.llm.graph import connected_components
from meterline.llm.membership import likely_members
from meterline.llm.words import mix, runs, slices, words_of
from meterline.session import reliable_checkpoint

SHINGLE = 5
# Bins per band, and how likely a pair that is just similar enough may share no band.
ROWS = 6
MISSED = 3e-7
# Shingle hashes have 50 bits, which leaves 14 for the text's number when all are sorted in one array.
_BITS = 50
_SLICE_ROWS = 1 << 14
# A block compares about so many texts, or texts with so many shingles, with as many others.
_BLOCK_TEXTS, _BLOCK_SHINGLES = 1000, 1_000_000


def band_count(percent: int) -> int:
    """Bands that miss a pair of this similarity with probability ``MISSED`` at most: 32 for 85 percent, 50 for 80."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** ROWS)))


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in order, text by text, and the number of each one's text."""
    words = words_of(texts, lower=True)
    codes = runs(words.code, SHINGLE)
    whole = words.text[: len(codes)] == words.text[SHINGLE - 1 :]
    code, text = codes[whole], words.text[: len(codes)][whole]
    # A text of fewer words is one shingle.
    counts = np.diff(words.first)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        if len(short):
            first = words.first[short]
            code = np.concatenate((code, mix(sum(mix(words.code[first + i] + np.uint64(i)) for i in range(n)) + np.uint64(n))))
            text = np.concatenate((text, short))
    keys = np.sort((text.astype(np.uint64) << np.uint64(_BITS)) | (code >> np.uint64(64 - _BITS)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys & np.uint64((1 << _BITS) - 1), (keys >> np.uint64(_BITS)).astype(np.int64)


def _densify(values: np.ndarray, full: np.ndarray) -> None:
    """Fill each empty bin from the first full one on its own random walk over the bins."""
    row, column = np.nonzero(~full)
    step = 0
    while len(row):
        step += 1
        other = (mix(column.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(step)) % np.uint64(full.shape[1])).astype(np.int64)
        hit = full[row, other]
        values[row[hit], column[hit]] = values[row[hit], other[hit]]
        row, column = row[~hit], column[~hit]


def band_hashes(texts: pa.Array, n_bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle count and ``n_bands`` band hashes per text; texts without words get zeros."""
    bins = n_bands * ROWS
    value, text = _shingles(texts)
    counts = np.bincount(text, minlength=len(texts))
    values = np.zeros((len(texts), bins), np.uint64)
    full = np.zeros((len(texts), bins), bool)
    bin_of = ((value * np.uint64(bins)) >> np.uint64(_BITS)).astype(np.int64)
    # Values are in order, so the first of each bin is its smallest.
    first = np.flatnonzero(np.diff(text * bins + bin_of, prepend=-1))
    values[text[first], bin_of[first]] = value[first]
    full[text[first], bin_of[first]] = True
    full[counts == 0] = True
    _densify(values, full)
    bands = np.zeros((len(texts), n_bands), np.uint64) + np.arange(1, n_bands + 1, dtype=np.uint64)
    for i in range(ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, i::ROWS])
    return counts, bands.view(np.int64)


def _parts(texts: pa.Array):
    for at in range(0, len(texts), _SLICE_ROWS):
        for _, part in slices(texts.slice(at, _SLICE_ROWS)):
            yield part


def signature(text: Column, n_bands: int) -> Column:
    """Struct (n_shingles, bands) per text; texts without words have no bands."""

    def sign(texts: pa.Array) -> pa.Array:
        found = [band_hashes(part, n_bands) for part in _parts(texts)]
        counts = np.concatenate([c for c, _ in found] or [np.zeros(0, np.int64)])
        bands = np.concatenate([b for _, b in found] or [np.zeros((0, n_bands), np.int64)])[counts > 0]
        ends = np.concatenate(([0], np.cumsum(counts > 0) * n_bands)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1)))],
            names=["n_shingles", "bands"])

    sign.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sign, "n_shingles long, bands array<long>").asNondeterministic()(text)


def shingle_set(text: Column) -> Column:
    """The distinct shingle hashes of a text."""

    def collect(texts: pa.Array) -> pa.Array:
        values, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for part in _parts(texts):
            value, of = _shingles(part)
            values.append(value.astype(np.int64))
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(of, minlength=len(part))))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(values)))

    collect.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(collect, "array<long>").asNondeterministic()(text)


def _different(buckets: DataFrame) -> DataFrame:
    """Of buckets with the same members only one, and how many ``times`` there were; similar texts share many."""
    print_of = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "key"))
    alike = buckets.groupBy("bucket", "n").agg(print_of(1).alias("a"), print_of(2).alias("b"))
    kept = alike.groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket"), F.count("*").alias("times"))
    return reliable_checkpoint(buckets.join(kept.select("bucket", "times"), "bucket"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets' intersection is at least ``percent`` of their union."""
    of = lambda side: sets.select(F.col("key").alias(side), F.col("shingles").alias(f"set_{side}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(of("a"), "a").join(of("b"), "b").where(100 * common >= percent * union).select("a", "b")


def _confirmed_components(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the texts (``key``, ``bucket``, ``rank``, ``n_shingles``) that share buckets and are similar.

    First the members of every bucket are compared with its highest-ranking
    one. That brings nearly all similar texts together. Members that are still
    apart from most of their bucket are then compared with all of it in
    blocks, so no candidate pair is lost and none but links leave a block.
    """
    top = buckets.groupBy("bucket").agg(F.max(F.struct("rank", "key")).alias("top"))
    starred = buckets.join(top, "bucket").where(F.col("key") != F.col("top.key"))
    pairs = starred.select(F.col("top.key").alias("a"), F.col("key").alias("b")).distinct()
    roots = connected_components(reliable_checkpoint(_similar(pairs, sets, percent)))
    links = reliable_checkpoint(_links_in_blocks(starred.select("key", "bucket", "n_shingles"), roots, sets, percent))
    return roots if links.isEmpty() else connected_components(links, roots)


def _links_in_blocks(buckets: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join components (``roots``) within a bucket.

    In every bucket the members outside its largest component meet all
    members. Both sides are dealt to blocks of bounded size.
    """
    rooted = buckets.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    parts = rooted.groupBy("bucket", "root").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    mixed = parts.groupBy("bucket").agg(
        F.max(F.struct("members", "root", "shingles")).alias("main"), F.sum("members").alias("members"),
        F.sum("shingles").alias("shingles"), F.count("*").alias("components")).where("components > 1")
    blocks = lambda members, shingles: F.ceil(F.greatest(members / _BLOCK_TEXTS, shingles / _BLOCK_SHINGLES)).cast("int")
    plan = mixed.select(
        "bucket", F.col("main.root").alias("main"), blocks(F.col("members"), F.col("shingles")).alias("columns"),
        blocks(F.col("members") - F.col("main.members"), F.col("shingles") - F.col("main.shingles")).alias("rows"))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    cell = lambda row, column, outside: F.struct(row.alias("row"), column.alias("column"), F.lit(outside).alias("outside"))
    as_member = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: cell(i, own("columns"), False))
    as_outsider = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda i: cell(own("rows"), i, True))
    cells = F.when(F.col("root") == F.col("main"), as_member).otherwise(F.concat(as_member, as_outsider))
    dealt = rooted.join(plan, "bucket").join(sets, "key").select("bucket", "key", "root", "shingles", F.explode(cells).alias("cell"))
    return dealt.select("bucket", "key", "root", "shingles", "cell.*").groupBy("bucket", "row", "column").applyInArrow(
        _compare_block(percent), "a binary, b binary").distinct()


def _compare_block(percent: int):
    """Compare the outsiders of a block with all its members; one link for every two components that it joins."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        outside = table.column("outside").to_numpy()
        keys = table.column("key")
        roots = np.unique(np.array(table.column("root").to_pylist(), object), return_inverse=True)[1]
        sets = table.column("shingles")
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        codes = np.unique(pc.list_flatten(sets).to_numpy(), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        members = np.flatnonzero(~outside)
        there = codes[np.repeat(~outside, sizes)]
        starts = np.cumsum(sizes[members]) - sizes[members]
        marks = np.zeros(len(codes), np.int32)
        a, b = [], []
        for i in np.flatnonzero(outside):
            mine = codes[ends[i] - sizes[i] : ends[i]]
            marks[mine] = 1
            common = np.add.reduceat(marks[there], starts)
            marks[mine] = 0
            linked = members[(100 * common >= percent * (sizes[i] + sizes[members] - common)) & (roots[members] != roots[i])]
            joined, one = np.unique(roots[linked], return_index=True)
            a += [i] * len(one)
            b += linked[one].tolist()
            roots[np.isin(roots, joined)] = roots[i]
        return pa.table({"a": keys.take(pa.array(a, pa.int64())), "b": keys.take(pa.array(b, pa.int64()))})

    compare.__annotations__ = {"table": pa.Table, "return": pa.Table}
    return compare


def text_key(text: Column) -> Column:
    """What stands for a text where whole texts would be too long: its MD5 digest; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are linked by similar shingle sets.

    Returns ``doc_id``, ``key`` (MD5 of the text), ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable by links. Two texts are
    linked when their sets' intersection is at least ``percent`` of the union.
    Equal texts are one node, however many copies there are. Null texts and
    texts without words are linked with nothing. Null ids never name a
    component that has another id; rows that repeat an id are told apart by
    their text. An empty table gives an empty result.
    """
    key = text_key(F.col("text"))
    signed = docs.select("doc_id", key.alias("key"), signature(F.col("text"), band_count(percent)).alias("signature"))
    signed = reliable_checkpoint(signed.select("doc_id", "key", "signature.*"))
    nodes = signed.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    members = nodes.select("key", "n_shingles", F.explode("bands").alias("bucket"))
    shared = reliable_checkpoint(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    buckets = _different(reliable_checkpoint(likely_members(members, shared, "bucket", shared.count()).join(shared, "bucket")))
    # The text whose buckets hold the most others is nearest to all of its group, so it ranks first.
    ranks = reliable_checkpoint(buckets.groupBy("key").agg(F.sum(F.col("n") * F.col("times")).alias("rank")))
    texts = likely_members(docs.select(key.alias("key"), "text"), ranks, "key", ranks.count()).join(ranks.select("key"), "key")
    sets = reliable_checkpoint(texts.dropDuplicates(["key"]).select("key", shingle_set(F.col("text")).alias("shingles")))
    roots = _confirmed_components(buckets.join(ranks, "key"), sets, percent)

    grouped = nodes.select("key", "id").join(roots.withColumnRenamed("node", "key"), "key")
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component"))
    component = grouped.select("key", "root").join(smallest, "root").select("key", "component")
    # Copies of a text without near-duplicates are linked with each other, too.
    own = nodes.select("key", "id").join(component, "key", "left").select("key", F.coalesce("component", "id").alias("component"))
    return signed.drop("bands").join(own, "key", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
