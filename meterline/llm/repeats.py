"""Remove long passages that occur more than once, by super-k-mers.

Windows of 35 words are dealt to buckets by their minimiser, the smallest hash
of any 8 consecutive words inside. Consecutive windows mostly share it and
travel as one packed string. Equal windows have equal minimisers, so sorting
the windows of each bucket finds every repetition exactly.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.llm.membership import mark_likely_members
from meterline.llm.words import runs, slices, words_of
from meterline.session import reliable_checkpoint

WINDOW = 35
SEED_WORDS = 8
# A minimiser with more super-k-mers than this is too much for one bucket and gets several of about this size.
CROWDED = 2000
# Times as many bits for crowded minimisers as a join's filter takes, so that few others are taken for them.
SPARE_BITS = 16


def _super_kmers(texts: pa.Array, window: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Yield (text, first window, windows, minimiser, packed words) for each run of windows with one minimiser."""
    for row, part in slices(texts):
        words = words_of(part)
        if len(words.code) < window:
            continue
        seed = runs(words.code, SEED_WORDS)
        spot = np.arange(len(seed))
        span, left = 1, window - SEED_WORDS + 1  # first place of the smallest of `left` neighbours, doubling the span reached
        while span < left:
            step = min(span, left - span)
            spot = np.where(seed[spot[step:]] < seed[spot[:-step]], spot[step:], spot[:-step])
            span += step
        text = words.text[: len(spot)]
        inside = np.flatnonzero(text == words.text[window - 1 :])
        if not len(inside):
            continue
        # Windows next to each other in one text with their minimiser at one place. A seed that comes twice in a text
        # makes two super-k-mers, so repetition inside a text shows as well.
        new = np.flatnonzero((np.diff(text[inside], prepend=-1) != 0) | (np.diff(spot[inside], prepend=-1) != 0))
        first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
        data = words.data.tobytes()
        spots = zip(text[first].tolist(), (first - words.first[text[first]]).tolist(), (last - first + 1).tolist(),
                    seed[spot[first]].view(np.int64).tolist(), words.start[first].tolist(), words.end[last + window - 1].tolist(), strict=True)
        for of, at, count, minimiser, start, end in spots:
            yield row + of, at, count, minimiser, data[start:end]


def _survey(text: Column, window: int) -> Column:
    """Struct per text: number of words, digest of all words, minimiser of each super-k-mer."""

    def survey(texts: pa.Array) -> pa.Array:
        found: list[list[int]] = [[] for _ in range(len(texts))]
        for row, _, _, minimiser, _ in _super_kmers(texts, window):
            found[row].append(minimiser)
        words = [(t.as_py() or "").encode("utf-8", "replace").split() for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([len(w) for w in words], pa.int64()), pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string()),
             pa.array(found, pa.list_(pa.int64()))], names=["n_words", "sha256", "minimisers"])

    survey.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(survey, "n_words long, sha256 string, minimisers array<long>").asNondeterministic()(text)


_PACKED = pa.struct([("minimiser", pa.int64()), ("at", pa.int64()), ("packed", pa.binary())])


def _pack(text: Column, minimisers: Column, window: int) -> Column:
    """The super-k-mers of a text whose minimisers are listed: words parted by one blank."""

    def pack(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        lists = [set(w.as_py() or ()) for w in wanted]
        out: list[list[dict]] = [[] for _ in lists]
        for row, at, _, minimiser, packed in _super_kmers(texts, window):
            if minimiser in lists[row]:
                out[row].append({"minimiser": minimiser, "at": at, "packed": b" ".join(packed.split())})
        return pa.array(out, pa.list_(_PACKED))

    pack.__annotations__ = {"texts": pa.Array, "wanted": pa.Array, "return": pa.Array}
    return F.arrow_udf(pack, "array<struct<minimiser: bigint, at: bigint, packed: binary>>").asNondeterministic()(text, minimisers)


def _windows(packed: bytes, window: int) -> list[bytes]:
    blanks = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist()
    starts, ends = [0, *(b + 1 for b in blanks)], [*blanks, len(packed)]
    return [packed[starts[i] : ends[i + window - 1]] for i in range(len(starts) - window + 1)]


def _count_in_buckets(window: int, split: bool):
    """Sort the windows of each bucket, reading rows in order of ``bucket`` with one bucket in memory at a time.

    Gives every text's windows that occur more than once in the bucket. If a
    minimiser's rows are ``split`` over buckets, each different window of the
    bucket follows with its digest, and with its place if it came once.
    """
    schema = pa.schema([("key", pa.binary()), ("places", pa.list_(pa.int64())), ("digest", pa.binary()), ("n", pa.int64())])

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, int, bytes]]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("bucket", "key", "at", "packed")), strict=True)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for _, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            placed = sorted((w, key, at + i) for _, key, at, packed in rows for i, w in enumerate(_windows(packed, window)))
            repeated = defaultdict(list)
            for words, same in groupby(placed, key=lambda p: p[0]):
                spots = [(key, at) for _, key, at in same]
                if len(spots) > 1:
                    for key, at in spots:
                        repeated[key].append(at)
                if split:
                    key, at = spots[0] if len(spots) == 1 else (None, None)
                    out.append((key, None if at is None else [at], hashlib.md5(words).digest(), len(spots)))
            out.extend((key, places, None, None) for key, places in repeated.items())
            if len(out) > 50_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    return count


def _repeated_windows(texts: DataFrame, wanted: str, window: int, parts: int = 0) -> DataFrame:
    """(key, places): where windows begin that occur more than once, among those whose minimisers are in the list column ``wanted``.

    Each minimiser has its bucket. With ``parts``, for minimisers too common
    for one, each text has its bucket among so many instead. A window that
    meets its like there is known to be repeated; only the rest is looked for
    in the other buckets.
    """
    listed = texts.where(F.size(wanted) > 0)
    kmers = listed.select("key", F.explode(_pack(F.col("text"), F.col(wanted), window)).alias("k"))
    bucket = F.pmod(F.xxhash64("key"), F.lit(parts)) if parts else F.col("k.minimiser")
    kmers = kmers.select(bucket.alias("bucket"), "key", "k.at", "k.packed").repartition("bucket").sortWithinPartitions("bucket")
    found = kmers.mapInArrow(_count_in_buckets(window, parts > 0), "key binary, places array<long>, digest binary, n long")
    if not parts:
        return found.select("key", "places")
    found = reliable_checkpoint(found)
    often = found.where("digest is not null").groupBy("digest").agg(F.sum("n").alias("all")).where("all > 1")
    elsewhere = found.where("n = 1").join(often, "digest", "left_semi")
    return found.where("digest is null").select("key", "places").unionByName(elsewhere.select("key", "places"))


def _without(text: Column, places: Column, window: int) -> Column:
    """Struct per text: its words outside the windows at ``places``, joined by one blank, and how many went."""

    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, removed = [], []
        for value, at in zip(texts, starts, strict=True):
            words = (value.as_py() or "").encode("utf-8", "replace").split()
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, at.as_py(), 1)
            np.add.at(change, np.array(at.as_py()) + window, -1)
            stay = np.cumsum(change)[:-1] == 0
            kept.append(b" ".join(w for w, k in zip(words, stay.tolist(), strict=True) if k).decode())
            removed.append(int(len(words) - stay.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64())], names=["kept", "n_removed"])

    remove.__annotations__ = {"texts": pa.Array, "starts": pa.Array, "return": pa.Array}
    return F.arrow_udf(remove, "kept string, n_removed long").asNondeterministic()(text, places)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop from ``docs`` (``doc_id``, ``text``) all words inside windows that occur more than once.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``sha256`` of the kept
    words joined by one blank, and ``kept``: that text where only some words
    went, the empty string where all did, and null where the text stays as it
    is. Null texts have no words; texts shorter than a window stay. A text
    with copies is all repetition. Repeated ids are told apart by their text.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    thin = docs.select("doc_id", key.alias("key"), _survey(F.col("text"), window).alias("s"))
    thin = reliable_checkpoint(thin.select("doc_id", "key", "s.*"))
    # One row for each different text: hot groups of copies shrink before anything else moves.
    nodes = thin.where(F.col("n_words") >= window).groupBy("key").agg(F.count("*").alias("copies"), F.first("minimisers").alias("minimisers"))
    nodes = reliable_checkpoint(nodes)
    found = nodes.select("key", F.explode("minimisers").alias("minimiser"))
    shared = reliable_checkpoint(found.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1"))
    hot = shared.where(F.col("n") > CROWDED)
    hot_minimisers, hot_rows = hot.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Crowded minimisers are recognised in place; only the others, with few rows each, are joined to their counts.
    # A calm minimiser taken for a crowded one is split as well, in all of its rows.
    found = mark_likely_members(found, hot, "minimiser", SPARE_BITS * hot_minimisers, "crowded")
    calm = found.where("not crowded").join(shared, "minimiser", "left_semi")
    wanted = calm.unionByName(found.where("crowded")).groupBy("key").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("minimiser"))).alias("calm"),
        F.collect_set(F.when(F.col("crowded"), F.col("minimiser"))).alias("crowded"))
    texts = docs.select(key.alias("key"), "text").join(wanted, "key").dropDuplicates(["key"])
    texts = reliable_checkpoint(texts)
    places = _repeated_windows(texts, "calm", window)
    if hot_minimisers:
        places = places.unionByName(_repeated_windows(texts, "crowded", window, hot_rows // CROWDED + 1))
    places = places.groupBy("key").agg(F.flatten(F.collect_list("places")).alias("places"))
    cut = texts.select("key", "text").join(places, "key").select("key", _without(F.col("text"), F.col("places"), window).alias("cut"))
    cut = cut.select("key", "cut.*")

    several = nodes.where("copies > 1").select("key", F.lit(True).alias("copied"))
    joined = thin.select("doc_id", "key", "n_words", "sha256").join(several, "key", "left").join(cut, "key", "left")
    gone = F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
    kept = F.when(F.col("copied"), "").otherwise(F.col("kept"))
    return joined.select("doc_id", "n_words", gone.cast("long").alias("n_removed"),
                         F.when(kept.isNull(), F.col("sha256")).otherwise(F.sha2(kept, 256)).alias("sha256"), kept.alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to repeated passages, and a digest of what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))
