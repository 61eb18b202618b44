"""Near-duplicate embeddings by random hyperplanes.

Vectors on the same sides of a few random hyperplanes share a bucket. This is
done with so many sets of hyperplanes that hardly a pair at the threshold never
shares one, whatever the other vectors are. All vectors of a bucket are
compared in half precision. That gives components which may be a little too
large; within them all vectors are compared again in full precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.llm.graph import connected_components
from meterline.session import reliable_checkpoint

# How likely a pair at the threshold may never share a bucket.
MISSED = 1e-6
# Most vectors in a bucket on average, and most that are compared with as many others at once.
BUCKET, BLOCK = 1024, 4096
# Rounding unit vectors to half precision changes a cosine by less than this.
HALF_ERROR = 0.002
_SLICE = 256


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Table]]:
    """Rows (group, node, unit) in order of their group, one group at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        group = batch.column("group").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and held[0].column("group")[0].as_py() != group[start]:
                yield _matrix(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield _matrix(held)


def _matrix(held: list[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray, pa.Table]:
    table = pa.Table.from_batches(held).combine_chunks()
    units = table.column("unit")
    if pa.types.is_binary(units.type):
        flat = np.frombuffer(b"".join(units.to_pylist()), np.float16).astype(np.float32)
    else:
        flat = np.concatenate([c.flatten().to_numpy() for c in units.chunks])
    return table.column("group")[0].as_py(), table.column("node").to_numpy(), flat.reshape(table.num_rows, -1), table


def _plan(counts: dict[int, int], threshold: float) -> dict[int, tuple[int, int, int]]:
    """Sets of hyperplanes, hyperplanes in each and first bucket number, for the vectors of each length."""
    same_side = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    plan, first = {}, 0
    for size, n in sorted(counts.items()):
        planes = max(0, math.ceil(math.log2(n / BUCKET)))
        sets = math.ceil(math.log(MISSED) / math.log1p(-min(same_side**planes, 1 - MISSED))) if planes else 1
        plan[size] = sets, planes, first
        first += sets << planes
    return plan


def _buckets(plan: dict[int, tuple[int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every vector in half precision, once for each set of hyperplanes, with its bucket as ``root``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("unit")).to_numpy()
            for size in np.unique(sizes).tolist():
                if size not in plan:
                    continue
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = part.column("unit").flatten().to_numpy().reshape(-1, size)
                half = pa.array([u.tobytes() for u in unit.astype(np.float16)], pa.binary())
                sets, planes, first = plan[size]
                for k in range(sets):
                    normals = np.random.default_rng((7, size, k)).normal(size=(planes, size))
                    side = (unit @ normals.T > 0) @ (1 << np.arange(planes))
                    yield pa.RecordBatch.from_arrays([pa.array(first + (k << planes) + side), part.column("node"), half], names=["root", "node", "unit"])

    return deal


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members (``root``, ``node``, ``unit``, ``copies``) of each root so that all of them meet.

    Those of a crowded root are dealt to blocks, and every two blocks meet in a
    group of their own, where ``left`` is compared with ``right``.
    """
    crowded = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = members.join(F.broadcast(crowded), "root", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    cell = lambda row, column, left, right: F.struct(F.xxhash64("root", row, column).alias("group"), left.alias("left"), right.alias("right"))
    asks = F.transform(others, lambda other: cell(F.col("block"), other, F.lit(True), F.col("block") == other))
    told = F.transform(F.filter(others, lambda other: other != F.col("block")), lambda other: cell(other, F.col("block"), F.lit(False), F.lit(True)))
    cells = dealt.select("node", "unit", "copies", F.explode(F.concat(asks, told)).alias("cell")).select("cell.*", "node", "unit", "copies")
    return cells.repartition("group").sortWithinPartitions("group")


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (a, b) that hold the components of each group together, and (a, a, n) for each vector with n links to the right side."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, node, unit, table in _groups(batches):
            left, right = (np.flatnonzero(table.column(side).to_numpy()) for side in ("left", "right"))
            copies = table.column("copies").to_numpy()[right]
            root = np.arange(len(node))
            a, b, n = [], [], []
            for at in range(0, len(left), _SLICE):
                rows = left[at : at + _SLICE]
                near = (unit[rows] @ unit[right].T >= threshold) & (rows[:, None] != right)
                for k in np.flatnonzero(near.any(axis=1)).tolist():
                    one, linked = rows[k], right[near[k]]
                    a.append(one)
                    b.append(one)
                    n.append(copies[near[k]].sum())
                    apart = linked[root[linked] != root[one]]
                    if len(apart):
                        joined, first = np.unique(root[apart], return_index=True)
                        a += [one] * len(first)
                        b += apart[first].tolist()
                        n += [0] * len(first)
                        root[np.isin(root, joined)] = root[one]
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b]), pa.array(n, pa.int64())], names=["a", "b", "n"])

    return compare


def link_vectors(rows: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link the vectors of ``rows`` (``vec_id``, ``embedding``) whose cosine is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (smallest vec_id reachable, itself included). Null or
    zero vectors, and those with null or non-finite components, are linked
    with nothing. Equal vectors are one node, however many there are. Only
    vectors of the same length are compared.
    """
    value = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda s, x: s + x * x))
    checked = rows.select("vec_id", value.alias("value"), F.coalesce(fine, F.lit(False)).alias("fine"), norm.alias("norm"))
    unit = F.when(F.col("fine") & (F.col("norm") > 0), F.transform("value", lambda x: x / F.col("norm")))
    keyed = reliable_checkpoint(checked.select("vec_id", unit.alias("unit")).withColumn("key", F.md5(F.col("unit").cast("string"))))
    vectors = reliable_checkpoint(keyed.where("unit is not null").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit")))
    counts = {r.size: r.n for r in vectors.groupBy(F.size("unit").alias("size")).agg(F.count("*").alias("n")).where("n > 1").collect()}
    buckets = vectors.select("node", "unit").mapInArrow(_buckets(_plan(counts, threshold)), "root long, node long, unit binary")
    found = "a long, b long, n long"
    near = _in_blocks(buckets.withColumn("copies", F.lit(1))).mapInArrow(_compare(threshold - HALF_ERROR), found)
    members = vectors.select("node", "unit", "copies").join(connected_components(near), "node")
    links = reliable_checkpoint(_in_blocks(members).mapInArrow(_compare(threshold), found))
    roots = connected_components(links)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    result = vectors.select("key", "node", "copies").join(roots, "node", "left").join(counts, "node", "left").select(
        "key", F.coalesce("root", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    return keyed.drop("unit").join(result, "key", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding and whether it is the one to keep."""
    found = link_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
