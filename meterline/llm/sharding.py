"""Deal documents to even shards, equal texts together.

Groups of equal texts are placed first, each as a whole. Documents without
copies then fill the shards, so that their row counts differ by one at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.llm.numbering import number_rows
from meterline.session import reliable_checkpoint

SHARDS = 40
# Groups that one task lines up, about.
_RUN = 20_000


def _quotas(rows: int, shards: int) -> list[int]:
    """Rows per shard: equal, or one more in the first shards."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _place_groups(groups: DataFrame, quotas: list[int]) -> tuple[DataFrame, list[int]]:
    """A shard for each group (``group``, ``rows``), and the places left in every shard.

    Groups stand in a line, which is cut into one stretch per shard in
    proportion to the quotas. Only the last group of a stretch can exceed the
    quota. These few, one per shard at most, go where there is room for them;
    their shard is null if there is none.
    """
    count, rows = groups.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    runs = max(1, count // _RUN)
    # Large groups stand first, so that most of those at the end of a stretch are small.
    run = (63 - F.floor(F.log2("rows"))) * runs + F.pmod(F.xxhash64("group"), F.lit(runs))
    dealt = groups.withColumn("run", run)
    upto = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("run"))
    firsts = dealt.groupBy("run").agg(F.sum("rows").alias("n")).select("run", (upto - F.col("n")).alias("first"))
    within = F.sum("rows").over(Window.partitionBy("run").orderBy(F.xxhash64("group"), "group").rowsBetween(Window.unboundedPreceding, 0))
    line = dealt.withColumn("within", within - F.col("rows")).join(firsts, "run").withColumn("start", F.col("first") + F.col("within"))
    ends = F.array(*[F.lit(rows * q // max(1, sum(quotas))) for q in accumulate(quotas)])
    shard = F.size(F.filter(ends, lambda end: end <= F.col("start")))
    line = reliable_checkpoint(line.select("group", "rows", "start", shard.alias("shard")))

    room, homeless = list(quotas), []
    for r in line.groupBy("shard").agg(F.sum("rows").alias("held"), F.max(F.struct("start", "group", "rows")).alias("last")).collect():
        room[r.shard] -= r.held
        if room[r.shard] < 0:
            room[r.shard] += r.last.rows
            homeless.append(r.last)
    home = F.col("shard")
    for last in sorted(homeless, key=lambda x: (-x.rows, x.group)):
        fitting = [s for s, free in enumerate(room) if free >= last.rows]
        best = min(fitting, key=room.__getitem__) if fitting else None
        if fitting:
            room[best] -= last.rows
        home = F.when(F.col("group") == last.group, F.lit(best).cast("int")).otherwise(home)
    return line.select("group", home.alias("shard")), room


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) in a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``,
    ``shard`` from 0 and ``slot``, gapless from 0 in each shard. Shards differ
    by one row at most. Rows with equal texts share a shard, except for groups
    (fewer than there are shards) that found no shard with enough room. A
    group of more than half a shard is cut into parts of about that size. Null
    texts have no copies and count as empty. Repeated rows
    are placed one by one. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows that agree in id and text are alike, so it doesn't matter which of them gets which place.
    thin = reliable_checkpoint(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.md5("text")).alias("key"),
        F.xxhash64("doc_id", "text").alias("luck")))
    total = thin.count()
    quotas = _quotas(total, shards)
    part_rows = max(1, quotas[-1] // 2)
    groups = thin.where("key is not null").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = groups.select("key", F.ceil(F.col("n") / part_rows).alias("parts"))
    placed = thin.join(parts, "key", "left").withColumns({
        "group": F.when(F.col("parts").isNotNull(), F.concat_ws("-", "key", F.pmod("luck", F.col("parts"))))}).drop("parts", "key")

    columns = ["doc_id", "size", "text_crc32", "luck"]
    linked = placed.where("group is not null")
    homes, room = _place_groups(linked.groupBy("group").agg(F.count("*").alias("rows")), quotas)
    linked = linked.join(homes, "group").select(*columns, "shard")
    together = number_rows(linked.where("shard is not null"), "slot", ["shard"], F.col("luck"), total)
    used = [q - free for q, free in zip(quotas, room, strict=True)]
    ends = list(accumulate(room))
    rest = placed.where("group is null").select(*columns).unionByName(linked.where("shard is null").select(*columns))
    rest = number_rows(rest.withColumn("all", F.lit(0)), "place", ["all"], F.col("luck"), total)
    # The free places of shard 0 come first, then those of shard 1, and so on.
    rest = rest.withColumn("shard", F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= F.col("place"))))
    base = F.get(F.array(*[F.lit(used[s] - (ends[s - 1] if s else 0)) for s in range(shards)]), F.col("shard"))
    rest = rest.withColumn("slot", F.col("place") + base)
    out = ["doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")]
    return together.select(*out).unionByName(rest.select(*out))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together where that allows it."""
    placed = shard_rows(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
