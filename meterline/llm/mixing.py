"""Mix sources to target weights with Pareto order sampling.

Every document gets an expected number of copies. The whole part is certain;
the fraction is drawn: documents are ranked by random odds over inclusion odds
and taken in that order until the source's target is met, so the size of the
sample is fixed although the inclusion probabilities differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
# Ranks of one source are first summed in this many steps; only the step that holds the cut is sorted.
_STEPS = 4096


def word_count(text: Column) -> Column:
    """Number of words parted by white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_shares(df: DataFrame, share: str, weight: str, size: str, total: Column, most: float, by: list[str]) -> DataFrame:
    """Add ``share`` = min(most, level * weight), with the level that makes share * size sum to ``total``.

    One level holds for each group ``by``. What rows at the limit ``most``
    cannot take is shared again among the others by weight. Rows without size
    get a share but take nothing.
    """
    order = Window.partitionBy(*by).orderBy(F.desc(weight), F.desc(size))
    here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    mass = F.col(weight) * F.col(size)
    rest = F.sum(mass).over(whole) - F.sum(mass).over(here) + mass
    level = F.when(rest > 0, (total - most * (F.sum(size).over(here) - F.col(size))) / rest)
    # Rows come in falling weight, so those at the limit come first; the first row below it has the level of all below.
    below = F.when(level * F.col(weight) < most, F.struct(F.row_number().over(order).alias("at"), level.alias("level")))
    out = df.withColumn("_below", below).withColumn("_level", F.min("_below").over(whole)["level"])
    # Without any row below the limit, all are at it.
    limited = F.when(F.col("_level").isNull(), most).otherwise(F.least(F.lit(most), F.col("_level") * F.col(weight)))
    return out.withColumn(share, limited.cast("double")).drop("_below", "_level")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size), one row per source.

    Sources in code point order, null last, take ``weights`` in turn. Together
    they get ``total_share`` of all words, but none more than ``most`` times
    its own; the excess goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("_weight", F.when(F.col("source_size") > 0, F.get(turns, F.pmod(place, F.lit(len(weights)))) / F.col("source_size")).otherwise(0.0))
    everything = F.sum("source_size").over(Window.partitionBy()) * total_share
    shared = fill_shares(weighed, "_share", "_weight", "source_size", everything, most, [])
    return shared.select("source", "source_size", (F.col("_share") * F.col("source_size")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, most: float = 2,
                preference: Column | None = None, seed: int = 17) -> DataFrame:
    """Add how many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns are
    kept, and columns named like the added ones (``size``, ``source_size``,
    ``target``, ``copies``) are replaced. Size is counted in words, and a null
    text has none. ``preference`` (a positive number per row, few distinct
    values) makes some documents likelier than others of their source; by
    default texts under 50 words are half as likely as the rest. Random
    numbers come from a hash of id, text and ``seed``: reruns agree, and equal
    rows are taken or left together. Null sources are one source. An empty
    table gives an empty result.
    """
    size = word_count(F.col("text"))
    wish = F.when(size < 50, 0.5).otherwise(1.0) if preference is None else preference.cast("double")
    draw = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    own = docs.drop("size", "source_size", "target", "copies").withColumns({"size": size, "_wish": wish, "_draw": draw})
    thin = reliable_checkpoint(own.select("source", "size", "_wish", "_draw"))

    classes = thin.groupBy("source", "_wish").agg(F.sum("size").alias("_words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, total_share, most)
    same_source = lambda other: F.col("c.source").eqNullSafe(other)
    plan = classes.alias("c").join(targets.alias("t"), same_source(F.col("t.source"))).select("c.*", "source_size", "target")
    plan = fill_shares(plan, "_expected", "_wish", "_words", F.col("target"), most, ["source"])
    certain = F.sum(F.floor("_expected") * F.col("_words")).over(Window.partitionBy("source"))
    # One row per source and preference, at most a few for each source.
    plan = reliable_checkpoint(plan.withColumn("_drawn", F.col("target") - certain).drop("_words"))

    cuts = _cuts(_ranked(thin, plan))
    rows = _ranked(own, plan).alias("r").join(
        F.broadcast(cuts.withColumnRenamed("source", "_cut_source")), F.col("r.source").eqNullSafe(F.col("_cut_source")), "left")
    copies = F.floor("_expected") + F.when(F.col("_rank") <= F.col("_cut"), 1).otherwise(0)
    kept = [c for c in own.columns if not c.startswith("_")]
    return rows.select(*[F.col(f"r.`{c}`") for c in kept], "source_size", "target", copies.cast("int").alias("copies"))


def _ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's expected copies and its Pareto rank, squeezed into 0 to 1 (null where nothing is left to draw)."""
    of_plan = plan.withColumnsRenamed({"source": "_plan_source", "_wish": "_plan_wish"})
    match = F.col("source").eqNullSafe(F.col("_plan_source")) & F.col("_wish").eqNullSafe(F.col("_plan_wish"))
    part = F.col("_expected") - F.floor("_expected")
    # Odds of the draw over odds of inclusion, q = a / b, as q / (1 + q) = a / (a + b) without fractions of fractions.
    a, b = F.col("_draw") * (1 - part), (1 - F.col("_draw")) * part
    joined = rows.join(F.broadcast(of_plan), match, "left")
    return joined.withColumn("_rank", F.when(part > 0, a / (a + b))).drop("_plan_source", "_plan_wish")


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source the last rank taken, so that the words drawn come nearest to what the source still lacks.

    Words are summed per step of the rank first. Only the step in which the
    lack is met is sorted row by row, so no source passes through one task.
    """
    drawable = ranked.where("_rank is not null and size > 0").withColumn("_step", F.floor(F.col("_rank") * _STEPS))
    steps = drawable.groupBy("source", "_step").agg(F.sum("size").alias("_words"), F.first("_drawn").alias("_lack"))
    upto = Window.partitionBy("source").orderBy("_step")
    steps = steps.withColumn("_before", F.sum("_words").over(upto) - F.col("_words"))
    last = steps.where("_before < _lack").groupBy("source").agg(
        F.max_by(F.struct("_step", "_before"), "_step").alias("_last")).select(F.col("source").alias("_last_source"), "_last.*")
    within = drawable.alias("d").join(
        F.broadcast(last.withColumnRenamed("_step", "_last_step")),
        F.col("source").eqNullSafe(F.col("_last_source")) & (F.col("_step") == F.col("_last_step")))
    inner = Window.partitionBy("source").orderBy("_rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("_before") + F.sum("size").over(inner)
    off = F.abs(reached - F.col("_drawn"))
    best = within.withColumn("_off", off).groupBy("source").agg(
        F.min(F.struct("_off", "_rank")).alias("_near"), F.first("_before").alias("_before"),
        F.first("_drawn").alias("_lack"), F.first("_step").alias("_step"))
    # Taking none of the step may be nearer than taking its first rows.
    none = (F.col("_lack") - F.col("_before")) <= F.col("_near._off")
    return best.select("source", F.when(none, F.col("_step") / _STEPS - 1e-12).otherwise(F.col("_near._rank")).alias("_cut"))


def repeat_rows(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as ``copies`` says; rows with 0 go."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(copies)))).drop("_copy")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus, with sources weighing 3, 1 and 2 in turn, takes of each document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
