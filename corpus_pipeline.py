"""Prepare a corpus for training: language, near-duplicates, benchmarks, mix, shards.

Each stage takes (spark, docs, tables folder) and returns what is left of the
documents. ``run`` writes every stage's result as Parquet in the shared work
folder and reads it again, so a stage never repeats the work of those before
it and a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.llm.benchmarks import find_passages
from meterline.llm.languages import UNDETERMINED, detect_language, language_profiles
from meterline.llm.mixing import mix_sources, repeat_rows
from meterline.llm.near_duplicates import near_duplicates, text_key
from meterline.llm.sharding import shard_rows
from meterline.session import work_dir

# Share of common shingles, in percent, from which texts count as near-duplicates.
SIMILAR = 80
# Words of benchmark items, once in lower case, and how many an item needs to count.
BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHORTEST_ITEM = 5


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """``text`` and the ``used`` columns, with all others out of sight in one column, so no stage can clash with their names."""
    return docs.select("text", *used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, null texts included, and fill in the language where it is missing.

    Without a single labelled document there is nothing to learn languages
    from; they then stay missing. Rows are judged one by one, so repeated rows
    all stay or all go. An empty table stays empty.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _packed(docs).withColumn("found", detect_language(F.col("text"), profiles)["lang"])
    kept = found.where(F.col("found") != UNDETERMINED)
    lang = F.coalesce(F.col("rest.lang"), "found")
    return _unpacked(kept.withColumn("rest", F.col("rest").withField("lang", lang)), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id; unknown ids come last.

    Ids may repeat or be missing, so rows get a number of their own. It is
    stored with them, since it could change when they are read again. Rows
    without any word, null texts included, all stay.
    """
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    _packed(docs, "doc_id").withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", text_key(F.col("text")).alias("key"), "row")
    groups = near_duplicates(numbered.select(place.alias("doc_id"), "text"), SIMILAR)
    surplus = groups.where(F.col("doc_id.row") != F.col("component_id.row")).select(F.col("doc_id.row").alias("row"))
    return _unpacked(numbered.join(surplus, "row", "left_anti"), docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item.

    Items of fewer than five words are passed over: "yes" or a name occurs in
    clean documents, too. Null texts have no passages and stay; repeated rows
    all stay or all go.
    """
    words = F.regexp_count(F.lower("text"), F.lit(BENCHMARK_WORD))
    items = read_table(spark, tables_dir, "benchmark").where(words >= SHORTEST_ITEM)
    found = find_passages(_packed(docs), items, result="passages")
    return _unpacked(found.where(F.col("passages.n_hit") == 0), docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources come near their target weights; a document may be taken twice.

    Null texts have no words and are not taken more than once; null sources are one source.
    """
    return _unpacked(repeat_rows(mix_sources(_packed(docs, "doc_id", "source"))), docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, copies of a document together; null texts count as empty and have no copies."""
    return shard_rows(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the shard and slot of every document taken."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
