"""Stages of the corpus pipeline on small invented tables."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слово", None), (3, "12 !", None), (4, None, None)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_texts_that_share_four_fifths_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(200)]
    near = [f"other{i}" if i in (30, 80, 130, 180) else w for i, w in enumerate(words)]  # 176 of 216 shingles are common
    docs = spark.createDataFrame([(1, " ".join(words), None), (2, " ".join(near), None), (3, "apart", None)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (1, "A b c", "x"), (1, "unlike", "x"), (None, "d e", "x"), (None, "d e", "x"), (None, "a b c", "x"), (2, None, "x")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [(0, "d e"), (1, "a b c"), (1, "unlike"), (2, "")]


ODD_COLUMNS = ["_id", "size", "copies", "row", "_row", "found", "_found", "passages", "_passages", "target", "whole", "Rest"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of invented documents with clashing column names, and of benchmark items."""
    folder = tmp_path_factory.mktemp("corpus")
    clean = [f"the taxi number {i} drove along street {i * 7} to the station with {i + 3} bags" for i in range(40)]
    question = "which river flows through the old town of the northern province"
    texts = [*clean, *clean[:5], f"{clean[7]} {question}", "yes", None, "12 34", ""]
    rows = [(i, t, "en", "web" if i % 3 else None, *[f"{c}{i}" for c in ODD_COLUMNS]) for i, t in enumerate(texts)]
    columns = ["doc_id long", "text string", "lang string", "source string", *[f"`{c}` string" for c in ODD_COLUMNS]]
    spark.createDataFrame(rows, ", ".join(columns)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", question), ("q2", "yes"), ("q3", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_keeps_the_columns_it_was_given(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, corpus)
        assert after.columns == docs.columns, name
        assert all(r == before[r.doc_id] for r in after.collect()), name
        assert stage(spark, docs.limit(0), corpus).collect() == [], name
    assert corpus_pipeline.sharded(spark, docs.limit(0), corpus).collect() == []


def test_the_whole_pipeline_keeps_clean_documents_once_or_twice(spark, corpus):
    places = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in places} <= {*range(40), 46}  # 46 is "yes", which is no passage
    assert len({r.doc_id for r in places}) > 20
    assert max(sum(r.doc_id == i for r in places) for i in range(47)) <= 2
    assert len({(r.shard, r.slot) for r in places}) == len(places)
