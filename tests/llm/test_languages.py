"""Language profiles of unevenly labelled tables."""

from pyspark.sql import functions as F

from meterline.llm import languages


def test_rare_languages_are_learned_beside_common_ones(spark):
    common = spark.range(3000).select(F.concat(F.lit("the and of "), "id").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(f"{w} und die", w) for w in ("xa", "xb", "xc", "xd")], "text string, lang string")
    assert set(languages.language_profiles(common.union(rare), fit_rows=30)) == {"en", "xa", "xb", "xc", "xd"}
