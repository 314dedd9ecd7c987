"""Texts to learn a language from: repeats count once, and their number stays near the one asked for."""

from pyspark.sql import functions as F

from vertexloom.llm import languages


def test_repeats_count_once(spark):
    texts = spark.range(1000).select(F.concat(F.lit("text "), "id").alias("text"), F.lit("de").alias("lang"))
    # Each of these is most of its language, so choosing by rows would take all its repeats or nearly nothing else.
    copies = spark.range(40_000).select(F.concat(F.lit("text "), F.col("id") % 40).alias("text"), F.lit("de").alias("lang"))
    odd = spark.createDataFrame([(None, "de"), ("text", None), ("", "fr"), ("", "fr")], "text string, lang string")
    rows = languages.learned_windows(texts.unionByName(copies).unionByName(odd), 200).collect()
    assert len(rows) == len(set(rows))
    assert 140 < sum(r.lang == "de" for r in rows) < 260
    assert [r.part for r in rows if r.lang == "fr"] == [""]


def test_nothing_to_learn_from(spark):
    assert languages.learned_windows(spark.createDataFrame([], "text string, lang string"), 200).collect() == []
