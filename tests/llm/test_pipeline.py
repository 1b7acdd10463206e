"""Stages of the corpus pipeline on small made-up rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from tidecast.llm import mixing


def test_near_duplicates_are_told_apart_by_more_than_their_ids(spark, docs):
    texts = [" ".join(f"{word}{k}" for k in range(30)) for word in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (7, texts[3]), (7, texts[3]),
            (8, None), (None, "")]
    table = docs(rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    expected = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (8, None)]
    assert sorted(map(tuple, kept.select("doc_id", "text").collect()), key=str) == sorted(expected, key=str)


def test_documents_without_an_id_are_drawn_apart(spark):
    table = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                     F.lit("a").alias("source"))
    mixed = mixing.mix(table, mixing.repetition_rates(table))
    assert 1100 < mixed.select("text").distinct().count() < 1450
