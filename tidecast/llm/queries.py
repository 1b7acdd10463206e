"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns its full result as a
DataFrame.  ``data_dir`` holds ``documents``, ``labels``, ``embeddings``,
``pages`` and ``conversations`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import (
    class_model, html_text, language_id, lattice, mixing, packing, quality_rules, ranking, simhash, toxicity, url_filter,
)
from tidecast.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int):
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids.

    ``vocabulary`` is a byte-level vocabulary in tiktoken's format, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.tokenize(_table(spark, data_dir, "documents"), vocabulary)
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document that near-equal fingerprints lead to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurements, failed rules and verdict of every document under the newest policy."""
    found = quality_rules.ledger(_table(spark, data_dir, "documents"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (found.select("doc_id", F.expr("inline(array(ledger))"))
            .select("doc_id", *measures, (~quality_rules.passes("base", "failed")).alias("base_failed"),
                    quality_rules.passes("prose-2", "failed").alias("kept"), "failed"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, thinned and repeated so that every source makes up an equal share of the characters."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.repetition_rates(docs))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links to others of its label, and whether it is the one of its component to keep."""
    found = lattice.near_duplicates(_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    found = url_filter.judge(_table(spark, data_dir, "pages"))
    return found.select("page_id", "host", "path", "rule", "verdict", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the documents is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _fold(3) == 1
    model = toxicity.fit(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract(_table(spark, data_dir, "pages"), name="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = ranking.rank(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document; a seventh of the documents is held out from learning."""
    found = class_model.score(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return found.withColumnRenamed("id", "doc_id")
