"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next begins.  :func:`run` applies all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import language_id, mixing, packing, quality_rules, simhash
from tidecast.llm.frames import unused
from tidecast.sources.snapshots import new_folder
from tidecast.sources.tables import table_path


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass every quality rule of the newest policy."""
    (ledger,) = unused(docs, "ledger")
    return quality_rules.ledger(docs, name=ledger).where(quality_rules.passes("prose-2", f"{ledger}.failed")).drop(ledger)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose language is one of the labelled ones, and clear."""
    (language,) = unused(docs, "language")
    found = language_id.identify(docs, language_id.fit(docs), name=language)
    known = (F.col(language)["lang"] != language_id.UNKNOWN) & (F.col(language)["score"] >= 0.5)
    return found.where(known).drop(language)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Rows with equal ids and different texts are different documents; rows equal
    in both are one.  A null id comes after all others.
    """
    (row,) = unused(docs, "row")
    docs_by_row = docs.withColumn(row, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                                F.xxhash64("text").alias("text")))
    first = simhash.near_duplicates(docs_by_row, id_col=row).select(F.col("component_id").alias(row)).distinct()
    return docs_by_row.dropDuplicates([row]).join(first, row, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in random order, thinned and repeated until all sources have an equal share."""
    return mixing.mix(docs, mixing.repetition_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens with their places in sequences of 1024 tokens."""
    return packing.place(packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_prose),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the whole ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
