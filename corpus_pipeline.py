"""Prepare a training corpus: each stage works on what the one before it kept.

A stage takes (spark, docs, source_dir) and returns a DataFrame.  ``run``
writes each result as Parquet to the cluster's shared folder and hands it,
read again, to the next stage.  All stages but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm import language, mixing, packing, personal_data, simhash
from velolake.llm.queries import read_documents, tokenizer_file
from velolake.settings import fresh_dir


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give unlabelled documents the language that the network hears in them; drop those that have none.

    NULL texts and texts without letters have no language.  They go too if no
    document has a label to learn languages from; the others stay unlabelled.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    network = language.train(docs, labels)
    if network is None:
        return docs.filter(language.has_letters(F.col("text")))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    guessed = language.identify(rows, network).filter(F.col("lang_pred") != language.UNKNOWN)
    return guessed.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_each(docs, words=3, radius=3)


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs, personal_data.train(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5, max_epochs=2.0)


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids in pieces, each with its place in a sequence of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("known languages", known_languages),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``source_dir``."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
