"""Ready-to-run jobs over the document tables: each takes a session and a source folder.

Each applies one operator of this package to a whole table with production
parameters and returns one row per document, piece or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm import (
    alignment,
    collisions,
    language,
    mixing,
    nearest,
    packing,
    personal_data,
    sharding,
    simhash,
    sketches,
    token_files,
    toxicity,
    whitening,
)
from velolake.llm.vectors import finite
from velolake.settings import fresh_dir


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """A fixed share of the documents, by a checksum of doc_id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_documents(spark, source_dir), words=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, with every document's slot."""
    rows = sharding.shard_documents(read_documents(spark, source_dir), shards=8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = personal_data.span_text(F.col("pattern_spans"))
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), personal_data.span_text(F.col("all_spans")).alias("spans")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out for testing."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    network = toxicity.train(docs, labels.filter(~held_out(5, 0)))
    scored = toxicity.score(docs, network)
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    docs = read_documents(spark, source_dir)
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of weighted sources takes."""
    docs = read_documents(spark, source_dir)
    return mixing.mixed_words(docs, weights=(3, 1, 2), share=1.5, max_epochs=2.0)


def token_file_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all token ids to random-access files and report what they hold per document."""
    folder = fresh_dir(spark, "token-files")
    files = token_files.write_token_files(read_documents(spark, source_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = token_files.read_token_files(files, folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    vectors = table.select("vec_id", nearest.whole_numbers(F.col("embedding"), 1024).alias("vector"))
    return nearest.top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, beside those of an edited copy and of the next document."""
    return sketches.compare_with_edits(read_documents(spark, source_dir))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out for testing."""
    docs = read_documents(spark, source_dir)
    labels = docs.filter(~held_out(4, 2)).select("doc_id", F.col("lang").alias("label"))
    texts = docs.select("doc_id", "text")
    found = language.identify(texts, language.train(texts, labels))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_tokens(read_documents(spark, source_dir), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the 32 widest directions of all, each scaled to unit variance."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet").filter(finite(F.col("embedding")))
    # Fixed-point numbers keep sums exact.
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = table.select("vec_id", whole.alias("vector"))
    model = whitening.fit(vectors, components=32)
    rows = whitening.whiten(vectors, model).select("vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the twenty greatest inner products of every twentieth embedding with all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return collisions.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
