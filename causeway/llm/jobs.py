"""Jobs over the corpus tables, each ``job(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causeway.llm import decontamination, encoding, language_id, markov, minhash, packing, passages, repeats, sharding, token_counts, vectors, whitening


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 16 shards by its id."""
    return sharding.shard_documents(_documents(spark, data_dir), shards=16)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed 512."""
    return token_counts.count_tokens(_documents(spark, data_dir), _vocabulary("byte_bpe_50k.json"), limit=512)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, the items they come from, and the verdict."""
    hits = decontamination.contamination(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), _vocabulary("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that is kept."""
    return minhash.near_duplicates(_documents(spark, data_dir), percent=75)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.95)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them; the rest are held out."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return markov.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones, as sizes and a digest."""
    cut = repeats.remove_repeats(_documents(spark, data_dir))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate passages of 50 words or more that earlier documents have too, and every text without them."""
    return passages.remove_repeated_passages(_documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    coded = encoding.encode_texts(_documents(spark, data_dir), _vocabulary("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened values of every embedding along its first eight principal components."""
    rows = whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), components=8)
    # The exact sum can outgrow a long on large tables; it is null there.
    return rows.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
