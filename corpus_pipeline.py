"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before it kept. ``run`` writes what each stage returns
and reads it again, so a lost executor costs part of one stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causeway.llm import decontamination, language_id, minhash, packing, passages
from causeway.llm.steps import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A text in which no language reaches this mean probability is in none of those known.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter and those in no language that the labelled documents teach. Without labels all documents stay."""
    network = language_id.train(docs)
    if network is None:
        return docs.select(*COLUMNS)
    found = language_id.predict(docs.select(*COLUMNS), network)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one row of each id. Rows without an id stay."""
    groups = written(minhash.near_duplicates(docs), "groups")
    kept = docs.select(*COLUMNS).join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    first = Window.partitionBy("doc_id").orderBy("text")
    single = kept.join(repeated, "doc_id", "left_semi").withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")
    return kept.join(repeated, "doc_id", "left_anti").select(*COLUMNS).union(single.select(*COLUMNS)) if not repeated.isEmpty() else kept.select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; a document of which nothing is left goes. Rows without an id stay whole."""
    cut = passages.remove_repeated_passages(docs).where("n_repeated > 0").select("doc_id", "kept", (F.col("n_repeated") == F.col("n_words")).alias("empty"))
    joined = docs.select(*COLUMNS).join(written(cut, "cut"), "doc_id", "left").where("empty is null or not empty")
    text = F.coalesce("kept", "text")
    return joined.select("doc_id", text.alias("text"), "lang", "source", F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length(text)).alias("n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    hits = decontamination.contamination(docs, items, carry=COLUMNS[2:])
    return hits.where("not contaminated").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known languages", keep_known_languages),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "stage")
    return docs
