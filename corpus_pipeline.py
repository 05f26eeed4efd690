"""Clean a document table and pack it for training.

Each stage reads the table that the stage before it has written. All but the
last return documents; the last returns the packed sequences' pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm import linetemplates, packing, passages, simhash, toxicity
from geoheat.llm.labelled import fold
from geoheat.sources.store import stage


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose toxicity score reaches the threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 4) != 2)
    rejected = toxicity.toxicity_scores(docs, labels).where(F.col("score") >= toxicity.THRESHOLD)
    return docs.join(rejected.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti")


def drop_template_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and documents of which nothing is left."""
    cleaned = linetemplates.drop_recurring_lines(docs)
    kept = cleaned.where("dropped_lines = 0 OR trim(BOTH '\n\t ' FROM text) != ''")
    return kept.select(*docs.columns).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, max_bits=2)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that an earlier document holds too."""
    return passages.cut_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of fixed length."""
    return packing.packed_pieces(docs, packing.default_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_template_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("repeated passages", cut_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
