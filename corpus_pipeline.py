"""Makes a folder's documents ready for language-model training.

Each stage takes the documents that the one before it kept and returns those
to go on with, in the same columns; the last one returns their tokens, too.
Stages are written as Parquet in between, so a lost executor costs part of one
stage only.

    spark-submit corpus_pipeline.py FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm import bpe, contamination, quality, secrets, similar
from tillmatch.session import build_session, fresh_dir
from tillmatch.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like ordinary text of their languages."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near-duplicates."""
    return similar.keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return contamination.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their secrets masked and ``n_chars`` brought up to date."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the token ids of their texts."""
    return bpe.encode(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents`` and returns the last one's result."""
    work = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).groupBy("lang").agg(F.count("*").alias("documents"), F.sum(F.size("token_ids")).alias("tokens")).show()
