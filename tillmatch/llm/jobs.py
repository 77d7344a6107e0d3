"""Runnable jobs over the text tables of a folder: ``documents`` (doc_id, text,
lang, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, toxic). Each takes a session and the folder and returns
one row per document, page or finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm import bpe, contamination, language, minhash, pages, personal, phrases, quality, secrets, similar, toxicity, urls
from tillmatch.llm.spans import count_of, joined
from tillmatch.operators.joins import broadcast_if_small
from tillmatch.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _digest(spans: str) -> Column:
    """SHA-256 of the joined spans, as lower-case hexadecimal digits."""
    return F.sha2(joined(F.col(spans)), 256)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the sure ones, all spans."""
    found = secrets.find_secrets(_read(spark, data_dir, "documents"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, _digest("base").alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the sure ones, all spans."""
    found = personal.find_personal_data(_read(spark, data_dir, "documents"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in personal.BASE_KINDS]
    return found.select("doc_id", *counts, _digest("base").alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return contamination.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule or template."""
    return urls.filter_urls(_read(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    report = quality.quality_report(_read(spark, data_dir, "documents"))
    return report.select("doc_id", *quality.COUNTS, "base_failed", "kept", "class_distance", "word_distance")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return similar.similar_groups(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two folds of three; the third is held out."""
    docs = _read(spark, data_dir, "documents")
    model = language.train(docs.where(_fold(3) != 1), language.default_pieces())
    found = language.identify(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.main_text(_read(spark, data_dir, "pages"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of their text."""
    coded = bpe.decode(bpe.encode(_read(spark, data_dir, "documents").select("doc_id", "text")))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four folds of five; the fifth is held out."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where((_fold(5) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))
    found = toxicity.score_toxicity(docs, model)
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["start"], s["end"])), ",")
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), spans.alias("toxic_spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and whether it is the one to keep."""
    return minhash.mark_near_duplicates(_read(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.best_collocations(phrases.find_collocations(_read(spark, data_dir, "documents")))
