"""Benchmark passages inside documents: MinHash containment search, then proof.

An item counts as leaked when a document holds 80 % or more of the item's
distinct five-word shingles. Documents may be thousands of times longer than
items, so signatures of whole documents would say nothing. Instead items are
partitioned by size, and each keeps its smallest shingle hashes, as many as its
size class needs: one more than a leaked copy may lack. At least one of them
therefore occurs in every document that leaks the item, and looking all
document shingles up among these few finds every candidate. The candidates are
then checked by the exact share of shared shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.spans import let
from tillmatch.operators.joins import broadcast_if_small
from tillmatch.session import fresh_dir

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# Upper ends of the size classes grow by this factor.
CLASS_GROWTH = 1.25


def shingle_hashes(text: Column) -> Column:
    """A hash for each five-word shingle of the lower-cased text, repeats
    included; a shorter text is one shingle. Words end at spaces, tabs and line ends."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        many = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)]))
        return F.when(F.size(words) > 0, many).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def _size_class_end(n: Column) -> Column:
    """The largest size in the class of an item with ``n`` shingles."""
    step = F.ceil(F.log(n.cast("double")) / F.log(F.lit(CLASS_GROWTH)) - 1e-9)
    return F.greatest(n, F.floor(F.pow(F.lit(CLASS_GROWTH), step)).cast("int"))


def item_signatures(items: DataFrame) -> DataFrame:
    """``items``: item and its distinct ``hashes``. One row per signature hash."""
    lacking = F.floor(_size_class_end(F.size("hashes")) * (100 - LEAST_PERCENT) / 100).cast("int")
    return items.select("item", F.explode(F.slice(F.array_sort("hashes"), 1, lacking + 1)).alias("hash"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and leaked item: both ids, ``shared`` and ``item_shingles``.

    Texts of under five words are one shingle and match only a text of the same
    words. Null or empty texts match nothing, and rows with a null id are left
    out. Rows that repeat an id are taken as texts of one document or item.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null and text is not null")
    items = benchmark.select(F.col(item_id_col).alias("item"), F.array_distinct(shingle_hashes(F.col(item_text_col))).alias("hashes"))
    items = items.where("item is not null and size(hashes) > 0").groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("hashes"))

    shingles = texts.select("doc", F.explode(shingle_hashes(F.col("text"))).alias("hash"))
    path = fresh_dir(docs.sparkSession, "leak-candidates")
    shingles.join(broadcast_if_small(item_signatures(items)), "hash").select("doc", "item").distinct().write.parquet(path)
    candidates = docs.sparkSession.read.parquet(path)

    # Only documents with a candidate are looked at again, and only for their items.
    found = texts.join(broadcast_if_small(candidates), "doc").join(broadcast_if_small(items), "item")
    shared = F.size(F.array_intersect("hashes", shingle_hashes(F.col("text"))))
    proven = found.select("doc", "item", shared.alias("shared"), F.size("hashes").alias("item_shingles"))
    proven = proven.where(F.col("shared") * 100 >= F.col("item_shingles") * LEAST_PERCENT)
    return proven.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_id_col)).agg(F.max("shared").alias("shared"), F.first("item_shingles").alias("item_shingles"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no item of the benchmark.

    Rows go by their own text alone, so ids may be null or repeated. Rows with a
    null or empty text stay, and so do all columns.
    """
    text_hash = F.xxhash64(F.col(text_col))
    texts = docs.select(text_hash.alias("text_hash"), F.col(text_col).alias("text"))
    leaks = find_leaks(texts, benchmark, "text_hash", "text", item_id_col, item_text_col).select("text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), text_hash.alias("own_hash"))
    kept = rows.join(broadcast_if_small(leaks), F.col("own_hash") == F.col("text_hash"), "left_anti")
    return kept.select([F.col("row")[name].alias(name) for name in docs.columns])
