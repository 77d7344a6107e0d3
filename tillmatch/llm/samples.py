"""Bounded samples of labelled texts to learn from."""

from __future__ import annotations

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_texts(labelled: DataFrame, each: int) -> pa.Table:
    """About ``each`` distinct texts of every label, or all if it has fewer.

    ``labelled`` has ``label`` and ``text``; rows with a null are left out.
    Texts are chosen and sorted by hash, so the same rows give the same sample.
    """
    hashed = labelled.where("label is not null and text is not null").select("label", "text", F.xxhash64("text").alias("hash"))
    sizes = hashed.select("label", "hash").distinct().groupBy("label").agg(F.count("*").alias("texts"))
    # Hashes are spread evenly, so their lowest part holds that part of the texts.
    chosen = hashed.join(F.broadcast(sizes), "label").where(F.col("hash") / 2.0**64 + 0.5 <= each / F.col("texts"))
    found = chosen.select("label", "text", "hash").dropDuplicates(["label", "text"]).toArrow()
    return found.sort_by([("hash", "ascending"), ("text", "ascending"), ("label", "ascending")]).combine_chunks()
