"""Exactly-once loading of whole export files with Structured Streaming.

Exports arrive as files, late and in any order, and one export file may come in
several landing files. A file stream (``readStream`` over the landing folder)
therefore only stores raw rows, batch by batch. Once it has stopped, all newly
stored rows are loaded together, so every export file is whole. Each load

* keeps only rows of export files (``source_file``) not loaded by an earlier
  batch - a file delivered again, even under another name, adds nothing;
* writes them into the target table's ``batch_id`` partition, replacing it,
  so a load replayed after a crash rewrites the same rows instead of adding
  them twice;
* records the files it loaded in a small registry, also per ``batch_id``.

The stream's checkpoint records which landing files were offered, so a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
REGISTRY = "_loaded_files"

BatchHandler = Callable[[DataFrame, int], None]


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:  # nothing written there yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Replace the rows of ``batch_id`` under ``path`` with ``df``."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )


def new_file_rows(batch: DataFrame, registry_path: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose export file no earlier batch loaded."""
    spark = batch.sparkSession
    if not _exists(spark, registry_path):
        return batch
    earlier = spark.read.parquet(registry_path).where(F.col(BATCH_COL) != F.lit(batch_id)).select("source_file")
    return batch.join(earlier.distinct(), "source_file", "left_anti")


def load_new_files(
    batch: DataFrame,
    batch_id: int,
    target: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition_by=(),
) -> DataFrame:
    """Append the rows of newly seen export files to ``target`` (after
    ``transform``), idempotently per batch, and return those new raw rows."""
    registry = f"{target.rstrip('/')}/{REGISTRY}"
    fresh = new_file_rows(batch, registry, batch_id)
    stored = transform(fresh)
    if partition_by:
        # Each task takes a contiguous range of partition values (a busy value
        # split across tasks by export file), so a batch writes about one file
        # per partition value instead of one per task and value.
        stored = stored.repartitionByRange(*partition_by, "source_file")
    write_batch_partition(stored, f"{target.rstrip('/')}/rows", batch_id, partition_by)
    write_batch_partition(fresh.select("source_file").distinct(), registry, batch_id)
    return fresh


def loaded_rows(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """Everything loaded into ``target`` so far, without the batch column."""
    df = spark.read.parquet(f"{target.rstrip('/')}/rows")
    df = df.drop(BATCH_COL)
    return df.select(*schema.fieldNames()) if schema is not None else df


def stream_path(landing: str) -> str:
    """The path a file stream reads. A stream source takes a folder or a glob;
    a folder is read whole, and a single file is named as a one-item glob
    (``{name}``) so the same loader serves both."""
    landing = landing.rstrip("/")
    if any(ch in landing for ch in "*?[{"):
        return landing
    parent, _, name = landing.rpartition("/")
    return f"{parent}/{{{name}}}"


def run_file_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    checkpoint: str,
    handler: BatchHandler,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Offer every row in ``landing`` not yet offered to ``handler``, all at
    once, then stop; the checkpoint makes the next run resume.

    What one call of ``handler`` gets is noted before it starts. A run that
    finds such a note without its mark of completion repeats that call, with
    the same rows and the same number, before it takes in anything new.
    """
    stored, noted, done = (f"{checkpoint.rstrip('/')}-{part}" for part in ("stored", "noted", "done"))

    def last(path: str) -> int:
        return spark.read.parquet(path).agg(F.max("upto")).first()[0] if _exists(spark, path) else -1

    def load(after: int, upto: int) -> None:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])).parquet(stored)
        handler(rows.where((F.col(BATCH_COL) > after) & (F.col(BATCH_COL) <= upto)).drop(BATCH_COL), upto)
        spark.range(upto, upto + 1).toDF("upto").write.mode("append").parquet(done)

    if last(noted) > last(done):
        load(last(done), last(noted))
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.load(stream_path(landing))
        .writeStream.foreachBatch(lambda batch, batch_id: write_batch_partition(batch, stored, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    arrived = spark.read.parquet(stored).agg(F.max(BATCH_COL)).first()[0] if _exists(spark, stored) else None
    if arrived is not None and arrived > last(done):
        spark.range(arrived, arrived + 1).toDF("upto").write.mode("append").parquet(noted)
        load(last(done), arrived)
