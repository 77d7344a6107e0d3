"""Running daily platform totals per store code from the platform export stream.

A stateful streaming aggregation: rows are mapped to store codes (a
stream-static join with the broadcast store directory), cancelled and
undated rows are dropped, and (store, day) totals are kept in the state
store. There is no watermark, since rows for any earlier day must still
count; state grows with the number of store-days, not with the rows. Each
micro-batch emits the groups it changed, which are written to a changelog
partitioned by batch id (a replayed batch rewrites its own partition), and
the current table is the latest change of each store-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.functions.money import MONEY
from tillmatch.operators import layouts
from tillmatch.sources.tables import SCHEMAS
from tillmatch.streaming.file_loads import BATCH_COL, stream_path, write_batch_partition

TOTAL_COLUMNS = ["store", "day", "platform_total", "orders"]


def running_totals(orders: DataFrame, directory: DataFrame) -> DataFrame:
    """Streaming (or batch) totals of active mapped orders per store-day."""
    active = layouts.active_orders(layouts.canonical_delivery_orders(orders, directory)).where(
        F.col("day").isNotNull()
    )
    return active.groupBy("store", "day").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("platform_total"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )


def run_platform_totals(
    spark: SparkSession,
    landing: str,
    directory: DataFrame,
    root: str,
    files_per_batch: int | None = None,
) -> None:
    """Take in every platform export file not yet seen in ``landing``."""
    root = root.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS["delivery_orders"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = running_totals(reader.parquet(stream_path(landing)), directory)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        write_batch_partition(changed.select(*TOTAL_COLUMNS), f"{root}/changes", batch_id)

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest total of each store-day."""
    changes = spark.read.parquet(f"{root.rstrip('/')}/changes")
    latest = F.max_by(F.struct("platform_total", "orders"), F.col(BATCH_COL)).alias("_latest")
    return changes.groupBy("store", "day").agg(latest).select("store", "day", "_latest.platform_total", "_latest.orders")
