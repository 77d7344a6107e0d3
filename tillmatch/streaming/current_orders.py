"""Platform orders kept up to date from daily and correction exports.

Export files arrive as a file stream and are taken in once each (see
:mod:`tillmatch.streaming.file_loads`). The table is partitioned by blocks of
order ids; platform ids grow with time, so the files of a day touch a few
blocks. Each load merges its rows with those of the blocks it touches and writes
the result beside them, under its own number; readers take the newest copy of
each block. No load changes what an earlier one wrote, so one that stops half-way
and is repeated finds everything it needs. The merge is idempotent: loading a
file again leaves the same table.

Older copies of a block are never read again once a later load is done, and can
be removed by whoever keeps the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.operators.joins import broadcast_if_small
from tillmatch.plans.upsert import ORDER_COLUMNS, merge_orders
from tillmatch.sources.tables import SCHEMAS
from tillmatch.streaming.file_loads import BATCH_COL, load_new_files, run_file_stream, write_batch_partition

BLOCK_COL = "id_block"
# Order ids per block: a block holds the orders of a stretch of time.
ORDERS_PER_BLOCK = 1_000_000


def id_block(order_id: F.Column, size: int = ORDERS_PER_BLOCK) -> F.Column:
    return F.floor(order_id / F.lit(size)).cast("bigint")


class CurrentOrders:
    """The orders table under ``root``: the latest row of each key, which is the
    order id unless named otherwise."""

    def __init__(self, spark: SparkSession, root: str, block_size: int = ORDERS_PER_BLOCK, keys: tuple[str, ...] = ("order_id",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.block_size = block_size
        self.keys = keys

    @property
    def table_path(self) -> str:
        return f"{self.root}/current"

    def _table(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.table_path)
        except Exception as err:  # nothing merged yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _newest(self, table: DataFrame) -> DataFrame:
        """The rows of the newest copy of each block."""
        newest = table.groupBy(BLOCK_COL).agg(F.max(BATCH_COL).alias(BATCH_COL))
        return table.join(broadcast_if_small(newest), [BLOCK_COL, BATCH_COL])

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        fresh = load_new_files(batch, batch_id, f"{self.root}/loaded")
        # The blocks one batch touches: a short list of numbers.
        block = id_block(F.col("order_id"), self.block_size)
        blocks = [r[0] for r in fresh.select(block).distinct().collect()]
        if not blocks:
            return
        table = self._table()
        earlier = None
        if table is not None:
            earlier = self._newest(table.where(F.col(BLOCK_COL).isin(blocks) & (F.col(BATCH_COL) < batch_id)))
        merged = merge_orders(earlier, fresh, *self.keys).withColumn(BLOCK_COL, block)
        write_batch_partition(merged, self.table_path, batch_id, [BLOCK_COL])

    def ingest(self, landing: str, files_per_batch: int | None = None) -> None:
        run_file_stream(
            self.spark, landing, SCHEMAS["delivery_orders"], f"{self.root}/checkpoint", self.on_batch, files_per_batch
        )

    def current(self) -> DataFrame:
        table = self._table()
        if table is None:
            return self.spark.createDataFrame([], SCHEMAS["delivery_orders"])
        return self._newest(table).select(*ORDER_COLUMNS)
