"""Summaries kept current as export files arrive late and out of order.

Each source is a file stream loaded exactly once into its own table (see
:mod:`tillmatch.streaming.file_loads`), partitioned by the day each row
belongs to. After a batch lands, only the days it touches are recomputed,
reading just those day partitions of what was loaded so far, and those day
partitions of the summary are replaced; the work per batch follows the days
it touches, not everything loaded before it. Every summary row depends on one
store-day only, so a late file changes exactly the days it touches and, once
all files are in, the summary equals the batch result over all rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.functions.timefmt import POS_PAYMENT_FORMAT, SPANISH_EXPORT_FORMAT, parse_timestamp
from tillmatch.operators.footers import drop_file_footers
from tillmatch.plans import ledger as L
from tillmatch.plans import tender as TD
from tillmatch.sources.tables import SCHEMAS
from tillmatch.streaming.file_loads import load_new_files, run_file_stream

c = F.col

# Partition column of the loaded tables: the day a row belongs to.
DAY_COL = "_day"


def ledger_days() -> dict[str, F.Column]:
    """Day each raw row of the ledger flow belongs to, per source table."""
    return {
        "ledger_entries": c("entry_date"),
        "delivery_orders": F.to_date("received_at"),
        "pos_tickets": F.to_date("order_ts"),
    }


def tender_days() -> dict[str, F.Column]:
    """Day each raw row of the tender flow belongs to, per source table."""
    return {
        "pos_payments": F.to_date(parse_timestamp(c("closed_at"), POS_PAYMENT_FORMAT)),
        "delivery_export_es": F.to_date(parse_timestamp(c("order_date"), SPANISH_EXPORT_FORMAT)),
    }


def on_days(day: F.Column, days: list) -> F.Column:
    """``day`` is one of ``days``; a None among them matches a missing day.
    A literal list, so a day-partitioned table is pruned at the scan."""
    known = [d for d in days if d is not None]
    cond = day.isin(known) if known else F.lit(False)
    return cond | day.isNull() if None in days else cond


def replace_days(summary: DataFrame, path: str) -> None:
    """Replace the ``day`` partitions of ``path`` that ``summary`` covers."""
    (
        summary.repartitionByRange("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


class IncrementalSummary:
    """Summary table over several file streams, recomputed per touched day.

    ``sources`` maps each streamed table to the day of its rows;
    ``compute(tables)`` builds the summary from the loaded tables (each
    already restricted to the touched days).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: dict[str, F.Column],
        compute: Callable[[dict[str, DataFrame]], DataFrame],
        columns: list[str],
        prepare: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = sources
        self.compute = compute
        self.columns = columns
        self.prepare = prepare or {}

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def summary_path(self) -> str:
        return f"{self.root}/summary"

    def _loaded(self, name: str, days: list) -> DataFrame:
        """Rows of ``name`` loaded so far whose day is one of ``days``."""
        try:
            rows = self.spark.read.parquet(f"{self.table_path(name)}/rows")
        except Exception as err:  # no file of this source has arrived yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], SCHEMAS[name])
            raise
        return rows.where(on_days(c(DAY_COL), days)).select(*SCHEMAS[name].fieldNames())

    def _stored(self, name: str) -> Callable[[DataFrame], DataFrame]:
        """What is stored of a new raw batch: prepared, tagged with its day."""
        prepare = self.prepare.get(name, lambda d: d)
        return lambda df: prepare(df).withColumn(DAY_COL, self.sources[name])

    def handler(self, name: str):
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            stored = self._stored(name)
            fresh = load_new_files(batch, batch_id, self.table_path(name), stored, partition_by=[DAY_COL])
            # The distinct days of one batch: a short list, bounded by the calendar.
            days = [r[0] for r in stored(fresh).select(DAY_COL).distinct().collect()]
            self.recompute(days)

        return on_batch

    def recompute(self, days: list) -> None:
        if not days:
            return
        tables = {n: self._loaded(n, days) for n in self.sources}
        summary = self.compute(tables)
        replace_days(summary.select(*self.columns), self.summary_path)

    def ingest(self, landing: dict[str, str], files_per_batch: int | None = None) -> None:
        """Take in every file not yet seen in each source's landing folder."""
        for name, folder in landing.items():
            run_file_stream(
                self.spark, folder, SCHEMAS[name], f"{self.root}/checkpoints/{name}", self.handler(name), files_per_batch
            )

    def current(self) -> DataFrame:
        return self.spark.read.parquet(self.summary_path).select(*self.columns)


def ledger_summary_incremental(spark: SparkSession, root: str, directory: DataFrame) -> IncrementalSummary:
    """Ledger summary fed by ledger, platform and POS file streams; the store
    directory is a fixed dimension."""

    def compute(t: dict[str, DataFrame]) -> DataFrame:
        inputs = L.LedgerInputs(t["ledger_entries"], directory, t["delivery_orders"], t["pos_tickets"])
        return L.ledger_summary(inputs)

    return IncrementalSummary(spark, root, ledger_days(), compute, L.SUMMARY_COLUMNS)


def tender_summary_incremental(spark: SparkSession, root: str) -> IncrementalSummary:
    """Tender summary fed by payment-file and platform-export streams.

    Payment files are loaded less their footer line, which is decided on the
    whole file as it arrives."""

    def compute(t: dict[str, DataFrame]) -> DataFrame:
        inputs = TD.TenderInputs(t["pos_payments"], t["delivery_export_es"], footers_dropped=True)
        return TD.tender_summary(inputs)

    prepare = {"pos_payments": drop_file_footers}
    return IncrementalSummary(spark, root, tender_days(), compute, TD.SUMMARY_COLUMNS, prepare)

