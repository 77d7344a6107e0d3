"""Tender reconciliation: POS payments taken through the platform against the
platform's own order export, per store and day.

Store names come from the payment files' names on the POS side and from the
export (less the ' Resto' suffix some stores carry) on the platform side, and
must match exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.functions.money import (
    MONEY,
    NEUTRAL_LABEL,
    SHORTFALL_LABEL,
    SURPLUS_LABEL,
    classify_variance,
    money_sum,
    pair_variance,
    zero_if_null,
)
from tillmatch.functions.text import STORE_SUFFIX, file_stem, match_key
from tillmatch.functions.timefmt import minutes_between
from tillmatch.operators import layouts
from tillmatch.operators.footers import drop_file_footers
from tillmatch.operators.pairing import Side, amount_order, pair_sides, time_order
from tillmatch.operators.totals import daily_totals
from tillmatch.plans.inputs import counted_inputs
from tillmatch.sources.tables import TENDER_INPUTS, read_table

c = F.col

SUMMARY_COLUMNS = [
    "store", "day", "pos_total", "platform_store", "platform_day", "platform_total", "discount", "variance", "residual",
]

DETAIL_COLUMNS = [
    "store", "day", "rank", "pos_rank", "pos_key", "pos_store", "employee", "pos_ts", "pos_day", "pos_time",
    "pos_order_id", "pos_amount", "platform_rank", "platform_key", "platform_store", "platform_status",
    "platform_ts", "platform_day", "platform_time", "platform_order_id", "platform_amount", "variance", "label",
]

STORE_VIEW_COLUMNS = [
    "day", "employee", "pos_order_id", "pos_store", "pos_amount", "variance", "platform_store",
    "platform_order_id", "platform_day", "platform_amount", "pos_time", "platform_time",
]

CANCELLED_COLUMNS = ["amount", "store", "restaurant_id", "order_id", "cancelled_at", "cancel_reason", "cancel_type"]


@dataclass(frozen=True)
class TenderInputs:
    payments: DataFrame
    export: DataFrame
    # True when ``payments`` already lacks each file's footer line.
    footers_dropped: bool = False
    # Rows of both together, where they are known already.
    counted: int | None = None

    def most_rows(self) -> int:
        """Rows that the sides of a pairing can have at most."""
        return self.payments.count() + self.export.count() if self.counted is None else self.counted


def read_tender_inputs(spark: SparkSession, data_dir: str, check: bool = True) -> TenderInputs:
    counted = None
    if check:
        t, rows = counted_inputs(spark, data_dir, TENDER_INPUTS)
        counted = sum(rows.values())
    else:
        t = {n: read_table(spark, data_dir, n) for n in TENDER_INPUTS}
    return TenderInputs(t["pos_payments"], t["delivery_export_es"], counted=counted)


def canonical_tenders(inputs: TenderInputs) -> DataFrame:
    return layouts.canonical_tenders(inputs.payments, drop_footers=not inputs.footers_dropped)


def platform_tenders(inputs: TenderInputs) -> DataFrame:
    return layouts.platform_tenders(inputs.payments, drop_footers=not inputs.footers_dropped)


def canonical_export_orders(inputs: TenderInputs) -> DataFrame:
    return layouts.canonical_export_orders(inputs.export)


def active_export_orders(inputs: TenderInputs) -> DataFrame:
    return canonical_export_orders(inputs).where(c("active"))


def footerless_lines(inputs: TenderInputs) -> DataFrame:
    """Payment lines less each file's last line, all columns as exported."""
    return drop_file_footers(inputs.payments)


def file_stores(inputs: TenderInputs) -> DataFrame:
    """Store name of each payment file: its name less the extension."""
    return inputs.payments.select("source_file").distinct().select("source_file", file_stem(c("source_file")).alias("store"))


def daily_tender_totals(inputs: TenderInputs) -> DataFrame:
    return daily_totals(platform_tenders(inputs), "pos_total", "payments")


def daily_export_totals(inputs: TenderInputs) -> DataFrame:
    return daily_totals(active_export_orders(inputs), "platform_total", "orders")


def tender_summary(inputs: TenderInputs) -> DataFrame:
    """One row per dated POS store-day (sheet CUADRE): both totals, the
    variance (POS minus platform, a missing platform total as 0) and the
    residual control total, 0.00 or null by construction."""
    pos = daily_tender_totals(inputs).select("store", "day", "pos_total")
    platform = daily_export_totals(inputs).select(
        c("store").alias("platform_store"), c("day").alias("platform_day"), "platform_total"
    )
    joined = pos.join(
        platform, (c("store") == c("platform_store")) & (c("day") == c("platform_day")), "left"
    )
    variance = pair_variance(c("pos_total"), c("platform_total"))
    return joined.select(
        "store", "day", "pos_total", "platform_store", "platform_day", "platform_total",
        F.lit(None).cast(MONEY).alias("discount"),
        variance.alias("variance"),
        (c("pos_total") - c("platform_total") - variance).cast(MONEY).alias("residual"),
    )


def tender_pairs(inputs: TenderInputs, strategy: str = "amount") -> DataFrame:
    """The n-th largest platform payment beside the n-th largest active
    platform order of each store-day, or the n-th by time with the strategy
    ``sequence``; undated rows stay unpaired with no rank."""
    order = {"amount": amount_order, "sequence": time_order}[strategy]()
    pos = Side(platform_tenders(inputs), {
        "store": "pos_store", "employee": "employee", "ts": "pos_ts", "day": "pos_day", "time": "pos_time",
        "order_id": "pos_order_id", "amount": "pos_amount", "source_file": "pos_source_file", "row_no": "pos_row_no",
    }, "pos_rank")
    platform = Side(active_export_orders(inputs), {
        "store": "platform_store", "status": "platform_status", "ts": "platform_ts", "day": "platform_day",
        "time": "platform_time", "order_id": "platform_order_id", "amount": "platform_amount",
        "source_file": "platform_source_file", "row_no": "platform_row_no",
    }, "platform_rank")
    pairs = pair_sides(pos, platform, order, None, inputs.most_rows())
    pos_present = c("pos_source_file").isNotNull()
    platform_present = c("platform_source_file").isNotNull()
    # The report shows an absent side's amount as 0, and so does a missing amount.
    pos_amount = zero_if_null(c("pos_amount"))
    platform_amount = zero_if_null(c("platform_amount"))
    variance = pair_variance(pos_amount, platform_amount)
    return pairs.select(
        F.coalesce("pos_store", "platform_store").alias("store"),
        F.coalesce("pos_day", "platform_day").alias("day"),
        F.coalesce("pos_rank", "platform_rank").alias("rank"),
        minutes_between(c("pos_ts"), c("platform_ts")).alias("minutes_lag"),
        "pos_rank",
        match_key(c("pos_store"), c("pos_day"), c("pos_rank")).alias("pos_key"),
        "pos_store", "employee", "pos_ts", "pos_day", "pos_time", "pos_order_id",
        pos_amount.alias("pos_amount"),
        "platform_rank",
        match_key(c("platform_store"), c("platform_day"), c("platform_rank")).alias("platform_key"),
        "platform_store", "platform_status", "platform_ts", "platform_day", "platform_time", "platform_order_id",
        platform_amount.alias("platform_amount"),
        variance.alias("variance"),
        classify_variance(variance).alias("label"),
        pos_present.alias("_pos_present"), platform_present.alias("_platform_present"),
    )


def tender_detail(inputs: TenderInputs, pairs: DataFrame | None = None) -> DataFrame:
    pairs = tender_pairs(inputs) if pairs is None else pairs
    return pairs.select(*DETAIL_COLUMNS)


def tender_detail_by_sequence(inputs: TenderInputs) -> DataFrame:
    """The audit paired by time, with the minutes between payment and order."""
    columns = [*DETAIL_COLUMNS[:3], "minutes_lag", *DETAIL_COLUMNS[3:]]
    return tender_pairs(inputs, "sequence").select(*columns)


def tender_daily_pair_variance(inputs: TenderInputs) -> DataFrame:
    """Per store-day of the pairing: summed difference and pair counts by kind.

    Rows pair by position, so the counts and totals of both sides say it all and
    no row is ranked. Rows without a store are never paired.
    """
    sides = [platform_tenders(inputs).select("store", "day", "amount", F.lit(True).alias("pos")), active_export_orders(inputs).select("store", "day", "amount", F.lit(False).alias("pos"))]
    count = lambda kept: F.count(F.when(kept, F.lit(1))).cast("bigint")
    total = lambda kept: money_sum(F.when(kept, c("amount")))
    days = sides[0].unionByName(sides[1]).where(c("day").isNotNull()).groupBy("store", "day").agg(
        pair_variance(total(c("pos")), total(~c("pos"))).alias("variance"), count(c("pos")).alias("payments"), count(~c("pos")).alias("orders")
    )
    both = F.when(c("store").isNull(), F.lit(0).cast("bigint")).otherwise(F.least("payments", "orders"))
    return days.select(
        "store", "day", "variance", (c("payments") + c("orders") - both).alias("pairs"), both.alias("two_sided"),
        (c("payments") - both).alias("pos_only"), (c("orders") - both).alias("platform_only"),
    )


def tender_store_view(detail: DataFrame) -> DataFrame:
    """Store-facing view of the tender pairs (sheet ANALISIS TIENDA)."""
    return detail.select(*STORE_VIEW_COLUMNS)


def tender_cancelled_orders(inputs: TenderInputs) -> DataFrame:
    """Orders whose status is exactly 'Cancelado' (sheet ORDENES CANCELADAS)."""
    return layouts.export_cancelled_orders(inputs.export, STORE_SUFFIX)


def tender_missing_stores(inputs: TenderInputs) -> DataFrame:
    """Summary stores with no active platform order on any day (one direction only)."""
    stores = daily_tender_totals(inputs).select("store").distinct()
    platform_stores = active_export_orders(inputs).select("store").distinct()
    return stores.join(platform_stores, "store", "left_anti")


def tender_missing_dates(inputs: TenderInputs) -> DataFrame:
    """Summary days on which no store has an active, dated platform order."""
    days = daily_tender_totals(inputs).select("day").distinct()
    platform_days = active_export_orders(inputs).where(c("day").isNotNull()).select("day").distinct()
    return days.join(platform_days, "day", "left_anti")


def tender_platform_only_days(inputs: TenderInputs) -> DataFrame:
    """Store-days with active platform sales but no platform-tender payment."""
    pos_days = daily_tender_totals(inputs).select("store", "day")
    return daily_export_totals(inputs).join(pos_days, ["store", "day"], "left_anti")


def tender_pair_labels(inputs: TenderInputs) -> DataFrame:
    """Per store-day of the tender pairing: how many pairs the audit labels a
    surplus (SOBRANTE), a shortfall (FALTANTE) or within tolerance (NA), and
    their summed difference, so a reviewer can go straight to the days with
    the most flagged pairs. Pairs without a store or day are left out."""
    pairs = tender_pairs(inputs).where(c("store").isNotNull() & c("day").isNotNull())

    def labelled(label):
        return F.count(F.when(c("label") == F.lit(label), F.lit(1))).cast("bigint")

    return pairs.groupBy("store", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        labelled(SURPLUS_LABEL).alias("surplus_pairs"),
        labelled(SHORTFALL_LABEL).alias("shortfall_pairs"),
        labelled(NEUTRAL_LABEL).alias("within_tolerance"),
        money_sum(c("variance")).alias("variance"),
    )
