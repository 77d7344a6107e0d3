"""Ledger reconciliation: accounting ledger against platform orders against POS orders.

For every platform settlement line of the ledger the run reports the day's
platform total, the POS-minus-platform variance and the residual the two
systems leave unexplained; at order level it pairs completed POS delivery
tickets with active platform orders by rank within each store and day, and
flags pairs whose POS comment names another order or a cancelled one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillmatch.functions.money import MONEY, money_sum, pair_variance, whole_units
from tillmatch.functions.text import equal_or_false, match_key, reference_pieces, reference_store, strip_float_suffix
from tillmatch.functions.timefmt import minutes_between
from tillmatch.operators import layouts
from tillmatch.operators.joins import broadcast_if_small
from tillmatch.operators.pairing import RankedSide, Side, amount_order, pair_sides, rank_side, sequence_order
from tillmatch.operators.ranking import RowOrder
from tillmatch.operators.totals import daily_totals
from tillmatch.plans.inputs import counted_inputs
from tillmatch.sources.tables import LEDGER_INPUTS, read_table
from tillmatch.sources.workbooks import scan_sheets

c = F.col

SUMMARY_COLUMNS = [
    "day", "store", "ledger_amount", "platform_day", "platform_store", "platform_total", "variance", "residual",
]

SUMMARY_TYPES = (
    "day date, store string, ledger_amount decimal(18,2), platform_day date, platform_store string, "
    "platform_total decimal(18,2), variance decimal(18,2), residual decimal(18,2)"
)

DETAIL_COLUMNS = [
    "store", "day", "rank", "whole_unit_gap", "order_ref", "ref_matches", "is_cancelled",
    "pos_store", "pos_ts", "pos_day", "pos_time", "order_type", "pos_status", "pos_order_id",
    "customer", "phone", "pos_amount", "comments", "pos_rank", "pos_key",
    "platform_store", "store_name", "platform_ts", "platform_day", "platform_time",
    "platform_order_id", "platform_amount", "platform_rank", "platform_key", "variance",
]

STORE_VIEW_COLUMNS = [
    "store", "day", "pos_order_id", "order_type", "pos_status", "customer", "phone", "pos_amount",
    "variance", "platform_amount", "platform_day", "store_name", "platform_store", "platform_order_id", "comments",
]

PAIR_COLUMNS = ["store", "day", "rank", "pos_order_id", "platform_order_id", "variance"]

STRATEGIES = ("amount", "sequence")


@dataclass(frozen=True)
class LedgerInputs:
    ledger: DataFrame
    directory: DataFrame
    orders: DataFrame
    tickets: DataFrame
    # Rows of orders and tickets together, where they are known already.
    counted: int | None = None

    @cached_property
    def mapped_orders(self) -> DataFrame:
        """Platform orders with their store codes; the directory's size is checked once."""
        return layouts.canonical_delivery_orders(self.orders, self.directory)

    def most_rows(self) -> int:
        """Rows that the sides of a pairing can have at most, names listed twice aside."""
        return self.orders.count() + self.tickets.count() if self.counted is None else self.counted


def read_ledger_inputs(spark: SparkSession, data_dir: str, check: bool = True) -> LedgerInputs:
    """The four ledger-flow inputs with fixed schemas; with ``check`` the run
    stops with an error naming any input that is missing, empty or short of a
    column."""
    counted = None
    if check:
        t, rows = counted_inputs(spark, data_dir, LEDGER_INPUTS)
        counted = rows["delivery_orders"] + rows["pos_tickets"]
    else:
        t = {n: read_table(spark, data_dir, n) for n in LEDGER_INPUTS}
    return LedgerInputs(t["ledger_entries"], t["store_directory"], t["delivery_orders"], t["pos_tickets"], counted)


# ------------------------------------------------------------------ sides


def canonical_orders(inputs: LedgerInputs) -> DataFrame:
    return inputs.mapped_orders


def active_orders(inputs: LedgerInputs) -> DataFrame:
    return layouts.active_orders(canonical_orders(inputs))


def canonical_tickets(inputs: LedgerInputs) -> DataFrame:
    return layouts.canonical_pos_orders(inputs.tickets)


def completed_tickets(inputs: LedgerInputs) -> DataFrame:
    return layouts.completed_delivery_tickets(canonical_tickets(inputs))


def settlement_lines(inputs: LedgerInputs) -> DataFrame:
    return layouts.canonical_ledger(inputs.ledger)


def cancelled_orders(inputs: LedgerInputs) -> DataFrame:
    """Mapped orders with a cancellation reason, whatever their status (sheet CANCELADAS)."""
    return layouts.cancelled_by_reason(canonical_orders(inputs))


def silent_cancellations(inputs: LedgerInputs) -> DataFrame:
    """Mapped orders cancelled without a reason: out of the totals and out of
    the cancellation list."""
    return canonical_orders(inputs).where(
        (c("status") == F.lit(layouts.PLATFORM_CANCELLED)) & c("cancel_reason").isNull()
    ).select("store", "store_name", "order_id", "ts", "amount", "source_file", "row_no")


# ------------------------------------------------------------------ totals


def daily_platform_totals(inputs: LedgerInputs) -> DataFrame:
    return daily_totals(active_orders(inputs), "platform_total", "orders")


def ledger_summary(inputs: LedgerInputs, has_orders: bool = False) -> DataFrame:
    """One row per settlement line (sheet CUADRE); with ``has_orders`` a column of
    that name says whether its store-day has any order.

    The summed pair differences of a store-day equal its POS total minus its
    platform total, so the summary needs only one aggregation of both sides,
    not the pairing. Lines are not summed: two lines on one day each carry the
    full day's totals.
    """
    counts = side_counts(inputs)
    totals = counts.select(
        "store", "day",
        F.when(c("pos_rows") > 0, c("pos_total")).alias("pos_total"),
        F.when(c("platform_rows") > 0, c("platform_total")).alias("platform_total"),
    )
    return summarize_lines(settlement_lines(inputs), totals, ["has_orders"] if has_orders else [])


def summarize_lines(lines: DataFrame, totals: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Settlement lines beside the POS and platform totals of their store-day."""
    t = totals.select(
        c("store").alias("t_store"), c("day").alias("t_day"), "pos_total", "platform_total"
    )
    joined = lines.join(t, (c("store") == c("t_store")) & (c("day") == c("t_day")), "left")
    has_platform = c("platform_total").isNotNull()
    variance = F.when(
        c("pos_total").isNotNull() | has_platform, pair_variance(c("pos_total"), c("platform_total"))
    )
    return joined.select(
        "day",
        "store",
        "ledger_amount",
        F.when(has_platform, c("t_day")).alias("platform_day"),
        F.when(has_platform, c("t_store")).alias("platform_store"),
        c("platform_total").cast(MONEY).alias("platform_total"),
        variance.alias("variance"),
        (c("ledger_amount") - c("platform_total") - variance).cast(MONEY).alias("residual"),
        c("t_store").isNotNull().alias("has_orders"),
    ).select(*SUMMARY_COLUMNS, *more)


def collect_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summary lines in all store workbooks below ``folder``, with real dates and amounts."""
    return scan_sheets(spark, folder, "CUADRE", T.StructType.fromDDL(SUMMARY_TYPES))


def ledger_summary_from_pairs(inputs: LedgerInputs, strategy: str = "amount") -> DataFrame:
    """The same summary with the variance summed over the order pairs; kept
    as a cross-check of the aggregate route."""
    pairs = ledger_pairs(inputs, strategy).where(c("store").isNotNull() & c("day").isNotNull())
    per_day = pairs.groupBy("store", "day").agg(F.sum("variance").cast(MONEY).alias("pair_variance"))
    totals = daily_platform_totals(inputs).select(
        c("store").alias("t_store"), c("day").alias("t_day"), "platform_total"
    )
    lines = settlement_lines(inputs)
    joined = lines.join(totals, (c("store") == c("t_store")) & (c("day") == c("t_day")), "left").join(
        per_day.withColumnRenamed("store", "v_store").withColumnRenamed("day", "v_day"),
        (c("store") == c("v_store")) & (c("day") == c("v_day")),
        "left",
    )
    return joined.select(
        "day", "store", "ledger_amount",
        c("t_day").alias("platform_day"), c("t_store").alias("platform_store"),
        "platform_total", c("pair_variance").alias("variance"),
        (c("ledger_amount") - c("platform_total") - c("pair_variance")).cast(MONEY).alias("residual"),
    )


# ------------------------------------------------------------------ pairing


def pairing_order(strategy: str) -> RowOrder:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown pairing strategy {strategy!r}; use one of {STRATEGIES}")
    return amount_order() if strategy == "amount" else sequence_order()


def ranked_sides(inputs: LedgerInputs, strategy: str) -> tuple[RankedSide, RankedSide]:
    """Both sides numbered within (store, day); undated rows get rank 0."""
    order = pairing_order(strategy)
    return (
        rank_side(completed_tickets(inputs), order, "rank", 0),
        rank_side(active_orders(inputs), order, "rank", 0),
    )


def ledger_pairs(inputs: LedgerInputs, strategy: str = "amount") -> DataFrame:
    """Order pairs with every audit column, plus each side's file position."""
    # Ids of mapped orders with a cancellation reason. Their number grows with
    # the data, so no broadcast is forced: adaptive execution measures the
    # distinct ids once they are aggregated and turns the join into a
    # broadcast join only when they fit under its threshold.
    cancelled_ids = cancelled_orders(inputs).select(c("order_id").alias("_cancelled_id")).distinct()
    orders = active_orders(inputs).join(cancelled_ids, c("order_id") == c("_cancelled_id"), "left").withColumn("_cancelled", c("_cancelled_id").isNotNull())
    pos = Side(completed_tickets(inputs), {
        "store": "pos_store", "ts": "pos_ts", "day": "pos_day", "time": "pos_time",
        "order_type": "order_type", "status": "pos_status", "order_id": "pos_order_id",
        "customer": "customer", "phone": "phone", "amount": "pos_amount", "comments": "comments",
        "order_ref": "order_ref", "source_file": "pos_source_file", "row_no": "pos_row_no",
    }, "pos_rank")
    platform = Side(orders, {
        "store": "platform_store", "store_name": "store_name", "ts": "platform_ts", "day": "platform_day",
        "time": "platform_time", "order_id": "platform_order_id", "amount": "platform_amount",
        "_cancelled": "is_cancelled", "source_file": "platform_source_file", "row_no": "platform_row_no",
    }, "platform_rank")
    pairs = pair_sides(pos, platform, pairing_order(strategy), 0, inputs.most_rows())
    variance = pair_variance(c("pos_amount"), c("platform_amount"))
    both_times = c("pos_ts").isNotNull() & c("platform_ts").isNotNull()
    return pairs.select(
        F.coalesce("pos_store", "platform_store").alias("store"),
        F.coalesce("pos_day", "platform_day").alias("day"),
        F.coalesce("pos_rank", "platform_rank").alias("rank"),
        F.when(both_times, whole_units(variance)).otherwise(F.lit(0).cast("bigint")).alias("whole_unit_gap"),
        minutes_between(c("pos_ts"), c("platform_ts")).alias("minutes_lag"),
        "order_ref",
        equal_or_false(c("order_ref"), c("platform_order_id")).alias("ref_matches"),
        F.coalesce(c("is_cancelled"), F.lit(False)).alias("is_cancelled"),
        "pos_store", "pos_ts", "pos_day", "pos_time", "order_type", "pos_status", "pos_order_id",
        "customer", "phone", "pos_amount", "comments", "pos_rank",
        match_key(c("pos_store"), c("pos_day"), c("pos_rank")).alias("pos_key"),
        "platform_store", "store_name", "platform_ts", "platform_day", "platform_time",
        "platform_order_id", "platform_amount", "platform_rank",
        match_key(c("platform_store"), c("platform_day"), c("platform_rank")).alias("platform_key"),
        variance.alias("variance"),
        "pos_source_file", "pos_row_no", "platform_source_file", "platform_row_no",
    )


def detail_columns(strategy: str) -> list[str]:
    if strategy == "amount":
        return DETAIL_COLUMNS
    return [("minutes_lag" if col == "whole_unit_gap" else col) for col in DETAIL_COLUMNS]


def ledger_detail(inputs: LedgerInputs, strategy: str = "amount", pairs: DataFrame | None = None) -> DataFrame:
    """Order-level audit (sheet ANALISIS_PWR_PEDYA). By amount the fourth
    column is the whole-unit gap; by order number it is the minute lag."""
    pairs = ledger_pairs(inputs, strategy) if pairs is None else pairs
    return pairs.select(*detail_columns(strategy))


def ledger_store_view(detail: DataFrame) -> DataFrame:
    """Store-facing view of the pairs (sheet ANALISIS_TIENDA)."""
    return detail.select(*STORE_VIEW_COLUMNS)


def sort_pairs(detail: DataFrame) -> DataFrame:
    """Report order: store as text, day, rank; nulls last."""
    return detail.select(*PAIR_COLUMNS).orderBy(
        c("store").asc_nulls_last(), c("day").asc_nulls_last(), c("rank").asc_nulls_last()
    )


def sort_by_variance(detail: DataFrame) -> DataFrame:
    """Store, day, then difference ascending (largest platform shortfalls last), then rank."""
    return detail.select(*PAIR_COLUMNS).orderBy(
        c("store").asc_nulls_last(), c("day").asc_nulls_last(),
        c("variance").asc_nulls_last(), c("rank").asc_nulls_last(),
    )


def compare_pairings(inputs: LedgerInputs) -> DataFrame:
    """Both pairings stacked with a ``strategy`` column; ``gap`` is the
    whole-unit gap for amount pairs and the minute lag for sequence pairs."""
    cols = ["store", "day", "rank", "pos_order_id", "platform_order_id", "pos_amount", "platform_amount", "variance"]
    by_amount = ledger_pairs(inputs, "amount").select(
        F.lit("amount").alias("strategy"), *cols, c("whole_unit_gap").alias("gap")
    )
    by_sequence = ledger_pairs(inputs, "sequence").select(
        F.lit("sequence").alias("strategy"), *cols, c("minutes_lag").alias("gap")
    )
    return by_amount.unionByName(by_sequence)


def ledger_sequence_report(inputs: LedgerInputs, summary: DataFrame | None = None) -> DataFrame:
    """Each summary line beside every order-number pair of its store-day,
    orphans of both sides kept (sheet ANALISIS_TIENDA_MONTOS).

    Written as detail LEFT JOIN summary plus the summary lines no pair
    reaches, instead of a full outer join: a busy store-day then sits on the
    streamed side, where adaptive execution can split it. ``summary`` may be a
    written :func:`ledger_summary` with its ``has_orders``, so that it is worked
    out once.
    """
    summary = ledger_summary(inputs, has_orders=True) if summary is None else summary
    summary = summary.select(*[c(col).alias(f"summary_{col}") for col in SUMMARY_COLUMNS], "has_orders")
    detail = ledger_detail(inputs, "sequence")
    with_summary = detail.join(summary, (c("store") == c("summary_store")) & (c("day") == c("summary_day")), "left")
    out = with_summary.unionByName(summary.where(~c("has_orders")), allowMissingColumns=True)
    return out.select(*[f"summary_{col}" for col in SUMMARY_COLUMNS], *detail_columns("sequence"))


def daily_pair_variance(inputs: LedgerInputs) -> DataFrame:
    """Per store-day of the pairing: summed difference and pair counts by kind.

    Pairs are made by position, so a store-day with p POS rows and q platform
    rows holds max(p, q) pairs, min(p, q) of them two-sided, and its summed
    differences equal the POS total minus the platform total. That holds for
    either ranking, so the figures come from one aggregation of both sides
    (combined map-side) instead of ranking and joining every order.
    """
    counts = side_counts(inputs)
    p, q = c("pos_rows"), c("platform_rows")
    return counts.select(
        "store", "day",
        pair_variance(c("pos_total"), c("platform_total")).alias("variance"),
        F.greatest(p, q).alias("pairs"),
        F.least(p, q).alias("two_sided"),
        (p - F.least(p, q)).alias("pos_only"),
        (q - F.least(p, q)).alias("platform_only"),
    )


def side_counts(inputs: LedgerInputs) -> DataFrame:
    """Per dated store-day: each side's total and row count (0 when absent)."""
    sides = completed_tickets(inputs).select("store", "day", "amount", F.lit("pos").alias("side")).unionByName(
        active_orders(inputs).select("store", "day", "amount", F.lit("platform").alias("side"))
    )

    def rows_of(side):
        return F.count(F.when(c("side") == F.lit(side), F.lit(1))).cast("bigint")

    def total_of(side):
        return money_sum(F.when(c("side") == F.lit(side), c("amount")))

    return (
        sides.where(c("store").isNotNull() & c("day").isNotNull())
        .groupBy("store", "day")
        .agg(
            total_of("pos").alias("pos_total"), total_of("platform").alias("platform_total"),
            rows_of("pos").alias("pos_rows"), rows_of("platform").alias("platform_rows"),
        )
    )


def ranks(inputs: LedgerInputs, strategy: str) -> DataFrame:
    """The rank each order takes in the pairing, both sides stacked."""
    pos, platform = ranked_sides(inputs, strategy)
    cols = ["store", "day", "order_id", "amount", "source_file", "row_no", "rank"]
    return pos.rows().select(F.lit("pos").alias("side"), *cols).unionByName(
        platform.rows().select(F.lit("platform").alias("side"), *cols)
    )


def ref_mismatch_pairs(inputs: LedgerInputs) -> DataFrame:
    """Amount pairs whose POS comment names another platform order, and
    whether that order is paired elsewhere in the same store-day."""
    pairs = ledger_pairs(inputs, "amount")
    suspects = pairs.where(c("pos_source_file").isNotNull() & c("order_ref").isNotNull() & ~c("ref_matches"))
    # Every dated active order sits in exactly one pair of its own store-day,
    # so the ids paired in a store-day are read off the platform side.
    in_day = (
        active_orders(inputs)
        .where(c("order_id").isNotNull() & c("store").isNotNull() & c("day").isNotNull())
        .select(c("store").alias("d_store"), c("day").alias("d_day"), c("order_id").alias("d_id"))
        .distinct()
    )
    on = (c("store") == c("d_store")) & (c("day") == c("d_day")) & (c("order_ref") == c("d_id"))
    return suspects.join(in_day, on, "left").select(
        "store", "day", "rank", "pos_order_id", "order_ref", "platform_order_id", "variance",
        c("d_id").isNotNull().alias("ref_in_day"),
    )


def cancelled_refs_rung_up(inputs: LedgerInputs) -> DataFrame:
    """Completed delivery tickets whose comment names an order listed as
    cancelled: sales the till still charged."""
    ids = cancelled_orders(inputs).select(c("order_id").alias("order_ref")).distinct()
    return completed_tickets(inputs).join(ids, "order_ref", "left_semi").select(
        "store", "day", c("order_id").alias("pos_order_id"), "order_ref",
        c("amount").alias("pos_amount"), "source_file", "row_no",
    )


# ------------------------------------------------------------------ coverage and dictionary


def unmapped_stores(inputs: LedgerInputs) -> DataFrame:
    """Warning table: platform restaurant names the directory cannot map
    (kind 'unmapped') beside the directory's own names (kind 'known')."""
    mapped_names = layouts.directory_codes(inputs.directory).select("restaurant_name").distinct()
    names = inputs.orders.select("restaurant_name").distinct()
    unmapped = names.join(broadcast_if_small(mapped_names), "restaurant_name", "left_anti")
    known = inputs.directory.select(c("store_name").alias("name")).distinct()
    return unmapped.select(F.lit("unmapped").alias("kind"), c("restaurant_name").alias("name")).unionByName(
        known.select(F.lit("known").alias("kind"), "name")
    )


def duplicate_store_names(inputs: LedgerInputs) -> DataFrame:
    """Directory names listed more than once, which duplicate their orders when mapped."""
    return (
        inputs.directory.groupBy("store_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("codes"),
            F.countDistinct(strip_float_suffix(c("store_code"))).cast("bigint").alias("distinct_codes"),
        )
        .where(c("codes") > 1)
    )


def unmapped_platform_sales(inputs: LedgerInputs) -> DataFrame:
    """Per unmapped restaurant name: the orders and sales the flow drops."""
    mapped_names = layouts.directory_codes(inputs.directory).select("restaurant_name").distinct()
    dropped = inputs.orders.join(broadcast_if_small(mapped_names), "restaurant_name", "left_anti")
    active = layouts.is_active(c("order_status"))
    return dropped.groupBy("restaurant_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(F.when(active, F.lit(1))).cast("bigint").alias("active_orders"),
        money_sum(F.when(active, c("subtotal").cast(MONEY))).alias("active_total"),
        F.min(F.to_date("received_at")).alias("first_day"),
        F.max(F.to_date("received_at")).alias("last_day"),
    )


def store_day_coverage(inputs: LedgerInputs) -> DataFrame:
    """Which store-days each source covers: ledger lines, active platform
    orders and completed POS tickets, counted in one aggregation."""
    def part(df, source):
        return df.select(strip_float_suffix(c("store")).alias("store"), "day", F.lit(source).alias("source"))

    rows = (
        part(settlement_lines(inputs), "ledger")
        .unionByName(part(active_orders(inputs), "platform"))
        .unionByName(part(completed_tickets(inputs), "pos"))
        .where(c("store").isNotNull() & c("day").isNotNull())
    )

    def count_of(source):
        return F.count(F.when(c("source") == F.lit(source), F.lit(1))).cast("bigint")

    agg = rows.groupBy("store", "day").agg(
        count_of("ledger").alias("ledger_lines"),
        count_of("platform").alias("platform_orders"),
        count_of("pos").alias("pos_orders"),
    )
    return agg.select(
        "*",
        (c("ledger_lines") > 0).alias("in_ledger"),
        (c("platform_orders") > 0).alias("in_platform"),
        (c("pos_orders") > 0).alias("in_pos"),
    )


def platform_only_days(inputs: LedgerInputs) -> DataFrame:
    """Store-days with platform sales but no settlement line."""
    lines = settlement_lines(inputs).where(c("store").isNotNull() & c("day").isNotNull()).select("store", "day").distinct()
    return daily_platform_totals(inputs).join(lines, ["store", "day"], "left_anti")


def multi_line_ledger_days(inputs: LedgerInputs) -> DataFrame:
    """Store-days with two or more settlement lines."""
    lines = settlement_lines(inputs).where(c("store").isNotNull() & c("day").isNotNull())
    return (
        lines.groupBy("store", "day")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("ledger_amount").cast(MONEY).alias("ledger_total"))
        .where(c("lines") >= 2)
    )


def odd_ledger_references(inputs: LedgerInputs) -> DataFrame:
    """Settlement lines whose reference is not exactly the platform name and one code."""
    lines = layouts.settlement_lines(inputs.ledger)
    return lines.select(
        "source_file", "row_no", "reference",
        reference_pieces(c("reference")).alias("tokens"),
        reference_store(c("reference")).alias("store"),
    ).where(c("tokens") != 2)


def monthly_store_residual(inputs: LedgerInputs) -> DataFrame:
    """Per store code and month: what the ledger settled, what the platform
    sold and what the till rang up, with the two gaps an accountant closes a
    month on: ledger minus platform (fees and adjustments) and POS minus
    platform (orders the systems disagree on). Dated rows with a store only;
    one aggregation over the three sources, combined map-side."""
    def part(df, amount, source):
        return df.where(c("store").isNotNull() & c("day").isNotNull()).select(
            "store", F.trunc("day", "month").alias("month"), c(amount).alias("amount"), F.lit(source).alias("source")
        )

    rows = (
        part(settlement_lines(inputs), "ledger_amount", "ledger")
        .unionByName(part(active_orders(inputs), "amount", "platform"))
        .unionByName(part(completed_tickets(inputs), "amount", "pos"))
    )

    def total_of(source):
        return money_sum(F.when(c("source") == F.lit(source), c("amount")))

    totals = rows.groupBy("store", "month").agg(
        F.count(F.when(c("source") == F.lit("ledger"), F.lit(1))).cast("bigint").alias("ledger_lines"),
        total_of("ledger").alias("ledger_total"),
        total_of("platform").alias("platform_total"),
        total_of("pos").alias("pos_total"),
    )
    return totals.select(
        "*",
        (c("ledger_total") - c("platform_total")).cast(MONEY).alias("fee_gap"),
        (c("pos_total") - c("platform_total")).cast(MONEY).alias("till_gap"),
    )
