"""Settlement lines of the ledger that name no store or day, with a proposal for both.

The ledger summary skips such lines, so their store-days look unpaid. The store
follows from the cost center, the day from the store's takings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.functions.money import money_sum, to_money
from tillmatch.functions.text import PLATFORM_NAME, reference_store
from tillmatch.plans.ledger import LedgerInputs, completed_tickets

c = F.col


def place_stray_settlements(inputs: LedgerInputs) -> DataFrame:
    """One row per settlement line that the summary cannot place.

    A store's unpaid days travel to its lines as one array, at most an entry per
    day of the calendar, so no line is paired with each day.
    """
    store = reference_store(c("reference"))
    lines = inputs.ledger.where(c("reference").rlike(f"^(?i:{PLATFORM_NAME})")).select(
        "source_file", "row_no", "entry_no", "reference", to_money(c("amount")).alias("ledger_amount"), "cost_center",
        F.when(store != "", store).alias("store"), c("entry_date").alias("day"),
    ).distinct()
    is_placed = c("reference").startswith(PLATFORM_NAME) & c("store").isNotNull() & c("day").isNotNull()
    placed, stray = lines.where(is_placed), lines.where(~is_placed)

    used = placed.where(c("cost_center").isNotNull()).groupBy("cost_center", "store").agg((-F.count("*")).alias("less"))
    usual = used.groupBy("cost_center").agg(F.min(F.struct("less", "store"))["store"].alias("usual_store"))

    tickets = completed_tickets(inputs).select("source_file", "row_no", "store", "day", "amount").distinct()
    takings = tickets.where(c("day").isNotNull()).groupBy("store", "day").agg(money_sum(c("amount")).alias("pos_total"))
    paid = placed.select("store", "day").distinct().withColumn("paid", F.lit(True))
    days = takings.join(paid, ["store", "day"], "left").select("store", "day", "pos_total", c("paid").isNull().alias("is_open"))
    open_days = days.where("is_open").groupBy("store").agg(F.collect_list(F.struct("day", "pos_total")).alias("open_days"))

    with_store = stray.join(usual, "cost_center", "left").withColumn("store", F.coalesce("store", "usual_store"))
    gap = lambda d: F.struct(F.abs(d["pos_total"] - c("ledger_amount")).alias("gap"), d["day"].alias("day"))
    nearest = F.when(c("ledger_amount").isNotNull(), F.array_min(F.transform("open_days", gap))["day"])
    with_day = with_store.join(open_days, "store", "left").withColumn("day", F.coalesce(c("day"), nearest))
    return with_day.join(days, ["store", "day"], "left").select(
        "source_file", "row_no", "entry_no", "reference", "ledger_amount", "store", "day", "pos_total",
        F.coalesce("is_open", F.lit(False)).alias("is_open"),
    )
