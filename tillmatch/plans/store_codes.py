"""Store codes of platform restaurants, learned from the tickets that name their orders.

The directory from restaurant name to store code is kept by hand: names are
missing or carry an old code. Cashiers note the platform's order id on their
tickets, so the tickets tell which store cooks for which restaurant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.operators.layouts import directory_codes
from tillmatch.plans.ledger import LedgerInputs, completed_tickets
from tillmatch.plans.upsert import latest_versions

c = F.col


def propose_store_codes(inputs: LedgerInputs) -> DataFrame:
    """One row per restaurant name with the store that most of its tickets come from.

    Tickets are counted per order and store before they meet the orders, so an id
    noted on very many tickets is one row in the join.
    """
    tickets = completed_tickets(inputs).select("source_file", "row_no", "store", "order_ref").distinct()
    noted = tickets.where(c("order_ref").isNotNull()).groupBy("order_ref", "store").agg(F.count("*").alias("n"))
    orders = latest_versions(inputs.orders).where(c("restaurant_name").isNotNull())
    orders = orders.select("restaurant_name", c("order_id").cast("string").alias("order_ref"))
    per_store = orders.join(noted, "order_ref", "left").groupBy("restaurant_name", "store").agg(F.sum("n").alias("n"))

    most = F.min(F.when(c("store").isNotNull(), F.struct((-c("n")).alias("less"), "store")))
    homes = per_store.groupBy("restaurant_name").agg(most.alias("home"), F.coalesce(F.sum("n"), F.lit(0)).alias("all_tickets"))
    listed = directory_codes(inputs.directory).groupBy("restaurant_name").agg(F.sort_array(F.collect_set("store")).alias("codes"))
    codes = F.coalesce(c("codes"), F.array().cast("array<string>"))
    verdict = (
        F.when(c("home").isNull(), "no_tickets").when(F.size(codes) == 0, "new")
        .when(F.array_contains(codes, c("home.store")), "confirmed").otherwise("conflict")
    )
    return homes.join(listed, "restaurant_name", "left").select(
        "restaurant_name",
        c("home.store").alias("proposed_code"),
        F.coalesce(-c("home.less"), F.lit(0)).cast("bigint").alias("tickets"),
        c("all_tickets").cast("bigint").alias("all_tickets"),
        F.array_join(codes, ",").alias("listed_codes"),
        verdict.alias("verdict"),
    )


def directory_additions(proposals: DataFrame) -> DataFrame:
    """The new names and codes in the directory's layout, ready to be appended."""
    return proposals.where(c("verdict") == "new").select(c("restaurant_name").alias("store_name"), c("proposed_code").alias("store_code"))
