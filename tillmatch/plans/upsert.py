"""Current platform orders: daily and correction exports merged into one
table holding the latest version of each order.

The version of an order is ordered by (exported_at, source_file, row_no); the
greatest wins. Picking it is a ``max`` over a struct, which Spark combines
map-side, so an order re-exported many times never gathers its copies in one
place. Merging new files into an existing table is the same operation over
the union of both, so loading a file again, or loading files in another order
or split over several runs, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.sources.tables import SCHEMAS

ORDER_COLUMNS = SCHEMAS["delivery_orders"].fieldNames()
VERSION_KEY = ["exported_at", "source_file", "row_no"]


def latest_versions(orders: DataFrame, *keys: str) -> DataFrame:
    """One row per key (an order id unless named): the row of the latest export,
    all columns unchanged."""
    keys = keys or ("order_id",)
    version = [col for col in VERSION_KEY if col not in keys]
    rest = [col for col in ORDER_COLUMNS if col not in (*keys, *version)]
    latest = F.max(F.struct(*version, *rest)).alias("_latest")
    return orders.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*ORDER_COLUMNS)


def merge_orders(current: DataFrame | None, incoming: DataFrame, *keys: str) -> DataFrame:
    """The current table with ``incoming`` rows merged in by key."""
    combined = incoming.select(*ORDER_COLUMNS)
    if current is not None:
        combined = current.select(*ORDER_COLUMNS).unionByName(combined)
    return latest_versions(combined, *keys)
