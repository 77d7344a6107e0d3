"""Loading and validating the inputs of a reconciliation run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.sources.tables import REQUIRED_COLUMNS, SCHEMAS, InputError, table_path


def _as_found(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table with the columns its files actually carry; None when absent."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except Exception as err:  # the path does not exist or holds no data files
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def input_report(spark: SparkSession, data_dir: str, names) -> DataFrame:
    """One row per input: its row count, the required columns it lacks
    (comma-separated, in reporting order) and whether it is usable."""
    parts = []
    for name in names:
        found = _as_found(spark, data_dir, name)
        if found is None:
            missing = ",".join(REQUIRED_COLUMNS[name])
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows"), F.lit(missing).alias("missing")
                )
            )
            continue
        missing = ",".join(col for col in REQUIRED_COLUMNS[name] if col not in found.columns)
        parts.append(
            found.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(missing).alias("missing")
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("ok", (F.col("rows") > 0) & (F.col("missing") == F.lit("")))


def require_inputs(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """The inputs read with their fixed schemas, after checking that each
    exists, holds at least one row and carries the columns the flow reads.
    Raises :class:`InputError` naming the first unusable input."""
    return counted_inputs(spark, data_dir, names)[0]


def counted_inputs(spark: SparkSession, data_dir: str, names) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """As :func:`require_inputs`, with the number of rows of each input, taken from
    the files' own counts in one job."""
    tables = {}
    for name in names:
        found = _as_found(spark, data_dir, name)
        if found is None:
            raise InputError(f"input {name} does not exist under {data_dir}")
        lacking = [col for col in REQUIRED_COLUMNS[name] if col not in found.columns]
        if lacking:
            raise InputError(f"input {name} lacks columns: {', '.join(lacking)}")
        tables[name] = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    counts = [table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows") for name, table in tables.items()]
    rows = {row["name"]: row["rows"] for row in reduce(DataFrame.union, counts).collect()}
    for name in names:
        if not rows[name]:
            raise InputError(f"input {name} is empty")
    return tables, rows
