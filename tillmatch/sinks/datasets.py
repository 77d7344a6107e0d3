"""Report tables written as named datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dataset_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    sort_within: Sequence[str] = (),
) -> str:
    """Write ``df`` as one dataset; fails rather than overwrite an existing one."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_dataset(spark: SparkSession, path: str, columns: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """A written dataset with its columns in their original order (partition
    columns come back last otherwise)."""
    return spark.read.format(fmt).load(path).select(*columns)


def write_report(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each named table as its own dataset under ``root`` and return a
    manifest: one row per dataset with the number of rows written, counted
    from the written files."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        path = write_dataset(df, dataset_path(root, name))
        rows.append((name, spark.read.parquet(path).count()))
    schema = T.StructType([T.StructField("sheet", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema).select("sheet", F.col("rows").cast("bigint"))
