"""CSV output that keeps every value as it is: header, no index column,
leading, trailing and doubled spaces kept, quotes doubled, null written as an
empty field and the empty string as ``""``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}
# No cell holds this character, so an empty quoted cell is read as empty text
# and only an empty unquoted one as null.
READ_OPTIONS = {**WRITE_OPTIONS, "nullValue": "\u0000", "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    one_file_per_partition: bool = False,
    sort_within: Sequence[str] = (),
) -> str:
    """Write ``df`` as CSV with a header. With ``one_file_per_partition``
    each value of ``partition_by`` gets exactly one file."""
    if one_file_per_partition and partition_by:
        df = df.repartition(*partition_by)
    if sort_within:
        df = df.sortWithinPartitions(*partition_by, *sort_within)
    writer = df.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV written by :func:`write_csv`, read back with the given column types;
    the header must name the schema's columns in order."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
