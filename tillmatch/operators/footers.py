"""Footer removal for exports whose last line per file is a total, not data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.operators.joins import broadcast_if_small


def last_lines(df: DataFrame, file_col: str = "source_file", line_col: str = "row_no") -> DataFrame:
    """One row per file with its greatest line number. Partial aggregation
    keeps this cheap even when one file holds most of the rows."""
    return df.groupBy(file_col).agg(F.max(line_col).alias("_last_line"))


def drop_file_footers(
    df: DataFrame, file_col: str = "source_file", line_col: str = "row_no", keep_in_place: bool = False
) -> DataFrame:
    """Every line except the last of its file, whatever the last one holds.

    Must run before any filter: the footer is decided on the file as exported,
    so a later filter can never promote a data line to "last". The per-file
    maxima (one row per file) are joined without a hint: adaptive execution
    measures them after the aggregation and broadcasts them when they are
    small, so a huge file never lands in one join task, and no extra pass over
    the lines is spent proving their size first. ``keep_in_place`` spends that
    pass, so that the lines themselves are not shuffled.
    """
    last = last_lines(df, file_col, line_col)
    last = broadcast_if_small(last) if keep_in_place else last
    return (
        df.join(last, file_col, "inner")
        .where(F.col(line_col) < F.col("_last_line"))
        .select(*df.columns)
    )
