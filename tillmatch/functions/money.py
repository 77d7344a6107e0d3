"""Money columns: parsing exported amounts, pair differences and tolerance labels.

All money is ``decimal(18,2)`` so that sums and differences are exact; the
exports carry at most two decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# A plain number as the POS exports write it: optional minus, digits, optional point and digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

# Tolerances of the tender audit label: below LOW the platform charged more
# (surplus), above HIGH the POS took more (shortfall); both bounds are strict.
SURPLUS_LABEL = "SOBRANTE"
SHORTFALL_LABEL = "FALTANTE"
NEUTRAL_LABEL = "NA"
LOW_TOLERANCE = "-0.20"
HIGH_TOLERANCE = "1.00"


def to_money(c: Column) -> Column:
    """Numbers (double, text, decimal) as ``decimal(18,2)``; junk text becomes null."""
    return c.try_cast(MONEY)


def parse_amount(c: Column, strict: bool = False, label: str = "amount") -> Column:
    """Dot-decimal text such as ``7.25`` or ``-7.25`` as money.

    Lenient mode turns anything else into null. Strict mode fails the job on a
    non-null value that is not a plain number, whatever the session's ANSI
    setting, naming the offending value.
    """
    if not strict:
        return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(MONEY))
    return (
        F.when(c.isNull(), F.lit(None).cast(MONEY))
        .when(c.rlike(PLAIN_NUMBER), c.try_cast(MONEY))
        .otherwise(F.raise_error(F.concat(F.lit(f"{label} is not a number: "), c)).cast(MONEY))
    )


def parse_locale_amount(c: Column) -> Column:
    """Amounts written ``1.234,56``: every dot is a thousands mark and the comma
    is the decimal point, so ``12.50`` reads as 1250.00. Null when the result is
    not a number."""
    return F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).try_cast(MONEY)


def round_money(c: Column) -> Column:
    """Round to cents, half to even (banker's rounding), as the spreadsheets
    round their floating-point totals; ``F.round`` would round half up."""
    return F.bround(c, 2).cast(MONEY)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY))


def pair_variance(pos_amount: Column, platform_amount: Column) -> Column:
    """POS minus platform, a missing side counting as zero."""
    return (zero_if_null(pos_amount) - zero_if_null(platform_amount)).cast(MONEY)


def whole_units(c: Column) -> Column:
    """Money truncated toward zero to whole units."""
    return c.cast("bigint")


def classify_variance(variance: Column) -> Column:
    """Tender audit label of a pair difference."""
    return (
        F.when(variance < F.lit(LOW_TOLERANCE).cast(MONEY), F.lit(SURPLUS_LABEL))
        .when(variance > F.lit(HIGH_TOLERANCE).cast(MONEY), F.lit(SHORTFALL_LABEL))
        .otherwise(F.lit(NEUTRAL_LABEL))
    )


def money_sum(c: Column) -> Column:
    """Sum that ignores nulls and gives 0.00 for a group of only nulls."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
