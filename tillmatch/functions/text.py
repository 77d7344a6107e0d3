"""Text columns: identifiers, references, comments and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform name as the ledger and the POS tender list write it.
PLATFORM_NAME = "PedidosYa"
# Suffix some platform exports append to store names.
STORE_SUFFIX = " Resto"

# Text before the first ';' on the first line of a POS comment.
ORDER_REF_PATTERN = r"^([^;\n\r]*);"


def strip_float_suffix(c: Column) -> Column:
    """Identifiers that went through a float column: ``101.0`` becomes ``101``.
    Only a trailing ``.0`` goes, so ``1.05`` stays."""
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def reference_store(reference: Column) -> Column:
    """Second piece of a ledger reference split on single spaces, or null:
    ``PedidosYa 1033 ajuste`` gives ``1033``, ``PedidosYa`` gives null."""
    return F.get(F.split(reference, " "), 1)


def reference_pieces(reference: Column) -> Column:
    """Number of pieces of a reference split on each single space; empty pieces count."""
    return F.size(F.split(reference, " ")).cast("bigint")


def order_ref(comments: Column) -> Column:
    """Platform order id a cashier typed in front of the first ``;`` of the
    first comment line, untrimmed. Null when there is no such ``;``."""
    return F.when(
        comments.rlike(ORDER_REF_PATTERN), F.regexp_extract(comments, ORDER_REF_PATTERN, 1)
    )


def strip_literal(c: Column, literal: str = STORE_SUFFIX) -> Column:
    """Every occurrence of ``literal`` deleted, even inside a longer word."""
    return F.replace(c, F.lit(literal), F.lit(""))


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_stem(path: Column) -> Column:
    """File name less the extension after its last dot, kept exactly."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def split_folder(path: Column) -> Column:
    """Folder of a split download ``<root>/<batch>/<store>/<part>.csv``: the
    store name; null for files that are not in such a folder."""
    return F.when(
        F.size(F.split(path, "/")) >= 4, F.element_at(F.split(path, "/"), -2)
    )


def payment_file_store(path: Column) -> Column:
    """Store a POS payment file belongs to: the split-download folder name, else
    the file name less ``.csv``."""
    return F.coalesce(split_folder(path), F.regexp_replace(file_name(path), r"\.csv$", ""))


def match_key(store: Column, day: Column, rank: Column) -> Column:
    """``<store>-<yyyy-MM-dd>-<rank>``; null when any part is null."""
    return F.concat(store, F.lit("-"), F.date_format(day, "yyyy-MM-dd"), F.lit("-"), rank.cast("string"))


def equal_or_false(a: Column, b: Column) -> Column:
    return F.coalesce(a == b, F.lit(False))
