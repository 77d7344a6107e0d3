"""Near-duplicate removal: MinHash sketches find copies, their full sets confirm them.

Two documents are linked when the sets of their five-word shingles overlap by
85 % or more of their union. Sketches and their bands only say which documents
are worth comparing (:mod:`tillmatch.llm.sketches`); every link is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.candidates import Comparison, group_documents
from tillmatch.llm.words import ranges

LEAST_PERCENT = 85


def confirmed_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of sets that share enough elements, each with its earlier partners."""
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # For each element, the sets that hold it, in order.
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    first = np.cumsum(counts) - counts
    bounds = np.cumsum(sizes) - sizes
    for i, n in enumerate(sizes):
        held = codes[bounds[i] : bounds[i] + n]
        shared = np.bincount(holders[ranges(first[held], counts[held])], minlength=len(sets))[:i]
        for j in np.flatnonzero(100 * shared >= LEAST_PERCENT * (n + sizes[:i] - shared)):
            yield i, int(j)


# At 85 % similarity all 24 bands differ for less than one pair in a million.
AT_85_PERCENT = Comparison(confirmed_links, bands=24, rows=5)


def mark_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: Comparison = AT_85_PERCENT) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    ``component_id`` is the smallest id of the documents it is linked with,
    directly or through others; that document is kept. A text of under five words
    is one shingle. A null text, an empty one or one without words is linked with
    nothing and kept. Rows with equal texts are one group, also rows that repeat
    an id, so all rows with a group's smallest id are kept; a null id is the
    smallest only where all are null. Further columns of ``docs`` are ignored.
    """
    groups = group_documents(docs, how, id_col, text_col)
    return groups.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
