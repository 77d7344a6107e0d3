"""Groups of near-duplicate documents: a Jaccard join over word shingles.

Two documents are linked when the sets of their five-word shingles overlap by
80 % or more of their union. Groups are the connected components of links.

The sets that one task compares go into a prefix tree, rarest shingle first.
Sets with the same beginning share its overlaps with all others, and a branch is
left as soon as no set below it can reach the overlap it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pyspark.sql import DataFrame

from tillmatch.llm.candidates import Comparison, group_documents, keep_one_of_each
from tillmatch.llm.words import ranges


def needed_overlap(a, b):
    """Least number of shared shingles of sets with ``a`` and ``b`` shingles at 80 % similarity."""
    return -(-4 * (a + b) // 9)


class PrefixTree:
    """Sets of integers in one global order, joined by walking their common beginnings.

    Sets are kept sorted, so the beginning a set shares with the one before it is
    a path of the tree that has been walked already.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(counts, kind="stable")  # rarest first
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        codes = rank[codes]
        self.sets = [np.sort(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
        # For each shingle, the sets that hold it.
        holders = np.repeat(np.arange(len(sets)), self.sizes)
        self.holders = holders[np.argsort(codes, kind="stable")]
        self.at = np.concatenate([[0], np.cumsum(counts[order])])

    def _overlaps(self, codes: np.ndarray) -> np.ndarray:
        """How many of ``codes`` each set holds."""
        places = ranges(self.at[codes], self.at[codes + 1] - self.at[codes])
        return np.bincount(self.holders[places], minlength=len(self.sets))

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of sets similar enough; for each set those that come earlier in the tree."""
        order = sorted(range(len(self.sets)), key=lambda i: self.sets[i].tobytes())
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        path: list[tuple[int, np.ndarray]] = [(0, np.zeros(len(order), np.int64))]  # depth and overlaps there
        before = np.empty(0, np.int64)
        for i in order:
            codes, n = self.sets[i], int(self.sizes[i])
            shared = min(len(before), n)
            differing = np.flatnonzero(before[:shared] != codes[:shared])
            shared = int(differing[0]) if len(differing) else shared
            while path[-1][0] > shared:
                path.pop()
            before = codes
            depth, overlaps = path[-1]
            needed = np.where(place < place[i], needed_overlap(n, self.sizes), n + 1)
            while depth < n:
                # A set is out once even all that remains would leave it short.
                if not (overlaps + (n - depth) >= needed).any():
                    break
                step = min(n, max(depth + 16, depth + (n - depth) // 2))
                if depth < shared < step:
                    step = shared
                overlaps = overlaps + self._overlaps(codes[depth:step])
                depth = step
                path.append((depth, overlaps))
            else:
                for j in np.flatnonzero(overlaps >= needed):
                    yield i, int(j)


def _tree_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    return PrefixTree(sets).links()


# At 80 % similarity all 32 bands differ for one pair in 20 million.
AT_80_PERCENT = Comparison(_tree_links, bands=32, rows=4)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: Comparison = AT_80_PERCENT) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, its group's smallest id.

    A text of under five words is one shingle. A null text, an empty one or one
    without words has none and is a group of its own. Rows with equal texts are
    one group, also rows that repeat an id; ids may be null, and a group whose
    ids are all null has a null id. Further columns of ``docs`` are ignored.
    """
    return group_documents(docs, how, id_col, text_col)


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: Comparison = AT_80_PERCENT) -> DataFrame:
    """``docs`` with one row, the one with the smallest id, of each group of near-duplicates."""
    return keep_one_of_each(docs, how, id_col, text_col)
