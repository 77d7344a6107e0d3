"""Near-duplicate groups against all pairs of small made-up documents."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest

from tillmatch.llm import minhash, similar
from tillmatch.llm.sketches import band_keys, sketch

ODD = [None, "", "  \n\t ", "a", "one two three four", "é x y", "z" * 30_000, "9 " * 20_000, "q\n" * 50]


def edited_copies(bases, copies, sizes=(3, 6, 12, 30, 60, 150, 400), seed=3):
    random = np.random.default_rng(seed)
    texts = []
    for size in sizes:
        for _ in range(bases):
            base = [f"w{i}" for i in random.integers(0, 10**6, size)]
            for changes in (0, 0, 1, size // 40, size // 25, size // 12)[:copies] + (size // 60,) * (copies - 6):
                copy = list(base)
                for at in random.integers(0, size, changes):
                    copy[at] = f"x{random.integers(10**6)}"
                texts.append(" ".join(copy))
    return texts


def groups_by_all_pairs(texts, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def found(df):
    return [(r["n_shingles"], r["component_id"]) for r in df.orderBy("doc_id").collect()]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, `set` string").repartition(5)


@pytest.mark.parametrize("find,percent", [(minhash.mark_near_duplicates, 85), (similar.similar_groups, 80)])
def test_groups_equal_those_of_all_pairs(spark, find, percent):
    texts = [*edited_copies(3, 6), "A b c d e", "a B c d e", *ODD]
    assert found(find(documents(spark, texts))) == groups_by_all_pairs(texts, percent)


@pytest.mark.parametrize("find,how,percent", [(minhash.mark_near_duplicates, minhash.AT_85_PERCENT, 85), (similar.similar_groups, similar.AT_80_PERCENT, 80)])
def test_large_groups_are_whole_when_cut_into_pieces(spark, find, how, percent):
    texts = edited_copies(1, 70, sizes=(50, 80, 120))
    got = found(find(documents(spark, texts), how=replace(how, piece_docs=7)))
    assert got == groups_by_all_pairs(texts, percent)


def test_one_document_of_a_group_is_kept(spark):
    rows = [(5, "a b c d e f"), (3, "a b  c d e F"), (None, "a b c d e f"), (3, "other words"), (None, None), (None, "x"), (None, "x"), (8, "")]
    got = minhash.mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got), key=str) == sorted(
        [(5, 2, 3, False), (3, 2, 3, True), (None, 2, 3, False), (3, 1, 3, True), (None, 0, None, True), (None, 1, None, True), (None, 1, None, True), (8, 0, 8, True)], key=str
    )
    assert minhash.mark_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_sketches_agree_as_often_as_sets_overlap():
    random = np.random.default_rng(1)
    for size in (1, 4, 60, 3000):
        shared, a, b = (random.integers(0, 1 << 63, n, dtype=np.uint64) for n in (4 * size, size, size))
        rows = sketch([np.concatenate([shared, a]), np.concatenate([b, shared])], 1200)
        assert abs((rows[0] == rows[1]).mean() - 4 / 6) < 0.06
        assert (rows < (1 << 63)).all() and band_keys(rows, 4).shape == (2, 300)
