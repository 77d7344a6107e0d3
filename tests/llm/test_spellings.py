"""Spelling variants against all pairs of small made-up words."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillmatch.llm import spellings


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(found):
    counts = {w: n for w, n in Counter(w for w in found if w and len(w) >= 6).items() if n >= 5}
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        rows[word] = (n, len(others))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, *rows[word], counts.get(forms[word])


def test_variants_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(6)
    found = [None, "", "short", "rarely"] + ["banana"] * 3
    for word in ("aaaaaa", "banana", "bananas", "éclairé", "straße", "mississippi", "longer word"):
        for _ in range(12):
            for size in (700, 130, 25, 5):
                at, kind = int(random.integers(0, len(word))), int(random.integers(0, 4))
                letter = str(random.choice(list("abnés")))
                word = (word, word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :])[kind]
                found += [word] * size
    df = spark.createDataFrame([(w, 1) for w in found], "word string, n int").repartition(3)
    assert sorted(map(tuple, spellings.group_spellings(df).collect())) == sorted(plain(found))


def test_chains_of_forms_end_at_one_root(spark):
    chain = [("a" * i + "bcdefg", 5 ** (i + 1)) for i in range(7)]
    df = spark.createDataFrame(chain, "word string, times int").select("word", F.explode(F.sequence(F.lit(1), "times")))
    got = {r["word"]: (r["form"], r["root"]) for r in spellings.group_spellings(df).collect()}
    assert got == {w: (chain[i + 1][0] if i < 6 else None, chain[6][0]) for i, (w, _) in enumerate(chain)}


def test_runs_of_letters_are_whole(spark):
    df = spark.createDataFrame([("Straßen-ÉTÉS naïveté abc12defghij ×÷×÷×÷",), ("",), (None,)], "text string")
    got = [r[0] for r in df.select(spellings.letter_runs(F.col("text"))).collect()]
    assert got == [["straßen", "naïveté", "defghij", "×÷×÷×÷"], [], None]
    assert spellings.group_spellings(spark.createDataFrame([], "word string")).isEmpty()
