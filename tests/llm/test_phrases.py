"""Collocations against plain counting of small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tillmatch.llm import phrases


def plain(rows, most):
    words, grams = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                grams.update((lang, *found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for (lang, *phrase), a in grams.items():
        if len(phrase) < 2 or a < 10:
            continue
        if len(phrase) == 2 and any(len(g) == 4 and g[0] == lang and n >= 10 and 2 * n >= a and phrase in ([*g[1:3]], [*g[2:4]]) for g, n in grams.items()):
            continue
        cuts = [(1000000 * a * a // (grams[lang, *phrase[:k]] * grams[lang, *phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        out.append((lang, " ".join(phrase), a, grams[lang, *phrase[:k]], grams[lang, *phrase[k:]], words[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    for row in out:
        ranks[row[0]] += 1
        if ranks[row[0]] <= most:
            yield (row[0], ranks[row[0]], *row[1:])


@pytest.mark.parametrize("room", [phrases.ROOM, 500])
def test_phrases_equal_plain_counts(spark, room):
    random = np.random.default_rng(2)
    vocabulary = ["the", "The", "of", "é", "É", "x\x85y", "new", "york", "city", "a-b", "漢字", *"bcdefg"]
    ends = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", "! ", " "]
    text = lambda n: "".join(str(random.choice(vocabulary, p=[0.3, *[0.7 / 16] * 16])) + str(random.choice(ends)) for _ in range(n))
    rows = [(text(60), lang) for lang in ("en", "fr", None, "und") for _ in range(40)]
    rows += [("new york city", "en")] * 30 + [(None, "en"), ("", "en"), (" ,.", "de"), ("one", "de"), ("a b " * 20_000, "zz")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, word string").repartition(4)
    got = phrases.best_collocations(phrases.find_collocations(docs, room=room), 50)
    assert sorted(map(tuple, got.collect())) == list(plain(rows, 50))


def test_no_texts_no_phrases(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()


def test_frequent_first_words_are_dealt_out():
    random = np.random.default_rng(4)
    first, rest = np.full(5000, 7, np.uint64), random.integers(0, 1 << 63, 5000, dtype=np.uint64)
    burst, whole = phrases.PhraseTrie(64, first[:1]), phrases.PhraseTrie(64, first[:0])
    assert len(set(burst.nodes_of(first, rest).tolist())) == 64 and len(set(whole.nodes_of(first, rest).tolist())) == 1
