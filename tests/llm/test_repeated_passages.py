"""Passages that a host repeats, against going through all of its pages."""

from __future__ import annotations

import random
from collections import defaultdict

from tillmatch.llm import pages


def passages(block):
    words = block.split(" ")
    width = pages.PASSAGE_WORDS
    return {i: tuple(words[i : i + width]) + (len(words) < width,) for i in range(max(len(words) - width + 1, 1))}


def test_equals_going_through_all_passages(spark):
    """Made-up pages of few words, so that passages of all kinds are shared."""
    chance = random.Random(3)
    text = lambda n: " ".join(chance.choice("ab") for _ in range(n))
    rows = [(i, f"http://h{i % 2}.example/{i}", [text(chance.randint(1, 14)) for _ in range(3)]) for i in range(60)]
    on_pages = defaultdict(set)
    for _, url, blocks in rows:
        for block in blocks:
            for passage in passages(block).values():
                on_pages[url[:9], passage].add(tuple(blocks))
    expected = {}
    for i, url, blocks in rows:
        kept = []
        for block in blocks:
            begins = [at for at, p in passages(block).items() if len(on_pages[url[:9], p]) >= pages.PASSAGE_PAGES]
            kept += [w for j, w in enumerate(block.split(" ")) if not any(at <= j < at + pages.PASSAGE_WORDS for at in begins)]
        expected[i] = " ".join(kept)
    df = spark.createDataFrame([(i, url, "".join(f"<p>{b}</p>" for b in blocks)) for i, url, blocks in rows], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in pages.main_text(df).collect()} == expected
    assert len(set(expected.values())) > 10


def test_pages_with_articles_tell_the_boilerplate_of_those_without(spark):
    notice = "all rights to this page are held by its host"
    html = [f"<article>Text {i}. {notice}</article><footer>{notice}</footer><nav><a>News</a></nav>" for i in range(3)]
    html.append(f"<h1>News</h1><p>Only here.</p><p>{notice}</p>")
    df = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in pages.main_text(df).collect()}
    assert found == {**{i: f"Text {i}. {notice}" for i in range(3)}, 3: "News Only here."}
