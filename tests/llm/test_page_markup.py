"""What markup leaves out of a page, and that odd markup stays cheap."""

from __future__ import annotations

import time

import pytest

from tillmatch.llm.pages import page_blocks


@pytest.mark.parametrize(
    "body,text",
    [
        ('<article><p class="text related">One.</p><div id="market-share">Two.</div></article>', "One. Two."),
        ("<header>Site</header><article><header><h1>Title</h1></header><p>Text.</p></article>", "Title Text."),
        ('<article><p>Text.</p><div class="ad wide">Buy</div><section id="comments">Me first</section></article>', "Text."),
        ('<div class="site-header">Site</div><div id="market-share">Text.</div><div class="cookie-notice">Agree</div>', "Text."),
        ("<article><p>a &lt; b</p></section></div><p>c</article><p>after", "a < b c"),
    ],
)
def test_parts_left_out(body, text):
    assert " ".join(page_blocks(f"<html><body>{body}</body></html>")[0]) == text


@pytest.mark.parametrize("piece", ["a < b <c ", "<div>", "<i>", "</p>", "<div></p>", "<!-- x", "&amp "])
def test_long_odd_pages_take_seconds(piece):
    begin = time.monotonic()
    page_blocks("<body>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begin < 20
