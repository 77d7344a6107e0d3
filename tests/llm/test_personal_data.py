"""Personal data against a plain Python version, on random made-up texts."""

from __future__ import annotations

import random
import re
import time

from tillmatch.llm import personal, secrets

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"
CARD = r"[0-9](?:[\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    tests = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (CARD, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, fits) in tests.items() for m in re.finditer(pattern, text or "") if fits(m[0])]


def test_base_spans_equal_plain_ones(spark):
    rnd = random.Random(8)
    # Invented addresses, cards and numbers, and pieces of them.
    parts = ["127.0.0.1", "10.0.0.5", "192.168.1.0", "0.0.0.0", "000.00.0.0255", "256.1.1.1", "1.2.3.4.5.6.7.8", "a.b@c.example", "@", "x@y.z.", "é",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+44", "0", "00", "255", ".", "-", " ", " ", "+", "12", "\n", "word"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 14))) for _ in range(3000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal.find_personal_data(docs).orderBy("doc_id").select("base").collect()
    wrong = [(t, [(s["kind"], s["start"], s["end"]) for s in r["base"]], plain(t)) for t, r in zip(texts, got)]
    assert [w for w in wrong if w[1] != w[2]] == []


def test_texts_with_very_many_matches_take_seconds(spark):
    # An invented log file with an address and a secret on each of its lines.
    lines = [f"{i} user{i}@host.example token=abc{i:06}" for i in range(30_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    begun = time.monotonic()
    found = personal.find_personal_data(docs).first()
    assert len(found["base"]) == 30_000 and {s["score"] for s in found["spans"]} == {0.9}
    masked = secrets.mask_secrets(docs).first()["text"]
    assert masked.split("\n") == [line.split(" token")[0] + " [assign]" for line in lines]
    assert time.monotonic() - begun < 120
