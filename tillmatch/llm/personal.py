"""Personal data: patterns propose spans, checksums confirm, context scores.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and international phone
numbers are reported wherever their form and checksum hold. Bank accounts
(IBAN, remainder 97), national ids and local phone numbers are proposed too;
forms that ordinary numbers share count only when a word near them names them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.spans import find_spans, in_blocks, let, outside

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone")

# The places where a run of the first class can begin, so that a long run
# without the rest of the pattern is read once, not from each of its letters.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
IP_PARTS = rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"

# Score of a kind by its form alone, and the words that raise it.
FORM_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.4, "local_phone": 0.4}
CONTEXT_WORDS = {
    "email": "mail|contact|write",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|credit|debit|payment|karte|tarjeta|carte",
    "phone": "phone|tel|call|mobile|fax|whatsapp",
    "iban": "iban|account|bank|konto|cuenta|compte",
    "national_id": "ssn|social security|national id|passport|tax id",
    "local_phone": "phone|tel|call|mobile|fax|whatsapp",
}
SCORED = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"
CONTEXT_BONUS = 0.3
CONTEXT_REACH = 40
LEAST_SCORE = 0.5


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    ordered = F.split(F.reverse(digits), "")
    values = F.transform(ordered, lambda c, i: F.ascii(c) - 48 + F.when(i % 2 == 1, F.ascii(c) - 48 - F.when(c >= "5", 9).otherwise(0)).otherwise(0))
    return F.aggregate(values, F.lit(0), lambda acc, v: acc + v) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Whether an account number leaves remainder 1 by 97, letters counting from 10."""
    moved = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    codes = F.transform(F.split(moved, ""), lambda c: F.ascii(c))
    rest = F.aggregate(codes, F.lit(0), lambda acc, a: F.when(a >= 65, (acc * 100 + a - 55) % 97).otherwise((acc * 10 + a - 48) % 97))
    return rest == 1


def base_personal(text: Column) -> Column:
    """The four kinds that need no context, kind by kind, each in order of start."""
    digits = lambda m: F.regexp_replace(m, "[^0-9]", "")
    card = lambda m: let(digits(m), lambda d: F.when(F.length(d).between(16, 19), passes_luhn(d)).otherwise(False))
    return F.concat(
        find_spans(text, "email", EMAIL, r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]"),
        find_spans(text, "ip", IP, r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", lambda m: m.rlike(IP_PARTS)),
        find_spans(text, "card", CARD, r"[0-9](?:[\x20-]?[0-9]){15}", card),
        find_spans(text, "phone", PHONE, r"\+[0-9][\x20().0-9-]", lambda m: F.length(digits(m)).between(8, 15)),
    )


def _proposed(text: Column) -> Column:
    return F.concat(
        find_spans(text, "iban", IBAN, r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11}", passes_mod_97),
        find_spans(text, "national_id", NATIONAL_ID, NATIONAL_ID),
        find_spans(text, "local_phone", LOCAL_PHONE, r"[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}"),
    )


def _scored(text: Column, spans: Column) -> Column:
    """Each span with its score from 0 to 1: the form's, more if a naming word is near.

    ``spans`` are in order of start within each kind.
    """

    def of_block(block: Column) -> Column:
        first = F.greatest(F.lit(0), F.array_min(F.transform(block, lambda s: s["start"])) - CONTEXT_REACH)
        last = F.array_max(F.transform(block, lambda s: s["end"])) + CONTEXT_REACH

        def scores(around: Column) -> Column:
            def score(s: Column) -> Column:
                begin = F.greatest(F.lit(0), s["start"] - CONTEXT_REACH)
                before = F.substring(around["text"], begin - around["first"] + 1, s["start"] - begin)
                after = F.substring(around["text"], s["end"] - around["first"] + 1, F.lit(CONTEXT_REACH))
                near = F.lower(F.concat_ws(" ", before, after))
                form, named = F.lit(0.0), F.lit(False)
                for kind in KINDS:
                    form = F.when(s["kind"] == kind, FORM_SCORE[kind]).otherwise(form)
                    named = F.when(s["kind"] == kind, near.rlike(rf"\b(?:{CONTEXT_WORDS[kind]})")).otherwise(named)
                return F.least(F.lit(1.0), form + F.when(named, CONTEXT_BONUS).otherwise(0.0))

            return F.transform(
                block, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), score(s).alias("score"))
            )

        return let(F.struct(first.alias("first"), F.substring(text, first + 1, last - first).alias("text")), scores)

    start = F.array().cast(f"array<{SCORED}>")
    scored = in_blocks(spans, start, lambda acc, block: F.concat(acc, F.array(of_block(block))), F.flatten)
    return F.coalesce(scored, F.array().cast(SCORED))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``base`` spans and ``spans`` (all, with ``score``).

    Base spans always stay; the further kinds stay from a score of 0.5 on and
    where no base span overlaps them. Spans are grouped by kind, each kind in
    order of start. Null or empty text has none; ids may be null or repeated,
    and further columns of ``docs`` are ignored.
    """
    text = F.col("text")
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = found.select("id", "text", base_personal(text).alias("base"), _proposed(text).alias("more"))
    scored = found.select(
        "id",
        "base",
        _scored(text, F.col("base")).alias("sure"),
        F.filter(_scored(text, outside(F.col("more"), F.col("base"))), lambda s: s["score"] >= LEAST_SCORE).alias("likely"),
    )
    return scored.select(F.col("id").alias(id_col), "base", F.concat("sure", "likely").alias("spans"))
