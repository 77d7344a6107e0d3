"""Secret scan: credentials by form, and random strings by statistical tests.

Three forms are always reported: assignments to names such as ``password``,
access key ids and long hexadecimal runs. Beyond them every long string of
letters and digits takes a battery of tests for the alphabet it seems to be
encoded in:

* uniformity: chi-squared of its character counts against that alphabet;
* runs: how often it changes between upper case, lower case and digits;
* serial correlation of neighbouring characters.

Each test asks how unlikely its figure is for an ordinary string (a word, a
path, a counter). The three are combined into one p-value, and a
Benjamini-Hochberg step over the strings of a document, weighted by length,
bounds the share of false finds: short strings carry little evidence and need
a smaller p-value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.spans import by_start, find_spans, let, masked, outside

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"[0-9a-f]{24,}+"
# A whole run of encoded characters, 20 or more, with a digit in it.
ENCODED = r"(?<![A-Za-z0-9+/_=])(?=[A-Za-z+/_=]*+[0-9])[A-Za-z0-9+/_=]{20,}+"

# Of ordinary strings: how often neighbours differ in class, their serial
# correlation, and how far character counts are from uniform, per character,
# in alphabets of 16, 36 and 64 characters.
CLASS_CHANGES = 0.15
SERIAL = 0.5
UNEVENNESS = {16: 0.6, 36: 1.3, 64: 2.8}
# The tests look at the same string, so their scores are taken as correlated by a half.
SCORES_SD = 6**0.5


def base_secrets(text: Column) -> Column:
    """Assignments, access keys and hexadecimal runs, kind by kind."""
    value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6
    return F.concat(
        find_spans(text, "assign", ASSIGN, "[:=]", value),
        find_spans(text, "access", ACCESS, r"AKIA[A-Z0-9]{16}", lambda m: F.length(m) >= 20),
        find_spans(text, "hex", HEX, r"[0-9a-f]{24}"),
    )


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by its logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _uniformity(value: Column, n: Column) -> Column:
    """How much more even the character counts are than an ordinary string's."""
    size = F.when(value.rlike("^([0-9a-f]++|[0-9A-F]++)$"), 16).when(value.rlike("^([0-9a-z]++|[0-9A-Z]++)$"), 36).otherwise(64)
    squares = F.aggregate(
        F.array_distinct(F.split(value, "")),
        F.lit(0.0),
        lambda acc, c: acc + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)),
    )

    def score(size: Column) -> Column:
        uneven = F.when(size == 16, UNEVENNESS[16]).when(size == 36, UNEVENNESS[36]).otherwise(UNEVENNESS[64])
        return (size - 1 + (n - 1) * uneven - (size / n * squares - n)) / F.sqrt(2.0 * (size - 1) + 4 * (n - 1) * uneven)

    return let(size, score)


def _class_changes(value: Column, n: Column) -> Column:
    """How much oftener neighbours differ in class than in an ordinary string."""
    runs = F.size(F.regexp_extract_all(value, F.lit("[0-9]++|[A-Z]++|[a-z+/_=]++"), F.lit(0)))
    return (runs - 1 - (n - 1) * CLASS_CHANGES) / F.sqrt((n - 1) * CLASS_CHANGES * (1 - CLASS_CHANGES))


def _serial_independence(value: Column, n: Column) -> Column:
    """How much less neighbouring characters are correlated than in an ordinary string."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c).cast("double"))

    def step(acc: Column, x: Column) -> Column:
        return F.struct(
            (acc["sum"] + x).alias("sum"),
            (acc["squares"] + x * x).alias("squares"),
            (acc["products"] + acc["last"] * x).alias("products"),
            x.alias("last"),
            F.coalesce(acc["first"], x).alias("first"),
        )

    def correlation(acc: Column) -> Column:
        mean = acc["sum"] / n
        products = acc["products"] - mean * (2 * acc["sum"] - acc["first"] - acc["last"]) + (n - 1) * mean * mean
        return products / F.greatest(acc["squares"] - n * mean * mean, F.lit(1e-9))

    zero = F.lit(0.0)
    start = F.struct(zero.alias("sum"), zero.alias("squares"), zero.alias("products"), zero.alias("last"), F.lit(None).cast("double").alias("first"))
    return (SERIAL - F.aggregate(codes, start, step, correlation)) * F.sqrt(n)


def randomness_p_value(value: Column) -> Column:
    """How likely an ordinary string looks as random as ``value`` does."""
    n = F.length(value).cast("double")
    return _upper_tail((_uniformity(value, n) + _class_changes(value, n) + _serial_independence(value, n)) / SCORES_SD)


def random_secrets(text: Column, false_share: float) -> Column:
    """Strings of ``text`` that pass as random, at most ``false_share`` of them falsely."""
    scored = F.transform(
        find_spans(text, "random", ENCODED, "[0-9]"),
        lambda s: F.struct((randomness_p_value(s["value"]) / (s["end"] - s["start"])).alias("p"), s.alias("s")),
    )
    return let(scored, lambda scored: _discoveries(scored, false_share))


def _discoveries(scored: Column, false_share: float) -> Column:
    """Benjamini-Hochberg with p-values divided by weights: lengths over their mean."""
    total = F.aggregate(scored, F.lit(0), lambda acc, x: acc + x["s"]["end"] - x["s"]["start"])

    def largest(ordered: Column) -> Column:
        # p * mean length <= share * rank / count, with both sides times the count.
        return let(total, lambda t: F.array_max(F.transform(ordered, lambda p, i: F.when(p * t <= false_share * (i + 1), p).otherwise(-1.0))))

    limit = let(F.array_sort(F.transform(scored, lambda x: x["p"])), largest)
    return let(limit, lambda limit: F.transform(F.filter(scored, lambda x: x["p"] <= limit), lambda x: x["s"]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.001) -> DataFrame:
    """One row per document: its id, ``base`` spans and ``spans`` (base and random).

    Spans are in order of start, then of kind. A random string that overlaps a
    base span is not reported again. Null or empty text has no spans; ids may
    be null or repeated, and further columns of ``docs`` are ignored.
    """
    found = docs.select(F.col(id_col), *_span_columns(F.col(text_col), false_share))
    return found.select(id_col, F.col("base"), by_start(F.concat("base", outside(F.col("random"), F.col("base"))), KINDS).alias("spans"))


def _span_columns(text: Column, false_share: float) -> list[Column]:
    return [by_start(base_secrets(text), KINDS).alias("base"), random_secrets(text, false_share).alias("random")]


def mask_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.001) -> DataFrame:
    """``docs`` with every secret in its text replaced by the secret's kind in brackets.

    All rows and columns stay; a null text stays null.
    """
    text = F.col("row")[text_col]
    found = docs.select(F.struct("*").alias("row")).select("row", *_span_columns(text, false_share))
    spans = by_start(F.concat("base", outside(F.col("random"), F.col("base"))), KINDS)
    clean = found.select("row", spans.alias("spans")).select("row", masked(text, F.col("spans")).alias("clean"))
    return clean.select(*[F.col("clean").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
