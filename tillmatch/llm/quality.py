"""Quality rules: plain counts first, then distance from ordinary text.

The counts reject documents that are very short or repeat themselves. The
others are compared with language references: two histograms, of character
classes and of common words, are set against those of each language by
Jensen-Shannon distance, and a document far from every language goes. Short
documents are noisy, so a distance only counts from a minimum length on.

References are the summed histograms of all documents of each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.words import Run, SPACE, runs, span_hashes
from tillmatch.session import ship_package

# The most common words of the languages, in order of language.
COMMON_WORDS = (
    "the of and to in is that it for was on are as with be by at this from or an a "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par sur au pas avec "
    "el y los se del las con no por su para al lo como más o pero sus una es"
).split()
COMMON_WORDS = tuple(dict.fromkeys(COMMON_WORDS))

# Classes of bytes: lower case, upper case, digits, space, sentence marks, other marks, letters beyond ASCII.
CLASSES = 7
_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[SPACE] = 0, 1, 2, 3
_CLASS[[ord(c) for c in ".,;:?!'\"()-"]] = 4
_CLASS[0xC0:] = 6
_NO_CHARACTER = np.zeros(256, bool)  # later bytes of a character
_NO_CHARACTER[0x80:0xC0] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
HISTOGRAMS = {"classes": CLASSES, "common": len(COMMON_WORDS) + 1}


@dataclass(frozen=True)
class Limits:
    """When a document is rejected."""

    least_words: int = 10
    most_repeated_percent: int = 20
    # From so many characters and words on, the distances count.
    least_characters: int = 200
    least_histogram_words: int = 40
    # Of the two distances together. Ordinary documents stay below 0.46, short mixed ones included.
    most_distance: float = 0.48


def _common_word_hashes() -> tuple[np.ndarray, np.ndarray]:
    text = pa.array([" ".join(COMMON_WORDS)])
    hashes = next(runs(text)).word_hashes(fold_case=True)
    order = np.argsort(hashes)
    return hashes[order], order


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its row has it more than once, and whether it had it before."""
    order = np.lexsort((keys, rows))
    k, r = keys[order], rows[order]
    same = np.zeros(len(k) + 1, bool)
    same[1:-1] = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    twice, before = np.empty(len(k), bool), np.empty(len(k), bool)
    twice[order], before[order] = same[:-1] | same[1:], same[:-1]
    return twice, before


def _counts(run: Run, common: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
    n, counts = len(run), np.diff(run.words)
    row_of_word = np.repeat(np.arange(n), counts)
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[run.texts])
    space = SPACE[run.data]
    character = ~_NO_CHARACTER[run.data]

    shingles, bounds = run.shingle_hashes(run.word_hashes())
    row_of_shingle = np.repeat(np.arange(n), np.diff(bounds))
    twice, _ = _repeats(shingles, row_of_shingle)
    twice &= (counts >= 5)[row_of_shingle]
    at = (np.arange(len(shingles)) + np.repeat(run.words[:-1] - bounds[:-1], np.diff(bounds)))[twice]
    covered = np.zeros(len(row_of_word), bool)
    for j in range(5):
        covered[at + j] = True

    # Lines: from a text's start or past a line feed to the next line feed or the text's end.
    feeds = np.flatnonzero(run.data == 10)
    row_of_feed = np.searchsorted(run.texts, feeds, "right") - 1
    starts = np.concatenate([run.texts[:-1], feeds + 1])
    rows = np.concatenate([np.arange(n), row_of_feed])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = np.append(starts[1:] - 1, run.texts[-1])
    last = np.append(rows[1:] != rows[:-1], True)
    ends[last] = run.texts[rows[last] + 1]
    filled = np.searchsorted(run.starts, ends) > np.searchsorted(run.starts, starts)
    _, before = _repeats(span_hashes(run.data, starts[filled], ends[filled]), rows[filled])

    classes = np.bincount(
        np.repeat(np.arange(n), np.diff(run.texts))[character] * CLASSES + _CLASS[run.data[character]], minlength=n * CLASSES
    )
    folded = run.word_hashes(fold_case=True)
    place = np.minimum(np.searchsorted(common[0], folded), len(common[0]) - 1)
    word = np.where(common[0][place] == folded, common[1][place], len(COMMON_WORDS))
    width = len(COMMON_WORDS) + 1
    return {
        "n_words": counts,
        "word_chars": sums(~space & character),
        "n_symbols": sums(_SYMBOL[run.data]),
        "n_dup_lines": np.bincount(rows[filled][before], minlength=n),
        "n_repeat_words": np.bincount(row_of_word[covered], minlength=n),
        "classes": classes.reshape(n, CLASSES),
        "common": np.bincount(row_of_word * width + word, minlength=n * width).reshape(n, width),
    }


def _measured(texts: pa.Array) -> dict[str, np.ndarray]:
    common = _common_word_hashes()
    parts = [_counts(run, common) for run in runs(texts)]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}


def _histograms(texts: pa.Array) -> pa.Array:
    found = _measured(texts)
    both = np.concatenate([found[name] for name in HISTOGRAMS], axis=1) if found else np.zeros((0, 1), np.int64)
    return pa.ListArray.from_arrays(np.arange(0, both.size + 1, both.shape[1], dtype=np.int32), pa.array(both.ravel(), pa.int64()))


@dataclass(frozen=True)
class References:
    """Histograms of the languages, one row each, as shares that add up to 1."""

    classes: np.ndarray
    common: np.ndarray


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_languages: int = 1000) -> References:
    """Summed histograms of the languages with the most documents, over all their documents."""
    histogram = F.arrow_udf(_histograms, "array<long>")(F.col(text_col))
    measured = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), histogram.alias("h"))
    sums = [F.sum(F.get("h", F.lit(i))).alias(f"h{i}") for i in range(sum(HISTOGRAMS.values()))]
    largest = measured.groupBy("lang").agg(F.count("*").alias("n"), *sums).orderBy(F.desc("n"), "lang").limit(most_languages)
    rows = largest.drop("lang", "n").toPandas().to_numpy(float).reshape(-1, len(sums))
    rows = rows[rows[:, CLASSES:].sum(axis=1) > 0]
    share = lambda x: x / x.sum(axis=1, keepdims=True)
    return References(share(rows[:, :CLASSES]), share(rows[:, CLASSES:]))


def least_distance(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each histogram to its nearest reference."""
    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    nearest = np.ones(len(p)) if len(references) else np.zeros(len(p))
    for q in references:
        m = (p + q) / 2
        term = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(m > 0, m, 1)), 0).sum(axis=1)
        nearest = np.minimum(nearest, np.sqrt(np.clip((term(p) + term(q)) / 2, 0, 1)))
    return nearest


def quality_verdict(text: Column, references: References, limits: Limits = Limits()) -> Column:
    """Counts, distances and verdicts of a text as one struct.

    Fields: the five counts, ``class_distance`` and ``word_distance`` (0 where
    the text is too short for them), ``base_failed`` and ``kept``. Null and
    empty texts count as texts without words, which fail.
    """

    def judge(texts: pa.Array) -> pa.Array:
        found = _measured(texts) or {name: np.zeros(0, np.int64) for name in COUNTS} | {k: np.zeros((0, n)) for k, n in HISTOGRAMS.items()}
        n = found["n_words"]
        failed = (n < limits.least_words) | (100 * found["n_repeat_words"] > limits.most_repeated_percent * n)
        long_enough = (n >= limits.least_histogram_words) & (found["classes"].sum(axis=1) >= limits.least_characters)
        by_class, by_word = (np.where(long_enough, least_distance(found[k], getattr(references, k)), 0.0) for k in HISTOGRAMS)
        ordinary = by_class + by_word <= limits.most_distance
        columns = [pa.array(found[name], pa.int64()) for name in COUNTS] + [pa.array(x) for x in (by_class, by_word, failed, ~failed & ordinary)]
        return pa.StructArray.from_arrays(columns, [*COUNTS, "class_distance", "word_distance", "base_failed", "kept"])

    kinds = ", ".join(f"{name} long" for name in COUNTS) + ", class_distance double, word_distance double, base_failed boolean, kept boolean"
    return F.arrow_udf(judge, kinds)(text)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """One row per document: its id and the fields of ``quality_verdict``.

    Ids may be null or repeated; further columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    verdict = quality_verdict(F.col(text_col), language_references(docs, text_col, lang_col), limits)
    return docs.select(F.col(id_col), verdict.alias("verdict")).select(id_col, "verdict.*")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    ship_package(docs.sparkSession)
    verdict = quality_verdict(F.col(text_col), language_references(docs, text_col, lang_col), limits)
    return docs.where(verdict["kept"])
