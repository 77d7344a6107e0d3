"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of
the product of their probabilities; a forward pass over the word's bytes adds
them up for all languages at once. Texts multiply over their words.

Probabilities are learned from how often each piece occurs in labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.samples import distinct_texts
from tillmatch.llm.words import FOLDED, Run, ranges, runs
from tillmatch.session import ship_package

# Base of the polynomial, modulo 2**64, by which pieces are hashed.
BASE = 0x9E3779B97F4A7C15
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


@dataclass(frozen=True)
class Pieces:
    """The pieces of a vocabulary, found by hash from their last byte backwards.

    ``endings`` holds the sorted hashes of all endings of all pieces and ``rows``
    the number of the piece that each one is, or ``count`` for a mere ending.
    """

    endings: np.ndarray
    rows: np.ndarray
    count: int
    longest: int

    def ending_at(self, data: np.ndarray, last: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: which places of ``last`` end such a piece or ending, and
        its row. No piece takes more than the ``room`` bytes up to its place."""
        places, key, power = np.arange(len(last)), np.zeros(len(last), np.uint64), np.ones(1, np.uint64)
        for length in range(1, self.longest + 1):
            inside = room[places] >= length
            places, key = places[inside], key[inside]
            key = key + (data[last[places] - (length - 1)] + np.uint64(1)) * power
            power = power * np.uint64(BASE)
            found = np.minimum(np.searchsorted(self.endings, key), len(self.endings) - 1)
            hit = self.endings[found] == key
            places, key = places[hit], key[hit]
            if not len(places):
                return
            yield length, places, self.rows[found[hit]]


def read_pieces(path: str) -> Pieces:
    """All pieces of a rank file (base64 and rank per line) without case and outer
    spaces, and all single bytes."""
    with open(path, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]).strip(b" ").lower() for line in f if line.strip()}
    pieces = sorted((pieces | {bytes([b]) for b in range(256)}) - {b""})
    rows: dict[int, int] = {}
    for row, piece in enumerate(pieces):
        key, power = 0, 1
        for byte in reversed(piece):
            key, power = (key + (byte + 1) * power) % 2**64, power * BASE % 2**64
            rows.setdefault(key, len(pieces))
        rows[key] = row
    endings = np.array(sorted(rows), np.uint64)
    return Pieces(endings, np.array([rows[int(key)] for key in endings]), len(pieces), max(map(len, pieces)))


def _distinct_words(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the distinct words of a run, and each word's place among them."""
    _, first, place = np.unique(run.word_hashes(fold_case=True), return_index=True, return_inverse=True)
    return run.starts[first], run.ends[first], place


@dataclass(frozen=True)
class LanguageModel:
    """``shares``: the probability of each piece by language, and a row of zeros for no piece."""

    languages: list[str]
    pieces: Pieces
    shares: np.ndarray

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language."""
        data = FOLDED[data].astype(np.uint64)
        order = np.argsort(starts - ends, kind="stable")  # longest first, so that those left are the first ones
        begin, size = starts[order], (ends - starts)[order]
        k = len(self.languages)
        recent = [np.ones((len(order), k))]  # sums up to each of the last places
        logs, out = np.zeros(len(order)), np.zeros((len(order), k))
        for at in range(1, int(size[0]) + 1 if len(size) else 0):
            left = int(np.searchsorted(-size, -at, "right"))
            total = np.zeros((left, k))
            for length, places, rows in self.pieces.ending_at(data, begin[:left] + at - 1, np.full(left, at)):
                total[places] += recent[-length][places] * self.shares[rows]
            recent = [*recent[-self.pieces.longest + 1 :], total]
            small = np.flatnonzero(total.max(axis=1) < 1e-60)
            if len(small):
                for sums in recent:
                    sums[small] *= 1e60
                logs[small] -= 60 * np.log(10)
            ending = np.flatnonzero(size[:left] == at)
            out[order[ending]] = np.log(np.maximum(total[ending], 1e-300)) + logs[ending, None]
        return out

    def predict(self, texts: pa.Array) -> pa.Array:
        """``lang_pred`` and ``score``, the probability of that language among those known."""
        names, scores = [], []
        for run in runs(texts):
            starts, ends, place = _distinct_words(run)
            rows = np.repeat(np.arange(len(run)), np.diff(run.words))
            by_word = self.word_scores(run.data, starts, ends)[place]
            total = np.stack([np.bincount(rows, by_word[:, i], len(run)) for i in range(len(self.languages))], axis=1)
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            ascii_letters = np.diff(np.concatenate([[0], np.cumsum(_LETTER[run.data])])[run.texts]) > 0
            for i in range(len(run)):
                lettered = ascii_letters[i] or any(map(str.isalpha, run.data[run.texts[i] : run.texts[i + 1]].tobytes().decode()))
                names.append(self.languages[best[i]] if lettered else UNKNOWN)
                scores.append(float(share[i]) if lettered else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])


def train(labelled: DataFrame, path: str, text_col: str = "text", lang_col: str = "lang", sample: int = 1000) -> LanguageModel:
    """Piece probabilities from about ``sample`` distinct texts of each language."""
    rows = distinct_texts(labelled.select(F.col(lang_col).alias("label"), F.col(text_col).alias("text")), sample)
    pieces, texts, langs = read_pieces(path), rows["text"].combine_chunks(), np.array(rows["label"].to_pylist(), object)
    languages = sorted(set(langs))
    counts = np.zeros((pieces.count + 1, len(languages)))
    for run in runs(texts) if languages else ():
        sizes = run.ends - run.starts
        last = ranges(run.starts, sizes)
        codes = np.searchsorted(languages, langs[run.first : run.first + len(run)])
        lang = np.repeat(np.repeat(codes, np.diff(run.words)), sizes)
        room = last - np.repeat(run.starts, sizes) + 1
        for _, places, rows in pieces.ending_at(FOLDED[run.data].astype(np.uint64), last, room):
            counts += np.bincount(rows * len(languages) + lang[places], minlength=counts.size).reshape(counts.shape)
    shares = counts + 0.1 if languages else np.ones((pieces.count + 1, 1))
    shares[-1] = 0  # an ending that is no piece
    return LanguageModel(languages or [UNKNOWN], pieces, shares / shares.sum(axis=0))


def default_pieces() -> str:
    """``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``.

    A null text or one without a letter is ``und`` with score 0, and so is every
    text when no labelled one was there to learn from. Ids may be null or
    repeated; further columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    predict = F.arrow_udf(lambda texts: model.predict(texts), "lang_pred string, score double")
    return docs.select(F.col(id_col), predict(F.col(text_col)).alias("p")).select(id_col, "p.*")
