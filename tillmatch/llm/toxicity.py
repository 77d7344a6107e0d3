"""Toxicity: a linear-chain conditional random field tags toxic words.

Only whole documents are labelled, so training first finds telling words:
those, or beginnings of words, that many toxic documents share and hardly any
other has. They label the tokens of the training texts. The field then learns
a weight for each word and word beginning and for the change between tags.

In a text every word gets its marginal probability of being toxic from a
forward and a backward pass. The likeliest word gives the document's score, and
words above one half give the offending places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.samples import distinct_texts
from tillmatch.llm.words import FOLDED, Run, runs, span_hashes
from tillmatch.session import ship_package

# A word's features: all of it, and its first so many bytes.
BEGINNINGS = (5, 7)
# A telling word is at most this much as common in other documents as in toxic
# ones; the chance that any word gets there by luck is bounded.
MOST_OTHERS, LUCK = 0.03, 0.01
EPOCHS, STEP, WEIGHT_DECAY = 40, 0.5, 1e-4
# Very frequent words would overshoot without these bounds on their steps.
MOST_PULL, MOST_DECAY = 20, 2000
# Smallest shingle hashes by which copies know each other, edited ones included.
MARKS = 16


def _features(run: Run) -> np.ndarray:
    """One row of feature hashes per word; marks around a word do not count."""
    data, starts, ends = FOLDED[run.data], run.starts.copy(), run.ends.copy()
    mark = ~((data >= 97) & (data <= 122) | (data >= 0x80))
    for _ in range(3):
        starts += (starts < ends - 1) & mark[starts]
        ends -= (starts < ends - 1) & mark[ends - 1]
    whole = span_hashes(data, starts, ends)
    # A beginning is told from a whole word of the same letters by its length.
    short = [np.where(starts + n < ends, span_hashes(data, starts, np.minimum(starts + n, ends)) ^ np.uint64(n), 0) for n in BEGINNINGS]
    return np.stack([whole, *short], axis=1)


def _next(ratio: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Log-odds that the next word is toxic before it is seen, given those of this one."""
    odds, factor = np.exp(np.clip(ratio, -300, 300)), np.exp(change)
    return np.log((odds * factor[1, 1] + factor[0, 1]) / (odds * factor[1, 0] + factor[0, 0]))


def _pass(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Log-odds messages that reach each word from those before it in its text.

    Starts as if each word stood alone and repeats for the words whose
    predecessor still changed, until nothing does.
    """
    message = np.where(first, 0.0, _next(np.zeros(1), change)[0])
    todo = np.flatnonzero(~first)
    while len(todo):
        fresh = _next(scores[todo - 1] + message[todo - 1], change)
        moved = todo[np.abs(fresh - message[todo]) > 1e-9]
        message[todo] = fresh
        todo = moved + 1
        todo = todo[todo < len(scores)]
        todo = todo[~first[todo]]
    return message


def _both_sides(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each word from itself and those before it, and from itself and those after it."""
    last = np.append(first[1:], True)
    return scores + _pass(scores, first, change), scores + _pass(scores[::-1], last[::-1], change.T)[::-1]


def _marginals(scores: np.ndarray, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Probability of each word to be toxic."""
    return 1 / (1 + np.exp(-np.clip(forward + backward - scores, -50, 50)))


@dataclass(frozen=True)
class ToxicityModel:
    """``features`` sorted, with their ``weights``; ``change[a, b]`` weighs tag b after tag a."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    change: np.ndarray

    def word_marginals(self, run: Run) -> np.ndarray:
        found = _features(run)
        place = np.minimum(np.searchsorted(self.features, found), max(len(self.features) - 1, 0))
        known = self.features[place] == found if len(self.features) else np.zeros(found.shape, bool)
        scores = self.bias + (np.where(known, self.weights[place], 0.0).sum(axis=1) if len(self.features) else np.zeros(len(found)))
        first = np.zeros(len(scores), bool)
        first[run.words[:-1][run.words[:-1] < run.words[1:]]] = True
        return _marginals(scores, *_both_sides(scores, first, self.change))

    def score(self, texts: pa.Array) -> pa.Array:
        """``score`` of each text and its toxic ``spans`` as starts and ends in code points."""
        scores, spans = [], []
        for run in runs(texts):
            marginals = self.word_marginals(run)
            toxic = np.flatnonzero(marginals >= 0.5)
            later = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])  # code points before each byte
            for i in range(len(run)):
                a, b = run.words[i], run.words[i + 1]
                scores.append(float(marginals[a:b].max()) if b > a else 0.0)
                own = toxic[np.searchsorted(toxic, a) : np.searchsorted(toxic, b)]
                zero = later[run.texts[i]]
                spans.append([{"start": int(later[run.starts[w]] - zero), "end": int(later[run.ends[w]] - zero)} for w in own])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], ["score", "spans"])


def _per_text(texts: pa.Array) -> list[tuple[np.ndarray, frozenset]]:
    """Feature rows of each text, and its smallest shingle hashes to know copies by."""
    out = []
    for run in runs(texts):
        features = _features(run)
        shingles, bounds = run.shingle_hashes(run.word_hashes(fold_case=True))
        for i in range(len(run)):
            out.append((features[run.words[i] : run.words[i + 1]], frozenset(np.unique(shingles[bounds[i] : bounds[i + 1]])[:MARKS].tolist())))
    return out


def _without_copies(texts: list[tuple[np.ndarray, frozenset]]) -> list[np.ndarray]:
    """Copies would make every word of theirs look telling, so one of each group counts."""
    seen: set[int] = set()
    kept = []
    for features, marks in texts:
        if len(features) and not marks & seen:
            kept.append(features)
        seen |= marks
    return kept


def _telling(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """Features that many toxic texts and hardly any other hold, sorted."""
    count = lambda texts: np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True) if texts else (np.empty(0, np.uint64), np.empty(0, int))
    (features, n), (others, m) = count(toxic), count(clean)
    place = np.minimum(np.searchsorted(others, features), max(len(others) - 1, 0))
    in_clean = np.where(others[place] == features, m[place], 0) if len(others) else np.zeros(len(features))
    few = in_clean / max(len(clean), 1) <= MOST_OTHERS * n / max(len(toxic), 1)
    # If labels were dealt by chance: Chernoff's bound on so large a toxic part of a word's documents.
    share, part = (len(toxic) + 1) / (len(toxic) + len(clean) + 2), n / (n + in_clean)
    rest = np.where(part < 1, (1 - part) * np.log(np.maximum(1 - part, 1e-300) / (1 - share)), 0)
    surprise = (n + in_clean) * (part * np.log(part / share) + rest)
    sure = (part > share) & (surprise >= np.log(max(len(features), 1) / LUCK))
    return features[sure & few & (features > 0)]


def fit(toxic: list[np.ndarray], clean: list[np.ndarray]) -> ToxicityModel:
    """Gradient ascent on the likelihood of the tags of all words of the texts."""
    telling = _telling(toxic, clean)
    texts = [*toxic, *clean]
    change, bias = np.zeros((2, 2)), -3.0
    if not texts:
        return ToxicityModel(telling, np.zeros(len(telling)), bias, change)
    found, sizes = np.concatenate(texts), [len(t) for t in texts]
    tag = np.isin(found, telling).any(axis=1)
    tag[sum(sizes[: len(toxic)]) :] = False  # a clean text has no toxic word, whatever it looks like
    first = np.zeros(len(tag), bool)
    first[np.concatenate([[0], np.cumsum(sizes)[:-1]])] = True
    features = np.unique(found[found > 0])
    place = np.searchsorted(features, found)
    known = found > 0
    place[~known] = 0
    uses = np.bincount(place[known], minlength=len(features))
    weights = np.zeros(len(features))
    follow = np.flatnonzero(~first)
    gold = np.array([[np.sum((tag[follow - 1] == a) & (tag[follow] == b)) for b in (0, 1)] for a in (0, 1)])
    for _ in range(EPOCHS):
        scores = bias + np.where(known, weights[place], 0).sum(axis=1)
        forward, backward = _both_sides(scores, first, change)
        miss = tag - _marginals(scores, forward, backward)
        pull = np.bincount(place[known], np.broadcast_to(miss[:, None], found.shape)[known], len(features))
        weights += STEP * (pull / np.maximum(np.sqrt(uses), uses / MOST_PULL) - WEIGHT_DECAY * np.minimum(uses, MOST_DECAY) * weights)
        bias += STEP * miss.mean()
        # Expected changes of tag, from the messages on both sides of each pair.
        joint = np.stack([a * forward[follow - 1] + b * backward[follow] + change[a, b] for a in (0, 1) for b in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        change = change + STEP * (gold - expected) / len(tag)
    heavy = np.abs(weights) > 1e-3
    return ToxicityModel(features[heavy], weights[heavy], float(bias), change)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample: int = 2000) -> ToxicityModel:
    """Learns from about ``sample`` distinct toxic and as many other texts, those with the smallest text hashes."""
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    found = distinct_texts(rows, sample)
    texts = [found.filter(pc.equal(found["label"], tag))["text"].combine_chunks() for tag in (1, 0)]
    return fit(*[_without_copies(_per_text(t)) for t in texts])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1) and toxic ``spans`` in code points.

    Null texts and texts without words score 0. Ids may be null or repeated;
    further columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    kind = "score double, spans array<struct<start:int,end:int>>"
    found: Column = F.arrow_udf(lambda texts: model.score(texts), kind)(F.col(text_col))
    return docs.select(F.col(id_col), found.alias("t")).select(id_col, "t.*")
