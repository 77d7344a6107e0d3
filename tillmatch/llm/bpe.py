"""Byte-pair encoding and decoding with a public byte-level vocabulary.

Texts are cut into pieces by the vocabulary's pattern. The distinct pieces of
a run of texts then merge together: their symbols lie in one flat array, and in
every round the lowest-ranked pair of each piece is found by binary search over
the sorted pair keys and merged wherever it stands.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.words import ranges
from tillmatch.session import ship_package

PIECES = regex.compile(
    r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Characters of text whose pieces are merged together; a longer text is merged alone.
RUN_CHARS = 1 << 21
NO_RANK = np.iinfo(np.int64).max


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens as bytes and the merges, sorted by pair."""

    token_bytes: np.ndarray
    token_at: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray  # left id << 32 | right id
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ids, bytes_of = stored["model"]["vocab"], _byte_of_character()
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for text, i in ids.items():
            tokens[i] = bytes(bytes_of[c] for c in text) if text not in special else text.encode()
        for text, i in special.items():
            tokens[i] = text.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        order = np.argsort(pairs)
        return cls(
            np.frombuffer(b"".join(tokens), np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in tokens])]),
            np.array([ids[c] for c, _ in sorted(bytes_of.items(), key=lambda x: x[1])]),
            pairs[order],
            order,
            np.array([ids[a + b] for a, b in merges])[order],
            special,
        )

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and where each piece begins in it."""
        coded = [p.encode() for p in pieces]
        symbols = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(c) for c in coded])
        done_symbols, done_owner = [], []
        ranks, merged = np.empty(len(symbols), np.int64), np.empty(len(symbols), np.int64)
        changed = np.arange(len(symbols))  # places whose pair with the next symbol is new
        while len(symbols):
            follower = np.minimum(changed + 1, len(symbols) - 1)
            keys = np.where((owner[follower] == owner[changed]) & (follower > changed), symbols[changed] << 32 | symbols[follower], -1)
            place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            ranks[changed] = np.where(self.pairs[place] == keys, self.ranks[place], NO_RANK)
            merged[changed] = self.merged[place]
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            stay = least != NO_RANK
            done_symbols.append(symbols[~stay])
            done_owner.append(owner[~stay])
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            at = np.flatnonzero((ranks == least) & stay)
            first = np.append(True, np.diff(at) != 1)[: len(at)]
            in_row = np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[in_row % 2 == 0]
            symbols[at] = merged[at]
            fresh = np.zeros(len(symbols), bool)
            fresh[at] = fresh[np.maximum(at - 1, 0)] = True
            stay[at + 1] = False
            symbols, owner, ranks, merged = symbols[stay], owner[stay], ranks[stay], merged[stay]
            changed = np.flatnonzero(fresh[stay])
        symbols, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_owner, owner])
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.searchsorted(owner[order], np.arange(len(pieces) + 1))

    def _pieces(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return PIECES.findall(text)
        pattern = "(" + "|".join(map(regex.escape, self.special)) + ")"
        return [p for part in regex.split(pattern, text) for p in ([part] if part in self.special else PIECES.findall(part))]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text. Names of special tokens in a text give those tokens."""
        found, sizes = [], []
        run: list[list[str]] = []
        length = 0

        def finish() -> None:
            flat = list(chain.from_iterable(run))
            codes = {piece: i for i, piece in enumerate(dict.fromkeys(flat))}
            order = np.fromiter(map(codes.__getitem__, flat), np.int64, len(flat))
            ids, at = self.merge(list(codes)) if codes else (np.empty(0, np.int64), np.zeros(1, np.int64))
            for name in self.special.keys() & codes.keys():
                # The first id of the piece stands for all of it.
                ids[at[codes[name]]] = self.special[name]
            width = np.diff(at)
            for name in self.special.keys() & codes.keys():
                width[codes[name]] = 1
            found.append(ids[ranges(at[order], width[order])].astype(np.int32))
            ends = np.concatenate([[0], np.cumsum(width[order])])
            sizes.append(np.diff(ends[np.concatenate([[0], np.cumsum([len(p) for p in run])]).astype(np.int64)]))

        for text in texts:
            text = text.as_py() or ""
            run.append(self._pieces(text))
            length += len(text)
            if length >= RUN_CHARS:
                finish()
                run, length = [], 0
        if run:
            finish()
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(np.concatenate(found) if found else [], pa.int32()))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of token ids; bytes that are no UTF-8 become U+FFFD."""
        texts = []
        for ids in lists:
            ids = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int64)
            width = self.token_at[ids + 1] - self.token_at[ids]
            texts.append(self.token_bytes[ranges(self.token_at[ids], width)].tobytes().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str | None = None, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with its texts' token ids in ``ids_col``, which replaces a column of that name.

    Null and empty texts have no tokens. Rows are independent of each other.
    """
    ship_package(docs.sparkSession)
    vocabulary = Vocabulary.read(path or default_vocabulary())
    # So marked, it runs once per row; else Spark would put it inside every later expression on the ids.
    encoded = F.arrow_udf(lambda texts: vocabulary.encode(texts), "array<int>").asNondeterministic()
    return docs.withColumn(ids_col, encoded(F.col(text_col)))


def decode(docs: DataFrame, path: str | None = None, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of its token ids in ``text_col``, which replaces a column of that name."""
    ship_package(docs.sparkSession)
    vocabulary = Vocabulary.read(path or default_vocabulary())
    return docs.withColumn(text_col, F.arrow_udf(lambda ids: vocabulary.decode(ids), "string")(F.col(ids_col)))
