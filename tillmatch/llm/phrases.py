"""Phrases of two and three words that belong together, for each language.

Phrases are counted in a trie over word ids. Its upper levels stay shallow: a
node holds the phrases of many first words in one hash container. The container
of a very frequent first word is burst, that is dealt out over the nodes by the
words that follow. When a task runs out of room it writes its largest subtrees as
sorted runs, and the runs of a node are merged in one place. A node is a part of
the corpus of about the same size however large the corpus is.

Ids are 64-bit hashes of a word and its language, so no table of words is sent
around; the words of the phrases that remain are looked up at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmatch.llm.words import mix, runs
from tillmatch.session import fresh_dir, ship_package

c = F.col
_U = np.uint64
# Marks that end a piece of text; phrases stay within a piece. Blanks and tabs part words.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(mark) for mark in PIECE_ENDS]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[32, 9]] = True

# Words of the corpus whose phrases meet in one node, and fewest nodes.
NODE_WORDS = 500_000
FEWEST_NODES = 64
# Branches of the trie that a task spills one by one, and phrases it holds.
BRANCHES = 16
ROOM = 1_500_000
FEWEST = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pair_code(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """An id for two words in a row."""
    return mix(first * _U(3) + mix(second + _U(1)))


def _language_tags(languages: pa.Array) -> np.ndarray:
    """A number for the language of each row."""
    coded = languages.dictionary_encode()
    tags = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(tags, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _word_ids(languages: pa.Array, words: pa.Array) -> pa.Array:
    tags = _language_tags(languages)
    ids = [mix(run.word_hashes() + tags[run.first : run.first + len(run)]) for run in runs(words, _ENDS_WORD)]
    return pa.array(np.concatenate(ids).view(np.int64) if ids else [], pa.int64())


def _phrases(languages: pa.Array, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First word and the rest of every phrase; the rest of three words is a pair's id."""
    tags = _language_tags(languages)
    for run in runs(texts, _ENDS_WORD):
        if len(run.starts) < 2:
            continue
        text = np.repeat(np.arange(len(run)), np.diff(run.words))
        ids = mix(run.word_hashes(fold_case=True) + tags[run.first + text])
        ended = np.cumsum(_ENDS_PIECE[run.data])[run.starts]
        follows = (ended[1:] == ended[:-1]) & (text[1:] == text[:-1])
        pairs = _pair_code(ids[:-1], ids[1:])
        three = follows[:-1] & follows[1:]
        yield np.concatenate([ids[:-1][follows], ids[:-2][three]]), np.concatenate([ids[1:][follows], pairs[1:][three]])


class PhraseTrie:
    """Phrases and their counts under ``nodes`` nodes, a power of two; those of the
    ``burst`` first words are dealt out by the words that follow."""

    def __init__(self, nodes: int, burst: np.ndarray, room: int = ROOM) -> None:
        self.shift = _U(64 - int(math.log2(nodes)))
        self.burst = np.sort(burst)
        self.room = room
        self.containers: list[list[pa.Table]] = [[] for _ in range(BRANCHES)]

    def nodes_of(self, first: np.ndarray, rest: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.burst, first), max(len(self.burst) - 1, 0))
        deeper = self.burst[at] == first if len(self.burst) else np.zeros(len(first), bool)
        return np.where(deeper, mix(first + rest), first) >> self.shift

    def _held(self) -> list[int]:
        return [sum(map(len, tables)) for tables in self.containers]

    def add(self, first: np.ndarray, rest: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Counts the phrases; gives the runs that had to make room."""
        node = self.nodes_of(first, rest)
        branch = node % _U(BRANCHES)
        for i in range(BRANCHES):
            own = branch == i
            self.containers[i].append(pa.table({"node": node[own], "first": first[own], "rest": rest[own], "n": np.ones(int(own.sum()), np.int64)}))
        if sum(self._held()) > self.room:
            self.containers = [[_summed(pa.concat_tables(tables))] for tables in self.containers]
            # Half the room must be free again, or counting would start over at once.
            while sum(self._held()) > self.room // 2:
                yield self.spill(int(np.argmax(self._held())))

    def spill(self, branch: int) -> pa.RecordBatch:
        """One row per node of a branch: its phrases in order and their counts, as bytes."""
        table = _summed(pa.concat_tables(self.containers[branch])) if self.containers[branch] else None
        self.containers[branch] = []
        if not table:
            return pa.RecordBatch.from_pylist([], RUN_SCHEMA)
        node, first, rest, n = (table[name].to_numpy() for name in ("node", "first", "rest", "n"))
        order = np.lexsort((rest, first, node))
        node, first, rest, n = node[order], first[order], rest[order], n[order]
        starts = np.concatenate([[0], np.flatnonzero(node[1:] != node[:-1]) + 1])
        packed = [_packed(values, starts) for values in (first, rest, n)]
        return pa.RecordBatch.from_arrays([pa.array(node[starts].astype(np.int64)), *packed], schema=RUN_SCHEMA)

    def close(self) -> Iterator[pa.RecordBatch]:
        for branch in range(BRANCHES):
            yield self.spill(branch)


RUN_SCHEMA = pa.schema([("node", pa.int64()), ("first", pa.binary()), ("rest", pa.binary()), ("n", pa.binary())])


def _summed(table: pa.Table) -> pa.Table:
    summed = table.group_by(["node", "first", "rest"], use_threads=False).aggregate([("n", "sum")])
    return summed.select(["node", "first", "rest", "n_sum"]).rename_columns(["node", "first", "rest", "n"])


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The values from each start to the next one as bytes."""
    offsets = np.concatenate([starts, [len(values)]]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _merge(fewest: int):
    """Sums the runs of one node; gives the phrases found ``fewest`` times or more."""

    def merged(table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("first", np.uint64), ("rest", np.uint64), ("n", np.int64))]
        runs_of_node = pa.table(dict(zip(("first", "rest", "n"), columns)))
        summed = runs_of_node.group_by(["first", "rest"], use_threads=False).aggregate([("n", "sum")])
        often = summed.filter(pc.greater_equal(summed["n_sum"], fewest))
        first, rest = often["first"].to_numpy(), often["rest"].to_numpy()
        return pa.table({"first": first.view(np.int64), "rest": rest.view(np.int64), "pair": _pair_code(first, rest).view(np.int64), "n": often["n_sum"]})

    return merged


def _association(whole: Column, left: Column, right: Column) -> Column:
    """1000000 * whole^2 / (left * right), rounded down, worked out exactly."""
    exact = lambda n: n.cast("decimal(19,0)")
    return F.call_function("div", exact(whole) * exact(whole) * F.lit(1_000_000).cast("decimal(7,0)"), exact(left) * exact(right))


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", fewest: int = FEWEST, room: int = ROOM) -> DataFrame:
    """Every phrase of two or three words found ``fewest`` times or more in a language.

    One row per ``lang`` and ``phrase``: ``a``, how often it occurs; ``l`` and
    ``r``, how often the parts of its weakest cut do; ``n``, all words of the
    language; ``score``, 1000000 * a^2 / (l * r) of that cut. Phrases that make up
    half or more of the places of a shorter one replace it.

    A-Z count as a-z. Null and empty texts have no words, and a null language
    counts as ``und``. Repeated rows count each time; further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = fresh_dir(spark, "phrases")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.coalesce(c(lang_col), F.lit("und")).alias("lang"), c(text_col).alias("text")).where("text is not null")
    split = F.split(F.translate("text", UPPER, LOWER), f"[ \t{PIECE_ENDS}]+")
    counted = texts.select("lang", F.explode(split).alias("word")).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    word_id = F.arrow_udf(_word_ids, "long")
    words = written(counted.select(word_id("lang", "word").alias("id"), "lang", "word", "n"), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))

    total = words.agg(F.sum("n")).first()[0] or 0
    nodes = 1 << max(int(math.log2(FEWEST_NODES)), math.ceil(math.log2(max(total, 1) / NODE_WORDS)))
    # Fewer words than nodes can be as frequent as that.
    burst = words.where(c("n") > total / nodes).select("id").toArrow()["id"].to_numpy().view(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(nodes, burst, room)
        for batch in batches:
            for first, rest in _phrases(batch.column(0), batch.column(1)):
                yield from trie.add(first, rest)
        yield from trie.close()

    runs_of_nodes = texts.mapInArrow(count, "node long, first binary, rest binary, n binary")
    merged = runs_of_nodes.groupBy("node").applyInArrow(_merge(fewest), "first long, rest long, pair long, n long")
    return _scored(written(merged, "phrases"), words.where(c("n") >= fewest), totals, written)


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame, written) -> DataFrame:
    word = lambda name: words.select(c("id").alias(f"{name}_id"), c("word").alias(name), c("n").alias(f"{name}_n"))
    pairs = phrases.join(word("w2"), c("rest") == c("w2_id")).join(words.select("id", "lang", c("word").alias("w1"), c("n").alias("w1_n")), c("first") == c("id"))
    pairs = written(pairs.select("pair", "lang", "first", "rest", "w1", "w2", "w1_n", "w2_n", "n"), "pairs")

    end = pairs.select(c("pair").alias("end_pair"), c("first").alias("w2_id"), "lang", c("w1").alias("w2"), c("w2").alias("w3"), c("w2_n").alias("w3_n"), c("n").alias("end_n"))
    begin = pairs.select(c("pair").alias("begin_pair"), c("first").alias("w1_id"), c("rest").alias("begin_rest"), "w1", "w1_n", c("n").alias("begin_n"))
    threes = phrases.select("first", "rest", "n").join(end, c("rest") == c("end_pair"))
    threes = written(threes.join(begin, (c("first") == c("w1_id")) & (c("w2_id") == c("begin_rest"))), "threes")

    inside = threes.select("n", F.explode(F.array("begin_pair", "end_pair")).alias("pair")).groupBy("pair").agg(F.max("n").alias("longer"))
    alone = pairs.join(inside, "pair", "left").where(c("longer").isNull() | (100 * c("longer") < 50 * c("n")))
    two = alone.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), c("n").alias("a"), c("w1_n").alias("l"), c("w2_n").alias("r"), _association(c("n"), c("w1_n"), c("w2_n")).alias("score"))

    early, late = _association(c("n"), c("w1_n"), c("end_n")), _association(c("n"), c("begin_n"), c("w3_n"))
    cut = lambda score, left, right: F.struct(score.alias("score"), c(left).alias("l"), c(right).alias("r"))
    weakest = F.when(early <= late, cut(early, "w1_n", "end_n")).otherwise(cut(late, "begin_n", "w3_n"))
    three = threes.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), c("n").alias("a"), weakest.alias("cut"))
    found = two.unionByName(three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    return found.join(totals, "lang").select("lang", "phrase", "a", "l", "r", c("total").alias("n"), "score")


def best_collocations(found: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language with their ``rank``, frequent ones first among equals."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(c("rank") <= most)
    return ranked.select("lang", c("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
