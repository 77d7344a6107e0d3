"""Groups of documents with similar word sets, for any exact way of comparing sets.

A document's set holds the hashes of its distinct five-word shingles; with fewer
words it is the whole sequence. Documents whose sketches agree in a band meet.
Each meeting gathers at the document that meets most others, its centre: in a
group of edited copies that is mostly the text they were made from.

Meetings are cut into pieces of bounded size, each with the centre in it, and a
task compares the sets of a piece. Copies that are like the centre are one group
after that, however many they are. Only sets of large meetings that stay apart
are then compared with the other pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.components import connected_components
from tillmatch.llm.sketches import band_keys, sketch
from tillmatch.llm.words import mix, runs
from tillmatch.operators.joins import broadcast_if_small
from tillmatch.session import fresh_dir, ship_package

_U = np.uint64
c = F.col
# Shingles whose sets are sketched together, beyond one document.
SKETCHED_AT_ONCE = 200_000


@dataclass(frozen=True)
class Comparison:
    """How sets are compared: ``links`` gives the pairs of a list of sets that are
    alike; sketches of ``bands`` times ``rows`` coordinates find what to compare."""

    links: Callable[[list[np.ndarray]], Iterator[tuple[int, int]]]
    bands: int
    rows: int
    # Documents that a task compares at once, and shingles it holds beyond one document.
    piece_docs: int = 1000
    piece_shingles: int = 1_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; A-Z count as a-z."""
    for run in runs(texts):
        hashes, bounds = run.shingle_hashes(run.word_hashes(fold_case=True))
        for i in range(len(run)):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def set_id(shingles: np.ndarray) -> int:
    """An id that equal sets share."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + _U(len(shingles))]))[0].view(np.int64))


def _describe(how: Comparison) -> Callable[[str], Column]:
    """Size, id and band keys of each text's set; id and keys are null for none."""

    def keys_of(sets: list[np.ndarray]) -> np.ndarray:
        return band_keys(sketch(sets, how.bands * how.rows), how.rows).ravel() if sets else np.empty(0, np.uint64)

    def described(texts: pa.Array) -> pa.Array:
        sizes, ids, keys, waiting, held = [], [], [], [], 0
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            ids.append(set_id(shingles) if len(shingles) else None)
            if len(shingles):
                waiting.append(shingles)
                held += len(shingles)
            if held > SKETCHED_AT_ONCE:
                keys.append(keys_of(waiting))
                waiting, held = [], 0
        keys = np.concatenate([*keys, keys_of(waiting)]).view(np.int64)
        ends = np.cumsum([how.bands if n else 0 for n in sizes], dtype=np.int32)
        lists = pa.ListArray.from_arrays(np.concatenate([np.zeros(1, np.int32), ends]), pa.array(keys))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists], ["n", "set", "keys"])

    return F.arrow_udf(described, "n long, set long, keys array<long>")


def _forest(links: Iterator[tuple[int, int]], n: int) -> np.ndarray:
    """For each of ``n`` sets the first set of its component."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in links:
        a, b = find(i), find(j)
        root[max(a, b)] = min(a, b)
    return np.array([find(i) for i in range(n)])


def _compare(how: Comparison, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (piece, set, text) sorted by piece; gives (a, b) for sets in one component."""

    def joined(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        ids = np.array(list(held))
        first = _forest(how.links(list(held.values())), len(held))
        linked = first != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[first][linked]), pa.array(ids[linked])], ["a", "b"])

    piece, held, shingles = None, {}, 0
    for batch in batches:
        for p, wanted, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2))):
            # Several small pieces are compared at once; that can only find further true links.
            if p != piece and (len(held) >= how.piece_docs // 2 or shingles + len(s) > how.piece_shingles):
                yield joined(held)
                held, shingles = {}, 0
            piece = p
            # Rows may repeat an id and a text.
            if wanted not in held:
                held[wanted] = s
                shingles += len(s)
    if held:
        yield joined(held)


def _meetings(sets: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(set, centre) for every set that shares a band with another one."""
    keyed = sets.where("set is not null").select("set", F.explode("keys").alias("key")).distinct()
    shared = keyed.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    met = written(keyed.join(shared, "key"), "met")
    known = met.groupBy("set").agg(F.sum("sets").alias("others"))
    centres = met.join(known, "set").groupBy("key").agg(F.max(F.struct("others", "set")).alias("top"))
    return met.join(centres, "key").select("set", c("top.set").alias("centre")).distinct()


def _pieces(met: DataFrame, sizes: DataFrame, how: Comparison) -> DataFrame:
    """``met`` with the number of pieces of its meeting and the one that each set is in."""
    met = met.join(sizes, "set")
    cuts = F.ceil(F.greatest(F.count("*") / how.piece_docs, F.sum("n") / how.piece_shingles)).cast("int")
    return met.join(met.groupBy("centre").agg(cuts.alias("cuts")), "centre").withColumn("cut", F.pmod(F.xxhash64("set"), "cuts").cast("int"))


def _apart(pieces: DataFrame, groups: DataFrame, how: Comparison) -> DataFrame:
    """Pieces for what large meetings have not linked yet: (set, piece).

    The largest group of a meeting is dealt out; the sets outside it are compared
    with every part of it and with each other.
    """
    large = pieces.where("cuts > 1").join(groups.withColumnRenamed("node", "set"), "set", "left")
    large = large.select("centre", "set", "n", F.coalesce("component", "set").alias("root"))
    roots = large.groupBy("centre", "root").agg(F.count("*").alias("docs"), F.sum("n").alias("words"))
    main = roots.groupBy("centre").agg(
        F.max(F.struct("docs", "words", "root")).alias("main"), F.sum("docs").alias("docs"), F.sum("words").alias("words"), F.count("*").alias("roots")
    ).where("roots > 1")
    parts = lambda docs, words: F.ceil(F.greatest(docs / how.piece_docs, words / how.piece_shingles, F.lit(1))).cast("int")
    main = main.select(
        "centre", c("main.root").alias("largest"), parts(c("main.docs"), c("main.words")).alias("in_main"),
        parts(c("docs") - c("main.docs"), c("words") - c("main.words")).alias("in_rest"),
    )
    dealt = large.join(main, "centre").withColumn("inside", c("root") == c("largest"))
    own = F.pmod(F.xxhash64("set"), F.when(c("inside"), c("in_main")).otherwise(c("in_rest"))).cast("int")
    all_of = lambda n: F.sequence(F.lit(0), n - 1)
    pair = lambda kind, x, y: F.struct(F.lit(kind).alias("kind"), x.alias("x"), y.alias("y"))
    dealt = dealt.withColumn("own", own)
    with_rest = F.transform(all_of(c("in_rest")), lambda r: pair("main", c("own"), r))
    with_main = F.transform(all_of(c("in_main")), lambda m: pair("main", m, c("own")))
    each_other = F.transform(all_of(c("in_rest")), lambda r: pair("rest", F.least(c("own"), r), F.greatest(c("own"), r)))
    places = F.when(c("inside"), with_rest).otherwise(F.concat(with_main, each_other))
    return dealt.select("set", "centre", F.explode(places).alias("p")).select("set", F.xxhash64("centre", "p.kind", "p.x", "p.y").alias("piece"))


def group_sets(docs: DataFrame, how: Comparison, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Each row's ``id``, set size ``n`` and ``set`` (null without words), and the groups of linked sets.

    Groups come as one row per linked set: ``node`` and ``component``, the
    group's smallest set id. Sets with no link but to equal ones are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = fresh_dir(spark, "similar-groups")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(c(id_col).alias("id"), c(text_col).alias("text"))
    sets = texts.select("id", F.xxhash64("text").alias("text_hash"), _describe(how)("text").alias("s"))
    sets = written(sets.select("id", "text_hash", "s.*"), "sets")

    def linked(pieces: DataFrame, name: str) -> DataFrame:
        pieces = written(pieces, f"{name}-pieces")
        # One row stands for each set; its text is all that is sent.
        one = sets.join(pieces.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min(F.struct("id", "text_hash")).alias("row"))
        places = written(pieces.join(one, "set").select("piece", "set", c("row.id").alias("row_id"), c("row.text_hash").alias("row_hash")), f"{name}-rows")
        sent = texts.join(broadcast_if_small(places), (F.xxhash64("text") == c("row_hash")) & c("id").eqNullSafe(c("row_id")))
        links = sent.select("piece", "set", "text").repartition("piece").sortWithinPartitions("piece").mapInArrow(lambda b: _compare(how, b), "a long, b long")
        return written(links.distinct(), f"{name}-links")

    sizes = sets.where("set is not null").groupBy("set").agg(F.max("n").alias("n"))
    pieces = written(_pieces(_meetings(sets, written), sizes, how), "meetings")
    everywhere = F.when(c("set") == c("centre"), F.sequence(F.lit(0), c("cuts") - 1)).otherwise(F.array("cut"))
    first = pieces.select("set", "centre", F.explode(everywhere).alias("cut")).select("set", F.xxhash64("centre", "cut").alias("piece"))
    links = linked(first, "first")
    groups = connected_components(links, f"{work}/first-groups")
    if not pieces.where("cuts > 1").isEmpty():
        further = linked(_apart(pieces, groups, how), "further")
        groups = connected_components(links.union(further), f"{work}/groups")
    groups = groups.union(groups.select("component", "component").distinct())
    return sets.select("id", "text_hash", "n", "set"), groups


def group_documents(docs: DataFrame, how: Comparison, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, its group's smallest id."""
    sets, groups = group_sets(docs, how, id_col, text_col)
    named = sets.where("set is not null").groupBy("set").agg(F.min("id").alias("least"), F.count("*").alias("rows"))
    named = named.join(groups.withColumnRenamed("node", "set"), "set", "left")
    linked = named.where("component is not null")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    # A set that only one row has, without a link, needs no look-up.
    groups_of_rows = linked.join(least, "component").select("set", "component_id").union(named.where("component is null and rows > 1").select("set", "least"))
    found = sets.join(groups_of_rows, "set", "left")
    return found.select(c("id").alias(id_col), c("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, how: Comparison, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` less all but one of each group: the one with the smallest id.

    Null ids come last, and of rows that repeat an id and a text one stays. Rows
    without words are groups of their own. All columns stay as they are.
    """
    spark = docs.sparkSession
    sets, groups = group_sets(docs, how, id_col, text_col)
    rows = sets.where("set is not null").join(groups.withColumnRenamed("node", "set"), "set", "left")
    members = rows.groupBy(F.coalesce("component", "set").alias("group"), "id", "text_hash").agg(F.count("*").alias("copies"))
    order = F.struct(c("id").isNull().alias("no_id"), "id", "text_hash", "copies")
    first = members.groupBy("group").agg(F.min(order).alias("first"), F.sum("copies").alias("rows")).where("rows > 1").select("group", "first.*")
    stays = members["id"].eqNullSafe(first["id"]) & (members["text_hash"] == first["text_hash"])
    marked = members.join(first, "group").select(members["id"], members["text_hash"], F.when(stays, members["copies"]).otherwise(0).alias("copies"))
    # Rows to look at again: those to leave out, and those that stay but are repeated.
    path = fresh_dir(spark, "group-rows")
    marked.where("copies <> 1").write.parquet(path)
    marked = spark.read.parquet(path)
    found = docs.select(F.struct("*").alias("row"), c(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    here = (c("own_hash") == c("text_hash")) & c("own_id").eqNullSafe(c("id"))
    kept = found.join(broadcast_if_small(marked), here, "left_anti")
    repeated = marked.where("copies > 1")
    if not repeated.isEmpty():
        kept = kept.union(found.join(broadcast_if_small(repeated), here, "left_semi").dropDuplicates(["own_id", "own_hash"]))
    return kept.select([c("row")[name].alias(name) for name in docs.columns])
