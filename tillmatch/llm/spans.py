"""Spans of a text as columns: regular-expression matches with their places.

A span is ``struct<kind:string, start:int, end:int, value:string>``; places
count code points from 0 and ``end`` is exclusive. Everything here is a
built-in expression, so scans stay inside the JVM and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches of a text that are worked on together.
BLOCK = 256
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column, start: Column, step: Callable[[Column, Column], Column], finish: Callable[[Column], Column]) -> Column:
    """``F.aggregate`` over blocks of an array instead of its single items.

    A step copies all that was gathered before, which would take the square of the
    array's length if every item was a step of its own.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))
    return F.when(F.size(items) > 0, F.aggregate(blocks, start, step, finish))


def find_spans(text: Column, kind: str, pattern: str, probe: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text`` that pass ``keep``.

    ``probe`` is a cheaper pattern that every text with a kept match contains;
    texts without it are not searched further. Null and empty texts have no
    spans. Patterns must use possessive or character-class repetition only:
    a repeated group that can backtrack overflows the stack on long texts.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def step(acc: Column, pair: Column) -> Column:
        value = pair["value"]
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"))
        kept = value.isNotNull() if keep is None else value.isNotNull() & keep(value)
        return F.struct(end.alias("at"), F.when(kept, F.concat(acc["found"], F.array(span).cast(SPANS))).otherwise(acc["found"]).alias("found"))

    def block_step(acc: Column, block: Column) -> Column:
        begin = F.struct(acc["at"].alias("at"), no_spans().alias("found"))
        return let(F.aggregate(block, begin, step), lambda b: F.struct(b["at"].alias("at"), F.concat(acc["found"], F.array(b["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    found = let(pairs, lambda pairs: in_blocks(pairs, start, block_step, lambda acc: F.flatten(acc["found"])))
    return F.when(text.rlike(probe), found).otherwise(no_spans())


def outside(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def by_start(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans in order of start, then of their kind's place in ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), F.array_position(order, s["kind"]).alias("b"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets.

    ``spans`` must be in order of start; a span that begins inside an earlier
    one is masked together with it.
    """

    def block_step(acc: Column, block: Column) -> Column:
        begin, end = acc["at"], F.greatest(acc["at"], F.array_max(F.transform(block, lambda s: s["end"])))

        def of(part: Column) -> Column:
            def step(inner: Column, s: Column) -> Column:
                before = F.substring(part, inner["at"] - begin + 1, s["start"] - inner["at"])
                fresh = s["start"] >= inner["at"]
                out = F.when(fresh, F.concat(inner["out"], before, F.lit("["), s["kind"], F.lit("]"))).otherwise(inner["out"])
                return F.struct(F.greatest(inner["at"], s["end"]).alias("at"), out.alias("out"))

            return F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("out")), step, lambda inner: inner["out"])

        # Places are counted from the block's own part of the text, not from its start.
        out = let(F.substring(text, begin + 1, end - begin), of)
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(out)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    finish = lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, in_blocks(spans, start, block_step, finish)).otherwise(text)
