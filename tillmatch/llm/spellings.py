"""Groups of spelling variants: words one edit apart, led by the most frequent one.

Every word gets an end mark and is rotated to each of its places. The rotation
that starts behind a letter ends with that letter, so words that differ in it
alone have rotations with a common beginning. With the letter left out, the
rotation equals a whole rotation of the word without it: an insertion or a
deletion. Sorted by their beginnings, the rotations of near words therefore stand
next to each other. A group holds one word per letter of the alphabet at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmatch.session import fresh_dir

c = F.col
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]"
END = "\u0000"

LEAST_LENGTH = 6
LEAST_COUNT = 5
# A variant's form is at least this many times as frequent.
FORM_RATIO = 5


def letter_runs(text: Column, least_length: int = LEAST_LENGTH) -> Column:
    """The longest runs of Latin letters in a text, those of ``least_length`` or more, A-Z as a-z."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"{LETTERS}{{{least_length},}}+"), F.lit(0))


def _rotations(words: DataFrame) -> DataFrame:
    """``start``, the rotation's beginning, for each place of each word.

    ``whole`` rotations stand for the word itself, the others for the word without
    the letter in front of them. A letter equal to the one before it leaves the
    same word behind, so only the first of them is ``first_of_run``.
    """
    word, size = c("word"), F.length("word")

    def edited(i: Column) -> Column:
        start = F.concat(F.substring(word, i + 2, size), F.lit(END), F.substring(word, F.lit(1), i))
        # Behind the end mark at place 0 there is no letter before.
        return F.struct(start.alias("start"), F.lit(False).alias("whole"), ((i == 0) | (F.substring(word, i + 1, F.lit(1)) != F.substring(word, i, F.lit(1)))).alias("first_of_run"))

    def whole(i: Column) -> Column:
        start = F.concat(F.substring(word, i + 1, size), F.lit(END), F.substring(word, F.lit(1), i))
        return F.struct(start.alias("start"), F.lit(True).alias("whole"), F.lit(False).alias("first_of_run"))

    every = F.concat(F.transform(F.sequence(F.lit(0), size - 1), edited), F.transform(F.sequence(F.lit(0), size), whole))
    return words.select("word", "n", F.explode(every).alias("at")).select("word", "n", "at.*")


def near_words(words: DataFrame) -> DataFrame:
    """``words`` (word, n) that have near ones: how many (``n_near``) and the most frequent (``best``).

    ``best`` holds the count, negative so that the smallest is the best, and the word.
    """
    entry = F.struct((-c("n")).alias("less"), "word")
    group = Window.partitionBy("start")
    alike = Window.partitionBy("start", "whole")
    ranked = alike.orderBy(F.desc("n"), "word")
    scanned = _rotations(words).select(
        "word", "whole", "first_of_run",
        F.row_number().over(ranked).alias("place"), F.first(entry).over(ranked).alias("top"), F.lead(entry).over(ranked).alias("next"),
        (F.count("*").over(alike) - 1).alias("replaced"),
        F.min(F.when(c("whole"), entry)).over(group).alias("shorter"),
        F.min(F.when(c("first_of_run"), entry)).over(group).alias("longer"),
        F.count(F.when(c("first_of_run"), 1)).over(group).alias("inserted"),
    )
    shorter = F.when(c("first_of_run"), c("shorter"))
    other = F.when(c("place") == 1, c("next")).otherwise(c("top"))
    near = F.when(c("whole"), c("inserted")).otherwise(c("replaced") + F.when(shorter.isNotNull(), 1).otherwise(0))
    best = F.when(c("whole"), c("longer")).otherwise(F.least(other, shorter))
    return scanned.select("word", near.alias("near"), best.alias("best")).where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def group_spellings(found: DataFrame, word_col: str = "word", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per distinct word of ``found``, a table with a row for each occurrence.

    Words shorter or rarer than asked for, and nulls, are left out. ``n`` counts a
    word; ``n_near`` counts the words that one inserted, deleted or replaced
    character leads to. ``form`` is the most frequent of those, the smallest among
    equals, if it is five times as frequent or more (``form_n``); else null.
    ``root`` is where following forms from word to word ends.
    """
    spark = found.sparkSession
    work = fresh_dir(spark, "spellings")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    long_enough = found.select(c(word_col).alias("word")).where(F.length("word") >= least_length)
    words = written(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(c("n") >= least_count), "words")
    is_form = -c("best.less") >= FORM_RATIO * c("n")
    formed = words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, c("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -c("best.less")).alias("form_n")
    )
    formed = written(formed, "formed")

    # Each turn doubles the steps taken. Counts grow fivefold a step, so turns are few.
    roots, turn = formed.where("form is not null").select("word", c("form").alias("root")), 0
    while True:
        further = roots.select(c("word").alias("root"), c("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots-{turn}")
        turn += 1
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
