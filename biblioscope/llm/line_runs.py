"""Removal of repeated line runs with a suffix array over line numbers.

Every distinct repeated line gets a number, and a document is the sequence of
its lines' numbers.  Suffixes are ranked by their first 1, 2, 4, ... lines: the
ranks of twice as many lines follow from sorting pairs of the ranks before.
Lines that occur once end a run, so only repeated ones are sorted.

Suffixes with a common start of at least `min_words` words are neighbours in the
suffix array and form an interval of its longest-common-prefix tree.  The first
of them in document order is kept; the others are later copies, whose lines are
deleted.  Overlapping intervals add up to the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioscope.operators.numbering import number_rows
from biblioscope.sources.tables import materialize

#: Words from which a repeated run of lines counts as a copied passage.
MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once: doc_id, row_key, seq, line_no, words and rank.

    `seq` counts a document's lines without the blank ones, `line_no` all of them.
    """
    line = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line_no"), F.xxhash64(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    lines = materialize(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.posexplode(F.filter(line, lambda x: x.words > 0)).alias("seq", "x"))
        .select("doc_id", "row_key", "seq", "x.*"), "lines")
    repeated = lines.groupBy("line").agg(F.count("*").alias("times")).filter("times > 1").select("line")
    return lines.join(materialize(number_rows(repeated, ["line"], "rank"), "line-ranks"), "line").drop("line").dropDuplicates(["row_key", "seq"])


def windows_of(lines: DataFrame, min_words: int) -> DataFrame:
    """`lines` with `length`, the lines from each one on that together have `min_words` words, or null if a unique line or the end comes first."""
    ordered = Window.partitionBy("row_key").orderBy("seq")
    runs = lines.withColumn("run", F.col("seq") - F.row_number().over(ordered))
    run = Window.partitionBy("row_key", "run").orderBy("seq")
    placed = runs.withColumn("ends", F.sum("words").over(run)).withColumn("begins", F.col("ends") - F.col("words"))
    ahead = Window.partitionBy("row_key", "run").orderBy("begins").rangeBetween(Window.currentRow, min_words - 1)
    found = placed.withColumn("length", F.count("*").over(ahead)).withColumn("reached", F.max("ends").over(ahead))
    return found.withColumn("length", F.when(F.col("reached") - F.col("begins") >= min_words, F.col("length"))).drop("run", "ends", "begins", "reached", "words")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete, as row_key and the array `removed` of line numbers."""
    lines = materialize(windows_of(repeated_lines(docs), min_words), "repeated-lines")
    longest = lines.agg(F.max("length")).first()[0] or 0
    ranks = lines.select("row_key", "seq", "rank")
    windows = None
    span = 1
    while span <= longest:
        # A window of this length is told by the ranks of its first and its last `span` lines.
        own = lines.filter(F.col("length").between(span, 2 * span - 1)).select("doc_id", "row_key", "seq", "length", (F.col("seq") + F.col("length") - span).alias("last"))
        found = own.join(ranks.withColumnRenamed("rank", "head"), ["row_key", "seq"]).join(
            ranks.select("row_key", F.col("seq").alias("last"), F.col("rank").alias("tail")), ["row_key", "last"]).drop("last")
        windows = found if windows is None else windows.unionByName(found)
        if 2 * span <= longest:
            pairs = materialize(ranks.join(ranks.select("row_key", (F.col("seq") - span).alias("seq"), F.col("rank").alias("next")), ["row_key", "seq"]), "rank-pairs")
            several = pairs.groupBy("rank", "next").agg(F.count("*").alias("times")).drop("times")
            named = materialize(number_rows(several, ["rank", "next"], "longer"), "longer-ranks")
            ranks = materialize(pairs.join(named, ["rank", "next"]).select("row_key", "seq", F.col("longer").alias("rank")), "suffix-ranks")
        span *= 2
    if windows is None:
        return lines.select("row_key", F.array("line_no").alias("removed")).limit(0)
    windows = materialize(windows, "windows")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "seq")
    intervals = materialize(windows.groupBy("length", "head", "tail").agg(F.count("*").alias("times"), F.min(place).alias("first")).filter("times > 1"), "intervals")
    copies = windows.join(intervals, ["length", "head", "tail"]).filter((F.col("row_key") != F.col("first.row_key")) | (F.col("seq") != F.col("first.seq")))
    covered = copies.select("row_key", F.explode(F.expr("sequence(seq, seq + cast(length as int) - 1)")).alias("seq")).distinct()
    return covered.join(lines.select("row_key", "seq", "line_no"), ["row_key", "seq"]).groupBy("row_key").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


def remove_line_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` without later copies of line runs, and the column `removed_lines`, their numbers from 0.

    The copy in the document with the smallest doc_id stays; rows without doc_id
    come last.  Rows that agree in doc_id and text are treated as one document
    and come out alike.  Null and empty texts stay as they are.  `n_chars`, where
    there is one, is set to the new text's length.
    """
    found = later_copies(docs, min_words).withColumnRenamed("row_key", "_row_key").withColumnRenamed("removed", "_removed")
    joined = docs.drop("removed_lines").withColumn("_key", F.xxhash64("doc_id", "text")).join(found, F.col("_key") == F.col("_row_key"), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_removed", i)), "\n")
    changed = joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_removed").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return changed.withColumn("removed_lines", F.coalesce("_removed", F.array().cast("array<int>"))).drop("_key", "_row_key", "_removed")
