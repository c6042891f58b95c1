"""Removal of repeated runs of lines, found by winnowing over line hashes.

Every stretch of lines that just reaches ``min_words`` words, down or up from
some line, is a window.  Its fingerprint sits at its smallest line hash and is
told apart by the hashes of all its lines: a short line alone would lead to its
first place in the corpus, where the rest of the run may differ.  Every line of
a repeated run lies in a window that repeats with it.  Each fingerprint is
aligned with its first place, the match is extended up and down over the lines
around it, and the later run is deleted.  The first occurrence of a line always stays.

Lines are compared without surrounding spaces.  Lines without words are
skipped over in comparisons and kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from junctura.llm.mixing import word_count
from junctura.runtime import materialize

MIN_WORDS = 5
_STRETCH = 16  # lines compared around a fingerprint; longer matches go on from their next fingerprints


def _document() -> Column:
    """A document's identity: its id, then a hash of its text, so equal ids with other texts stay apart."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def line_table(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per line with words: doc, line (from 0), place (among lines with words), words, hash, and the
    fingerprints (``hash``, ``place``) of the windows that start (``down``) and end (``up``) there.  ``up`` is
    null for a line that is a window by itself."""
    lines = documents.select(_document().alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.select("doc", "line", word_count(F.col("content")).alias("words"), F.xxhash64(F.trim("content")).alias("hash"))
    lines = lines.filter("words > 0").repartition("doc").dropDuplicates(["doc", "line"])
    by_line = Window.partitionBy("doc").orderBy("line")
    lines = lines.withColumns(
        {
            "place": F.row_number().over(by_line).cast("long"),
            "earlier": F.coalesce(F.sum("words").over(by_line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        }
    )

    def fingerprint(window: WindowSpec) -> Column:
        return F.struct(
            F.xxhash64(F.collect_list("hash").over(window)).alias("hash"),
            F.min(F.struct("hash", "place")).over(window)["place"].alias("place"),
        )

    down = Window.partitionBy("doc").orderBy("earlier").rangeBetween(0, min_words - 1)
    up = Window.partitionBy("doc").orderBy(F.col("earlier") + F.col("words")).rangeBetween(1 - min_words, 0)
    marked = lines.withColumns({"down": fingerprint(down), "up": F.when(F.col("words") < min_words, fingerprint(up))})
    return marked.drop("earlier")


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to delete: doc and line of every later copy of a run of at least ``min_words`` words."""
    lines = materialize(line_table(documents, min_words))
    marks = lines.select("doc", F.explode(F.array_compact(F.array("down", "up"))).alias("mark"))
    marks = marks.select("doc", "mark.hash", "mark.place").distinct()
    here = F.struct("doc", "place")
    first = marks.groupBy("hash").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("places")).filter("places > 1")
    # A window reaches fewer than min_words lines up or down from its fingerprint.
    around = F.array_distinct(F.array(*[F.floor((F.col("place") + n) / _STRETCH) for n in (1 - min_words, min_words - 1)]))
    aligned = (
        marks.join(first.select("hash", "first"), "hash")
        .filter(here > F.col("first"))
        .select("doc", F.col("first.doc").alias("origin"), (F.col("place") - F.col("first.place")).alias("shift"), F.explode(around).alias("stretch"))
        .distinct()
    )
    own = lines.select("doc", "line", "place", "words", "hash", F.floor(F.col("place") / _STRETCH).alias("stretch"))
    own = aligned.join(own, ["doc", "stretch"])
    there = lines.select(F.col("doc").alias("origin"), F.col("place").alias("origin_place"), "hash")
    equal = own.withColumn("origin_place", F.col("place") - F.col("shift")).join(there, ["origin", "origin_place", "hash"])
    match = Window.partitionBy("doc", "origin", "shift")
    runs = equal.withColumn("run", F.col("place") - F.row_number().over(match.orderBy("place")))
    whole = runs.withColumn("run_words", F.sum("words").over(Window.partitionBy("doc", "origin", "shift", "run")))
    return whole.filter(F.col("run_words") >= min_words).select("doc", "line").distinct()


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated runs cut from ``text``, and their number in ``removed_lines``.

    Order is by doc_id, then line.  A document whose lines all occurred before
    keeps an empty text.  Null and empty texts and repeated rows (same id and
    text) are returned as they are or alike.  A column ``removed_lines`` is replaced.
    """
    gone = repeated_lines(documents, min_words).groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("gone"))
    joined = documents.select(_document().alias("doc"), F.struct("*").alias("row")).join(gone, "doc", "left")
    before, after = F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array(F.lit(1 << 30)))

    def without(lines: Column) -> Column:
        kept = F.transform(
            F.arrays_zip(before.alias("a"), after.alias("b")),
            lambda gap: F.slice(lines, gap["a"] + 2, gap["b"] - gap["a"] - 1),
        )
        return F.array_join(F.flatten(kept), "\n")

    # The one-element array makes Spark split each text once, not once per gap.
    text = F.col("row.text")
    cut = F.when(F.col("gone").isNull(), text).otherwise(F.transform(F.array(F.split(text, "\n")), without)[0])
    columns = [(cut if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
