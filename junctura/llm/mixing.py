"""Mixing document sources to target weights by systematic sampling.

Every source has a target number of words.  Each of its documents is expected
``target / source_size`` times; running totals of these expectations, shifted
by one random offset per source, cross an integer as often as the document is
taken.  Documents are laid out by size class first, so that short and long
ones are taken at the same rate and the words taken stay near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctura.operators.ordering import global_row_number, running_total
from junctura.runtime import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from ``source`` and ``source_size``.

    Sources sorted by code point (null last) weigh ``weights``, repeating, and
    share the sum of all sizes.  A target stops at ``max_repeats`` times its
    source's size; the excess is shared again by weight among the others.
    """
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()], "place")
    place = (F.col("place") - 1) % len(weights) + 1
    ranked = materialize(
        ranked.select(
            "source", "source_size", place.alias("place"),
            F.element_at(F.array(*map(F.lit, weights)), place.cast("int")).alias("weight"),
            (F.col("source_size") * max_repeats).alias("most"),
        )
    )
    # Capped sources only grow in number, so each pass settles at least one more or ends.
    capped, share = -1, 0.0
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(share)
        now = ranked.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("all"),
            F.count_if(full).alias("capped"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("weight"),
        ).first()
        if now["capped"] == capped or not now["weight"]:
            break
        capped, share = now["capped"], (now["all"] - now["taken"]) / now["weight"]
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(share))
    return ranked.select("source", "source_size", target.alias("target"))


def plan_mix(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 1
) -> DataFrame:
    """How often the mix takes each document of (``doc_id``, ``text``, ``source``).

    Returns doc_id, source, size (words), source_size, target and copies (0 to
    ``max_repeats``).  The same rows and seed give the same plan.  Rows that
    share doc_id and source count as one document of their joint size.  Empty
    documents are taken like others; sources without words have no target and
    are left out.  An empty table gives an empty plan.
    """
    units = materialize(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_repeats)
    targets = targets.withColumns({"key": F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))})
    spot = F.xxhash64(F.lit(seed), "doc_id")
    laid = (
        units.withColumns(
            {
                "key": F.struct(F.col("source").isNull(), F.coalesce("source", F.lit(""))),
                "size_class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
                "part": F.pmod(spot, F.lit(256)).cast("int"),
                "spot": spot,
                "one": F.lit(1),
            }
        )
    )
    laid = running_total(laid, ["key"], ("size_class", "part"), ["spot", "doc_id"], "one", "earlier")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor((F.col("earlier") + 1) * rate + offset) - F.floor(F.col("earlier") * rate + offset)
    return laid.join(targets.drop("source"), "key").select(
        "doc_id", "source", "size", "source_size", "target", crossed.alias("copies")
    )


def mix_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``documents`` as often as ``plan`` takes it, with its own columns."""
    taken = plan.filter("copies > 0").select("doc_id", "source", "copies")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
    repeated = documents.select(F.struct("*").alias("row")).join(taken, same)
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
