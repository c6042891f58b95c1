"""Predict a run's tissue from its junction reads, to flag mislabelled runs.

A run is a unit vector of damped read counts over its junctions, a tissue the
sum of its runs.  Runs are compared with tissues by cosine, through a join on
the junction; a run's own reads are first taken out of its tissue's sum, so
its label cannot vouch for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.runtime import deal_out, materialize, sized_broadcast

JUNCTION_KEY = ["seqname", "start", "end"]


def nearest_tissue(observations: DataFrame) -> DataFrame:
    """The most similar tissue of every run with reads.

    Columns: sample_dir, tissue (trimmed and in lower case), predicted_tissue,
    similarity, own_similarity (to the run's labelled tissue without the run)
    and agrees.  ``agrees`` is null for runs without a label or whose tissue
    has no other run.
    """
    tissue = F.lower(F.trim("tissue")).alias("tissue")
    # Dealt out by junction, the rows of a tissue's runs are summed where they lie.
    reads = deal_out(observations.filter("unique_reads > 0"), JUNCTION_KEY).groupBy("sample_dir", tissue, *JUNCTION_KEY)
    reads = materialize(reads.agg(F.log1p(F.max("unique_reads")).alias("weight")))
    lengths = reads.groupBy("sample_dir").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    lengths = sized_broadcast(materialize(lengths))
    profiles = reads.join(lengths, "sample_dir").withColumn("weight", F.col("weight") / F.col("length")).drop("length")

    sums = profiles.filter("tissue is not null").groupBy("tissue", *JUNCTION_KEY).agg(F.sum("weight").alias("sum"))
    sums = materialize(sums.withColumnRenamed("tissue", "other"))
    squares = sums.groupBy("other").agg(F.sum(F.col("sum") ** 2).alias("square"))
    runs = profiles.filter("tissue is not null").groupBy(F.col("tissue").alias("other")).agg(F.count_distinct("sample_dir").alias("runs"))

    shared = profiles.join(sized_broadcast(sums), JUNCTION_KEY).groupBy("sample_dir", "tissue", "other")
    shared = shared.agg(F.sum(F.col("weight") * F.col("sum")).alias("dot")).join(squares, "other").join(runs, "other")
    own = F.coalesce(F.col("tissue") == F.col("other"), F.lit(False))
    # Without the run itself (length 1), the sum's product with it falls by 1 and its square by 2 * dot - 1.
    dot = F.col("dot") - own.cast("int")
    square = F.col("square") - F.when(own, 2 * F.col("dot") - 1).otherwise(0)
    scored = shared.filter(~own | (F.col("runs") > 1)).withColumn("similarity", dot / F.sqrt(F.greatest(square, F.lit(1e-12))))
    best = scored.groupBy("sample_dir", "tissue").agg(
        F.max(F.struct("similarity", "other")).alias("best"),
        F.max(F.when(own, F.col("similarity"))).alias("own_similarity"),
    )
    return best.select(
        "sample_dir", "tissue", F.col("best.other").alias("predicted_tissue"), F.col("best.similarity").alias("similarity"),
        "own_similarity", F.when(F.col("own_similarity").isNotNull(), F.col("best.other") == F.col("tissue")).alias("agrees"),
    )
