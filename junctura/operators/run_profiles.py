"""Compare runs by their junction reads: failed or contaminated runs, and the axes along which runs differ.

A run's profile holds ``ln(1 + reads per million)`` for every junction.  Only
junctions with reads have rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.operators.statistics import exact_median
from junctura.runtime import deal_out, materialize, sized_broadcast

JUNCTION_KEY = ["seqname", "start", "end"]
DEVIATIONS = 3.0


def junction_profiles(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(runs, profiles): every run's tissue and read total, and the values of runs with reads."""
    # Dealt out by junction, the values of many runs are summed where they lie.
    reads = deal_out(observations, JUNCTION_KEY).groupBy("sample_dir", "tissue", *JUNCTION_KEY).agg(F.max("unique_reads").alias("reads"))
    reads = materialize(reads)
    runs = materialize(reads.groupBy("sample_dir", "tissue").agg(F.sum("reads").alias("total")))
    value = F.log1p(F.lit(1_000_000.0) * F.col("reads") / F.col("total"))
    used = reads.filter("reads > 0").drop("tissue").join(sized_broadcast(runs.select("sample_dir", "total")), "sample_dir")
    return runs, materialize(used.select("sample_dir", *JUNCTION_KEY, value.alias("value")))


def centroid_distances(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every run with its nearest tissue, the distance to it and that to its own tissue.

    A tissue is the mean profile of its other runs; distance is 1 minus the
    cosine.  Dot products come from a join on the junction, so tissues that
    share no junction with a run give no row: their distance is 1, which
    decides only when a run shares junctions with no tissue at all.
    """
    label = F.lower(F.trim("tissue"))
    runs = runs.withColumn("tissue", label)
    usable = runs.filter("total > 0")
    labelled = sized_broadcast(usable.filter("tissue is not null").select("sample_dir", F.col("tissue").alias("other")))
    sums = materialize(profiles.join(labelled, "sample_dir").groupBy("other", *JUNCTION_KEY).agg(F.sum("value").alias("sum")))
    tissues = materialize(
        sums.groupBy("other").agg(F.sum(F.col("sum") * F.col("sum")).alias("square"))
        .join(labelled.groupBy("other").agg(F.count(F.lit(1)).alias("members")), "other")
    )
    lengths = profiles.groupBy("sample_dir").agg(F.sum(F.col("value") * F.col("value")).alias("length"))
    dots = profiles.join(sized_broadcast(sums), JUNCTION_KEY).groupBy("sample_dir", "other").agg(F.sum(F.col("value") * F.col("sum")).alias("dot"))

    pairs = dots.join(lengths, "sample_dir").join(tissues, "other").join(usable.select("sample_dir", "tissue"), "sample_dir")
    own = F.coalesce(F.col("tissue") == F.col("other"), F.lit(False))
    # The run itself is taken out of its tissue's sum.
    dot = F.col("dot") - F.when(own, F.col("length")).otherwise(0.0)
    square = F.col("square") - F.when(own, 2 * F.col("dot") - F.col("length")).otherwise(0.0)
    cosine = dot / F.sqrt(F.greatest(square * F.col("length"), F.lit(1e-300)))
    pairs = pairs.filter(~own | (F.col("members") > 1)).withColumn("distance", F.greatest(F.lit(0.0), 1 - cosine))
    found = pairs.groupBy("sample_dir").agg(
        # Rounding keeps equal distances equal, whatever order their sums were added in.
        F.min(F.struct(F.round("distance", 12).alias("rounded"), "other", "distance")).alias("best"),
        F.min(F.when(own, F.col("distance"))).alias("own"),
    )

    smallest = [(r["other"], r["members"]) for r in tissues.orderBy("other").limit(2).collect()] + [(None, 0)] * 2
    (first, members), (second, _) = smallest[:2]
    alone = F.coalesce((F.col("tissue") == F.lit(first)) & F.lit(members == 1), F.lit(False))
    apart = F.when(F.col("total") > 0, F.when(alone, F.lit(second)).otherwise(F.lit(first)))
    siblings = tissues.select(F.col("other").alias("tissue"), "members")
    rows = runs.join(found, "sample_dir", "left").join(siblings, "tissue", "left")
    nearest = F.coalesce("best.other", apart)
    return rows.select(
        "sample_dir", "tissue", nearest.alias("nearest_tissue"),
        F.when(nearest.isNotNull(), F.coalesce("best.distance", F.lit(1.0))).alias("distance"),
        F.when((F.col("total") > 0) & (F.col("members") > 1), F.coalesce("own", F.lit(1.0))).alias("own_distance"),
    )


def profile_outliers(observations: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Mark runs whose nearest tissue is unusually far away.

    Unusual means above the median distance of all runs by more than
    ``deviations`` times the median absolute deviation.  Runs without reads
    have no distance and are never marked.
    """
    found = materialize(centroid_distances(*junction_profiles(observations)))
    middle = exact_median(found, F.col("distance"))
    spread = exact_median(found, F.abs(F.col("distance") - F.lit(middle)))
    beyond = F.col("distance") - F.lit(middle) > F.lit(spread) * deviations
    return found.withColumn("outlier", F.coalesce(beyond, F.lit(False)))
