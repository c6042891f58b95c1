"""Which junctions a tissue uses differently from the others, among junctions that compete.

Junctions compete when they share splice sites.  A run's usage of a junction
is its share of the run's reads in the cluster.  Only junctions with reads
have rows; the runs that leave a junction unused form one block of ties at
zero, which the rank formulas add as a number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from junctura.operators.components import junction_clusters
from junctura.operators.statistics import benjamini_hochberg
from junctura.runtime import materialize, sized_broadcast

JUNCTION_KEY = ["seqname", "start", "end"]
LEAST_RUNS = 3


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value lies at least as far from 0 as ``z``."""
    return pd.Series(np.array([math.erfc(abs(x) / math.sqrt(2)) for x in z], float))


def cluster_usage(observations: DataFrame) -> DataFrame:
    """Each run's share of reads per junction, within clusters of two junctions or more; unused junctions have no row."""
    reads = observations.groupBy("sample_dir", "tissue", *JUNCTION_KEY).agg(F.max("unique_reads").alias("reads"))
    reads = materialize(reads.filter("reads > 0"))
    clusters = junction_clusters(reads.select(*JUNCTION_KEY)).filter("cluster_size > 1")
    clusters = materialize(clusters.select(*JUNCTION_KEY, F.struct("seqname", "cluster_start", "cluster_end").alias("cluster")))
    total = F.sum("reads").over(Window.partitionBy("cluster", "sample_dir"))
    return reads.join(sized_broadcast(clusters), JUNCTION_KEY).withColumn("usage", F.col("reads") / total)


def rank_test(rank_sum: Column, runs: Column, others: Column, ties: Column) -> Column:
    """Two-sided p-value of the Mann-Whitney test by its normal approximation.

    ``ties`` is the sum of t^3 - t over groups of t equal values.  Without any
    difference between values the result is 1.
    """
    n = runs + others
    centred = rank_sum - runs * (n + 1) / 2
    spread = runs * others / 12 * (n + 1 - ties / (n * (n - 1)))
    return F.when((ties < n * n * n - n) & (spread > 0), _two_sided(centred / F.sqrt(F.greatest(spread, F.lit(1e-300))))).otherwise(1.0)


def differential_usage(observations: DataFrame, least_runs: int = LEAST_RUNS) -> DataFrame:
    """Compare every tissue's usage of every competing junction with that of all other runs.

    A row per junction and tissue with at least ``least_runs`` runs on either
    side that have reads in the cluster: mean usages, the p-value of a rank
    test and the q-value over all rows.  Runs without a tissue label count
    among the others only.
    """
    usage = materialize(cluster_usage(observations))
    runs = usage.groupBy("cluster", "tissue", "sample_dir").count().groupBy("cluster", "tissue").agg(F.count(F.lit(1)).cast("double").alias("runs"))
    runs = runs.withColumn("others", F.sum("runs").over(Window.partitionBy("cluster")) - F.col("runs"))
    compared = runs.filter((F.col("runs") >= least_runs) & (F.col("others") >= least_runs) & F.col("tissue").isNotNull())

    # Equal usages are counted first, so a junction's window holds distinct values only.
    values = usage.groupBy("cluster", *JUNCTION_KEY, "usage", "tissue").agg(F.count(F.lit(1)).cast("double").alias("n"))
    tied = F.sum("n").over(Window.partitionBy(*JUNCTION_KEY, "usage"))
    upto = F.sum("n").over(Window.partitionBy(*JUNCTION_KEY).orderBy("usage"))
    values = values.withColumns({"tied": tied, "rank": upto - (tied - 1) / 2})
    per_tissue = values.groupBy("cluster", *JUNCTION_KEY, "tissue").agg(
        F.sum("n").alias("used"),
        F.sum(F.col("n") * F.col("rank")).alias("ranks"),
        F.sum(F.col("n") * F.col("usage")).alias("usage"),
        F.sum(F.col("n") * (F.col("tied") * F.col("tied") - 1)).alias("ties"),
    )
    per_tissue = materialize(per_tissue)
    overall = per_tissue.groupBy("cluster", *JUNCTION_KEY).agg(
        F.sum("used").alias("all_used"), F.sum("usage").alias("all_usage"), F.sum("ties").alias("used_ties")
    )
    rows = overall.join(compared, "cluster").join(per_tissue.drop("cluster", "ties"), [*JUNCTION_KEY, "tissue"], "left")
    rows = rows.fillna(0.0, ["used", "ranks", "usage"])

    unused = F.col("runs") + F.col("others") - F.col("all_used")
    ranks = F.col("ranks") + F.col("used") * unused + (F.col("runs") - F.col("used")) * (unused + 1) / 2
    ties = F.col("used_ties") + unused * unused * unused - unused
    tested = rows.select(
        *JUNCTION_KEY, "tissue", F.col("runs").cast("bigint").alias("runs"), F.col("others").cast("bigint").alias("other_runs"),
        (F.col("usage") / F.col("runs")).alias("mean_usage"),
        (F.greatest(F.lit(0.0), F.col("all_usage") - F.col("usage")) / F.col("others")).alias("other_mean_usage"),
        rank_test(ranks, F.col("runs"), F.col("others"), ties).alias("p_value"),
    )
    return benjamini_hochberg(tested, "p_value", [*JUNCTION_KEY, "tissue"])
