"""What single runs add: junctions that further runs reveal, and scores that hang on one run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctura.operators import scoring as sc
from junctura.runtime import materialize, sized_broadcast

JUNCTION_KEY = ["seqname", "start", "end"]
_COMPARED = ["unique_reads", "RNA2sj", "RNA2sj_cds"]


def junction_discovery(observations: DataFrame) -> DataFrame:
    """Mean number of distinct junctions that any 1, 2, ... runs of a tissue find, over every choice of runs.

    A junction found by c of N runs is missed by a share C(N-c, k) / C(N, k)
    of the choices of k runs, so the number of junctions per c is enough.
    """
    found = F.max(F.when(F.col("unique_reads") > 0, 1).otherwise(0))
    seen = materialize(observations.groupBy("tissue", "sample_dir", *JUNCTION_KEY).agg(found.alias("found")))
    runs = seen.select("tissue", "sample_dir").distinct().groupBy("tissue").agg(F.count(F.lit(1)).alias("all_runs"))
    holders = seen.groupBy("tissue", *JUNCTION_KEY).agg(F.sum("found").alias("holders"))
    spread = holders.groupBy("tissue", "holders").agg(F.count(F.lit(1)).alias("junctions"))
    runs = runs.withColumnRenamed("tissue", "label")
    rows = spread.join(sized_broadcast(runs), F.col("tissue").eqNullSafe(F.col("label")))

    def curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict = {}
            for tissue, holders, junctions, n in zip(*(c.to_pylist() for c in batch.columns)):
                k = np.arange(1, n + 1)
                missed = np.cumprod(np.maximum(n - holders - k + 1, 0) / (n - k + 1))
                sums[tissue] = sums.get(tissue, 0) + junctions * (1 - missed)
            for tissue, curve in sums.items():
                columns = [pa.array([tissue] * len(curve), pa.string()), pa.array(np.arange(1, len(curve) + 1)), pa.array(curve)]
                yield pa.RecordBatch.from_arrays(columns, ["tissue", "runs", "junctions"])

    parts = rows.select("tissue", "holders", "junctions", "all_runs").mapInArrow(curves, "tissue string, runs long, junctions double")
    return parts.groupBy("tissue", "runs").agg(F.sum("junctions").alias("junctions"))


def single_run_dependence(introns: DataFrame, observations: DataFrame) -> DataFrame:
    """Transcript scores that change when one run is left out, with both values.

    Leaving a run out matters only where it alone holds a junction's peak, so
    each gene is scored again once for every run that does so in one of its
    introns, and for no other run.
    """
    positions = materialize(introns.select(*JUNCTION_KEY).distinct())
    seen = observations.join(sized_broadcast(positions), JUNCTION_KEY, "left_semi")
    best = seen.groupBy(*JUNCTION_KEY, "sample_dir").agg(F.max("unique_reads").alias("reads"))
    order = Window.partitionBy(*JUNCTION_KEY).orderBy(F.desc("reads"), "sample_dir")
    first_two = best.withColumn("place", F.row_number().over(order)).filter("place <= 2")
    second = F.coalesce(F.max(F.when(F.col("place") == 2, F.col("reads"))), F.lit(0))
    peaks = materialize(first_two.groupBy(*JUNCTION_KEY).agg(
        F.max("reads").alias("unique_reads"), second.alias("without"),
        F.max(F.when(F.col("place") == 1, F.col("sample_dir"))).alias("sample_dir"),
        F.lit(None).cast("string").alias("tissue"),
    ))
    mapped = materialize(sc.map_junctions(introns, peaks))
    held = peaks.filter(F.col("unique_reads") > F.col("without")).select(*JUNCTION_KEY, "sample_dir", "without")
    affected = introns.join(held, JUNCTION_KEY).select("gene_id", "sample_dir").distinct()
    again = mapped.join(affected, "gene_id").join(held, [*JUNCTION_KEY, "sample_dir"], "left")
    again = again.withColumn("unique_reads", F.coalesce("without", "unique_reads")).drop("without")
    scores = sc.score_junctions(again, Window.partitionBy("sample_dir", "gene_id"))
    key = ["gene_id", "transcript_id"]
    without = sc.weakest_junction(scores, ["sample_dir", *key]).select("sample_dir", *key, *[F.col(c).alias(f"without_{c}") for c in _COMPARED])
    pairs = without.join(sc.weakest_junction(sc.score_junctions(mapped)).select(*key, *_COMPARED), key)
    same = [F.col(c).eqNullSafe(F.col(f"without_{c}")) for c in _COMPARED]
    return pairs.filter(~(same[0] & same[1] & same[2])).select("sample_dir", *key, *_COMPARED, *[f"without_{c}" for c in _COMPARED])
