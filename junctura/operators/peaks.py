"""Junction peaks: the best unique-read support seen for each junction.

A peak is a maximum, not a sum, so repeated rows and run order never
change it.  The tissue peak table (one row per junction and tissue) is
computed first with a hash aggregate that combines map-side, collapsing the
large observation table to at most one row per junction and tissue before
any exchange; the junction peak table is then reduced from it.  A hot
junction or tissue therefore never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JUNCTION_KEY = ["seqname", "start", "end"]


def peak_per_junction_tissue(observations: DataFrame) -> DataFrame:
    """Highest unique reads per (seqname, start, end, tissue); tissues compared exactly."""
    return observations.groupBy(*JUNCTION_KEY, "tissue").agg(F.max("unique_reads").alias("unique_reads"))


def _best(reads: str, *tie_breaks: str) -> F.Column:
    """Smallest struct ordering most reads first, then each tie-break ascending, nulls last."""
    parts = [F.negative(F.col(reads)).alias("neg_reads")]
    for i, col in enumerate(tie_breaks):
        parts.append(F.col(col).isNull().alias(f"null_{i}"))
        parts.append(F.col(col).alias(col))
    return F.min(F.struct(*parts))


def peak_per_junction(observations: DataFrame, tissue_peaks: DataFrame | None = None) -> DataFrame:
    """Highest unique reads per (seqname, start, end) and the smallest tissue reaching it.

    Pass the tissue peak table when it is already computed; it holds the
    same maxima per tissue, so the reduction starts from far fewer rows.
    """
    source = tissue_peaks if tissue_peaks is not None else peak_per_junction_tissue(observations)
    best = source.filter(F.col("unique_reads").isNotNull()).groupBy(*JUNCTION_KEY).agg(
        _best("unique_reads", "tissue").alias("b")
    )
    return best.select(
        *JUNCTION_KEY,
        F.negative(F.col("b.neg_reads")).alias("unique_reads"),
        F.col("b.tissue").alias("tissue"),
    )


def peak_per_junction_position_only(observations: DataFrame, tissue_peaks: DataFrame | None = None) -> DataFrame:
    """Peaks keyed by (start, end) alone: junctions of different chromosomes compete.

    The winner's tissue and seqname are the smallest among observations
    reaching the maximum, tissue first.
    """
    source = tissue_peaks if tissue_peaks is not None else peak_per_junction_tissue(observations)
    best = source.filter(F.col("unique_reads").isNotNull()).groupBy("start", "end").agg(
        _best("unique_reads", "tissue", "seqname").alias("b")
    )
    return best.select(
        "start",
        "end",
        F.col("b.seqname").alias("seqname"),
        F.negative(F.col("b.neg_reads")).alias("unique_reads"),
        F.col("b.tissue").alias("tissue"),
    )


def peaks_from_labelled(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(junction peaks, tissue peaks) of a hand-labelled file.

    Rows without a read count are ignored.  The junction peak's tissue is the
    smallest non-null tissue reaching the maximum, null only when all such
    rows have no tissue.
    """
    counted = observations.filter(F.col("unique_reads").isNotNull())
    tissue_peaks = peak_per_junction_tissue(counted)
    return peak_per_junction(counted, tissue_peaks), tissue_peaks
