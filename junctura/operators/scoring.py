"""Junction and transcript scores.

Junction support is expressed relative to the gene: every intron row of a
protein-coding transcript gets its peak reads divided by the gene's mean
(over all introns and over coding introns), and both ratios are min-max
normalised within the gene.  A transcript is scored by its weakest
eligible junction.

Gene-level windows partition by ``gene_id``; the transcript-level windows
partition by ``(gene_id, transcript_id)``, which the gene partitioning
already satisfies, so scoring needs one exchange after the peak join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctura.functions import round_half_even, safe_ratio
from junctura.schemas import INTRON_COLUMNS, JUNCTION_SCORE_COLUMNS, SCORE_COLUMNS, TRANSCRIPT_SCORE_COLUMNS

JUNCTION_KEY = ["seqname", "start", "end"]
SCORE_DIGITS = 4


def gene_window() -> Window:
    """All intron rows of a gene."""
    return Window.partitionBy("gene_id")


def map_junctions(introns: DataFrame, peaks: DataFrame) -> DataFrame:
    """Attach peak reads and tissue to every catalog intron.

    A left join on the exact (seqname, start, end): unobserved introns get 0
    reads and a null tissue; peaks matching no intron are dropped.
    """
    p = peaks.select(*JUNCTION_KEY, F.col("unique_reads").alias("_reads"), F.col("tissue").alias("_tissue"))
    joined = introns.select(*INTRON_COLUMNS).join(p, JUNCTION_KEY, "left")
    return joined.select(
        *INTRON_COLUMNS,
        F.coalesce(F.col("_reads"), F.lit(0).cast("bigint")).alias("unique_reads"),
        F.col("_tissue").alias("tissue"),
    )


def map_junctions_position_only(introns: DataFrame, position_peaks: DataFrame) -> DataFrame:
    """Attach peaks keyed by (start, end) alone, used only where the winner's seqname matches.

    Where two chromosomes share coordinates, the weaker junction loses its
    reads (0 reads, null tissue).
    """
    p = position_peaks.select(
        F.col("seqname").alias("_peak_seqname"), "start", "end",
        F.col("unique_reads").alias("_reads"), F.col("tissue").alias("_tissue"),
    )
    joined = introns.select(*INTRON_COLUMNS).join(p, ["start", "end"], "left")
    hit = F.col("_peak_seqname") == F.col("seqname")
    return joined.select(
        *INTRON_COLUMNS,
        F.when(hit, F.col("_reads")).otherwise(F.lit(0).cast("bigint")).alias("unique_reads"),
        F.when(hit, F.col("_tissue")).alias("tissue"),
    )


def gene_mean_reads(mapped: DataFrame) -> DataFrame:
    """Per gene: mean reads over all intron rows and over coding (``full``) rows."""
    full = F.col("cds_coverage") == "full"
    return mapped.groupBy("gene_id").agg(
        round_half_even(F.avg("unique_reads"), SCORE_DIGITS).alias("gene_mean"),
        round_half_even(F.avg(F.when(full, F.col("unique_reads"))), SCORE_DIGITS).alias("gene_mean_cds"),
        F.count(F.lit(1)).alias("intron_rows"),
        F.count_if(full).alias("full_rows"),
    )


def _minmax(col: str, within: Window) -> F.Column:
    lo = F.min(col).over(within)
    hi = F.max(col).over(within)
    return F.when(hi > lo, (F.col(col) - lo) / (hi - lo))


def score_junctions(mapped: DataFrame, within: Window | None = None) -> DataFrame:
    """Gene means, ratios and min-max normalised ratios of every intron row.

    ``gene_mean`` counts every transcript-intron row of the gene (zeros
    included, a shared intron once per transcript); ``gene_mean_cds`` only
    ``full`` rows, null without any.  A ratio is null when its divisor is 0
    or null; a normalised ratio is null when the ratio is null or the gene's
    ratios are all equal.  The six values are rounded half to even to four
    decimals once all are computed.
    """
    within = within if within is not None else gene_window()
    full = F.col("cds_coverage") == "full"
    with_means = mapped.withColumn("gene_mean", F.avg("unique_reads").over(within)).withColumn(
        "gene_mean_cds", F.avg(F.when(full, F.col("unique_reads"))).over(within)
    )
    ratios = with_means.withColumn("RNA2sj", safe_ratio(F.col("unique_reads"), F.col("gene_mean"))).withColumn(
        "RNA2sj_cds", safe_ratio(F.col("unique_reads"), F.col("gene_mean_cds"))
    )
    normed = ratios.withColumn("norm_RNA2sj", _minmax("RNA2sj", within)).withColumn(
        "norm_RNA2sj_cds", _minmax("RNA2sj_cds", within)
    )
    rounded = normed.select(
        *[c for c in normed.columns if c not in SCORE_COLUMNS],
        *[round_half_even(F.col(c), SCORE_DIGITS).alias(c) for c in SCORE_COLUMNS],
    )
    extra = [c for c in rounded.columns if c not in JUNCTION_SCORE_COLUMNS]
    return rounded.select(*JUNCTION_SCORE_COLUMNS, *extra)


def eligible_junctions(scores: DataFrame, within: Window | None = None) -> DataFrame:
    """Flag the introns that may decide a transcript's score.

    Coding introns are eligible; when every intron of the transcript is
    non-coding, all are.  Read counts are never altered.
    """
    within = within if within is not None else Window.partitionBy("gene_id", "transcript_id")
    coding = F.col("cds_coverage") != "none"
    all_none = F.bool_and(F.col("cds_coverage") == "none").over(within)
    return scores.withColumn("eligible", coding | all_none)


def weakest_junction(scores: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """The full junction score row that decides each transcript's score.

    Among eligible introns, the fewest unique reads wins; ties go to the
    lowest start, then the lowest end, on both strands.
    """
    keys = partition or ["gene_id", "transcript_id"]
    within = Window.partitionBy(*keys)
    flagged = eligible_junctions(scores, within)
    order = Window.partitionBy(*keys).orderBy(
        F.col("eligible").desc(), F.col("unique_reads").asc(), F.col("start").asc(), F.col("end").asc()
    )
    chosen = flagged.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1)
    return chosen.drop("_rank", "eligible")


def transcript_scores(scores: DataFrame) -> DataFrame:
    """One row per spliced transcript: its identity, counts and weakest junction's scores."""
    return weakest_junction(scores).select(*TRANSCRIPT_SCORE_COLUMNS)
