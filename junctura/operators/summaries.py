"""Summaries of junction support: per tissue, per junction, per gene and per run.

All are aggregations that combine map-side; exact distinct counts use
Spark's distinct aggregation, and the dashboard variants use HyperLogLog++
(``approx_count_distinct``) and Greenwald-Khanna quantile sketches
(``percentile_approx``), which merge partial sketches instead of sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctura.functions import round_half_even
from junctura.sources.junctions import run_totals

JUNCTION_KEY = ["seqname", "start", "end"]

# Relative standard deviation asked of the distinct-count sketch; the
# dashboard tolerates 5% error, so 1% keeps estimates well inside it.
APPROX_DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _key() -> F.Column:
    return F.struct(*JUNCTION_KEY)


def distinct_junctions_per_tissue(observations: DataFrame) -> DataFrame:
    """Exact runs, distinct junctions and read total per tissue over rows with reads."""
    expressed = observations.filter(F.col("unique_reads") > 0)
    # Two distinct counts in one aggregate would copy every row; apart, each combines rows before its shuffle.
    runs = expressed.select("tissue", "sample_dir").distinct().groupBy("tissue").agg(F.count("sample_dir").alias("runs"))
    junctions = expressed.groupBy("tissue", *JUNCTION_KEY).agg(F.sum("unique_reads").alias("reads")).groupBy("tissue").agg(
        F.count(F.lit(1)).alias("distinct_junctions"), F.sum("reads").alias("unique_reads_total")
    )
    same = F.col("tissue").eqNullSafe(F.col("_tissue"))
    return junctions.join(runs.withColumnRenamed("tissue", "_tissue"), same).select(
        "tissue", "runs", "distinct_junctions", "unique_reads_total"
    )


def approx_distinct_junctions_per_tissue(observations: DataFrame) -> DataFrame:
    """Estimated distinct junctions per tissue (HyperLogLog++), exact run counts."""
    expressed = observations.filter(F.col("unique_reads") > 0)
    return expressed.groupBy("tissue").agg(
        F.count_distinct("sample_dir").alias("runs"),
        F.approx_count_distinct(_key(), APPROX_DISTINCT_RSD).cast("double").alias("distinct_junctions"),
    )


def approx_gene_read_quantiles(mapped: DataFrame) -> DataFrame:
    """Per gene: row count and sketched median and 90th percentile of unique reads."""
    return mapped.groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("unique_reads", 0.5, QUANTILE_ACCURACY).cast("bigint").alias("p50"),
        F.percentile_approx("unique_reads", 0.9, QUANTILE_ACCURACY).cast("bigint").alias("p90"),
    )


def junction_motif_summary(current: DataFrame) -> DataFrame:
    """Rows, distinct junctions and read totals per (intron_motif, annotated)."""
    return current.groupBy("intron_motif", "annotated").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*JUNCTION_KEY).alias("junctions"),
        F.sum("unique_reads").alias("unique_reads_total"),
        F.sum("multimapping_reads").alias("multimapping_reads_total"),
    )


def multimapping_heavy_junctions(current: DataFrame) -> DataFrame:
    """Junctions whose multi-mapping reads exceed their unique reads, summed over runs."""
    return multimapping_heavy_totals(run_totals(current))


def multimapping_heavy_totals(totals: DataFrame) -> DataFrame:
    """``multimapping_heavy_junctions`` from one row per run and junction; partial sums combine before the shuffle."""
    per = totals.groupBy(*JUNCTION_KEY).agg(
        F.sum("unique_reads").alias("total_unique_reads"),
        F.sum("multimapping_reads").alias("total_multimapping_reads"),
        F.count_if("any_reads").alias("samples"),
        F.max("annotated").alias("annotated"),
    )
    return per.filter(F.col("total_multimapping_reads") > F.col("total_unique_reads"))


def junction_sample_support(current_labelled: DataFrame) -> DataFrame:
    """Runs, tissues, read totals and peak per junction over all current rows."""
    # Sums per run, then per tissue, keep every step a plain aggregate; two distinct counts would copy the rows.
    totals = [F.sum(c).alias(c) for c in ("unique", "multimapping")] + [F.max(c).alias(c) for c in ("peak", "annotated")]
    rows = current_labelled.select(
        *JUNCTION_KEY, "sample_dir", "tissue", F.col("unique_reads").alias("unique"),
        F.col("multimapping_reads").alias("multimapping"), F.col("unique_reads").alias("peak"),
        F.when(F.col("annotated") == 1, 1).otherwise(0).alias("annotated"),
    )
    by_run = rows.groupBy(*JUNCTION_KEY, "tissue", "sample_dir").agg(*totals)
    by_tissue = by_run.groupBy(*JUNCTION_KEY, "tissue").agg(F.count_if(F.col("peak") > 0).alias("samples"), *totals)
    return by_tissue.groupBy(*JUNCTION_KEY).agg(
        F.sum("samples").alias("samples"),
        F.count_if((F.col("samples") > 0) & F.col("tissue").isNotNull()).alias("tissues"),
        F.sum("unique").alias("total_unique_reads"),
        F.sum("multimapping").alias("total_multimapping_reads"),
        F.max("peak").alias("max_unique_reads"),
        F.max("annotated").cast("int").alias("annotated"),
    )


def novel_junctions(current: DataFrame, annotated_positions: DataFrame) -> DataFrame:
    """Junctions only ever reported unannotated and absent from the annotation's introns."""
    per = current.groupBy(*JUNCTION_KEY).agg(
        F.max("annotated").alias("_any_annotated"),
        F.count_distinct(F.when(F.col("unique_reads") > 0, F.col("sample_dir"))).alias("samples"),
        F.max("unique_reads").alias("max_unique_reads"),
        F.sum("unique_reads").alias("total_unique_reads"),
    )
    unannotated = per.filter(F.col("_any_annotated") == 0).drop("_any_annotated")
    return unannotated.join(annotated_positions, JUNCTION_KEY, "left_anti")


def top_junctions_per_tissue(tissue_peaks: DataFrame, k: int = 10) -> DataFrame:
    """Junctions of each tissue ranked by peak reads; ties at the boundary all kept.

    ``rank() <= k`` lets Spark insert a partial per-partition group limit
    before the exchange, so each map task ships at most its own top rows of
    each tissue.
    """
    order = Window.partitionBy("tissue").orderBy(F.col("unique_reads").desc())
    ranked = tissue_peaks.filter(F.col("unique_reads").isNotNull()).withColumn("rank", F.rank().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "tissue", *JUNCTION_KEY, "unique_reads", F.col("rank").cast("int").alias("rank")
    )


def unobserved_coding_introns(mapped: DataFrame) -> DataFrame:
    """Coding introns with no unique read in any run, with the gene's transcripts containing them."""
    unobserved = mapped.filter((F.col("cds_coverage") == "full") & (F.col("unique_reads") == 0))
    return unobserved.groupBy(*JUNCTION_KEY, "gene_id").agg(
        F.count_distinct("transcript_id").alias("transcripts")
    )


def gene_support_summary(scores: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Per gene: transcripts, distinct and observed introns, means and weakest coding score."""
    observed = F.when(F.col("unique_reads") > 0, _key())
    per_gene = scores.groupBy("gene_id").agg(
        F.min("gene_name").alias("gene_name"),
        F.count_distinct("transcript_id").alias("transcripts"),
        F.count_distinct(_key()).alias("distinct_introns"),
        F.count_distinct(observed).alias("observed_introns"),
        F.min("gene_mean").alias("gene_mean"),
        F.min("gene_mean_cds").alias("gene_mean_cds"),
    )
    weakest = transcripts.groupBy("gene_id").agg(F.min("norm_RNA2sj_cds").alias("min_norm_RNA2sj_cds"))
    return per_gene.join(weakest, "gene_id", "left").select(
        "gene_id", "gene_name", "transcripts", "distinct_introns", "observed_introns",
        "gene_mean", "gene_mean_cds", "min_norm_RNA2sj_cds",
    )


def low_support_transcripts(transcripts: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Transcripts whose weakest coding junction is below ``threshold`` of the coding mean."""
    return transcripts.filter(F.col("RNA2sj_cds").isNotNull() & (F.col("RNA2sj_cds") < F.lit(threshold)))


def for_each_tissue(df: DataFrame, tissues: list[str]) -> DataFrame:
    """One copy of every row per tissue, with the tissue in column ``tissue``.

    ``tissues`` is the short list of distinct tissue labels (a handful to a
    few hundred), so each row grows by a bounded factor, in place, without
    a join.
    """
    return df.withColumn("tissue", F.explode(F.array(*[F.lit(t) for t in tissues])))


def distinct_tissues(observations: DataFrame) -> list[str]:
    """The distinct tissue labels of an observation table, sorted."""
    rows = observations.select("tissue").filter(F.col("tissue").isNotNull()).distinct().orderBy("tissue").collect()
    return [r["tissue"] for r in rows]


def gene_tissue_mean_reads(introns: DataFrame, tissue_peaks: DataFrame, tissues: list[str]) -> DataFrame:
    """Mean junction support of each gene in each tissue; unobserved introns count as 0.

    A mean over all intron rows is the sum over observed rows divided by
    the gene's row count, so only observed (intron, tissue) pairs are
    joined; every gene is then paired with every tissue once, from the
    gene totals, for the rows with nothing observed.
    """
    full = F.col("cds_coverage") == "full"
    rows = introns.groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(full).alias("_full_rows")
    )
    peaks = tissue_peaks.filter(F.col("tissue").isNotNull()).select(*JUNCTION_KEY, "tissue", "unique_reads")
    observed = introns.select("gene_id", *JUNCTION_KEY, "cds_coverage").join(peaks, JUNCTION_KEY)
    sums = observed.groupBy("gene_id", "tissue").agg(
        F.sum("unique_reads").alias("_sum"),
        F.sum(F.when(full, F.col("unique_reads"))).alias("_sum_full"),
        F.count_if(F.col("unique_reads") > 0).alias("observed_rows"),
    )
    joined = for_each_tissue(rows, tissues).join(sums, ["gene_id", "tissue"], "left")
    gene_mean = F.coalesce(F.col("_sum"), F.lit(0)) / F.col("_rows")
    gene_mean_cds = F.when(F.col("_full_rows") > 0, F.coalesce(F.col("_sum_full"), F.lit(0)) / F.col("_full_rows"))
    return joined.select(
        "gene_id",
        "tissue",
        round_half_even(gene_mean.cast("double"), 4).alias("gene_mean"),
        round_half_even(gene_mean_cds.cast("double"), 4).alias("gene_mean_cds"),
        F.coalesce(F.col("observed_rows"), F.lit(0)).cast("bigint").alias("observed_rows"),
    )
