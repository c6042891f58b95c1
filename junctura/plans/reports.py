"""Report and validation jobs over a folder of input tables.

Each job reads the tables it needs from ``tables_dir``; jobs that must
publish a table (quarantines) write it below ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from junctura.functions import round_half_even
from junctura.operators import catalog as cat
from junctura.operators import components
from junctura.operators import peaks as pk
from junctura.operators import quality as qa
from junctura.operators import scoring as sc
from junctura.operators import splicing
from junctura.operators import summaries as sm
from junctura.operators import tissue_model
from junctura.plans import inputs, jobs
from junctura.runtime import fresh_dir, materialize, sized_broadcast
from junctura.sources import junctions as jn
from junctura.sources.tables import write_tsv

JUNCTION_KEY = ["seqname", "start", "end"]


def _sj(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.sj_records(spark, tables_dir)


def _sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.sample_sheet(spark, tables_dir)


def _observations(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    return jn.sample_observations(_sj(spark, tables_dir), _sheet(spark, tables_dir), distinct=distinct)


# --------------------------------------------------------------------------- junction files


def sample_junction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run deliveries and figures of the latest delivery, with the run's tissue."""
    return qa.sample_junction_stats(_sj(spark, tables_dir), _sheet(spark, tables_dir))


def junction_file_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Problem counts per run; unusable rows are written to a quarantine table."""
    sj = _sj(spark, tables_dir)
    write_tsv(qa.junction_quarantine(sj), f"{out_dir or fresh_dir(spark, 'validation')}/junction_quarantine")
    return qa.junction_file_validation(sj, _sheet(spark, tables_dir))


def sheet_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample sheet problems that break tissue labelling."""
    return qa.sheet_consistency(_sheet(spark, tables_dir), _sj(spark, tables_dir))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junction count changes between each re-delivered run's previous and latest file."""
    return qa.redelivery_changes(_sj(spark, tables_dir))


def junction_motif_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, junctions and reads per splice motif and annotation status."""
    return sm.junction_motif_summary(jn.current_rows(_sj(spark, tables_dir)))


def multimapping_heavy_junctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junctions supported mostly by multi-mapping reads."""
    return sm.multimapping_heavy_totals(jn.current_run_totals(_sj(spark, tables_dir)))


def junction_sample_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, tissues and read totals of every junction seen in any run."""
    sj, sheet = _sj(spark, tables_dir), _sheet(spark, tables_dir)
    latest = materialize(jn.latest_deliveries(sj))
    jn.require_known_runs(sj, sheet, latest)
    return sm.junction_sample_support(jn.label_runs(jn.current_rows(sj, latest=latest), sheet))


def novel_junctions(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Aligner junctions outside the annotation, with their support."""
    introns = sized_broadcast(materialize(jobs.derive_introns(spark, tables_dir, release).select(*JUNCTION_KEY).distinct()))
    return sm.novel_junctions(jn.current_rows(_sj(spark, tables_dir), without=introns), introns)


def novel_junction_genes(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Each novel junction's annotated splice sites and the genes it belongs to."""
    features = jobs.features(spark, tables_dir, release)
    introns = materialize(cat.derive_introns(features))
    positions = sized_broadcast(introns.select(*JUNCTION_KEY).distinct())
    novel = materialize(sm.novel_junctions(jn.current_rows(_sj(spark, tables_dir), without=positions), positions))
    return splicing.novel_junction_genes(novel, introns, features.filter("type = 'exon'"))


def splice_site_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each junction's share of the peak reads at its two splice sites, per tissue."""
    return splicing.splice_site_usage(pk.peak_per_junction_tissue(_observations(spark, tables_dir, distinct=False)))


def exon_skipping_events(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """How often each tissue includes or skips each annotated exon."""
    exons = jobs.select_features(spark, tables_dir, release).filter("type = 'exon'")
    return splicing.exon_skipping_events(exons, _observations(spark, tables_dir))


def labelled_tissue_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tissue labels of the labelled file that differ only by case or spaces, or are missing."""
    return qa.labelled_tissue_variants(inputs.labelled_junctions(spark, tables_dir))


# --------------------------------------------------------------------------- tissues


def distinct_junctions_per_tissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct junctions and runs per tissue."""
    observations = jn.sample_observations(_sj(spark, tables_dir), _sheet(spark, tables_dir), totals=True)
    return sm.distinct_junctions_per_tissue(observations)


def approx_distinct_junctions_per_tissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct junctions per tissue, exact runs."""
    return sm.approx_distinct_junctions_per_tissue(_observations(spark, tables_dir, distinct=False))


def top_junctions_per_tissue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most strongly supported junctions of each tissue, ties kept."""
    tissue_peaks = pk.peak_per_junction_tissue(_observations(spark, tables_dir, distinct=False))
    return sm.top_junctions_per_tissue(tissue_peaks, k)


def gene_tissue_mean_reads(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Mean junction support of each protein-coding gene in each tissue."""
    observations = _observations(spark, tables_dir, distinct=False)
    # Read twice (tissue list, then the join), so computed once.
    tissue_peaks = materialize(pk.peak_per_junction_tissue(observations))
    introns = jobs._introns(spark, tables_dir, release)
    return sm.gene_tissue_mean_reads(introns, tissue_peaks, sm.distinct_tissues(tissue_peaks))


def transcript_scores_per_tissue(
    spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE
) -> DataFrame:
    """Every spliced transcript scored separately in each tissue from that tissue's peaks."""
    tissue_peaks = materialize(pk.peak_per_junction_tissue(_observations(spark, tables_dir, distinct=False)))
    return _scores_per_tissue(jobs._introns(spark, tables_dir, release), tissue_peaks)


def _scores_per_tissue(introns: DataFrame, tissue_peaks: DataFrame) -> DataFrame:
    """Weakest junction of every transcript and tissue.

    Intron rows are repeated once per tissue (a short, bounded list), take
    that tissue's peak reads or 0, and are scored with windows partitioned
    by (gene, tissue).
    """
    per_tissue = sm.for_each_tissue(introns, sm.distinct_tissues(tissue_peaks))
    peaks = tissue_peaks.select(*JUNCTION_KEY, "tissue", F.col("unique_reads").alias("_reads"))
    mapped = per_tissue.join(peaks, [*JUNCTION_KEY, "tissue"], "left").withColumn(
        "unique_reads", F.coalesce(F.col("_reads"), F.lit(0).cast("bigint"))
    ).drop("_reads")
    scores = sc.score_junctions(mapped, Window.partitionBy("gene_id", "tissue"))
    chosen = sc.weakest_junction(scores, ["gene_id", "transcript_id", "tissue"])
    return chosen.select(
        "seqname", "gene_id", "gene_name", "gene_type", "transcript_id", "nexons", "ncds", "unique_reads",
        "tissue", "gene_mean", "gene_mean_cds", "RNA2sj", "RNA2sj_cds", "norm_RNA2sj", "norm_RNA2sj_cds",
        "start", "end", "intron_number",
    )


# --------------------------------------------------------------------------- genes and transcripts


def approx_gene_read_quantiles(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Sketched median and 90th percentile of junction support per gene."""
    return sm.approx_gene_read_quantiles(jobs.map_junctions(spark, tables_dir, release))


def unobserved_coding_introns(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Coding introns that no run supports with a unique read."""
    return sm.unobserved_coding_introns(jobs.map_junctions(spark, tables_dir, release))


def _scored(spark: SparkSession, tables_dir: str, release: str) -> dict[str, DataFrame]:
    introns = jobs._introns(spark, tables_dir, release)
    peaks = pk.peak_per_junction(jobs._peak_observations(spark, tables_dir))
    scores = materialize(sc.score_junctions(sc.map_junctions(introns, jobs.catalog_positions_filter(peaks, introns))))
    return {"junction_scores": scores, "transcript_scores": sc.transcript_scores(scores)}


def gene_support_summary(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Introns, observed introns, means and weakest transcript score per gene."""
    return sm.gene_support_summary(*_scored(spark, tables_dir, release).values())


def low_support_transcripts(
    spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE, threshold: float = 0.25
) -> DataFrame:
    """Transcripts whose weakest coding junction is poorly supported relative to the coding mean."""
    return sm.low_support_transcripts(_scored(spark, tables_dir, release)["transcript_scores"], threshold)


def run_summary(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """One row of run statistics, each figure a Spark aggregate joined on a one-row key."""
    features = jobs.features(spark, tables_dir, release)
    exons = materialize(jobs.exons_of(features, release))
    introns = materialize(cat.catalog_introns_from_exons(exons))
    observations = _observations(spark, tables_dir)
    # Repeated rows change no maximum, so only the counts need them removed.
    tissue_peaks = materialize(pk.peak_per_junction_tissue(_observations(spark, tables_dir, distinct=False)))
    junction_peaks = pk.peak_per_junction(None, tissue_peaks)
    scores = materialize(sc.score_junctions(sc.map_junctions(introns, junction_peaks)))
    transcripts = sc.transcript_scores(scores)
    parts = [
        features.agg(F.count(F.lit(1)).alias("features")),
        exons.agg(F.count(F.lit(1)).alias("catalog_exons")),
        introns.agg(F.count(F.lit(1)).alias("catalog_introns")),
        observations.agg(F.count_distinct("sample_dir").alias("samples"), F.count(F.lit(1)).alias("observations")),
        junction_peaks.agg(
            F.count(F.lit(1)).alias("junction_peaks"),
            round_half_even(F.avg("unique_reads"), 3).alias("mean_peak_reads"),
        ),
        tissue_peaks.agg(
            F.count(F.lit(1)).alias("tissue_peaks"),
            round_half_even(F.avg("unique_reads"), 3).alias("mean_tissue_peak_reads"),
        ),
        scores.agg(F.count(F.lit(1)).alias("junction_scores")),
        transcripts.agg(F.count(F.lit(1)).alias("transcript_scores")),
    ]
    row = parts[0].withColumn("_one", F.lit(1))
    for part in parts[1:]:
        row = row.join(part.withColumn("_one", F.lit(1)), "_one")
    return row.select(
        "features", "catalog_exons", "catalog_introns", "samples", "observations", "junction_peaks",
        "mean_peak_reads", "tissue_peaks", "mean_tissue_peak_reads", "junction_scores", "transcript_scores",
    )


# --------------------------------------------------------------------------- annotation


def release_intron_diff(
    spark: SparkSession, tables_dir: str, left: str = jobs.DEFAULT_RELEASE, right: str = jobs.DEFAULT_REFSEQ_RELEASE
) -> DataFrame:
    """Intron positions present in exactly one of two releases."""
    tagged = None
    for release in (left, right):
        positions = jobs.derive_introns(spark, tables_dir, release).select(*JUNCTION_KEY).withColumn(
            "only_in", F.lit(release)
        )
        tagged = positions if tagged is None else tagged.unionByName(positions)
    per = tagged.groupBy(*JUNCTION_KEY).agg(
        F.count_distinct("only_in").alias("_releases"), F.min("only_in").alias("only_in")
    )
    return per.filter(F.col("_releases") == 1).select(*JUNCTION_KEY, "only_in")


def annotation_validation(
    spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """Lines per problem kind of a release; unusable feature lines go to a quarantine table."""
    lines = inputs.gff_lines(spark, tables_dir)
    write_tsv(
        qa.annotation_quarantine(lines, release),
        f"{out_dir or fresh_dir(spark, 'validation')}/{release}/annotation_quarantine",
    )
    return qa.annotation_validation(lines, release)


# --------------------------------------------------------------------------- structure


def junction_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed junctions grouped into clusters that share a splice site."""
    peaks = pk.peak_per_junction(jobs._peak_observations(spark, tables_dir))
    return components.junction_clusters(peaks.filter(F.col("unique_reads") > 0))


def gene_locus_groups(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Genes grouped into loci of overlapping spans on one chromosome and strand."""
    return components.gene_locus_groups(jobs.features(spark, tables_dir, release))


# --------------------------------------------------------------------------- tissue labels


def tissue_from_junction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tissue each run's junction reads resemble most; disagreements flag labels to check.

    Runs without a sample sheet row are predicted but never learnt from.
    """
    sj, sheet = _sj(spark, tables_dir), _sheet(spark, tables_dir)
    rows = jn.usable_rows(jn.current_rows(sj, distinct=False))
    labelled = jn.label_runs(rows.select("sample_dir", *JUNCTION_KEY, "unique_reads"), sheet, how="left")
    return tissue_model.nearest_tissue(labelled)


def tissue_isoform_switches(spark: SparkSession, tables_dir: str, release: str = jobs.DEFAULT_RELEASE) -> DataFrame:
    """Genes that favour other transcripts in a tissue than over all runs."""
    introns = materialize(jobs._introns(spark, tables_dir, release))
    tissue_peaks = materialize(pk.peak_per_junction_tissue(_observations(spark, tables_dir, distinct=False)))
    overall = sc.transcript_scores(sc.score_junctions(sc.map_junctions(introns, pk.peak_per_junction(None, tissue_peaks))))
    return splicing.isoform_switches(overall, _scores_per_tissue(introns, tissue_peaks))
