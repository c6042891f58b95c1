"""Alternative splicing: competing splice sites, skipped exons and the genes of unannotated junctions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctura.runtime import materialize

JUNCTION_KEY = ["seqname", "start", "end"]
_SPAN_BIN = 1 << 20  # bases; a gene span is matched through the few bins it crosses


def splice_site_usage(tissue_peaks: DataFrame) -> DataFrame:
    """Share of each junction's reads among those of the same tissue sharing its start, its end, or either.

    A share is null where no junction at the site has reads.
    """
    at_start = F.sum("unique_reads").over(Window.partitionBy("tissue", "seqname", "start"))
    at_end = F.sum("unique_reads").over(Window.partitionBy("tissue", "seqname", "end"))
    sums = tissue_peaks.withColumns({"at_start": at_start, "at_end": at_end})

    def share(total: F.Column) -> F.Column:
        return F.when(total > 0, F.col("unique_reads") / total)

    return sums.select(
        "tissue", *JUNCTION_KEY, "unique_reads",
        share(F.col("at_start")).alias("start_usage"),
        share(F.col("at_end")).alias("end_usage"),
        # The junction itself is in both sums.
        share(F.col("at_start") + F.col("at_end") - F.col("unique_reads")).alias("usage"),
    )


def exon_skipping_events(exons: DataFrame, observations: DataFrame) -> DataFrame:
    """Reads that include or skip an exon, per event and tissue.

    An event is an exon with an observed junction ending right before it, one
    starting right after it, and one that joins their outer ends.
    """
    # Four joins read the sums, so the observations are gone through once.
    reads = materialize(observations.groupBy(*JUNCTION_KEY, "tissue").agg(F.sum("unique_reads").alias("reads")).filter("reads > 0"))
    used = reads.select(*JUNCTION_KEY).distinct()
    before = used.select("seqname", F.col("start").alias("skip_start"), (F.col("end") + 1).alias("exon_start"))
    after = used.select("seqname", (F.col("start") - 1).alias("exon_end"), F.col("end").alias("skip_end"))
    jumps = used.toDF("seqname", "skip_start", "skip_end")
    events = (
        exons.select("seqname", F.col("start").alias("exon_start"), F.col("end").alias("exon_end")).distinct()
        .join(before, ["seqname", "exon_start"])
        .join(after, ["seqname", "exon_end"])
        .join(jumps, ["seqname", "skip_start", "skip_end"])
    )
    event = ["seqname", "exon_start", "exon_end", "skip_start", "skip_end"]
    roles = F.array(
        F.struct(F.col("skip_start").alias("start"), (F.col("exon_start") - 1).alias("end"), F.lit(False).alias("skips")),
        F.struct((F.col("exon_end") + 1).alias("start"), F.col("skip_end").alias("end"), F.lit(False).alias("skips")),
        F.struct(F.col("skip_start").alias("start"), F.col("skip_end").alias("end"), F.lit(True).alias("skips")),
    )
    found = events.select(*event, F.inline(roles)).join(reads, JUNCTION_KEY).groupBy(*event, "tissue").agg(
        F.sum(F.when(~F.col("skips"), F.col("reads")).otherwise(0)).alias("inclusion_reads"),
        F.sum(F.when(F.col("skips"), F.col("reads")).otherwise(0)).alias("skipping_reads"),
    )
    half = F.col("inclusion_reads") / 2
    return found.withColumn("inclusion", half / (half + F.col("skipping_reads")))


def novel_junction_genes(novel: DataFrame, introns: DataFrame, exons: DataFrame) -> DataFrame:
    """Which splice sites of each novel junction are annotated, and the genes whose introns use them.

    A junction without an annotated site takes the genes whose exons span it.
    """
    sites = {}
    for site in ("start", "end"):
        genes = introns.groupBy("seqname", site).agg(F.collect_set("gene_id").alias(f"{site}_genes"))
        sites[site] = genes
    tied = novel.join(sites["start"], ["seqname", "start"], "left").join(sites["end"], ["seqname", "end"], "left")
    start, end = F.col("start_genes").isNotNull(), F.col("end_genes").isNotNull()
    tied = tied.withColumn(
        "known_sites", F.when(start & end, "both").when(start, "start").when(end, "end").otherwise("none")
    )
    spans = exons.filter("gene_id is not null").groupBy("seqname", "gene_id").agg(
        F.min("start").alias("gene_start"), F.max("end").alias("gene_end")
    )
    bins = F.sequence(F.floor(F.col("gene_start") / _SPAN_BIN), F.floor(F.col("gene_end") / _SPAN_BIN))
    around = (
        tied.filter("known_sites = 'none'")
        .select(*JUNCTION_KEY, F.floor(F.col("start") / _SPAN_BIN).alias("bin"))
        .join(spans.withColumn("bin", F.explode(bins)), ["seqname", "bin"])
        .filter((F.col("gene_start") <= F.col("start")) & (F.col("end") <= F.col("gene_end")))
        .groupBy(*JUNCTION_KEY)
        .agg(F.collect_set("gene_id").alias("span_genes"))
    )
    none = F.array().cast("array<string>")
    genes = F.array_union(F.coalesce("start_genes", none), F.coalesce("end_genes", none))
    return tied.join(around, JUNCTION_KEY, "left").select(
        *JUNCTION_KEY, "known_sites", F.array_sort(F.array_union(genes, F.coalesce("span_genes", none))).alias("gene_ids"),
        "samples", "total_unique_reads",
    )


def isoform_switches(overall: DataFrame, per_tissue: DataFrame) -> DataFrame:
    """Genes whose best-supported transcripts in a tissue are none of those best supported overall.

    Both inputs have gene_id, transcript_id and unique_reads, the reads of the
    transcript's weakest junction; ``per_tissue`` has a row per tissue too.
    Ties count as best.  Tissues without reads for a gene give no row.
    """

    def best(*group: str) -> Column:
        return F.col("unique_reads") == F.max("unique_reads").over(Window.partitionBy(*group))

    leading = overall.withColumn("_best", best("gene_id")).filter("_best").select("gene_id", "transcript_id", F.lit(True).alias("_overall")).distinct()
    marked = per_tissue.withColumn("_here", best("gene_id", "tissue")).join(leading, ["gene_id", "transcript_id"], "left")
    found = marked.groupBy("gene_id", "tissue").agg(
        F.array_sort(F.collect_set(F.when(F.col("_here"), F.col("transcript_id")))).alias("tissue_transcripts"),
        F.max("unique_reads").alias("tissue_support"),
        F.array_sort(F.collect_set(F.when(F.col("_overall"), F.col("transcript_id")))).alias("overall_transcripts"),
        F.max(F.when(F.col("_overall"), F.col("unique_reads"))).alias("overall_support_in_tissue"),
    )
    return found.filter("overall_support_in_tissue < tissue_support")
