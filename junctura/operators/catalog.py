"""Intron catalog: exons with coding coverage and the introns between them.

Input is the feature table of ``sources.gff.select_features``.  All windows
are partitioned by ``(gene_id, transcript_id)``: a transcript is the unit of
work, its size is bounded by biology, and one exchange serves every window
of the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctura.functions import exon_coverage
from junctura.runtime import deal_out
from junctura.schemas import CATALOG_COLUMNS, EXON_COLUMNS, INTRON_COLUMNS

PROTEIN_CODING = "protein_coding"
CODING_CLASSES = ("full", "partial")



def _transcript() -> Window:
    return Window.partitionBy("gene_id", "transcript_id")


def _transcript_order() -> Window:
    return _transcript().orderBy("start", "end")


def protein_coding_only(features: DataFrame) -> DataFrame:
    """Rows of protein-coding genes, with all of their transcripts."""
    return features.filter(F.col("gene_type") == F.lit(PROTEIN_CODING))


def usable_bounds(features: DataFrame) -> DataFrame:
    """Rows whose interval is present and well formed."""
    return features.filter(
        F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") >= F.col("start"))
    )


def assign_cds_to_exon(features: DataFrame) -> DataFrame:
    """Give every CDS row the exon number and id of the exon that contains it.

    A CDS row with its own exon_number keeps it.  Otherwise the exon of the
    same gene, transcript and chromosome whose bounds contain the CDS gives
    both values (the lowest-starting one if several do); none leaves them
    null.  Rows that look alike each give a row.  The transcript equi-key
    bounds the containment join to one transcript's exons.
    """
    cds = features.filter(F.col("type") == "CDS")
    numbered = cds.filter(F.col("exon_number").isNotNull())
    unnumbered = cds.filter(F.col("exon_number").isNull())
    exons = features.filter(F.col("type") == "exon").select(
        F.col("gene_id").alias("x_gene_id"),
        F.col("transcript_id").alias("x_transcript_id"),
        F.col("seqname").alias("x_seqname"),
        F.col("start").alias("x_start"),
        F.col("end").alias("x_end"),
        F.col("exon_number").alias("x_number"),
        F.col("exon_id").alias("x_id"),
    )
    cond = (
        (F.col("gene_id") == F.col("x_gene_id"))
        & (F.col("transcript_id") == F.col("x_transcript_id"))
        & (F.col("seqname") == F.col("x_seqname"))
        & (F.col("x_start") <= F.col("start"))
        & (F.col("end") <= F.col("x_end"))
    )
    cds_cols = [c for c in features.columns if c not in ("exon_id", "exon_number")]
    best = (
        unnumbered.groupBy(*cds_cols).agg(F.count(F.lit(1)).cast("int").alias("_alike"))
        .join(exons, cond, "left")
        .groupBy(*cds_cols, "_alike")
        .agg(F.min(F.struct("x_start", "x_end", "x_number", "x_id")).alias("x"))
        .select(*cds_cols, F.explode(F.array_repeat("x", F.col("_alike"))).alias("x"))
        .select(*cds_cols, F.col("x.x_id").alias("exon_id"), F.col("x.x_number").alias("exon_number"))
    )
    return numbered.unionByName(best.select(*features.columns))


def catalog_exons(features: DataFrame, place_cds: bool = True, total: int | None = None) -> DataFrame:
    """Exons of protein-coding genes with coding bounds, coverage and counts.

    One row per distinct ``(gene_id, transcript_id, start, end)``; rows
    without a gene or transcript belong to no catalog entry.  An exon's
    CDS is the CDS row of its transcript with the same exon_number (the
    smallest ``(start, end)`` if several).  Without a CDS the coverage is
    ``none`` and ``start_cds``/``end_cds`` copy the exon's bounds.
    ``nexons`` and ``ncds`` count the transcript's exons and coding exons.

    With ``place_cds``, CDS rows without an exon number take that of the exon
    containing them.  Releases that number their CDS rows do without it.

    ``total``, an upper bound of the number of features, is for tables beyond
    the size of an annotation: rows are then dealt out in parts that stay small,
    but for CDS rows without an exon number.
    """

    def deal(rows: DataFrame, *keys: str) -> DataFrame:
        return rows if total is None else deal_out(rows, list(keys), total)

    number = ["gene_id", "transcript_id", "exon_number"]
    placed = features.filter("gene_id is not null and transcript_id is not null")
    coding = usable_bounds(protein_coding_only(placed))
    exons = coding.filter(F.col("type") == "exon")
    numbered = (assign_cds_to_exon(coding) if place_cds else coding.filter("type = 'CDS'")).filter(F.col("exon_number").isNotNull())
    cds = deal(numbered, *number).groupBy(*number).agg(F.min(F.struct("start", "end")).alias("cds"))
    matched = deal(exons, *number).join(cds, number, "left")
    start_cds, end_cds = F.col("cds.start"), F.col("cds.end")
    labelled = matched.select(
        *[F.col(c) for c in exons.columns],
        exon_coverage(F.col("start"), F.col("end"), start_cds, end_cds).alias("cds_coverage"),
        F.coalesce(start_cds, F.col("start")).alias("start_cds"),
        F.coalesce(end_cds, F.col("end")).alias("end_cds"),
    )
    distinct = _one_row_per_exon(deal(labelled, "gene_id", "transcript_id"))
    counted = distinct.withColumn("nexons", F.count(F.lit(1)).over(_transcript())).withColumn(
        "ncds", F.count_if(F.col("cds_coverage").isin(*CODING_CLASSES)).over(_transcript())
    )
    return counted.select(*EXON_COLUMNS)


def _one_row_per_exon(exons: DataFrame) -> DataFrame:
    """Keep one row per (gene, transcript, start, end) by a total ordering."""
    key = Window.partitionBy("gene_id", "transcript_id", "start", "end").orderBy(
        F.col("exon_number").asc_nulls_last(),
        F.col("exon_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in exons.columns if c not in ("gene_id", "transcript_id", "start", "end", "exon_number", "exon_id")],
    )
    return exons.withColumn("_rank", F.row_number().over(key)).filter(F.col("_rank") == 1).drop("_rank")


def _introns_between(exons: DataFrame, carry: list[str]) -> DataFrame:
    """Introns between consecutive exons of each transcript, ordered by start then end.

    Each consecutive pair with a gap of at least one base gives an intron
    from ``left.end + 1`` to ``right.start - 1``; abutting or overlapping
    pairs give none.  ``intron_number`` is the left exon's exon_number on
    ``+`` and the right exon's on ``-``, so intron k follows exon k in
    transcription order.
    """
    nxt = {c: F.lead(c).over(_transcript_order()) for c in ("start", "exon_number")}
    stepped = exons.select(
        *carry,
        F.col("end").alias("_left_end"),
        nxt["start"].alias("_right_start"),
        F.col("exon_number").alias("_left_number"),
        nxt["exon_number"].alias("_right_number"),
        *([F.col("cds_coverage").alias("_left_cov"), F.lead("cds_coverage").over(_transcript_order()).alias("_right_cov")]
          if "cds_coverage" in exons.columns else []),
    )
    gaps = stepped.filter(F.col("_right_start").isNotNull() & (F.col("_right_start") - 1 >= F.col("_left_end") + 1))
    number = (
        F.when(F.col("strand") == "+", F.col("_left_number"))
        .when(F.col("strand") == "-", F.col("_right_number"))
        .cast("int")
    )
    return gaps.withColumn("start", F.col("_left_end") + 1).withColumn(
        "end", F.col("_right_start") - 1
    ).withColumn("intron_number", number)


def derive_introns(features: DataFrame) -> DataFrame:
    """Every intron of every annotated transcript, of any gene type.

    Exons are the distinct exon rows per ``(gene_id, transcript_id, start,
    end)``.  Exon rows without a gene or transcript belong to no transcript
    and give no intron.
    """
    placed = features.filter("type = 'exon' and gene_id is not null and transcript_id is not null")
    exons = _one_row_per_exon(usable_bounds(placed))
    introns = _introns_between(exons, ["seqname", "strand", "gene_id", "gene_type", "transcript_id"])
    return introns.select(
        "seqname", "start", "end", "strand", "gene_id", "gene_type", "transcript_id", "intron_number"
    )


def catalog_introns_from_exons(exons: DataFrame) -> DataFrame:
    """Introns of the catalog's exon table, classified by coding coverage.

    An intron is ``none`` when either neighbouring exon is ``none``, else
    ``full``; it is never ``partial``.  It inherits the transcript's
    ``nexons`` and ``ncds``.
    """
    carry = ["seqname", "strand", "gene_id", "gene_name", "gene_type", "transcript_id", "nexons", "ncds"]
    introns = _introns_between(exons, carry)
    coverage = F.when(
        (F.col("_left_cov") == "none") | (F.col("_right_cov") == "none"), F.lit("none")
    ).otherwise(F.lit("full"))
    return introns.withColumn("type", F.lit("intron")).withColumn("cds_coverage", coverage).select(*INTRON_COLUMNS)


def build_catalog(features: DataFrame) -> DataFrame:
    """The complete catalog: exon rows and intron rows of protein-coding genes.

    Inapplicable columns are null (exon ids and CDS bounds on introns,
    intron_number on exons).  Intron rows of the input are ignored; introns
    are always derived from exons.
    """
    return catalog_from_exons(catalog_exons(features))


def catalog_from_exons(exons: DataFrame) -> DataFrame:
    """The complete catalog from its exon table (exon rows, then derived intron rows)."""
    introns = catalog_introns_from_exons(exons)
    return exons.unionByName(introns, allowMissingColumns=True).select(*CATALOG_COLUMNS)


def split_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(introns, exons) tables of a complete catalog, each with its own columns."""
    introns = catalog.filter(F.col("type") == "intron").select(*INTRON_COLUMNS)
    exons = catalog.filter(F.col("type") == "exon").select(*EXON_COLUMNS)
    return introns, exons


def transcript_exon_counts(catalog: DataFrame) -> DataFrame:
    """Per transcript: exons, coding exons, introns and coding introns."""
    is_exon = F.col("type") == "exon"
    is_intron = F.col("type") == "intron"
    return catalog.groupBy("gene_id", "transcript_id").agg(
        F.count_if(is_exon).alias("nexons"),
        F.count_if(is_exon & F.col("cds_coverage").isin(*CODING_CLASSES)).alias("ncds"),
        F.count_if(is_intron).alias("nintrons"),
        F.count_if(is_intron & (F.col("cds_coverage") == "full")).alias("coding_introns"),
    ).filter(F.col("nexons") > 0)


def coverage_histogram(catalog: DataFrame) -> DataFrame:
    """Number of catalog rows per (type, cds_coverage)."""
    return catalog.groupBy("type", "cds_coverage").agg(F.count(F.lit(1)).alias("n"))
