"""Catalog and scoring jobs over a folder of input tables.

The catalog jobs turn one annotation release into exon and intron tables;
the scoring jobs reduce the junction files to peaks and score every spliced
transcript of a protein-coding gene by its weakest coding junction.
Each table is computed once, passed on as Parquet and published as gzip TSV in
its fixed row order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.operators import catalog as cat
from junctura.operators import peaks as pk
from junctura.operators import scoring as sc
from junctura.operators.ordering import global_row_number
from junctura.plans import inputs
from junctura.runtime import deal_out, fresh_dir, materialize, sized_broadcast
from junctura.schemas import EXON_COLUMNS, INTRONS, TRANSCRIPT_SCORE_COLUMNS
from junctura.sources import gff
from junctura.sources import junctions as jn
from junctura.sources.tables import read_tsv, release_folder, write_single_tsv, write_tsv

DEFAULT_RELEASE = "g90"
DEFAULT_REFSEQ_RELEASE = "r240"


# --------------------------------------------------------------------------- annotation


def features(spark: SparkSession, tables_dir: str, release: str, reuse: bool = True) -> DataFrame:
    """The feature table of a release.

    The catalog reads it in several branches (exons, CDS rows, the
    containment fill), so by default it is computed once and materialised;
    the annotation is bounded by the genome, not by the number of runs.
    """
    parsed = gff.select_features(inputs.gff_lines(spark, tables_dir), release)
    return materialize(parsed) if reuse else parsed


def exons_of(features_df: DataFrame, release: str) -> DataFrame:
    """The catalog's exons; only RefSeq-style releases leave CDS rows to be placed by their bounds."""
    return cat.catalog_exons(features_df, place_cds=gff.dialect(release) == "r")


def exons(spark: SparkSession, tables_dir: str, release: str) -> DataFrame:
    """The catalog's exon table, computed once: both catalog halves are built from it."""
    return materialize(exons_of(features(spark, tables_dir, release), release))


def catalog(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """The complete catalog of a release, unwritten."""
    return cat.catalog_from_exons(exons(spark, tables_dir, release))


def scan_gff3(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Feature lines of a release with their decoded attribute map."""
    return gff.scan_gff3(inputs.gff_lines(spark, tables_dir), release)


def select_features(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Exon and CDS rows on the eleven feature columns, either dialect."""
    return features(spark, tables_dir, release, reuse=False)


def refseq_exon_ids(spark: SparkSession, tables_dir: str, release: str = DEFAULT_REFSEQ_RELEASE) -> DataFrame:
    """Exon ids and numbers decoded from RefSeq-style feature IDs."""
    return gff.refseq_exon_ids(inputs.gff_lines(spark, tables_dir), release)


def assign_cds_to_exon(spark: SparkSession, tables_dir: str, release: str = DEFAULT_REFSEQ_RELEASE) -> DataFrame:
    """CDS rows with the exon number and id of the exon containing them."""
    filled = cat.assign_cds_to_exon(features(spark, tables_dir, release))
    return filled.select(
        "seqname", "start", "end", "strand", "gene_id", "transcript_id", "exon_id", "exon_number"
    )


def derive_introns(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Every intron of every transcript of a release, any gene type."""
    return cat.derive_introns(features(spark, tables_dir, release))


def published_order(table: str, columns: list[str]) -> list:
    """Sort columns of a published table; its remaining columns break ties, so files compare line by line."""
    catalog = {"gene_id": "desc", "transcript_id": "asc", "start": "asc", "end": "asc"}
    peaks = {"start": "asc", "end": "asc", "unique_reads": "desc", "seqname": "asc", "tissue": "asc"}
    leading = {
        "complete": catalog,
        "introns": catalog,
        "exons": catalog,
        "junction_peaks": peaks,
        "tissue_peaks": peaks,
        "junction_scores": dict.fromkeys(["seqname", "gene_id", "transcript_id", "start", "end"], "asc"),
        "transcript_scores": dict.fromkeys(["seqname", "gene_id", "transcript_id"], "asc"),
    }[table]
    order = leading | {c: "asc" for c in columns if c not in leading}
    return [F.col(c).desc_nulls_last() if way == "desc" else F.col(c).asc_nulls_last() for c, way in order.items()]


def publish(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Compute ``df`` once, write it as ``<folder>/<table>`` in published order, and return its rows."""
    rows = materialize(df)
    write_tsv(rows, f"{folder}/{table}", published_order(table, rows.columns))
    return rows


def catalog_folder(out_dir: str, release: str) -> str:
    return f"{release_folder(out_dir, release)}/catalog"


def _publish_catalog(spark: SparkSession, complete: DataFrame, release: str, out_dir: str | None) -> dict[str, DataFrame]:
    """Publish the complete catalog and its two halves; returns their rows by table name."""
    folder = catalog_folder(out_dir or fresh_dir(spark, "catalog"), release)
    written = publish(complete, folder, "complete")
    introns, exons = cat.split_catalog(written)
    tables = {"introns": introns, "exons": exons}
    for name, rows in tables.items():
        write_tsv(rows, f"{folder}/{name}", published_order(name, rows.columns))
    return {"complete": written, **tables}


def read_catalog_introns(spark: SparkSession, folder: str) -> DataFrame:
    """The intron table of a written catalog, with its declared types."""
    return read_tsv(spark, f"{folder}/introns", INTRONS)


def build_intron_catalog(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """Build a release's catalog; write complete, intron and exon tables; return the complete one."""
    return _publish_catalog(spark, catalog(spark, tables_dir, release), release, out_dir)["complete"]


def build_intron_catalog_refseq(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_REFSEQ_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """The catalog of a RefSeq-style release, ids resolved through Parent links."""
    return build_intron_catalog(spark, tables_dir, release, out_dir)


def catalog_exons(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """The catalog's exon table, written as the release's exons table."""
    exons = exons_of(features(spark, tables_dir, release), release).select(*EXON_COLUMNS)
    return publish(exons, catalog_folder(out_dir or fresh_dir(spark, "catalog"), release), "exons")


def catalog_introns(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """The catalog's intron table, written as the release's introns table."""
    folder = catalog_folder(out_dir or fresh_dir(spark, "catalog"), release)
    return publish(_introns(spark, tables_dir, release), folder, "introns")


def transcript_exon_counts(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Exons, coding exons, introns and coding introns per protein-coding transcript."""
    return cat.transcript_exon_counts(catalog(spark, tables_dir, release))


def coverage_histogram(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Catalog rows per (type, cds_coverage)."""
    return cat.coverage_histogram(catalog(spark, tables_dir, release))


def _introns(spark: SparkSession, tables_dir: str, release: str) -> DataFrame:
    return cat.catalog_introns_from_exons(exons(spark, tables_dir, release))


# --------------------------------------------------------------------------- observations and peaks


def sample_sheet_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run id, run directory, source name and tissue of every run in the sheet."""
    return jn.sample_sheet_lookup(inputs.sample_sheet(spark, tables_dir))


def scan_star_junctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's current junction file, exact repeats once."""
    return jn.scan_star_junctions(inputs.sj_records(spark, tables_dir))


def sample_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated junctions of every run's latest delivery, labelled with the run's tissue."""
    return jn.sample_observations(inputs.sj_records(spark, tables_dir), inputs.sample_sheet(spark, tables_dir))


def labelled_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-labelled junction file as observations."""
    return jn.labelled_observations(inputs.labelled_junctions(spark, tables_dir))


def _peak_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations for maxima: repeats are harmless, so no de-duplicating shuffle."""
    return jn.sample_observations(
        inputs.sj_records(spark, tables_dir), inputs.sample_sheet(spark, tables_dir), distinct=False
    )


def peak_per_junction_tissue(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Highest unique reads per junction and tissue; written as the tissue peak table."""
    peaks = pk.peak_per_junction_tissue(_peak_observations(spark, tables_dir))
    return publish(peaks, out_dir or fresh_dir(spark, "peaks"), "tissue_peaks")


def peak_per_junction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest unique reads per junction with its tissue; written as the junction peak table."""
    peaks = pk.peak_per_junction(_peak_observations(spark, tables_dir))
    return publish(peaks, out_dir or fresh_dir(spark, "peaks"), "junction_peaks")


def peak_per_junction_position_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peaks keyed by coordinates alone, as originally published."""
    return pk.peak_per_junction_position_only(_peak_observations(spark, tables_dir))


def _publish_peaks(observations: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Publish tissue peaks, then the junction peaks reduced from them."""
    tissue = publish(pk.peak_per_junction_tissue(observations), folder, "tissue_peaks")
    return {"tissue_peaks": tissue, "junction_peaks": publish(pk.peak_per_junction(None, tissue), folder, "junction_peaks")}


# --------------------------------------------------------------------------- scoring


def catalog_positions_filter(peaks: DataFrame, introns: DataFrame) -> DataFrame:
    """Peaks at catalog intron positions only.

    The distinct positions of the catalog are bounded by the annotation;
    once their count is proven small they are broadcast, and the large peak
    table is filtered map-side before any join exchange.
    """
    positions = introns.select("seqname", "start", "end").distinct()
    return peaks.join(sized_broadcast(positions), ["seqname", "start", "end"], "left_semi")


def map_junctions(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Every catalog intron with its junction peak reads (0 when unobserved)."""
    introns = _introns(spark, tables_dir, release)
    peaks = pk.peak_per_junction(_peak_observations(spark, tables_dir))
    return sc.map_junctions(introns, peaks)


def gene_mean_reads(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Mean junction support per protein-coding gene, over all and coding introns."""
    return sc.gene_mean_reads(map_junctions(spark, tables_dir, release))


def score_junctions(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """Junction scores of every protein-coding intron; written as the junction score table."""
    scores = sc.score_junctions(map_junctions(spark, tables_dir, release))
    return publish(scores, release_folder(out_dir or fresh_dir(spark, "scores"), release), "junction_scores")


def eligible_junctions(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Which introns may decide each transcript's score."""
    scores = sc.score_junctions(map_junctions(spark, tables_dir, release))
    return sc.eligible_junctions(scores).select(
        "gene_id", "transcript_id", "start", "end", "cds_coverage", "unique_reads", "eligible"
    )


def weakest_junction(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """The full junction score row deciding each spliced transcript's score."""
    return sc.weakest_junction(sc.score_junctions(map_junctions(spark, tables_dir, release)))


def publish_scores(introns: DataFrame, junction_peaks: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Score introns against peaks; publish the junction and transcript score tables."""
    mapped = sc.map_junctions(introns, catalog_positions_filter(junction_peaks, introns))
    scores = publish(sc.score_junctions(mapped), folder, "junction_scores")
    return {"junction_scores": scores, "transcript_scores": publish(sc.transcript_scores(scores), folder, "transcript_scores")}


def quantify_sample_junctions(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """Score every spliced protein-coding transcript from all runs' junction files.

    Writes the catalog, junction peaks, tissue peaks, junction scores and
    transcript scores of the release below ``out_dir``; returns the
    transcript scores.
    """
    return quantify(spark, inputs.gff_lines(spark, tables_dir), _peak_observations(spark, tables_dir), release, out_dir)


def quantify(
    spark: SparkSession, lines: DataFrame, observations: DataFrame, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """Transcript scores of ``release_tables``, whatever the source of the lines and observations."""
    return release_tables(spark, lines, observations, release, out_dir)["transcript_scores"]


def release_tables(
    spark: SparkSession, lines: DataFrame, observations: DataFrame, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> dict[str, DataFrame]:
    """The scoring pipeline from annotation lines and labelled observations.

    ``lines`` has the annotation line layout (``release`` plus the nine GFF3
    columns); ``observations`` has seqname, start, end, unique_reads and
    tissue.  Publishes the catalog, both peak tables, junction scores and
    transcript scores below ``out_dir`` and returns their rows by table name.
    """
    out = out_dir or fresh_dir(spark, "quantify")
    folder = release_folder(out, release)
    features_df = materialize(gff.select_features(lines, release))
    complete = cat.catalog_from_exons(materialize(exons_of(features_df, release)))
    tables = _publish_catalog(spark, complete, release, out) | _publish_peaks(observations, folder)
    return tables | publish_scores(tables["introns"], tables["junction_peaks"], folder)


def publish_release_tables(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """Publish all seven tables of a scoring run and list their rows with their positions in the files."""
    tables = release_tables(
        spark, inputs.gff_lines(spark, tables_dir), _peak_observations(spark, tables_dir), release, out_dir
    )
    shown = {
        "seqname": "string", "type": "string", "start": "bigint", "end": "bigint", "gene_id": "string",
        "transcript_id": "string", "tissue": "string", "unique_reads": "bigint",
    }
    listed = []
    for name, rows in tables.items():
        numbered = global_row_number(rows, published_order(name, rows.columns))
        columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in shown.items()]
        listed.append(numbered.select(F.lit("catalog" if name == "complete" else name).alias("table_name"), "row_order", *columns))
    return reduce(DataFrame.unionByName, listed)


def quantify_run_files(
    spark: SparkSession,
    annotation_path: str,
    junction_files: str,
    sample_sheet_path: str,
    release: str = DEFAULT_RELEASE,
    out_dir: str | None = None,
) -> DataFrame:
    """Score transcripts straight from raw files.

    ``annotation_path`` is GFF3 text (plain or gzip), ``junction_files`` a
    glob of aligner junction files (``<dir>/<run>.1/SJ.out.tab``) and
    ``sample_sheet_path`` an SDRF sample sheet.  Rules and outputs are those
    of ``quantify_sample_junctions``.
    """
    lines = gff.read_gff3_text(spark, annotation_path, release)
    sj = jn.read_star_junction_files(spark, junction_files)
    sheet = jn.read_sample_sheet_file(spark, sample_sheet_path)
    return quantify(spark, lines, jn.sample_observations(sj, sheet, distinct=False), release, out_dir)


def quantify_labelled_file(
    spark: SparkSession,
    annotation_path: str,
    labelled_path: str,
    release: str = DEFAULT_RELEASE,
    out_dir: str | None = None,
) -> DataFrame:
    """Score transcripts from GFF3 text and a headerless hand-labelled junction file."""
    lines = gff.read_gff3_text(spark, annotation_path, release)
    observations = jn.labelled_observations(jn.read_labelled_file(spark, labelled_path)).filter(
        F.col("unique_reads").isNotNull()
    )
    return quantify(spark, lines, observations, release, out_dir)


def quantify_labelled_junctions(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """Score transcripts from the hand-labelled junction file instead of run directories."""
    observations = jn.labelled_observations(inputs.labelled_junctions(spark, tables_dir)).filter(
        F.col("unique_reads").isNotNull()
    )
    return quantify(spark, inputs.gff_lines(spark, tables_dir), observations, release, out_dir)


def score_labelled_junctions(spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Junction scores of every protein-coding intron against the labelled file's peaks."""
    observations = jn.labelled_observations(inputs.labelled_junctions(spark, tables_dir))
    junction_peaks, _ = pk.peaks_from_labelled(observations)
    introns = _introns(spark, tables_dir, release)
    return sc.score_junctions(sc.map_junctions(introns, junction_peaks))


def score_from_saved_catalog(
    spark: SparkSession,
    tables_dir: str,
    release: str = DEFAULT_RELEASE,
    catalog_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score runs against an intron table written earlier by the catalog job.

    ``catalog_dir`` is the catalog job's output folder (``out_dir`` of
    ``build_intron_catalog``); without one, the catalog job runs first and
    writes into a new folder.  Fails with ``MissingTableError`` when the
    folder holds no introns table for the release.
    """
    if catalog_dir is None:
        catalog_dir = fresh_dir(spark, "catalog")
        build_intron_catalog(spark, tables_dir, release, catalog_dir)
    introns = read_catalog_introns(spark, catalog_folder(catalog_dir, release))
    folder = release_folder(out_dir or fresh_dir(spark, "scores"), release)
    peaks = _publish_peaks(_peak_observations(spark, tables_dir), folder)
    return publish_scores(introns, peaks["junction_peaks"], folder)["transcript_scores"]


def score_transcripts_position_only(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE
) -> DataFrame:
    """Transcript scores whose peaks ignore the chromosome, as originally published."""
    introns = _introns(spark, tables_dir, release)
    position_peaks = pk.peak_per_junction_position_only(_peak_observations(spark, tables_dir))
    mapped = sc.map_junctions_position_only(introns, position_peaks)
    return sc.transcript_scores(sc.score_junctions(mapped))


def ordered_score_export(
    spark: SparkSession, tables_dir: str, release: str = DEFAULT_RELEASE, out_dir: str | None = None
) -> DataFrame:
    """Transcript scores numbered in the published file order and written as one flat file.

    Order: seqname, gene_id, transcript_id ascending by code point, then
    norm_RNA2sj_cds descending with nulls last.
    """
    out = out_dir or fresh_dir(spark, "export")
    transcripts = quantify_sample_junctions(spark, tables_dir, release, out)
    order = [
        F.col("seqname").asc(), F.col("gene_id").asc(), F.col("transcript_id").asc(),
        F.col("norm_RNA2sj_cds").desc_nulls_last(),
    ]
    numbered = global_row_number(transcripts, order, "row_order")
    result = numbered.select("row_order", *TRANSCRIPT_SCORE_COLUMNS)
    write_single_tsv(result, f"{release_folder(out, release)}/transcript_scores_ordered", ["row_order"])
    return result


def transcript_scores_from(features_df: DataFrame, observations: DataFrame, total: int | None = None) -> DataFrame:
    """Transcript scores from a feature table and an observation table already at hand.

    ``features_df`` has the eleven feature columns; ``observations`` has
    seqname, start, end, unique_reads and tissue (one row per run and
    junction).  The chain is the sample job's: catalog, junction peaks,
    junction scores, weakest eligible junction per transcript.

    Both tables may be large: rows are dealt out in parts that stay
    small.  ``total`` is an upper bound of the rows of either
    table, which are counted without it.
    """
    if total is None:
        total = max(features_df.count(), observations.count())
    exons = cat.catalog_exons(features_df, total=total)
    introns = cat.catalog_introns_from_exons(exons)
    peaks = pk.peak_per_junction(deal_out(observations, pk.JUNCTION_KEY, total))
    mapped = sc.map_junctions(deal_out(introns, pk.JUNCTION_KEY, total), peaks)
    return sc.transcript_scores(sc.score_junctions(deal_out(mapped, ["gene_id"], total)))
