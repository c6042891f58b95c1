"""The catalog, peak and scoring jobs against their DuckDB statements."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from junctura.plans import comparisons, jobs, merge, reports, streams
from junctura.plans import reference_sql as R

TABLES = ["gff_lines", "gff_next_lines", "sj_records", "sdrf_rows", "custom_junctions"]

CASES = [
    ("coverage_histogram", R.COVERAGE_HISTOGRAM_SQL),
    ("catalog_introns", R.CATALOG_INTRONS_SQL),
    ("sample_sheet_lookup", R.SAMPLE_SHEET_LOOKUP_SQL),
    ("peak_per_junction", R.JUNCTION_PEAKS_SQL),
    ("peak_per_junction_tissue", R.TISSUE_PEAKS_SQL),
    ("score_junctions", R.JUNCTION_SCORES_SQL),
    ("weakest_junction", R.WEAKEST_JUNCTION_SQL),
    ("quantify_sample_junctions", R.TRANSCRIPT_SCORES_SQL),
    ("build_intron_catalog_refseq", R.REFSEQ_CATALOG_SQL),
    ("assign_cds_to_exon", R.ASSIGN_CDS_TO_EXON_SQL),
    ("derive_introns", R.DERIVE_INTRONS_SQL),
    ("transcript_exon_counts", R.TRANSCRIPT_EXON_COUNTS_SQL),
    ("gene_mean_reads", R.GENE_MEAN_READS_SQL),
    ("score_labelled_junctions", R.SCORE_LABELLED_JUNCTIONS_SQL),
    ("quantify_labelled_junctions", R.LABELLED_TRANSCRIPT_SCORES_SQL),
    ("peak_per_junction_position_only", R.POSITION_PEAKS_SQL),
    ("score_transcripts_position_only", R.POSITION_TRANSCRIPT_SCORES_SQL),
    ("scan_star_junctions", R.SCAN_STAR_JUNCTIONS_SQL),
    ("junction_motif_summary", R.JUNCTION_MOTIF_SUMMARY_SQL),
    ("multimapping_heavy_junctions", R.MULTIMAPPING_HEAVY_JUNCTIONS_SQL),
    ("junction_sample_support", R.JUNCTION_SAMPLE_SUPPORT_SQL),
    ("novel_junctions", R.NOVEL_JUNCTIONS_SQL),
    ("sample_junction_stats", R.SAMPLE_JUNCTION_STATS_SQL),
    ("distinct_junctions_per_tissue", R.DISTINCT_JUNCTIONS_PER_TISSUE_SQL),
    ("top_junctions_per_tissue", R.TOP_JUNCTIONS_PER_TISSUE_SQL),
    ("redelivery_changes", R.REDELIVERY_CHANGES_SQL),
    ("labelled_tissue_variants", R.LABELLED_TISSUE_VARIANTS_SQL),
    ("release_intron_diff", R.RELEASE_INTRON_DIFF_SQL),
    ("select_features", R.SELECT_FEATURES_SQL),
    ("catalog_exons", R.CATALOG_EXONS_SQL),
    ("build_intron_catalog", R.BUILD_INTRON_CATALOG_SQL),
    ("sample_observations", R.SAMPLE_OBSERVATIONS_SQL),
    ("map_junctions", R.MAP_JUNCTIONS_SQL),
    ("eligible_junctions", R.ELIGIBLE_JUNCTIONS_SQL),
    ("unobserved_coding_introns", R.UNOBSERVED_CODING_INTRONS_SQL),
    ("gene_support_summary", R.GENE_SUPPORT_SUMMARY_SQL),
    ("low_support_transcripts", R.LOW_SUPPORT_TRANSCRIPTS_SQL),
    ("gene_tissue_mean_reads", R.GENE_TISSUE_MEAN_READS_SQL),
    ("transcript_scores_per_tissue", R.TRANSCRIPT_SCORES_PER_TISSUE_SQL),
    ("ordered_score_export", R.ORDERED_SCORE_EXPORT_SQL),
    ("refseq_exon_ids", R.REFSEQ_EXON_IDS_SQL),
    ("labelled_observations", R.LABELLED_OBSERVATIONS_SQL),
    ("sheet_consistency", R.SHEET_CONSISTENCY_SQL),
    ("junction_file_validation", R.JUNCTION_FILE_VALIDATION_SQL),
    ("annotation_validation", R.ANNOTATION_VALIDATION_SQL),
    ("run_summary", R.RUN_SUMMARY_SQL),
    ("gene_locus_groups", R.GENE_LOCUS_GROUPS_SQL),
    ("score_from_saved_catalog", R.TRANSCRIPT_SCORES_SQL),
    ("merge_new_samples_into_peaks", R.JUNCTION_PEAKS_SQL),
    ("incremental_junction_ingest", R.JUNCTION_PEAKS_SQL),
    ("streaming_tissue_peaks", R.TISSUE_PEAKS_SQL),
    ("streaming_daily_deliveries", R.STREAMING_DAILY_DELIVERIES_SQL),
    ("splice_site_usage", R.SPLICE_SITE_USAGE_SQL),
    ("exon_skipping_events", R.EXON_SKIPPING_EVENTS_SQL),
    ("novel_junction_genes", R.NOVEL_JUNCTION_GENES_SQL),
    ("release_score_changes", R.RELEASE_SCORE_CHANGES_SQL),
]

# Queries whose small table set legitimately returns no rows (no re-delivered run).
MAY_BE_EMPTY = {"redelivery_changes"}


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t + '.parquet')}')")
    return con


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(3)
        elif any(isinstance(v, (list, np.ndarray)) for v in df[c].head(5)):
            df[c] = df[c].map(tuple)
        elif df[c].dtype == object and any(isinstance(v, datetime.date) for v in df[c].dropna().head(5)):
            df[c] = pd.to_datetime(df[c])
    df = df.astype(object).where(pd.notnull(df), None)
    return sorted(map(tuple, df.values.tolist()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, duck, name, sql):
    job = next(getattr(module, name) for module in (jobs, reports, streams, merge, comparisons) if hasattr(module, name))
    got = job(spark, small_dir).toPandas()
    want = duck.execute(sql).df()[list(got.columns)]
    assert len(got) > 0 or name in MAY_BE_EMPTY
    assert _rows(got) == _rows(want)


def test_scan_gff3_matches_sql(spark, small_dir, duck):
    def key(seqname, type_, start, end, strand, attrs):
        return (seqname, type_, start, end, strand, tuple(sorted(attrs.items())) if attrs is not None else None)

    def order(row):
        return tuple((x is None, str(x)) for x in row)

    want = sorted((key(r[0], r[2], r[3], r[4], r[6], r[8]) for r in duck.execute(R.SCAN_GFF3_SQL).fetchall()), key=order)
    got = sorted(
        (key(r["seqname"], r["type"], r["start"], r["end"], r["strand"], r["attrs"])
         for r in jobs.scan_gff3(spark, small_dir).collect()),
        key=order,
    )
    assert got == want


def test_swapped_releases_swap_the_columns(spark, small_dir):
    there = comparisons.release_score_changes(spark, small_dir)
    back = comparisons.release_score_changes(spark, small_dir, "g91", "g90")
    half = len(there.columns) // 2
    rows = sorted(str(tuple(r)) for r in there.collect())
    assert rows and rows == sorted(str(tuple(r)[half:] + tuple(r)[:half]) for r in back.collect())
