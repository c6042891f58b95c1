"""Every scoring rule on a hand-sized annotation with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from junctura.operators import catalog as cat
from junctura.operators import peaks as pk
from junctura.operators import scoring as sc
from junctura.schemas import FEATURES, SJ_RECORDS
from junctura.sources import junctions as jn

import hand_fixture as hf


@pytest.fixture(scope="module")
def tables(spark):
    features = spark.createDataFrame(hf.feature_rows(), FEATURES)
    sj = spark.createDataFrame(hf.junction_rows(), SJ_RECORDS)
    sheet = spark.createDataFrame(hf.sheet_rows(), "source_name string, ena_run string")
    return features, sj, sheet


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-4


def test_exon_coverage_classes(tables):
    features, _, _ = tables
    exons = cat.catalog_exons(features)
    counts = {r["cds_coverage"]: r["count"] for r in exons.groupBy("cds_coverage").count().collect()}
    assert counts == {"full": 2, "partial": 7, "none": 6}
    ta1 = {r["exon_number"]: r for r in exons.filter(F.col("transcript_id") == "TA1").collect()}
    assert (ta1[1]["start_cds"], ta1[1]["end_cds"]) == (100, 200)
    assert (ta1[2]["start_cds"], ta1[2]["end_cds"]) == (350, 400)
    assert {r["nexons"] for r in ta1.values()} == {4} and {r["ncds"] for r in ta1.values()} == {3}


def test_intron_numbering_and_coverage(tables):
    features, _, _ = tables
    introns = cat.catalog_introns_from_exons(cat.catalog_exons(features))
    got = {(r["transcript_id"], r["start"], r["end"]): (r["intron_number"], r["cds_coverage"]) for r in introns.collect()}
    assert got[("TB1", 201, 299)] == (2, "full")
    assert got[("TB1", 401, 899)] == (1, "full")
    assert got[("TA1", 201, 299)] == (1, "none")
    assert got[("TA1", 601, 699)] == (3, "full")
    assert not any(k[0] in ("TA3", "TD1") for k in got)


def test_peaks(tables):
    _, sj, sheet = tables
    obs = jn.sample_observations(sj, sheet)
    tissue = pk.peak_per_junction_tissue(obs)
    junction = pk.peak_per_junction(obs)
    assert junction.count() == 6
    assert tissue.count() == 7
    best = {(r["seqname"], r["start"], r["end"]): (r["unique_reads"], r["tissue"]) for r in junction.collect()}
    assert best[("chr1", 401, 499)] == (40, "liver")
    assert best[("chr1", 601, 699)] == (20, "testis")
    assert pk.peak_per_junction_position_only(obs).count() == 5


def _scores(tables, position_only=False):
    features, sj, sheet = tables
    introns = cat.catalog_introns_from_exons(cat.catalog_exons(features))
    obs = jn.sample_observations(sj, sheet)
    if position_only:
        mapped = sc.map_junctions_position_only(introns, pk.peak_per_junction_position_only(obs))
    else:
        mapped = sc.map_junctions(introns, pk.peak_per_junction(obs))
    return sc.score_junctions(mapped)


def test_junction_scores(tables):
    rows = {(r["transcript_id"], r["start"], r["end"]): r for r in _scores(tables).collect()}
    assert len(rows) == len(hf.JUNCTION_SCORES)
    for tx, start, end, cov, reads, tissue, gm, gmc, r, rc, nr, nrc in hf.JUNCTION_SCORES:
        row = rows[(tx, start, end)]
        assert row["cds_coverage"] == cov and row["unique_reads"] == reads and row["tissue"] == tissue
        for col, want in zip(
            ["gene_mean", "gene_mean_cds", "RNA2sj", "RNA2sj_cds", "norm_RNA2sj", "norm_RNA2sj_cds"],
            [gm, gmc, r, rc, nr, nrc],
        ):
            assert _approx(row[col], want), (tx, start, col, row[col], want)


def test_transcript_scores(tables):
    chosen = sc.weakest_junction(_scores(tables)).collect()
    assert {r["transcript_id"]: (r["start"], r["end"]) for r in chosen} == hf.WEAKEST
    transcripts = sc.transcript_scores(_scores(tables))
    assert transcripts.count() == 5


def test_position_only_peaks_take_reads_from_other_chromosome(tables):
    rows = {(r["transcript_id"], r["start"]): r for r in _scores(tables, position_only=True).collect()}
    assert rows[("TA1", 201)]["unique_reads"] == 0
    assert _approx(rows[("TA1", 201)]["gene_mean"], 17.5)
    weakest = {r["transcript_id"]: r for r in sc.weakest_junction(_scores(tables, position_only=True)).collect()}
    assert _approx(weakest["TA1"]["RNA2sj"], 1.1429)
    assert _approx(weakest["TA1"]["norm_RNA2sj"], 0.5)


def test_unknown_run_fails_naming_it(spark, tables):
    _, sj, sheet = tables
    extra = spark.createDataFrame(
        [("R9.1", "chr1", 201, 299, 1, 1, 1, 5, 0, 30, hf.DELIVERED)], SJ_RECORDS
    )
    with pytest.raises(jn.UnknownSampleError, match="R9.1"):
        jn.sample_observations(sj.unionByName(extra), sheet)


def test_results_do_not_depend_on_partitioning(tables):
    features, sj, sheet = tables
    base = sorted(map(tuple, sc.transcript_scores(_scores(tables)).collect()))
    shuffled = (features.repartition(5), sj.repartition(3), sheet)
    assert sorted(map(tuple, sc.transcript_scores(_scores(shuffled)).collect())) == base


def test_exons_without_ids_enter_no_catalog(spark):
    rows = [("chr1", "exon", 10, 20, "+", g, "n", "protein_coding", t, None, None) for g, t in ((None, None), ("G", None), (None, "T"))]
    rows += [("chr2", *r[1:2], 50, 60, *r[4:]) for r in rows]
    assert cat.build_catalog(spark.createDataFrame(rows, FEATURES)).count() == 0


def test_cds_rows_that_look_alike_stay_apart(spark):
    exon = ("chr1", "exon", 10, 90, "+", "G", "n", "protein_coding", "T", "e1", 1)
    cds = ("chr1", "CDS", 20, 30, "+", "G", "n", "protein_coding", "T", None, None)
    features = spark.createDataFrame([exon, cds, cds, (*cds[:2], 5, 30, *cds[4:])], FEATURES)
    got = sorted((r.start, r.exon_number or 0, r.exon_id or "") for r in cat.assign_cds_to_exon(features).collect())
    assert got == [(5, 0, ""), (20, 1, "e1"), (20, 1, "e1")]
    assert [r.cds_coverage for r in cat.catalog_exons(features).collect()] == ["partial"]
    assert [r.cds_coverage for r in cat.catalog_exons(features, place_cds=False).collect()] == ["none"]
