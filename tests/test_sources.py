"""Scans and sinks: GFF3 text, junction files, TSV round trips (made-up content)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from junctura.sources import gff
from junctura.sources import junctions as jn

GFF_TEXT = "\n".join([
    "##gff-version 3",
    "chr1\tSRC\tgene\t100\t900\t.\t+\t.\tID=gene-ABC;gene=ABC;gene_biotype=protein_coding",
    "chr1\tSRC\tmRNA\t100\t900\t.\t+\t.\tID=rna-NM_1.1;Parent=gene-ABC;transcript_id=NM_1.1",
    "chr1\tSRC\texon\t100\t200\t.\t+\t.\tID=exon-NM_1.1-1;Parent=rna-NM_1.1",
    "chr1\tSRC\texon\t300\t400\t.\t+\t.\tID=exon-NM_1.1-2;Parent=rna-NM_1.1",
    "chr1\tSRC\texon\t300\t400\t.\t+\t.\tID=exon-NM_1.1-2;Parent=rna-NM_1.1",
    "chr1\tSRC\tCDS\t150\t200\t.\t+\t0\tID=cds-NP_1.1;Parent=rna-NM_1.1",
    "chr1\tSRC\tCDS\t300\t350\t.\t+\t1\tID=cds-NP_1.1;Parent=rna-NM_1.1",
    "chr1\tSRC\texon\t10\t20\t.\t+\t.\tID=exon-XX-1;Parent=rna-missing",
    "##FASTA",
    ">chr1",
    "ACGT",
])


def test_refseq_text_to_features(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a.gff3")
    with open(path, "w") as fh:
        fh.write(GFF_TEXT + "\n")
    lines = gff.read_gff3_text(spark, path, "r1")
    feats = gff.select_features(lines, "r1")
    rows = sorted((r["type"], r["start"], r["exon_number"], r["gene_id"], r["gene_type"]) for r in feats.collect())
    assert rows == [
        ("CDS", 150, None, "gene-ABC", "protein_coding"),
        ("CDS", 300, None, "gene-ABC", "protein_coding"),
        ("exon", 100, 1, "gene-ABC", "protein_coding"),
        ("exon", 300, 2, "gene-ABC", "protein_coding"),
    ]
    from junctura.operators.catalog import assign_cds_to_exon, catalog_exons

    filled = {r["start"]: r["exon_number"] for r in assign_cds_to_exon(feats).collect()}
    assert filled == {150: 1, 300: 2}
    coverage = {r["start"]: r["cds_coverage"] for r in catalog_exons(feats).collect()}
    assert coverage == {100: "partial", 300: "partial"}


def test_star_files_and_sheet(spark, scratch_dir):
    run = os.path.join(scratch_dir, "XRR1.1")
    os.makedirs(run)
    with open(os.path.join(run, "SJ.out.tab"), "w") as fh:
        fh.write("chr1\t14830\t14969\t2\t2\t0\t0\t3\t44\nchr1\t15039\t15795\t2\t2\t1\t1\t9\t40\nchr1\t15948\t16606\t2\t2\t1\t0\t11\t47\n")
    sj = jn.read_star_junction_files(spark, os.path.join(scratch_dir, "*", "SJ.out.tab"))
    rows = sj.filter(F.col("annotated") == 1).select("sample_dir", "start", "unique_reads").collect()
    assert sorted(map(tuple, rows)) == [("XRR1.1", 15039, 1), ("XRR1.1", 15948, 0)]
    sheet_path = os.path.join(scratch_dir, "sheet.tsv")
    with open(sheet_path, "w") as fh:
        fh.write("Source Name\tComment[ENA_RUN]\textra\nliver_a\tXRR1\tx\n")
    lookup = jn.sample_sheet_lookup(jn.read_sample_sheet_file(spark, sheet_path)).first()
    assert (lookup["sample_id"], lookup["tissue"]) == ("XRR1.1", "liver")
