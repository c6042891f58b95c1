"""Splicing reports on hand-worked, made-up junctions."""

from __future__ import annotations

import gzip
import os

from junctura.operators import splicing
from junctura.plans import jobs

_PEAKS = "tissue string, seqname string, start long, end long, unique_reads long"


def test_splice_site_usage(spark):
    rows = [("liver", "1", 10, 20, 6), ("liver", "1", 10, 30, 2), ("liver", "1", 25, 30, 2), ("liver", "2", 10, 20, 0), (None, "1", 10, 20, 5)]
    got = {r[:4]: r[5:] for r in map(tuple, splicing.splice_site_usage(spark.createDataFrame(rows, _PEAKS)).collect())}
    assert got == {
        ("liver", "1", 10, 20): (0.75, 1.0, 0.75),
        ("liver", "1", 10, 30): (0.25, 0.5, 0.2),
        ("liver", "1", 25, 30): (1.0, 0.5, 0.5),
        ("liver", "2", 10, 20): (None, None, None),
        (None, "1", 10, 20): (1.0, 1.0, 1.0),
    }


def test_exon_skipping_events(spark):
    exons = spark.createDataFrame([("1", 20, 29), ("1", 20, 29), ("1", 50, 59)], "seqname string, start long, end long")
    seen = [("liver", "1", 10, 19, 4), ("liver", "1", 30, 40, 2), ("heart", "1", 10, 40, 3), ("heart", "1", 10, 40, 2), ("liver", "1", 10, 40, 1), ("eye", "1", 10, 19, 0)]
    got = splicing.exon_skipping_events(exons, spark.createDataFrame(seen, _PEAKS)).collect()
    assert sorted(map(tuple, got)) == [("1", 20, 29, 10, 40, "heart", 0, 5, 0.0), ("1", 20, 29, 10, 40, "liver", 6, 1, 0.75)]


def test_novel_junction_genes(spark):
    junctions = [("1", 10, 20), ("1", 10, 21), ("1", 11, 40), ("1", 12, 22), ("1", 90, 5_000_000), ("2", 10, 20)]
    novel = spark.createDataFrame([(*j, 1, 2) for j in junctions], "seqname string, start long, end long, samples long, total_unique_reads long")
    introns = spark.createDataFrame([("1", 10, 30, "b"), ("1", 10, 40, "a"), ("1", 15, 20, "c")], "seqname string, start long, end long, gene_id string")
    exons = spark.createDataFrame([("1", 1, 9, "a"), ("1", 41, 50, "a"), ("1", 80, 6_000_000, "long"), ("1", 1, 99, None)], introns.select("seqname", "start", "end", "gene_id").schema)
    got = {(r.start, r.end, r.seqname): (r.known_sites, r.gene_ids) for r in splicing.novel_junction_genes(novel, introns, exons).collect()}
    assert got == {
        (10, 20, "1"): ("both", ["a", "b", "c"]),
        (10, 21, "1"): ("start", ["a", "b"]),
        (11, 40, "1"): ("end", ["a"]),
        (12, 22, "1"): ("none", ["a"]),
        (90, 5_000_000, "1"): ("none", ["long"]),
        (10, 20, "2"): ("none", []),
    }


def test_published_files_keep_their_order(spark, scratch_dir):
    rows = [("1", 10, 20, 5, "liver"), ("1", 10, 20, 7, ""), ("2", 10, 20, 7, "a\nb"), ("1", 2, 9, 1, None), ("1", 10, 19, 1, "x")]
    df = spark.createDataFrame(rows, "seqname string, start long, end long, unique_reads long, tissue string").repartition(4)
    back = jobs.publish(df, scratch_dir, "tissue_peaks")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    folder = os.path.join(scratch_dir, "tissue_peaks")
    text = ""
    for name in sorted(n for n in os.listdir(folder) if n.startswith("part-")):
        with gzip.open(os.path.join(folder, name), "rt") as f:
            text += f.read().removeprefix("seqname\tstart\tend\tunique_reads\ttissue\n")
    places = [text.index(found) for found in ("1\t2\t9\t1", "1\t10\t19\t1", "1\t10\t20\t7", "2\t10\t20\t7", "1\t10\t20\t5")]
    assert places == sorted(places)


def test_isoform_switches_name_tissues_that_favour_other_transcripts(spark):
    overall = spark.createDataFrame(
        [("g", "a", 9), ("g", "b", 9), ("g", "c", 5), ("h", "x", 4)], "gene_id string, transcript_id string, unique_reads long"
    )
    rows = [
        ("g", "a", "liver", 2), ("g", "b", "liver", 3), ("g", "c", "liver", 5),  # switches to c
        ("g", "a", "heart", 9), ("g", "b", "heart", 1), ("g", "c", "heart", 9),  # a leads here too
        ("g", "a", "skin", 0), ("g", "b", "skin", 0), ("g", "c", "skin", 0),
        ("h", "x", "liver", 4),
    ]
    per_tissue = spark.createDataFrame(rows, "gene_id string, transcript_id string, tissue string, unique_reads long")
    got = [tuple(r) for r in splicing.isoform_switches(overall, per_tissue).collect()]
    assert got == [("g", "liver", ["c"], 5, ["a", "b"], 3)]
