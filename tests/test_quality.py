"""Validation reports on made-up junction rows and sheet rows."""

from __future__ import annotations

import datetime as dt

from junctura.operators import quality as qa
from junctura.schemas import SJ_RECORDS

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 9)


def test_junction_file_problems(spark):
    rows = [
        ("A.1", "chr1", 10, 20, 1, 1, 1, 5, 0, 30, T0),   # superseded
        ("A.1", "chr1", 10, 20, 1, 1, 1, 6, 0, 30, T1),
        ("A.1", "chr1", 10, 20, 1, 1, 1, 6, 0, 30, T1),   # repeated
        ("A.1", "chr1", 30, 25, 2, 2, 1, 1, 0, 30, T1),   # bad bounds
        ("A.1", "chr1", 40, 50, 1, 2, 1, 1, 0, 30, T1),   # strand/motif conflict
        ("A.1", "chr1", 60, 70, 0, 9, 1, -1, 0, 30, T1),  # bad code and negative count
        ("Z.1", "chr1", 10, 20, 1, 1, 1, 1, 0, 30, T1),   # unknown sample
    ]
    sj = spark.createDataFrame(rows, SJ_RECORDS)
    sheet = spark.createDataFrame([("liver_1", "A")], "source_name string, ena_run string")
    got = {(r["sample_dir"], r["problem"]): r["rows"] for r in qa.junction_file_validation(sj, sheet).collect()}
    assert got == {
        ("A.1", "superseded"): 1,
        ("A.1", "repeated_row"): 1,
        ("A.1", "bad_bounds"): 1,
        ("A.1", "strand_motif_conflict"): 1,
        ("A.1", "bad_code"): 1,
        ("A.1", "negative_count"): 1,
        ("Z.1", "unknown_sample"): 1,
    }
    assert qa.junction_quarantine(sj).count() == 3


def test_redelivery_changes(spark):
    rows = [
        ("A.1", "chr1", 10, 20, 1, 1, 1, 5, 0, 30, T0),
        ("A.1", "chr1", 30, 40, 1, 1, 1, 2, 0, 30, T0),
        ("A.1", "chr1", 10, 20, 1, 1, 1, 5, 0, 30, T1),
        ("A.1", "chr1", 50, 60, 1, 1, 0, 7, 0, 30, T1),
        ("B.1", "chr1", 10, 20, 1, 1, 1, 5, 0, 30, T0),
    ]
    got = sorted(map(tuple, qa.redelivery_changes(spark.createDataFrame(rows, SJ_RECORDS)).collect()))
    assert got == [("A.1", "chr1", 30, 40, 2, None), ("A.1", "chr1", 50, 60, None, 7)]


def test_labelled_tissue_variants(spark):
    df = spark.createDataFrame([("liver",), ("Liver ",), ("liver",), (None,)], "tissue string")
    got = {r["tissue"]: (r["rows"], r["normalised"], r["variants"]) for r in qa.labelled_tissue_variants(df).collect()}
    assert got == {"liver": (2, "liver", 2), "Liver ": (1, "liver", 2), None: (1, None, 1)}


def test_only_code_one_marks_a_junction_annotated(spark):
    """Made-up rows; 9 is no valid code."""
    from junctura.operators import summaries

    columns = "seqname string, start long, end long, sample_dir string, tissue string, unique_reads long, multimapping_reads long, annotated int"
    rows = spark.createDataFrame(
        [("chr1", 1, 9, "a", "liver", 1, 5, 9), ("chr1", 2, 9, "a", "liver", 1, 5, 9), ("chr1", 2, 9, "b", "liver", 1, 5, 1)], columns
    )
    for table in (summaries.multimapping_heavy_junctions(rows), summaries.junction_sample_support(rows)):
        assert {r["start"]: r["annotated"] for r in table.collect()} == {1: 0, 2: 1}
