"""Mislabelled runs, support counts per junction, and junction files with the wrong number of fields."""

from __future__ import annotations

import os

import pytest

from junctura.operators.summaries import junction_sample_support
from junctura.operators.tissue_model import nearest_tissue
from junctura.sources.junctions import read_labelled_file, read_star_junction_files


def test_a_swapped_label_is_flagged(spark):
    # Made-up runs: liver and brain express different junctions; L3 carries the wrong label.
    labels = {"L1": "liver", "L2": "Liver ", "L3": "brain", "B1": "brain", "B2": "brain", "B3": "Brain", "K1": "kidney", "X1": None}
    rows = []
    for run, label in labels.items():
        for k in range(20):
            rows.append((run, label, "chr1", k * 10, k * 10 + 5, (80 if run[0] == "L" else 2) + k))
            rows.append((run, label, "chr2", k * 10, k * 10 + 5, (90 if run[0] == "B" else 3) + k))
    columns = "sample_dir string, tissue string, seqname string, start long, end long, unique_reads long"
    got = {r.sample_dir: (r.predicted_tissue, r.agrees) for r in nearest_tissue(spark.createDataFrame(rows, columns)).collect()}
    assert got["L3"] == ("liver", False)
    assert [got[r] for r in ("L1", "L2", "B1", "B2", "B3")] == [("liver", True)] * 2 + [("brain", True)] * 3
    assert got["K1"][1] is None and got["X1"][1] is None


def test_support_counts_runs_and_tissues_once(spark):
    rows = [
        ("chr1", 1, 9, "r1", "liver", 5, 1, 0), ("chr1", 1, 9, "r1", "liver", 7, 0, 0), ("chr1", 1, 9, "r2", "liver", 2, 0, 1),
        ("chr1", 1, 9, "r3", None, 4, 0, 0), ("chr1", 1, 9, "r4", "brain", 0, 3, 0), ("chr2", 1, 9, "r4", "brain", 0, 3, 0),
    ]
    columns = "seqname string, start long, end long, sample_dir string, tissue string, unique_reads long, multimapping_reads long, annotated int"
    got = {r.seqname: r[3:] for r in junction_sample_support(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"chr1": (3, 1, 18, 4, 7, 1), "chr2": (0, 0, 0, 3, 0, 0)}


def test_files_with_other_field_counts_are_refused(spark, scratch_dir):
    nine, six = "chr1\t1\t9\t1\t1\t1\t77\t0\t30\n", "chr1\t1\t9\t1\t77\tliver\n"
    paths = {}
    for name, line in (("nine", nine), ("six", six)):
        os.makedirs(f"{scratch_dir}/{name}.1")
        paths[name] = f"{scratch_dir}/{name}.1/SJ.out.tab"
        with open(paths[name], "w") as f:
            f.write(line)
    assert read_labelled_file(spark, paths["six"]).first().unique_reads == 77
    assert read_star_junction_files(spark, paths["nine"]).first().unique_reads == 77
    for read, path, wanted in ((read_labelled_file, paths["nine"], 6), (read_star_junction_files, paths["six"], 9)):
        with pytest.raises(Exception, match=f"expected {wanted} tab-separated fields"):
            read(spark, path).select("seqname").collect()
