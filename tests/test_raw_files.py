"""Raw inputs (GFF3 text, run folders, a sample sheet file, a labelled file) score like tables.

The annotation, runs and tissues are the made-up hand fixture.
"""

from __future__ import annotations

import os

import hand_fixture as hf

from junctura.plans import jobs


def _write_inputs(folder: str) -> tuple[str, str, str, str]:
    gff_path = os.path.join(folder, "annotation.gff3")
    with open(gff_path, "w") as fh:
        fh.write("##gff-version 3\n")
        for seqname, ftype, start, end, strand, gene, name, gtype, tx, exon_id, number in hf.feature_rows():
            attrs = (
                f"ID={ftype}:{exon_id};Parent={tx};gene_id={gene};gene_name={name};gene_type={gtype};"
                f"transcript_id={tx};exon_number={number};exon_id={exon_id}"
            )
            fh.write(f"{seqname}\tTEST\t{ftype}\t{start}\t{end}\t.\t{strand}\t.\t{attrs}\n")
    runs = os.path.join(folder, "runs")
    for run, _, junctions in hf.RUNS:
        os.makedirs(os.path.join(runs, f"{run}.1"))
        with open(os.path.join(runs, f"{run}.1", "SJ.out.tab"), "w") as fh:
            for seqname, start, end, reads, annotated in junctions:
                fh.write(f"{seqname}\t{start}\t{end}\t1\t1\t{annotated}\t{reads}\t0\t30\n")
    sheet = os.path.join(folder, "sheet.sdrf.txt")
    with open(sheet, "w") as fh:
        fh.write("Source Name\tComment[ENA_RUN]\tCharacteristics[organism part]\n")
        for run, source, _ in hf.RUNS:
            fh.write(f"{source}\t{run}\t{source.split('_')[0]}\n")
    labelled = os.path.join(folder, "labelled.tsv")
    with open(labelled, "w") as fh:
        for run, source, junctions in hf.RUNS:
            for seqname, start, end, reads, annotated in junctions:
                if annotated:
                    fh.write(f"{seqname}\t{start}\t{end}\t1\t{reads}\t{source.split('_')[0]}\n")
    return gff_path, os.path.join(runs, "*", "SJ.out.tab"), sheet, labelled


def _weakest(rows):
    return {r["transcript_id"]: (r["unique_reads"], r["tissue"], r["RNA2sj"]) for r in rows}


def test_run_folders_and_labelled_file_give_the_same_scores(spark, scratch_dir):
    gff_path, runs, sheet, labelled = _write_inputs(scratch_dir)
    from_runs = jobs.quantify_run_files(spark, gff_path, runs, sheet, "g1", os.path.join(scratch_dir, "out-runs")).collect()
    from_labelled = jobs.quantify_labelled_file(spark, gff_path, labelled, "g1", os.path.join(scratch_dir, "out-lab")).collect()
    assert set(_weakest(from_runs)) == set(hf.WEAKEST)
    assert _weakest(from_runs) == _weakest(from_labelled)
    assert _weakest(from_runs)["TA1"][:2] == (20, "testis")
    written = os.listdir(os.path.join(scratch_dir, "out-runs", "g1"))
    assert {"catalog", "junction_peaks", "tissue_peaks", "junction_scores", "transcript_scores"} <= set(written)
