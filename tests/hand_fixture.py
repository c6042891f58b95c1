"""A hand-sized annotation and three runs covering every scoring rule.

All gene, transcript and run names are made up for the tests.  Exons are
``(number, start, end, cds)`` with ``cds`` the coding bounds or None.
"""

from __future__ import annotations

import datetime as dt

TRANSCRIPTS = [
    # gene, seqname, strand, gene_type, transcript, exons
    ("GA", "chr1", "+", "protein_coding", "TA1", [(1, 100, 200, None), (2, 300, 400, (350, 400)), (3, 500, 600, (500, 600)), (4, 700, 800, (700, 750))]),
    ("GA", "chr1", "+", "protein_coding", "TA2", [(1, 100, 200, None), (2, 500, 600, None)]),
    ("GA", "chr1", "+", "protein_coding", "TA3", [(1, 100, 800, (350, 750))]),
    ("GB", "chr2", "-", "protein_coding", "TB1", [(3, 100, 200, (150, 200)), (2, 300, 400, (300, 400)), (1, 900, 1000, (900, 950))]),
    ("GC", "chr3", "+", "protein_coding", "TC1", [(1, 1100, 1200, None), (2, 1300, 1400, (1350, 1400)), (3, 1500, 1600, (1500, 1550))]),
    ("GD", "chr4", "+", "lncRNA", "TD1", [(1, 100, 200, None), (2, 300, 400, None)]),
    ("GE", "chr5", "+", "protein_coding", "TE1", [(1, 2100, 2200, None), (2, 2300, 2400, None)]),
]

# run, source name, [(seqname, start, end, unique_reads, annotated)]
RUNS = [
    ("R1", "liver_a", [("chr1", 201, 299, 2, 1), ("chr1", 401, 499, 30, 1), ("chr1", 601, 699, 99, 0), ("chr3", 1201, 1299, 6, 1)]),
    ("R2", "liver_b", [("chr1", 401, 499, 40, 1), ("chr1", 201, 499, 10, 1)]),
    ("R3", "testis_a", [("chr1", 401, 499, 40, 1), ("chr1", 601, 699, 20, 1), ("chr2", 201, 299, 8, 1)]),
]

DELIVERED = dt.datetime(2026, 1, 5, 12, 0, 0)

# (transcript, start, end, coverage, reads, tissue, gene_mean, gene_mean_cds, RNA2sj, RNA2sj_cds, norm, norm_cds)
JUNCTION_SCORES = [
    ("TA1", 201, 299, "none", 2, "liver", 18.0, 30.0, 0.1111, 0.0667, 0.0, 0.0),
    ("TA1", 401, 499, "full", 40, "liver", 18.0, 30.0, 2.2222, 1.3333, 1.0, 1.0),
    ("TA1", 601, 699, "full", 20, "testis", 18.0, 30.0, 1.1111, 0.6667, 0.4737, 0.4737),
    ("TA2", 201, 499, "none", 10, "liver", 18.0, 30.0, 0.5556, 0.3333, 0.2105, 0.2105),
    ("TB1", 201, 299, "full", 8, "testis", 4.0, 4.0, 2.0, 2.0, 1.0, 1.0),
    ("TB1", 401, 899, "full", 0, None, 4.0, 4.0, 0.0, 0.0, 0.0, 0.0),
    ("TC1", 1201, 1299, "none", 6, "liver", 3.0, 0.0, 2.0, None, 1.0, None),
    ("TC1", 1401, 1499, "full", 0, None, 3.0, 0.0, 0.0, None, 0.0, None),
    ("TE1", 2201, 2299, "none", 0, None, 0.0, None, None, None, None, None),
]

# transcript -> (start, end) of the junction deciding its score
WEAKEST = {"TA1": (601, 699), "TA2": (201, 499), "TB1": (401, 899), "TC1": (1401, 1499), "TE1": (2201, 2299)}


def feature_rows() -> list[tuple]:
    rows = []
    for gene, seqname, strand, gene_type, tx, exons in TRANSCRIPTS:
        for number, start, end, cds in exons:
            exon_id = f"{tx}.e{number}"
            rows.append((seqname, "exon", start, end, strand, gene, gene, gene_type, tx, exon_id, number))
            if cds is not None:
                rows.append((seqname, "CDS", cds[0], cds[1], strand, gene, gene, gene_type, tx, exon_id, number))
    return rows


def junction_rows() -> list[tuple]:
    rows = []
    for run, _, junctions in RUNS:
        for seqname, start, end, reads, annotated in junctions:
            rows.append((f"{run}.1", seqname, start, end, 1, 1, annotated, reads, 0, 30, DELIVERED))
    return rows


def sheet_rows() -> list[tuple]:
    return [(source, run) for run, source, _ in RUNS]
