"""Junction clusters and gene loci against brute-force components on made-up data."""

from __future__ import annotations

import random

from pyspark.sql import Row

from junctura.operators.components import gene_locus_groups, junction_clusters


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return list(groups.values())


def test_junction_clusters_match_union_find(spark):
    rng = random.Random(7)
    nodes = sorted({(rng.choice(["chr1", "chr2"]), rng.randint(1, 40) * 10, rng.randint(45, 90) * 10) for _ in range(150)})
    got = {
        (r["seqname"], r["start"], r["end"]): (r["cluster_start"], r["cluster_end"], r["cluster_size"])
        for r in junction_clusters(spark.createDataFrame(nodes, "seqname string, start long, end long")).collect()
    }
    for comp in _components(nodes, lambda a, b: a[0] == b[0] and (a[1] == b[1] or a[2] == b[2])):
        first = min((n[1], n[2]) for n in comp)
        for n in comp:
            assert got[n] == (first[0], first[1], len(comp))
    assert len(got) == len(nodes)


def test_gene_loci_match_brute_force(spark):
    rng = random.Random(3)
    genes = []
    for i in range(60):
        start = rng.randint(1, 5000)
        genes.append((f"G{i}", rng.choice(["chr1", "chr2"]), rng.choice(["+", "-", "."]), start, start + rng.randint(0, 400)))
    rows = [Row(seqname=s, type="exon", start=a, end=b, strand=st, gene_id=g) for g, s, st, a, b in genes]
    got = {r["gene_id"]: r for r in gene_locus_groups(spark.createDataFrame(rows)).collect()}
    comps = _components(genes, lambda x, y: x[1] == y[1] and x[2] == y[2] and x[3] <= y[4] and y[3] <= x[4])
    for comp in comps:
        lo, hi = min(g[3] for g in comp), max(g[4] for g in comp)
        for g in comp:
            assert (got[g[0]]["locus_start"], got[g[0]]["locus_end"], got[g[0]]["locus_genes"]) == (lo, hi, len(comp))
