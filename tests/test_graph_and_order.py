"""Components of long chains, complete numbering over many partitions, running totals, rows without ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from junctura.operators.catalog import derive_introns
from junctura.operators.components import gene_locus_groups, junction_clusters
from junctura.operators.graph import connected_components
from junctura.operators.ordering import global_row_number, running_total
from junctura.runtime import materialize, sized_broadcast


def test_components_of_chains_loops_and_nulls(spark):
    edges = [(i, i + 1) for i in range(2000)] + [(9000, 9001), (9001, 9002), (9002, 9000), (9100, 9100), (None, 9200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(2001)}, 9000: 9000, 9001: 9000, 9002: 9000}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_chain_of_junctions_is_one_cluster(spark):
    chain = [("chr1", 10 * ((i + 1) // 2), 100_000 + 10 * (i // 2)) for i in range(600)]
    rows = junction_clusters(spark.createDataFrame(chain, "seqname string, start long, end long")).collect()
    assert len(rows) == 600 and {(r.cluster_start, r.cluster_end, r.cluster_size) for r in rows} == {(0, 100_000, 600)}


def test_numbering_is_complete_over_many_partitions(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.repeat(F.lit("x"), 40).alias("pad"))
    numbered = materialize(global_row_number(rows, [F.col("k")]))
    assert numbered.agg(F.count("*"), F.countDistinct("row_order"), F.max("row_order")).first()[:] == (1_000_000,) * 3
    step = numbered.join(numbered.select((F.col("row_order") - 1).alias("row_order"), F.col("k").alias("next")), "row_order")
    assert step.filter("next <= k").count() == 0


def test_running_total_covers_each_group_once(spark):
    rows = spark.range(3000).selectExpr("id % 3 g", "id % 7 l", "id % 5 m", "id", "id % 4 v")
    got = running_total(rows, ["g"], ("l", "m"), ["id"], "v", "before").orderBy("g", "l", "m", "id").collect()
    total = {}
    for r in got:
        assert r.before == total.get(r.g, 0)
        total[r.g] = r.before + r.v
    assert len(got) == 3000


def test_exons_without_ids_make_no_intron_and_join_no_locus(spark):
    columns = (
        "seqname string, type string, start long, end long, strand string, gene_id string, gene_name string, "
        "gene_type string, transcript_id string, exon_number int, exon_id string"
    )
    def exon(chrom, start, end, gene=None, transcript=None, number=None):
        return (chrom, "exon", start, end, "+", gene, gene, "lncRNA", transcript, number, None)
    features = spark.createDataFrame(
        [
            exon("chr1", 10, 20, "A", "A1", 1), exon("chr1", 31, 40, "A", "A1", 2), exon("chr1", 500, 510, "B", "B1", 1),
            exon("chr1", 1, 5), exon("chr1", 900, 950), exon("chr2", 100, 200), exon("chr1", 700, 710, "B"),
        ],
        columns,
    )
    introns = derive_introns(features).select("transcript_id", "start", "end", "intron_number").collect()
    assert [tuple(r) for r in introns] == [("A1", 21, 30, 1)]
    loci = {r.gene_id: (r.locus_start, r.locus_end, r.locus_genes) for r in gene_locus_groups(features).collect()}
    assert loci == {"A": (10, 40, 1), "B": (500, 710, 1)}


def test_only_tables_within_both_limits_are_broadcast(spark):
    rows = spark.range(100).select("id", F.repeat(F.lit("x"), 50).alias("text"), F.array("id").alias("list"))
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(sized_broadcast(rows)) and hinted(sized_broadcast(rows.limit(0)))
    assert not hinted(sized_broadcast(rows, max_rows=99))
    assert not hinted(sized_broadcast(rows, max_bytes=5000))
