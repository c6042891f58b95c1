"""Connected components: junction clusters sharing splice sites, and gene loci.

Every junction is linked to the smallest junction with the same start and to
the smallest with the same end; the connected components of these links are
the clusters, and a component's smallest (start, end) names it.

Gene loci are overlapping spans, so no iteration is needed: a sweep over
genes sorted by start opens a new locus whenever a gene starts after the
largest end seen so far on its chromosome and strand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctura.operators.graph import connected_components
from junctura.runtime import materialize


def junction_clusters(junctions: DataFrame) -> DataFrame:
    """Cluster junctions (seqname, start, end) linked by a shared start or end.

    Returns one row per junction with ``cluster_start``, ``cluster_end``
    (the smallest start in the cluster, then the smallest end among members
    with that start) and ``cluster_size``.
    """
    nodes = materialize(junctions.select(F.struct("seqname", "start", "end").alias("node")).distinct())
    links = None
    for site in ("start", "end"):
        lowest = nodes.groupBy("node.seqname", f"node.{site}").agg(F.min("node").alias("b"))
        keyed = nodes.select(F.col("node").alias("a"), "node.seqname", f"node.{site}")
        step = keyed.join(lowest, ["seqname", site]).select("a", "b")
        links = step if links is None else links.unionByName(step)
    linked = connected_components(links)
    labels = materialize(
        nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "node.seqname", "node.start", "node.end",
        F.col("component.start").alias("cluster_start"),
        F.col("component.end").alias("cluster_end"),
        F.col("cluster_size").cast("bigint"),
    )


def gene_spans(features: DataFrame) -> DataFrame:
    """Each gene's span over its exon rows, with its chromosome and strand; exons without a gene are left out."""
    exons = features.filter("type = 'exon' and gene_id is not null and start is not null and end is not null")
    return exons.groupBy("gene_id").agg(
        F.min("seqname").alias("seqname"),
        F.min("strand").alias("strand"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def gene_locus_groups(features: DataFrame) -> DataFrame:
    """Loci of genes whose spans overlap on the same chromosome and strand, transitively.

    The sweep window is partitioned by (seqname, strand): the annotation's
    gene count is bounded by the genome, so a chromosome strand holds at
    most a few thousand genes.
    """
    spans = gene_spans(features)
    lane = Window.partitionBy("seqname", "strand")
    ordered = lane.orderBy("start", "end", "gene_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    opened = spans.withColumn(
        "_new", F.when(F.col("start") <= F.max("end").over(before), F.lit(0)).otherwise(F.lit(1))
    ).withColumn("_locus", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    locus = Window.partitionBy("seqname", "strand", "_locus")
    return opened.select(
        "gene_id", "seqname", "strand",
        F.min("start").over(locus).alias("locus_start"),
        F.max("end").over(locus).alias("locus_end"),
        F.count(F.lit(1)).over(locus).cast("bigint").alias("locus_genes"),
    )
