"""Compare the transcripts of a gene: shares of reads, exon segments and alternative paths.

The unit of work is a gene, whose size is bounded by the annotation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctura.operators.catalog import usable_bounds
from junctura.runtime import materialize

JUNCTION_KEY = ["seqname", "start", "end"]
SHARE_CHANGE = 1e-4
_SHARES = "tissue string, gene_id string, transcript_id string, share double, reads double"


def divide_reads(holds: np.ndarray, reads: np.ndarray, change: float) -> tuple[np.ndarray, np.ndarray]:
    """Shares and reads of a gene's transcripts, by expectation-maximisation.

    ``holds`` marks the junctions (rows) of each transcript (columns);
    ``reads`` counts each junction's reads per tissue (columns), of which every
    tissue has some.  A round divides every junction's reads among its
    transcripts in proportion to their share per junction, and what a
    transcript receives is its next share.  Each tissue ends with the first
    round that changes none of its shares by more than ``change``.
    """
    total, per_junction = reads.sum(0), 1 / holds.sum(0)[:, None]
    share = np.full((holds.shape[1], reads.shape[1]), 1 / holds.shape[1])
    received = np.zeros_like(share)
    running = np.arange(reads.shape[1])
    while len(running):
        weight = share[:, running] * per_junction
        pool = holds @ weight
        part = np.divide(reads[:, running], pool, out=np.zeros_like(pool), where=pool > 0)
        received[:, running] = weight * (holds.T @ part)
        now = received[:, running] / total[running]
        moved = np.abs(now - share[:, running]).max(0)
        share[:, running] = now
        running = running[moved > change]
    return share, received


def read_shares(introns: DataFrame, observations: DataFrame, change: float = SHARE_CHANGE) -> DataFrame:
    """Divide each tissue's junction reads among the transcripts that hold the junctions.

    One row per tissue and transcript of ``introns`` whose gene has reads
    there.  A junction of several genes counts fully in each.
    """
    reads = observations.filter("tissue is not null").groupBy("tissue", *JUNCTION_KEY).agg(F.sum("unique_reads").alias("reads"))
    junction = F.concat_ws(":", *JUNCTION_KEY).alias("junction")
    held = materialize(introns.select("gene_id", "transcript_id", *JUNCTION_KEY))
    known = held.select(F.col("gene_id").alias("gene"), *JUNCTION_KEY).distinct().join(reads.filter("reads > 0"), JUNCTION_KEY)

    def divide(transcripts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        if transcripts.empty or counts.empty:
            return pd.DataFrame(columns=["tissue", "gene_id", "transcript_id", "share", "reads"])
        row, junctions = pd.factorize(transcripts["junction"], sort=True)
        column, names = pd.factorize(transcripts["transcript_id"], sort=True)
        place, tissues = pd.factorize(counts["tissue"], sort=True)
        holds = np.zeros((len(junctions), len(names)))
        holds[row, column] = 1
        amount = np.zeros((len(junctions), len(tissues)))
        amount[pd.Index(junctions).get_indexer(counts["junction"]), place] = counts["reads"]
        share, received = divide_reads(holds, amount, change)
        return pd.DataFrame({
            "tissue": np.tile(np.asarray(tissues, object), len(names)),
            "gene_id": transcripts["gene_id"].iloc[0],
            "transcript_id": np.repeat(np.asarray(names, object), len(tissues)),
            "share": share.ravel(),
            "reads": received.ravel(),
        })

    genes = held.select("gene_id", "transcript_id", junction).groupBy("gene_id")
    return genes.cogroup(known.select("gene", "tissue", junction, "reads").groupBy("gene")).applyInPandas(divide, _SHARES)


def exon_segments(exons: DataFrame) -> DataFrame:
    """Cut each gene's exons into disjoint segments, each covered by the same transcripts throughout.

    ``constitutive`` marks segments that all of the gene's transcripts cover.
    Exons without a gene or transcript are left out.
    """
    spans = usable_bounds(exons.filter("gene_id is not null and transcript_id is not null"))
    spans = materialize(spans.select("gene_id", "transcript_id", *JUNCTION_KEY).distinct())
    lane = Window.partitionBy("gene_id", "seqname")
    edges = spans.select("gene_id", "seqname", F.explode(F.array("start", F.col("end") + 1)).alias("low")).distinct()
    pieces = edges.withColumn("high", F.lead("low").over(lane.orderBy("low")) - 1)
    covered = (
        spans.join(pieces, ["gene_id", "seqname"])
        .filter("start <= low and high <= end")
        .groupBy("gene_id", "seqname", "low", "high")
        .agg(F.array_sort(F.collect_set("transcript_id")).alias("transcript_ids"))
    )
    # Neighbouring pieces of the same transcripts belong together.
    before = lane.orderBy("low")
    goes_on = (F.lag("high").over(before) + 1 == F.col("low")) & (F.lag("transcript_ids").over(before) == F.col("transcript_ids"))
    covered = covered.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("segment", F.sum("opens").over(before))
    segments = covered.groupBy("gene_id", "seqname", "segment", "transcript_ids").agg(F.min("low").alias("start"), F.max("high").alias("end"))
    counts = spans.groupBy("gene_id").agg(F.count_distinct("transcript_id").alias("transcripts"))
    return segments.join(counts, "gene_id").select(
        "gene_id", *JUNCTION_KEY, "transcript_ids", (F.size("transcript_ids") == F.col("transcripts")).alias("constitutive")
    )


def alternative_paths(exons: DataFrame, junction_peaks: DataFrame) -> DataFrame:
    """The different ways in which a gene's transcripts run between two exons that they share.

    Two ways compete when they have no exon in common, that is, when the two
    exons follow each other among those that both transcripts have.  So every
    pair of transcripts is walked once along its common exons.  Each way has
    the number of its transcripts and the reads of its weakest intron: 0 for
    an unobserved one, null when the exons leave no room for any.
    """
    gene = ["gene_id", "seqname"]
    placed = usable_bounds(exons.filter("gene_id is not null and transcript_id is not null"))
    order = Window.partitionBy(*gene, "transcript_id").orderBy("start", "end")
    steps = placed.select(*gene, "transcript_id", "start", "end").distinct().withColumns({
        "place": F.row_number().over(order), "next_start": F.lead("start").over(order)
    })
    peaks = junction_peaks.select("seqname", (F.col("start") - 1).alias("end"), (F.col("end") + 1).alias("next_start"), "unique_reads")
    intron = F.col("next_start") > F.col("end") + 1
    steps = steps.join(peaks, ["seqname", "end", "next_start"], "left")
    steps = materialize(steps.withColumn("reads", F.when(intron, F.coalesce("unique_reads", F.lit(0)))).drop("unique_reads", "next_start"))

    here = steps.select(*gene, "start", "end", F.struct("transcript_id", "place").alias("one"))
    pairs = here.join(here.withColumnRenamed("one", "two"), [*gene, "start", "end"]).filter("one.transcript_id < two.transcript_id")
    walk = Window.partitionBy(*gene, "one.transcript_id", "two.transcript_id").orderBy("start", "end")
    following = {name: F.lead(c).over(walk) for name, c in [("right_start", "start"), ("right_end", "end"), ("one_to", "one.place"), ("two_to", "two.place")]}
    parted = pairs.withColumns(following).filter("one_to > one.place + 1 or two_to > two.place + 1")
    sides = [F.struct(F.col(s).transcript_id.alias("transcript_id"), F.col(s).place.alias("from"), F.col(f"{s}_to").alias("to")) for s in ("one", "two")]
    between = [*gene, "left_start", "left_end", "right_start", "right_end"]
    taken = parted.withColumnsRenamed({"start": "left_start", "end": "left_end"}).select(*between, F.inline(F.array(*sides))).distinct()

    chains = steps.groupBy(*gene, "transcript_id").agg(F.array_sort(F.collect_list(F.struct("place", "start", "end", "reads"))).alias("exons"))
    inner = F.slice("exons", F.col("from") + 1, F.col("to") - F.col("from") - 1)
    path = F.array_join(F.transform(inner, lambda e: F.concat_ws("-", e["start"], e["end"])), ",")
    reads = F.array_min(F.transform(F.slice("exons", F.col("from"), F.col("to") - F.col("from")), lambda e: e["reads"]))
    ways = taken.join(chains, [*gene, "transcript_id"]).select(*between, path.alias("path"), reads.alias("reads"))
    return ways.groupBy(*between, "path").agg(F.count(F.lit(1)).alias("transcripts"), F.min("reads").alias("unique_reads"))


def matching_transcripts(left: DataFrame, right: DataFrame) -> DataFrame:
    """For every transcript of ``left``, those of ``right`` that share the largest part of its introns.

    Both tables hold introns (gene_id, transcript_id, seqname, start, end).
    Transcripts with the same introns are compared once: they share a chain.
    """
    key = ["seqname", "start", "end"]

    def chains(introns: DataFrame) -> tuple[DataFrame, DataFrame]:
        sets = introns.groupBy("gene_id", "transcript_id").agg(F.sort_array(F.collect_set(F.struct(*key))).alias("chain"))
        sets = materialize(sets.withColumns({"introns": F.size("chain").cast("bigint"), "chain_id": F.sha2(F.to_json("chain"), 256)}))
        positions = sets.dropDuplicates(["chain_id"]).select("chain_id", "introns", F.explode("chain").alias("at"))
        return sets.drop("chain"), positions

    (left, ours), (right, theirs) = chains(left), chains(right)
    theirs = theirs.select("at", F.col("chain_id").alias("other"), F.col("introns").alias("other_introns"))
    shared = ours.join(theirs, "at").groupBy("chain_id", "introns", "other", "other_introns").agg(F.count(F.lit(1)).alias("both"))
    pairs = shared.select("chain_id", "other", (F.col("both") / (F.col("introns") + F.col("other_introns") - F.col("both"))).alias("similarity"))
    best = pairs.groupBy("chain_id").agg(F.max("similarity").alias("similarity"))
    named = right.select(F.col("chain_id").alias("other"), F.col("transcript_id").alias("name"))
    names = pairs.join(best, ["chain_id", "similarity"]).join(named, "other").groupBy("chain_id", "similarity")
    found = names.agg(F.sort_array(F.collect_set("name")).alias("names"))
    return left.join(found, "chain_id", "left").select(
        F.col("gene_id").alias("left_gene_id"), F.col("transcript_id").alias("left_transcript_id"), "introns",
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        F.coalesce("names", F.array().cast("array<string>")).alias("right_transcript_ids"),
    )
