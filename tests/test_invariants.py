"""Laws the scoring tables obey on the small table set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from junctura.plans import jobs


@pytest.fixture(scope="module")
def scores(spark, small_dir):
    return jobs.score_junctions(spark, small_dir)


def test_normalised_scores_lie_in_unit_interval(scores):
    for col in ("norm_RNA2sj", "norm_RNA2sj_cds"):
        bad = scores.filter(F.col(col).isNotNull() & ((F.col(col) < 0) | (F.col(col) > 1))).count()
        assert bad == 0


def test_each_spliced_transcript_has_exactly_one_score(spark, small_dir, scores):
    transcripts = jobs.quantify_sample_junctions(spark, small_dir)
    spliced = scores.select("gene_id", "transcript_id").distinct().count()
    assert transcripts.count() == spliced
    assert transcripts.select("gene_id", "transcript_id").distinct().count() == spliced


def test_gapped_transcripts_have_one_intron_fewer_than_exons(spark, small_dir):
    counts = jobs.transcript_exon_counts(spark, small_dir)
    assert counts.filter(F.col("nintrons") > F.col("nexons") - 1).count() == 0
    assert counts.filter(F.col("ncds") > F.col("nexons")).count() == 0
    assert counts.filter((F.col("ncds") == 0) & (F.col("coding_introns") > 0)).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    before = sorted(map(tuple, jobs.weakest_junction(spark, small_dir).collect()))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.weakest_junction(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert after == before


def test_tissue_peak_maximum_equals_junction_peak(spark, small_dir):
    tissue = jobs.peak_per_junction_tissue(spark, small_dir)
    best = tissue.groupBy("seqname", "start", "end").agg(F.max("unique_reads").alias("m"))
    junction = jobs.peak_per_junction(spark, small_dir)
    joined = junction.join(best, ["seqname", "start", "end"], "full")
    assert joined.filter(F.col("m").isNull() | F.col("unique_reads").isNull() | (F.col("m") != F.col("unique_reads"))).count() == 0
