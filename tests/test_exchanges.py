"""Junction tables grow with every run, so their rows should cross the network once."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from junctura import runtime
from junctura.operators import quality as qa
from junctura.operators import splicing
from junctura.operators import summaries as sm
from junctura.plans import jobs, reports
from junctura.schemas import SJ_RECORDS
from junctura.sources import junctions as jn


@pytest.fixture()
def current(spark, scratch_dir):
    """Current rows of two made-up runs, one of them delivered twice, with a repeated row."""
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    row = lambda run, start, reads, at=early: (run, "chr1", start, start + 100, 1, 1, 0, reads, reads + 1, 20, at)
    rows = [row("a.1", 10, 5), row("a.1", 10, 7, late), row("a.1", 10, 7, late), row("b.1", 10, 4), row("b.1", 500, 0)]
    spark.createDataFrame(rows, SJ_RECORDS).write.parquet(f"{scratch_dir}/rows")
    return jn.current_rows(spark.read.parquet(f"{scratch_dir}/rows"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SUMS = {
    "support": lambda rows, none: sm.junction_sample_support(rows.withColumn("tissue", F.upper("sample_dir"))),
    "multimapping": lambda rows, none: sm.multimapping_heavy_junctions(rows),
    "novel": lambda rows, none: sm.novel_junctions(rows, F.broadcast(none)),
    "run": lambda rows, none: rows.groupBy("sample_dir", *jn.JUNCTION_KEY).agg(F.sum("unique_reads")),
}


@pytest.mark.parametrize("name", SUMS)
def test_sums_per_junction_need_no_second_shuffle(spark, current, name):
    none = spark.createDataFrame([], "seqname string, start long, end long")
    # One finds each run's latest delivery, the other removes repeated rows.
    assert _plan(SUMS[name](current, none)).count("Exchange hashpartitioning") == 2


def test_repeated_and_replaced_rows_count_once(current):
    got = sm.junction_sample_support(current.withColumn("tissue", F.lit("liver"))).filter("start = 10").first()
    assert (got.samples, got.tissues, got.total_unique_reads, got.total_multimapping_reads, got.max_unique_reads) == (2, 1, 11, 13, 7)


def test_exon_events_read_the_observations_once(spark, current):
    exons = spark.createDataFrame([("chr1", 111, 200)], "seqname string, start long, end long")
    events = splicing.exon_skipping_events(exons, current.withColumn("tissue", F.lit("liver")))
    assert not set(events.inputFiles()) & set(current.inputFiles())


def test_validation_sends_rows_on_before_counting_them(spark, current):
    sheet = spark.createDataFrame([("a", "liver_1")], "ena_run string, source_name string")
    plan = _plan(qa.junction_row_flags(current, sheet))
    assert "REPARTITION_BY_COL" in plan[plan.index("partial_count(1)"):]


def test_scores_split_large_tables_by_their_rows(spark, monkeypatch, scratch_dir):
    columns = "seqname string, type string, start long, end long, strand string, gene_id string, gene_name string, "
    columns += "gene_type string, transcript_id string, exon_id string, exon_number int"
    exons = [("chr1", "exon", 1000 * i, 1000 * i + 99, "+", "g", "g", "protein_coding", "t", f"e{i}", i) for i in (1, 2, 3)]
    spark.createDataFrame(exons, columns).write.parquet(f"{scratch_dir}/exons")
    seen = [("chr1", 1100, 1999, 7, "liver"), ("chr1", 2100, 2999, 5, "liver")]
    spark.createDataFrame(seen, "seqname string, start long, end long, unique_reads long, tissue string").write.parquet(f"{scratch_dir}/seen")
    # Every feature has a number, so none is looked up by its place.
    features = spark.read.parquet(f"{scratch_dir}/exons").withColumn("exon_number", F.coalesce("exon_number", F.lit(0)))
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    scores = jobs.transcript_scores_from(features, spark.read.parquet(f"{scratch_dir}/seen"), total=990)
    parts = {int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", _plan(scores))}
    assert parts == {99}
    assert [(r.transcript_id, r.unique_reads) for r in scores.collect()] == [("t", 5)]


def test_annotated_junctions_are_left_out_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.novel_junctions(spark, small_dir))
    assert "LeftAnti" in plan[plan.index("REPARTITION_BY"):]


def test_genes_of_novel_junctions_take_no_annotated_rows_across_the_network(spark, small_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(jn, "deal_out", lambda rows, *args: seen.append(rows) or runtime.deal_out(rows, *args))
    reports.novel_junction_genes(spark, small_dir)
    introns = jobs.derive_introns(spark, small_dir)
    assert len(seen) == 1 and seen[0].count() and not seen[0].join(introns, jn.JUNCTION_KEY, "left_semi").count()


@pytest.fixture()
def repeats(spark, scratch_dir):
    """Tables of made-up runs: a replaced delivery, an exact repeat, and a junction reported on both strands."""
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    row = lambda run, start, strand, unique, multi, at=early: (run, "chr1", start, start + 100, strand, 1, 1, unique, multi, 20, at)
    rows = [row("a.1", 10, 1, 90, 0), row("a.1", 10, 1, 7, 8, late), row("a.1", 10, 1, 7, 8, late), row("a.1", 10, 2, 1, 2, late)]
    rows += [row("b.1", 10, 1, 4, 5), row("b.1", 500, 1, 0, 0), row("c.1", 500, 1, 3, 1)]
    spark.createDataFrame(rows, SJ_RECORDS).write.parquet(f"{scratch_dir}/sj_records.parquet")
    sheet = [("a", "liver_1"), ("b", "liver_2"), ("c", "testis_1")]
    spark.createDataFrame(sheet, "ena_run string, source_name string").write.parquet(f"{scratch_dir}/sdrf_rows.parquet")
    return scratch_dir


@pytest.fixture()
def dealt(monkeypatch):
    """The widths and numbers of rows dealt out."""
    seen = []

    def deal_out(rows, *args):
        seen.append((len(rows.columns), rows.count()))
        return runtime.deal_out(rows, *args)

    monkeypatch.setattr(jn, "deal_out", deal_out)
    return seen


@pytest.mark.parametrize("limit", [jn.SHARED_PLACES_LIMIT, 0])
def test_multimapping_shuffles_whole_rows_of_repeated_junctions_only(spark, repeats, dealt, monkeypatch, limit):
    monkeypatch.setattr(jn, "SHARED_PLACES_LIMIT", limit)
    got = [tuple(r) for r in reports.multimapping_heavy_junctions(spark, repeats).collect()]
    assert got == [("chr1", 10, 110, 12, 15, 2, 1)]
    assert [n for width, n in dealt if width > 1] == [3 if limit else 6]


def test_tissue_counts_shuffle_whole_rows_of_repeated_junctions_only(spark, repeats, dealt):
    got = sorted(tuple(r) for r in reports.distinct_junctions_per_tissue(spark, repeats).collect())
    assert got == [("liver", 2, 1, 12), ("testis", 1, 1, 3)]
    assert [n for width, n in dealt if width > 1] == [3]
