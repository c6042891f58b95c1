"""Streaming ingest and merge equal a batch rebuild; restarts and repeats change nothing.

Runs, tissues and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from junctura.operators import peaks as pk
from junctura.plans import merge
from junctura.schemas import SJ_RECORDS
from junctura.sources import junctions as jn
from junctura.sources.versioned import BatchState
from junctura.streaming import deliveries, peak_ingest

DAY = dt.datetime(2026, 3, 1, 8, 0, 0)


def _rows():
    rows = []
    def add(run, when, items):
        for seq, s, e, reads, ann in items:
            rows.append((run, seq, s, e, 1, 1, ann, reads, 0, 30, when))
    add("A.1", DAY, [("chr1", 10, 20, 5, 1), ("chr1", 30, 40, 9, 1), ("chr2", 10, 20, 1, 1)])
    add("B.1", DAY + dt.timedelta(days=1), [("chr1", 10, 20, 7, 1), ("chr1", 50, 60, 3, 0)])
    # A is delivered again later: junction chr1:30-40 loses its only support.
    add("A.1", DAY + dt.timedelta(days=3), [("chr1", 10, 20, 2, 1), ("chr2", 10, 20, 4, 1)])
    add("C.1", DAY + dt.timedelta(days=2), [("chr1", 10, 20, 7, 1), ("chr1", 10, 20, 7, 1)])
    return rows


def _sheet(spark):
    return spark.createDataFrame([("liver_1", "A"), ("heart_2", "B"), ("Liver_3", "C")], "source_name string, ena_run string")


def _batch_peaks(spark, sj):
    obs = jn.sample_observations(sj, _sheet(spark))
    return sorted(map(tuple, pk.peak_per_junction(obs).collect())), sorted(map(tuple, pk.peak_per_junction_tissue(obs).collect()))


def _landing(spark, sj, folder):
    """One Parquet file per delivery in ``folder``, the late delivery of A first."""
    os.makedirs(folder, exist_ok=True)
    order = sj.select("sample_dir", "file_modified").distinct().orderBy(F.col("file_modified").desc()).collect()
    for i, r in enumerate(order):
        part = sj.filter((F.col("sample_dir") == r["sample_dir"]) & (F.col("file_modified") == r["file_modified"]))
        written = os.path.join(folder + "-staging", f"delivery-{i}")
        part.coalesce(1).write.parquet(written)
        (name,) = [n for n in os.listdir(written) if n.endswith(".parquet")]
        os.rename(os.path.join(written, name), os.path.join(folder, f"delivery-{i}.parquet"))


def test_stream_with_restart_equals_batch(spark, scratch_dir):
    sj = spark.createDataFrame(_rows(), SJ_RECORDS)
    want_j, want_t = _batch_peaks(spark, sj)
    landing = os.path.join(scratch_dir, "landing")
    _landing(spark, sj, landing + "-all")
    files = sorted(os.listdir(landing + "-all"))
    os.makedirs(landing)
    state_dir = os.path.join(scratch_dir, "state")
    # first run sees half of the files, the second run resumes with the rest
    for name in files[:2]:
        os.rename(os.path.join(landing + "-all", name), os.path.join(landing, name))
    peak_ingest.stream_run_files(spark, landing, _sheet(spark), state_dir)
    for name in files[2:]:
        os.rename(os.path.join(landing + "-all", name), os.path.join(landing, name))
    state = peak_ingest.stream_run_files(spark, landing, _sheet(spark), state_dir)
    assert sorted(map(tuple, peak_ingest.junction_peaks(state).collect())) == want_j
    assert sorted(map(tuple, peak_ingest.tissue_peaks(state).collect())) == want_t
    assert ("chr1", 30, 40) not in {(r[0], r[1], r[2]) for r in want_j}


def test_unknown_run_is_held_back(spark, scratch_dir):
    extra = [("Z.1", "chr1", 10, 20, 1, 1, 1, 99, 0, 30, DAY)]
    sj = spark.createDataFrame(_rows() + extra, SJ_RECORDS)
    state = BatchState(spark, os.path.join(scratch_dir, "state"))
    peak_ingest.apply_deliveries(state, sj, _sheet(spark), 0)
    assert peak_ingest.held_back(state).count() == 1
    assert max(r["unique_reads"] for r in peak_ingest.junction_peaks(state).collect()) < 99


def test_held_back_rows_count_once_the_sheet_lists_their_run(spark, scratch_dir):
    sj = spark.createDataFrame(_rows(), SJ_RECORDS)
    want_j, want_t = _batch_peaks(spark, sj)
    state = BatchState(spark, os.path.join(scratch_dir, "state"))
    peak_ingest.apply_deliveries(state, sj, _sheet(spark).filter("ena_run <> 'A'"), 0)
    peak_ingest.apply_deliveries(state, sj.limit(0), _sheet(spark), 1)
    assert sorted(map(tuple, peak_ingest.junction_peaks(state).collect())) == want_j
    assert sorted(map(tuple, peak_ingest.tissue_peaks(state).collect())) == want_t
    assert peak_ingest.held_back(state).count() == 0


def test_split_delivery_equals_batch_and_new_runs_read_no_old_rows(spark, scratch_dir, monkeypatch):
    """Run A's first delivery comes in three parts; each batch has a state object of its own, as after a restart."""
    sj = spark.createDataFrame(_rows(), SJ_RECORDS)
    parts = [
        sj.filter("sample_dir = 'A.1' and start = 30"),
        sj.filter("sample_dir = 'A.1' and seqname = 'chr2'"),
        sj.filter("sample_dir in ('B.1', 'C.1')"),
        sj.filter("sample_dir = 'A.1' and start = 10 and seqname = 'chr1'"),
    ]
    first = F.col("sample_dir").isin("B.1", "C.1") | (F.col("file_modified") == F.lit(DAY))
    root = os.path.join(scratch_dir, "state")
    with monkeypatch.context() as patch:
        patch.setattr(BatchState, "read_parts", None)
        for i, part in enumerate(parts):
            peak_ingest.apply_deliveries(BatchState(spark, root), part.filter(first), _sheet(spark), i)
    want_j, want_t = _batch_peaks(spark, sj.filter(first))
    assert sorted(map(tuple, peak_ingest.junction_peaks(BatchState(spark, root)).collect())) == want_j
    assert sorted(map(tuple, peak_ingest.tissue_peaks(BatchState(spark, root)).collect())) == want_t
    # The second delivery of A replaces all parts of the first.
    peak_ingest.apply_deliveries(BatchState(spark, root), sj.filter(~first), _sheet(spark), len(parts))
    want_j, want_t = _batch_peaks(spark, sj)
    assert sorted(map(tuple, peak_ingest.junction_peaks(BatchState(spark, root)).collect())) == want_j
    assert sorted(map(tuple, peak_ingest.tissue_peaks(BatchState(spark, root)).collect())) == want_t


def test_merge_equals_rebuild_and_is_idempotent(spark, scratch_dir):
    sj = spark.createDataFrame(_rows(), SJ_RECORDS)
    want_j, want_t = _batch_peaks(spark, sj)
    state = BatchState(spark, os.path.join(scratch_dir, "tables"))
    cutoff = DAY + dt.timedelta(days=1, hours=12)
    merge.build_peak_tables(state, sj.filter(F.col("file_modified") < F.lit(cutoff)), _sheet(spark))
    later = sj.filter(F.col("file_modified") >= F.lit(cutoff))
    merge.merge_deliveries(state, later, _sheet(spark))
    first = sorted(map(tuple, peak_ingest.junction_peaks(state).collect()))
    merge.merge_deliveries(state, later, _sheet(spark))
    assert first == want_j
    assert sorted(map(tuple, peak_ingest.junction_peaks(state).collect())) == want_j
    assert sorted(map(tuple, peak_ingest.tissue_peaks(state).collect())) == want_t


def test_daily_deliveries_count_late_and_repeated_files(spark, scratch_dir):
    sj = spark.createDataFrame(_rows(), SJ_RECORDS)
    landing = os.path.join(scratch_dir, "landing")
    _landing(spark, sj, landing)
    got = {
        str(r["day"]): (r["deliveries"], r["runs"], r["redeliveries"], r["rows"])
        for r in deliveries.stream_delivery_monitor(spark, landing, os.path.join(scratch_dir, "monitor")).collect()
    }
    assert got == {"2026-03-01": (1, 1, 0, 3), "2026-03-02": (1, 1, 0, 2), "2026-03-03": (1, 1, 0, 2), "2026-03-04": (1, 1, 1, 2)}
