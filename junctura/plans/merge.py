"""Upsert late-landing runs into existing peak tables.

Peak and tissue-peak tables built from the deliveries before a cutoff are
brought up to date with the deliveries at or after it, giving the same
tables as a full rebuild: new runs add observations, and a re-delivered
run replaces all of its earlier observations (its peaks are recomputed
from the remaining runs, so they may fall).  The tables are rewritten as a
new version in place; merging the same deliveries again finds nothing
newer than what the tables already hold and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.plans import inputs
from junctura.runtime import fresh_dir
from junctura.sources.junctions import require_known_runs
from junctura.sources.versioned import BatchState
from junctura.streaming import peak_ingest


def build_peak_tables(state: BatchState, rows: DataFrame, sheet: DataFrame) -> None:
    """Initial peak tables of ``state`` from the given junction-file rows."""
    peak_ingest.apply_deliveries(state, rows, sheet, _next_batch(state))


def merge_deliveries(state: BatchState, rows: DataFrame, sheet: DataFrame) -> None:
    """Fold further junction-file rows into the tables of ``state``; a repeat is a no-op."""
    peak_ingest.apply_deliveries(state, rows, sheet, _next_batch(state))


def _next_batch(state: BatchState) -> int:
    last = state.last_committed()
    return 0 if last is None else last + 1


def midpoint_cutoff(sj: DataFrame):
    """A cutoff halfway between the earliest and the latest delivery."""
    row = sj.agg(F.min("file_modified").alias("lo"), F.max("file_modified").alias("hi")).first()
    if row["lo"] is None:
        return None
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def merge_new_samples_into_peaks(
    spark: SparkSession,
    tables_dir: str,
    cutoff=None,
    state_dir: str | None = None,
) -> DataFrame:
    """Build peak tables from deliveries before ``cutoff``, then merge the rest in.

    ``cutoff`` defaults to the midpoint of the delivery times.  Returns the
    merged junction peak table; the merged tissue-peak table is
    ``peak_ingest.tissue_peaks`` of the same state.
    """
    sj = inputs.sj_records(spark, tables_dir)
    sheet = inputs.sample_sheet(spark, tables_dir)
    require_known_runs(sj, sheet)
    if cutoff is None:
        cutoff = midpoint_cutoff(sj)
    state = BatchState(spark, state_dir or fresh_dir(spark, "peak-tables"))
    if state.last_committed() is None:
        build_peak_tables(state, sj.filter(F.col("file_modified") < F.lit(cutoff)), sheet)
    merge_deliveries(state, sj.filter(F.col("file_modified") >= F.lit(cutoff)), sheet)
    return peak_ingest.junction_peaks(state)
