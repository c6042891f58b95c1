"""Jobs that consume the junction table as a stream of files.

The files may arrive in any order and split a delivery anywhere.  Give a
``state_dir`` to keep the maintained tables and the stream's progress: the next
call then reads only files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.plans import inputs
from junctura.runtime import fresh_dir
from junctura.sources.versioned import BatchState
from junctura.streaming import deliveries, peak_ingest

FILES_PER_BATCH = 1000


def _junction_files(tables_dir: str) -> str:
    """The junction table as a pattern: a stream takes a plain path for a folder, and the table may be one file."""
    return f"{tables_dir.rstrip('/')}/{{{inputs.SJ_RECORDS}}}.parquet"


def _ingest(spark: SparkSession, tables_dir: str, state_dir: str | None, files_per_batch: int) -> BatchState:
    return peak_ingest.stream_run_files(
        spark,
        _junction_files(tables_dir),
        inputs.sample_sheet(spark, tables_dir),
        state_dir or fresh_dir(spark, "peak-ingest"),
        files_per_batch,
    )


def incremental_junction_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Junction peaks, maintained batch by batch as junction files arrive."""
    return peak_ingest.junction_peaks(_ingest(spark, tables_dir, state_dir, files_per_batch))


def streaming_tissue_peaks(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Peaks per junction and tissue, maintained batch by batch as junction files arrive."""
    return peak_ingest.tissue_peaks(_ingest(spark, tables_dir, state_dir, files_per_batch))


def streaming_daily_deliveries(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Deliveries, re-deliveries, rows and reads per UTC day, from totals kept per delivery."""
    return deliveries.stream_delivery_monitor(
        spark, _junction_files(tables_dir), state_dir or fresh_dir(spark, "delivery-monitor"), files_per_batch
    )


def delivery_bursts(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH, gap_hours: float = 6
) -> DataFrame:
    """Deliveries that landed close together, from totals kept per delivery."""
    totals = deliveries.stream_delivery_totals(
        spark, _junction_files(tables_dir), state_dir or fresh_dir(spark, "delivery-bursts"), files_per_batch
    )
    return deliveries.delivery_bursts(totals, gap_hours)
