"""Keep junction and tissue peak tables current as run deliveries arrive.

A delivery is all rows of one run (``sample_dir``) with one
``file_modified``; its rows may arrive in parts, over any number of batches.
A later delivery of a run replaces the earlier one completely, so a peak can
fall or vanish; an earlier delivery arriving after a later one is ignored.
Each batch:

1. accepts, per run, the newest delivery of the batch if it is not older than
   the run's current one and this part of it is new;
2. stores the accepted rows, labelled with the run's tissue, as a part of
   their own, so that redoing a batch overwrites only that part;
3. folds their maxima into the tissue peaks.  Stored rows of earlier batches
   are read only when a delivery is replaced, to recompute the peaks that the
   replaced delivery held.

Only annotated junctions have peaks, so the peak tables, which every batch
writes as a new version, are bounded by the annotation and the number of
tissues.  A restart redoes at most the batch in flight and never counts a run
twice (``sources.versioned.BatchState``).  Rows of runs that the sample sheet
does not list are held back and applied with the first batch after it does.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from junctura.operators import peaks as pk
from junctura.runtime import materialize, sized_broadcast
from junctura.schemas import SJ_RECORDS
from junctura.sources.junctions import sample_sheet_lookup, usable_rows
from junctura.sources.versioned import BatchState

KEY = ["seqname", "start", "end"]

DELIVERIES = StructType([
    StructField("sample_dir", StringType(), True),
    StructField("file_modified", TimestampType(), True),
    StructField("part", LongType(), True),
])
OBSERVATIONS = StructType([
    StructField("seqname", StringType(), True),
    StructField("start", LongType(), True),
    StructField("end", LongType(), True),
    StructField("unique_reads", LongType(), True),
    StructField("tissue", StringType(), True),
    StructField("sample_dir", StringType(), True),
    StructField("file_modified", TimestampType(), True),
])
JUNCTION_PEAKS = StructType([
    StructField("seqname", StringType(), True),
    StructField("start", LongType(), True),
    StructField("end", LongType(), True),
    StructField("unique_reads", LongType(), True),
    StructField("tissue", StringType(), True),
])
TISSUE_PEAKS = StructType([
    StructField("seqname", StringType(), True),
    StructField("start", LongType(), True),
    StructField("end", LongType(), True),
    StructField("tissue", StringType(), True),
    StructField("unique_reads", LongType(), True),
])
# Delivery times may arrive with or without a time zone; the state keeps them
# as session-zone timestamps, which only need to order consistently.
HELD_BACK = StructType([
    StructField(f.name, TimestampType() if f.name == "file_modified" else f.dataType, True) for f in SJ_RECORDS.fields
])


def apply_deliveries(state: BatchState, batch: DataFrame, sheet: DataFrame, batch_id: int) -> None:
    """Fold one batch of junction-file rows into the peak tables of ``state``."""
    if state.is_committed(batch_id):
        return
    prev = state.last_committed()
    known = state.read("deliveries", DELIVERIES, prev)
    runs = sized_broadcast(sample_sheet_lookup(sheet).select(F.col("sample_id").alias("sample_dir"), "tissue"))

    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in HELD_BACK.fields])
    waiting = state.read("held_back", HELD_BACK, prev)
    rows = rows.unionByName(waiting)
    content = F.bit_xor(F.xxhash64(*HELD_BACK.names))
    arrived = materialize(
        rows.groupBy("sample_dir", "file_modified").agg(F.xxhash64(F.count(F.lit(1)), content).alias("part"))
    )
    if not (arrived.join(runs, "sample_dir", "left_anti").isEmpty() and waiting.isEmpty()):
        state.write("held_back", batch_id, rows.join(runs, "sample_dir", "left_anti"))

    current = known.select("sample_dir", F.col("file_modified").alias("_current")).distinct()
    accepted = (
        arrived.join(runs, "sample_dir", "left_semi")
        .groupBy("sample_dir")
        .agg(F.max(F.struct("file_modified", "part")).alias("newest"))
        .select("sample_dir", "newest.*")
        .join(current, "sample_dir", "left")
        .filter(F.col("_current").isNull() | (F.col("file_modified") >= F.col("_current")))
        .join(known, DELIVERIES.names, "left_anti")
    )
    # One row per accepted run, read by every step below: computed once.
    accepted = sized_broadcast(materialize(accepted))
    if accepted.isEmpty():
        state.commit(batch_id)
        return
    replaced = accepted.filter(F.col("file_modified") > F.col("_current"))

    added = (
        usable_rows(rows)
        .filter(F.col("annotated") == 1)
        .join(accepted, ["sample_dir", "file_modified"], "left_semi")
        .join(runs, "sample_dir")
        .select(*OBSERVATIONS.names)
    )
    state.write("observations", batch_id, added)
    peaks = state.read("tissue_peaks", TISSUE_PEAKS, prev)
    if not replaced.isEmpty():
        peaks = _without_replaced(peaks, state.read_parts("observations", OBSERVATIONS, prev), current, replaced)
    fresh = state.read("observations", OBSERVATIONS, batch_id).select(*TISSUE_PEAKS.names)
    state.write("tissue_peaks", batch_id, pk.peak_per_junction_tissue(peaks.unionByName(fresh)))
    written = state.read("tissue_peaks", TISSUE_PEAKS, batch_id)
    state.write("junction_peaks", batch_id, pk.peak_per_junction(None, written))
    kept = known.join(replaced, "sample_dir", "left_anti")
    state.write("deliveries", batch_id, kept.unionByName(accepted.select(*DELIVERIES.names)))
    state.commit(batch_id)


def _without_replaced(peaks: DataFrame, stored: DataFrame, current: DataFrame, replaced: DataFrame) -> DataFrame:
    """Tissue peaks once the ``replaced`` deliveries no longer count.

    A peak can only fall where a replaced delivery reached it; those are
    recomputed from the stored rows of the other runs' current deliveries.
    """
    live = stored.join(current, "sample_dir").filter(F.col("file_modified") == F.col("_current")).drop("_current")
    gone = live.join(replaced, "sample_dir", "left_semi")
    reached = peaks.withColumn("gone", F.lit(None).cast("bigint")).unionByName(
        gone.select(*KEY, "tissue", F.lit(None).cast("bigint").alias("unique_reads"), F.col("unique_reads").alias("gone"))
    )
    checked = materialize(
        reached.groupBy(*KEY, "tissue").agg(F.max("unique_reads").alias("unique_reads"), F.max("gone").alias("gone"))
    )
    falls = F.coalesce(F.col("gone") >= F.col("unique_reads"), F.lit(False))
    lost = checked.filter(falls).select(*[F.col(c).alias(f"_{c}") for c in [*KEY, "tissue"]])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*KEY, "tissue"]])
    others = live.join(replaced, "sample_dir", "left_anti").join(lost, same, "left_semi")
    return checked.filter(~falls).select(*TISSUE_PEAKS.names).unionByName(others.select(*TISSUE_PEAKS.names))


def junction_peaks(state: BatchState) -> DataFrame:
    """The maintained junction peak table as of the last committed batch."""
    return state.read("junction_peaks", JUNCTION_PEAKS)


def tissue_peaks(state: BatchState) -> DataFrame:
    """The maintained tissue peak table as of the last committed batch."""
    return state.read("tissue_peaks", TISSUE_PEAKS)


def held_back(state: BatchState) -> DataFrame:
    """Rows of runs without a sample sheet row, kept until the sheet lists them."""
    return state.read("held_back", HELD_BACK)


def stream_run_files(
    spark: SparkSession,
    landing_dir: str,
    sheet: DataFrame,
    state_dir: str,
    files_per_batch: int = 1,
) -> BatchState:
    """Consume every run file present in ``landing_dir`` and return the state.

    Run files (Parquet, junction-file columns plus ``sample_dir`` and
    ``file_modified``) are read as a stream, a few files per micro-batch,
    and folded in by ``apply_deliveries``.  Progress is kept in
    ``<state_dir>/_stream`` (the stream's checkpoint) and in the state's
    commit markers, so calling this again after a stop resumes where it
    left off.
    """
    state = BatchState(spark, state_dir)
    stream = (
        spark.readStream.schema(spark.read.parquet(landing_dir).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_deliveries(state, df, sheet, batch_id))
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
