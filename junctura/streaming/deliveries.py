"""Monitor junction-file deliveries, per UTC day and in bursts, as run files stream in.

Every row counts however late its file lands, and whether a delivery is a
re-delivery depends on the run's earliest delivery over all time, which a
later-arriving file can change.  So each micro-batch only folds its rows
into a small per-delivery table (rows and reads per run and
``file_modified``), versioned per batch; daily figures and bursts are
aggregates of that table, recomputed on demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from junctura.sources.versioned import BatchState

DELIVERY_TOTALS = StructType([
    StructField("sample_dir", StringType(), True),
    StructField("file_modified", TimestampType(), True),
    StructField("day", DateType(), True),
    StructField("rows", LongType(), True),
    StructField("unique_reads_total", LongType(), True),
])


def fold_deliveries(state: BatchState, batch: DataFrame, batch_id: int) -> None:
    """Add one batch's rows to the per-delivery totals."""
    if state.is_committed(batch_id):
        return
    seen = state.read("delivery_totals", DELIVERY_TOTALS, state.last_committed())
    tz = batch.sparkSession.conf.get("spark.sql.session.timeZone")
    fresh = batch.groupBy("sample_dir", "file_modified").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("unique_reads").alias("unique_reads_total")
    ).select(
        "sample_dir",
        F.col("file_modified").cast("timestamp").alias("file_modified"),
        utc_day(F.col("file_modified"), batch.schema["file_modified"].dataType, tz).alias("day"),
        "rows",
        "unique_reads_total",
    )
    merged = seen.unionByName(fresh).groupBy("sample_dir", "file_modified", "day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("unique_reads_total").cast("bigint").alias("unique_reads_total"),
    )
    state.write("delivery_totals", batch_id, merged)
    state.commit(batch_id)


def utc_day(ts: F.Column, dtype: DataType, session_time_zone: str) -> F.Column:
    """The UTC calendar day of a delivery time.

    A time without zone is taken as UTC wall-clock time; an instant is
    converted to UTC first, whatever the session time zone.
    """
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone))


def daily_deliveries(totals: DataFrame) -> DataFrame:
    """Deliveries, runs, re-deliveries, rows and reads per UTC day of ``file_modified``."""
    earliest = F.min("file_modified").over(Window.partitionBy("sample_dir"))
    tagged = totals.withColumn("_redelivery", F.col("file_modified") > earliest)
    return tagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("sample_dir").alias("runs"),
        F.count_if("_redelivery").alias("redeliveries"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("unique_reads_total").cast("bigint").alias("unique_reads_total"),
    )


def delivery_bursts(totals: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Group deliveries into bursts: one landing more than ``gap_hours`` after the one before it opens a new burst.

    All runs count together.  Times are ordered within days, and the last time
    and the last opening of the days before are carried into each day, so a day
    is the largest unit of work and a burst may span any number of days.
    """
    at = "file_modified"
    day = Window.partitionBy("_day")
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    times = totals.select(at, F.floor(F.unix_micros(at) / 86_400_000_000).alias("_day")).distinct()
    days = times.groupBy("_day").agg(F.max(at).alias("_last")).select("_day", F.max("_last").over(earlier).alias("_carried"))
    before = F.coalesce(F.lag(at).over(day.orderBy(at)), "_carried")
    waited = F.unix_micros(at) - F.unix_micros(before)
    opens = F.when(waited.isNull() | (waited > int(gap_hours * 3_600_000_000)), F.col(at))
    times = times.join(days, "_day").withColumn("_opens", opens)
    days = times.groupBy("_day").agg(F.max("_opens").alias("_opened")).select("_day", F.max("_opened").over(earlier).alias("_carried_open"))
    burst = F.coalesce(F.max("_opens").over(day.orderBy(at)), "_carried_open")
    times = times.join(days, "_day").select(at, burst.alias("first_landed"))

    earliest = F.min(at).over(Window.partitionBy("sample_dir"))
    return totals.withColumn("_again", F.col(at) > earliest).join(times, at).groupBy("first_landed").agg(
        F.max(at).alias("last_landed"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("sample_dir").alias("runs"),
        F.count_if("_again").alias("redeliveries"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def stream_delivery_totals(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume the run files of ``landing_dir`` that are new and return the totals of every delivery so far."""
    state = BatchState(spark, state_dir)
    schema = spark.read.parquet(landing_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: fold_deliveries(state, df, batch_id))
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.read("delivery_totals", DELIVERY_TOTALS)


def stream_delivery_monitor(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume the run files of ``landing_dir`` and return the daily delivery figures."""
    return daily_deliveries(stream_delivery_totals(spark, landing_dir, state_dir, files_per_batch))
