"""Positions in a global or per-group order, computed without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctura.runtime import materialize


def _sum_before(partition: list[str], order: list, value: str) -> Column:
    window = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_order") -> DataFrame:
    """Number rows 1..n in ``order`` without funnelling the table through one task.

    Rows are range-partitioned on the sort key and written once together with
    their partition, because planning the range partitioning a second time
    could draw other boundaries.  A table of per-partition counts (one row
    per partition) turns the local numbers into global ones.  ``order`` must
    be a total order for the numbering to be deterministic.
    """
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    rows = materialize(ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))))
    counts = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", _sum_before([], ["_pid"], "_n").alias("_offset"))
    return (
        rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def running_total(
    rows: DataFrame, group: list[str], levels: tuple[str, str], order: list[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by the two ``levels`` columns, then by ``order``.  Sums
    per level are formed first and carried forward, so a group of any size is
    split over its level values; choose levels that divide a large group
    into many small parts.  Group and level columns must not be null.
    """
    outer, inner = levels
    cells = rows.groupBy(*group, outer, inner).agg(F.sum(value).alias("_cell"))
    bands = cells.groupBy(*group, outer).agg(F.sum("_cell").alias("_band"))
    bands = bands.select(*group, outer, _sum_before(group, [outer], "_band").alias("_bands_before"))
    cells = cells.withColumn("_cells_before", _sum_before([*group, outer], [inner], "_cell")).join(bands, [*group, outer])
    before = cells.select(*group, outer, inner, (F.col("_cells_before") + F.col("_bands_before")).alias("_start"))
    within = _sum_before([*group, outer, inner], order, value)
    return (
        rows.join(before, [*group, outer, inner]).withColumn(name, F.col("_start") + within).drop("_start")
    )
