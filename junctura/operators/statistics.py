"""Statistics over a whole table that no single task has to hold: medians and p-value adjustment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctura.operators.ordering import global_row_number
from junctura.runtime import materialize

_BAND = 1 << 16


def exact_median(rows: DataFrame, value: Column) -> float | None:
    """The median of ``value`` over all rows, nulls skipped; the mean of the middle two for an even count."""
    numbered = global_row_number(rows.select(value.cast("double").alias("_value")).filter("_value is not null"), [F.col("_value")])
    n = numbered.count()
    return numbered.filter(F.col("row_order").isin((n + 1) // 2, (n + 2) // 2)).agg(F.avg("_value")).first()[0]


def benjamini_hochberg(rows: DataFrame, p_value: str, key: list[str], name: str = "q_value") -> DataFrame:
    """Add ``name``: the p-value adjusted for the false discovery rate over all rows.

    A row's value is the smallest ``p * rows / rank`` from its rank on.  Ranks
    are cut into bands; each band's minimum is passed on to the bands before
    it, so a band is the largest unit of work.  ``key`` tells rows with equal
    p-values apart and must be unique.
    """
    ranked = materialize(global_row_number(rows, [F.col(p_value), *[F.col(c) for c in key]], "_rank"))
    ranked = ranked.withColumns({
        "_band": F.floor((F.col("_rank") - 1) / _BAND),
        "_ratio": F.col(p_value) * (F.lit(float(ranked.count())) / F.col("_rank")),
    })
    lowest = ranked.groupBy("_band").agg(F.min("_ratio").alias("_lowest"))
    later = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = lowest.select("_band", F.min("_lowest").over(later).alias("_later"))
    within = Window.partitionBy("_band").orderBy(F.desc("_rank")).rowsBetween(Window.unboundedPreceding, 0)
    adjusted = F.least(F.lit(1.0), F.min("_ratio").over(within), F.col("_later"))
    return ranked.join(F.broadcast(lowest), "_band").withColumn(name, adjusted).select(*rows.columns, name)
