"""The closest known positions around each position of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctura.runtime import materialize, sized_broadcast

JUNCTION_KEY = ["seqname", "start", "end"]
_STRETCH = 1 << 16  # bases


def beside(rows: DataFrame, known: DataFrame, site: str) -> DataFrame:
    """Add ``<site>_before`` and ``<site>_after``: the closest ``site`` of ``known`` on either side, itself included.

    Chromosomes are cut into stretches.  A stretch lists its own known sites
    and carries the closest ones of the stretches before and after it, so each
    row looks only into its own stretch, however far its neighbours lie.
    """
    place = ["seqname", "_stretch"]
    stretch = F.floor(F.col(site) / _STRETCH).alias("_stretch")
    sites = known.select("seqname", stretch, site).groupBy(*place).agg(F.collect_set(site).alias("_sites"))
    stretches = rows.select("seqname", stretch).distinct().join(sites, place, "full")
    order = Window.partitionBy("seqname")
    passed = Window.unboundedPreceding, -1
    stretches = materialize(stretches.select(
        *place, F.coalesce("_sites", F.array().cast("array<bigint>")).alias("_sites"),
        F.last(F.array_max("_sites"), True).over(order.orderBy("_stretch").rowsBetween(*passed)).alias("_lower"),
        F.last(F.array_min("_sites"), True).over(order.orderBy(F.desc("_stretch")).rowsBetween(*passed)).alias("_upper"),
    ))
    below = F.array_max(F.filter("_sites", lambda x: x <= F.col(site)))
    above = F.array_min(F.filter("_sites", lambda x: x >= F.col(site)))
    return rows.withColumn("_stretch", stretch).join(sized_broadcast(stretches), place).select(
        *rows.columns, F.coalesce(below, "_lower").alias(f"{site}_before"), F.coalesce(above, "_upper").alias(f"{site}_after")
    )


def shift(site: str) -> Column:
    """Distance from the nearer of the two neighbours, negative below it; the one before counts when both are as near."""
    here, before, after = F.col(site), F.col(f"{site}_before"), F.col(f"{site}_after")
    nearer = F.when(after.isNull() | (here - before <= after - here), before).otherwise(after)
    return (here - nearer).alias(f"{site}_shift")


def nearest_sites(junctions: DataFrame, introns: DataFrame) -> DataFrame:
    """How far both ends of each junction lie from the closest starts and ends of annotated introns."""
    found = materialize(junctions.select(*JUNCTION_KEY))
    for site in ("start", "end"):
        found = beside(found, introns, site)
    return found.select(
        *JUNCTION_KEY, "start_before", "start_after", shift("start"), "end_before", "end_after", shift("end")
    )
