"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPOTS = 1 << 40


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest hashes of ``key``.

    Rows are thinned to about twice that number where they are read, so what
    is sorted and sent does not grow with the table.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(_SPOTS))
    share = min(1.0, 2 * most / max(1, rows.count()))
    return rows.filter(spot < int(share * _SPOTS)).orderBy(spot).limit(most)
