"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared.

    Left out are rows whose id or vector is null, vectors that are empty or
    hold null or non-finite components, and vectors of another length than
    most have.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select("vec_id", "embedding").filter("vec_id is not null and size(embedding) > 0").filter(~bad)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("embedding") == (lengths["length"] if lengths else 0))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """The vectors of a list column as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def local_roots(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``nodes``, the smallest node it reaches through the links (left, right)."""
    root = np.arange(nodes)
    while True:
        lowest = root.copy()
        np.minimum.at(lowest, left, root[right])
        np.minimum.at(lowest, right, root[left])
        lowest = lowest[lowest]
        if (lowest == root).all():
            return root
        root = lowest
