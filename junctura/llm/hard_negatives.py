"""Hard-negative mining: rows of another label that score nearly as high for an anchor as its own positives.

Anchors meet all rows in blocks.  Tiles of a block are multiplied by Strassen's
recursion on whole numbers, so scores are exact.  The best rows of each tile
are merged into those found before, first within a block, then across blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctura.llm.vectors import matrix
from junctura.runtime import materialize

ANCHORS, ROWS, LEAST_BLOCKS = 16384, 65536, 24
TILE = 1024
_LEAF = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion; odd sides are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * inner
        if bound < 2.0**53:  # floating-point sums of these whole numbers are exact, and much faster
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Heaps:
    """The ``k`` best (score, id) of every key, ties to the smaller id; pushed candidates merge into those kept."""

    def __init__(self, k: int):
        self._k, self._kept = k, [np.zeros(0, np.int64)] * 3

    def push(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        keys, scores, ids = (np.concatenate([old, new]) for old, new in zip(self._kept, (keys, scores, ids)))
        order = np.lexsort((ids, -scores, keys))
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        place = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
        best = place < self._k
        self._kept = [keys[best], scores[order][best], ids[order][best]]

    def rows(self) -> list[np.ndarray]:
        return self._kept


def _in_blocks(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Let every block of ``anchors`` meet every block of ``rows`` in ``search``.

    Both have vec_id, label and embedding; ``anchors`` also the scores of its
    positives.  Blocks are cut by hash, and small tables into enough blocks to
    keep a cluster busy.
    """
    n, asking = rows.count(), anchors.count()
    across = max(1, -(-n // ROWS), min(LEAST_BLOCKS, -(-n // TILE)))
    down = max(1, -(-asking // ANCHORS))
    spot = F.xxhash64("vec_id")
    left = anchors.select(
        F.pmod(spot, F.lit(down)).cast("int").alias("down"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across"),
        F.lit(True).alias("asks"), "vec_id", "label", "embedding", "targets",
    )
    right = rows.select(
        F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"), F.pmod(spot, F.lit(across)).cast("int").alias("across"),
        F.lit(False).alias("asks"), "vec_id", "label", "embedding", F.lit(None).cast("array<bigint>").alias("targets"),
    )

    def run(group: pa.Table) -> pa.Table:
        asks = np.array(group["asks"], bool)
        one, other = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
        found = search(one, tiles(one, other))
        return pa.table(found)

    def tiles(one: pa.Table, other: pa.Table):
        """Rows and columns of every tile with their scores."""
        a, b = matrix(one["embedding"], np.int64), matrix(other["embedding"], np.int64).T
        ids, labels = np.array(other["vec_id"], np.int64), np.array(other["label"], np.int64)
        for i in range(0, len(one) if len(other) else 0, TILE):
            for j in range(0, len(other), TILE):
                yield i, multiply(a[i : i + TILE], b[:, j : j + TILE]), ids[j : j + TILE], labels[j : j + TILE]

    return left.unionByName(right).groupBy("down", "across").applyInArrow(run, schema)


def _best(found: DataFrame, key: list[str], row: str, score: str, k: int) -> DataFrame:
    """The ``k`` best rows of every key over all blocks, numbered from 1."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """Mine negatives for every row where ``is_anchor`` holds.

    ``table`` has ``vec_id`` and ``label``, both whole numbers, and
    ``embedding``, a list of whole numbers of one length.  An anchor's
    positives are its ``positives`` best other rows of the same label by inner
    product.  Each of them takes the ``negatives`` best rows of other labels
    that score between ``least_percent`` and ``most_percent`` of it.  Ties go
    to the smaller vec_id.  Rows with a null take no part; of rows that repeat
    an id, the smallest by label and vector counts.  Positives without such
    rows, and anchors without positives, give none.
    """
    usable = table.filter("vec_id is not null and label is not null and embedding is not null")
    usable = usable.filter(~F.exists("embedding", lambda x: x.isNull()))
    rows = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("row"))
    rows = materialize(rows.select("vec_id", "row.label", "row.embedding"))
    anchors = materialize(rows.filter(is_anchor))

    def alike(one: pa.Table, tiles) -> dict:
        own, labels, heaps = np.array(one["vec_id"], np.int64), np.array(one["label"], np.int64), Heaps(positives)
        for i, scores, ids, kinds in tiles:
            here = slice(i, i + len(scores))
            row, column = np.nonzero((labels[here, None] == kinds) & (own[here, None] != ids))
            heaps.push(row + i, scores[row, column], ids[column])
        row, score, found = heaps.rows()
        return {"anchor_id": own[row], "positive_id": found, "positive_score": score}

    blank = F.lit(None).cast("array<bigint>")
    near = _in_blocks(rows, anchors.withColumn("targets", blank), alike, "anchor_id long, positive_id long, positive_score long")
    near = materialize(_best(near, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"))
    # A positive score asks for the same window whichever positive has it.
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("targets"))

    def within(one: pa.Table, tiles) -> dict:
        own, labels, heaps = np.array(one["vec_id"], np.int64), np.array(one["label"], np.int64), Heaps(negatives)
        asked = one["targets"].combine_chunks()
        sizes = np.diff(np.asarray(asked.offsets))
        targets, owner = np.array(asked.flatten(), np.int64), np.repeat(np.arange(len(one)), sizes)
        for i, scores, ids, kinds in tiles:
            found = [(np.zeros(0, np.int64),) * 3]
            for t in np.flatnonzero((owner >= i) & (owner < i + len(scores))):
                line = scores[owner[t] - i]
                fits = (100 * line >= least_percent * targets[t]) & (100 * line <= most_percent * targets[t])
                column = np.flatnonzero(fits & (kinds != labels[owner[t]]))
                found.append((np.full(len(column), t), line[column], ids[column]))
            heaps.push(*map(np.concatenate, zip(*found)))
        target, score, found = heaps.rows()
        return {"anchor_id": own[owner[target]], "positive_score": targets[target], "negative_id": found, "negative_score": score}

    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    hard = _in_blocks(rows, anchors.join(windows, "vec_id"), within, schema)
    hard = _best(hard, ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
