"""Main axes along which runs differ in their junction profiles, to show batch effects.

The run-junction matrix stays distributed, with all cells of a junction in one
part.  A part multiplies a block of vectors over the runs by its junctions and
their transpose at once, so each step reads the matrix once and shuffles only a
few numbers per run.  All blocks together span a growing Krylov space, in which
the principal components are read off.  The driver sees one block at a time, to
broadcast it, and square matrices as wide as that space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.operators.run_profiles import JUNCTION_KEY
from junctura.runtime import deal_out, materialize, sized_broadcast

COMPONENTS = 5
_SPARE = 15  # vectors in a block beyond the components asked for; they speed convergence up
_ACCURACY = 1e-9  # largest error left in a component, relative to the total variance
_ROUNDING = 1e-26  # squared share of a vector that may be rounding alone
_VECTORS = "run int, vectors array<double>"
_CELL = np.dtype([("run", "<i4"), ("reads", "<i8")])
_CELLS_PER_ROW = 100  # keeps batches of packed rows small
_CELLS_PER_TILE = 4_000_000


def _packed(reads: DataFrame) -> DataFrame:
    """Rows of up to ``_CELLS_PER_ROW`` cells of one junction; a junction's rows follow each other."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            junctions = batch.column(0).to_numpy()
            cells = np.empty(len(batch), _CELL)
            cells["run"], cells["reads"] = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            changes = np.flatnonzero(junctions[1:] != junctions[:-1]) + 1
            cuts = np.union1d(changes, np.arange(0, len(batch), _CELLS_PER_ROW))
            rows = [part.tobytes() for part in np.split(cells, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(junctions[cuts]), pa.array(rows, pa.binary())], ["junction", "cells"])

    return reads.mapInArrow(pack, "junction long, cells binary")


def _cells(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(1).to_pylist()), _CELL)


def _tiles(batches: Iterator[pa.RecordBatch], per_read: np.ndarray) -> Iterator[np.ndarray]:
    """The profile values of a part's junctions (rows) in all runs (columns), some whole junctions at a time.

    Tiles hold zeros too: observed junctions are annotated ones, most of which many runs share.
    """
    height = max(1, _CELLS_PER_TILE // len(per_read))
    tile, filled, last = np.zeros((height, len(per_read))), 0, None
    for batch in batches:
        if not len(batch):
            continue
        junctions, cells = batch.column(0).to_numpy(), _cells(batch)
        begins = np.append(not filled or junctions[0] != last, junctions[1:] != junctions[:-1])
        rows = np.repeat(filled - 1 + np.cumsum(begins), pc.binary_length(batch.column(1)).to_numpy() // _CELL.itemsize)
        columns, values = cells["run"], np.log1p(cells["reads"] * per_read[cells["run"]])
        while (fits := np.searchsorted(rows, height)) < len(rows):
            tile[rows[:fits], columns[:fits]] = values[:fits]
            yield tile
            tile[:] = 0
            rows, columns, values = rows[fits:] - height, columns[fits:], values[fits:]
        tile[rows, columns] = values
        filled, last = int(rows[-1]) + 1, junctions[-1]
    if filled:
        yield tile[:filled]


def _summed(packed: DataFrame, width: int, task: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> DataFrame:
    """``task`` gives ``width`` numbers for every run from some junctions; their sums over all junctions."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = task(batches)
        lists = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, width, dtype=np.int32), sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), lists], ["run", "vectors"])

    # Every task returns all runs, so the number of tasks must not grow with the rows.
    few = packed.coalesce(2 * packed.sparkSession.sparkContext.defaultParallelism)
    sums = [F.sum(F.col("vectors")[i]) for i in range(width)]
    return materialize(few.mapInArrow(part, _VECTORS).groupBy("run").agg(F.array(*sums).alias("vectors")))


def _matrix(rows: DataFrame, count: int) -> np.ndarray:
    """The vectors of all runs, in the order of their numbers."""
    table = rows.select("run", "vectors").toArrow().combine_chunks()
    values = _values(table.column("vectors").combine_chunks())
    matrix = np.zeros((count, values.shape[1]))
    matrix[table.column("run").to_numpy()] = values
    return matrix


def _reads_per_run(packed: DataFrame, count: int) -> np.ndarray:
    def task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((count, 1))
        for batch in batches:
            cells = _cells(batch)
            sums[:, 0] += np.bincount(cells["run"], cells["reads"], count)
        return sums

    return _matrix(_summed(packed, 1, task), count)[:, 0]


def _total_variance(packed: DataFrame, per_read: np.ndarray) -> float:
    """Squared distances of all values from their junction's mean over the runs."""
    shared = packed.sparkSession.sparkContext.broadcast(per_read)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for tile in _tiles(batches, shared.value):
            apart = tile - tile[:, :1]  # exactly 0 where all runs are equal
            total += float(((apart - apart.mean(1, keepdims=True)) ** 2).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    return packed.mapInArrow(task, "total double").agg(F.sum("total")).first()[0] or 0.0


def _times_both(packed: DataFrame, per_read: np.ndarray, width: int, block: DataFrame | None = None) -> DataFrame:
    """``block`` times the matrix of values and its transpose, not yet centred.

    Without a block, random weights of the junctions times the matrix.
    """
    vectors = None if block is None else _matrix(block, len(per_read))
    shared = packed.sparkSession.sparkContext.broadcast((per_read, vectors))

    def task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        per_read, vectors = shared.value
        random, sums = np.random.default_rng(TaskContext.get().partitionId()), np.zeros((len(per_read), width))
        for tile in _tiles(batches, per_read):
            sums += tile.T @ (random.standard_normal((len(tile), width)) if vectors is None else tile @ vectors)
        return sums

    return _summed(packed, width, task)


def _values(column: pa.Array) -> np.ndarray:
    """The lists of a column as rows of a matrix."""
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def _inner_products(rows: DataFrame) -> np.ndarray:
    """Inner products of all pairs of columns; a last column of ones gives their sums and the number of rows."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = _values(batch.column(0))
            values = np.hstack([values, np.ones((len(values), 1))])
            total = total + values.T @ values
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    parts = rows.select("vectors").mapInArrow(part, "products array<double>")
    cells = parts.select(F.posexplode("products").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"))
    flat = np.array([r["value"] for r in cells.orderBy("cell").collect()])
    return flat.reshape(int(np.sqrt(len(flat))), -1)


def _combined(rows: DataFrame, matrix: np.ndarray, shift: np.ndarray) -> DataFrame:
    """Every run's vector entries times ``matrix``, plus ``shift``."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = _values(batch.column(1)) @ matrix + shift
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(values))], ["run", "vectors"])

    return materialize(rows.select("run", "vectors").mapInArrow(combine, _VECTORS))


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = left.join(right.select("run", F.col("vectors").alias("_more")), "run")
    return materialize(joined.select("run", F.concat("vectors", "_more").alias("vectors")))


def _project(basis: DataFrame | None, known: int, block: DataFrame) -> tuple[DataFrame, np.ndarray, float]:
    """``block`` without its means and its part in ``basis``, that part's coordinates, and the largest square it had."""
    rows = block if basis is None else _beside(basis, block)
    products = _inner_products(rows)
    across, means = products[:known, known:-1], products[-1, known:-1] / products[-1, -1]
    outside = _combined(rows, np.vstack([-across, np.eye(len(means))]), -means)
    return outside, across, np.diag(products)[known:-1].max()


def _orthonormal(basis: DataFrame | None, known: int, block: DataFrame, least: float) -> tuple[DataFrame, int]:
    """Orthonormal vectors spanning ``block``, apart from directions below ``least`` (squared), and how many there are."""
    for _ in range(2):  # the second pass mends what rounding left in the first
        sizes, axes = np.linalg.eigh(_inner_products(block)[:-1, :-1])
        kept = sizes > max(least, 1e-13 * sizes.max())
        if not kept.any():
            return block, 0
        turned = _combined(block, axes[:, kept] / np.sqrt(sizes[kept]), np.zeros(kept.sum()))
        block, least = _project(basis, known, turned)[0], 0.0
    return block, int(kept.sum())


def run_components(observations: DataFrame, n: int = COMPONENTS) -> DataFrame:
    """Principal components of the runs' junction profiles: sample_dir, component, tissue, score and variance_share.

    Each junction's values are centred over the runs with reads.  Components
    count from 1 by falling variance; there are fewer than ``n`` if fewer have
    any.  The first run (by name) with a score other than 0 has a positive one.
    """
    seen = observations.filter("unique_reads > 0")
    runs = materialize(seen.groupBy("sample_dir", "tissue").agg(F.count(F.lit(1)).alias("rows")))
    total = runs.agg(F.sum("rows")).first()[0] or 0
    pairs = runs.groupBy("sample_dir").agg(F.min("tissue").alias("tissue")).rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    runs = materialize(observations.sparkSession.createDataFrame(pairs, "sample_dir string, tissue string, run int"))
    junctions = materialize(seen.select(*JUNCTION_KEY).distinct().withColumn("junction", F.monotonically_increasing_id()))
    # Numbers in place of names make rows small to shuffle and quick to sort.
    rows = seen.join(sized_broadcast(runs.select("sample_dir", "run")), "sample_dir").join(sized_broadcast(junctions), JUNCTION_KEY)
    rows = deal_out(rows.select("junction", "run", "unique_reads"), ["junction"], total)
    reads = rows.groupBy("junction", "run").agg(F.max("unique_reads").alias("reads")).sortWithinPartitions("junction")
    # Kept where it was computed, as stored files would not keep a junction's rows in one part.
    packed = _packed(reads).persist(StorageLevel.DISK_ONLY)
    try:
        return _components(runs, packed, n)
    finally:
        packed.unpersist()


def _components(runs: DataFrame, packed: DataFrame, n: int) -> DataFrame:
    count, width = runs.count(), n + _SPARE
    empty = runs.select("sample_dir", F.lit(0).alias("component"), "tissue", F.lit(0.0).alias("score"), F.lit(0.0).alias("variance_share"))
    if count < 2:
        return empty.limit(0)
    per_read = 1_000_000.0 / _reads_per_run(packed, count)
    total = _total_variance(packed, per_read)
    if total <= 0:
        return empty.limit(0)

    # Starting from the profiles keeps runs with equal profiles equal throughout.
    outside, _, size = _project(None, 0, _times_both(packed, per_read, width))
    block, added = _orthonormal(None, 0, outside, _ROUNDING * size)
    basis, known, inner = None, 0, np.zeros((0, 0))
    while added:
        image = _times_both(packed, per_read, added, block)
        basis, known = block if basis is None else _beside(basis, block), known + added
        outside, across, size = _project(basis, known, image)
        inner = np.hstack([np.vstack([inner, across[: known - added].T]), across])
        variances, axes = np.linalg.eigh((inner + inner.T) / 2)
        variances, axes = variances[::-1][:n], axes[:, ::-1][:, :n]
        # Only the newest vectors have images outside the space: that part is what the components still lack.
        lacking = axes[-added:].T @ _inner_products(outside)[:-1, :-1] @ axes[-added:]
        if np.sqrt(np.diag(lacking).max()) <= _ACCURACY * total:
            break
        block, added = _orthonormal(basis, known, outside, _ROUNDING * size)
    if basis is None:
        return empty.limit(0)

    real = variances > 1e-12 * total
    variances, axes = variances[real], axes[:, real]
    scores = _combined(basis, axes * np.sqrt(variances), np.zeros(len(variances)))
    scores = scores.join(runs, "run").select("sample_dir", "tissue", F.posexplode("vectors").alias("place", "score"))
    shares = F.array(*[F.lit(float(v / total)) for v in variances])
    noise_level = F.array(*[F.lit(float(1e-9 * np.sqrt(v))) for v in variances])
    scores = scores.withColumn("score", F.when(F.abs("score") > noise_level[F.col("place")], F.col("score")).otherwise(0.0))
    signs = scores.filter("score <> 0").groupBy("place").agg(F.signum(F.min_by("score", "sample_dir")).alias("sign"))
    return scores.join(F.broadcast(signs), "place").select(
        "sample_dir", (F.col("place") + 1).alias("component"), "tissue",
        (F.col("score") * F.col("sign")).alias("score"), shares[F.col("place")].alias("variance_share"),
    )
