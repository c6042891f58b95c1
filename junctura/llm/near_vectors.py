"""Near-duplicate embeddings through product quantisation with exact rerank.

Unit vectors are filed under their nearest coarse centroid, and the rest of
each vector is coded by one codeword per subspace.  A vector searches every
list it could share with a neighbour, reads asymmetric distances to the coded
vectors from lookup tables, and computes the exact cosine where the distance,
less the coding error, leaves a chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.llm.samples import bounded_sample
from junctura.llm.vectors import local_roots, matrix, usable_vectors
from junctura.operators.graph import connected_components
from junctura.runtime import materialize

COSINE = 0.95
FIT_VECTORS = 20_000  # centroids and codewords are fitted on at most this many vectors; all are indexed
SUBSPACES, CODEWORDS = 8, 256
# A neighbour's offset points anywhere, so across a list border it rarely exceeds this many standard deviations.
BORDER_DEVIATIONS = 3.0
_MEMBERS, _QUERIES = 1024, 2048


def _means(points: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """k-means centroids, started from the first points."""
    centroids = points[:k].copy()
    for _ in range(passes):
        near = (points @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, points)
        size = np.bincount(near, minlength=len(centroids))[:, None]
        centroids = np.where(size > 0, sums / np.maximum(size, 1), centroids)
    return centroids


@dataclass
class Codebook:
    """Coarse centroids, and per subspace its columns and codewords."""

    centroids: np.ndarray
    columns: list[np.ndarray]
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> Codebook:
        centroids = _means(units, lists)
        rest = units - centroids[cls._distances(units, centroids).argmin(1)]
        columns = [c for c in np.array_split(np.arange(units.shape[1]), SUBSPACES) if len(c)]
        return cls(centroids, columns, [_means(rest[:, c], CODEWORDS) for c in columns])

    @staticmethod
    def _distances(units: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return 1 + (centroids**2).sum(1) - 2 * units @ centroids.T

    def file(self, units: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, the lists to search (as a mask), its codes and its coding error."""
        squared = self._distances(units, self.centroids)
        own = squared.argmin(1)
        gaps = np.sqrt(np.maximum(self._between[own], 1e-12))
        reach = radius * min(1.0, BORDER_DEVIATIONS / sqrt(units.shape[1]))
        search = (squared - squared[np.arange(len(units)), own][:, None]) / (2 * gaps) <= reach
        search[np.arange(len(units)), own] = True
        rest = units - self.centroids[own]
        codes, error = np.empty((len(units), len(self.columns)), np.uint8), np.zeros(len(units))
        for k, (columns, words) in enumerate(zip(self.columns, self.codewords)):
            codes[:, k] = (rest[:, columns] @ words.T - (words**2).sum(1) / 2).argmax(1)
            error += ((rest[:, columns] - words[codes[:, k]]) ** 2).sum(1)
        return own, search, codes, np.sqrt(error)

    @property
    def _between(self) -> np.ndarray:
        norms = (self.centroids**2).sum(1)
        return norms[:, None] + norms - 2 * self.centroids @ self.centroids.T

    def coded_distances(self, queries: np.ndarray, codes: np.ndarray, own: int) -> np.ndarray:
        """Distance from each query to each coded vector of one list, from lookup tables."""
        rest, total = queries - self.centroids[own], np.zeros((len(queries), len(codes)), np.float32)
        for k, (columns, words) in enumerate(zip(self.columns, self.codewords)):
            part = rest[:, columns]
            table = (part**2).sum(1)[:, None] + (words**2).sum(1) - 2 * part @ words.T
            total += table.astype(np.float32)[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _unit(column) -> np.ndarray:
    rows = matrix(column)
    rows = rows / np.abs(rows).max(1, initial=1e-300)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def near_vector_classes(table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``table`` (``vec_id``, ``embedding``): vec_id, n_links, component_id and kept.

    Vectors are linked when their cosine, in double precision, reaches
    ``cosine``.  ``component_id`` is the smallest vec_id reachable by links and
    ``kept`` marks that vector.  Null, empty and zero vectors, vectors with
    null or non-finite components and vectors of unusual length link with
    nothing.  Equal vectors are searched once and counted as often as they occur.
    """
    usable = usable_vectors(table).filter(F.exists("embedding", lambda x: x != 0))
    vectors = materialize(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("copies"))
    )
    rows = vectors.count()
    sample = bounded_sample(vectors.select("vec", "embedding"), "vec", FIT_VECTORS).toArrow()
    plain = table.select("vec_id")
    if not rows:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    book = Codebook.fit(_unit(sample["embedding"]), max(1, min(isqrt(rows), len(sample) // 20)))
    shared, radius = table.sparkSession.sparkContext.broadcast(book), sqrt(2 - 2 * cosine)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, search, codes, error = shared.value.file(_unit(batch.column(0)), radius)
            lists = pa.array([np.flatnonzero(s) for s in search], pa.list_(pa.int64()))
            coded = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), lists, coded, pa.array(error)], names)

    names = ["embedding", "vec", "copies", "own", "search", "codes", "error"]
    kinds = dict(vectors.dtypes)
    filed = materialize(
        vectors.select(names[:3]).mapInArrow(
            file, f"embedding {kinds['embedding']}, vec {kinds['vec']}, copies long, own long, search array<long>, codes binary, error double"
        )
    )
    searching = filed.withColumn("list", F.explode("search"))
    # One row per list; large lists and many searches of one list are split into blocks that meet pairwise.
    members = filed.groupBy(F.col("own").alias("list")).agg(F.ceil(F.count(F.lit(1)) / _MEMBERS).alias("blocks"))
    queries = searching.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / _QUERIES).alias("parts"))
    grid = F.broadcast(materialize(members.join(queries, "list")))
    spot = F.xxhash64("vec")

    def spread(side: DataFrame, split: str, repeated: str, own: str, other: str, member: bool) -> DataFrame:
        return (
            side.join(grid, "list")
            .withColumn(own, F.pmod(spot, F.col(split)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(repeated) - 1)))
            .select("list", "block", "part", F.lit(member).alias("member"), *names)
        )

    both = spread(filed.withColumn("list", F.col("own")), "blocks", "parts", "block", "part", True).unionByName(
        spread(searching, "parts", "blocks", "part", "block", False)
    )

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        book, own = shared.value, key[0].as_py()
        is_member = np.array(group["member"], bool)
        inside, outside = np.flatnonzero(is_member), np.flatnonzero(~is_member)
        units, owner = _unit(group["embedding"]), np.array(group["own"])
        codes = np.frombuffer(b"".join(group["codes"].to_pylist()), np.uint8).reshape(len(group), -1)[inside]
        near = book.coded_distances(units[outside], codes, own) <= radius + np.array(group["error"])[inside] + 1e-4
        query, member = np.nonzero(near)
        query, member = outside[query], inside[member]
        exact = np.concatenate([np.einsum("ij,ij->i", units[query[a : a + 65536]], units[member[a : a + 65536]]) for a in range(0, len(query), 65536)] or [np.zeros(0)])
        ids = group["vec"].combine_chunks()
        number = np.unique(np.array(ids), return_inverse=True)[1]
        linked = (exact >= cosine) & (number[query] != number[member])
        query, member = query[linked], member[linked]
        # Where the member searches the query's list too, that search counts the link for the member.
        search = np.zeros((len(group), len(book.centroids)), bool)
        lists = group["search"].combine_chunks()
        search[np.repeat(np.arange(len(group)), lists.value_lengths()), lists.flatten()] = True
        only_here = ~search[member, owner[query]]
        copies = np.array(group["copies"])
        links = np.bincount(query, copies[member], len(group)) + np.bincount(member[only_here], copies[query[only_here]], len(group))
        root = local_roots(len(group), query, member)
        touched = np.unique(np.concatenate([query, member]))
        return pa.table({"vec": ids.take(pa.array(touched)), "root": ids.take(pa.array(root[touched])), "links": links[touched].astype(np.int64)})

    found = materialize(both.groupBy("list", "block", "part").applyInArrow(compare, f"vec {kinds['vec']}, root {kinds['vec']}, links long"))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("vec").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec")
    classes = (
        vectors.join(links, "vec", "left").join(components, "vec", "left")
        .select("embedding", F.coalesce("component", "vec").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    placed = usable.join(classes, "embedding").select("vec_id", "n_links", "component_id").distinct()
    result = plain.join(placed, "vec_id", "left")
    own = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), own.eqNullSafe(F.col("vec_id")).alias("kept"))
