"""Exact top-k search by inner product through a pivot-distance index.

One more component makes all vectors equally long, so the largest inner
products belong to the nearest vectors.  Vectors are sorted by nearest pivot
and distance from it and cut into annuli.  Blocks of queries first search
their closest annuli; the triangle inequality then rules out every annulus
that cannot hold a better match, and the others are searched too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctura.llm.vectors import matrix, usable_vectors
from junctura.operators.ordering import global_row_number
from junctura.runtime import materialize

PIVOTS = 64
ANNULUS, QUERIES, FIRST_ANNULI = 2048, 1024, 4


def whole_components(vector: str, factor: int = 64) -> Column:
    """``floor(factor * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))


def top_matches(table: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    ``table`` has ``vec_id`` and ``embedding``, a list of whole numbers.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a row never matches its own id.  Null vectors, vectors with
    null components and vectors of unusual length take no part.
    """
    rows = materialize(table.select("vec_id", "embedding"))
    spark = table.sparkSession
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id", "embedding")).limit(PIVOTS).toArrow()
    pivots = matrix(sample["embedding"])
    pivots = np.hstack([pivots, np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))[:, None]])
    shared = spark.sparkContext.broadcast(pivots)

    def distances(column: pa.Array, query: bool) -> np.ndarray:
        vectors = matrix(column)
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
        vectors = np.hstack([vectors, last[:, None]])
        squared = (vectors**2).sum(1)[:, None] + (shared.value**2).sum(1) - 2 * vectors @ shared.value.T
        return np.sqrt(np.maximum(squared, 0))

    def key(query: bool):
        def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far = distances(batch.column(1), query)
                pivot = far.argmin(1)
                columns = [*batch.columns, pa.array(pivot), pa.array(far[np.arange(len(far)), pivot])]
                names = ["vec_id", "embedding", "pivot", "distance"]
                if query:
                    columns, names = [*columns, pa.array(list(far), pa.list_(pa.float64()))], [*names, "far"]
                yield pa.RecordBatch.from_arrays(columns, names)

        return keyed

    fields = f"vec_id {dict(rows.dtypes)['vec_id']}, embedding array<bigint>, pivot long, distance double"
    order = [F.col(c) for c in ("pivot", "distance", "vec_id", "embedding")]
    ring = lambda size: F.floor((F.col("row_order") - 1) / size)
    index = materialize(global_row_number(rows.mapInArrow(key(False), fields), order).withColumn("annulus", ring(ANNULUS)))
    asking = rows.filter(is_query).mapInArrow(key(True), fields + ", far array<double>")
    asking = materialize(global_row_number(asking, order).withColumn("block", ring(QUERIES)))

    annuli = index.groupBy("annulus", "pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"))
    reach = asking.select("block", F.posexplode("far").alias("pivot", "far")).groupBy("block", "pivot")
    reach = reach.agg(F.min("far").alias("near"), F.max("far").alias("far"))
    gap = F.greatest(F.lit(0.0), F.col("near") - F.col("outer"), F.col("inner") - F.col("far"))
    pairs = reach.join(annuli, "pivot").groupBy("block", "annulus").agg(F.min(gap).alias("gap"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("gap", "annulus"))
    pairs = materialize(pairs.withColumn("place", place))

    def search(chosen: DataFrame, queries: DataFrame) -> DataFrame:
        left = chosen.join(queries, "block").select("block", "annulus", F.lit(True).alias("asks"), "vec_id", "embedding", "least")
        right = chosen.join(index, "annulus").select(
            "block", "annulus", F.lit(False).alias("asks"), "vec_id", "embedding", F.lit(None).cast("long").alias("least")
        )
        return left.unionByName(right).groupBy("block", "annulus").applyInArrow(best, "query_id long, vec_id long, score long")

    def best(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        asks = np.array(group["asks"], bool)
        kind = np.float64 if longest < 2.0**52 else np.int64  # either is exact
        vectors, ids = matrix(group["embedding"], kind), np.array(group["vec_id"])
        least = np.array(group["least"].fill_null(np.iinfo(np.int64).min))[asks]
        scores = (vectors[asks] @ vectors[~asks].T).astype(np.int64)
        allowed = (scores >= least[:, None]) & (ids[asks][:, None] != ids[~asks])
        queries, found, values = [], [], []
        for i in np.flatnonzero(allowed.any(1)):
            own = np.flatnonzero(allowed[i])
            own = own[np.argsort(-scores[i, own], kind="stable")[:k]]
            queries.append(np.full(len(own), ids[asks][i]))
            found.append(ids[~asks][own])
            values.append(scores[i, own])
        none = [np.zeros(0, np.int64)]
        return pa.table({"query_id": np.concatenate(queries or none), "vec_id": np.concatenate(found or none), "score": np.concatenate(values or none)})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    first = search(pairs.filter(F.col("place") <= FIRST_ANNULI), asking.withColumn("least", F.lit(None).cast("long")))
    first = materialize(first.distinct().withColumn("rank", rank).filter(F.col("rank") <= k))
    least = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    bounded = materialize(asking.drop("far").join(least, "vec_id", "left"))
    # A match at least as good lies within this distance; a query with fewer than k matches searches everything.
    within = F.sqrt(F.greatest(F.lit(0.0), norm + F.lit(longest) - 2 * F.col("least")))
    limits = bounded.groupBy("block").agg(F.max(F.coalesce(within, F.lit(float("inf")))).alias("within"))
    rest = pairs.filter(F.col("place") > FIRST_ANNULI).join(limits, "block")
    rest = rest.filter(F.col("gap") <= F.col("within") * (1 + 1e-9) + 1e-6).select("block", "annulus")
    matches = first.drop("rank").unionByName(search(rest, bounded)).distinct()
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(table: DataFrame, factor: int = 64) -> DataFrame:
    """Usable vectors of ``table`` with whole components."""
    return usable_vectors(table).select("vec_id", whole_components("embedding", factor).alias("embedding"))
