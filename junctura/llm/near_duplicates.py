"""Near-duplicate documents: a similarity join on five-word shingles with Bayesian candidate pruning.

Texts that share a band of MinHash values are candidates.  Their MinHash
values are compared a few at a time; a pair is dropped once the posterior
probability that its Jaccard similarity reaches the threshold falls below a
tolerance.  What remains is verified exactly on the shingle sets.

Equal texts are collapsed first.  Candidates meet in the group of the smallest
text of their band, so a text takes part in few groups; large groups are
compared block by block and give one row per text, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.llm.vectors import local_roots
from junctura.llm.words import bounded_batches, mix, shingle_hashes, text_bytes, word_hashes
from junctura.operators.graph import connected_components
from junctura.runtime import materialize

SIMILARITY = 0.8
TOLERANCE = 1e-6
HASHES, BAND = 96, 4  # a pair at 0.8 shares a band with probability 1 - 3e-6
_STEP = 16
_BLOCK_TEXTS = 256
_SLICE = 1 << 15
_seeds = np.random.default_rng(31).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE, hashes: int = HASHES) -> list[int]:
    """Fewest equal values among the first n MinHash values that keep a pair, for n = 0 .. ``hashes``.

    Under a uniform prior, P(similarity >= s | m of n equal) is the chance of
    at most m successes in n + 1 trials of probability s.
    """
    fewest = []
    for n in range(hashes + 1):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def _signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values per text; zeros for a text without shingles."""
    out = np.zeros((len(first) - 1, HASHES), np.uint32)
    full = np.flatnonzero(np.diff(first))
    a = 0
    while a < len(full):
        b = max(a + 1, int(np.searchsorted(first[full], first[full[a]] + _SLICE)))
        low, high = first[full[a]], first[full[b - 1] + 1]
        part, heads = shingles[low:high], first[full[a:b]] - low
        for k in range(HASHES):
            out[full[a:b], k] = np.minimum.reduceat(part * _seeds[k], heads) >> np.uint64(32)
        a = b
    return out


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: two hashes of its word sequence, and its MinHash values; null for texts without words."""
    for batch in bounded_batches(batches, 1):
        hashes, first = word_hashes(*text_bytes(batch.column(1)))
        counts = np.diff(first)
        filled = counts > 0
        place = (np.arange(len(hashes)) - np.repeat(first[:-1], counts)).astype(np.uint64)
        heads = first[:-1][filled]
        same = np.zeros((2, len(counts)), np.int64)
        for k, step in enumerate((np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93))):
            if len(heads):
                same[k, filled] = np.add.reduceat(mix(hashes + place * step), heads).view(np.int64)
        values = _signatures(*shingle_hashes(hashes, first))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(same[0], mask=~filled),
                pa.array(same[1], mask=~filled),
                pa.array([v.tobytes() for v in values], pa.binary(), mask=~filled),
            ],
            ["doc", "words_a", "words_b", "minhash"],
        )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, HASHES // BAND, BAND)
        keys = np.zeros(values.shape[:2], np.uint64) + np.arange(values.shape[1], dtype=np.uint64)
        for k in range(BAND):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
        rows = np.repeat(np.arange(len(values)), values.shape[1])
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(keys.ravel().view(np.int64))], ["doc", "band"])


def _jaccard(shingles: np.ndarray, owner: np.ndarray, texts: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact similarity of the pairs (left, right) of ``texts`` shingle sets."""
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    fresh = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))
    shingles, owner = shingles[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=texts)
    column = np.cumsum(np.append(False, shingles[1:] != shingles[:-1]))
    held = np.bincount(column)
    shared = held[column] > 1
    owner, column = owner[shared], np.cumsum(np.append(0, np.diff(column[shared]) > 0)) if shared.any() else column[:0]
    common = np.zeros((texts, texts), np.float64)
    width = max(1, (1 << 20) // texts)
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [a, a + width])
        grid = np.zeros((texts, width), np.float32)
        grid[owner[low:high], column[low:high] - a] = 1
        common += grid @ grid.T
    both = common[left, right]
    return both / np.maximum(sizes[left] + sizes[right] - both, 1)


def _compare(similarity: float, tolerance: float):
    fewest = least_matches(similarity, tolerance)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """Links within one block, or between two blocks, of one group."""
        group, low, high = (k.as_py() for k in key)
        texts = len(table)
        values = np.frombuffer(b"".join(table["minhash"].to_pylist()), np.uint32).reshape(texts, HASHES)
        block = np.array(table["block"])
        left, right = np.triu_indices(texts, 1)
        if low != high:
            across = block[left] != block[right]
            left, right = left[across], right[across]
        equal = np.zeros(len(left), np.int64)
        for n in range(_STEP, HASHES + 1, _STEP):
            equal += (values[left, n - _STEP : n] == values[right, n - _STEP : n]).sum(1)
            likely = equal >= fewest[n]
            left, right, equal = left[likely], right[likely], equal[likely]
        # A pair that shares several groups counts in the smallest one.
        groups = [frozenset(g) for g in table["groups"].to_pylist()]
        once = np.array([min(groups[i] & groups[j]) == group for i, j in zip(left, right)], bool)
        left, right = left[once], right[once]
        if len(left):
            hashes, first = shingle_hashes(*word_hashes(*text_bytes(table["text"].combine_chunks())))
            near = _jaccard(hashes, np.repeat(np.arange(texts), np.diff(first)), texts, left, right) >= similarity
            left, right = left[near], right[near]
        copies = np.array(table["copies"])
        links = np.bincount(left, copies[right], texts) + np.bincount(right, copies[left], texts)
        root = local_roots(texts, left, right)
        linked = np.flatnonzero(links)
        doc = table["doc"].combine_chunks()
        return pa.table({"doc": doc.take(pa.array(linked)), "root": doc.take(pa.array(root[linked])), "links": links[linked].astype(np.int64)})

    return compare


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per row of ``documents``: doc_id, class_id, n_links and kept.

    Two documents are linked when the Jaccard similarity of their five-word
    shingles reaches ``similarity``; a shorter text is one shingle.
    ``n_links`` counts linked documents, copies included; ``class_id`` is the
    smallest doc_id reachable by links, and ``kept`` marks that document.
    Documents without words (null or blank) link with nothing.  Rows repeating
    a doc_id count as documents of their own; equal ones are kept alike.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    kind = f"struct<doc_id:{documents.schema['doc_id'].dataType.simpleString()},text_hash:bigint>"
    profiles = materialize(
        documents.select(doc.alias("doc"), "text").mapInArrow(_profile, f"doc {kind}, words_a long, words_b long, minhash binary")
    )
    same = ["words_a", "words_b"]
    texts = materialize(
        profiles.filter("minhash is not null")
        .groupBy(*same)
        .agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"), F.min("minhash").alias("minhash"))
    )
    bands = texts.select("doc", "minhash").mapInArrow(_bands, f"doc {kind}, band long")
    shared = bands.groupBy("band").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = materialize(bands.join(shared, "band").select("doc", F.xxhash64("first").alias("group")).distinct())
    sizes = met.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_TEXTS).cast("int").alias("blocks"))
    groups = met.groupBy("doc").agg(F.collect_set("group").alias("groups"))  # at most one per band
    members = (
        groups.join(texts.select("doc", "copies", "minhash"), "doc")
        .join(documents.select(doc.alias("doc"), "text").dropDuplicates(["doc"]), "doc")
        .withColumn("group", F.explode("groups"))
        .join(sizes, "group")
        .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc", "copies", "minhash", "text", "groups", "group", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = materialize(
        members.groupBy("group", "low", "high").applyInArrow(_compare(similarity, tolerance), f"doc {kind}, root {kind}, links long")
    )
    links = found.groupBy("doc").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    classes = (
        texts.select(*same, "doc", "copies")
        .join(links, "doc", "left")
        .join(components.withColumnRenamed("node", "doc"), "doc", "left")
        .select(*same, F.coalesce("component", "doc").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    result = profiles.select("doc", *same).join(classes, same, "left")
    own = F.coalesce("class", "doc")
    return result.select(
        "doc.doc_id", own["doc_id"].alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), (own == F.col("doc")).alias("kept")
    )
