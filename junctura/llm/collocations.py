"""Phrases whose words occur together far more often than apart, mined by growing relations of occurrences.

The relation of length k lists where every frequent phrase of k words stands.
It is kept as blocks of texts, each sorted by place.  Two occurrences at
adjacent places of one piece overlap in all but their outer words, so merging
a block with itself gives the phrases one word longer.  These are counted over
all blocks, and only occurrences of frequent ones go on to the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctura.llm.words import bounded_batches, mix, segment_hashes, spans, text_bytes
from junctura.runtime import materialize, sized_broadcast

LEAST, LONGEST, TOP = 100, 5, 2000
NO_LANGUAGE = "und"
_BREAKS, _SPACES = [*b".,;:!?", *range(0x0A, 0x0E)], [0x20, 0x09]
_BLOCK_BYTES, _COUNTED_AT_ONCE, _SENT_AT_ONCE = 1 << 22, 1 << 22, 1 << 18

_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32
_is_break, _is_word = np.zeros(256, bool), np.ones(256, bool)
_is_break[_BREAKS] = True
_is_word[_BREAKS + _SPACES] = False
_byte_value = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_value[~_is_word] = 0

# A block holds numpy arrays as bytes: the step from each place to the next (int8), the distinct
# items (int64), and which of them stands at each place (uint32).
_RELATION = "steps binary, items binary, codes binary"
_WORDS = "words array<struct<item:bigint,word:string,n:bigint>>"


def _packed(steps: np.ndarray, items: np.ndarray, codes: np.ndarray) -> list[pa.Array]:
    kinds = zip((steps, items, codes), (np.int8, np.int64, np.uint32))
    return [pa.array([values.astype(kind).tobytes()], pa.binary()) for values, kind in kinds]


def occurrence_block(texts: pa.Array, language: str) -> pa.RecordBatch:
    """The words of some texts as one block of a relation, and the distinct words.

    A step is 1 between neighbours of one piece and 2 across a piece's end.
    """
    data, offsets = text_bytes(texts)
    data = _lower[data]
    inside = _is_word[data]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[heads] = inside[heads]
    ends[:-1] &= ~inside[1:]
    ends[heads[1:] - 1] = inside[heads[1:] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    seed = segment_hashes(np.frombuffer(language.encode() or b" ", np.uint8), np.zeros(1, np.int64), _byte_value + np.uint64(1))
    items = mix(segment_hashes(data, starts, _byte_value) + seed).view(np.int64) if len(starts) else np.zeros(0, np.int64)
    piece = np.cumsum(_is_break[data], dtype=np.int32)[starts] + np.searchsorted(offsets, starts, "right")
    steps = np.ones(len(starts), np.int8)
    steps[1:] += piece[1:] != piece[:-1]
    distinct, example, codes, counts = np.unique(items, return_index=True, return_inverse=True, return_counts=True)
    widths = (stops - starts)[example]
    letters = data[spans(starts[example], widths)]
    places = np.concatenate([[0], np.cumsum(widths)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(widths), pa.py_buffer(places), pa.py_buffer(letters)).cast(pa.string())
    words = pa.StructArray.from_arrays([pa.array(distinct), words, pa.array(counts)], ["item", "word", "n"])
    words = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pa.RecordBatch.from_arrays([pa.array([language]), *_packed(steps, distinct, codes), words], ["lang", "steps", "items", "codes", "words"])


def _occurrences(documents: DataFrame) -> DataFrame:
    """The relation of single words, written once; every block holds texts of one language."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 0, _BLOCK_BYTES):
            for language in batch.column(1).unique().to_pylist():
                here = pc.equal(batch.column(1), language)
                yield occurrence_block(batch.column(0).filter(here), language)

    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    return materialize(texts.mapInArrow(read, f"lang string, {_RELATION}, {_WORDS}").withColumn("block", F.monotonically_increasing_id()))


def _merged(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: place, left and right item of adjacent occurrences."""
    for block, steps, items, codes in zip(*batch.columns):
        steps = np.frombuffer(steps.as_buffer(), np.int8)
        items = np.frombuffer(items.as_buffer(), np.int64)[np.frombuffer(codes.as_buffer(), np.uint32)]
        next_to = np.flatnonzero(steps[1:] == 1)
        yield block.as_py(), np.cumsum(steps, dtype=np.int32)[next_to], items[next_to], items[next_to + 1]


def _in_parts(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(columns[0]), _SENT_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(c[a : a + _SENT_AT_ONCE]) for c in columns], names)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def counted() -> Iterator[pa.RecordBatch]:
        left, right = (np.concatenate(side) for side in zip(*waiting))
        pair = mix(left.view(np.uint64)) + right.view(np.uint64)
        _, example, n = np.unique(pair, return_index=True, return_counts=True)
        return _in_parts(["left", "right", "n"], left[example], right[example], n)

    for batch in batches:
        for _, _, left, right in _merged(batch):
            waiting.append((left, right))
            size += len(left)
            if size >= _COUNTED_AT_ONCE:
                yield from counted()
                waiting, size = [], 0
    if waiting:
        yield from counted()


def _place_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, place, left, right in _merged(batch):
            yield from _in_parts(["block", "place", "left", "right"], np.full(len(place), block), place, left, right)


def _pack(group: pa.Table) -> pa.Table:
    """One block of a relation from its rows, sorted by place."""
    group = group.combine_chunks().sort_by("place")
    steps = np.minimum(np.diff(np.asarray(group["place"]), prepend=0), 2)
    items, codes = np.unique(np.asarray(group["item"]), return_inverse=True)
    return pa.table([group["block"][:1], *_packed(steps, items, codes)], ["block", "steps", "items", "codes"])


def frequent_phrases(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): phrases of up to ``longest`` words that occur ``least`` times in a language, and its word count.

    ``phrases`` has lang, words and n; ``totals`` lang and total.
    """
    blocks = _occurrences(documents)
    words = blocks.select("lang", F.inline("words")).groupBy("lang", "item", "word").agg(F.sum("n").alias("n"))
    words = materialize(words)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    level = materialize(words.filter(F.col("n") >= least).select("item", "lang", F.array("word").alias("words"), "n"))
    found, relation = level.drop("item"), blocks.select("block", "steps", "items", "codes")
    for length in range(2, longest + 1):
        # Pairs are counted in large parts already; dealt out first, few tasks have to hold many different ones.
        pairs = relation.mapInArrow(_count_pairs, "left long, right long, n long").repartition("left", "right")
        pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("n"))
        pairs = materialize(pairs.filter(F.col("n") >= least))
        if length < longest:
            placed = relation.mapInArrow(_place_pairs, "block long, place int, left long, right long")
            placed = placed.join(sized_broadcast(pairs.select("left", "right")), ["left", "right"], "left_semi")
            placed = placed.select("block", "place", F.xxhash64("left", "right").alias("item"))
            relation = materialize(placed.groupBy("block").applyInArrow(_pack, f"block long, {_RELATION}"))
        last = level.select(F.col("item").alias("right"), F.element_at("words", -1).alias("word"))
        level = pairs.join(level.select(F.col("item").alias("left"), "lang", "words"), "left").join(last, "right").select(
            F.xxhash64("left", "right").alias("item"), "lang", F.array_append("words", F.col("word")).alias("words"), "n"
        )
        level = materialize(level)
        found = found.unionByName(level.drop("item"))
    return found, totals


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language whose words attract each other most.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in
    two where that explains it best: with ``l`` and ``r`` occurrences of the
    parts and ``n`` words in the language, its score is the smallest
    ``floor(1000 * a * n / (l * r))`` of all cuts.  A phrase inside a longer
    one that occurs as often is left out.  Words are compared without regard
    to the case of A-Z; punctuation and line ends close a piece, and phrases
    stay within pieces.  Null texts have no words, a null ``lang`` counts as
    ``und``, and every row counts, repeated ones too.  Words are told apart by
    64-bit hashes while their occurrences are merged.
    """
    found, totals = frequent_phrases(documents, least, longest)
    whole = lambda c: F.col(c).cast("decimal(15,0)")
    size = F.size("words")
    longer = found.filter(size > 2)
    inner = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    covered = longer.select("lang", F.explode(inner).alias("words"), "n").distinct()
    kept = found.filter(size > 1).join(covered, ["lang", "words", "n"], "left_anti").withColumnRenamed("n", "a")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, cut)"), "rest": F.expr("slice(words, cut + 1, size(words) - cut)")})
    cuts = cuts.join(found.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(found.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang")
    cuts = cuts.withColumn("share", F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("n")).withColumn("apart", whole("l") * whole("r"))
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(F.expr("share div apart").alias("score"), "cut", "l", "r")).alias("best"))
    phrases = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
