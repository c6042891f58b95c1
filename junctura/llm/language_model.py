"""Bigram language model with deleted interpolation, trained and applied over a whole corpus.

The probability of a word after its predecessor mixes the bigram's and the
word's maximum-likelihood estimates with a uniform one.  The mixture weights
depend on how often the predecessor occurs; expectation-maximisation learns
them on documents whose own counts are deleted first.

Counting and scoring exchange n-gram counts, not words: documents are grouped
into chunks, each chunk sends its distinct n-grams once to the task that owns
their hash range, and gets their totals back in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctura.llm.words import mix, text_bytes, word_hashes
from junctura.runtime import materialize

_END = np.uint64(0x5851F42D4C957F2D)  # the token after a document's last word, and before its first
_CHUNK_BYTES = 6 << 20
_RANGE_WORDS = 2 << 20
_HELD_BACK = 20  # every 20th training document also serves to learn the mixture weights
# Hash bits that tell n-grams of one range apart: about one in 10^7 words and one in 10^6 bigrams is confused.
_KEY_BITS = {"word": 48, "pair": 40}
_STEPS_PER_OCTAVE = 4


def _pack(values: np.ndarray) -> bytes:
    """Compressed whole numbers: zstd over byte planes."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(data, size * 8, asbytes=True), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after every text, their predecessors, and the text of each."""
    column = texts.combine_chunks()
    hashes, first = word_hashes(*text_bytes(column))
    sizes = np.diff(first)
    tokens = np.insert(hashes, first[1:], _END)
    return tokens, np.append(_END, tokens[:-1]), np.repeat(np.arange(len(sizes)), sizes + 1)


def _keys(tokens: np.ndarray, previous: np.ndarray, range_bits: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct keys of the words and of the pairs, each with every token's position among them."""
    hashes = {"word": mix(tokens), "pair": mix(mix(previous) * np.uint64(3) + tokens)}
    return {k: np.unique(h >> np.uint64(64 - range_bits - _KEY_BITS[k]), return_inverse=True) for k, h in hashes.items()}


def _ask(range_bits: int):
    def ask(key: tuple, chunk: pa.Table) -> pa.Table:
        """One row per hash range: the chunk's distinct n-grams there and their counts in training text."""
        tokens, previous, text = _tokens(chunk["text"])
        learnt = np.array(chunk["learnt"], bool)[text]
        rows = {}
        for kind, (keys, place) in _keys(tokens, previous, range_bits).items():
            counts = np.bincount(place, learnt, len(keys)).astype(np.uint64)
            owner = keys >> np.uint64(_KEY_BITS[kind])
            cuts = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), len(keys))
            for a, b in zip(cuts[:-1], cuts[1:]):
                steps = np.diff(keys[a:b], prepend=owner[a] << np.uint64(_KEY_BITS[kind]))
                rows.setdefault(int(owner[a]), {})[kind] = (int(b - a), _pack(steps), _pack(counts[a:b]))
        none = (0, _pack(np.zeros(0)), _pack(np.zeros(0)))
        flat = [(r, key[0].as_py(), *found.get("word", none), *found.get("pair", none)) for r, found in sorted(rows.items())]
        return pa.table([pa.array(c) for c in zip(*flat)], names=_ASKED)

    return ask


_ASKED = ["range", "chunk", "words", "word_keys", "word_counts", "pairs", "pair_keys", "pair_counts"]
_ASKED_TYPE = "range long, chunk long, words long, word_keys binary, word_counts binary, pairs long, pair_keys binary, pair_counts binary"
_ANSWER_TYPE = "chunk long, range long, words long, word_totals binary, pairs long, pair_totals binary, all_tokens long, vocabulary long"


def _answer(key: tuple, asked: pa.Table) -> pa.Table:
    """Corpus totals for every chunk's n-grams of one range, in the order asked; one more row sums the range up."""
    answers = {}
    for kind in ("word", "pair"):
        sizes = asked[f"{kind}s"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpack(k, n)) for k, n in zip(asked[f"{kind}_keys"].to_pylist(), sizes)])
        counts = np.concatenate([_unpack(c, n) for c, n in zip(asked[f"{kind}_counts"].to_pylist(), sizes)])
        distinct, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
        if kind == "word":
            summary = int(totals.sum()), int((totals > 0).sum())
        answers[kind] = sizes, [_pack(t) for t in np.split(totals[place], np.cumsum(sizes)[:-1])]
    n = len(asked)
    empty = _pack(np.zeros(0))
    return pa.table(
        [
            pa.array([*asked["chunk"].to_pylist(), None], pa.int64()), pa.array([key[0].as_py()] * (n + 1), pa.int64()),
            pa.array([*answers["word"][0], 0]), pa.array([*answers["word"][1], empty]),
            pa.array([*answers["pair"][0], 0]), pa.array([*answers["pair"][1], empty]),
            pa.array([0] * n + [summary[0]]), pa.array([0] * n + [summary[1]]),
        ],
        names=[c.split()[0] for c in _ANSWER_TYPE.split(", ")],
    )


def _totals(answers: pa.Table, kind: str, place: np.ndarray) -> np.ndarray:
    """Corpus count of each token's word or pair, from the answers to its chunk."""
    ordered = answers.sort_by("range")
    parts = [_unpack(t, n) for t, n in zip(ordered[f"{kind}_totals"].to_pylist(), ordered[f"{kind}s"].to_pylist())]
    return np.concatenate(parts)[place].astype(np.float64)


def _estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context-frequency bucket, bigram estimate and word estimate; an unseen context leaves the word estimate."""
    alone = word / max(n, 1)
    together = np.where(context > 0, pair / np.maximum(context, 1), alone)
    return np.floor(np.log2(context + 1)).astype(np.int64), together, alone


def _deleted_events(range_bits: int, n: int):
    def events(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """How often each bucket and pair of estimates occurs, on a logarithmic grid, without the document's own counts."""
        tokens, previous, text = _tokens(chunk["text"])
        keys = _keys(tokens, previous, range_bits)
        left = {}
        for kind, (_, place) in keys.items():
            _, own, times = np.unique(text * np.int64(len(place) + 1) + place, return_inverse=True, return_counts=True)
            left[kind] = _totals(answers, kind, place) - times[own]
        # The context is the token before; a document's first context is the end token, its last token.
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        context = np.append(0, left["word"][:-1])
        context[starts] = left["word"][np.append(starts[1:], len(tokens)) - 1]
        bucket, together, alone = _estimates(left["pair"], context, left["word"], n)
        grid = [np.where(f > 0, np.round(np.log2(np.maximum(f, 1e-300)) * _STEPS_PER_OCTAVE), 1).astype(np.int64) for f in (together, alone)]
        cells, times = np.unique(np.stack([bucket, *grid]), axis=1, return_counts=True)
        return pa.table([*map(pa.array, cells), pa.array(times)], names=["bucket", "pair", "word", "times"])

    return events


def mixture_weights(cells: np.ndarray, vocabulary: int, passes: int = 50) -> np.ndarray:
    """Weights (pair, word, uniform) per bucket by expectation-maximisation over rows (bucket, pair, word, times).

    Estimates come as grid steps, 1 for zero.  One imagined event per
    component keeps every weight above zero.  Buckets without events weigh alike.
    """
    weights = np.full((65, 3), 1 / 3)
    if not len(cells):
        return weights
    bucket, times = cells[:, 0], cells[:, 3]
    chances = [np.where(cells[:, k] > 0, 0.0, 2.0 ** (cells[:, k] / _STEPS_PER_OCTAVE)) for k in (1, 2)]
    chances = np.stack([*chances, np.full(len(cells), 1 / (vocabulary + 1))], axis=1)
    for _ in range(passes):
        shares = weights[bucket] * chances
        shares *= (times / shares.sum(1))[:, None]
        expected = 1 + np.stack([np.bincount(bucket, shares[:, k], 65) for k in range(3)], axis=1)
        weights = expected / expected.sum(1, keepdims=True)
    return weights


def _score(range_bits: int, n: int, vocabulary: int, weights: np.ndarray):
    def score(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, previous, text = _tokens(chunk["text"])
        if not len(chunk):
            return pa.table([chunk["doc_id"], *[pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]], names=_SCORED)
        keys = _keys(tokens, previous, range_bits)
        word, pair = (_totals(answers, kind, keys[kind][1]) for kind in ("word", "pair"))
        end = word[-1]
        context = np.append(end, word[:-1])  # before a document's first word comes the last one's end token
        bucket, together, alone = _estimates(pair, context, word, n)
        mixed = weights[bucket, 0] * together + weights[bucket, 1] * alone + weights[bucket, 2] / (vocabulary + 1)
        each = lambda values: np.bincount(text, values, len(chunk))
        base = np.log10((word + 1) / (n + vocabulary + 1))
        return pa.table(
            [chunk["doc_id"], each(None).astype(np.int64), each(word > 0).astype(np.int64), each(base), each(np.log10(mixed))], names=_SCORED
        )

    return score


_SCORED = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


def score_texts(documents: DataFrame, learnt: Column) -> DataFrame:
    """Score every text with a model of the documents for which ``learnt`` holds.

    Returns per row doc_id, n_tokens (words and one end), n_known (tokens that
    occur in training text), train_tokens, base_score (log10 probability under
    add-one word frequencies) and score (under the interpolated model).  A
    null or empty text is an end token alone.  Rows are documents of their own.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    held_back = learnt & (spot % _HELD_BACK == 0)
    size = documents.agg(F.sum(F.octet_length("text") + F.lit(8))).first()[0] or 0
    chunks, range_bits = 1 + size // _CHUNK_BYTES, max(1, int(size // (6 * _RANGE_WORDS)).bit_length())
    first = 1 + chunks // _HELD_BACK  # these chunks hold the documents that teach the weights
    spread = F.shiftright(spot, 8)
    chunk = F.when(held_back, spread % first).otherwise(first + spread % chunks).cast("long")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"), chunk.alias("chunk"))

    asked = rows.select("text", "learnt", "chunk").groupBy("chunk").applyInArrow(_ask(range_bits), _ASKED_TYPE)
    answers = materialize(asked.groupBy("range").applyInArrow(_answer, _ANSWER_TYPE))
    n, vocabulary = (v or 0 for v in answers.filter("chunk is null").agg(F.sum("all_tokens"), F.sum("vocabulary")).first())
    answers = answers.filter("chunk is not null").select("chunk", "range", "words", "word_totals", "pairs", "pair_totals")

    teach = rows.filter(F.coalesce(held_back, F.lit(False))).select("text", "chunk").groupBy("chunk")
    events = teach.cogroup(answers.filter(F.col("chunk") < first).groupBy("chunk")).applyInArrow(
        _guarded(_deleted_events(range_bits, n), ["bucket", "pair", "word", "times"]), "bucket long, pair long, word long, times long"
    )
    cells = events.groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times")).toPandas().to_numpy(np.int64)  # a bounded grid
    weights = mixture_weights(cells, vocabulary)
    scored = rows.select("doc_id", "text", "chunk").groupBy("chunk").cogroup(answers.groupBy("chunk"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return scored.applyInArrow(
        _score(range_bits, n, vocabulary, weights), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    ).select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def _guarded(function, names: list[str]):
    """``function`` where the chunk has texts, else no rows."""
    none = pa.table([pa.array([], pa.int64()) for _ in names], names=names)
    return lambda key, chunk, answers: function(key, chunk, answers) if len(chunk) else none
