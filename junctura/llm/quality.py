"""Text quality classifier learned from trusted good documents and unlabelled web text.

A logistic model on byte frequencies and repetition measures minimises the
non-negative unbiased risk of positive-unlabelled learning: the loss of the
trusted positives, weighted by the share of good documents, plus the loss the
unlabelled text leaves for the bad ones, which is never allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.llm.samples import bounded_sample
from junctura.llm.words import bounded_batches, text_bytes, word_hashes

# Most documents of either kind that a fit reads; scoring always covers every document.
FIT_DOCUMENTS = 20_000
_MEASURES = 5


@dataclass
class QualityModel:
    """Standardisation, weights and bias of a fitted model."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -500, 500)))


def text_features(column: pa.Array) -> np.ndarray:
    """One row per text: roots of its byte frequencies, then word and repetition measures; zeros for an empty text."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    counts = np.zeros((len(sizes), 256), np.float32)
    for i in range(len(sizes)):
        counts[i] = np.bincount(data[offsets[i] : offsets[i + 1]], minlength=256)
    hashes, first = word_hashes(data, offsets)
    words = np.diff(first)
    owner = np.repeat(np.arange(len(words)), words)
    measures = np.zeros((len(sizes), _MEASURES), np.float32)
    if len(hashes):
        order = np.lexsort((hashes, owner))
        same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        again = np.bincount(owner[order][1:][same], minlength=len(words))
        runs = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        twice = np.bincount(owner[1:][runs], minlength=len(words))
        share = np.maximum(words, 1)
        measures[:, 0] = again / share
        measures[:, 1] = np.sqrt(twice / share)
        measures[:, 2] = np.log1p(words)
        measures[:, 3] = np.log1p(sizes / share)
        measures[:, 4] = words > 0
    return np.hstack([np.sqrt(counts / np.maximum(sizes, 1)[:, None]), measures]).astype(np.float32)


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.02) -> QualityModel:
    """Fit by gradient steps on the non-negative risk, with logistic loss and light weight decay."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    known, web = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    weights, first, second = np.zeros(known.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        good = 1 / (1 + np.exp(-(known @ weights[:-1] + weights[-1])))
        any_ = 1 / (1 + np.exp(-(web @ weights[:-1] + weights[-1])))
        negative_risk = -np.log1p(-any_ + 1e-9).mean() + prior * np.log1p(-good + 1e-9).mean()
        from_web = np.append(any_ @ web, any_.sum()) / len(web)
        from_known = np.append(good @ known, good.sum()) / len(known)
        negative = from_web - prior * from_known
        positive_part = prior * (from_known - np.append(known.mean(0), 1.0))
        gradient = positive_part + negative if negative_risk >= 0 else -negative
        gradient[:-1] += 1e-4 * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights[:-1], float(weights[-1]))


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimated share of good documents in unlabelled text, from trusted positives alone.

    Above any score, unlabelled text holds at least that share of what the
    positives hold.  The smallest such ratio is the estimate; its threshold is
    chosen with allowance for chance.  Each half is scored by a model of the other.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    models = [minimise_risk(positive[i::2], unlabelled[i::2], 0.5) for i in (1, 0)]
    known, web = (np.sort(np.concatenate([m.margin(x[i::2]) for i, m in enumerate(models)])) for x in (positive, unlabelled))
    good, any_ = (1 - np.searchsorted(x, known) / len(x) for x in (known, web))
    chance = np.sqrt(np.log(40) / 2) * (len(known) ** -0.5 + len(web) ** -0.5)
    best = ((any_ + chance) / good).argmin()
    return float(np.clip(any_[best] / good[best], 0.01, 1.0))


def place_threshold(model: QualityModel, positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Move the bias so that the share of unlabelled text scored 0.5 or more is about ``prior``.

    Within chance of that share, the widest gap between margins parts good
    from bad.  At most one in a thousand trusted positives may fall below 0.5.
    """
    margins = np.sort(model.margin(unlabelled))
    place, chance = (1 - prior) * len(margins), 2 * np.sqrt(len(margins))
    near = margins[max(0, int(place - chance)) : int(place + chance) + 2]
    widest = np.diff(near).argmax() if len(near) > 1 else 0
    edge = min(near[widest : widest + 2].mean(), np.quantile(model.margin(positive), 0.001))
    return replace(model, bias=model.bias - float(edge))


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS, prior: float | None = None) -> QualityModel | None:
    """Learn from ``labels`` (``doc_id``, ``quality``) and the texts of ``documents``.

    Positives are documents labelled 1; unlabelled text is drawn from all of
    ``documents``.  Each is a sample of at most ``most`` documents, chosen by
    a hash of the id.  Without ``prior``, the share of good documents is
    estimated (``class_prior``); other labels are never read.  Without
    positives there is no model (None).
    """
    good = bounded_sample(labels.filter("doc_id is not null and quality = 1").select("doc_id"), "doc_id", most).withColumn("good", F.lit(True))
    web = bounded_sample(documents.filter("doc_id is not null").select("doc_id"), "doc_id", most).withColumn("web", F.lit(True))
    chosen = good.join(web, "doc_id", "full").groupBy("doc_id").agg(F.max("good").alias("good"), F.max("web").alias("web"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in text_features(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1), batch.column(2)], ["features", "good", "web"])

    # `chosen` holds at most 2 * most ids.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good", "web")
    rows = sample.mapInArrow(measure, "features binary, good boolean, web boolean").toArrow()
    if not rows.num_rows:
        return None
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
    good, web = (np.array(rows[c].fill_null(False)) for c in ("good", "web"))
    if not good.any() or not web.any():
        return None
    known, unlabelled = features[good], features[web]
    prior = class_prior(known, unlabelled) if prior is None else prior
    return place_threshold(minimise_risk(known, unlabelled, prior), known, unlabelled, prior)


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every document.

    Null and empty texts get the score of a text without bytes.  Without a
    model every score is 0.5.
    """
    if model is None:
        return documents.withColumn("quality_score", F.lit(0.5))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = bounded_batches(iter([pa.RecordBatch.from_arrays([text], ["text"])]), 0)
        return pa.array(np.concatenate([shared.value.score(text_features(part.column(0))) for part in parts] or [[]]), pa.float64())

    return documents.withColumn("quality_score", score(F.col("text")))
