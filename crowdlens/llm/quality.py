"""Score text quality with a classifier learned from trusted positives and unlabelled web text.

Nobody labels what is wrong with web text; what there is are texts known to be good, and everything
else. The model is fitted on these two by the non-negative unbiased risk: with the share of good
texts among the unlabelled ones (the class prior) known, the risk on the unseen negatives is the
risk on unlabelled text less the positives' part of it, and never below zero. The prior is a statistic of
the whole corpus, taken from the scores of all its unlabelled texts.

The model sees how a text is written, not what it is about: shares of kinds of characters, lengths
of words and lines, and how often words and phrases repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.blocks import with_fields
from crowdlens.llm.storage import stored
from crowdlens.llm.words import Texts, shingle_sets, texts, words

#: Most positives, and most unlabelled texts, whose features the model is fitted on.
SAMPLE = 15_000
GOOD = 0.7

_MARKS = b".,!?;:|#$%&*@/<>{}[]()=_-+~^'\"\\`"
_KINDS = np.full(256, 5, np.int64)
_KINDS[:33] = 4
_KINDS[ord("a") : ord("z") + 1] = 0
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[ord("\n")] = 3
_KINDS[list(_MARKS)] = np.arange(6, 6 + len(_MARKS))
_N_KINDS = 6 + len(_MARKS)


def text_features(some: Texts) -> np.ndarray:
    """One row of numbers for each text; an empty text has zeros."""
    n = len(some.starts) - 1
    size = np.diff(some.starts)
    owner = np.repeat(np.arange(n, dtype=np.int64) * _N_KINDS, size)
    kinds = np.bincount(owner + _KINDS[some.data], minlength=n * _N_KINDS).reshape(n, _N_KINDS)
    found = words(some, lower=True)
    count = np.diff(found.first)
    of = np.repeat(np.arange(n), count)
    lengths = found.ends - found.starts
    same = np.zeros(len(of), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (of[1:] == of[:-1])
    total = lambda x: np.bincount(of, x, n) / np.maximum(count, 1)
    mean = total(lengths)
    distinct = [np.diff(shingle_sets(some, k).first) / np.maximum(count - k + 1, 1) for k in (1, 3)]
    return np.column_stack(
        [
            np.sqrt(kinds / np.maximum(size, 1)[:, None]),
            mean / 10,
            np.sqrt(np.maximum(total(lengths**2) - mean**2, 0)) / 10,
            total(same),
            *distinct,
            np.log1p(count) / 10,
            np.log1p(size / (kinds[:, 3] + 1)) / 10,
        ]
    ).astype(np.float32)


class Model(NamedTuple):
    """A network with one hidden layer over standardised features."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.center) / self.scale, -8, 8)
        a, b, c, d = self.weights
        return np.tanh(x @ a + b) @ c + d


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 1500, batch: int = 1024) -> Model:
    """Minimise the non-negative risk for this prior; without one, tell the two samples apart.

    All losses are logistic, so that the sigmoid of the output reads as a probability.
    """
    random = np.random.default_rng(11)
    both = np.concatenate([positive, unlabelled])
    width, hidden = both.shape[1], 24
    weights = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(())]
    model = Model(both.mean(0), both.std(0) + 1e-2, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p = positive[random.integers(len(positive), size=batch)]
        u = unlabelled[random.integers(len(unlabelled), size=batch)]
        x = np.clip((np.concatenate([p, u]) - model.center) / model.scale, -8, 8)
        inner = np.tanh(x @ weights[0] + weights[1])
        z = inner @ weights[2] + weights[3]
        good = _sigmoid(z)
        slope = np.zeros(2 * batch)
        if prior is None:
            slope[:batch], slope[batch:] = good[:batch] - 1, good[batch:]
        else:
            as_bad = np.logaddexp(0, z)
            negative = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
            if negative >= 0:
                slope[:batch] = prior * (good[:batch] - 1) - prior * good[:batch]
                slope[batch:] = good[batch:]
            else:  # an estimate below zero counts as zero, and only the positives' own risk has a slope
                slope[:batch] = prior * (good[:batch] - 1)
        slope /= batch
        back = slope[:, None] * weights[2] * (1 - inner**2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ slope + 1e-4 * weights[2], slope.sum()]
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            weights[k] = weights[k] - rate * change
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, counted: Callable[[Model, np.ndarray], np.ndarray]) -> float:
    """Share of good texts among all unlabelled ones.

    A model that tells two samples apart ranks the texts. Above a high enough rank all unlabelled
    texts are good, and there the share of unlabelled texts over that of positives is the prior; any
    lower rank gives a larger quotient. Ranks with under half of the positives are too noisy to use.
    ``counted`` tells for a model how many unlabelled texts of the corpus score below the first of some
    ascending limits, from each to the next, and from the last on.
    """
    model = _fit(positive[::2], unlabelled[::2], None, steps=600)
    high = np.sort(model.logits(positive[1::2] if len(positive) > 1 else positive))
    ranks = np.quantile(high, np.linspace(0.005, 0.5, 100))
    counts = counted(model, ranks)
    above = np.cumsum(counts[::-1])[::-1][1:] / counts.sum()
    return float(np.clip((above / (1 - np.searchsorted(high, ranks) / len(high))).min(), 0.05, 0.98))


def fit_quality(docs: DataFrame, good_ids: DataFrame, candidates: Column, sample: int = SAMPLE) -> Model:
    """Fit the model on documents whose ``doc_id`` is in ``good_ids`` and on unlabelled ones.

    ``candidates`` says which documents may serve as unlabelled text; where it says neither, as for a
    missing id, they do. Both samples hold ``sample`` texts at most, those with the smallest hashes; an
    id counts once among the good ones, whatever rows share it. Without good texts, or without unlabelled
    ones, there is nothing to learn: every text then scores 1, so none is rejected.
    """
    free = F.coalesce(candidates, F.lit(True)).alias("unlabelled")
    rows = stored(docs.select("doc_id", free, "text").mapInArrow(_featured, "doc_id long, unlabelled boolean, features binary"))
    order = F.xxhash64("doc_id", "features")
    good = good_ids.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    found = rows.join(F.broadcast(good), "doc_id").groupBy("doc_id").agg(F.min("features").alias("features"))  # sample ids at most
    unlabelled = rows.where("unlabelled").select("features")
    positive = _matrix(found.orderBy("doc_id"))
    other = _matrix(rows.where("unlabelled").orderBy(order, "features").limit(sample))
    if not len(positive) or not len(other):
        width = text_features(next(texts(pa.array([""])))).shape[1]
        return Model(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array(np.inf)])

    def counted(model: Model, limits: np.ndarray) -> np.ndarray:
        parts = unlabelled.mapInArrow(_histogram(model, limits), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(len(limits) + 1)
        out[parts["place"].to_numpy()] = parts["n"].to_numpy()
        return out

    return _fit(positive, other, estimate_prior(positive, other, counted))


def _matrix(rows: DataFrame) -> np.ndarray:
    return _unpacked(rows.select("features").toArrow()["features"])


def _unpacked(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stored features, one row for each text."""
    return np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(len(features), -1) if len(features) else np.zeros((0, 1))


def _histogram(model: Model, limits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many texts score between each two neighbouring limits."""

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(limits) + 1, np.int64)
        for batch in batches:
            if batch.num_rows:
                counts += np.bincount(np.searchsorted(limits, model.logits(_unpacked(batch["features"])), "right"), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["place", "n"])

    return histogram


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [row.tobytes() for some in texts(batch["text"]) for row in text_features(some)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), batch["unlabelled"], pa.array(found, pa.binary())], ["doc_id", "unlabelled", "features"]
        )


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to every document; null texts score as empty ones.

    A column of that name is replaced; all others stay.
    """
    schema = with_fields(docs.schema, quality=T.DoubleType())
    return docs.mapInArrow(_scored(model, schema.names), schema)


def _scored(model: Model, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_sigmoid(model.logits(text_features(some))) for some in texts(batch["text"])]
            quality = pa.array(np.concatenate(parts) if parts else [], pa.float64())
            yield pa.RecordBatch.from_arrays([quality if c == "quality" else batch[c] for c in names], names)

    return scored


def held_out() -> Column:
    """Whether a document is kept from training: one in four, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_on_labels(spark: SparkSession, docs: DataFrame, root: str) -> Model:
    """The model for ``docs``, with the good texts of the ``labels`` table that aren't held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return fit_quality(docs, labels.where((F.col("quality") == 1) & ~held_out()), ~held_out())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, fit_on_labels(spark, docs, root)).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= GOOD).cast("int").alias("predicted")
    )
