"""Scores the quality of texts by a kernel classifier over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.sums import summed
from marketlake.llm.text import Words, small_batches
from marketlake.session import workspace

#: Random features, and the width of the Gaussian kernel in standard deviations.
FEATURES = 300
WIDTH = 4.0
RIDGE = 1.0
#: Steps of the score in which the calibration looks at labels.
STEPS = 2000

_KINDS = np.full(256, 7)  # bytes by kind: 7 is "other"
for _kind, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r\f\v", b"\n",
                                  b".,;:'\"()-", b"!?")):
    _KINDS[list(_members)] = _kind
_KINDS[128:] = 8


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: its length, kinds of characters, and how words repeat."""
    words = Words(column)
    hashes, n = words.hashes(), len(column)
    counts = np.diff(words.bounds)
    sizes = np.diff(words.rows)
    of_byte = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(of_byte * 9 + _KINDS[words.data], minlength=9 * n).reshape(n, 9) / np.maximum(sizes, 1)[:, None]
    of_word = np.repeat(np.arange(n), counts)
    lengths = words.ends - words.starts
    some = np.maximum(counts, 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    order = np.lexsort([hashes, of_word])
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of_word[1:] != of_word[:-1])
    share = lambda values: np.bincount(of_word, values, minlength=n) / some
    mean = share(lengths)
    return np.column_stack([
        np.log1p(counts), mean, np.sqrt(np.maximum(share(lengths**2) - mean**2, 0)), share(lengths <= 3),
        share(again), np.log1p(np.bincount(of_word[order], new, minlength=n)) / np.log1p(some), np.sqrt(kinds)])


@dataclass(frozen=True)
class Classifier:
    """Fitted numbers: scaling, random features, weights, and the calibration's steps."""
    mean: np.ndarray
    deviation: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.deviation, -8, 8)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def raw_scores(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(stats), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` in weighted squares, by pooling."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += size
    return np.concatenate([np.full(int(size), value) for value, _, size in pools])


def _matrix(batch: pa.RecordBatch, column: str = "stats") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(len(batch), -1)


def document_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    def measured(batches):
        for batch in small_batches(batches, "text"):
            stats = pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), stats], names=["key", "stats"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        measured, f"key {kind}, stats array<double>")


def fit(labelled: DataFrame) -> Classifier:
    """Fits a classifier to rows of ``key``, ``stats`` and ``label`` (0 or 1).

    Three quarters of the rows, by a hash of the key, give the ridge weights;
    the others calibrate the scores. Tasks send sums only, so any number of
    rows will do.
    """
    def moments(batches):
        total = 0.0
        for batch in batches:
            stats = np.column_stack([np.ones(len(batch)), _matrix(batch)])
            total = total + np.stack([stats.sum(axis=0), (stats**2).sum(axis=0)]).ravel()
        return np.atleast_1d(total) if isinstance(total, np.ndarray) else np.zeros(2 * width)

    first = labelled.first()
    if first is None:
        raise ValueError("no labelled documents to learn from")
    width = len(first.stats) + 1
    sums, squares = summed(labelled.select("stats"), moments).reshape(2, width)
    mean = sums[1:] / sums[0]
    deviation = np.sqrt(np.maximum(squares[1:] / sums[0] - mean**2, 1e-12)) + 1e-3
    draw = np.random.Generator(np.random.PCG64(11))
    model = Classifier(mean, deviation, draw.normal(size=(width - 1, FEATURES)) / WIDTH,
                       draw.uniform(0, 2 * np.pi, FEATURES))

    def normal_equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        return total.ravel()

    calibrates = F.pmod(F.xxhash64("key"), F.lit(4)) == 0
    equations = summed(labelled.where(~calibrates).select("stats", "label"), normal_equations)
    equations = np.broadcast_to(equations, (FEATURES + 1) * (FEATURES + 2)).reshape(FEATURES + 1, -1)
    weights = np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(FEATURES + 1), equations[:, -1])
    weighted = Classifier(model.mean, model.deviation, model.waves, model.phases, weights)

    def steps(batches):
        total = np.zeros((2, STEPS))
        for batch in batches:
            at = np.clip((weighted.raw_scores(_matrix(batch)) + 0.5) * STEPS / 2, 0, STEPS - 1).astype(int)
            total += [np.bincount(at, minlength=STEPS), np.bincount(at, batch.column("label").to_numpy(), STEPS)]
        return total.ravel()

    counts, ones = np.broadcast_to(summed(labelled.where(calibrates).select("stats", "label"), steps),
                                   2 * STEPS).reshape(2, STEPS)
    seen = np.flatnonzero(counts)
    if not len(seen):
        return Classifier(*[getattr(weighted, f) for f in ("mean", "deviation", "waves", "phases", "weights")],
                          np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    raw = (seen + 0.5) * 2 / STEPS - 0.5
    return Classifier(weighted.mean, weighted.deviation, weighted.waves, weighted.phases, weights, raw,
                      isotonic(ones[seen] / counts[seen], counts[seen]))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality",
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every document from 0 to 1; the higher, the likelier its label is 1.

    Returns ``key`` and ``score`` per row of ``docs``. Labels are taken from the rows
    of ``labels`` for which ``learn``, a condition on ``key``, holds, and matched by
    ``key``; NULL labels are left out. Scores depend on the whole text only. A
    missing text is scored as an empty one. Without any label to learn from, all scores are 0.5.
    """
    workspace(docs.sparkSession)
    measured = document_statistics(docs, key, text).checkpoint()
    known = (labels.where(learn).where(F.col(label).isNotNull())
             .select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")))
    labelled = measured.join(known, "key")
    if labelled.isEmpty():
        return measured.select(F.col("key").alias(key), F.lit(0.5).alias("score"))
    model = fit(labelled)

    def scored(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.clip(model.scores(_matrix(batch)), 0, 1))], names=["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return measured.mapInArrow(scored, f"key {kind}, score double").withColumnRenamed("key", key)
