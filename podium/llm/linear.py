"""Naive-Bayes-weighted support vectors over binary features, and the labelled sample they are fitted on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 1 << 27


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", rows: int = SAMPLE_ROWS, text_col: str = "text") -> DataFrame:
    """About ``rows`` labelled documents, chosen by a hash of their id, with the label as ``_label``.

    Where texts are long on average they are fewer, so that all together have
    about ``SAMPLE_BYTES``, which bounds what a fit gathers.

    The share to take is set by the number of labels, so the sample, which is
    broadcast to the documents, keeps its size however many there are. Rows
    without id or label don't count; where an id has several labels, the
    largest holds.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    length = docs.agg(F.avg(F.octet_length(text_col))).first()[0] or 1.0
    share = min(1.0, min(rows, SAMPLE_BYTES / length) / max(1, known.count()))
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1 << 40))
    chosen = known.where(place < int(share * (1 << 40))).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    return docs.join(F.broadcast(chosen), id_col)


@dataclass
class LinearModel:
    """Weights of the features that have one, and the margin's calibration to a probability."""

    features: np.ndarray  # ascending
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def dense(self, size: int) -> np.ndarray:
        out = np.zeros(size, np.float32)
        out[self.features] = self.weights
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin + self.bias) + self.shift, -40, 40)))


def _hinge(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, cost: float, passes: int, seed: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the linear hinge loss; the bias is the weight of a constant feature."""
    weights, bias = np.zeros(len(values)), 0.0
    dual = np.zeros(len(rows))
    square = np.array([1 + (values[r] ** 2).sum() for r in rows])
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            r = rows[i]
            x = values[r]
            slack = signs[i] * (weights[r] @ x + bias) - 1
            new = min(cost, max(0.0, dual[i] - slack / square[i]))
            if step := (new - dual[i]) * signs[i]:
                dual[i] = new
                weights[r] += step * x
                bias += step
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return weights, bias


def _calibrate(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins of unseen texts, by Newton steps."""
    n1, n0 = truth.sum(), len(truth) - truth.sum()
    goal = np.where(truth, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack((margins, np.ones(len(margins))), 1)
    best = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ best, -40, 40)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - goal) + 1e-3 * (best - [1.0, 0.0]))
        best -= step
        if abs(step).max() < 1e-6:
            break
    return float(max(best[0], 1e-3)), float(best[1])


def fit(rows: list[np.ndarray], truth: np.ndarray, cost: float = 1.0, passes: int = 12, folds: int = 4, seed: int = 7) -> LinearModel:
    """Fit on the distinct feature numbers of each text and its 0/1 label.

    Every indicator is scaled by the log ratio of its (smoothed) shares in the
    two classes. The calibration uses the margins that each text gets from a
    model fitted without its fold, so it holds for unseen texts even when
    labels are few. With no rows at all, or of one class only, the model answers
    that class's share.
    """
    truth = np.asarray(truth, bool)
    if not truth.any() or truth.all():
        share = (truth.sum() + 1) / (len(truth) + 2)
        return LinearModel(np.empty(0, np.int64), np.empty(0, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    sizes = np.array([len(r) for r in rows])
    numbers = np.concatenate(rows)
    present = np.zeros(numbers.max(initial=-1) + 1, bool)
    present[numbers] = True
    features = np.flatnonzero(present)
    compact = (np.cumsum(present, dtype=np.int32) - 1)[numbers]
    rows = np.split(compact, np.cumsum(sizes)[:-1])
    signs = np.where(truth, 1.0, -1.0)

    def scaled_weights(used: np.ndarray) -> tuple[np.ndarray, float]:
        yes = np.bincount(compact[np.repeat(used & truth, sizes)], minlength=len(features)) + 1
        no = np.bincount(compact[np.repeat(used & ~truth, sizes)], minlength=len(features)) + 1
        ratio = np.log(yes / yes.sum()) - np.log(no / no.sum())
        train = np.flatnonzero(used)
        weights, bias = _hinge([rows[i] for i in train], ratio, signs[train], cost, passes, seed)
        return weights * ratio, bias

    fold = np.random.default_rng(seed).integers(0, folds, len(rows))
    margins = np.zeros(len(rows))
    for k in range(folds):
        weights, bias = scaled_weights(fold != k)
        for i in np.flatnonzero(fold == k):
            margins[i] = weights[rows[i]].sum() + bias
    slope, shift = _calibrate(margins, truth)
    weights, bias = scaled_weights(np.ones(len(rows), bool))
    kept = weights != 0
    return LinearModel(features[kept], weights[kept].astype(np.float32), bias, slope, shift)
