"""Quality classifier: a linear support vector machine on Naive Bayes features.

Every n-gram indicator is scaled by the log ratio of its frequency in good and
bad documents; dual coordinate descent then fits a hinge-loss model on the
scaled features, and a logistic curve turns its margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.features import BITS, held_out, labelled_features, scored, sums

GRAMS = 2
#: Labelled documents to fit on, about; bounds what the fit holds in memory.
SAMPLE_ROWS = 8_000


@dataclass
class QualityModel:
    """Feature weights and the logistic curve over the margin."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean weight over the document's features, so that length doesn't matter; 0 for an empty text."""
        return sums(self.weights[features], first) / np.sqrt(np.maximum(np.diff(first), 1))

    def score(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Probability of good quality, and the decision at one half."""
        chance = 1 / (1 + np.exp(-np.clip(self.slope * self.margin(features, first) + self.shift, -30, 30)))
        return {"score": chance, "predicted": (chance >= 0.5).astype(np.int32)}


def log_count_ratios(features: np.ndarray, first: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log of each feature's smoothed share among good documents over that among bad ones."""
    owner = np.repeat(good, np.diff(first))
    counts = [np.bincount(features[owner == side], minlength=1 << BITS) + 1.0 for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_margin(features: np.ndarray, first: np.ndarray, good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent over the scaled indicators.

    Each document's vector has the root of its size as divisor.  Rarer labels
    weigh more, so both classes count alike.
    """
    ratios = log_count_ratios(features, first, good)
    sign = np.where(good, 1.0, -1.0)
    share = max(good.mean(), 1e-9), max(1 - good.mean(), 1e-9)
    limit = np.where(good, cost / (2 * share[0]), cost / (2 * share[1]))
    size = np.maximum(np.diff(first), 1)
    norm = sums(ratios[features] ** 2, first) / size
    scale = 1 / np.sqrt(size)
    dual, weights = np.zeros(len(good)), np.zeros(1 << BITS)
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for row in order.permutation(len(good)):
            if norm[row] == 0:
                continue
            own = features[first[row]: first[row + 1]]
            value = ratios[own] * scale[row]
            gradient = sign[row] * (weights[own] @ value) - 1
            new = min(max(dual[row] - gradient / norm[row], 0.0), limit[row])
            if new != dual[row]:
                weights[own] += (new - dual[row]) * sign[row] * value
                dual[row] = new
    return weights * ratios


def fit_curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton steps on smoothed labels."""
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs = np.c_[margin, np.ones(len(margin))]
    found = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (chance - target) + 1e-4 * found
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-4 * np.eye(2)
        found = found - np.linalg.solve(curve, slope)
    return float(found[0]), float(found[1])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on a sample of about ``sample_rows`` labelled rows; a fifth of them sets the logistic curve.

    Without labels of both kinds every document is good with the share that the labels show (1 without labels).
    """
    features, first, y = labelled_features(documents, labels, label, GRAMS, sample_rows)
    good = y > 0
    if good.all() or not good.any():
        return QualityModel(np.zeros(1 << BITS), 0.0, 30.0 if good.all() else -30.0)
    curve = np.arange(len(good)) % 5 == 0
    if len(set(good[curve])) < 2 or len(set(good[~curve])) < 2:
        curve = np.zeros(len(good), bool)
    kept = np.repeat(~curve, np.diff(first))
    own_first = np.r_[0, np.cumsum(np.diff(first)[~curve])]
    model = QualityModel(fit_margin(features[kept], own_first, good[~curve]))
    margin = model.margin(features, first)
    model.slope, model.shift = fit_curve(margin[curve], good[curve]) if curve.any() else fit_curve(margin, good)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every whole text; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return scored(documents, GRAMS, lambda features, first: shared.value.score(features, first), "score double, predicted int")


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn quality from two thirds of the labels and score every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return (score_quality(documents, fit_quality(documents, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
