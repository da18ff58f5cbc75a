"""Toxicity as ordered severity grades, by cumulative-link regression.

One weight vector over sparse text features is shared by all grades; ordered
thresholds cut its value into grades.  The output is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.features import BITS, held_out, labelled_features, scored, sums

#: Labelled documents to fit on, about; bounds what the fit holds in memory.
SAMPLE_ROWS = 10_000
GRADES = 4


def logistic(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large values."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    """Shared weights and ascending thresholds: ``P(grade > k) = logistic(value - thresholds[k])``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of exceeding each grade, one row per document."""
        return logistic(sums(self.weights[features], first)[:, None] - self.thresholds)

    def score(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Expected grade, chance of any toxicity, and the decision at one half."""
        above = self.above(features, first)
        return {"severity": above.sum(1), "score": above[:, 0].copy(), "predicted": (above[:, 0] >= 0.5).astype(np.int32)}


def evidence(features: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-odds of each feature for toxic documents, 0 where the labels show no clear difference."""
    owner = np.repeat(toxic, np.diff(first))
    yes, no = (np.bincount(features[owner == side], minlength=1 << BITS).astype(float) for side in (True, False))
    ratio = np.log((yes + 0.5) / (toxic.sum() + 1)) - np.log((no + 0.5) / ((~toxic).sum() + 1))
    spread = np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
    return np.where(np.abs(ratio) > 3.5 * spread, ratio, 0.0)


def grades_from_marks(features: np.ndarray, first: np.ndarray, toxic: np.ndarray, grades: int) -> np.ndarray:
    """Severity grades for yes/no labels: 0 is clean, toxic documents split evenly by their amount of toxic evidence."""
    amount = sums(np.maximum(evidence(features, first, toxic), 0)[features], first)
    cuts = np.quantile(amount[toxic], np.arange(1, grades - 1) / (grades - 1))
    return np.where(toxic, 1 + np.searchsorted(cuts, amount, "right"), 0)


def fit_grades(features: np.ndarray, first: np.ndarray, grade: np.ndarray, rounds: int = 300, ridge: float = 1e-3) -> SeverityModel:
    """Maximum likelihood by adaptive gradient steps, on features that the labels show to matter.

    Weights start from the features' log-odds; every threshold's yes/no question
    is part of the likelihood and shares them.
    """
    levels = int(grade.max())
    start = evidence(features, first, grade > 0)
    used = np.flatnonzero(start)
    number = np.full(1 << BITS, -1)
    number[used] = np.arange(len(used))
    kept = number[features]
    size = sums((kept >= 0).astype(float), first).astype(np.int64)
    column, begin = kept[kept >= 0], np.r_[0, np.cumsum(size)]
    owner = np.repeat(np.arange(len(grade)), size)
    weights, base, gaps = start[used] / 2, 2.0, np.zeros(levels - 1)
    target = grade[:, None] > np.arange(levels)
    state = [np.zeros(len(used) + levels), np.zeros(len(used) + levels)]
    for step in range(1, rounds + 1):
        thresholds = base + np.r_[0.0, np.cumsum(np.exp(gaps))]
        error = (logistic(sums(weights[column], begin)[:, None] - thresholds) - target) / len(grade)
        down = -error.sum(0)
        tail = np.cumsum(down[::-1])[::-1]
        slope = np.r_[np.bincount(column, error.sum(1)[owner], len(used)) + ridge * weights / len(grade), tail[0], tail[1:] * np.exp(gaps)]
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = 0.05 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-9)
        weights, base, gaps = weights - move[: len(used)], base - move[len(used)], gaps - move[len(used) + 1:]
    full = np.zeros(1 << BITS)
    full[used] = weights
    return SeverityModel(full, base + np.r_[0.0, np.cumsum(np.exp(gaps))])


def fit_severity(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on a sample of about ``sample_rows`` labelled rows.

    Labels of more than two grades are used as they are.  Yes/no labels are
    refined into ``GRADES`` grades by the amount of toxic evidence.  Without any
    toxic label every document gets severity 0.
    """
    features, first, grade = labelled_features(documents, labels, label, 1, sample_rows)
    if not (grade > 0).any() or (grade > 0).all():
        return SeverityModel(np.zeros(1 << BITS), np.array([-30.0 if len(grade) and (grade > 0).all() else 30.0]))
    if grade.max() == 1:
        grade = grades_from_marks(features, first, grade > 0, GRADES)
    return fit_grades(features, first, grade)


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity``, ``score`` (chance of any toxicity) and ``predicted`` for every whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return scored(documents, 1, lambda features, first: shared.value.score(features, first),
                  "severity double, score double, predicted int")


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn severity from two thirds of the labels and score every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return score_severity(documents, fit_severity(documents, labels))
