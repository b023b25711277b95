"""Toxicity scoring based on the log-likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, pmod, xxhash64

from pricetide.llm.batches import map_texts
from pricetide.llm.documents import select_id_and_text
from pricetide.llm.kneser_ney import ClassModels, ModelSettings, fit_class_models
from pricetide.llm.scratch import Scratch

ROWS_PER_CLASS = 10_000
CALIBRATION_PARTS = 4
RIDGE = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Models the probability of toxicity as ``sigmoid(slope * log_ratio + intercept)``."""

    models: ClassModels
    slope: float
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return doc_id, log_ratio, score (0 to 1) and predicted (score >= threshold) per row.

        The score depends only on the text. A text that is null or has no words has a log ratio of
        0, so it scores the same as a text that is equally likely under both models.
        """
        logit = self.slope * col("log_ratio") + self.intercept
        return (
            docs.select("doc_id", _log_ratio(self.models).alias("log_ratio"))
            .withColumn("score", 1 / (1 + exp(-logit)))
            .withColumn("predicted", (col("score") >= threshold).cast("int"))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    settings: ModelSettings = ModelSettings(),
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``rows_per_class`` labelled ids per class.

    ``labels`` has doc_id and toxic. Null ids and labels other than 0 and 1 are ignored. An id or
    text with conflicting labels is treated as toxic, and texts are deduplicated. Scores are
    calibrated on a 25% holdout set, weighted to match the toxic label rate; the final models are
    then fitted on all texts. With fewer than two classes, all texts get the same score.
    """
    with Scratch(docs.sparkSession) as scratch:
        valid_labels = scratch.save(
            labels.filter(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("int").alias("toxic"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        class_counts = dict(valid_labels.groupBy("toxic").count().collect())
        non_toxic_ids, toxic_ids = (
            _sample_ids(
                valid_labels.filter(col("toxic") == label),
                class_counts.get(label, 0),
                rows_per_class,
            )
            for label in (0, 1)
        )
        examples = select_id_and_text(docs).join(
            broadcast(non_toxic_ids.union(toxic_ids)), "doc_id"
        )
        examples = scratch.save(
            examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )

        is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_PARTS)) == 0
        calibration_models = fit_class_models(examples.filter(~is_holdout), settings)
        scored_holdout = examples.filter(is_holdout).withColumn(
            "ratio", F.round(_log_ratio(calibration_models), 4)
        )
        histogram = np.array(
            scored_holdout.groupBy("ratio", "toxic").count().collect()
        ).reshape(-1, 3)
        toxic_rate = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
        slope, intercept = _calibrate(*histogram.T, toxic_rate)
        models = fit_class_models(examples, settings)
    return ToxicityModel(models, slope if len(class_counts) == 2 else 0.0, intercept)


def _sample_ids(ids: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Sample the ids with the lowest hashes. Prefiltering keeps the final sort small."""
    scaled_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        ids.filter(scaled_hash * row_count <= 2 * max_rows)
        .orderBy(scaled_hash)
        .limit(max_rows)
    )


def _log_ratio(models: ClassModels) -> Column:
    return map_texts(models.log_ratios, "double", "text")


def _calibrate(
    log_ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray, toxic_rate: float
) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets, which keep the slope finite on separable classes.

    Falls back to slope 1 and the prior log-odds if a class is missing or the slope is not positive.
    """
    prior_logit = float(np.log(toxic_rate / (1 - toxic_rate)))
    n_toxic = counts[labels == 1].sum()
    n_non_toxic = counts[labels == 0].sum()
    if not n_toxic or not n_non_toxic:
        return 1.0, prior_logit
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    weights = counts * np.where(
        labels == 1, toxic_rate / n_toxic, (1 - toxic_rate) / n_non_toxic
    )
    features = np.column_stack([log_ratios, np.ones_like(log_ratios)])

    def loss(coef: np.ndarray) -> float:
        logits = features @ coef
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + RIDGE * coef @ coef / 2
        )

    coef, step = np.array([0.0, prior_logit]), np.ones(2)
    while np.abs(step).max() > 1e-6:
        probs = (1 + np.tanh(features @ coef / 2)) / 2
        gradient = features.T @ (weights * (probs - targets)) + RIDGE * coef
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        coef = coef - step
    return (float(coef[0]), float(coef[1])) if coef[0] > 0 else (1.0, prior_logit)
