"""In-memory reference implementations of the churn model and AUC for validating the Spark jobs."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from holdfast.sources.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES


def pairwise_auc(scores, labels) -> float:
    """Compute the AUC by comparing every churned merchant with every retained merchant."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


@dataclass(frozen=True)
class ReferenceModel:
    """Logistic regression fitted on the training rows and used to score all ``inputs``."""

    inputs: pd.DataFrame
    coefficients: pd.Series
    intercept: float

    @property
    def log_odds(self) -> pd.Series:
        return self.inputs @ self.coefficients + self.intercept

    @property
    def probabilities(self) -> pd.Series:
        return (1 + np.tanh(self.log_odds / 2)) / 2


def solve(
    features: pd.DataFrame, labels: pd.Series, weights: pd.Series
) -> ReferenceModel:
    """Fit an L2-regularised logistic regression to convergence using damped Newton steps.

    The objective is the weighted log loss plus half the sum of squared coefficients.
    """
    x = np.column_stack([features.to_numpy(float), np.ones(len(features))])
    y = labels.to_numpy(float)
    w = weights.to_numpy(float)
    l2_penalty = np.diag([1.0] * features.shape[1] + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(120):
        p = (1 + np.tanh(x @ beta / 2)) / 2
        gradient = x.T @ (w * (p - y)) + l2_penalty @ beta
        beta -= 0.5 * np.linalg.solve(
            x.T * (w * p * (1 - p)) @ x + l2_penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return ReferenceModel(features, pd.Series(beta[:-1], features.columns), beta[-1])


def fit_reference_churn_model(
    cohort: pd.DataFrame, is_training=None, c: float = 1.0
) -> ReferenceModel:
    """Fit the baseline churn model.

    Imputed values, one-hot categories and class weights come from the training rows only.
    """
    train_df = cohort if is_training is None else cohort[is_training]
    features = {
        name: cohort[name].fillna(train_df[name].median()) for name in NUMERIC_FEATURES
    }
    for name in CATEGORICAL_FEATURES:
        for category in sorted(set(train_df[name].fillna("None"))):
            features[f"{name}_{category}"] = cohort[name].fillna("None") == category
    weights = (
        c * len(train_df) / (2 * train_df[LABEL].map(train_df[LABEL].value_counts()))
    )
    weights = weights.reindex(cohort.index, fill_value=0)
    return solve(pd.DataFrame(features).astype(float), cohort[LABEL], weights)
