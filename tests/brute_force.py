"""Single-node reference implementations used to validate the Spark models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyloom.sources.datasets import get_dataset_path


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(get_dataset_path(data_dir, name))


def read_complete_accounts(
    data_dir: str, numeric_columns: Sequence[str], non_null_columns: Sequence[str] = ()
) -> pd.DataFrame:
    accounts = (
        read_table(data_dir, "agency_accounts").set_index("account_id").sort_index()
    )
    return accounts[np.isfinite(accounts[list(numeric_columns)]).all(axis=1)].dropna(
        subset=list(non_null_columns)
    )


def read_labelled_accounts(
    data_dir: str, numeric_columns: Sequence[str], non_null_columns: Sequence[str] = ()
) -> pd.DataFrame:
    accounts = read_complete_accounts(data_dir, numeric_columns, non_null_columns)
    return accounts[accounts.churn.isin([0, 1])]


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def predict_least_squares(
    features: pd.DataFrame, labels: pd.Series, train_mask: pd.Series
) -> np.ndarray:
    """Fit ordinary least squares on the training rows and return predictions for all rows."""
    design_matrix = add_intercept(features)
    return (
        design_matrix
        @ np.linalg.lstsq(design_matrix[train_mask], labels[train_mask])[0]
    )


def fit_logistic_regression(features, labels) -> np.ndarray:
    """Return the maximum-likelihood weights, intercept first, fitted with Newton's method."""
    design_matrix = add_intercept(features)
    labels = np.asarray(labels, dtype=float)
    scale = np.abs(design_matrix).max(axis=0).clip(1e-12)
    design_matrix, weights = design_matrix / scale, np.zeros(design_matrix.shape[1])
    for _ in range(40):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-9 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, design_matrix.T @ (labels - probabilities))
    return weights / scale


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def log_loss(probabilities, labels) -> float:
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities).clip(1e-15)
    ).mean()


def predict_decision_stump(
    features: pd.DataFrame, labels: pd.Series, train_mask: pd.Series
) -> pd.Series:
    """Return predictions for all rows using the single-feature split with the highest training accuracy."""
    candidates = []
    for name in features:
        votes = (2 * labels[train_mask] - 1).groupby(features[name][train_mask]).sum()
        gain_above = votes.sum() - 2 * votes.cumsum()
        threshold = gain_above.abs().idxmax()
        candidates.append(
            (
                gain_above.abs().max(),
                (features[name] > threshold) == (gain_above[threshold] > 0),
            )
        )
    return max(candidates, key=lambda candidate: candidate[0])[1].astype(int)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int, runs: int = 10) -> float:
    rng, costs = np.random.default_rng(k), []
    for _ in range(runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def read_valid_ratings(data_dir: str) -> pd.DataFrame:
    ratings = read_table(data_dir, "meal_ratings")
    return ratings[np.isfinite(ratings.rating) & ratings.meal_id.notna()].astype(
        {"meal_id": "int64"}
    )


def predict_als_ratings(ratings: pd.DataFrame, rank: int = 10) -> pd.DataFrame:
    """Return the predicted diner-by-meal rating matrix after five alternating least squares (ALS) iterations."""
    codes, ids = zip(
        *(pd.factorize(ratings[column]) for column in ("diner_id", "meal_id"))
    )
    factors = [
        np.random.default_rng(axis).normal(size=(len(ids[axis]), rank)) / np.sqrt(rank)
        for axis in (0, 1)
    ]
    for axis in (1, 0) * 5:
        for code, row_indices in ratings.groupby(codes[axis]).indices.items():
            fixed_factors = factors[1 - axis][codes[1 - axis][row_indices]]
            regularized_gram = fixed_factors.T @ fixed_factors + 0.01 * len(
                row_indices
            ) * np.eye(rank)
            factors[axis][code] = np.linalg.solve(
                regularized_gram,
                fixed_factors.T @ ratings.rating.to_numpy()[row_indices],
            )
    return pd.DataFrame(factors[0] @ factors[1].T, index=ids[0], columns=ids[1])
