"""Ordinary least squares."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyloom.functions.names import as_column
from tallyloom.ml.encoding import FEATURES, with_feature_vector


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per feature column and an intercept."""

    coefficients: dict[str, float]
    intercept: float

    def prediction(self) -> Column:
        """Return the prediction as a column expression, usable on any DataFrame with the feature columns."""
        terms = (
            as_column(name) * coefficient
            for name, coefficient in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept))


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit an unregularised linear regression with an intercept, using the normal equation solver.

    Rows must have no missing values. If the training set is empty, all weights are 0.
    """
    if train_df.isEmpty():
        return LinearModel(dict.fromkeys(feature_cols, 0.0), 0.0)
    examples = with_feature_vector(train_df, feature_cols).select(
        FEATURES, as_column(label_col).alias("label")
    )
    model = LinearRegression(solver="normal", regParam=0.0).fit(examples)
    return LinearModel(
        dict(zip(feature_cols, model.coefficients.toArray().tolist())), model.intercept
    )
