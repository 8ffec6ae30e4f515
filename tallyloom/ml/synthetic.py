"""Synthetic training data with a known structure, generated from the keys of an existing DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.functions.draws import DEFAULT_SEED, normal, random_sort_keys
from tallyloom.functions.names import as_column
from tallyloom.functions.values import array_literal, row_sum
from tallyloom.ml.scaling import fit_scalers
from tallyloom.operators.ordering import with_row_index


class FeatureRange(NamedTuple):
    """The target range and number of decimal places for a rescaled feature."""

    low: float
    high: float
    decimals: int = 2


def generate_gaussian_classes(
    df: DataFrame,
    key: str,
    centres: Sequence[Sequence[float]],
    spread: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a ``class_label`` per unique key, and Gaussian features ``x1``, ``x2``, ... around the class centre.

    Rows are assigned to classes round-robin in random order, so class sizes differ by at most one.
    """
    indexed_df = with_row_index(
        df.select(as_column(key)), random_sort_keys(key, seed, "class"), "class_label"
    )
    label = (col("class_label") % len(centres)).cast("int")
    features = [
        (
            array_literal(coordinates, "double")[label]
            + spread * normal(key, seed, f"x{axis}")
        ).alias(f"x{axis}")
        for axis, coordinates in enumerate(zip(*centres, strict=True), start=1)
    ]
    return indexed_df.select(as_column(key), label.alias("class_label"), *features)


def generate_regression_data(
    df: DataFrame,
    key: str,
    weights: Sequence[float],
    noise: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate standard normal features ``x1``, ``x2``, ... and a noisy linear ``target_value`` per unique key."""
    weight_by_feature = {
        f"x{axis}": weight for axis, weight in enumerate(weights, start=1)
    }
    features_df = df.select(
        as_column(key),
        *[normal(key, seed, name).alias(name) for name in weight_by_feature],
    )
    signal = row_sum(weight * col(name) for name, weight in weight_by_feature.items())
    return features_df.withColumn(
        "target_value", signal + noise * normal(key, seed, "noise")
    )


def with_rescaled_features(
    df: DataFrame, ranges: Mapping[str, FeatureRange]
) -> DataFrame:
    """Add a ``<feature>_scaled`` column for each feature, min-max scaled to its target range."""
    if not ranges:
        return df
    scalers = fit_scalers(df, list(ranges))
    return df.withColumns(
        {
            f"{name}_scaled": scalers[name].into_range(*target)
            for name, target in ranges.items()
        }
    )
