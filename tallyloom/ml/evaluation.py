"""Exact regression, ROC AUC and classification metrics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    sqrt,
    try_divide,
    var_pop,
)

from tallyloom.functions.names import as_column
from tallyloom.functions.statistics import safe_divide, total
from tallyloom.functions.values import is_finite
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.groups import with_global_aggregates
from tallyloom.operators.ordering import with_running_totals
from tallyloom.sources.literals import create_literal_df


class RegressionMetrics(NamedTuple):
    """Regression metrics over ``rows`` predictions; ``None`` where undefined."""

    rows: int
    rmse: float | None
    mse: float | None
    r_squared: float | None


def compute_regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> RegressionMetrics:
    """Compute regression metrics in one pass, ignoring rows with a null label or prediction."""
    residual = as_column(label_col) - as_column(prediction_col)
    mse = avg(residual * residual)
    r_squared = 1 - try_divide(mse, var_pop(as_column(label_col)))
    return RegressionMetrics(
        *df.filter(residual.isNotNull())
        .agg(count("*"), sqrt(mse), mse, r_squared)
        .first()
    )


def compute_accuracies(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> dict[str, float | None]:
    """Compute the accuracy of each prediction column in one pass."""
    aggs = [
        avg((as_column(name) == as_column(label_col)).cast("double")).alias(name)
        for name in prediction_cols
    ]
    return df.agg(*aggs).first().asDict()


def compute_roc_auc_by_score(
    df: DataFrame, score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the exact ``auc`` and counts of ``positives`` (label 1) and ``negatives`` (label 0) per ``score_name``.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half. To avoid generating
    the pairs, the positives at each distinct score are weighted by the running total of lower-scoring negatives.
    """
    scores = [as_column(name).cast("double").alias(name) for name in score_cols]
    long_df = df.unpivot(
        [as_column(label_col).alias("_label")], scores, "score_name", "score"
    ).filter(is_finite("score"))
    count_aggs = {
        "positives": count_if(col("_label") == 1),
        "negatives": count_if(col("_label") == 0),
    }
    counts = summarize(long_df, ["score_name", "score"], count_aggs)
    cumulative_df = with_running_totals(
        counts, ["score_name"], ["score"], ["negatives"]
    )
    concordant_pairs = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    sum_aggs = {name: F.sum(name) for name in count_aggs}
    auc_df = summarize(
        cumulative_df,
        ["score_name"],
        {**sum_aggs, "auc": try_divide(concordant_pairs, total_pairs)},
    )
    score_names_df = create_literal_df(
        df.sparkSession, [(name,) for name in score_cols], "score_name string"
    )
    return score_names_df.join(auc_df, "score_name", "left").fillna(0, list(count_aggs))


def compute_roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the exact ROC AUC of one score column; ``None`` unless both classes are present."""
    return compute_roc_auc_by_score(df, [score_col], label_col).first().auc


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Return support, precision, recall and F1 per class, plus overall accuracy, test error and weighted F1.

    Rows with a missing label or prediction are excluded, and division by zero returns 0.
    """
    actual = col("actual")
    predicted = col("guess")
    class_label = col("class_label")
    pairs = df.select(
        as_column(label_col).alias("actual"), as_column(prediction_col).alias("guess")
    ).dropna()
    exploded_df = pairs.withColumn(
        "class_label", explode(array_distinct(array(actual, predicted)))
    )
    conditions = {
        "support": actual == class_label,
        "predicted": predicted == class_label,
        "hits": actual == predicted,
    }
    counts = summarize(
        exploded_df,
        ["class_label"],
        {name: count_if(cond) for name, cond in conditions.items()},
    )
    class_metrics_df = counts.withColumns(
        {
            "precision_score": safe_divide("hits", "predicted"),
            "recall_score": safe_divide("hits", "support"),
            "f1_score": safe_divide(2 * col("hits"), col("support") + col("predicted")),
        }
    )
    accuracy = safe_divide(total("hits"), total("support"))
    weighted_f1 = safe_divide(F.sum(col("f1_score") * col("support")), total("support"))
    overall_metrics = {
        "accuracy": accuracy,
        "test_error": 1 - accuracy,
        "weighted_f1": weighted_f1,
    }
    return with_global_aggregates(class_metrics_df, overall_metrics).drop("hits")
