"""Multinomial naive Bayes on TF-IDF terms and additional non-negative numeric features, such as text length.

Equivalent to a Spark ML pipeline of ``CountVectorizer``, ``IDF`` and ``NaiveBayes``, which holds the vocabulary in
memory and must cap its size. Here the weights are a DataFrame joined to the documents, so no terms are dropped.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, count, lit, log, struct

from tallyloom.functions.names import as_column, as_columns
from tallyloom.functions.statistics import total
from tallyloom.ml.text import (
    inverse_document_frequency,
    compute_term_counts,
    compute_term_statistics,
)
from tallyloom.operators.joins import lookup_nullable_key
from tallyloom.sources.literals import create_literal_df
from tallyloom.sources.tables import StoredTable
from tallyloom.workspace import materialize


@dataclass(frozen=True)
class _ClassStats:
    label: str
    log_prior: float
    number_sums: dict[str, float]
    log_mass: float


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted model. ``term_weights`` holds each ``term``'s ``idf`` and per-class counts (``class_0``, ...)."""

    classes: list[_ClassStats]
    term_weights: DataFrame
    smoothing: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        terms_col: str,
        label_col: str,
        labels: Sequence[str],
        numbers: Sequence[str] = (),
        smoothing: float = 1.0,
    ) -> NaiveBayesModel:
        """Fit on rows whose label is in ``labels``. If there are none, the model always predicts the first label."""
        examples = train_df.filter(as_column(label_col).isin(list(labels)))
        class_rows = sorted(
            examples.groupBy(as_column(label_col))
            .agg(count("*"), *map(total, numbers))
            .collect()
        )
        class_rows = class_rows or [(labels[0], 0, *[0] * len(numbers))]
        num_docs = sum(class_size for _, class_size, *_ in class_rows)
        class_filters = {
            f"class_{index}": as_column(label_col) == row[0]
            for index, row in enumerate(class_rows)
        }
        idf = inverse_document_frequency(col("doc_frequency"), num_docs)
        term_stats = compute_term_statistics(examples, terms_col, class_filters).select(
            "term", idf.alias("idf"), *class_filters
        )
        term_weights = materialize(term_stats, "term-weights")

        tfidf_aggs = [total(col(name) * col("idf")) for name in class_filters]
        vocabulary_size, *tfidf_sums = term_weights.agg(count("*"), *tfidf_aggs).first()
        smoothing_total = smoothing * max(1, vocabulary_size + len(numbers))
        classes = [
            _ClassStats(
                label=label,
                log_prior=math.log(
                    (class_size + smoothing) / (num_docs + smoothing * len(class_rows))
                ),
                number_sums=dict(zip(numbers, feature_sums)),
                log_mass=math.log(tfidf_sum + sum(feature_sums) + smoothing_total),
            )
            for (label, class_size, *feature_sums), tfidf_sum in zip(
                class_rows, tfidf_sums
            )
        ]
        return cls(classes, term_weights, smoothing)

    @classmethod
    def load(cls, table: StoredTable) -> NaiveBayesModel:
        """Load the model most recently written by :meth:`save`."""
        model_df = table.read()
        settings = json.loads(
            model_df.filter(col("settings").isNotNull()).first().settings
        )
        term_weights = model_df.filter(col("settings").isNull()).drop("settings")
        return cls(
            [_ClassStats(**stats) for stats in settings["classes"]],
            term_weights,
            settings["smoothing"],
        )

    def save(self, table: StoredTable) -> None:
        """Overwrite the table with the term weights and a ``settings`` row, in one write to avoid a partial save."""
        settings = json.dumps(
            {
                "classes": [asdict(stats) for stats in self.classes],
                "smoothing": self.smoothing,
            }
        )
        settings_df = create_literal_df(table.spark, [(settings,)], "settings string")
        table.replace(
            self.term_weights.unionByName(settings_df, allowMissingColumns=True)
        )

    def predict(
        self, df: DataFrame, terms_col: str, name: str = "prediction"
    ) -> DataFrame:
        """Replace ``terms_col`` with the most likely label. The remaining columns must form a unique key."""
        key_cols = [column for column in df.columns if column != terms_col]
        weights = self.term_weights.select("term", struct("*").alias("_weights"))
        term_counts = lookup_nullable_key(
            compute_term_counts(df, terms_col, key_cols, keep_empty=True),
            weights,
            ["term"],
        )
        idf = col("_weights.idf")
        candidates = []
        for index, stats in enumerate(self.classes):
            log_likelihood = (
                log(col(f"_weights.class_{index}") * idf + self.smoothing)
                - stats.log_mass
            )
            score = stats.log_prior + total(col("term_count") * idf * log_likelihood)
            for feature_col, class_sum in stats.number_sums.items():
                score += as_column(feature_col) * (
                    math.log(class_sum + self.smoothing) - stats.log_mass
                )
            candidates.append(
                struct((-score).alias("surprise"), lit(stats.label).alias("label"))
            )
        return term_counts.groupBy(as_columns(key_cols)).agg(
            array_min(array(*candidates))["label"].alias(name)
        )
