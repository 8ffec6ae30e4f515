"""A spam filter for short messages."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tallyloom.functions.tokens import terms, without_stop_words
from tallyloom.functions.values import holds
from tallyloom.ml.evaluation import classification_report
from tallyloom.ml.naive_bayes import NaiveBayesModel
from tallyloom.ml.sampling import (
    HELD_OUT,
    held_out_rows,
    get_training_rows,
    with_holdout_flag,
)
from tallyloom.operators.ordering import with_row_index
from tallyloom.sources.datasets import load_repartitioned
from tallyloom.sources.feed import post_texts
from tallyloom.sources.files import read_delimited
from tallyloom.sources.tables import StoredTable
from tallyloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

CLASS_LABELS = ("ham", "spam")


class SpamEvaluation(NamedTuple):
    """Predictions for all labelled posts, the mean text length per class, and the holdout metrics."""

    predictions: DataFrame
    held_out_report: DataFrame
    mean_length: dict[str, float]
    accuracy: float | None
    weighted_f1: float | None


def text_features() -> list[Column]:
    """Return the feature columns for ``post_text``: ``text_length`` and ``terms`` with stop words removed."""
    filtered_terms = without_stop_words(terms("post_text"), case_sensitive=True)
    return [length("post_text").alias("text_length"), filtered_terms.alias("terms")]


def is_reviewed() -> Column:
    """Return whether a post's moderator ``verdict`` is one of the known class labels."""
    return holds(col("verdict").isin(*CLASS_LABELS))


def _fit(train_df: DataFrame) -> NaiveBayesModel:
    return NaiveBayesModel.fit(
        train_df, "terms", "verdict", CLASS_LABELS, numbers=["text_length"]
    )


def train_spam_filter(posts: DataFrame, model_table: StoredTable) -> None:
    """Train a naive Bayes model on all reviewed posts and save it with its vocabulary and weights."""
    _fit(
        materialize(
            posts.filter(is_reviewed()).select("verdict", *text_features()),
            "spam-examples",
        )
    ).save(model_table)


def evaluate_spam_filter(posts: DataFrame) -> SpamEvaluation:
    """Evaluate naive Bayes on a 70/30 train/test split of posts with ``post_id``, ``post_text`` and ``verdict``.

    Term weights are fitted on the training set only, to avoid data leakage into the holdout metrics.
    """
    reviewed_df = with_holdout_flag(posts.filter(is_reviewed()), "post_id")
    features_df = reviewed_df.select("post_id", HELD_OUT, "verdict", *text_features())
    split_df = materialize(features_df, "spam-examples")
    model = _fit(get_training_rows(split_df))
    predictions = materialize(model.predict(split_df, "terms"), "spam-predictions")

    report = classification_report(held_out_rows(predictions), "verdict")
    mean_length, metrics = run_concurrently(
        posts.sparkSession,
        lambda: dict(predictions.groupBy("verdict").avg("text_length").collect()),
        lambda: report.agg(F.max("accuracy"), F.max("weighted_f1")).first(),
    )
    log.info(
        "mean length %s; held-out accuracy %s, weighted F1 %s", mean_length, *metrics
    )
    return SpamEvaluation(predictions, report, mean_length, *metrics)


def evaluate_spam_filter_from_tsv(spark: SparkSession, tsv_path: str) -> SpamEvaluation:
    """Run :func:`evaluate_spam_filter` on headerless TSV files of label and text. IDs are assigned in text sort order."""
    posts = read_delimited(spark, tsv_path, "verdict string, post_text string").fillna(
        {"post_text": ""}
    )
    return evaluate_spam_filter(
        with_row_index(posts, ["post_text", "verdict"], "post_id")
    )


def spam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every moderated post in the feed with its predicted label."""
    return evaluate_spam_filter(
        post_texts(load_repartitioned(spark, data_dir, "feed_posts", "post_id"))
    ).predictions
