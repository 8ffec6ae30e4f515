"""Tests for the model queries, using single-machine reference fits and holdout accuracy."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyloom.functions.tokens import english_stop_words
from tallyloom.plans.models import (
    churn,
    features,
    meals,
    practice_data,
    segments,
    spam,
    spend,
)
from tallyloom.sources.datasets import get_dataset_path, load
from tallyloom.sources.literals import create_literal_df
from tests import brute_force
from tests.support import assert_rows, to_indexed_pandas, get_tables_dir, write_tables


def test_purchase_regression_matches_least_squares_fit_on_training_set(
    spark, any_tables
):
    numeric_cols = ["age", "years_active", "num_sites"]
    accounts = brute_force.read_complete_accounts(
        any_tables, [*numeric_cols, "total_purchase"], ["industry"]
    )
    result = to_indexed_pandas(
        spend.purchase_regression_with_category(spark, any_tables), "account_id"
    )
    assert result.index.equals(accounts.index)

    industry_counts = sorted(
        Counter(accounts.industry).items(), key=lambda entry: (-entry[1], entry[0])
    )
    industry_index = accounts.industry.map(
        {industry: rank for rank, (industry, _) in enumerate(industry_counts)}
    )
    assert (result.industry_index == industry_index).all()
    assert abs(result.held_out.mean() - 0.3) < 2 / math.sqrt(len(result))
    expected = brute_force.predict_least_squares(
        accounts[numeric_cols].assign(i=industry_index),
        accounts.total_purchase,
        ~result.held_out,
    )
    assert np.allclose(result.prediction, expected, rtol=1e-7)


def test_spend_report_recovers_known_coefficients(spark, tmp_path):
    weights = dict(zip(spend.USAGE_FEATURES, [25, 38, 0, 61]))
    accounts = [
        {
            "account_id": i,
            **dict(zip(weights, usage)),
            "yearly_amount_spent": np.dot(usage, [*weights.values()]) - 9,
        }
        for i, usage in enumerate(np.random.default_rng(2).random((60, 4)).tolist())
    ]
    invalid_accounts = [
        accounts[0] | {"account_id": -1, "time_on_app": math.inf},
        {"account_id": -2},
    ]
    folder = write_tables(tmp_path, agency_accounts=accounts + invalid_accounts)
    report = to_indexed_pandas(spend.spend_model_report(spark, folder), "feature")
    assert report.coefficient.to_dict() == pytest.approx(weights, abs=1e-6)
    assert np.allclose(
        report[["intercept", "rmse", "r_squared"]], [-9, 0, 1], atol=1e-6
    )


def test_categorical_classifier_minimizes_log_loss(spark, any_tables):
    numeric_cols = ["age", "years_active", "num_sites"]
    categorical_cols = ["industry", "plan_tier"]
    accounts = brute_force.read_labelled_accounts(
        any_tables, numeric_cols, categorical_cols
    )
    result = to_indexed_pandas(
        churn.churn_categorical_classifier(spark, any_tables), "account_id"
    )
    assert result.index.equals(accounts.index)
    assert result.probability.between(0, 1).all()
    assert (result.prediction == (result.probability > 0.5)).all()

    training = accounts[~result.held_out]
    design_matrix = pd.get_dummies(
        training[numeric_cols + categorical_cols], drop_first=True
    )
    weights = brute_force.fit_logistic_regression(design_matrix, training.churn)
    reference_probs = brute_force.sigmoid(
        brute_force.add_intercept(design_matrix) @ weights
    )
    loss = brute_force.log_loss(result.probability[~result.held_out], training.churn)
    assert loss <= brute_force.log_loss(reference_probs, training.churn) + 0.001


def test_tree_model_accuracy_meets_decision_stump_baseline(spark):
    folder = get_tables_dir("sf0.1")
    accounts = brute_force.read_labelled_accounts(folder, churn.CHURN_FEATURES)
    result = to_indexed_pandas(churn.tree_model_comparison(spark, folder), "account_id")
    assert result.index.equals(accounts.index)
    baseline = brute_force.predict_decision_stump(
        accounts[churn.CHURN_FEATURES], accounts.churn, ~result.held_out
    )
    for split in (result.held_out, ~result.held_out):
        for column in ("tree_prediction", "forest_prediction", "boosted_prediction"):
            assert (result[column] == result.churn)[split].mean() >= (
                baseline == result.churn
            )[split].mean() - 0.015


def test_feature_importance_ranks_predictive_feature_first(spark, tmp_path):
    rng = np.random.default_rng(1)
    accounts = [
        {
            "account_id": i,
            "age": age,
            "account_manager": i % 2,
            "years_active": years,
            "num_sites": sites,
        }
        | {"churn": int(years > 0.6)}
        for i, (age, years, sites) in enumerate(rng.random((400, 3)).tolist())
    ]
    invalid_accounts = [
        accounts[0] | {"account_id": -1, "age": math.nan},
        accounts[0] | {"account_id": -2, "churn": 7},
    ]
    folder = write_tables(tmp_path, agency_accounts=accounts + invalid_accounts)
    ranking = to_indexed_pandas(churn.churn_driver_ranking(spark, folder), "place")
    assert list(ranking.index) == [1, 2, 3, 4]
    assert ranking.feature[1] == "years_active"
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert set(ranking.rows_used) == {400}


def _read_scaled_usage(folder: str) -> pd.DataFrame:
    usage = brute_force.read_complete_accounts(folder, spend.USAGE_FEATURES)[
        spend.USAGE_FEATURES
    ]
    return usage / usage.std()


def test_segment_costs_are_close_to_reference_kmeans(spark, any_tables):
    points = _read_scaled_usage(any_tables).to_numpy()
    result = to_indexed_pandas(segments.usage_segment_count(spark, any_tables), "k")
    assert list(result.index) == list(range(2, 9))
    for k, row in result.iterrows():
        sizes = list(row.cluster_sizes)
        assert len(sizes) == k and sizes == sorted(sizes, reverse=True)
        assert sum(sizes) == row.rows_used == len(points)
        assert row.evenness == sizes[-1] / sizes[0]
        assert (
            0.9
            <= row.cost / brute_force.best_kmeans_cost(points, k)
            <= (1.35 if k == 2 else 1.15)
        )
    assert list(result.index[result.chosen]) == [result.evenness.idxmax()]


def test_accounts_are_assigned_to_nearest_centroid(spark, any_tables):
    usage = _read_scaled_usage(any_tables)
    segmentation = segments.assign_segments(load(spark, any_tables, "agency_accounts"))
    result = to_indexed_pandas(segmentation.accounts, "account_id")
    centroids = segmentation.clustering.centres
    assert result.index.equals(usage.index)
    assert np.allclose(np.stack(result.scaled.to_numpy()), usage)
    assert centroids == sorted(centroids)

    distances = brute_force.squared_distances(usage.to_numpy(), np.array(centroids))
    assert (result.segment == distances.argmin(axis=1)).all()
    assert np.allclose(result.squared_distance, distances.min(axis=1))
    assert (
        np.linalg.norm(
            usage.groupby(result.segment).mean() - np.array(centroids), axis=1
        ).max()
        < 0.05
    )
    assert result.squared_distance.sum() <= 1.1 * brute_force.best_kmeans_cost(
        usage.to_numpy(), 3
    )


def test_segment_profiles_use_original_units(spark, tmp_path):
    accounts = [
        {
            "account_id": i,
            **dict.fromkeys(spend.USAGE_FEATURES, 100.0 * (i % 3) + i % 2),
        }
        for i in range(30)
    ]
    folder = write_tables(
        tmp_path,
        agency_accounts=[*accounts, {"account_id": -1, "time_on_app": math.nan}],
    )
    assert_rows(
        segments.usage_segment_profiles(spark, folder),
        [(n, 10, *[100 * n + 0.5] * 4) for n in range(3)],
    )


def test_identical_accounts_leave_clusters_empty(spark, tmp_path):
    accounts = [
        {"account_id": i, **dict.fromkeys(spend.USAGE_FEATURES, 0.1)} for i in range(7)
    ]
    folder = write_tables(tmp_path, agency_accounts=accounts)
    result = to_indexed_pandas(
        segments.choose_segment_count(load(spark, folder, "agency_accounts"), [2, 3]),
        "k",
    )
    assert [list(sizes) for sizes in result.cluster_sizes] == [[7, 0], [7, 0, 0]]
    assert list(result.chosen) == [True, False]
    assignments = segments.usage_segments_assign(spark, folder).collect()
    assert {
        (tuple(row.scaled), row.segment, row.squared_distance) for row in assignments
    } == {((0, 0, 0, 0), 0, 0)}


def _extract_text(payload: str | None) -> str | None:
    try:
        text = json.loads(payload)["text"]
    except (TypeError, ValueError, KeyError):
        return None
    return text if isinstance(text, str) else None


def test_spam_filter_matches_naive_bayes_fit_on_training_set(spark, any_tables):
    posts = (
        brute_force.read_table(any_tables, "feed_posts")
        .set_index("post_id")
        .sort_index()
    )
    texts = (
        posts[posts.verdict.isin(spam.CLASS_LABELS)].payload.map(_extract_text).dropna()
    )
    result = to_indexed_pandas(spam.spam_filter(spark, any_tables), "post_id")
    assert result.index.equals(texts.index)
    assert (result.text_length == texts.str.len()).all()

    stop_words = {word.encode() for word in english_stop_words()}
    term_counts = texts.map(
        lambda text: Counter(
            word for word in text.lower().encode().split() if word not in stop_words
        )
    )
    training = term_counts[~result.held_out]
    idf = {
        term: math.log((len(training) + 1) / (n + 1))
        for term, n in Counter(t for c in training for t in c).items()
    }
    vectors = {
        post_id: {term: n * idf[term] for term, n in counts.items() if term in idf}
        | {"length": len(texts[post_id])}
        for post_id, counts in term_counts.items()
    }
    scores = {}
    for label, class_posts in training.groupby(result.verdict):
        feature_sums = Counter()
        for post_id in class_posts.index:
            feature_sums.update(vectors[post_id])
        smoothed_total = feature_sums.total() + len(idf) + 1
        scores[label] = [
            math.log(len(class_posts) + 1)
            + sum(
                x * math.log((feature_sums[term] + 1) / smoothed_total)
                for term, x in vector.items()
            )
            for vector in vectors.values()
        ]
    assert (
        result.prediction == pd.DataFrame(scores, index=result.index).idxmax(axis=1)
    ).all()


def test_spam_filter_trains_on_tsv_files(spark, tmp_path):
    # The messages are synthetic.
    lines = [
        f'spam\tWIN a "FREE prize now {i}' if i < 30 else f"ham\tsee you at lunch {i}"
        for i in range(90)
    ]
    (tmp_path / "messages.tsv").write_text(
        "\n".join([*lines, "unsure\thello", "ham\t"])
    )
    evaluation = spam.evaluate_spam_filter_from_tsv(spark, str(tmp_path))
    assert evaluation.predictions.count() == 91
    assert evaluation.accuracy == evaluation.weighted_f1 == 1
    assert evaluation.mean_length["spam"] > evaluation.mean_length["ham"]


def test_recommends_unrated_meals_with_high_predicted_ratings(spark, any_tables):
    ratings = brute_force.read_valid_ratings(any_tables)
    result = (
        meals.meal_top_three(spark, any_tables)
        .toPandas()
        .sort_values(["diner_id", "place"])
    )
    assert set(result.diner_id) == set(ratings.diner_id)
    assert (result.groupby("diner_id").place.agg(tuple) == (1, 2, 3)).all()
    assert result.groupby("diner_id").score.is_monotonic_decreasing.all()
    assert result.merge(ratings, on=["diner_id", "meal_id"]).empty
    meal_names = (
        ratings.meal_name.dropna().str.strip(" ").groupby(ratings.meal_id).min()
    )
    assert result.meal_name.fillna("").equals(result.meal_id.map(meal_names).fillna(""))

    if len(ratings) >= 5000:
        reference_scores = brute_force.predict_als_ratings(ratings).stack()
        candidate_scores = reference_scores.drop(
            list(zip(ratings.diner_id, ratings.meal_id))
        )
        recommended_scores = reference_scores[
            list(zip(result.diner_id, result.meal_id))
        ]
        assert (
            recommended_scores.mean()
            >= candidate_scores.mean() + ratings.rating.std() / 2
        )


def test_new_diner_gets_recommendations_from_similar_diners(spark, tmp_path):
    ratings = [
        {
            "rating_id": 100 * diner + meal,
            "diner_id": diner,
            "meal_id": meal,
            "meal_name": f"meal {meal} ",
        }
        | {"rating": 5.0 if diner % 2 == meal % 2 else 1.0}
        for diner in range(30)
        for meal in range(12)
    ]
    folder = write_tables(tmp_path, meal_ratings=ratings)
    new_ratings = create_literal_df(
        spark,
        [(0, 5.0), (2, 5.0), (1, 1.0), (None, 3.0), (99, 2.0)],
        "meal_id bigint, rating double",
    )
    recommendations = to_indexed_pandas(
        meals.MealRecommender(load(spark, folder, "meal_ratings")).for_one_diner(
            new_ratings
        ),
        "place",
    )
    assert list(recommendations.index) == [1, 2, 3]
    assert set(recommendations.meal_name) < {"meal 4", "meal 6", "meal 8", "meal 10"}


def test_rebalancing_keeps_all_negatives_and_exact_fraction_of_positives(
    spark, any_tables
):
    labels = brute_force.read_labelled_accounts(any_tables, []).churn
    result = to_indexed_pandas(
        features.class_rebalance(spark, any_tables), "account_id"
    )
    assert result.index.equals(labels.index)
    assert result.is_kept[labels == 0].all()
    assert result.is_kept[labels == 1].sum() == round(0.4 * labels.sum())


def test_rebalancing_preserves_columns_and_reports_class_counts(spark, data_dir):
    accounts = load(spark, data_dir, "agency_accounts")
    result = features.rebalance(accounts, 0.5, seed=3)
    assert result.kept.columns == accounts.columns
    assert result.kept.count() == result.positives + result.negatives
    assert result.positive_share == pytest.approx(
        result.positives / result.kept.count()
    )


def test_synthetic_classes_have_expected_distribution(spark, any_tables):
    table = to_indexed_pandas(
        practice_data.synthetic_class_table(spark, any_tables), "account_id"
    )
    assert table.index.equals(brute_force.read_complete_accounts(any_tables, []).index)
    assert np.ptp(table.class_label.value_counts()) <= 1
    for label, centroid in enumerate(practice_data.CLASS_CENTRES):
        points = table[table.class_label == label][["x1", "x2"]]
        std_error = 1 / math.sqrt(len(points))
        assert np.allclose(points.mean(), centroid, atol=10 * std_error)
        assert np.allclose(points.std(), 2, atol=8 * std_error)
        assert abs(points.x1.corr(points.x2)) < 5 * std_error
    assert np.allclose(
        table.x1_scaled, (100 * (table.x1 - table.x1.min()) / np.ptp(table.x1)).round(2)
    )


def test_synthetic_target_is_linear_with_independent_noise(spark, any_tables):
    table = to_indexed_pandas(
        practice_data.synthetic_linear_table(spark, any_tables), "account_id"
    )
    samples = table[["x1", "x2", "x3"]]
    samples = samples.assign(
        noise=(table.target_value - samples @ practice_data.TARGET_WEIGHTS) / 0.2
    )
    std_error = 1 / math.sqrt(len(samples))
    assert np.allclose(samples.mean(), 0, atol=5 * std_error)
    assert np.allclose(samples.std(), 1, atol=4 * std_error)
    assert np.allclose(samples.corr(), np.eye(4), atol=5 * std_error)


def test_synthetic_churn_table_is_imbalanced_and_learnable(spark, data_dir):
    account_count = len(brute_force.read_table(data_dir, "agency_accounts"))
    table = to_indexed_pandas(
        practice_data.synthetic_churn_table(spark, data_dir), "account_id"
    )
    assert table.churn.value_counts().to_dict() == {
        0: account_count - account_count // 2,
        1: round(account_count // 2 * 0.2),
    }
    assert table.age.between(22, 65).all() and (table.age % 1 == 0).all()
    assert table.onboarded_at.dt.year.between(2015, 2026).all()
    assert (
        table.num_sites.corr(table.churn)
        > 0.5
        > 5 * abs(table.account_manager.corr(table.churn))
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (churn.churn_categorical_classifier, ["account_id"]),
        (churn.tree_model_comparison, ["account_id"]),
        (spend.purchase_regression_with_category, ["account_id"]),
        (segments.usage_segments_assign, ["account_id"]),
        (spam.spam_filter, ["post_id"]),
        (meals.meal_top_three, ["diner_id", "meal_id"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_return_finite_values_on_edge_case_data(spark, awkward_dir, query, key):
    result = query(spark, awkward_dir).drop("meal_name").toArrow().to_pandas()
    assert len(result) and not result.duplicated(key).any()
    assert result.notna().all(axis=None) and np.isfinite(
        result.select_dtypes("float")
    ).all(axis=None)


@pytest.mark.parametrize(
    ("query", "name", "label", "other_label"),
    [
        (
            spend.purchase_regression_with_category,
            "agency_accounts",
            "total_purchase",
            0.0,
        ),
        (churn.churn_categorical_classifier, "agency_accounts", "churn", 1),
        (churn.tree_model_comparison, "agency_accounts", "churn", 1),
        (spam.spam_filter, "feed_posts", "verdict", "spam"),
    ],
    ids=["regression", "logistic", "trees", "spam"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, query, name, label, other_label
):
    records = pq.read_table(
        get_dataset_path(get_tables_dir("sf0.001"), name)
    ).to_pylist()
    key = next(iter(records[0]))
    before = to_indexed_pandas(
        query(spark, write_tables(tmp_path / "before", **{name: records})), key
    )
    holdout_ids = set(before.index[before.held_out])
    relabelled = [
        record | {label: other_label} if record[key] in holdout_ids else record
        for record in records
    ]
    after = to_indexed_pandas(
        query(spark, write_tables(tmp_path / "after", **{name: relabelled})), key
    )
    assert not before[label].equals(after[label])
    pd.testing.assert_frame_equal(before.drop(columns=label), after.drop(columns=label))


def test_training_summary_matches_maximum_likelihood_fit(spark, any_tables):
    accounts = brute_force.read_labelled_accounts(any_tables, churn.CHURN_FEATURES)
    design_matrix = brute_force.add_intercept(accounts[churn.CHURN_FEATURES])
    churned = accounts.churn.to_numpy() == 1
    [summary] = churn.churn_training_summary(spark, any_tables).collect()
    probs = brute_force.sigmoid(
        design_matrix @ [summary.intercept, *summary.coefficients]
    )
    reference_probs = brute_force.sigmoid(
        design_matrix
        @ brute_force.fit_logistic_regression(design_matrix[:, 1:], churned)
    )
    assert summary.log_loss == pytest.approx(
        brute_force.log_loss(reference_probs, churned), abs=1e-6
    )
    predicted = probs > 0.5
    confusion_counts = [
        (predicted & churned).sum(),
        (predicted & ~churned).sum(),
        (~predicted & ~churned).sum(),
        (~predicted & churned).sum(),
    ]
    auc = (np.sign(np.subtract.outer(probs[churned], probs[~churned])).mean() + 1) / 2
    expected = [
        len(churned),
        churned.sum(),
        brute_force.log_loss(probs, churned),
        *confusion_counts,
        (predicted == churned).mean(),
        auc,
    ]
    assert [*summary[:2], *summary[4:]] == pytest.approx(expected)


def test_single_class_training_summary_is_finite_with_null_auc(spark):
    training_df = create_literal_df(
        spark,
        [(n, 1, float(n)) for n in range(4)],
        "account_id int, churn int, x double",
    )
    summary = churn.summarize_training(training_df, ["x"])
    assert_rows(
        summary.figures.drop("intercept"), [(4, 4, [0.0], 0.0, 4, 0, 0, 0, 1.0, None)]
    )
    assert_rows(
        summary.description,
        [(name, 4, 1.0, 0.0, 1.0, 1.0) for name in ("churn", "prediction")],
    )
