"""Test model fitting and evaluation on small datasets with known results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col

from tallyloom.ml import classification, evaluation, recommendation
from tallyloom.ml.clustering import fit_kmeans
from tallyloom.ml.encoding import with_feature_vector
from tallyloom.ml.factorisation import (
    FactorisationModel,
    MatrixFactoriser,
    fit_ridge_per_id,
)
from tallyloom.ml.item_tree import ItemTree
from tallyloom.ml.regression import fit_linear
from tallyloom.ml.synthetic import generate_gaussian_classes, generate_regression_data
from tallyloom.operators.skew import fingerprint
from tallyloom.sources.literals import create_literal_df
from tests.support import (
    STRESS_SETTINGS,
    assert_rows,
    to_indexed_pandas,
    rows,
    settings,
)


def test_least_squares_recovers_true_coefficients(spark):
    df = generate_regression_data(spark.range(500), "id", [3, -2], noise=0.01)
    model = fit_linear(df, ["x1", "x2"], "target_value")
    assert model.coefficients == pytest.approx({"x1": 3, "x2": -2}, abs=0.01)
    metrics = evaluation.compute_regression_metrics(
        df.withColumn("prediction", model.prediction()), "target_value"
    )
    assert metrics == pytest.approx((500, 0.01, 0.0001, 1), rel=0.2)


def test_kmeans_recovers_true_centres(spark):
    centres = [[-9, 0], [0, 9], [9, 0]]
    k2_model, k3_model = fit_kmeans(
        generate_gaussian_classes(spark.range(300), "id", centres, spread=0.5),
        ["x1", "x2"],
        [2, 3],
    )
    assert np.allclose(k3_model.centres, centres, atol=0.2)
    assert (k2_model.sizes, k2_model.evenness, k3_model.sizes, k3_model.evenness) == (
        [200, 100],
        0.5,
        [100] * 3,
        1,
    )


def test_saved_logistic_model_scores_raw_rows_with_unseen_categories(spark, tmp_path):
    schema = "x double, plan string, land string, churn int"
    records = [(0.0, "basic", "UK", int(n < 2)) for n in range(8)] + [
        (0.0, "plus", "UK", int(n < 3)) for n in range(4)
    ]
    model = classification.fit_logistic(
        create_literal_df(spark, records, schema), ["x"], "churn", ["plan", "land"]
    )
    model.save(str(tmp_path / "model"))
    test_df = create_literal_df(
        spark, [(0.0, "plus", "UK", None), (0.0, "gold", "FR", None)], schema
    )
    scored = to_indexed_pandas(
        classification.with_probability(
            PipelineModel.load(str(tmp_path / "model")), test_df, "p"
        ),
        "plan",
    )
    assert scored.p.to_dict() == pytest.approx({"plus": 0.75, "gold": 0.25}, abs=1e-4)


@pytest.mark.parametrize("label", [0, 1])
def test_classifiers_handle_single_class(spark, label):
    df = create_literal_df(
        spark, [(float(n), label) for n in range(5)], "x double, churn int"
    )
    scored = classification.with_probability(
        classification.fit_logistic(df, ["x"], "churn"), df, "p"
    )
    assert {row.p for row in scored.collect()} == {label}

    estimators = {
        "tree": classification.decision_tree(),
        "boosted": classification.boosted_trees(2),
    }
    train_df = with_feature_vector(df, ["x"])
    models = classification.fit_classifiers(train_df, "churn", estimators)
    assert evaluation.compute_accuracies(
        models.predict(train_df), "churn", list(estimators)
    ) == {"tree": 1, "boosted": 1}
    assert models.importances("tree", ["x"]) == {"x": 0}


@pytest.mark.usefixtures("either_scale")
def test_roc_auc_matches_pairwise_comparison(spark):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 9, 200).astype(float)
    labels = rng.integers(0, 2, 200)
    records = [
        (score, None, label) for score, label in zip(scores.tolist(), labels.tolist())
    ]
    df = create_literal_df(
        spark,
        [*records, (math.nan, 1.0, 1), (3.0, 1.0, 2)],
        "a double, b double, label int",
    )
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    expected = [
        ("a", *score_diffs.shape, float((np.sign(score_diffs).mean() + 1) / 2)),
        ("b", 1, 0, None),
    ]
    assert_rows(evaluation.compute_roc_auc_by_score(df, ["a", "b"], "label"), expected)


def test_classification_report_matches_spark_ml_evaluator(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0)]
    df = create_literal_df(spark, pairs, "label double, prediction double")
    report = to_indexed_pandas(
        evaluation.classification_report(df, "label"), "class_label"
    )
    assert (list(report.support), list(report.predicted)) == (
        [3, 2, 1, 0],
        [3, 2, 0, 1],
    )
    assert (
        list(report.precision_score)
        == list(report.recall_score)
        == pytest.approx([2 / 3, 0.5, 0, 0])
    )
    for column, metric in {"accuracy": "accuracy", "weighted_f1": "f1"}.items():
        assert np.allclose(
            report[column],
            MulticlassClassificationEvaluator(metricName=metric).evaluate(df),
        )


@pytest.mark.parametrize(
    "sizes", [(2048, 128), (7, 3), (2, 64)], ids=["showcase", "deep tree", "one shelf"]
)
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, sizes):
    monkeypatch.setattr(recommendation, "USERS_PER_TILE", 8)
    rng = np.random.default_rng(0)
    user_factors = rng.integers(-3, 4, (30, 3)).astype(float)
    item_factors = rng.integers(-2, 5, (40, 3)).astype(float)
    user_factors[0] = 0
    rated_pairs = {
        (user, item)
        for user in range(30)
        for item in range(40)
        if rng.random() < (user / 29) ** 2
    }
    model = FactorisationModel(
        create_literal_df(
            spark, enumerate(user_factors.tolist()), "user bigint, taste array<double>"
        ),
        create_literal_df(
            spark, enumerate(item_factors.tolist()), "item bigint, traits array<double>"
        ),
        rank=3,
    )
    expected = []
    for user, scores in enumerate((user_factors @ item_factors.T).tolist()):
        ranked = sorted(
            (-score, item)
            for item, score in enumerate(scores)
            if (user, item) not in rated_pairs
        )
        expected += [
            (user, item, -score, rank)
            for rank, (score, item) in enumerate(ranked[:3], start=1)
        ]
    rated_df = create_literal_df(spark, rated_pairs, "user bigint, item bigint")
    assert_rows(
        recommendation.recommend_for_all_users(model, rated_df, 3, *sizes), expected
    )


def test_candidate_count_grows_sublinearly_with_catalogue_size(spark):
    rng = np.random.default_rng(0)
    stddevs = [1, 0.7, 0.5, 0.2, 0.1]
    rotation = np.linalg.qr(rng.normal(size=(5, 5)))[0]
    user_factors = rng.normal(1, stddevs, (50, 5)) @ rotation

    def count_candidates_per_user(n_items: int) -> float:
        item_factors = rng.normal(1, stddevs, (n_items, 5)) @ rotation
        item_factors /= np.linalg.norm(item_factors, axis=1, keepdims=True)
        scores = user_factors @ item_factors.T
        user_records = zip(
            range(50), user_factors.tolist(), np.sort(scores)[:, -3].tolist()
        )
        users_df = create_literal_df(
            spark, user_records, "user bigint, taste array<double>, to_beat double"
        )
        items_df = create_literal_df(
            spark, enumerate(item_factors.tolist()), "item bigint, traits array<double>"
        )
        tree = ItemTree.build(items_df, users_df, rank=5, shelf_size=16)
        candidates = set(
            rows(
                tree.visits(users_df).join(tree.shelves, "shelf").select("user", "item")
            )
        )
        assert candidates >= {
            (user, item)
            for user, top_items in enumerate(np.argsort(scores)[:, -3:].tolist())
            for item in top_items
        }
        return len(candidates) / len(user_factors)

    assert count_candidates_per_user(16_384) < 16 ** (
        2 / 3
    ) * count_candidates_per_user(1024)


@pytest.fixture(scope="module")
def skewed_ratings(spark):
    """Return ratings from a rank-2 matrix, where one item and one user each account for about a third of the rows."""
    rng = np.random.default_rng(0)
    rating_matrix = rng.uniform(0.2, 1.5, (200, 2)) @ rng.uniform(0.2, 1.5, (2, 30))
    users, items = (
        rng.integers(size, size=9000) * (rng.random(9000) > 1 / 3)
        for size in rating_matrix.shape
    )
    records = zip(
        (users + 2**53).tolist(), items.tolist(), rating_matrix[users, items].tolist()
    )
    return create_literal_df(spark, records, "user bigint, item bigint, rating double")


def test_factorisation_recovers_ratings_and_recommendations_are_independent_of_partitioning(
    spark, skewed_ratings
):
    model = MatrixFactoriser(rank=3).fit(skewed_ratings.coalesce(1))
    assert (model.users.count(), model.items.count()) == (200, 30)
    assert (
        evaluation.compute_regression_metrics(
            model.predict(skewed_ratings), "rating"
        ).r_squared
        > 0.95
    )
    expected = rows(recommendation.recommend_for_all_users(model, skewed_ratings, 3))
    with settings(spark, STRESS_SETTINGS | {"spark.sql.shuffle.partitions": 5}):
        refitted_model = MatrixFactoriser(rank=3).fit(skewed_ratings.repartition(7))
        assert_rows(
            recommendation.recommend_for_all_users(refitted_model, skewed_ratings, 3),
            expected,
        )


@pytest.mark.parametrize("split", ["no id", "the hot id", "all ids"])
def test_normal_equations_are_aggregated_across_batches_and_tasks(spark, split):
    rng = np.random.default_rng(0)
    ids = rng.integers(-9, 9, 300) * (rng.random(300) > 1 / 3)
    values = rng.normal(size=(300, 3))
    records = zip(ids.tolist(), values[:, :2].tolist(), values[:, 2].tolist())
    train_df = create_literal_df(
        spark, records, "id bigint, inputs array<double>, target double"
    ).repartition(5)
    hot_ids = {
        "no id": [],
        "the hot id": list(spark.range(1).select(fingerprint(["id"])).first()),
        "all ids": None,
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        solutions = rows(fit_ridge_per_id(train_df, 2, 0.1, hot_ids[split]))
    assert sorted(id_ for id_, _ in solutions) == sorted(set(ids))
    for id_, weights in solutions:
        inputs = values[ids == id_, :2]
        targets = values[ids == id_, 2]
        assert np.allclose(
            (inputs.T @ inputs + 0.1 * len(inputs) * np.eye(2)) @ weights,
            inputs.T @ targets,
        )


def test_user_factors_match_spark_ml_als(skewed_ratings):
    ratings_df = skewed_ratings.withColumn("user", col("user") - 2**53)
    als_model = ALS(
        rank=3, maxIter=2, regParam=0.01, numUserBlocks=1, numItemBlocks=1
    ).fit(ratings_df)
    items_df = als_model.itemFactors.select(
        "id", col("features").cast("array<double>")
    ).toDF("item", "traits")
    user_factors = to_indexed_pandas(
        MatrixFactoriser(rank=3).solve(ratings_df, "user", items_df), "user"
    ).taste
    assert np.allclose(
        np.stack(user_factors),
        np.stack(to_indexed_pandas(als_model.userFactors, "id").features),
        atol=1e-5,
    )
