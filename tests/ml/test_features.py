"""Test encoding, scaling, splitting and TF-IDF weights against Spark ML's built-in transformers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, col

from tallyloom.ml import encoding, sampling
from tallyloom.ml.naive_bayes import NaiveBayesModel
from tallyloom.ml.scaling import fit_scalers
from tallyloom.ml.text import Vocabulary
from tallyloom.operators.joins import lookup
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def documents(spark):
    rng = np.random.default_rng(3)
    records = [
        (n, str(n % 3), [f"w{word + n % 3}" for word in rng.zipf(1.6, n % 17)], n % 5)
        for n in range(150)
    ]
    return create_literal_df(
        spark, records, "id int, label string, terms array<string>, length int"
    )


def test_frequency_index_and_one_hot_encoding_match_spark_ml(spark):
    df = create_literal_df(spark, zip("abcaacd"), "x string")
    stages = [
        StringIndexer(inputCol="x", outputCol="code"),
        OneHotEncoder(inputCol="code", outputCol="vector"),
    ]
    reference_df = Pipeline(stages=stages).fit(df).transform(df)
    actual_df = lookup(
        df, encoding.build_category_index(df, "x", "code", by_frequency=True), ["x"]
    )
    expected_df = reference_df.select(
        "x", col("code").cast("int"), vector_to_array("vector")
    )
    assert_rows(
        actual_df.select("x", "code", encoding.one_hot("code", "categories")),
        rows(expected_df),
    )


def test_feature_array_is_null_if_any_input_is_null_or_infinite(spark):
    df = create_literal_df(
        spark,
        [(1.0, [2, 3]), (math.inf, [2]), (1.0, None), (4.0, [])],
        "x double, more array<int>",
    )
    expected = [([2.0, 3.0, 1.0],), (None,), (None,), ([4.0],)]
    assert_rows(df.select(encoding.assemble_features(df, ["more", "x"])), expected)


def test_standard_scaling_matches_spark_ml(spark):
    df = encoding.with_feature_vector(
        create_literal_df(spark, [(1, 0.5), (4, 0.5), (9, 0.5)], "x int, y double"),
        "xy",
    )
    reference_df = (
        StandardScaler(inputCol="features", outputCol="scaled").fit(df).transform(df)
    )
    scaled_col = array(
        *[scaler.by_deviation() for scaler in fit_scalers(df, "xy").values()]
    )
    assert_rows(
        df.select(scaled_col), rows(reference_df.select(vector_to_array("scaled")))
    )


def test_min_max_scaling_rounds_half_to_even(spark):
    df = create_literal_df(spark, zip([0.0, 1.0, 3.0, 8.0, math.nan]), "x double")
    scaled_df = df.select(fit_scalers(df, ["x"])["x"].into_range(10, 14, decimals=0))
    assert_rows(scaled_df, zip([10.0, 10.0, 12.0, 14.0, None]))


def test_splitting_and_downsampling_are_independent_of_partitioning(spark):
    def split_and_downsample(n_partitions: int) -> list:
        split_df = sampling.with_holdout_flag(
            spark.range(0, 2000, 1, n_partitions), "id"
        )
        return sorted(rows(sampling.downsample(split_df, "id", col("id") < 1001, 0.4)))

    ids, is_held_out, is_sampled = np.array(split_and_downsample(1)).T
    assert split_and_downsample(1) == split_and_downsample(7)
    assert is_held_out.mean() == pytest.approx(0.3, abs=0.03)
    assert is_sampled[ids < 1001].sum() == 400 and is_sampled[ids >= 1001].all()


def test_tf_idf_matches_spark_ml_including_unseen_documents(documents):
    train_df = documents.filter("id < 100")
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=2)
    stages = [vectorizer, IDF(inputCol="counts", outputCol="weights")]
    model = Pipeline(stages=stages).fit(train_df)
    terms = model.stages[0].vocabulary
    expected = [
        (row.id, terms[index], int(row.counts[index]), float(row.weights[index]))
        for row in model.transform(documents).collect()
        for index in row.counts.indices.tolist()
    ]
    weights_df = Vocabulary.fit(train_df, "terms", min_doc_frequency=2).weigh(
        documents, "id", "terms"
    )
    assert_rows(weights_df.select("id", "term", "term_count", "weight"), expected)


def test_vocabulary_size_limit_keeps_most_frequent_terms(spark):
    df = create_literal_df(
        spark, zip([["z", "z", "z", "b"], ["a", "c"], []]), "terms array<string>"
    )
    assert_rows(
        Vocabulary.fit(df, "terms", size=2).table.select("term", "term_index"),
        [("z", 0), ("a", 1)],
    )


def test_naive_bayes_predictions_match_spark_ml(documents):
    stages = [
        CountVectorizer(inputCol="terms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
        VectorAssembler(inputCols=["weights", "length"], outputCol="features"),
        NaiveBayes(labelCol="number"),
    ]
    train_df = documents.filter("id < 100")
    reference_df = (
        Pipeline(stages=stages)
        .fit(train_df.withColumn("number", col("label").cast("int")))
        .transform(documents)
    )
    actual_df = NaiveBayesModel.fit(
        train_df, "terms", "label", "012", ["length"]
    ).predict(documents, "terms")
    expected = [
        (row.id, str(int(row.prediction)))
        for row in reference_df.select("id", "prediction").collect()
    ]
    assert_rows(actual_df.select("id", "prediction"), expected)
