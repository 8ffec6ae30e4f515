"""Logistic regression and tree ensembles for labels 0, 1, ..."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.names import as_column, as_columns
from tallyloom.ml.encoding import FEATURES
from tallyloom.workspace import cached, map_concurrently

MAX_TREE_DEPTH = 5


def fit_logistic(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    label_col: str,
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit feature encoding and an unregularised logistic regression as one persistable pipeline over raw rows.

    If the training set is empty, the model predicts probability 0.5 for every row.
    """
    if train_df.isEmpty():
        defaults = {name: lit(0.0) for name in numeric_cols} | {
            name: lit("none") for name in categorical_cols
        }
        train_df = train_df.sparkSession.range(2).toDF(label_col).withColumns(defaults)
    stages = _fit_one_hot_stages(train_df, categorical_cols) if categorical_cols else []
    input_cols = [
        *numeric_cols,
        *(f"_indicators_{index}" for index in range(len(categorical_cols))),
    ]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol=FEATURES))
    regression = LogisticRegression(
        labelCol=label_col,
        regParam=0.0,
        tol=1e-9,
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
    )
    return PipelineModel(
        [*stages, regression.fit(PipelineModel(stages).transform(train_df))]
    )


def _fit_one_hot_stages(
    train_df: DataFrame, categorical_cols: Sequence[str]
) -> list[Transformer]:
    """Fit one-hot encoding stages. The most frequent value is the reference category, and unseen values map to it."""
    index_cols, code_cols, indicator_cols = (
        [f"_{stage}_{index}" for index in range(len(categorical_cols))]
        for stage in ("index", "code", "indicators")
    )
    indexer = StringIndexer(
        inputCols=list(categorical_cols),
        outputCols=index_cols,
        stringOrderType="frequencyAsc",
        handleInvalid="keep",
    ).fit(train_df)
    # OneHotEncoder requires at least two categories, so a single-valued column is assigned code 1.
    code_exprs = [
        f"least({index_col}, {len(values) - 1}) + {int(len(values) == 1)} AS {code_col}"
        for index_col, code_col, values in zip(
            index_cols, code_cols, indexer.labelsArray
        )
    ]
    stages = [
        indexer,
        SQLTransformer(statement=f"SELECT *, {', '.join(code_exprs)} FROM __THIS__"),
    ]
    encoder = OneHotEncoder(
        inputCols=code_cols, outputCols=indicator_cols, dropLast=True
    )
    return [*stages, encoder.fit(PipelineModel(stages).transform(train_df))]


def with_probability(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Add the probability of label 1 as predicted by a model from :func:`fit_logistic`."""
    return model.transform(df).select(
        *as_columns(df.columns), vector_to_array(col("_probabilities"))[1].alias(name)
    )


def logistic_weights(model: PipelineModel) -> tuple[float, list[float]]:
    """Return the intercept and coefficients of a model from :func:`fit_logistic`, on the original feature scale."""
    regression = model.stages[-1]
    return regression.intercept, regression.coefficients.toArray().tolist()


def decision_tree(seed: int = DEFAULT_SEED) -> Estimator:
    """Create a decision tree classifier."""
    return DecisionTreeClassifier(maxDepth=MAX_TREE_DEPTH, seed=seed)


def random_forest(num_trees: int = 20, seed: int = DEFAULT_SEED) -> Estimator:
    """Create a random forest classifier."""
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=MAX_TREE_DEPTH, seed=seed
    )


def boosted_trees(num_trees: int = 20, seed: int = DEFAULT_SEED) -> Estimator:
    """Create a gradient-boosted tree classifier. Supports binary labels only."""
    return GBTClassifier(maxIter=num_trees, maxDepth=MAX_TREE_DEPTH, seed=seed)


@dataclass(frozen=True)
class FittedClassifiers:
    """Models fitted on the same training set, keyed by prediction column name."""

    models: dict[str, Model]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add one integer prediction column per model, computed from the ``features`` vector."""
        for name, model in self.models.items():
            output_params = {
                model.predictionCol: name,
                model.rawPredictionCol: "",
                model.probabilityCol: "",
            }
            df = model.transform(df, output_params).withColumn(
                name, as_column(name).cast("int")
            )
        return df

    def importances(self, name: str, feature_cols: Sequence[str]) -> dict[str, float]:
        """Return a tree model's impurity-based feature importances; all 0 if the model has no splits."""
        return dict(
            zip(
                feature_cols,
                self.models[name].featureImportances.toArray().tolist(),
                strict=True,
            )
        )


def fit_classifiers(
    train_df: DataFrame,
    label_col: str,
    estimators: Mapping[str, Estimator],
    class_count: int = 2,
) -> FittedClassifiers:
    """Fit Spark ML classifiers concurrently on one cached copy of the ``features`` and label columns.

    If the training set is empty, the models have no splits and always predict class 0.
    """
    label_meta = {"ml_attr": {"type": "nominal", "num_vals": class_count}}
    labelled_df = train_df.select(
        FEATURES,
        as_column(label_col).cast("double").alias("label", metadata=label_meta),
    )
    with cached(labelled_df) as examples:
        if examples.isEmpty():
            feature_meta = train_df.schema[FEATURES].metadata
            zeros = array_to_vector(
                array_repeat(lit(0.0), feature_meta["ml_attr"]["num_attrs"])
            )
            defaults = [
                zeros.alias(FEATURES, metadata=feature_meta),
                lit(0.0).alias("label", metadata=label_meta),
            ]
            examples = train_df.sparkSession.range(1).select(defaults)
        models = map_concurrently(
            train_df.sparkSession,
            lambda estimator: estimator.fit(examples),
            estimators.values(),
        )
    return FittedClassifiers(dict(zip(estimators, models)))
