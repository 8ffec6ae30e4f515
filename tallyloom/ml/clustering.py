"""K-means clustering and selection of the number of clusters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, lit, struct

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.names import as_columns
from tallyloom.ml.encoding import with_feature_vector
from tallyloom.sources.literals import create_literal_df
from tallyloom.workspace import cached, map_concurrently, materialize

MAX_ITERATIONS = 100


@dataclass(frozen=True)
class KMeansResult:
    """A k-means fit, with ``centres`` sorted by coordinates and ``cost`` as the within-cluster sum of squares.

    ``sizes`` has ``k`` entries, largest first. There are fewer than ``k`` centres if there are fewer distinct points.
    """

    features: Sequence[str]
    k: int
    centres: list[list[float]]
    sizes: list[int]
    cost: float

    @property
    def evenness(self) -> float:
        """The ratio of the smallest cluster size to the largest."""
        return self.sizes[-1] / self.sizes[0] if self.sizes[0] else 0.0

    def nearest(self) -> Column:
        """Return a struct of the ``squared_distance`` to the nearest centre and that centre's index (``segment``)."""
        candidates = []
        for index, centre in enumerate(self.centres):
            diffs = [
                column - coordinate
                for column, coordinate in zip(as_columns(self.features), centre)
            ]
            candidates.append(struct(sum(diff * diff for diff in diffs), lit(index)))
        return array_min(
            array(*candidates).cast(
                "array<struct<squared_distance: double, segment: int>>"
            )
        )


def fit_kmeans(
    df: DataFrame,
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    starts: int = 2,
    tolerance: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> list[KMeansResult]:
    """Fit k-means for each ``k`` until no centre moves more than ``tolerance``. Features must have no missing values.

    A run can converge to a local optimum, so each ``k`` keeps the lowest-cost of ``starts`` runs. All fits run
    concurrently on one cached copy of the features; lost cache blocks are reloaded from shared storage.
    """
    features_df = materialize(df.select(as_columns(feature_cols)), "points")
    if features_df.isEmpty():
        return [KMeansResult(feature_cols, k, [], [0] * k, 0.0) for k in k_values]
    vectors_df = with_feature_vector(features_df, feature_cols).select("features")

    def fit_once(params: tuple[int, int]) -> KMeansResult:
        k, seed_offset = params
        model = KMeans(
            k=k, seed=seed + seed_offset, tol=tolerance, maxIter=MAX_ITERATIONS
        ).fit(vectors_df)
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
        sizes = sorted(model.summary.clusterSizes, reverse=True)
        return KMeansResult(feature_cols, k, centres, sizes, model.summary.trainingCost)

    with cached(vectors_df):
        runs = map_concurrently(
            df.sparkSession, fit_once, product(k_values, range(starts))
        )
    return [
        min((run for run in runs if run.k == k), key=lambda run: run.cost)
        for k in k_values
    ]


def compare_cluster_counts(
    spark: SparkSession, runs: Sequence[KMeansResult]
) -> DataFrame:
    """Return cluster sizes, cost and evenness per ``k``. The smallest ``k`` with the highest evenness is ``chosen``."""
    best_run = min(runs, key=lambda run: (-run.evenness, run.k))
    rows = [
        (run.k, sum(run.sizes), run.sizes, run.cost, run.evenness, run is best_run)
        for run in runs
    ]
    schema = "k int, rows_used bigint, cluster_sizes array<bigint>, cost double, evenness double, chosen boolean"
    return create_literal_df(spark, rows, schema)
