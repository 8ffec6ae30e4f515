"""Training data sampling and holdout splits."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from tallyloom.functions.names import as_column
from tallyloom.functions.values import array_literal
from tallyloom.llm.batches import text_column
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import top_k
from tallyloom.workspace import materialize

NUM_FOLDS = 5


@dataclass(frozen=True)
class SampleLimit:
    """Upper bounds on a training sample's row count and total untruncated text size in bytes."""

    rows: int = 10_000
    text_bytes: int = 48 * 2**20


def held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 20% evaluation holdout. Rows with null keys are always held out."""
    return coalesce(crc32(as_column(key).cast("string")) % NUM_FOLDS == 0, lit(True))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit,
    *,
    key: str,
    text: str,
    label: str,
) -> DataFrame:
    """Return a :func:`sample` of the documents labelled 0 or 1 in ``labels``. Conflicting labels resolve to 0."""
    int_labels = labels.select(
        as_column(key).alias("key"), as_column(label).try_cast("int").alias("label")
    )
    texts = docs.select(as_column(key).alias("key"), text_column(text).alias("text"))
    resolved_labels = (
        int_labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    return sample(
        texts, lookup(texts.select("key"), resolved_labels, ["key"], "inner"), limit
    )


def sample(
    texts: DataFrame,
    labels: DataFrame,
    limit: SampleLimit,
    *,
    favour_rare: bool = False,
) -> DataFrame:
    """Join ``texts`` (key, text) to a bounded sample of ``labels`` (key, label), returning (place, text, label).

    Keys are sampled by hash before any text is read, so the corpus is not shuffled and the sample is independent of
    its partitioning. Duplicate keys are reduced to their minimum label and text, and null keys are dropped. With
    ``favour_rare``, each label is sampled in proportion to the square root of its frequency.
    """
    valid_labels = labels.dropna()
    key_count = approx_count_distinct("key").alias("keys")
    if favour_rare:
        stratified = lookup(
            valid_labels,
            materialize(valid_labels.groupBy("label").agg(key_count), "strata"),
            ["label"],
        )
    else:
        stratified = valid_labels.withColumn(
            "keys", lit(valid_labels.agg(key_count).first()[0])
        )
    uniform_hash = shiftrightunsigned(xxhash64("key"), 11) / 2.0**53
    # Only a stratum's lowest hashes can be sampled. Drop the rest before the shuffle, with a wide margin for variance.
    prefiltered = stratified.filter(uniform_hash * col("keys") <= 2 * limit.rows + 100)
    sampling_score = F.min(uniform_hash * sqrt("keys")).alias("draw")
    candidates = prefiltered.groupBy("key").agg(
        F.min("label").alias("label"), sampling_score
    )
    sampled_keys = top_k(candidates, ["draw", "key"], limit.rows).select(
        "key", "label", "place"
    )
    sampled_texts = texts.join(
        broadcast(materialize(sampled_keys, "sample-keys")), "key"
    )
    rows = materialize(
        sampled_texts.groupBy("place", "label").agg(F.min("text").alias("text")),
        "sample",
    )

    remaining_bytes = limit.text_bytes
    over_budget = []
    for rank, size in sorted(
        rows.select("place", coalesce(octet_length("text"), lit(0))).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            over_budget.append(rank)
    return (
        rows.filter(~array_contains(array_literal(over_budget, "bigint"), col("place")))
        if over_budget
        else rows
    )


def collect_sample(sample_df: DataFrame, *columns: str) -> list[pa.Array]:
    """Collect columns of a :func:`sample` to the driver as Arrow arrays, in sampling order."""
    table = sample_df.select("place", *columns).toArrow().sort_by("place")
    return [table[name].combine_chunks() for name in columns]
