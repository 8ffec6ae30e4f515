"""Near-duplicate detection using SimHash fingerprints.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before any comparison, so
exact copies add no comparisons. Edges between distinct fingerprints are built from the anchors of a covering code,
and each connected component forms a near-duplicate group.
"""

from __future__ import annotations

import functools
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, struct, xxhash64
from xxhash import xxh64_intdigest

from tallyloom.functions.names import as_column
from tallyloom.llm.anchors import build_fingerprint_edges
from tallyloom.llm.batches import text_column, with_arrow_columns
from tallyloom.llm.components import connected_components
from tallyloom.llm.ragged import ranges
from tallyloom.llm.words import (
    WHITESPACE,
    build_translation_table,
    split_words,
    to_newline_terminated,
)
from tallyloom.operators.joins import lookup
from tallyloom.workspace import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

_BYTE_TABLE = build_translation_table(WHITESPACE, lower_case=True)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, a bigint SimHash of the bits set in over half of the text's shingle hashes.

    Texts are split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, hashed with XXH64 and weighted by frequency. A text with fewer words is a single shingle. Null texts and
    texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute = functools.partial(_compute_fingerprints, shingle_words)
    return with_arrow_columns(docs, [text_column(text)], compute, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``component_id`` (the minimum key in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``, so all
    texts without words share a group. Duplicate rows and keys are retained and grouped by text. ``component_id`` is
    null only if every key in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(as_column(key).alias("key"), text_column(text).alias("text"))
    fingerprints = materialize(
        with_fingerprints(texts, "text", shingle_words).drop("text"), "fingerprints"
    )
    grouped = lookup(
        fingerprints, group_fingerprints(fingerprints, max_distance), ["fingerprint"]
    )
    return grouped.select(
        col("key").alias(key), "fingerprint", col("least_key").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unchanged row per group from :func:`near_duplicate_groups`.

    The row with the minimum key is kept, with nulls last. Ties are broken by the text hash, then the full row hash.
    """
    row_id = concat_ws(":", text_column(key), xxhash64(text_column(text)))
    sort_key = struct(
        as_column(key).isNull().alias("is_null"),
        as_column(key).alias("key"),
        row_id.alias("id"),
    )
    texts = docs.select(sort_key.alias("key"), text_column(text).alias("text"))
    fingerprints = materialize(
        with_fingerprints(texts, "text", shingle_words).drop("text"), "fingerprints"
    )
    retained_ids = (
        group_fingerprints(fingerprints, max_distance)
        .select(col("least_key.id").alias("id"))
        .distinct()
    )

    rows = docs.select(row_id.alias("id"), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(retained_ids, "id", "left_semi")
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Map each distinct ``fingerprint`` in (key, fingerprint) rows to its group's minimum key, ``least_key``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        build_fingerprint_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = lookup(distinct, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_keys = with_roots.groupBy("root").agg(F.min("key").alias("least_key"))
    return lookup(with_roots, min_keys, ["root"]).select("fingerprint", "least_key")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = split_words(to_newline_terminated(texts), _BYTE_TABLE)
    n_words = np.diff(words.per_text)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    first_word_indices = ranges(words.per_text[:-1], n_shingles)
    starts = words.spelled.offsets[first_word_indices]
    ends = (
        words.spelled.offsets[
            first_word_indices
            + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )
    word_bytes = words.spelled.values.tobytes()
    shingles = (
        word_bytes[start:end]
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_word_indices),
    )

    # Build a histogram per hash byte, which takes one eighth as many passes as counting each bit.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    ]
