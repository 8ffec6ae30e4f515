"""Hamming distance similarity join on 64-bit fingerprints, using the anchor points of a covering code.

Every word lies within the covering radius of an anchor, its *home anchor*. If two words are within a threshold of each
other, each is therefore within radius plus threshold of the other's home anchor. Fingerprints are indexed by home
anchor, and each one probes all anchors within that search radius (Afrati et al., "Anchor-Points Algorithms for Hamming
and Edit Distances Using MapReduce", 2014). There are no false negatives.

The code is the perfect 31-bit Hamming code, with radius 1. To derive its input words, a fingerprint is split into a
ring of ``max_distance + 1`` blocks. Any matching pair then has an identical block after which the next k blocks differ
in at most k bits, for every k (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
A block's index and value thus form a *blocking key*, and each key has its own anchors. A fingerprint's word consists of
as many subsequent blocks as fit into the code, and the threshold is that number of blocks.

Fingerprints are shuffled per blocking key rather than per anchor; anchors are probed within each task. A maximum
distance of 4 takes 5 copies of each fingerprint, each probing 156 anchors, and one in 29 million random pairs becomes
a candidate.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from itertools import combinations, pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from tallyloom.llm.batches import distribute_library, value_sizes
from tallyloom.llm.components import compute_spanning_edges
from tallyloom.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    row_indices,
    chunk_slices,
)
from tallyloom.operators.joins import lookup
from tallyloom.operators.skew import repartition_for_compute
from tallyloom.workspace import materialize

FINGERPRINT_BITS = 64
CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
# Above this distance, blocks are shorter than a byte and yield too few distinct blocking keys.
MAX_DISTANCE = 7
# Skewed blocking keys are salted into buckets of about this many fingerprints.
SALT_BUCKET_SIZE = 1024
# The bucket size grows with the corpus so that typical keys stay unsalted, up to a cap of one megabyte.
MAX_SALT_BUCKET_SIZE = 2**17

_BLOCKING_KEYS = ["block", "bits"]
_BUILD_BATCH_SIZE = 2**12
_PROBE_BATCH_SIZE = 2**20
_MAX_PENDING_EDGES = 2**20


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, lane_size: int = SALT_BUCKET_SIZE
) -> DataFrame:
    """Build edges (node, root) between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.

    Skewed blocking keys are salted into buckets, with ``lane_size`` as the minimum target size. Each bucket is compared
    with itself and the key's other buckets, and these bucket pairs are spread across all tasks. A typical key has one
    bucket and so one pair. Each task emits only a spanning forest of its matches.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    distribute_library(fingerprints.sparkSession)
    num_blocks = max_distance + 1
    blocks = fingerprints.select(
        "fingerprint", posexplode(_split_into_blocks(num_blocks)).alias(*_BLOCKING_KEYS)
    )

    expected_rows_per_key = fingerprints.count() // 2 ** (
        FINGERPRINT_BITS // num_blocks
    )
    lane_size = max(lane_size, min(2 * expected_rows_per_key, MAX_SALT_BUCKET_SIZE))
    bucket_counts = blocks.groupBy(_BLOCKING_KEYS).agg(
        ceil(F.count("*") / lane_size).cast("int").alias("lanes")
    )
    skewed_keys = materialize(bucket_counts.filter("lanes > 1"), "crowded-cells")
    num_buckets = coalesce("lanes", lit(1))
    salted = lookup(blocks, skewed_keys, _BLOCKING_KEYS).withColumn(
        "lane", pmod(F.hash("fingerprint"), num_buckets)
    )

    paired = salted.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
    salts = {"visiting": greatest("lane", "other"), "hosting": least("lane", "other")}
    repartitioned = repartition_for_compute(
        paired.withColumns(salts).drop("lanes", "other"), *_BLOCKING_KEYS, *salts
    )
    bucket_pairs = repartitioned.groupBy(*_BLOCKING_KEYS, *salts).agg(
        expr("collect_list(fingerprint) FILTER (WHERE lane = visiting) AS visitors"),
        expr("collect_list(fingerprint) FILTER (WHERE lane = hosting) AS residents"),
    )
    compare = functools.partial(_compare_buckets, max_distance)
    return bucket_pairs.select("block", "visitors", "residents").mapInArrow(
        compare, "node bigint, root bigint"
    )


def _block_start(block: int | np.ndarray, num_blocks: int) -> int | np.ndarray:
    """Return the offset of a block's lowest bit. Offsets keep increasing past the last block, around the ring."""
    return block * FINGERPRINT_BITS // num_blocks


def _split_into_blocks(num_blocks: int) -> Column:
    """Split the ``fingerprint`` column into an array of block values."""

    def slice_bits(start: int, end: int) -> Column:
        return shiftrightunsigned(
            shiftleft("fingerprint", FINGERPRINT_BITS - end),
            FINGERPRINT_BITS - end + start,
        )

    return array(
        [
            slice_bits(*span)
            for span in pairwise(
                _block_start(i, num_blocks) for i in range(num_blocks + 1)
            )
        ]
    )


def _word_distance_threshold(num_blocks: int) -> int:
    """Return the number of blocks per word, which is also the Hamming distance threshold between words."""
    return CODE_BITS * num_blocks // FINGERPRINT_BITS


def _words(
    fingerprints: RaggedArray, shared_blocks: np.ndarray, num_blocks: int
) -> np.ndarray:
    """Extract the word following each fingerprint's shared block, with its bucket pair's index in the high bits."""
    pair_ids = row_indices(fingerprints.offsets)
    bits = fingerprints.values.view(np.uint64)
    first = shared_blocks.astype(np.uint64)[pair_ids] + 1
    start = _block_start(first, num_blocks)
    end = _block_start(first + _word_distance_threshold(num_blocks), num_blocks)
    rotated = (bits >> start) | (bits << (FINGERPRINT_BITS - start))
    words = rotated & ((1 << (end - start)) - 1)
    return (pair_ids << CODE_BITS) | words.astype(np.int64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome, the XOR of the 1-based positions of its set bits. Anchors have syndrome 0."""
    masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(CHECK_BITS)
    ]
    return sum(
        (np.bitwise_count(words & mask) & 1) << check
        for check, mask in enumerate(masks)
    )


def _anchors_within(words: np.ndarray, reach: int) -> np.ndarray:
    """Return the anchors within Hamming distance ``reach``, one row per word."""
    return words[:, None] ^ _flip_mask_table(reach)[_syndromes(words)]


@functools.cache
def _flip_mask_table(reach: int) -> np.ndarray:
    """Return :func:`flip_masks_by_syndrome` as an array. Rows are padded with -1, which never yields a home anchor."""
    return np.column_stack(
        list(zip_longest(*flip_masks_by_syndrome(reach), fillvalue=-1))
    )


def flip_masks_by_syndrome(reach: int) -> list[list[int]]:
    """Return all masks with at most ``reach`` set bits, grouped by syndrome.

    XORing a word with any mask of the same syndrome yields an anchor.
    """
    masks: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(reach + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            masks[functools.reduce(operator.xor, positions, 0)].append(
                sum(1 << (p - 1) for p in positions)
            )
    return masks


def _compare_buckets(
    max_distance: int, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(compute_spanning_edges(np.concatenate(edges, axis=1))),
            ["node", "root"],
        )

    pending_edges, num_pending = [], 0
    for batch in meetings:
        for edges in _find_close_pairs(batch, max_distance):
            pending_edges.append(edges)
            num_pending += edges.shape[1]
            if num_pending >= _MAX_PENDING_EDGES:
                yield build_spanning_forest(pending_edges)
                pending_edges, num_pending = [], 0
    if pending_edges:
        yield build_spanning_forest(pending_edges)


def _find_close_pairs(
    meetings: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs of distinct fingerprints whose Hamming distance is at most ``max_distance``."""
    for rows in chunk_slices(value_sizes(meetings["residents"]), _BUILD_BATCH_SIZE):
        for left, right in _generate_candidate_pairs(meetings[rows], max_distance + 1):
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            if is_match.any():
                yield np.stack([left[is_match], right[is_match]])


def _generate_candidate_pairs(
    meetings: pa.RecordBatch, num_blocks: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate fingerprint pairs in batches of bounded size.

    Each row of ``meetings`` is a bucket pair. Its build side (``residents``) is indexed by home anchor, and its probe
    side (``visitors``) looks up every anchor within the search radius.
    """
    shared_blocks = meetings["block"].to_numpy()
    probe_side = RaggedArray.of_lists(meetings["visitors"])
    build_side = RaggedArray.of_lists(meetings["residents"])
    if not build_side.values.size:
        return
    home_anchors = _anchors_within(
        _words(build_side, shared_blocks, num_blocks), COVERING_RADIUS
    ).ravel()
    index_keys, counts = np.unique(home_anchors, return_counts=True)
    index = RaggedArray(
        build_side.values[np.argsort(home_anchors)], lengths_to_offsets(counts)
    )

    words = _words(probe_side, shared_blocks, num_blocks)
    reach = COVERING_RADIUS + _word_distance_threshold(num_blocks)
    batch_size = _PROBE_BATCH_SIZE // _flip_mask_table(reach).shape[1]
    for start in range(0, len(words), batch_size):
        batch = slice(start, start + batch_size)
        probe_keys = _anchors_within(words[batch], reach)
        positions = np.searchsorted(index_keys, probe_keys)
        found = index_keys.take(positions, mode="clip") == probe_keys
        yield from _probe_anchors(
            np.repeat(probe_side.values[batch], found.sum(axis=1)),
            positions[found],
            index,
        )


def _probe_anchors(
    probes: np.ndarray, rows: np.ndarray, index: RaggedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe fingerprint with the first entry in its matching index row, then the second, and so on."""
    sizes = index.offsets[rows + 1] - index.offsets[rows]
    largest_first = np.argsort(-sizes)
    probes = probes[largest_first]
    sizes = sizes[largest_first]
    row_starts = index.offsets[rows[largest_first]]
    for offset, count in enumerate(
        np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    ):
        yield probes[:count], index.values[offset:][row_starts[:count]]
