"""Naive per-document reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import xxhash

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def compute_text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    repeated_positions = {
        start + k
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words((text or "").translate(_LOWER_CASE))
    shingles = sliding_windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    """Map each key to the smallest key in its connected component.

    Two fingerprints are adjacent if their Hamming distance is at most ``max_distance``.
    """
    keys = sorted(fingerprints)
    values = np.array([fingerprints[key] for key in keys], np.uint64)
    component_ids: dict[int, int] = {}
    for root_index, key in enumerate(keys):
        stack = [root_index]
        while stack:
            index = stack.pop()
            if keys[index] not in component_ids:
                component_ids[keys[index]] = key
                stack.extend(
                    np.flatnonzero(
                        np.bitwise_count(values ^ values[index]) <= max_distance
                    )
                )
    return component_ids


def contamination(
    texts: Iterable[str | None], items: Iterable[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each text's word count, matched word count, sorted matching item IDs and matched character spans."""

    def tokenize(text: str | None) -> list[re.Match]:
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
            )
        )

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        tokens = [token[0] for token in tokenize(text)]
        for ngram in (
            sliding_windows(tokens, min(ngram_size, len(tokens))) if tokens else []
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for text in texts:
        tokens, hit_positions, item_ids = tokenize(text), set(), set()
        for length in ngram_lengths:
            for start, ngram in enumerate(
                sliding_windows([token[0] for token in tokens], length)
            ):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        starts = [
            tokens[pos].start()
            for pos in sorted(hit_positions)
            if pos - 1 not in hit_positions
        ]
        ends = [
            tokens[pos].end()
            for pos in sorted(hit_positions)
            if pos + 1 not in hit_positions
        ]
        results.append(
            (
                len(tokens),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
                list(zip(starts, ends)),
            )
        )
    return results


def compute_containment_scores(
    templates: Iterable[str], text: str | None
) -> list[float]:
    """Return the fraction of each template's distinct three-word shingles that occur anywhere in ``text``."""

    def extract_shingles(source: str) -> set[tuple]:
        return set(sliding_windows(re.findall(r"[^\W_]+", source.lower()), 3))

    text_shingles = extract_shingles(text or "")
    return [
        len(shingles & text_shingles) / len(shingles)
        for shingles in map(extract_shingles, templates)
    ]
