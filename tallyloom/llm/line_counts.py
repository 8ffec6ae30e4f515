"""Exact per-line character, word and repetition counts, used by both quality filters."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.ragged import RaggedArray, coverage_mask, row_indices, row_sums
from tallyloom.llm.words import (
    LINE_FEED,
    WHITESPACE,
    build_translation_table,
    split_after,
    split_words,
    to_newline_terminated,
    translate,
)

REPEAT_WINDOW = 8

# Each byte is assigned to the first class that contains it. Non-ASCII characters are counted by their leading byte.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "other_marks": bytes(set(range(0x80)) - set(WHITESPACE)),
}

_UNCOUNTED_CLASS = len(CHARACTER_CLASSES)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(CHARACTER_CLASSES.values())
            if byte in members
        ),
        _UNCOUNTED_CLASS,
    )
    for byte in range(256)
)
_BYTE_TABLE = build_translation_table(WHITESPACE, lower_case=False)


@dataclass(frozen=True)
class LineCounts:
    """Per-line counts for a batch, keyed by name, and the line offsets of each text."""

    counts: dict[str, np.ndarray]
    per_text: np.ndarray


def count_lines(texts: pa.Array) -> LineCounts:
    """Compute per-line counts, splitting lines on line feeds and words on ASCII whitespace.

    Counts cover the :data:`CHARACTER_CLASSES`, plus ``words``, ``word_chars`` (code points in words), ``stutters``
    (words equal to the previous word), ``repeat_words`` (words in a :data:`REPEAT_WINDOW`-word n-gram that occurs more
    than once in the text) and ``dup_lines`` (1 if the line has a word and duplicates an earlier line of the text).
    A null or empty text is treated as one empty line.
    """
    data = to_newline_terminated(texts)
    lines = split_after(data.values, LINE_FEED)
    line_offsets = np.searchsorted(lines.offsets, data.offsets)
    num_classes = _UNCOUNTED_CLASS + 1
    bin_indices = np.repeat(
        np.arange(len(lines)) * num_classes, lines.lengths
    ) + translate(data.values, _BYTE_TO_CLASS)
    class_counts = np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )[:, :_UNCOUNTED_CLASS]

    words = split_words(data, _BYTE_TABLE)
    word_offsets = np.searchsorted(words.starts, lines.offsets)
    word_codes = words.spelled.codes()
    text_indices = row_indices(words.per_text)
    repeats_previous = np.zeros(len(word_codes), bool)
    repeats_previous[1:] = (word_codes[1:] == word_codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    is_duplicate = np.diff(word_offsets) > 0
    is_duplicate[
        np.unique(
            row_indices(line_offsets) * len(lines) + lines.codes(), return_index=True
        )[1]
    ] = False
    counts = dict(zip(CHARACTER_CLASSES, class_counts.T)) | {
        "words": np.diff(word_offsets),
        "word_chars": class_counts.sum(axis=1),
        "stutters": row_sums(repeats_previous, word_offsets),
        "repeat_words": row_sums(
            _in_repeated_windows(word_codes, text_indices), word_offsets
        ),
        "dup_lines": is_duplicate.astype(np.int64),
    }
    return LineCounts(counts, line_offsets)


def _in_repeated_windows(
    word_codes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within its text. Windows are compared exactly."""
    if len(word_codes) <= REPEAT_WINDOW:
        return np.zeros(len(word_codes), bool)
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    windows = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
    windows[:, 0], windows[:, 1:] = (
        text_indices[starts],
        sliding_window_view(word_codes, REPEAT_WINDOW)[starts],
    )
    window_codes = RaggedArray(
        windows.ravel(), np.arange(len(starts) + 1) * windows.shape[1]
    ).codes()
    repeat_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    return coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(word_codes))
