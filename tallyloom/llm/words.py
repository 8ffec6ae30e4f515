"""Word and line splitting for batches of texts, operating on UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyloom.llm.ragged import RaggedArray

SPACE, LINE_FEED = b" \n"
WHITESPACE = b" \t\n\v\f\r"


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array of strings or UTF-8 bytes to Python strings. Nulls become empty strings."""
    return (
        texts.cast(pa.large_string())
        .fill_null("")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_newline_terminated(texts: pa.Array) -> RaggedArray:
    """Append a line feed to each text's bytes so every word and line is terminated. Nulls are treated as empty."""
    data = RaggedArray.of_bytes(texts)
    return RaggedArray(
        np.insert(data.values, data.offsets[1:], LINE_FEED),
        data.offsets + np.arange(len(data) + 1),
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry translation table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def build_translation_table(separators: bytes, *, lower_case: bool) -> bytes:
    """Build a table for :func:`split_words` that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


def split_after(data: np.ndarray, delimiter: int) -> RaggedArray:
    """Split ``data`` after each occurrence of ``delimiter``, which must also be its last byte."""
    return RaggedArray(
        data, np.concatenate([[0], np.flatnonzero(data == delimiter) + 1])
    )


@dataclass(frozen=True)
class WordBatch:
    """All words in a batch of texts, in order."""

    spelled: RaggedArray  # Normalized bytes of each word, with one trailing space.
    starts: np.ndarray  # Byte offset of each word in the batch.
    per_text: np.ndarray  # Offsets delimiting each text's words.


def split_words(texts: RaggedArray, table: bytes) -> WordBatch:
    """Split the output of :func:`to_newline_terminated` into words using a :func:`build_translation_table` table."""
    data = translate(texts.values, table)
    in_word = data != SPACE
    prev_in_word = np.roll(in_word, 1)
    starts = np.flatnonzero(in_word & ~prev_in_word)
    return WordBatch(
        split_after(data[in_word | prev_in_word], SPACE),
        starts,
        np.searchsorted(starts, texts.offsets),
    )
