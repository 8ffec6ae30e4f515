"""Detect benchmark questions and answers in a corpus with a single Aho-Corasick scan.

The corpus and the benchmark are normalised the same way: A-Z are lowercased, and words are runs of digits, letters
and non-ASCII characters. The patterns are all word n-grams of the benchmark items.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tallyloom.llm.automaton import OTHER_SYMBOL, AhoCorasickAutomaton
from tallyloom.llm.batches import text_column, with_arrow_columns
from tallyloom.llm.ragged import (
    RaggedArray,
    to_list_array,
    coverage_mask,
    lengths_to_offsets,
    row_indices,
    chunk_slices,
    ranges,
    row_sums,
)
from tallyloom.llm.words import (
    WordBatch,
    build_translation_table,
    split_words,
    to_newline_terminated,
)
from tallyloom.workspace import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per automaton. Each Python worker needs about 40 times this much memory.
MAX_AUTOMATON_TEXT_BYTES = 8 * 2**20

_BYTE_TABLE = build_translation_table(
    bytes(byte for byte in range(0x80) if not chr(byte).isalnum()), lower_case=True
)
_PAIRS_PER_CHUNK = 2**18
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_automaton_text_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add or replace columns describing the overlap between each document's full text and the benchmark.

    ``item_texts`` names the benchmark's text columns, such as question and answer. ``window`` is the n-gram length in
    words; a shorter benchmark text forms a single n-gram. A document word is a *hit* if it is part of any matching
    n-gram. The new columns are ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted strings), ``contaminated`` and
    ``spans``: runs of consecutive hits, with zero-based code point offsets ``[start, end)`` into the original text.

    Null and empty texts in either input have no words. Items with a null id produce hits but are omitted from
    ``item_ids``, and duplicate items count once. All document rows are preserved; an empty benchmark flags none.

    The benchmark's size is checked before it is broadcast. If it exceeds ``max_automaton_text_bytes``, it is sharded
    across several automata. Each shard takes one pass over the corpus, and the result is unchanged.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = explode(array(*map(text_column, item_texts)))
    items = benchmark.select(
        text_column(item_id).alias("item_id"), texts.alias("text")
    ).distinct()
    n_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / max_automaton_text_bytes
        ),
    )

    scanned = docs.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for shard_id in range(n_shards):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        ).toArrow()
        index = BenchmarkIndex(
            shard["item_id"].combine_chunks(), shard["text"].combine_chunks(), window
        )
        scanned = _scan_with_index(
            materialize(scanned, "contamination") if shard_id else scanned, text, index
        )
    return scanned.withColumn("contaminated", col("n_hit") > 0)


def _scan_with_index(docs: DataFrame, text: str, index: BenchmarkIndex) -> DataFrame:
    """Merge the matches from one index into the existing ``spans`` and ``item_ids`` columns."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    schema = f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, _new_item_ids array<string>"
    scanned = with_arrow_columns(
        docs,
        [text_column(text), col("spans")],
        lambda *batch: broadcast_index.value.scan(*batch),
        schema,
    )
    return scanned.withColumn(
        "item_ids", sort_array(array_union("item_ids", "_new_item_ids"))
    ).drop("_new_item_ids")


class BenchmarkIndex:
    """An automaton over benchmark n-grams, with its vocabulary and a mapping from n-grams to items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = split_words(to_newline_terminated(texts), _BYTE_TABLE)
        encoded = words.spelled.to_binary().dictionary_encode()
        word_counts = np.diff(words.per_text)
        ngram_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
        item_indices = row_indices(lengths_to_offsets(ngram_counts))
        lengths = np.minimum(word_counts, window)[item_indices]
        symbols = (
            encoded.indices.to_numpy()[
                ranges(ranges(words.per_text[:-1], ngram_counts), lengths)
            ]
            + 1
        )

        self._vocabulary = encoded.dictionary
        self._item_ids = item_ids
        self._automaton = AhoCorasickAutomaton(
            RaggedArray(symbols, lengths_to_offsets(lengths)), len(self._vocabulary) + 1
        )
        ngrams_with_id = np.flatnonzero(
            item_ids.is_valid().to_numpy(zero_copy_only=False)[item_indices]
        )
        by_state = ngrams_with_id[np.argsort(self._automaton.accepting[ngrams_with_id])]
        self._window_states = self._automaton.accepting[by_state]
        self._window_items = item_indices[by_state]

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> list:
        """Return the word count, hit count, hit spans and matched item ids for each text.

        Hit counts and spans include ``previous_spans``; item ids come from this index only.
        """
        text_bytes = to_newline_terminated(texts)
        words = split_words(text_bytes, _BYTE_TABLE)
        symbols = (
            pc.fill_null(
                pc.index_in(words.spelled.to_binary(), self._vocabulary), -1
            ).to_numpy()
            + 1
        )
        positions, states = self._automaton.find(
            np.insert(symbols, words.per_text[1:], OTHER_SYMBOL)
        )
        rows = (
            np.searchsorted(
                words.per_text + np.arange(len(texts) + 1), positions, "right"
            )
            - 1
        )
        ends = positions - rows + 1
        is_hit = coverage_mask(
            ends - self._automaton.depths[states], ends, len(symbols)
        )

        flat_spans = previous_spans.flatten()
        text_starts = np.repeat(
            words.per_text[:-1], pc.list_value_length(previous_spans).to_numpy()
        )
        span_starts = text_starts + flat_spans.field("first_word").to_numpy()
        is_hit[ranges(span_starts, flat_spans.field("n_words").to_numpy())] = True

        spans = _merge_hits_into_spans(text_bytes, words, np.flatnonzero(is_hit))
        return [
            np.diff(words.per_text),
            row_sums(is_hit, words.per_text),
            spans,
            self._items(rows, states, len(texts)),
        ]

    def _items(self, rows: np.ndarray, states: np.ndarray, n_rows: int) -> pa.Array:
        """Return the ids of the items with a matching n-gram for each of the ``n_rows`` rows.

        When items share an instruction, each of its n-grams maps to all of them, so (row, item) pairs are
        deduplicated in chunks to limit memory use.
        """
        rows, states = _distinct_pairs(
            *self._automaton.with_suffixes(*_distinct_pairs(rows, states))
        )
        starts = np.searchsorted(self._window_states, states)
        counts = np.searchsorted(self._window_states, states, "right") - starts
        pairs = [np.empty((2, 0), np.int64)]
        for chunk in chunk_slices(counts, _PAIRS_PER_CHUNK):
            matched_items = self._window_items[ranges(starts[chunk], counts[chunk])]
            pairs.append(
                _distinct_pairs(np.repeat(rows[chunk], counts[chunk]), matched_items)
            )
        rows, item_indices = _distinct_pairs(*np.hstack(pairs))
        return to_list_array(
            self._item_ids.take(item_indices),
            np.searchsorted(rows, np.arange(n_rows + 1)),
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 2**32)


def _merge_hits_into_spans(
    text_bytes: RaggedArray, words: WordBatch, hits: np.ndarray
) -> pa.Array:
    """Merge consecutive hits into spans with code point offsets into the original texts."""
    rows = np.searchsorted(words.per_text, hits, "right") - 1
    run_starts = np.flatnonzero(np.diff(hits + rows, prepend=-2) > 1)
    first_words = hits[run_starts]
    run_lengths = np.diff(run_starts, append=len(hits))
    rows = rows[run_starts]
    last_words = first_words + run_lengths - 1
    continuation_offsets = np.flatnonzero(text_bytes.values & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(text_bytes.offsets[rows])
    fields = {
        "start": to_code_point_offsets(words.starts[first_words]) - text_starts,
        "end": to_code_point_offsets(
            words.starts[last_words] + words.spelled.lengths[last_words] - 1
        )
        - text_starts,
        "first_word": first_words - words.per_text[rows],
        "n_words": run_lengths,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(spans, np.searchsorted(rows, np.arange(len(text_bytes) + 1)))
