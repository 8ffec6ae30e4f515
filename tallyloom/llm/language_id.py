"""Language identification with a sparse linear model on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted with FTRL on a bounded sample,
part of which is held out for temperature scaling so that scores are calibrated probabilities.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.functions.names import as_column
from tallyloom.llm.batches import (
    iter_chunks,
    distribute_library,
    text_column,
    with_arrow_columns,
)
from tallyloom.llm.ftrl import Example, FtrlSettings, fit_ftrl, fit_temperature
from tallyloom.llm.optimisers import softmax
from tallyloom.llm.ragged import lengths_to_offsets, row_sums
from tallyloom.llm.training import SampleLimit, collect_sample, sample
from tallyloom.llm.words import as_strings
from tallyloom.workspace import run_concurrently

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS

EPOCHS = 2
CALIBRATION_FRACTION = 0.2
# Augment each sampled text with this many short excerpts, since short texts are the hardest to classify.
EXCERPTS_PER_TEXT = 3
EXCERPT_WORDS = 8

_SEPARATOR = ord(" ")
# Unicode planes from this code point onwards contain no letters.
_LETTER_CODE_POINT_LIMIT = 0x40000
# Odd multipliers for the rolling n-gram hash.
_ROLL = np.uint32(0x01000193)
_SCATTER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Ngrams:
    """The distinct hashed n-grams and their counts for each text in a batch."""

    features: np.ndarray
    counts: np.ndarray
    per_text: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Ngrams:
        """Extract n-grams from lowercased letters and marks, collapsing runs of other characters to one space."""
        padded = [f" {text} " for text in as_strings(texts)]
        offsets = lengths_to_offsets([len(text) for text in padded])
        lowercase_table, is_letter = _character_tables()
        code_points = lowercase_table.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), mode="clip"
        )
        keep_mask = (code_points != _SEPARATOR) | np.roll(code_points != _SEPARATOR, 1)
        keep_mask[offsets[:-1]] = True
        code_points = code_points[keep_mask]
        offsets = lengths_to_offsets(row_sums(keep_mask, offsets))

        # Pack (text index, feature index) into one sort key. Use 32-bit keys when they fit, since they sort faster.
        base_keys = np.arange(
            len(texts) + 1,
            dtype=np.uint32 if len(texts) < 2**32 // N_FEATURES else np.uint64,
        )
        base_keys <<= FEATURE_BITS
        text_bits = np.repeat(base_keys[:-1], np.diff(offsets))
        rolling_hash = code_points
        keys = []
        for shift in range(MAX_NGRAM_LENGTH):
            rolling_hash = (
                rolling_hash[:-1] * _ROLL + code_points[shift:]
                if shift
                else code_points
            )
            ngram_keys = text_bits[shift:] | (rolling_hash * _SCATTER) >> (
                32 - FEATURE_BITS
            )
            keys.append(ngram_keys[text_bits[shift:] == text_bits[: len(rolling_hash)]])
        sorted_keys = np.sort(np.concatenate(keys))
        run_ends = np.flatnonzero(
            sorted_keys != np.append(sorted_keys[1:], base_keys[-1])
        )
        distinct_keys = sorted_keys[run_ends]
        return cls(
            (distinct_keys & (N_FEATURES - 1)).astype(np.int32),
            np.diff(run_ends, prepend=-1),
            np.searchsorted(distinct_keys, base_keys),
            np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1]),
        )

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF values with sublinear term frequency, L2-normalised per text."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf.take(self.features)
        norms = np.sqrt(row_sums(values * values, self.per_text)).astype(np.float32)
        return values / np.repeat(norms, np.diff(self.per_text))


@dataclass(frozen=True)
class LanguageModel:
    """A sparse linear language classifier.

    A feature's weight is ``weights[language, slots[feature]]``. Features zeroed out by L1 regularisation share slot 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: Ngrams) -> np.ndarray:
        """Return the uncalibrated scores, indexed by ``[text, language]``."""
        values = ngrams.tf_idf(self.idf)
        slots = self.slots.take(ngrams.features)
        return np.column_stack(
            [
                row_sums(values * row.take(slots), ngrams.per_text)
                for row in self.weights
            ]
        )

    def predict(self, texts: pa.Array) -> list:
        """Return the most likely language and its probability for each text."""
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        ngrams = Ngrams.of(texts)
        probabilities = softmax(self.logits(ngrams) / self.temperature)
        classes = np.where(
            ngrams.has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(classes),
            probabilities.max(axis=1) * ngrams.has_letter,
        ]


def fit_language_model(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    bound: SampleLimit = SampleLimit(rows=4_000, text_bytes=24 * 2**20),
    settings: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on documents with non-null ``lang`` and ``text``.

    The weights are fitted on a sample that is limited by ``bound`` and favours rare languages; ``key`` is used only for
    sampling. If there are no labelled rows, the model has no languages.
    """
    inputs = docs.select(
        as_column(key).alias("key"),
        text_column(text).alias("text"),
        text_column(lang).alias("label"),
    )
    labelled = inputs.filter(col("label").isNotNull())
    distribute_library(docs.sparkSession)
    idf, (texts, labels) = run_concurrently(
        docs.sparkSession,
        lambda: inverse_document_frequencies(labelled.select("text").dropna()),
        lambda: collect_sample(
            sample(
                labelled.drop("label"), labelled.drop("text"), bound, favour_rare=True
            ).dropna(),
            "text",
            "label",
        ),
    )
    languages, classes = np.unique(
        labels.to_numpy(zero_copy_only=False), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    is_holdout = rng.random(len(texts)) < CALIBRATION_FRACTION
    is_holdout[np.unique(classes, return_index=True)[1]] = False

    examples = list(
        _iter_examples(
            *_augment_with_excerpts(
                texts.filter(~is_holdout), classes[~is_holdout], rng
            ),
            idf,
        )
    )
    shuffled = (
        examples[index]
        for _ in range(EPOCHS)
        for index in rng.permutation(len(examples))
    )
    dense_weights = fit_ftrl(shuffled, N_FEATURES, len(languages), settings)
    is_used = dense_weights.any(axis=1)
    weights = np.ascontiguousarray(np.insert(dense_weights[is_used], 0, 0, axis=0).T)
    model = LanguageModel(tuple(languages), idf, np.cumsum(is_used) * is_used, weights)
    if not is_holdout.any():
        return model
    holdout_texts, holdout_classes = _augment_with_excerpts(
        texts.filter(is_holdout), classes[is_holdout], rng
    )
    logits = np.concatenate(
        [model.logits(Ngrams.of(chunk)) for chunk in iter_chunks(holdout_texts)]
    )
    return replace(model, temperature=fit_temperature(logits, holdout_classes))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, computed per row from the full text with no shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties between languages are broken alphabetically. All rows are preserved.
    """
    return with_arrow_columns(
        docs, [text_column(text)], model.predict, "lang_pred string, score double"
    )


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF over all rows of ``text``. Each task emits at most one count per feature."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for chunk in iter_chunks(batch["text"]):
                doc_counts[:-1] += np.bincount(
                    Ngrams.of(chunk).features, minlength=N_FEATURES
                )
        yield pa.record_batch(
            [np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]],
            ["feature", "docs"],
        )

    distribute_library(texts.sparkSession)
    sums = (
        texts.mapInArrow(count_doc_frequencies, "feature bigint, docs bigint")
        .groupBy("feature")
        .sum("docs")
        .toArrow()
    )
    doc_counts = np.zeros(N_FEATURES + 1)
    doc_counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _augment_with_excerpts(
    texts: pa.Array, classes: np.ndarray, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    excerpts = []
    for text in texts:
        words = text.as_py().split()
        starts = rng.integers(max(1, len(words)), size=EXCERPTS_PER_TEXT)
        lengths = rng.integers(1, EXCERPT_WORDS + 1, size=EXCERPTS_PER_TEXT)
        excerpts += [
            " ".join(words[start : start + length])
            for start, length in zip(starts, lengths)
        ]
    augmented_texts = pa.concat_arrays([texts, pa.array(excerpts, texts.type)])
    return augmented_texts, np.concatenate(
        [classes, np.repeat(classes, EXCERPTS_PER_TEXT)]
    )


def _iter_examples(
    texts: pa.Array, classes: np.ndarray, idf: np.ndarray
) -> Iterator[Example]:
    labels = iter(classes)
    for chunk in iter_chunks(texts):
        ngrams = Ngrams.of(chunk)
        split_indices = ngrams.per_text[1:-1]
        yield from zip(
            np.split(ngrams.features, split_indices),
            np.split(ngrams.tf_idf(idf), split_indices),
            labels,
        )


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return a lowercase lookup table and a letter mask, both indexed by code point.

    The table maps characters other than letters and marks to a space.
    """
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(_LETTER_CODE_POINT_LIMIT + 1)
        ]
    )
    word_code_points = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase_table = np.full(len(categories), _SEPARATOR, np.uint32)
    lowercase_table[word_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in word_code_points
    ]
    return lowercase_table, categories == "L"
