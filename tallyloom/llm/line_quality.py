"""A quality classifier that labels each line of a document good or bad with a conditional random field (CRF).

A line's label depends on its own features and on the features and labels of its neighbours. The forward-backward
marginals, weighted by line length, give the fraction of a document that is good. Platt scaling converts that fraction
to the probability that the whole document is labelled good.

Labels exist only at document level, and bad documents often contain good lines, so line labels are inferred first:
all lines of a good document are good, and a line of a bad document is bad unless it resembles those of good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.batches import iter_chunks, text_column, with_arrow_columns
from tallyloom.llm.crf import ChainCrf, fit_crf
from tallyloom.llm.line_counts import count_lines
from tallyloom.llm.optimisers import fit_logistic, sigmoid
from tallyloom.llm.ragged import RaggedArray, lengths_to_offsets, row_indices, row_sums
from tallyloom.llm.training import SampleLimit, collect_sample, sample_labelled_docs

RIDGE_PENALTY = 0.1

_CHARACTER_RATIO_FEATURES = (
    "upper",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "other_marks",
)
_WORD_RATIO_FEATURES = ("stutters", "repeat_words")


@dataclass(frozen=True)
class LineFeatures:
    """Per-line features and lengths for a batch, and the line offsets of each text."""

    features: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        parts = [count_lines(chunk) for chunk in iter_chunks(texts)] or [
            count_lines(texts)
        ]
        counts = {
            name: np.concatenate([part.counts[name] for part in parts])
            for name in parts[0].counts
        }
        num_chars = np.maximum(counts["word_chars"], 1)
        num_words = np.maximum(counts["words"], 1)
        ratios = [counts[name] / num_chars for name in _CHARACTER_RATIO_FEATURES]
        ratios += [counts[name] / num_words for name in _WORD_RATIO_FEATURES]
        size_features = [
            np.log(num_words) / 4,
            np.log(num_chars / num_words),
            counts["words"] == 0,
        ]
        # Square roots help a linear model distinguish small ratios from zero.
        features = np.column_stack(
            [
                np.ones(len(num_chars)),
                counts["dup_lines"],
                *size_features,
                *ratios,
                *np.sqrt(ratios),
            ]
        )
        return cls(
            features,
            counts["word_chars"],
            lengths_to_offsets(np.concatenate([np.diff(p.per_text) for p in parts])),
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the length-weighted mean of the per-line values for each text, or 0 for a text without words."""
        totals = np.maximum(row_sums(self.lengths, self.per_text), 1)
        return row_sums(values * self.lengths, self.per_text) / totals


@dataclass(frozen=True)
class LineQualityModel:
    """A line-level CRF, plus the calibration intercept and slope that map a document's good fraction to its score."""

    field: ChainCrf
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> list:
        """Return each text's score, its good fraction and the probability that each of its lines is good."""
        lines = LineFeatures.of(texts)
        marginals = self.field.marginals(lines.features, lines.per_text)
        good_fractions = np.clip(lines.mean(marginals), 0, 1)
        has_words = row_sums(lines.lengths, lines.per_text) > 0
        scores = has_words * sigmoid(
            _calibration_inputs(good_fractions) @ self.calibration
        )
        return [
            scores,
            good_fractions,
            RaggedArray(marginals.astype(np.float32), lines.per_text).to_lists(),
        ]


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_limit: SampleLimit = SampleLimit(),
) -> LineQualityModel:
    """Fit the model on a sample of the documents labelled 1 (good) or 0 (bad), capped by ``sample_limit``.

    Null and other labels are ignored. If there are no labelled rows, every text with at least one word scores 0.5.
    """
    sample_df = sample_labelled_docs(
        docs, labels, sample_limit, key=key, text=text, label=label
    )
    texts, doc_labels = collect_sample(sample_df, "text", "label")
    lines = LineFeatures.of(texts)
    is_good = doc_labels.to_numpy() == 1
    crf = fit_crf(
        lines.features,
        lines.per_text,
        _infer_line_labels(lines, is_good),
        RIDGE_PENALTY,
    )

    # Platt's smoothed targets keep the coefficients finite when the classes are perfectly separable.
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    inputs = _calibration_inputs(
        lines.mean(crf.marginals(lines.features, lines.per_text))
    )
    has_words = row_sums(lines.lengths, lines.per_text) > 0
    return LineQualityModel(
        crf, fit_logistic(inputs, targets, has_words.astype(float), penalty=1e-3)
    )


def score_quality(
    docs: DataFrame, model: LineQualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score``, ``good_share`` and ``line_scores`` columns, all in [0, 1], without a shuffle.

    ``line_scores`` has one entry per line of the full text. A null or empty text is treated as one empty line, and a
    text without words scores 0. All rows are preserved, and each score depends only on that row's text.
    """
    schema = "score double, good_share double, line_scores array<float>"
    return with_arrow_columns(docs, [text_column(text)], model.score, schema)


def _calibration_inputs(good_fractions: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(good_fractions)), good_fractions - 1])


def _infer_line_labels(lines: LineFeatures, is_good: np.ndarray) -> np.ndarray:
    """Infer whether each line is good. The lowest-scoring line of a bad document is always labelled bad."""
    text_indices = row_indices(lines.per_text)
    in_good_doc = is_good[text_indices]
    # Weight each line by its fraction of the document's length.
    weights = (
        lines.lengths
        / np.maximum(row_sums(lines.lengths, lines.per_text), 1)[text_indices]
    )
    logits = lines.features @ fit_logistic(
        lines.features, in_good_doc, weights, RIDGE_PENALTY
    )
    min_logits = np.minimum.reduceat(logits, lines.per_text[:-1])[text_indices]
    return in_good_doc | ((logits > 0) & (logits > min_logits))
