"""Extract the main text of web pages by classifying text blocks with a sequence labeller.

Each page is parsed into a sequence of text blocks. A bidirectional LSTM classifies each block as main content or
boilerplate from its tag path and hashed words, with the hidden states providing page-level context (based on
Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

No manual labels are needed. The labeller is trained on sampled blocks with unambiguous markup, and on synthetic pages
that arrange the sampled paragraphs in varied layouts.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyloom.functions.names import as_column
from tallyloom.llm.batches import text_column, with_arrow_columns
from tallyloom.llm.lstm import Batch, BiLstm
from tallyloom.llm.page_blocks import parse_page
from tallyloom.llm.page_features import (
    HASHED_FEATURES,
    N_BLOCK_FEATURES,
    Outline,
    extract_block_features,
    block_offsets,
    iter_feature_chunks,
)
from tallyloom.llm.page_layouts import generate_synthetic_page
from tallyloom.llm.ragged import lengths_to_offsets, chunk_slices, ranges
from tallyloom.llm.training import SampleLimit, collect_sample, sample
from tallyloom.llm.words import as_strings

# Fallback content for synthetic pages when the sample has no text.
_PLACEHOLDER_PARAGRAPHS = [
    " ".join(["Some plain words stand in for a sentence."] * count)
    for count in range(1, 9)
]


@dataclass(frozen=True)
class LabellerSettings:
    """Model and training hyperparameters for the block labeller."""

    embedding: int = 48
    units: int = 24
    composed_pages: int = 1600
    epochs: int = 5
    blocks_per_batch: int = 800
    learning_rate: float = 0.02
    # Dropout rate for hashed word and name features, to avoid overfitting to a single site.
    dropout: float = 0.5
    seed: int = 0


def fit_block_labeller(
    pages: DataFrame,
    *,
    key: str = "page_id",
    html: str = "html",
    bound: SampleLimit = SampleLimit(rows=400, text_bytes=8 * 2**20),
    settings: LabellerSettings = LabellerSettings(),
) -> BiLstm:
    """Train the labeller on a sample of pages limited by ``bound``; ``key`` is used only for sampling.

    If there are no pages, or none contains text, only synthetic pages are used.
    """
    sources = pages.select(as_column(key).alias("key"), text_column(html).alias("text"))
    (sampled,) = collect_sample(
        sample(sources, sources.select("key", lit(0).alias("label")), bound), "text"
    )
    return train_block_labeller(sampled, settings)


def train_block_labeller(sources: pa.Array, settings: LabellerSettings) -> BiLstm:
    """Train the labeller on an array of HTML pages."""
    features, page_offsets, labels = _build_training_batch(
        _parse_outlines(sources), settings
    )
    block_counts = np.diff(page_offsets)
    rng = np.random.default_rng(settings.seed)

    def build_batch(page_indices: np.ndarray) -> Batch:
        block_indices = ranges(page_offsets[page_indices], block_counts[page_indices])
        batch_features = features[block_indices]
        hashed = batch_features[:, HASHED_FEATURES]
        hashed *= (
            rng.random(hashed.shape, np.float32) >= settings.dropout
        ) / np.float32(1 - settings.dropout)
        return (
            batch_features,
            lengths_to_offsets(block_counts[page_indices]),
            labels[block_indices],
        )

    batches = []
    for _ in range(settings.epochs):
        # Batch pages of similar length together to reduce the number of time steps.
        order = np.argsort(block_counts * rng.uniform(0.7, 1.3, len(block_counts)))
        batch_slices = list(
            chunk_slices(block_counts[order], settings.blocks_per_batch)
        )
        batches += [
            functools.partial(build_batch, order[batch_slices[i]])
            for i in rng.permutation(len(batch_slices))
        ]
    labeller = BiLstm.untrained(
        N_BLOCK_FEATURES, settings.embedding, settings.units, rng
    )
    labeller.train(batches, settings.learning_rate)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, html: str = "html"
) -> DataFrame:
    """Add or replace ``text``, ``n_blocks`` and ``n_main_blocks``, computed from each full page without a shuffle.

    ``text`` contains the main content blocks in page order, joined by newlines. Block elements and ``<br>`` end a
    block. Within a block, character references are decoded, and whitespace is trimmed and collapsed to single spaces.
    Scripts, styles, comments and hidden elements are always excluded. Null pages, empty pages and pages without text
    produce an empty string. All rows are preserved.
    """
    extract_batch = functools.partial(main_texts, labeller)
    return with_arrow_columns(
        pages,
        [text_column(html)],
        extract_batch,
        "text string, n_blocks bigint, n_main_blocks bigint",
    )


def main_texts(labeller: BiLstm, sources: pa.Array) -> list:
    """Return the main text, total block count and main content block count for each HTML page."""
    outlines = _parse_outlines(sources)
    embeddings = np.concatenate(
        list(map(labeller.embed, iter_feature_chunks(outlines)))
    )
    page_offsets = block_offsets(outlines)
    masks = np.split(labeller.read(embeddings, page_offsets) > 0, page_offsets[1:-1])
    main_blocks = [
        [block.text for block in compress(outline.page.blocks, mask)]
        for outline, mask in zip(outlines, masks)
    ]
    return [
        pa.array(map("\n".join, main_blocks), pa.string()),
        np.diff(page_offsets),
        pa.array(map(len, main_blocks), pa.int64()),
    ]


def _parse_outlines(sources: pa.Array) -> list[Outline]:
    return [Outline(parse_page(source)) for source in as_strings(sources)]


def _build_training_batch(
    sampled_outlines: list[Outline], settings: LabellerSettings
) -> Batch:
    """Build a batch of sampled pages with labels inferred from their markup, followed by synthetic pages."""
    labels = [
        label for outline in sampled_outlines for label in outline.evident_labels()
    ]
    blocks = [block for outline in sampled_outlines for block in outline.page.blocks]
    paragraphs = [
        block.text
        for block, label in zip(blocks, labels)
        if label != 0 and not block.link_chars
    ]
    outlines = list(sampled_outlines)
    for i in range(settings.composed_pages):
        page, page_labels = generate_synthetic_page(
            paragraphs or _PLACEHOLDER_PARAGRAPHS,
            settings.seed * settings.composed_pages + i,
        )
        outlines.append(Outline(page))
        labels += page_labels
    block_counts = np.array([len(outline.page.blocks) for outline in outlines])
    features = [
        extract_block_features(outlines[chunk])[0]
        for chunk in chunk_slices(block_counts, 4 * settings.blocks_per_batch)
    ]
    return np.concatenate(features), lengths_to_offsets(block_counts), np.array(labels)
