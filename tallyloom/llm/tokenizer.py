"""Batch text encoding using a ``tokenizers`` JSON file.

Most words in a corpus are repeats, so texts are split into pieces at boundaries that no token can span. Each distinct
piece in a batch is encoded once, and each text's token ids are assembled from those of its pieces.
"""

from __future__ import annotations

import functools
import json
import os
import string
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyloom.llm.batches import iter_chunks
from tallyloom.llm.ragged import RaggedArray, lengths_to_offsets, row_sums
from tallyloom.llm.words import LINE_FEED, SPACE, as_strings, translate

# Larger chunks deduplicate more pieces. Encoding takes about six bytes of working memory per byte of text.
ENCODING_CHUNK_BYTES = 32 * 2**20

# Latin, Greek and Cyrillic letters that remain letters after normalization. They never combine with each other.
PLAIN_LETTERS = [
    letter for letter in map(chr, range(0x530)) if letter.lower().isalpha()
]

_PIECES_PER_CALL = 512
# Possible leading bytes of a UTF-8 whitespace character.
_WHITE_SPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Normalizers that process each word independently of its context, and pre-tokenizers that split text into words.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}
_SPACE_KEEPING_PRE_TOKENIZER = _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True}
_SPACE_DROPPING_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def read_tokenizer(file: str) -> str:
    """Read a tokenizer file as a JSON string. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(encoding="utf-8")


class PieceEncoder(ABC):
    """Base encoder that tokenizes each distinct piece once, without adding special tokens, truncating or padding.

    If the tokenizer is not known to split at word boundaries, each text is treated as a single piece.
    """

    def __init__(self, definition: str):
        self.settings = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_texts = _splits_at_words(self.settings)
        self._opens_word = np.ones(256, bool)
        self._opens_word[_WHITE_SPACE_LEAD_BYTES] = False
        added_tokens = [
            token["content"].encode() for token in self.settings["added_tokens"]
        ]
        self._opens_word[[content[0] for content in added_tokens]] = False
        punctuation = set(string.punctuation.encode()) - set(b"".join(added_tokens))
        self._is_mark = bytes(byte in punctuation for byte in range(256))
        # Lookup table for whether a text ends in a plain letter, indexed by its last two bytes.
        self._ends_in_letter = np.zeros((256, 256), bool)
        for letter in PLAIN_LETTERS:
            self._ends_in_letter[..., *letter.encode()] = True

    @abstractmethod
    def encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        """Return the token ids for each piece."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text. Null texts produce no tokens."""
        ids, chunks = self._encode_distinct(texts)
        return RaggedArray.stacked(
            [ids.take(chunk.values).merged(chunk.offsets) for chunk in chunks]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        ids, chunks = self._encode_distinct(texts)
        lengths = ids.lengths
        return np.concatenate(
            [row_sums(lengths[chunk.values], chunk.offsets) for chunk in chunks]
        )

    def before_words(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of the spaces and line feeds that directly precede a word in the same text.

        These bytes either start a token or are dropped. The mask has one entry per byte, plus one for the end offset.
        """
        separator_indices = np.flatnonzero(
            (texts.values[:-1] == SPACE) | (texts.values[:-1] == LINE_FEED)
        )
        mask = np.zeros(len(texts.values) + 1, bool)
        mask[separator_indices] = self._opens_word[texts.values[separator_indices + 1]]
        mask[texts.offsets - 1] = False
        return mask

    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[RaggedArray, list[RaggedArray]]:
        """Return the token ids for each distinct piece, and each text's piece indices grouped into small chunks."""
        pieces, text_offsets = zip(*map(self._cut, iter_chunks(texts)))
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        piece_indices = np.split(
            dict_encoded.indices.to_numpy(), np.cumsum(list(map(len, pieces)))
        )
        return self.encode_pieces(dict_encoded.dictionary), list(
            map(RaggedArray, piece_indices, text_offsets)
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces and return the pieces with each text's offset into them."""
        data = RaggedArray.of_bytes(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[data.offsets] = True
        if self.cuts_texts:
            punct_idx = (
                np.flatnonzero(translate(data.values, self._is_mark).view(bool)[2:]) + 2
            )
            is_boundary[
                punct_idx[
                    self._ends_in_letter[
                        data.values[punct_idx - 2], data.values[punct_idx - 1]
                    ]
                ]
            ] = True
            is_boundary |= self.before_words(data)
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(data.values, boundaries).to_binary(), np.searchsorted(
            boundaries, data.offsets
        )


class HuggingFaceEncoder(PieceEncoder):
    """Encoder that delegates piece encoding to the ``tokenizers`` library, so it supports any tokenizer type."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._token_bytes = _token_bytes(self.settings) if self.cuts_texts else None

    def encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        if self._token_bytes is None:
            return self._encode_each(pieces)
        # Per-call overhead equals the cost of encoding a word, so concatenate pieces and re-split by token byte length.
        data = RaggedArray.of_bytes(pieces)
        can_concat = self.before_words(data)[data.offsets]
        can_concat[::_PIECES_PER_CALL] = False
        ids = self._encode_each(
            data.merged(np.flatnonzero(~can_concat)).to_binary()
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), data.offsets),
        )

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in as_strings(texts)
        )
        rows = [np.array(encoding.ids, np.int32) for [encoding] in encodings]
        return RaggedArray(
            np.concatenate([np.empty(0, np.int32), *rows]),
            lengths_to_offsets(list(map(len, rows))),
        )


@functools.lru_cache(maxsize=1)
def worker_encoder(kind: type[PieceEncoder], definition: str) -> PieceEncoder:
    """Return an encoder that is cached per worker process and reused across tasks."""
    return kind(definition)


def _matches_any_config(step: dict, *configs: dict) -> bool:
    return any(config.items() <= step.items() for config in configs)


def _splits_at_words(settings: dict) -> bool:
    """Return whether texts can be split at word boundaries without splitting a token.

    Boundaries fall just before the last whitespace preceding a word, and between a letter and following punctuation.
    """

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = settings[stage]
        return step.get(sequence_key, [step]) if step else []

    def can_span_boundary(token: dict) -> bool:
        return (
            any(map(str.isspace, token["content"]))
            or token["lstrip"]
            or token["rstrip"]
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    if not pre_tokenizers or not all(
        _matches_any_config(step, _BYTE_LEVEL_PRE_TOKENIZER)
        for step in pre_tokenizers[1:]
    ):
        return False
    if settings["model"].get("dropout") or any(
        map(can_span_boundary, settings["added_tokens"])
    ):
        return False
    if _matches_any_config(pre_tokenizers[0], _SPACE_DROPPING_PRE_TOKENIZER):
        return all(
            _matches_any_config(step, *_WORDWISE_NORMALIZERS) for step in normalizers
        )
    return (
        _matches_any_config(pre_tokenizers[0], _SPACE_KEEPING_PRE_TOKENIZER)
        and not normalizers
    )


def _token_bytes(settings: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or ``None`` unless the tokenizer is a lossless byte-level BPE."""
    model = settings["model"]
    has_affixes = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    if (
        model["type"] != "BPE"
        or has_affixes
        or not _matches_any_config(
            settings["pre_tokenizer"], _SPACE_KEEPING_PRE_TOKENIZER
        )
    ):
        return None
    if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        return None
    byte_lengths = {id_: len(token) for token, id_ in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode())
        for token in settings["added_tokens"]
    }
    return np.array([byte_lengths.get(id_, 0) for id_ in range(max(byte_lengths) + 1)])
