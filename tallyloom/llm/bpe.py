"""Byte-pair encoding and decoding.

Each task splits a chunk of texts into words, inserts the distinct words into a trie and encodes them in a single
depth-first traversal (see ``trie``). Token ids match those of the ``tokenizers`` library, whose normalizer and
pre-tokenizer are applied as configured in the tokenizer file.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyloom.functions.names import as_column
from tallyloom.llm.batches import text_column, with_arrow_columns
from tallyloom.llm.ragged import (
    RaggedArray,
    to_list_array,
    lengths_to_offsets,
    row_sums,
)
from tallyloom.llm.tokenizer import (
    PLAIN_LETTERS,
    PieceEncoder,
    read_tokenizer,
    worker_encoder,
)
from tallyloom.llm.trie import MergeTable, Trie
from tallyloom.llm.words import as_strings

# Bytes of text per chunk. The distinct words in a chunk share one trie.
TRIE_CHUNK_BYTES = 8 * 2**20

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Encode each text into ``token_ids``, adding or replacing that column without a shuffle.

    Null and empty texts yield an empty array. No special tokens are inserted and there is no truncation or padding, but
    a special token that appears in the text is mapped to its id. Rows are encoded independently, so duplicates are
    preserved and an empty input gives an empty output.
    """
    tokenizer_json = _read_supported_tokenizer(tokenizer_file)

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        return [worker_encoder(TrieCodec, tokenizer_json).encode(texts).to_lists()]

    return with_arrow_columns(
        docs,
        [text_column(text_col)],
        encode_chunk,
        "token_ids array<int>",
        TRIE_CHUNK_BYTES,
    )


def decode(
    encoded: DataFrame, tokenizer_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids with the tokenizer's decoder, adding or replacing ``decoded``. Special tokens are kept.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null array
    is treated as empty.
    """
    tokenizer_json = _read_supported_tokenizer(tokenizer_file)

    def decode_chunk(ids: pa.Array) -> list[pa.Array]:
        return [
            worker_encoder(TrieCodec, tokenizer_json).decode(
                RaggedArray.of_lists(ids, null=-1)
            )
        ]

    return with_arrow_columns(
        encoded,
        [as_column(token_ids_col).cast("array<bigint>")],
        decode_chunk,
        "decoded string",
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, in one Python worker instead of two."""
    tokenizer_json = _read_supported_tokenizer(tokenizer_file)

    def round_trip_chunk(texts: pa.Array) -> list[pa.Array]:
        codec = worker_encoder(TrieCodec, tokenizer_json)
        ids = codec.encode(texts)
        return [ids.to_lists(), codec.decode(ids)]

    schema = "token_ids array<int>, decoded string"
    # Decoding doubles memory usage, so halve the chunk size.
    return with_arrow_columns(
        docs, [text_column(text_col)], round_trip_chunk, schema, TRIE_CHUNK_BYTES // 2
    )


def _read_supported_tokenizer(tokenizer_file: str) -> str:
    tokenizer_json = read_tokenizer(tokenizer_file)
    settings = json.loads(tokenizer_json)
    if settings["model"]["type"] != "BPE":
        raise ValueError(f"{tokenizer_file} is not a BPE tokenizer")
    token_options = _UNSUPPORTED_TOKEN_OPTIONS + (
        ("normalized",) if settings["normalizer"] else ()
    )
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if settings["model"].get(name)]
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in settings["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"{tokenizer_file} uses options that are not supported: {', '.join(unsupported)}"
        )
    return tokenizer_json


class TrieCodec(PieceEncoder):
    """Batch encoder and decoder for a BPE tokenizer.

    Words are represented as *symbol strings*: one character per initial symbol, whose code point is the symbol's id.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model = self.settings.pop("model")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_ids = {
            token["content"]: token["id"] for token in self.settings["added_tokens"]
        }
        self._special = {content: chr(id_) for content, id_ in special_ids.items()}
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_ids, key=len)[::-1])) or '(?!)'})"
        )
        self._unknown = (
            chr(vocabulary[model["unk_token"]]) if model.get("unk_token") else ""
        )
        self._inner = {
            token: chr(id_) for token, id_ in vocabulary.items() if len(token) == 1
        }
        self._final = {
            token[0]: chr(id_)
            for token, id_ in vocabulary.items()
            if token and token[1:] == suffix
        }

        symbols = chain(
            self._inner.values(),
            self._final.values(),
            self._special.values(),
            self._unknown,
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = (
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        )
        self._merges = MergeTable(map(ord, symbols), merges)
        self._learn_plain_words()

        id_to_token = {id_: token for token, id_ in (vocabulary | special_ids).items()}
        self._names = pa.array(
            [id_to_token.get(id_) for id_ in range(max(id_to_token) + 2)], pa.string()
        )
        self._is_token = self._names.is_valid().to_numpy(zero_copy_only=False)

    def encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        words, piece_offsets = [], [0]
        is_plain = self._plain_word.fullmatch
        inner_symbols = self._plain_inner
        final_symbols = self._plain_final
        for piece in as_strings(pieces):
            if is_plain(piece):
                words.append(
                    piece[:-1].translate(inner_symbols) + final_symbols[piece[-1]]
                )
            else:
                words += self._spelled_words(piece)
            piece_offsets.append(len(words))
        distinct_words = sorted(set(words))
        symbols = np.frombuffer(
            "".join(distinct_words).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        encoded = self._merges.encode(
            Trie.of(
                RaggedArray(symbols, lengths_to_offsets(list(map(len, distinct_words))))
            )
        )
        word_to_index = dict(zip(distinct_words, range(len(distinct_words))))
        return encoded.take(
            np.fromiter(map(word_to_index.get, words), np.int64)
        ).merged(np.array(piece_offsets))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids into a string."""
        known = self._is_token[np.clip(ids.values, -1, len(self._names) - 1)]
        tokens = to_list_array(
            self._names.take(ids.values[known]),
            lengths_to_offsets(row_sums(known, ids.offsets)),
        )
        decoder = self.tokenizer.decoder
        if decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [
                decoder.decode(row.tolist())
                for row in tokens.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    def _words(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        norm_text = normalizer.normalize_str(text) if normalizer else text
        return [
            word
            for word, _ in (
                splitter.pre_tokenize_str(norm_text)
                if splitter
                else [(norm_text, None)]
            )
            if word
        ]

    def _spell(self, word: str, *, ends_word: bool = True) -> str:
        tables = [self._inner] * (len(word) - 1) + [
            self._final if ends_word else self._inner
        ]
        return "".join(
            [
                table.get(character, self._unknown)
                for table, character in zip(tables, word)
            ]
        )

    def _spelled_words(self, piece: str) -> list[str]:
        """Split an arbitrary piece into one symbol string per word. A special token becomes a single-symbol word."""
        words = []
        for segment in self._at_special.split(piece):
            words += (
                [self._special[segment]]
                if segment in self._special
                else map(self._spell, self._words(segment))
            )
        return words

    def _learn_plain_words(self) -> None:
        """Precompute the fast-path lookup tables for letters with an optional leading space or newline.

        Nearly every piece has this form, so the tables avoid calling the normalizer and pre-tokenizer for each one.
        """
        inner, self._plain_final, separators = {}, {}, ""
        if self.cuts_texts and not any(map(str.isalpha, self._special)):
            for letter in PLAIN_LETTERS:
                if len(self._words(f"a{letter}a")) == 1:
                    (word,) = self._words(letter)
                    inner[letter], self._plain_final[letter] = self._spell(
                        word, ends_word=False
                    ), self._spell(word)
            separators = "".join(
                sep for sep in " \n" if len(self._words(f"{sep}a")) == 1
            )
            inner |= {
                sep: self._spell(self._words(f"{sep}a")[0][:-1], ends_word=False)
                for sep in separators
            }
        self._plain_inner = [
            inner.get(chr(code_point))
            for code_point in range(ord(PLAIN_LETTERS[-1]) + 1)
        ]
        self._plain_word = re.compile(
            f"[{separators}]?[{''.join(self._plain_final)}]+" if separators else "(?!)"
        )
