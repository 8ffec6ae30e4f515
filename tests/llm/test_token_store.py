"""Test the binary token store and its perfect hash index."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyloom.llm import perfect_hash, queries
from tallyloom.llm.queries import BYTE_TOKENIZER
from tallyloom.llm.token_store import TokenReader, write_token_store
from tallyloom.llm.tokenizer import read_tokenizer
from tallyloom.sources.literals import create_literal_df
from tests.llm.samples import write_corpus
from tests.support import STRESS_SETTINGS, assert_rows, rows, settings


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    return lambda text, end_id=0: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 4, 7, 100, 60_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    hashes = np.random.default_rng(n_keys).integers(0, 2**64, (2, n_keys), np.uint64)
    pilots = perfect_hash.find_pilots(hashes)
    slots = perfect_hash.assign_slots(
        hashes, pilots[perfect_hash.assign_buckets(hashes, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_duplicate_keys_raise_instead_of_looping_forever():
    with pytest.raises(ValueError, match="same hashes"):
        perfect_hash.find_pilots(np.array([[1, 5, 1], [2, 6, 2]], np.uint64))


def test_round_trip_returns_every_document_in_id_order(
    spark, data_dir, documents, encode, either_scale
):
    token_ids = [encode(text) for text in documents.text]
    checksums = (zlib.crc32(np.array(row, "<u4")) for row in token_ids)
    expected = zip(
        documents.index.tolist(),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_rows(queries.token_store_round_trip(spark, data_dir), expected)


@pytest.mark.usefixtures("either_scale")
def test_round_trip_preserves_tokens_of_rows_with_null_or_duplicate_ids(
    spark, encode, tmp_path
):
    docs = [
        (7, "first"),
        (7, "a longer second"),
        (7, "first"),
        (None, "no id"),
        (None, None),
        (3, ""),
        (9, "last"),
    ]
    result = rows(
        queries.token_store_round_trip(spark, write_corpus(tmp_path, documents=docs))
    )
    keys, offsets, lengths, checksums = zip(*sorted(result, key=lambda row: row[1]))
    assert keys == (None, None, 3, 7, 7, 7, 9) and list(offsets) == list(
        accumulate(lengths[:-1], initial=0)
    )
    expected = [
        (key, len(encode(text)), zlib.crc32(np.array(encode(text), "<u4")))
        for key, text in docs
    ]
    assert sorted(zip(keys, lengths, checksums), key=str) == sorted(expected, key=str)


def test_edge_case_rows_are_written_as_contiguous_token_sequence(
    spark, odd_docs, odd_rows, encode, tmp_path
):
    with settings(spark, STRESS_SETTINGS):
        store = write_token_store(
            odd_docs, str(tmp_path / "a store"), BYTE_TOKENIZER, end_id=0
        )
    keys, offsets, lengths, token_ids = zip(
        *sorted(rows(store.scan()), key=lambda row: row[1])
    )
    assert sorted(zip(map(str, keys), token_ids)) == sorted(
        (str(key), encode(text)) for _, key, text in odd_rows
    )
    assert keys == (None, None, *sorted(keys[2:])) and list(offsets) == list(
        accumulate(lengths[:-1], initial=0)
    )
    shards = sorted((tmp_path / "a store" / "payload").iterdir())
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(token_ids, [])

    first_row_by_key = {
        key: (key, *rest)
        for key, *rest in reversed(list(zip(keys, offsets, lengths, token_ids)))
    }
    lookup_keys_df = create_literal_df(
        spark, [(5,), (5,), (0,), (13,), (4,), (999,), (None,)], "doc_id int"
    )
    assert_rows(
        store.fetch(lookup_keys_df), [first_row_by_key[key] for key in (5, 5, 0, 13, 4)]
    )


def test_standalone_reader_finds_only_stored_keys(spark, encode, tmp_path):
    texts = {f"doc/é{index}": f"text number {index}" for index in range(300)}
    docs = create_literal_df(spark, texts.items(), "name string, body string")
    path = (tmp_path / "store").as_uri()
    with settings(spark, STRESS_SETTINGS):
        write_token_store(
            docs, path, BYTE_TOKENIZER, end_id=70_000, key="name", text="body"
        )
    # Simulate an orphaned file left by a failed task.
    (tmp_path / "store" / "payload" / "000000-lost.bin").write_bytes(b"\1\2\3")
    reader = TokenReader(path)
    assert all(
        reader.get(key).tolist() == encode(text, 70_000) for key, text in texts.items()
    )
    assert all(reader.get(f"doc/{index}") is None for index in range(300))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, path, BYTE_TOKENIZER, end_id=0, key="name", text="body")


def test_empty_input_creates_empty_store(odd_docs, tmp_path):
    store = write_token_store(
        odd_docs.limit(0), str(tmp_path / "store"), BYTE_TOKENIZER, end_id=0
    )
    assert (
        rows(store.scan())
        == rows(store.fetch(odd_docs))
        == rows(store.fetch_all())
        == []
    )
    assert TokenReader(store.path).get(1) is None
