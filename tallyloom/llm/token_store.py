"""Token ids stored as raw binary shards, with a minimal perfect hash index for constant-time lookup by key.

A store is a directory with the following layout:

``payload/*.bin``
    Shards containing only little-endian token ids, in ascending key order. Ids are 16-bit if the vocabulary fits and
    32-bit otherwise. Training jobs can memory-map the shards directly.
``index/*.mph``
    One file per hash partition of the keys: the perfect hash pilots, followed by one :data:`INDEX_ENTRY_DTYPE` record
    per key with the key's fingerprint and the shard, offset and length of its token ids.
``documents``, ``shards``, ``index_parts``
    Parquet tables listing the document locations, the shard files with their global token offsets, and the index
    files. The store is complete once ``index_parts`` is committed.

Each task attempt writes to a unique file name, and only files referenced by a committed table are read. A failed or
retried task can therefore leave an orphaned file but cannot corrupt the store. The directory must be on a file system
that PyArrow supports.
"""

from __future__ import annotations

import functools
import math
import os
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import Any
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tallyloom.functions.names import as_column
from tallyloom.llm.batches import iter_chunks, distribute_library, text_column
from tallyloom.llm.perfect_hash import (
    PILOT,
    bucket_count,
    assign_buckets,
    find_pilots,
    assign_slots,
)
from tallyloom.llm.ragged import RaggedArray, lengths_to_offsets, chunk_slices
from tallyloom.llm.tokenizer import (
    ENCODING_CHUNK_BYTES,
    HuggingFaceEncoder,
    read_tokenizer,
    worker_encoder,
)
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import with_running_totals

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
MAX_KEYS_PER_INDEX_PART = 500_000

# Each key has two hashes: the XXH64 of each prefix followed by the key as a string, using Spark's seed.
_HASH_PREFIXES = {"key_hash": "slot:", "fingerprint": "check:"}
_SPARK_HASH_SEED = 42
_LOCATION_SCHEMA = "shard int, offset bigint, n_tokens int"
_TOKENS_PER_READ = 2**20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> TokenStore:
    """Tokenize each text in full, append ``end_id`` and write a new store at ``path``. Fail if one already exists.

    Keys must be integers or strings. A null or empty text is stored as just ``end_id``. All rows are written: null keys
    come first, and rows with the same key are adjacent, ordered by text hash. The index points to the first row of each
    non-null key. Other columns are ignored, and empty input produces an empty store.

    The texts are shuffled once to range-partition them by key. Each partition becomes a shard, so the shuffle settings
    determine the shard size.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_file)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else 4
    )
    store = TokenStore(spark, path)
    distribute_library(spark)

    rows = docs.select(as_column(key).alias("key"), text_column(text).alias("text"))
    sort_keys = [col("key"), xxhash64("text")]
    # Salt with the source partition id, as duplicate rows could otherwise make one partition arbitrarily large.
    partitioned = (
        rows.withColumn("task", spark_partition_id())
        .repartitionByRange(*sort_keys, "task")
        .drop("task")
    )
    write_shard = functools.partial(_write_shard, path, definition, end_id, id_bytes)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, {_LOCATION_SCHEMA}, file string"
    sorted_rows = partitioned.sortWithinPartitions(sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    sorted_rows.mapInArrow(write_shard, schema).write.parquet(f"{path}/documents")
    documents = store.table("documents")

    shard_sizes = documents.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("tokens")
    )
    shards = with_running_totals(shard_sizes, [], ["shard"], ["tokens"]).withColumn(
        "id_bytes", lit(id_bytes)
    )
    shards.drop("tokens_total").hint("rebalance").write.parquet(f"{path}/shards")

    n_parts = max(
        1,
        store.table("shards").count(),
        math.ceil(documents.count() / MAX_KEYS_PER_INDEX_PART),
    )
    min_location = F.min(struct("shard", "offset", "n_tokens")).alias("at")
    first_locations = documents.dropna(subset="key").groupBy("key").agg(min_location)
    entries = first_locations.select("at.*", *_hashed(col("key"), n_parts))

    def write_part(part: pa.Table) -> pa.Table:
        return _write_index_part(path, n_parts, part)

    parts = entries.groupBy("part").applyInArrow(
        write_part, "part bigint, n_parts bigint, n_keys bigint, file string"
    )
    parts.hint("rebalance").write.parquet(f"{path}/index_parts")
    return store


class TokenStore:
    """Spark reader for a token store.

    Scans and fetches both return ``key``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.
    ``token_ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def table(self, name: str) -> DataFrame:
        """Read one of the store's Parquet tables."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def scan(self, *, packed: bool = False) -> DataFrame:
        """Read all rows, including those with null or duplicate keys."""
        return self._read(self.table("documents").drop("file"), packed)

    def fetch(
        self, keys: DataFrame, key: str = "doc_id", *, packed: bool = False
    ) -> DataFrame:
        """Return one row per row of ``keys`` whose key is indexed. Missing keys are detected by fingerprint."""
        return self._read(self._look_up(keys, key), packed)

    def fetch_all(self, *, packed: bool = False) -> DataFrame:
        """Return the same rows as :meth:`scan`, fetching each key through the index to exercise every entry.

        Only unindexed rows (null keys and later rows of a duplicate key) are read directly by location.
        """
        documents = self.table("documents").drop("file")
        if (
            self.table("index_parts").agg(F.sum("n_keys")).first()[0]
            == documents.count()
        ):
            return self.fetch(documents, "key", packed=packed)
        location = struct("shard", "offset")
        first_per_key = documents.groupBy("key").agg(F.min(location).alias("first"))
        unindexed = (
            lookup(documents, first_per_key, ["key"])
            .filter(~location.eqNullSafe(col("first")))
            .drop("first")
        )
        return self._read(
            self._look_up(first_per_key, "key").unionByName(unindexed), packed
        )

    def _look_up(self, keys: DataFrame, key: str) -> DataFrame:
        distribute_library(self.spark)
        parts = self.table("index_parts")
        n_parts = parts.agg(F.max("n_parts")).first()[0] or 1
        hashed_keys = keys.select(
            as_column(key).alias("key"), *_hashed(as_column(key), n_parts)
        ).dropna(subset="key")
        keys_by_part = (
            lookup(hashed_keys, parts, ["part"], "inner")
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        schema = f"key {hashed_keys.schema['key'].dataType.simpleString()}, {_LOCATION_SCHEMA}"
        return keys_by_part.mapInArrow(
            functools.partial(_lookup_keys, self.path), schema
        )

    def _read(self, locations: DataFrame, packed: bool) -> DataFrame:
        distribute_library(self.spark)
        with_shards = lookup(locations, self.table("shards"), ["shard"], "inner")
        sorted_locations = with_shards.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "offset"
        )
        key_type = locations.schema["key"].dataType.simpleString()
        ids_type = "binary" if packed else "array<int>"
        schema = f"key {key_type}, start bigint, n_tokens bigint, token_ids {ids_type}"
        return sorted_locations.mapInArrow(
            functools.partial(_read_payloads, self.path, packed), schema
        )


class TokenReader:
    """Point-lookup reader that works without Spark, e.g. in a training job. Each document takes three small reads."""

    def __init__(self, path: str):
        def load_by_key(table: str, key: str) -> dict[int, dict]:
            filesystem, location = _resolve_filesystem(f"{path}/{table}")
            return {
                row[key]: row
                for row in pq.read_table(location, filesystem=filesystem).to_pylist()
            }

        self._path = path
        self._shards = load_by_key("shards", "shard")
        self._parts = load_by_key("index_parts", "part")
        self._n_parts = max(
            (part["n_parts"] for part in self._parts.values()), default=1
        )

    def get(self, key: int | str) -> np.ndarray | None:
        """Return the token ids for ``key``, or ``None`` if it is not found."""
        prefixed_keys = (
            f"{prefix}{key}".encode() for prefix in _HASH_PREFIXES.values()
        )
        hashes = np.array(
            [[xxh64_intdigest(text, _SPARK_HASH_SEED)] for text in prefixed_keys],
            np.uint64,
        )
        key_hash, fingerprint = hashes.view(np.int64).ravel().tolist()
        part = self._parts.get(key_hash % self._n_parts)
        if part is None:
            return None
        n_keys = part["n_keys"]
        with _open(self._path, part["file"]) as index:
            pilot = _read_array(index, PILOT, assign_buckets(hashes, n_keys)[0], 1)
            slot = assign_slots(hashes, pilot, n_keys)[0]
            (entry,) = _read_array(
                index,
                INDEX_ENTRY_DTYPE,
                slot,
                1,
                skip=bucket_count(n_keys) * PILOT.itemsize,
            )
        if entry["fingerprint"] != fingerprint:
            return None
        shard = self._shards[entry["shard"]]
        with _open(self._path, shard["file"]) as payload:
            return _read_array(
                payload,
                np.dtype(f"<u{shard['id_bytes']}"),
                entry["offset"],
                entry["n_tokens"],
            )


def _hashed(key: Column, n_parts: int) -> list[Column]:
    hashes = {
        name: xxhash64(concat(lit(prefix), key.cast("string")))
        for name, prefix in _HASH_PREFIXES.items()
    }
    hashes["part"] = pmod(hashes["key_hash"], lit(n_parts))
    return [column.alias(name) for name, column in hashes.items()]


def _extract_hashes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([rows[name].to_numpy() for name in _HASH_PREFIXES]).view(np.uint64)


def _write_shard(
    path: str,
    definition: str,
    end_id: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition, stream the token ids to a shard file and yield each document's location."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = worker_encoder(HuggingFaceEncoder, definition)
    tokens_written = 0
    file = f"payload/{first_batch['shard'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
    with _open_output_stream(path, file) as shard:
        for batch in chain([first_batch], batches):
            lengths = []
            for texts in iter_chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids = encoder.encode(texts)
                shard.write(
                    np.insert(
                        ids.values.astype(f"<u{id_bytes}"), ids.offsets[1:], end_id
                    )
                )
                lengths.append(ids.lengths + 1)
            offsets = tokens_written + lengths_to_offsets(np.concatenate(lengths))
            tokens_written = offsets[-1]
            locations = {
                "shard": batch["shard"],
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets).astype(np.int32),
            }
            yield pa.record_batch(
                {"key": batch["key"], **locations, "file": pa.repeat(file, len(batch))}
            )


def _write_index_part(path: str, n_parts: int, rows: pa.Table) -> pa.Table:
    hashes = _extract_hashes(rows)
    n_keys = len(rows)
    part = rows["part"][0].as_py()
    pilots = find_pilots(hashes)
    slots = assign_slots(hashes, pilots[assign_buckets(hashes, n_keys)], n_keys)
    entries = np.empty(n_keys, INDEX_ENTRY_DTYPE)
    for field in INDEX_ENTRY_DTYPE.names:
        entries[field][slots] = rows[field].to_numpy()
    file = f"index/{part:06d}-{uuid.uuid4().hex}.mph"
    with _open_output_stream(path, file) as index:
        index.write(pilots.tobytes() + entries.tobytes())
    return pa.table(
        {"part": [part], "n_parts": [n_parts], "n_keys": [n_keys], "file": [file]}
    )


def _lookup_keys(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up keys in the index, reading each index partition once."""

    @functools.lru_cache(maxsize=1)
    def load_index_part(file: str, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
        with _open(path, file) as index:
            pilots = _read_array(index, PILOT, 0, bucket_count(n_keys))
            return pilots, _read_array(
                index, INDEX_ENTRY_DTYPE, 0, n_keys, skip=pilots.nbytes
            )

    for file, rows in _split_by_file(batches):
        hashes, n_keys = _extract_hashes(rows), rows["n_keys"][0].as_py()
        pilots, entries = load_index_part(file, n_keys)
        candidates = entries[
            assign_slots(hashes, pilots[assign_buckets(hashes, n_keys)], n_keys)
        ]
        locations = {
            field: candidates[field].copy() for field in ("shard", "offset", "n_tokens")
        }
        is_match = candidates["fingerprint"] == rows["fingerprint"].to_numpy()
        yield pa.record_batch({"key": rows["key"], **locations}).filter(is_match)


def _read_payloads(
    path: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read token ids from sorted locations, coalescing contiguous documents into a single read."""
    for file, locations in _split_by_file(batches):
        dtype = np.dtype(f"<u{locations['id_bytes'][0]}")
        with _open(path, file) as shard:
            for chunk in chunk_slices(
                locations["n_tokens"].to_numpy(), _TOKENS_PER_READ
            ):
                rows = locations[chunk]
                starts, lengths = rows["offset"].to_numpy(), rows[
                    "n_tokens"
                ].to_numpy().astype(np.int64)
                runs = pairwise(
                    [
                        0,
                        *np.flatnonzero(starts[1:] != (starts + lengths)[:-1]) + 1,
                        len(rows),
                    ]
                )
                values = np.concatenate(
                    [
                        _read_array(shard, dtype, starts[a], lengths[a:b].sum())
                        for a, b in runs
                    ]
                )
                ids = RaggedArray(values.astype("<i4"), lengths_to_offsets(lengths))
                yield pa.record_batch(
                    {
                        "key": rows["key"],
                        "start": rows["tokens_before"].to_numpy() + starts,
                        "n_tokens": lengths,
                        "token_ids": (
                            ids.to_binary().cast(pa.binary())
                            if packed
                            else ids.to_lists()
                        ),
                    }
                )


def _split_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        for file, (start, stop) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield file, batch[start:stop]


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: Any, count: Any, skip: int = 0
) -> np.ndarray:
    """Read ``count`` elements from index ``start`` of an array stored at byte offset ``skip``."""
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize),
        dtype,
        int(count),
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    uri = urlsplit(path)
    if uri.scheme in ("", "file"):
        return LocalFileSystem(), os.path.abspath(uri.path if uri.scheme else path)
    return FileSystem.from_uri(
        uri._replace(scheme="s3").geturl() if uri.scheme == "s3a" else path
    )


def _open(path: str, file: str) -> pa.NativeFile:
    filesystem, location = _resolve_filesystem(f"{path}/{file}")
    return filesystem.open_input_file(location)


def _open_output_stream(path: str, file: str) -> pa.NativeFile:
    filesystem, location = _resolve_filesystem(f"{path}/{file}")
    filesystem.create_dir(location.rpartition("/")[0])
    return filesystem.open_output_stream(location, compression=None)
