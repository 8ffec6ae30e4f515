"""Parquet and CSV tables with atomic replace and append operations.

Each write goes to a new numbered subdirectory and is committed once Spark creates its ``_SUCCESS`` marker::

    orders/write=000000-replace/
    orders/write=000001-append/

The current snapshot is the latest committed ``replace`` plus all later committed appends. A partial write therefore
has no effect, and a job can read the table it is replacing. This module never deletes data and assumes a single
writer at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.names import as_columns
from tallyloom.functions.statistics import total
from tallyloom.sources import filesystem
from tallyloom.sources.files import (
    CSV_MULTILINE_OPTIONS,
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    list_files,
)
from tallyloom.sources.literals import Schema, to_struct_type, create_literal_df
from tallyloom.workspace import new_scratch_path

_WRITE_FOLDER = re.compile(r"write=(?P<number>\d+)-(?P<kind>replace|append|batch\d+)")
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class TableStats(NamedTuple):
    """Row count, file count and total size of a table."""

    rows: int
    files: int
    size_bytes: int


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``path``. If ``schema`` is set, reads before the first write return an empty DataFrame."""

    spark: SparkSession
    path: str
    schema: Schema | None = None
    partition_by: tuple[str, ...] = ()
    _known_entries: dict[str, set[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _known_schemas: dict[str, Schema] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    file_format = "parquet"
    read_options = {}
    write_options = {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, schema: Schema | None = None
    ) -> Self:
        """Return a new scratch table in the shared directory."""
        return cls(spark, new_scratch_path(spark, label), schema)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self._live_folders())

    def create(
        self,
        df: DataFrame,
        *,
        replace: bool = False,
        max_rows_per_file: int | None = None,
    ) -> DataFrame:
        """Write ``df`` and return the stored rows. Raise if the table already exists, unless ``replace`` is set."""
        if not replace and self.exists():
            raise FileExistsError(f"table {self.path} already exists")
        return self._write(df, "replace", max_rows_per_file)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._write(df, "replace")

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, which must match the table schema, and return the newly stored rows."""
        return self._write(self._fitted(df), "append")

    def files(self) -> DataFrame:
        """Return the ``path`` and ``size_bytes`` of each data file in the table."""
        return list_files(self.spark, self._live_folders())

    def footprint(self) -> TableStats:
        """Count the table's rows, data files and bytes."""
        row_count = self.read().agg(F.count("*")).scalar()
        file_stats_df = self.files().agg(
            F.count("*").alias("files"), total("size_bytes").alias("size_bytes")
        )
        return TableStats(
            *file_stats_df.select(row_count, "files", "size_bytes").first()
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories older than the latest replace, which can be deleted once no job is reading them.

        The latest streaming micro-batch is always excluded because it may be replayed after a restart.
        """
        active_dirs = self._live_folders()
        writes = self._writes()
        write_dirs = [self._folder(write) for write in writes]
        batch_dirs = [
            self._folder(write) for write in writes if write["kind"].startswith("batch")
        ]
        superseded_dirs = (
            write_dirs[write_dirs.index(active_dirs[-1]) + 1 :] if active_dirs else []
        )
        return [
            write_dir
            for write_dir in superseded_dirs
            if write_dir not in batch_dirs[:1]
        ]

    def _writes(self) -> list[re.Match]:
        """List all writes, including uncommitted ones, newest first."""
        matches = map(
            _WRITE_FOLDER.fullmatch, filesystem.list_directory(self.spark, self.path)
        )
        return sorted(
            filter(None, matches), key=lambda write: int(write["number"]), reverse=True
        )

    def _folder(self, write: re.Match) -> str:
        return f"{self.path}/{write.string}"

    def _is_complete(self, write: re.Match) -> bool:
        """Return whether a write is committed. Committed writes are immutable, so their listings are cached."""
        write_dir = self._folder(write)
        if write_dir not in self._known_entries and "_SUCCESS" in (
            entries := filesystem.list_directory(self.spark, write_dir)
        ):
            self._known_entries[write_dir] = set(entries)
        return write_dir in self._known_entries

    def _live_folders(self) -> list[str]:
        active_dirs = []
        for write in filter(self._is_complete, self._writes()):
            active_dirs.append(self._folder(write))
            if write["kind"] == "replace":
                break
        return active_dirs

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Validate the schema of ``df`` and align its column order. Mixed schemas would make the table unreadable."""
        if self.schema is None and not self.exists():
            return df
        expected_dtypes = [
            (column.name, column.dataType.simpleString())
            for column in to_struct_type(self.schema or self.read().schema)
        ]
        if sorted(df.dtypes) != sorted(expected_dtypes):
            raise ValueError(
                f"the rows do not fit {self.path}; they differ in {set(df.dtypes) ^ set(expected_dtypes)}"
            )
        return df.select(as_columns(name for name, _ in expected_dtypes))

    def _require_same_partitioning(self) -> None:
        entries = (
            entry
            for write_dir in self._live_folders()
            for entry in self._known_entries[write_dir]
        )
        partition_column = next(
            (entry.partition("=")[0] for entry in entries if "=" in entry), None
        )
        if partition_column and partition_column not in self.partition_by[:1]:
            raise ValueError(
                f"{self.path} is partitioned by {partition_column}, so every write must be"
            )

    def _read(self, paths: list[str], schema: Schema | None = None) -> DataFrame:
        schema = schema or self.schema
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {self.path} does not exist")
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.options(**self.read_options, basePath=self.path)
        return reader.load(
            paths, self.file_format, schema or self._known_schemas.get(paths[0])
        ).drop("write")

    def _next_number(self) -> int:
        writes = self._writes()
        return int(writes[0]["number"]) + 1 if writes else 0

    def _write(
        self, df: DataFrame, kind: str, max_rows_per_file: int | None = None
    ) -> DataFrame:
        self._require_same_partitioning()
        return self._write_to(
            self._new_folder(self._next_number(), kind), df, max_rows_per_file
        )

    def _new_folder(self, sequence_number: int, kind: str) -> str:
        return f"{self.path}/write={sequence_number:06d}-{kind}"

    def _write_to(
        self, write_dir: str, df: DataFrame, max_rows_per_file: int | None = None
    ) -> DataFrame:
        if "write" in (name.lower() for name in df.columns):
            raise ValueError("a stored table cannot have a column named 'write'")
        writer = df.write.options(
            **self.write_options,
            **_MARK_SUCCESS,
            maxRecordsPerFile=max_rows_per_file or 0,
        )
        writer.save(
            write_dir, self.file_format, partitionBy=list(self.partition_by) or None
        )
        self._known_schemas[write_dir] = df.schema
        return self._read([write_dir], df.schema)


class BatchWriter:
    """Appends streaming micro-batches to a table exactly once.

    It lists the table at stream startup and, as the only writer, tracks later writes in memory. The cost per batch
    is therefore independent of the number of previous batches.
    """

    def __init__(self, table: StoredTable):
        table._require_same_partitioning()
        self._table = table
        self._numbers = count(table._next_number())
        # A restarted stream replays only the batch that was in progress.
        batch_writes = (
            write for write in table._writes() if write["kind"].startswith("batch")
        )
        self._newest = next(
            map(table._folder, filter(table._is_complete, batch_writes)), ""
        )
        self._partitions: dict[str, list[str]] = defaultdict(list)
        for write_dir in table._live_folders() if table.partition_by else []:
            self._note_partitions(write_dir, table._known_entries[write_dir])

    def append_once(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch idempotently and return its stored rows."""
        table, kind = self._table, f"batch{batch_id}"
        if self._newest.endswith(f"-{kind}"):
            return table._read([self._newest], df.schema)
        write_dir = table._new_folder(next(self._numbers), kind)
        stored_df, self._newest = (
            table._write_to(write_dir, table._fitted(df)),
            write_dir,
        )
        if table.partition_by:
            self._note_partitions(
                write_dir, filesystem.list_directory(table.spark, write_dir)
            )
        return stored_df

    def read_partitions(self, partition_values: Iterable[int]) -> DataFrame:
        """Read the rows whose first partition column is in ``partition_values``, without listing other partitions."""
        partition_names = (
            f"{self._table.partition_by[0]}={value}" for value in partition_values
        )
        return self._table._read(
            [
                f"{write_dir}/{name}"
                for name in partition_names
                for write_dir in self._partitions.get(name, ())
            ]
        )

    def _note_partitions(self, write_dir: str, entries: Iterable[str]) -> None:
        for entry in entries:
            if "=" in entry:
                self._partitions[entry].append(write_dir)


class CsvExport(StoredTable):
    """A table stored as CSV files with headers, for exports that are replaced on each run."""

    file_format = "csv"
    read_options = {**CSV_READ_OPTIONS, **CSV_MULTILINE_OPTIONS}
    write_options = CSV_WRITE_OPTIONS
