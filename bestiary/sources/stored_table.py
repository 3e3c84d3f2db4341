"""A versioned Parquet table with atomic writes."""

import logging
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bestiary.functions.names import quoted
from bestiary.operators.frames import create_literal_df
from bestiary.operators.merge import merge_layers
from bestiary.sources.folders import (
    list_committed_versions,
    writer_with_success_marker,
    next_version_path,
    parse_version_number,
)

logger = logging.getLogger(__name__)

MAX_LIVE_FOLDERS = 16

# The Parquet v2 writer uses delta encoding for ids and names.
_ENCODING = {"compression": "zstd", "parquet.writer.version": "v2"}

_FULL = ".full"
_APPEND = ".append"
_UPSERT_BY = ".upsert-by-"
_FOLDED_FROM = ".folded-from-"


class StoredTable:
    """A table stored as one numbered subfolder per write. Supports a single writer at a time.

    Overwriting Parquet in place deletes the old rows before the new ones exist. Instead, each write
    goes to a new subfolder that becomes visible only once Spark commits it. A failed job therefore
    leaves the table unchanged, a table can be overwritten by a query that reads it, and concurrent
    readers are unaffected. The table consists of its last full write plus all subsequent batches.

    With a ``key``, batches are upserted; otherwise they are appended. The key is encoded in the
    batch's folder name, so readers do not need to supply it.
    With a ``schema``, the table reads as empty before its first write. ``on_change`` is called
    with the table after each overwrite and each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        on_change: Callable[[Self], None] = lambda table: None,
    ):
        self._spark = spark
        self._folder = folder
        self._key = key
        self._schema = schema
        self._on_change = on_change
        self._writes = list_committed_versions(spark, folder)

    def exists(self) -> bool:
        return bool(self._writes)

    def has_batch(self, batch_id: int | str) -> bool:
        return bool(self._folders_of(batch_id))

    def has_pending_batches(self) -> bool:
        """Return whether any batches have been added since the last full write."""
        return self.exists() and not self._writes[-1].endswith(_FULL)

    def live_folders(self) -> list[str]:
        """Return the subfolders that make up the current snapshot, oldest first."""
        live_paths = []
        for folder in self._writes:
            while live_paths and parse_version_number(
                live_paths[-1]
            ) >= _first_covered_version(folder):
                live_paths.pop()
            live_paths.append(folder)
        return live_paths

    def superseded_folders(self) -> list[str]:
        """Return the subfolders a retention job can delete once they have no active readers.

        The latest batch is always retained, as a resumed stream uses its name to detect a replay.
        """
        batch_paths = [
            path
            for path in self._writes
            if _first_covered_version(path) == parse_version_number(path)
        ]
        retained_paths = {*self.live_folders(), *batch_paths[-1:]}
        return [folder for folder in self._writes if folder not in retained_paths]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self.live_folders())

    def columns(self) -> StructType:
        return self._read(self.live_folders()[-1:]).schema

    def query(self) -> str:
        """Return Spark SQL over the data files that is equivalent to ``read``, for use in views."""
        column_list = ", ".join(map(quoted, self.columns().names))
        live_paths = self.live_folders()
        if not _parse_upsert_key(live_paths[-1]):
            names = ",".join(folder.rpartition("/")[2] for folder in live_paths)
            return f"SELECT {column_list} FROM parquet.{quoted(f'{self._folder}/{{{names}}}')}"
        key = ", ".join(map(quoted, _parse_upsert_key(live_paths[-1]).split("+")))
        union_sql = " UNION ALL ".join(
            f"SELECT {column_list}, {layer_index} AS _layer FROM parquet.{quoted(folder)}"
            for layer_index, folder in enumerate(live_paths)
        )
        window_sql = f"SELECT *, max(_layer) OVER (PARTITION BY {key}) AS _last FROM ({union_sql})"
        return f"SELECT {column_list} FROM ({window_sql}) WHERE _layer = _last"

    def read_last_full_write(self) -> DataFrame:
        """Scan only the last full write. Use for columns that pending batches do not modify."""
        return self._read(
            [folder for folder in self.live_folders() if folder.endswith(_FULL)]
        )

    def read_batch(self, batch_id: int | str) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read(self._folders_of(batch_id))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        self._write(rows, _FULL)
        self._on_change(self)
        return self.read()

    def add_batch(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append or upsert ``rows``, skipping the write if ``batch_id`` is already committed.

        Normally only the batch is written, and upserts are merged on read. Batches are compacted
        whenever a read would otherwise open more than ``MAX_LIVE_FOLDERS`` folders.
        """
        if not self.has_batch(batch_id):
            self._write(rows, self._batch_suffix(batch_id))
        if len(self.live_folders()) > MAX_LIVE_FOLDERS:
            self._fold()
        self._on_change(self)

    def _fold(self) -> None:
        """Compact upserts into a full write, or merge only the newest, smallest append folders.

        An append folder is only merged with at least as many batches as it already contains, so
        each row is rewritten O(log n) times and the last full write is never rewritten.
        """
        live_paths = self.live_folders()
        if self._key:
            self._write(self.read(), _FULL)
            return
        latest_version = parse_version_number(live_paths[-1])
        to_compact = live_paths[-2:]
        for folder in reversed(live_paths[:-2]):
            start_version = _first_covered_version(folder)
            end_version = parse_version_number(folder)
            if (
                folder.endswith(_FULL)
                or end_version - start_version >= latest_version - end_version
            ):
                break
            to_compact.insert(0, folder)
        self._write(
            self._read(to_compact),
            f"{_FOLDED_FROM}{_first_covered_version(to_compact[0])}",
        )

    def _folders_of(self, batch_id: int | str) -> list[str]:
        return [
            path for path in self._writes if path.endswith(self._batch_suffix(batch_id))
        ]

    def _batch_suffix(self, batch_id: int | str) -> str:
        return (
            f".{batch_id}{_UPSERT_BY + '+'.join(self._key) if self._key else _APPEND}"
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            if self._schema is None:
                raise LookupError(f"No table has been written to {self._folder}")
            return create_literal_df(self._spark, [], self._schema)
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        keys = list(map(_parse_upsert_key, folders))
        if not any(keys):
            return reader.parquet(*folders)
        if (
            len(
                {
                    key
                    for key, folder in zip(keys, folders)
                    if not folder.endswith(_FULL)
                }
            )
            > 1
        ):
            raise ValueError(
                f"The batches in {self._folder} were not all written with one key"
            )
        return merge_layers(
            [reader.parquet(folder) for folder in folders], keys[-1].split("+")
        )

    def _write(self, rows: DataFrame, suffix: str) -> None:
        folder = next_version_path(self._folder, self._writes, suffix)
        writer_with_success_marker(rows).options(**_ENCODING).parquet(folder)
        logger.info("Wrote %s", folder)
        self._writes.append(folder)
        self._schema = rows.schema


def _parse_upsert_key(folder: str) -> str:
    return folder.rpartition("/")[2].partition(_UPSERT_BY)[2]


def _first_covered_version(folder: str) -> int:
    """Return the earliest version whose rows the folder contains or supersedes."""
    compacted_from = folder.rpartition("/")[2].partition(_FOLDED_FROM)[2]
    return (
        0
        if folder.endswith(_FULL)
        else int(compacted_from or parse_version_number(folder))
    )
