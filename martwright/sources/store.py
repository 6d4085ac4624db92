"""A Parquet table store with atomic multi-table commits.

Parquet cannot be updated in place, and a job that overwrites its own input loses the table if it fails.
Every write therefore goes to a new folder, and a small commit file then records each table's folders along
with the job's progress. A job that stops before that file exists leaves the committed state unchanged, which
makes restarts safe. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.ranking import latest_per_key
from martwright.session import run_in_parallel
from martwright.sources import catalog, filesystem
from martwright.sources.datasets import as_struct, empty_table
from martwright.sources.workspace import new_scratch_path, scratch_scope

# Tiered compaction: this many appends or upserts are merged into one folder, as are this many merged folders, etc.
# After n changes a table has about MERGE_EVERY * log n folders, and each row has been rewritten at most log n times.
MERGE_EVERY = 8

_WRITE_ID = "write_id"


@dataclass
class _TableMetadata:
    schema: dict[str, Any]
    writes: list[int]
    partition_by: list[str]
    # Set for upserted tables: a row supersedes rows with the same key in earlier writes.
    key: list[str]
    # Number of appends and upserts since the last full rewrite.
    changes: int = 0

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


class Snapshot:
    """A store's tables and the job's ``progress`` markers as of a single commit."""

    def __init__(self, store: TableStore, commit: dict[str, Any]):
        self.spark = store.spark
        self.progress: dict[str, Any] = commit["progress"]
        self._folder = store.folder
        self._tables = {
            name: _TableMetadata(**table) for name, table in commit["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str, or_empty: StructType | str | None = None) -> DataFrame:
        """Read a table. A missing table raises ``LookupError`` unless ``or_empty`` gives a schema for an empty one."""
        if name not in self:
            if or_empty is None:
                raise LookupError(f"{self._folder} holds no table {name}")
            return empty_table(self.spark, or_empty)
        return self._visible_rows(name, self._tables[name].writes)

    def read_part(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table, applying ``filter_fn`` before resolving upserts. Upserts must not change the filter columns."""
        return self._visible_rows(name, self._tables[name].writes, filter_fn)

    def folders(self, name: str) -> list[str]:
        """Return a table's active folders. Its other folders are old versions or failed writes."""
        return [self._path(name, write_id) for write_id in self._tables[name].writes]

    def unused_folders(self) -> list[str]:
        """Return all folders left by old versions or failed writes. Expire them only when no job or reader is active."""
        active_folders = {
            folder for name in self._tables for folder in self.folders(name)
        }
        all_folders = filesystem.glob_paths(
            self.spark, f"{self._folder}/*/{_WRITE_ID}=[1-9]*"
        )
        return [folder for folder in all_folders if folder not in active_folders]

    def register(self, namespace: str, *names: str) -> None:
        """Register tables (default: all) in the catalog, creating the namespace if needed. No rows are read."""
        catalog.create_namespace(self.spark, namespace, self._folder)
        run_in_parallel(
            self.spark,
            *(
                partial(self._register_table, namespace, name)
                for name in names or self._tables
            ),
        )

    def _register_table(self, namespace: str, name: str) -> None:
        table = self._tables[name]
        # An empty partitioned write produces no data files, so a view could not infer that folder's schema.
        folders = [
            folder
            for folder in self.folders(name)
            if filesystem.glob_exists(self.spark, f"{folder}/[^_.]*")
        ]
        if not folders:
            folders = [self._path(name, 0)]
            filesystem.make_folder(self.spark, folders[0])
        catalog.register_table_or_view(
            self.spark,
            f"{namespace}.{name}",
            table.struct,
            folders,
            table.partition_by,
            table.key,
        )

    def _path(self, name: str, write_id: int) -> str:
        return f"{self._folder}/{name}/{_WRITE_ID}={write_id}"

    def _visible_rows(
        self,
        name: str,
        write_ids: Sequence[int],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        table = self._tables[name]
        rows = filter_fn(self._scan(name, write_ids))
        if table.key and len(write_ids) > 1:
            # Aggregate only the keys from later writes. While there are few, the join needs no shuffle of the table.
            updates_df = filter_fn(self._scan(name, write_ids[1:]))
            latest_writes_df = updates_df.groupBy(*table.key).agg(
                F.max(_WRITE_ID).alias("_latest")
            )
            rows = rows.join(latest_writes_df, table.key, "left").filter(
                F.col(_WRITE_ID) == F.coalesce("_latest", _WRITE_ID)
            )
        return rows.select(*table.struct.names)

    def _scan(self, name: str, write_ids: Sequence[int]) -> DataFrame:
        schema = self._tables[name].struct.add(_WRITE_ID, "long")
        if not write_ids:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._folder}/{name}"
        )
        return reader.parquet(
            *(self._path(name, write_id) for write_id in write_ids)
        ).select(*schema.names)


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Threads may write to different tables concurrently."""

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if name not in self:
            self._tables[name] = _TableMetadata(
                as_struct(schema).jsonValue(), [], [], []
            )

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows``. Like the other write methods, return the written rows."""
        write_id = self._write(name, rows, partition_by)
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), [write_id], list(partition_by), key=[]
        )
        return self._visible_rows(name, [write_id])

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows without modifying existing ones. If the table is also upserted, their keys must be new."""
        return self._add(name, rows, partition_by, key=())

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``rows``, superseding all existing rows with the same key.

        Keys must not be null. Only the incoming rows are written.
        """
        return self._add(name, rows, partition_by, key)

    def accumulate(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        *agg_exprs: Column,
        rising: str | None = None,
    ) -> DataFrame:
        """Aggregate ``rows`` together with the existing rows that have matching keys, and upsert the result.

        ``rows`` has the table's columns and may contain duplicate keys. ``agg_exprs`` must produce the non-key columns.
        Set ``rising`` to a key column that mostly increases over time to skip older files using Parquet statistics.
        """
        if name in self:
            existing_df = self._scan(name, self._tables[name].writes)
            if rising:
                (min_value,) = rows.agg(F.min(rising).cast("string")).first()
                existing_df = existing_df.filter(
                    F.col(rising) >= F.lit(min_value).cast(rows.schema[rising].dataType)
                )
            matched_df = existing_df.join(
                rows.select(*key).distinct(), list(key), "left_semi"
            )
            rows = rows.unionByName(
                latest_per_key(matched_df, key, [_WRITE_ID]).drop(_WRITE_ID)
            )
        return self.upsert(name, rows.groupBy(*key).agg(*agg_exprs), key)

    def compact(self, name: str) -> None:
        """Compact a table into a single folder."""
        self._merge_last(name, len(self._tables[name].writes))
        self._tables[name].changes, self._tables[name].key = 0, []

    def _add(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        key: Sequence[str],
    ) -> DataFrame:
        if name not in self:
            return self.replace(name, rows, partition_by)
        table = self._tables[name]
        stored_types = {
            field.name: field.dataType.simpleString() for field in table.struct
        }
        if (
            dict(rows.dtypes) != stored_types
            or list(partition_by) != table.partition_by
        ):
            raise ValueError(
                f"the new rows do not have the columns and partitions of {name}"
            )
        if len(table.writes) > 1 and key and table.key and list(key) != table.key:
            raise ValueError(f"compact {name} before changing it by another key")

        write_id = self._write(name, rows.select(*table.struct.names), partition_by)
        table.writes.append(write_id)
        table.key = list(key) or table.key
        table.changes += 1
        compaction_interval = MERGE_EVERY
        while table.changes % compaction_interval == 0:
            self._merge_last(name, MERGE_EVERY)
            compaction_interval *= MERGE_EVERY
        return self._visible_rows(name, [write_id])

    def _merge_last(self, name: str, count: int) -> None:
        table = self._tables[name]
        rows = self._visible_rows(name, table.writes[-count:]).hint(
            "rebalance", *table.partition_by
        )
        table.writes[-count:] = [self._write(name, rows, table.partition_by)]

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> int:
        # Write IDs must increase within a table. Using timestamps also avoids collisions with failed writes' folders.
        existing_ids = self._tables[name].writes if name in self else []
        write_id = max([time.time_ns() // 1000, *existing_ids]) + 1
        rows.write.partitionBy(*partition_by).parquet(self._path(name, write_id))
        return write_id

    def _as_json(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"tables": tables, "progress": self.progress}, sort_keys=True)


class TableStore:
    """A transactional store of tables under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the shared folder."""
        return cls(spark, new_scratch_path(spark, label))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self, self._load(self._commit_count()))

    def read(self, name: str, or_empty: StructType | str | None = None) -> DataFrame:
        return self.snapshot().read(name, or_empty)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the block's writes and ``progress`` on exit, or commit nothing if it raises.

        Intermediate results materialized inside the block are deleted on exit.
        """
        commit_count = self._commit_count()
        transaction = Transaction(self, self._load(commit_count))
        initial_state = transaction._as_json()
        with scratch_scope(self.spark):
            yield transaction
        final_state = transaction._as_json()
        if final_state != initial_state:
            filesystem.create_small_file(
                self.spark, self._commit_path(commit_count + 1), final_state
            )

    def _commit_path(self, number: int) -> str:
        return f"{self.folder}/_commits/{number:010d}.json"

    def _commit_count(self) -> int:
        """Count the commits. They are numbered consecutively, so a binary search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _load(self, number: int) -> dict[str, Any]:
        if number == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(
            filesystem.read_small_text(self.spark, self._commit_path(number))
        )
