"""Parquet tables updated through atomic batch commits.

A batch writes its rows for every table to a staging directory, and a single rename commits them together::

    <store>/batches/00000001-1-<batch name>/<table>/*.parquet

An interrupted job therefore leaves no partial batch, and a replayed batch is detected by name and skipped. A batch
writes only changed rows; readers take the latest row per key (merge-on-read). To limit the number of directories
scanned, every 16th commit also compacts the last 16 into ``merged``, every 256th the last 256, and so on. The second
number in a commit's name is the number of commits it spans. Committed directories are never modified or deleted.

Files are sorted by the table's lookup column and written with small pages and a Parquet Bloom filter. A batch's
lookup keys are pushed down to the scan, so a small batch reads only a few pages regardless of history size.

A store supports one writer at a time and, like a streaming checkpoint, requires a file system with atomic renames.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.operators.frames import conform_to_schema, empty_frame
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import keep_last_by_key
from tallyhouse.session import concurrently
from tallyhouse.storage.files import HadoopFiles
from tallyhouse.storage.scratch import scratch_scope

# Maximum number of keys pushed down to a scan. Above this, only a lower bound is pushed down.
MAX_PUSHDOWN_KEYS = 500
PAGE_ROWS = 1024

# Parquet prunes pages by each value of an IN list up to this size, but only by the min and max of a longer list.
_MAX_IN_LIST_SIZE = 10
_DELETED_COLUMN = "_deleted"
_COMMIT_COLUMN = "_commit"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Rows are upserted by ``key``, or appended if the table has no key.

    Files are sorted by the ``searched_by`` lookup column, which defaults to the first key column.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    searched_by: str | None = None

    @property
    def sorted_by(self) -> str | None:
        return self.searched_by or next(iter(self.key), None)

    @property
    def stored_columns(self) -> str:
        return (
            f"{self.columns}, {_COMMIT_COLUMN} bigint, {_DELETED_COLUMN} boolean"
            if self.key
            else self.columns
        )


type Changes = Mapping[Table, DataFrame]


def with_deletions(rows: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Combine ``rows`` to upsert with tombstones for ``deleted_keys``. Their keys must not overlap."""
    return rows.unionByName(
        deleted_keys.withColumn(_DELETED_COLUMN, lit(True)), allowMissingColumns=True
    )


class Store:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[Table],
        merge_every: int = 16,
    ):
        if merge_every < 2:
            raise ValueError("a merge takes at least two commits")
        self.spark = spark
        self._path = path
        self._tables = tuple(tables)
        self._merge_every = merge_every
        self._files = HadoopFiles(spark)
        self._commits = self._files.names(f"{path}/batches")
        self._staged: str | None = None

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return [commit_name.split("-", 2)[2] for commit_name in self._commits]

    def apply(self, batch_name: str, compute_changes: Callable[[], Changes]) -> bool:
        """Commit the result of ``compute_changes`` and return True, or return False if the batch is already committed.

        Tables that it neither returns nor stages are unchanged. Any data it materializes is deleted afterwards.
        """
        if not re.fullmatch(r"[\w.-]+", batch_name):
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-' only: {batch_name!r}"
            )
        if batch_name in self.batches:
            return False
        commit_number, span = len(self._commits) + 1, 1
        while commit_number % (span * self._merge_every) == 0:
            span *= self._merge_every
        commit_name = f"{commit_number:08d}-{span}-{batch_name}"
        with scratch_scope(self.spark), self._files.staging(self._path) as staging_dir:
            self._staged = staging_dir
            try:
                changes = compute_changes()
            finally:
                self._staged = None

            def write_changes(table: Table) -> None:
                if table in changes:
                    _write_table(
                        table,
                        _with_commit_metadata(table, changes[table], commit_number),
                        staging_dir,
                    )
                else:
                    self._files.make_folder(f"{staging_dir}/{table.name}")
                if span > 1:
                    rows = self._load(
                        table, [*self._folders(after=commit_number - span), staging_dir]
                    )
                    _write_table(
                        table, _merge_rows(table, rows), f"{staging_dir}/merged"
                    )

            concurrently(self.spark, write_changes, self._tables)
            self._files.publish_folder(
                staging_dir, f"{self._path}/batches/{commit_name}"
            )
        self._commits.append(commit_name)
        return True

    def stage(self, table: Table, rows: DataFrame) -> DataFrame:
        """Eagerly write a table's new rows to the staging directory and read them back. Only valid within ``apply``.

        Later steps can reuse the rows without a scratch copy. They are committed atomically with the batch.
        """
        staging_dir = self._staging_folder()
        _write_table(
            table,
            _with_commit_metadata(table, rows, len(self._commits) + 1),
            staging_dir,
        )
        return conform_to_schema(self._load(table, [staging_dir]), table.columns)

    def read(
        self,
        table: Table,
        keys_df: DataFrame | None = None,
        where: Column | None = None,
        with_staged: bool = False,
    ) -> DataFrame:
        """Return a table's current rows, optionally semi-joined to the lookup keys in ``keys_df``.

        ``where`` is pushed down to the scan. If it matches one version of a row, it must match all later versions.
        ``with_staged`` includes the rows staged by the current batch, as if it were already committed.
        """
        folders = (
            [self._staging_folder(), *self._folders()]
            if with_staged
            else self._folders()
        )
        rows = self._load(table, folders)
        if where is not None:
            rows = rows.filter(where)
        if keys_df is not None and folders:
            if table.sorted_by in keys_df.columns:
                rows = rows.filter(_build_pushdown_filter(table.sorted_by, keys_df))
            rows = join_dimension(
                rows, keys_df, keys_df.columns, "left_semi", match_nulls=True
            )
        if not table.key:
            return rows
        if len(folders) > 1:
            rows = keep_last_by_key(rows, table.key, _COMMIT_COLUMN)
        return rows.filter(col(_DELETED_COLUMN).isNull()).drop(
            _COMMIT_COLUMN, _DELETED_COLUMN
        )

    def read_stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream of committed batches."""
        return self.spark.readStream.schema(table.columns).parquet(
            f"{self._path}/batches/*/{table.name}"
        )

    def merged(self, table: Table, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate new ``rows`` (one per key) with the stored rows for those keys, and return the rows to upsert."""
        if not self._commits:
            return rows
        combined = self.read(table, rows.select(*table.key)).unionByName(
            conform_to_schema(rows, table.columns)
        )
        return combined.groupBy(*table.key).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    def _staging_folder(self) -> str:
        if self._staged is None:
            raise RuntimeError("rows are staged only while a batch is being applied")
        return self._staged

    def _folders(self, after: int = 0) -> list[str]:
        """Return the fewest directories that cover all commits numbered above ``after``."""
        folders, commit_number = [], len(self._commits)
        while commit_number > after:
            commit_name = self._commits[commit_number - 1]
            span = int(commit_name.split("-")[1])
            folders.append(
                f"{self._path}/batches/{commit_name}" + ("/merged" if span > 1 else "")
            )
            commit_number -= span
        return folders

    def _load(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, table.stored_columns)
        return self.spark.read.schema(table.stored_columns).parquet(
            *[f"{folder}/{table.name}" for folder in folders]
        )


def _with_commit_metadata(
    table: Table, rows: DataFrame, commit_number: int
) -> DataFrame:
    is_deleted = col(_DELETED_COLUMN) if _DELETED_COLUMN in rows.columns else lit(None)
    return conform_to_schema(
        rows.withColumns(
            {_COMMIT_COLUMN: lit(commit_number), _DELETED_COLUMN: is_deleted}
        ),
        table.stored_columns,
    )


def _merge_rows(table: Table, rows: DataFrame) -> DataFrame:
    if table.key:
        rows = keep_last_by_key(rows, table.key, _COMMIT_COLUMN)
    if not table.sorted_by:
        return rows.hint("rebalance")
    return rows.repartitionByRange(table.sorted_by, xxhash64(*rows.columns))


def _write_table(table: Table, rows: DataFrame, folder: str) -> None:
    options = {}
    if table.sorted_by:
        rows = rows.sortWithinPartitions(table.sorted_by, *table.key)
        options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            f"parquet.bloom.filter.enabled#{table.sorted_by}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
    rows.write.options(**options).parquet(f"{folder}/{table.name}")


def _build_pushdown_filter(column_name: str, keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches at least every value of the column in ``keys_df``."""
    column = col(column_name)
    key_rows = (
        keys_df.select(column_name)
        .distinct()
        .orderBy(column_name)
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    )
    keys = [key for (key,) in key_rows if key is not None]
    predicate = (
        column >= keys[0]
        if len(key_rows) > MAX_PUSHDOWN_KEYS
        else _build_in_filter(column, keys)
    )
    return predicate if len(keys) == len(key_rows) else predicate | column.isNull()


def _build_in_filter(column: Column, keys: list) -> Column:
    if len(keys) <= _MAX_IN_LIST_SIZE:
        return column.isin(keys)
    return _build_in_filter(column, keys[: len(keys) // 2]) | _build_in_filter(
        column, keys[len(keys) // 2 :]
    )
