"""A versioned warehouse of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table's data before writing, and handles one table at a time. Instead,
every write here goes to a new directory, and a numbered JSON commit file records which directories make
up each table, and which of their files have since been replaced::

    _commits/0000000002.json
    dim_customers/write-<id>/part-....parquet
    fct_orders/write-<id>/by_order_month=2024-05/part-....parquet

Readers use the latest commit file. They see all of a commit's changes or none, and a job that fails
partway leaves the committed tables unchanged. Nothing is ever deleted or modified in place.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources import files
from orderloom.sources.catalog import create_or_replace_view
from orderloom.sources.frames import create_empty_df
from orderloom.sources.parts import (
    FILE_NAME_SQL,
    MONTH_PARTITION_COLUMN,
    Part,
    apply_write_layout,
)
from orderloom.sources.scratch import create_scratch_folder

# Matches a data file's path relative to the warehouse root.
DATA_FILE_PATTERN = re.compile(r"[^/]+/write-[0-9a-f]{32}/.+")
# Once a level has this many parts, they are compacted into the next write at that level.
_PARTS_PER_LEVEL = 7


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed to the warehouse since this one opened it."""


class Warehouse:
    """One job's view of the warehouse: a committed snapshot plus the job's staged changes.

    Without a ``location``, the warehouse is temporary and is deleted when the application exits, which
    makes any job a dry run. ``version`` opens an earlier commit instead of the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else create_scratch_folder(spark)
        )
        version = self._latest_version() if version is None else version
        state = (
            json.loads(files.read_text(spark, self._commit_file(version)))
            if version
            else {}
        )
        self.version: int = state.get("version", 0)
        # Streaming jobs record their progress here, so that it is committed atomically with the data.
        self.progress: dict[str, int | str] = state.get("progress", {})
        self._tables: dict[str, dict] = state.get("tables", {})
        self._published: dict[str, list[str]] = state.get("published", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def changed_in(self, table: str) -> int:
        """Return the version of the commit that last changed a table."""
        return self._entry(table)["changed_in"]

    def parts(self, table: str) -> list[Part]:
        """Return the parts (data directories) that make up a table."""
        return [Part(**part) for part in self._entry(table)["parts"]]

    def read(self, table: str, only_files: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given data files."""
        if only_files is not None:
            return self._scan(table, only_files)
        return self._with_file(table, self.parts(table)).drop("_file")

    def files_holding(
        self, table: str, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> list[str]:
        """List the data files with at least one row that passes ``row_filter``, which can use the ``_file`` column."""
        if not self.parts(table):
            return []
        matched_df = row_filter(self._with_file(table, self.parts(table)))
        return sorted(
            DATA_FILE_PATTERN.search(row["_file"])[0]
            for row in matched_df.select("_file").distinct().collect()
        )

    def declare(self, table: str, schema: StructType) -> None:
        """Stage an empty table if it does not already exist."""
        if table not in self:
            self._stage(table, schema, [])

    def replace(self, table: str, df: DataFrame) -> None:
        """Stage a full overwrite of the table's data and schema with ``df``."""
        self._stage(
            table,
            df.drop(MONTH_PARTITION_COLUMN).schema,
            self._write(table, apply_write_layout(table, df, None), None),
        )

    def replace_split(
        self,
        directory: str,
        df: DataFrame,
        table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Stage overwrites of several tables in one pass over ``df``.

        ``table`` evaluates to each row's target table name, and ``columns_by_table`` lists the
        columns of each target table.
        """
        write_path = _generate_write_path(directory)
        df.withColumn("stored_as", table).write.parquet(
            f"{self.location}/{write_path}", partitionBy="stored_as"
        )
        for name, columns in columns_by_table.items():
            parts = self._as_parts(
                f"{write_path}/stored_as={name}", "*.parquet", len(columns), None
            )
            self._stage(
                name, StructType([df.schema[column] for column in columns]), parts
            )

    def append(
        self,
        table: str,
        df: DataFrame,
        sort_key: str | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Stage an append, creating the table if needed; see :meth:`rewrite`."""
        self.declare(table, df.schema)
        self.rewrite(table, [], df, sort_key, condense)

    def rewrite(
        self,
        table: str,
        stale_files: Collection[str],
        df: DataFrame,
        sort_key: str | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
        *,
        fold: bool = True,
    ) -> None:
        """Stage ``df``, sorted by ``sort_key``, as the replacement for a table's ``stale_files``.

        ``fold`` enables tiered compaction: every eighth write merges the previous seven, every 64th the last 64,
        and so on. The number of parts and of rewrites per row therefore grows only logarithmically with
        the number of writes. ``condense`` is applied during compaction and may drop superseded rows.
        """
        df = self.read(table, []).unionByName(df, allowMissingColumns=True)
        parts, parts_to_compact, level = (
            _retire_files(self.parts(table), stale_files),
            [],
            0 if fold else None,
        )
        while (
            fold
            and len(level_parts := [part for part in parts if part.level == level])
            >= _PARTS_PER_LEVEL
        ):
            parts, parts_to_compact, level = (
                [part for part in parts if part not in level_parts],
                parts_to_compact + level_parts,
                level + 1,
            )
        if parts_to_compact:
            df = df.unionByName(
                self._with_file(table, parts_to_compact).drop("_file"),
                allowMissingColumns=True,
            )
            df = (condense(df) if condense else df).hint("rebalance")
        self._stage(
            table,
            df.schema,
            parts + self._write(table, apply_write_layout(table, df, sort_key), level),
        )

    def publish(self, namespace: str, tables: Sequence[str]) -> None:
        """Maintain a catalog view of each given table in ``namespace``, starting with the next commit."""
        self._published[namespace] = [table for table in tables if self._entry(table)]

    def forget(self, table: str) -> None:
        """Stage the removal of a table from the metadata, if it exists. Its data files are not deleted."""
        self._tables.pop(table, None)

    def commit(self) -> None:
        """Commit all staged changes atomically, then refresh the published views."""
        contents = {
            "progress": self.progress,
            "tables": self._tables,
            "published": self._published,
        }
        state = {"version": self.version + 1, **contents}
        try:
            files.write_text_atomically(
                self.spark, self._commit_file(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} changed; run the job again"
            ) from error
        self.version += 1
        for namespace, tables in self._published.items():
            for table in tables:
                create_or_replace_view(
                    self.spark,
                    namespace,
                    table,
                    self.location,
                    self._schema(table),
                    self.parts(table),
                )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no directory listing is needed."""
        version, step = 0, 1
        while files.exists(self.spark, self._commit_file(step)):
            version, step = step, 2 * step
        while step := step // 2:
            version += step * files.exists(
                self.spark, self._commit_file(version + step)
            )
        return version

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}.json"

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"no table {table} in {self.location}")
        return self._tables[table]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def _scan(self, table: str, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self._schema(table))
        reader = self.spark.read.schema(self._schema(table)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[f"{self.location}/{path}" for path in paths])

    def _with_file(self, table: str, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts with a ``_file`` path column. Spark prunes retired files when planning the scan."""
        file_path = F.col("_metadata.file_path") if parts else F.lit("")
        df = self._scan(table, [part.path for part in parts]).withColumn(
            "_file", file_path
        )
        retired_files = [name for part in parts for name in part.retired]
        return (
            df.filter(~F.expr(FILE_NAME_SQL).isin(retired_files))
            if retired_files
            else df
        )

    def _stage(self, table: str, schema: StructType, parts: Sequence[Part]) -> None:
        entry = {
            "changed_in": self.version + 1,
            "schema": schema.jsonValue(),
            "parts": [asdict(p) for p in parts],
        }
        self._tables[table] = entry

    def _write(self, table: str, df: DataFrame, level: int | None) -> list[Part]:
        path = _generate_write_path(table)
        partition_columns = [
            name for name in df.columns if name == MONTH_PARTITION_COLUMN
        ]
        df.write.parquet(
            f"{self.location}/{path}", partitionBy=partition_columns or None
        )
        return self._as_parts(
            path,
            "*/" * len(partition_columns) + "*.parquet",
            len(df.columns) - len(partition_columns),
            level,
        )

    def _as_parts(
        self, path: str, pattern: str, column_count: int, level: int | None
    ) -> list[Part]:
        """Return a list with the part for a newly written directory, or an empty list if it has no files."""
        file_count = files.count_matches(
            self.spark, f"{self.location}/{path}/{pattern}"
        )
        return (
            [Part(path, f"{path}/{pattern}", file_count, column_count, level)]
            if file_count
            else []
        )


def _generate_write_path(table: str) -> str:
    return f"{table}/write-{uuid.uuid4().hex}"


def _retire_files(parts: Sequence[Part], stale_files: Collection[str]) -> list[Part]:
    """Return the parts with ``stale_files`` marked as retired, dropping parts with no active files left."""

    def mark_retired(part: Part) -> Part:
        newly_retired = [
            "/".join(file.split("/")[-2:])
            for file in stale_files
            if file.startswith(f"{part.path}/")
        ]
        return replace(part, retired=part.retired + newly_retired)

    return [part for part in map(mark_retired, parts) if len(part.retired) < part.files]
