"""Upserts and deletes by key, with a cost that scales with the size of the change rather than the table."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderloom.operators.joins import fits_broadcast, lookup_join
from orderloom.operators.skew import KeySketch
from orderloom.sources.warehouse import Warehouse

_MAX_RANGES = 16


def build_key_range_filter(keys: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ``key`` value in ``keys`` and lets Parquet statistics skip most others.

    Uses up to 16 ranges, split at the widest gaps so an outlier ID cannot make one span the whole table.
    Ranges are built from log-scale buckets of width 0.001; all 64-bit IDs fit in under 90,000 buckets.
    """
    if not isinstance(keys.schema[key].dataType, IntegralType):
        return F.lit(True)
    buckets = (
        keys.groupBy(F.floor(1000 * F.asinh(key))).agg(F.min(key), F.max(key)).collect()
    )
    bounds = sorted((low, high) for _, low, high in buckets if low is not None)
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(bounds)})
    ranges = [
        F.col(key).between(bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(splits)
    ]
    return reduce(
        or_, ranges, F.isnull(key) if len(bounds) < len(buckets) else F.lit(False)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``. Data skipping relies on ``df`` being sorted by the first key column."""
    return lookup_join(
        df.filter(build_key_range_filter(keys, keys.columns[0])),
        keys,
        keys.columns,
        "left_semi",
    )


class KeyedRows:
    """Read, replace or delete the rows of a stored table that match ``keys``.

    ``keys`` must be unique and contain only the key columns; with ``null_safe``, null keys match too.
    File discovery scans only those columns, pruned by the first column's value ranges and by the
    ``only`` predicate on ``_file``. Reads and replacements share one hot key detection pass.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        keys: DataFrame,
        *,
        null_safe: bool = False,
        only: Column | str = "true"
    ):
        self._warehouse = warehouse
        self._table = table
        self._keys = keys
        self._null_safe = null_safe

        def find_matching_files(df: DataFrame) -> DataFrame:
            pruned = (
                df.filter(only)
                .filter(build_key_range_filter(keys, keys.columns[0]))
                .select(*keys.columns, "_file")
            )
            if fits_broadcast(keys):
                return lookup_join(
                    pruned, keys, keys.columns, "left_semi", null_safe=null_safe
                )
            # Paths are much longer than keys, so shuffle their hashes. A collision only rewrites one extra file.
            hashed = pruned.select(*keys.columns, F.xxhash64("_file").alias("_place"))
            matched = lookup_join(
                hashed, keys, keys.columns, "left_semi", null_safe=null_safe
            ).select("_place")
            files = (
                pruned.select("_file")
                .distinct()
                .withColumn("_place", F.xxhash64("_file"))
            )
            return files.join(matched.distinct(), "_place")

        self._files = warehouse.files_holding(table, find_matching_files)
        self._file_rows = warehouse.read(table, self._files)
        self._sketch = KeySketch(self._file_rows, keys.columns)

    def read(self) -> DataFrame:
        """Return the matching rows as of this object's creation, even after :meth:`replace_with`."""
        return self._join(self._file_rows, "left_semi")

    def replace_with(self, df: DataFrame, after: Sequence["Replacement"] = ()) -> None:
        """Stage a replacement of the matching rows with ``df``, rewriting only the affected files.

        Replacements in ``after`` must come from the same table snapshot. They are applied first, in the same write.
        """
        replacements = [*after, (self, df)]
        files = sorted(
            {file for keyed_rows, _ in replacements for file in keyed_rows._files}
        )
        merged = (
            self._file_rows
            if files == self._files
            else self._warehouse.read(self._table, files)
        )
        for keyed_rows, new_rows in replacements:
            merged = keyed_rows._join(merged, "left_anti").unionByName(
                new_rows, allowMissingColumns=True
            )
        self._warehouse.rewrite(self._table, files, merged, self._keys.columns[0])

    def delete(self) -> None:
        """Stage a deletion of the matching rows."""
        self.replace_with(self._file_rows.limit(0))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        options = {"null_safe": self._null_safe, "sized_by": self._sketch}
        return lookup_join(df, self._keys, self._keys.columns, how, **options)


# A pair of (existing rows, replacement rows).
Replacement = tuple[KeyedRows, DataFrame]


def upsert(warehouse: Warehouse, table: str, df: DataFrame, key: str) -> None:
    """Stage an upsert of ``df`` into ``table``. ``df`` must have one row per ``key``."""
    warehouse.declare(table, df.schema)
    KeyedRows(warehouse, table, df.select(key), null_safe=True).replace_with(df)
