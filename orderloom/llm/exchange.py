"""Packed binary shuffle for small per-word records.

Stored as individual Spark rows, these records would be several times the size of the corpus. Instead, each task
packs its records for a bucket into a single binary row, and buckets are sized to fit in memory.
"""

import math
import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import mix64, sizes_to_offsets, run_offsets
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

PACKED_SCHEMA = "bucket int, records binary"
RECORDS_PER_BUCKET = 1_000_000

_MAX_BUFFERED_RECORDS = 500_000
_TRANSPOSE_BATCH_RECORDS = 10_000
_SAMPLES_PER_BUCKET = 1_000
_MAX_HEAVY_HITTERS = 1 << 23
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settling = Counter()
_settling_lock = threading.Lock()


@dataclass(frozen=True)
class BucketPlan:
    """Bucket count for a shuffle, plus the heavy hitters: hashes too frequent to route to a single bucket."""

    count: int
    heavy: Broadcast

    def of(self, values: np.ndarray) -> np.ndarray:
        """Hash each integer to a bucket id."""
        return (mix64(values) >> 32) * np.uint64(self.count) >> 32

    def heavy_index(self) -> pd.Index:
        """Return a hash index of the heavy hitters. ``get_indexer`` gives their rank, rarest first, or -1 if absent."""
        return pd.Index(self.heavy.value)


def is_sampled(
    keys: np.ndarray, positions: np.ndarray, records_per_bucket: int
) -> np.ndarray:
    """Return a mask of the records sampled for bucket planning, based on document key and position."""
    return (
        mix64(mix64(keys) + positions.astype(np.uint64))
        % np.uint64(_sampling_step(records_per_bucket))
        == 0
    )


def plan_buckets(stats_df: DataFrame, records_per_bucket: int) -> BucketPlan:
    """Plan shuffle buckets from each document's record count (``size``) and sampled hashes (``sample``).

    A hash is a heavy hitter if it was sampled at least twice and would fill a quarter of a bucket. The threshold
    is raised if more than 2**23 hashes could qualify, capping the broadcast at 64 MB. The plan never affects results.
    """
    spark = stats_df.sparkSession
    n_records, n_samples = (
        total or 0
        for total in stats_df.agg(F.sum("size"), F.sum(F.size("sample"))).first()
    )
    n_buckets = max(
        get_shuffle_partitions(spark), math.ceil(n_records / records_per_bucket)
    )
    threshold = max(
        2,
        n_records / n_buckets / 4 / _sampling_step(records_per_bucket),
        n_samples / _MAX_HEAVY_HITTERS,
    )
    heavy_hitters_df = (
        stats_df.select(F.explode("sample").alias("hash"))
        .groupBy("hash")
        .count()
        .where(F.col("count") >= threshold)
    )
    ranked = heavy_hitters_df.toArrow().sort_by(
        [("count", "ascending"), ("hash", "ascending")]
    )
    return BucketPlan(
        n_buckets,
        spark.sparkContext.broadcast(ranked["hash"].to_numpy().astype(np.uint64)),
    )


def to_record_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine columns into a structured array of the given dtype."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack_records(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Serialize (records, bucket ids) pairs into Arrow batches matching :data:`PACKED_SCHEMA`."""
    record_buffer = bytearray()
    bucket_buffer = bytearray()
    for records, bucket_ids in chunks:
        record_buffer += records.view(np.uint8).data
        bucket_buffer += bucket_ids.astype(np.int32).data
        if len(record_buffer) >= _MAX_BUFFERED_RECORDS * records.itemsize:
            yield _flush_buffers(record_buffer, bucket_buffer)
    if record_buffer:
        yield _flush_buffers(record_buffer, bucket_buffer)


def unpack_records(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """Deserialize Arrow batches matching :data:`PACKED_SCHEMA` into a single array of records."""
    buffer = bytearray()
    sizes = [np.zeros(0, np.int64)]
    for blocks in (
        batch["records"].cast(pa.large_binary()) for batch in batches if len(batch)
    ):
        _, offsets, data = blocks.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            blocks.offset : blocks.offset + len(blocks) + 1
        ]
        buffer += memoryview(data)[offsets[0] : offsets[-1]]
        sizes.append(np.diff(offsets) // dtype.itemsize)
    records = np.frombuffer(buffer, f"V{dtype.itemsize}")
    _transpose(records, sizes_to_offsets(np.concatenate(sizes)), (dtype.itemsize, -1))
    return records.view(dtype)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its shuffle files.

    Spark would otherwise keep those files until garbage collection triggers their cleanup.
    """
    spark = df.sparkSession
    with _settling_lock:
        manages_conf = (
            _settling[spark] > 0 or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        _settling[spark] += manages_conf
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        with _settling_lock:
            _settling[spark] -= manages_conf
            if manages_conf and not _settling[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _sampling_step(records_per_bucket: int) -> int:
    return max(1, records_per_bucket // _SAMPLES_PER_BUCKET)


def _flush_buffers(
    record_buffer: bytearray, bucket_buffer: bytearray
) -> pa.RecordBatch:
    """Pack the buffered records into a batch, clearing the buffers before Spark copies the data."""
    bucket_ids = np.frombuffer(bucket_buffer, np.int32).copy()
    batch = _pack_by_bucket(
        np.frombuffer(record_buffer, f"V{len(record_buffer) // len(bucket_ids)}"),
        bucket_ids,
    )
    record_buffer.clear()
    bucket_buffer.clear()
    return batch


def _pack_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    offsets = run_offsets(bucket_ids[order])
    payload = records[order]
    # Group bytes by position (byte stream split) so the high bytes of ids and counts compress well.
    _transpose(payload, offsets, (-1, records.itemsize))
    buffers = [
        None,
        pa.py_buffer((offsets * records.itemsize).astype(np.int32)),
        pa.py_buffer(payload.view(np.uint8)),
    ]
    blocks = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]], "records": blocks}
    )


def _transpose(
    records: np.ndarray, offsets: np.ndarray, shape: tuple[int, int]
) -> None:
    """View each packed block's bytes as a matrix of ``shape`` and transpose it in place.

    A very large corpus has so many buckets that blocks are tiny, so equal-sized blocks are transposed in batches.
    """
    sizes = np.diff(offsets)
    for size in pd.unique(sizes).tolist():
        starts = offsets[:-1][sizes == size]
        batch_size = math.ceil(_TRANSPOSE_BATCH_RECORDS / size)
        for batch_start in range(0, len(starts), batch_size):
            indices = starts[batch_start : batch_start + batch_size, None] + np.arange(
                size
            )
            transposed = (
                records[indices]
                .view(np.uint8)
                .reshape(len(indices), *shape)
                .transpose(0, 2, 1)
            )
            records[indices.ravel()] = transposed.ravel().view(records.dtype)
