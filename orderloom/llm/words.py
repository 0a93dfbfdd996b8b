"""Vectorized tokenization and word hashing for batches of text inside Spark tasks."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.arrays import explode_indices, mix64, sizes_to_offsets, slice_by_size

SPACE_BYTE = ord(" ")
# Tasks process this much text at a time, which keeps their arrays in the CPU cache.
_CHUNK_BYTES = 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROLLING_BASE = 0x9E3779B97F4A7C15
_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separator_pattern: bytes, lower: bool) -> bytes:
    table = bytes(range(256))
    return re.sub(separator_pattern, b" ", table.lower() if lower else table)


# Tokenization modes, as translation tables that map separators to spaces. Only ASCII bytes are separators.
VERBATIM = _build_translation_table(rb"\s", lower=False)
LOWER_CASE = _build_translation_table(rb"\s", lower=True)
ALPHANUMERIC = _build_translation_table(rb"[^a-z0-9\x80-\xff]", lower=True)
ALPHABETIC = _build_translation_table(rb"[^a-z\x80-\xff]", lower=True)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch. Null texts have no words.

    ``raw`` holds the UTF-8 texts at ``text_offsets``, each prefixed with a newline. Word ``i`` is
    ``folded[starts[i]:ends[i]]`` and belongs to text ``rows[i]``. Text ``r`` has ``counts[r]`` words,
    starting at index ``first[r]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.raw = b"\n".join([b"", *encoded, b" " * 8])
        self.folded = self.raw.translate(translation_table)
        self.text_offsets = sizes_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        in_word = np.frombuffer(self.folded, np.uint8) != SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)
        self.rows, self.positions = explode_indices(self.counts)
        self.hashes = hash_spans(self.folded, self.starts, self.ends)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.counts[self.rows] - self.positions

    def total(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum integer ``weights`` per text, or count entries per text if no weights are given."""
        return np.bincount(rows, weights, len(self.counts)).astype(np.int64)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that are in ``byte_values``."""
        mask = self.raw.translate(bytes(byte in byte_values for byte in range(256)))
        return np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(mask, bool)), self.text_offsets
            )
        )


class RollingHash:
    """Position-independent polynomial hashes of word spans, computed in constant time per span."""

    def __init__(self, words: TokenizedTexts):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(words.hashes), base, np.uint64))

        self._sums = np.append(
            np.uint64(0), np.cumsum(words.hashes * powers(_ROLLING_BASE))
        )
        self._shifts = powers(pow(_ROLLING_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the 64-bit hash of each span of ``lengths`` words beginning at ``starts``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )


def leading_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read ``sizes`` bytes (at most eight) at each start offset as a uint64. ``data`` must end in padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LEADING_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash over all bytes of each span, read in eight-byte blocks."""
    sizes = ends - starts
    hashes = leading_bytes(data, starts, sizes) + sizes.astype(np.uint64) * np.uint64(
        _ROLLING_BASE
    )
    long_spans = np.flatnonzero(sizes > 8)
    extra_block_counts = (sizes[long_spans] - 1) // 8
    span_indices, block_indices = explode_indices(extra_block_counts)
    block_starts = starts[long_spans][span_indices] + 8 * (block_indices + 1)
    block_hashes = mix64(
        leading_bytes(data, block_starts, ends[long_spans][span_indices] - block_starts)
        ^ mix64(block_indices + 1)
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, sizes_to_offsets(extra_block_counts)[:-1]
    )
    return mix64(hashes)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    Spark's default lets a batch of texts reach 64 MB, and both the JVM and Python hold several copies of it.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, limit):
            yield batch[row_slice]


def make_text_udf(
    batch_fn: Callable[[pa.Array], Mapping], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to batches of text and returns a struct of ``schema_ddl``."""
    use_small_batches(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_chunk(texts: pa.Array) -> pa.Array:
        results = batch_fn(texts)
        return pa.StructArray.from_arrays(
            [pa.array(results[f.name], f.type) for f in arrow_type],
            fields=list(arrow_type),
        )

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            process_chunk(batch["text"])
            for batch in split_batches([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, schema)
