"""Build each document's set of word shingles, ordered by document frequency."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_list_array, mix64, sizes_to_offsets, run_offsets
from orderloom.llm.exchange import (
    PACKED_SCHEMA,
    BucketPlan,
    is_sampled,
    pack_records,
    plan_buckets,
    to_record_array,
    materialize_and_clean_shuffles,
    unpack_records,
)
from orderloom.llm.words import (
    LOWER_CASE,
    RollingHash,
    TokenizedTexts,
    split_batches,
    use_small_batches,
)
from orderloom.sources.scratch import materialize

_POSTING_DTYPE = np.dtype([("token", "<u8"), ("key", "<i8"), ("frequency", "<i4")])
_HEAVY_HITTER_FREQUENCY = 1 << 30
_SETS_SCHEMA = (
    "key long, size long, tokens array<long>, frequencies array<int>, digest binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard similarity threshold (``percent``) and words per shingle (``shingle_words``) for matching documents."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    def holds(self, overlap, size, other_size):
        """Check whether sets with these sizes and overlap meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def margin(self, overlap, size):
        """Return one set's contribution to the :meth:`holds` inequality.

        The two sets' margins must sum to at least 0, regardless of how the overlap is split between them.
        """
        return (100 + self.percent) * overlap - self.percent * size

    def least_overlap(self, size):
        """Return the minimum overlap a set of this size needs to match, which is also the minimum size of a match."""
        return -(-size * self.percent // 100)


def build_shingle_sets(
    corpus: DataFrame, similarity: SimilarityConfig, bucket_records: int
) -> tuple[DataFrame, DataFrame]:
    """Return every document's ``key`` and set ``size``, and the sets with enough shared shingles to match another.

    ``tokens`` holds the 64-bit hashes of shingles that also occur in other documents, rarest first, and
    ``frequencies`` holds their document frequencies. Unshared shingles cannot overlap, so they only count towards
    ``size``. A set whose shingles are all shared also gets a 128-bit ``digest``, used to detect identical sets.

    Heavy hitters (tokens too frequent to count in one task) get a frequency of 2**30 plus their rank, so tokens
    that distinguish two very large clusters still sort before the tokens those clusters share.
    """

    def shingle_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for docs in split_batches(batches):
            yield docs["key"].to_numpy(), *_distinct_shingles(
                TokenizedTexts(docs["text"], LOWER_CASE), similarity.shingle_words
            )

    def compute_doc_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, rows, tokens in shingle_batches(batches):
            sample_mask = is_sampled(keys[rows], tokens, bucket_records)
            sample = to_list_array(
                sizes_to_offsets(np.bincount(rows[sample_mask], minlength=len(keys))),
                tokens[sample_mask].view(np.int64),
            )
            sizes = np.bincount(rows, minlength=len(keys))
            key_hashes = (mix64(keys) >> 32).astype(np.int64)
            yield pa.record_batch(
                {"key": keys, "size": sizes, "sample": sample, "spread": key_hashes}
            )

    use_small_batches(corpus.sparkSession)
    texts = corpus.select("key", "text")
    doc_stats = materialize(
        texts.mapInArrow(
            compute_doc_stats, "key long, size long, sample array<long>, spread long"
        )
    )
    bucket_plan = plan_buckets(doc_stats, bucket_records)

    def emit_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        heavy_hitters = bucket_plan.heavy_index()
        for keys, rows, tokens in shingle_batches(batches):
            # Heavy hitters sort last in every set, in sample order, so their postings need not be co-located.
            ranks = heavy_hitters.get_indexer(tokens)
            is_heavy_hitter = ranks >= 0
            partition_keys = np.where(
                is_heavy_hitter, keys[rows].view(np.uint64), tokens
            )
            yield to_record_array(
                _POSTING_DTYPE,
                tokens,
                keys[rows],
                is_heavy_hitter * (_HEAVY_HITTER_FREQUENCY + ranks),
            ), bucket_plan.of(partition_keys)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shared_postings = _filter_shared_postings(
            unpack_records(batches, _POSTING_DTYPE)
        )
        yield from pack_records(
            [(shared_postings, bucket_plan.of(shared_postings["key"]))]
        )

    by_token = texts.mapInArrow(
        lambda batches: pack_records(emit_postings(batches)), PACKED_SCHEMA
    ).groupBy("bucket")
    by_document = by_token.applyInArrow(count_doc_frequencies, PACKED_SCHEMA).groupBy(
        "bucket"
    )
    shingle_sets = by_document.cogroup(
        _assign_buckets(doc_stats, bucket_plan).groupBy("bucket")
    ).applyInArrow(
        lambda packed, sizes: _assemble_sets(
            unpack_records(packed.to_batches(), _POSTING_DTYPE), sizes, similarity
        ),
        _SETS_SCHEMA,
    )
    return doc_stats.select("key", "size"), materialize_and_clean_shuffles(shingle_sets)


def _distinct_shingles(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, shingle hash) pairs. A text shorter than ``shingle_words`` forms one shingle."""
    lengths = np.minimum(words.remaining(), shingle_words)
    starts = np.flatnonzero((lengths == shingle_words) | (words.positions == 0))
    rows = words.rows[starts]
    tokens = RollingHash(words).of(starts, lengths[starts])
    is_first_occurrence = ~pd.Series(tokens ^ mix64(rows)).duplicated().to_numpy()
    return rows[is_first_occurrence], tokens[is_first_occurrence]


def _assign_buckets(doc_stats: DataFrame, bucket_plan: BucketPlan) -> DataFrame:
    """Return each document's key and set size, with the bucket that ``bucket_plan.of`` assigns to the key."""
    return doc_stats.select(
        F.shiftright(F.col("spread") * bucket_plan.count, 32)
        .cast("int")
        .alias("bucket"),
        "key",
        "size",
    )


def _filter_shared_postings(postings: np.ndarray) -> np.ndarray:
    order = np.argsort(postings["token"].copy())
    doc_counts = np.diff(run_offsets(postings["token"][order])).astype(np.int32)
    postings["frequency"][order] = np.maximum(
        postings["frequency"][order], np.repeat(doc_counts, doc_counts)
    )
    return postings[postings["frequency"] > 1]


def _assemble_sets(
    postings: np.ndarray, sizes: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    all_keys = sizes["key"].to_numpy()
    all_sizes = sizes["size"].to_numpy()
    doc_indices = pd.Index(all_keys).get_indexer(postings["key"].copy())
    is_candidate = (
        np.bincount(doc_indices, minlength=len(sizes))
        >= similarity.least_overlap(all_sizes)
    )[doc_indices]
    postings = postings[is_candidate]
    doc_indices = doc_indices[is_candidate]
    order = np.lexsort((postings["token"], postings["frequency"], doc_indices))
    tokens = postings["token"][order].view(np.int64)
    offsets = run_offsets(doc_indices[order])
    candidate_indices = doc_indices[order][offsets[:-1]]
    digests = [
        (
            blake2b(tokens[start:end], digest_size=16).digest()
            if end - start == size
            else None
        )
        for (start, end), size in zip(pairwise(offsets), all_sizes[candidate_indices])
    ]
    return pa.table(
        {
            "key": all_keys[candidate_indices],
            "size": all_sizes[candidate_indices],
            "tokens": to_list_array(offsets, tokens),
            "frequencies": to_list_array(offsets, postings["frequency"][order]),
            "digest": pa.array(digests, pa.binary()),
        }
    )
