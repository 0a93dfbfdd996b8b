"""Find long repeated passages in a corpus using a word-level suffix tree.

The full tree is never materialized. Suffixes are partitioned by variable-length prefixes, extended until each
partition fits in memory, and each subtree is built independently from the top down, as in Mansour et al., "ERA:
Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011). This takes two passes:

1. Build the top of the tree (the crown), down to half the minimum repeat length, using a few bytes per suffix.
   Nearly all suffixes are leaves at that depth and are pruned. A node whose suffixes all have the same preceding
   word is dropped too, since any repeat below it is a suffix of a longer repeat.
2. Attach the text to the remaining suffixes and sort them. The longest common prefixes of adjacent suffixes are
   the subtree's internal nodes, and the sufficiently deep ones are the maximal repeats.

No prefix can partition a very frequent passage. Its suffixes are known to repeat, so they bypass the subtrees.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    to_list_array,
    explode_indices,
    merge_spans,
    mix64,
    sizes_to_offsets,
    run_offsets,
)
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
    SPACE_BYTE,
    VERBATIM,
    RollingHash,
    TokenizedTexts,
    split_batches,
    use_small_batches,
)
from orderloom.sources.scratch import materialize

# The high bits of a path identify the crown node within a bucket; the low bits hash the preceding word.
_SUFFIX_DTYPE = np.dtype(
    [("path", "<u8"), ("key", "<i8"), ("position", "<i4"), ("branches", "?")]
)
_PRECEDING_BITS = 36
_CANDIDATE_DTYPE = np.dtype([("key", "<i8"), ("position", "<i4"), ("branches", "?")])
_SAMPLES_SCHEMA = "size long, sample array<long>"
_SPANS_SCHEMA = "key long, starts array<long>, lengths array<long>"
_LEAVES_SCHEMA = "bucket int, suffix binary, key long, start long, depth long"
_REPEATS_SCHEMA = "key long, start long, length long"


def find_repeats(
    corpus: DataFrame, min_words: int, records_per_bucket: int
) -> DataFrame:
    """Return the ``key``, ``start`` and ``length`` (in words) of repeated passages of at least ``min_words``.

    The spans cover exactly the words in repeated windows of that length. If one repeat starts inside another,
    the outer repeat is returned as overlapping spans.
    """
    use_small_batches(corpus.sparkSession)
    texts = corpus.select("key", "text")
    suffix_stats = materialize(
        texts.mapInArrow(
            lambda batches: _count_and_sample_suffixes(
                batches, min_words, records_per_bucket
            ),
            _SAMPLES_SCHEMA,
        )
    )
    forest = _SuffixForest(min_words, plan_buckets(suffix_stats, records_per_bucket))

    def prune_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = _prune_unique_suffixes(unpack_records(batches, _SUFFIX_DTYPE))
        yield from pack_records([(candidates, forest.buckets.of(candidates["key"]))])

    def build_spans(packed: pa.Table) -> pa.Table:
        return forest.stretches(unpack_records(packed.to_batches(), _CANDIDATE_DTYPE))

    subtrees = texts.mapInArrow(
        lambda batches: pack_records(forest.all_suffixes(batches)), PACKED_SCHEMA
    ).groupBy("bucket")
    candidate_spans = (
        subtrees.applyInArrow(prune_bucket, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(build_spans, _SPANS_SCHEMA)
    )
    leaves = texts.join(
        materialize_and_clean_shuffles(candidate_spans), "key"
    ).mapInArrow(lambda batches: forest.deep_suffixes(batches), _LEAVES_SCHEMA)
    sorted_leaves = leaves.repartition("bucket").sortWithinPartitions("suffix")
    return materialize_and_clean_shuffles(
        sorted_leaves.mapInArrow(
            lambda batches: _find_repeats_in_leaves(batches, min_words), _REPEATS_SCHEMA
        )
    )


@dataclass(frozen=True)
class _SuffixForest:
    """A suffix tree partitioned into subtrees. ``buckets`` tracks the heavy prefixes that must be extended."""

    min_words: int
    buckets: BucketPlan

    @property
    def crown_depth(self) -> int:
        return (self.min_words + 1) // 2

    def all_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each suffix's hashed path through the crown and the bucket of its subtree."""
        heavy_prefixes = self.buckets.heavy_index()
        for docs in split_batches(batches):
            words = TokenizedTexts(docs["text"], VERBATIM)
            rolling_hash = RollingHash(words)
            starts = np.flatnonzero(words.remaining() >= self.crown_depth)
            keys = docs["key"].to_numpy()[words.rows[starts]]
            positions = words.positions[starts]
            prefixes, is_heavy = _shortest_prefixes(
                rolling_hash, starts, heavy_prefixes, self.crown_depth
            )
            preceding_hashes = (
                np.where(positions > 0, words.hashes[starts - 1], mix64(keys + 1))
                >> 64 - _PRECEDING_BITS
            )
            paths = (
                rolling_hash.of(starts, self.crown_depth) << _PRECEDING_BITS
                | preceding_hashes
            ) * ~is_heavy
            partition_keys = np.where(is_heavy, keys.view(np.uint64), prefixes)
            yield to_record_array(
                _SUFFIX_DTYPE, paths, keys, positions, is_heavy
            ), self.buckets.of(partition_keys)

    def stretches(self, candidates: np.ndarray) -> pa.Table:
        """Return the starts and lengths of each document's candidate spans for the second pass.

        A window can only repeat if every crown-depth n-gram inside it does. Each branching suffix covers the
        windows up to the next one, which avoids shuffling a word more often than necessary.
        """
        candidates = candidates[
            np.argsort(
                pd.factorize(candidates["key"].copy())[0] << 32 | candidates["position"]
            )
        ]
        keys = candidates["key"]
        positions = candidates["position"].astype(np.int64)
        run_sizes = np.diff(run_offsets(keys, positions - np.arange(len(positions))))
        run_ids, run_positions = explode_indices(run_sizes)
        windows = np.flatnonzero(
            run_sizes[run_ids] - run_positions > self.min_words - self.crown_depth
        )
        boundaries = np.flatnonzero(
            candidates["branches"][windows] | (run_positions[windows] == 0)
        )
        start_indices = windows[boundaries]
        lengths = np.diff(boundaries, append=len(windows)) + self.min_words - 1
        offsets = run_offsets(keys[start_indices])
        columns = [
            keys[start_indices][offsets[:-1]],
            to_list_array(offsets, positions[start_indices]),
            to_list_array(offsets, lengths),
        ]
        return pa.table(columns, ["key", "starts", "lengths"])

    def deep_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert candidate spans to leaves holding either their text or their known repeat length (``depth``)."""
        heavy_prefixes = self.buckets.heavy_index()
        for docs in split_batches(batches):
            words = TokenizedTexts(docs["text"], VERBATIM)
            rolling_hash = RollingHash(words)
            starts = (
                words.first[pc.list_parent_indices(docs["starts"])]
                + docs["starts"].flatten().to_numpy()
            )
            ends = starts + docs["lengths"].flatten().to_numpy()

            # A very frequent window is a known repeat and bypasses the tree; the rest of its span starts a word later.
            _, is_heavy = _shortest_prefixes(
                rolling_hash, starts, heavy_prefixes, self.min_words
            )
            heavy_starts = starts[is_heavy]
            is_long_enough = ends - (starts + is_heavy) >= self.min_words
            starts = (starts + is_heavy)[is_long_enough]
            ends = ends[is_long_enough]

            # Identical suffixes within a batch are known repeats, so deduplicate them before the shuffle.
            suffix_ids, suffixes = pd.factorize(_encode_word_spans(words, starts, ends))
            is_duplicate = np.bincount(suffix_ids)[suffix_ids] > 1
            distinct_starts = starts[np.unique(suffix_ids, return_index=True)[1]]
            known_starts = np.append(heavy_starts, starts[is_duplicate])
            known_ends = np.append(heavy_starts + self.min_words, ends[is_duplicate])
            order = np.argsort(known_starts)
            known_starts, known_ends = merge_spans(
                known_starts[order], known_ends[order]
            )

            leaf_starts = np.append(distinct_starts, known_starts)
            keys = docs["key"].to_numpy()[words.rows[leaf_starts]]
            prefixes, _ = _shortest_prefixes(
                rolling_hash, distinct_starts, heavy_prefixes, self.min_words
            )
            partition_keys = np.append(prefixes, keys[len(prefixes) :].view(np.uint64))
            yield pa.record_batch(
                {
                    "bucket": self.buckets.of(partition_keys).astype(np.int32),
                    "suffix": pa.array(
                        [*suffixes, *[b""] * len(known_starts)], pa.binary()
                    ),
                    "key": keys,
                    "start": words.positions[leaf_starts],
                    "depth": np.append(
                        np.zeros_like(distinct_starts), known_ends - known_starts
                    ),
                }
            )


def _count_and_sample_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, records_per_bucket: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's suffix count and, for a sample of suffixes, all prefix hashes up to ``min_words``."""
    for docs in split_batches(batches):
        words = TokenizedTexts(docs["text"], VERBATIM)
        sampled_starts = np.flatnonzero(
            is_sampled(
                docs["key"].to_numpy()[words.rows], words.positions, records_per_bucket
            )
        )
        sample_indices, depths = explode_indices(
            np.minimum(words.remaining()[sampled_starts], min_words)
        )
        prefixes = (
            RollingHash(words)
            .of(sampled_starts[sample_indices], depths + 1)
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "size": [len(words.rows)],
                "sample": to_list_array(np.array([0, len(prefixes)]), prefixes),
            }
        )


def _shortest_prefixes(
    rolling_hash: RollingHash,
    starts: np.ndarray,
    heavy_prefixes: pd.Index,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each suffix's shortest non-heavy prefix and a mask of those still heavy at ``max_depth``."""
    prefixes = np.zeros(len(starts), np.uint64)
    is_heavy = np.zeros(len(starts), bool)
    pending = np.arange(len(starts))
    for depth in range(1, max_depth + 1):
        prefixes[pending] = hashes = rolling_hash.of(starts[pending], depth)
        pending = pending[heavy_prefixes.get_indexer(hashes) >= 0]
    is_heavy[pending] = True
    return prefixes, is_heavy


def _prune_unique_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Keep the suffixes under internal nodes, setting ``branches`` where a node has several preceding words."""
    order = np.argsort(suffixes["path"].copy())
    paths = suffixes["path"][order]
    # After sorting, a node's suffixes are contiguous, with the min and max preceding-word hash at either end.
    node_offsets = run_offsets((paths >> _PRECEDING_BITS).astype(np.uint32)).astype(
        np.int32
    )
    sizes = np.diff(node_offsets)
    is_branching = np.logical_or.reduceat(
        suffixes["branches"][order], node_offsets[:-1]
    )
    repeated_nodes = np.flatnonzero(sizes > 1)
    is_branching[repeated_nodes] |= (
        paths[node_offsets[repeated_nodes]]
        != paths[node_offsets[repeated_nodes + 1] - 1]
    )
    is_internal = is_branching | (sizes > 1)
    indices = order[np.repeat(is_internal, sizes)]
    branch_flags = np.repeat(is_branching[is_internal], sizes[is_internal])
    return to_record_array(
        _CANDIDATE_DTYPE,
        suffixes["key"][indices],
        suffixes["position"][indices],
        branch_flags,
    )[np.argsort(indices)]


def _encode_word_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode word spans as bytes, with a single space after each word."""
    normalized = np.frombuffer(words.folded, np.uint8)
    keep_mask = normalized != SPACE_BYTE
    keep_mask[words.ends] = True
    text = normalized[keep_mask].tobytes()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    encoded = np.empty(len(starts), object)
    interned = {}
    spans = (
        text[start:end]
        for start, end in zip(offsets[starts].tolist(), offsets[ends].tolist())
    )
    encoded[:] = [interned.setdefault(span, span) for span in spans]
    return encoded


def _find_repeats_in_leaves(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted leaves and yield those whose known depth or common prefix with a neighbour reaches ``min_words``."""
    previous = b"", 0, 0
    for batch in batches:
        lengths = {}
        for suffix, key, start, depth in zip(
            *(column.to_pylist() for column in batch.columns[1:])
        ):
            prefix_length = _count_common_prefix_words(previous[0], suffix)
            lengths[previous[1:]] = max(prefix_length, lengths.get(previous[1:], 0))
            lengths[key, start] = max(
                prefix_length, depth, lengths.get((key, start), 0)
            )
            previous = suffix, key, start
        repeats = [
            (*location, length)
            for location, length in lengths.items()
            if length >= min_words
        ]
        yield pa.record_batch(
            list(np.array(repeats, np.int64).reshape(-1, 3).T.copy()),
            ["key", "start", "length"],
        )


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return left.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)
