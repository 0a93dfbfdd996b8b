"""Build a positional inverted index over a corpus and run phrase searches against it.

The index is partitioned by document: each row is a segment holding the sorted terms and posting lists for a few
megabytes of text. As a result, building it needs no shuffle, frequent words cause no task skew, and a stored
index can be reused for any number of searches.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    to_list_array,
    explode_indices,
    merge_spans,
    mix64,
    sizes_to_offsets,
    slice_by_size,
)
from orderloom.llm.corpus import assign_doc_keys
from orderloom.llm.words import (
    ALPHANUMERIC,
    RollingHash,
    TokenizedTexts,
    split_batches,
    use_small_batches,
)
from orderloom.sources.scratch import materialize, create_scratch_folder

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 4 << 20

# Rows are large, so Parquet must flush pages and row groups after only a few rows.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_WINDOWS_PER_BATCH = 50_000
_CANDIDATES_PER_BATCH = 500_000
_POSITION_MASK = (1 << 32) - 1


def build_index(
    docs: DataFrame, location: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every text, write the index to the new directory ``location``, and return it.

    Without a location, the index is stored for the lifetime of the application. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Null text has no words. Each row is a separate document,
    even if its ID is null or duplicated. Other columns are ignored.
    """
    return build_keyed_index(assign_doc_keys(docs), location, segment_bytes)


def build_keyed_index(
    corpus: DataFrame, location: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build an index for a corpus that already has document keys. See :func:`build_index`."""
    use_small_batches(corpus.sparkSession)
    document_type = f"struct<key long, doc_id {corpus.schema['doc_id'].dataType.simpleString()}, n_words long>"
    schema = f"documents array<{document_type}>, terms binary, counts binary, postings binary"
    segments = corpus.select("key", "doc_id", "text").mapInArrow(
        lambda batches: map(_build_segment, split_batches(batches, segment_bytes)),
        schema,
    )
    location = location or f"{create_scratch_folder(corpus.sparkSession)}/index"
    segments.write.options(**_PARQUET_OPTIONS).parquet(location)
    return corpus.sparkSession.read.schema(schema).parquet(location)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``key``, ``doc_id`` and ``n_words`` of every document in an index."""
    return index.select(F.inline("documents"))


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find occurrences of any ``window`` consecutive words of an item's ``text``. Shorter items must match in full.

    Returns the document ``key``, the ``item_id``, the word offsets ``start`` and ``end`` (exclusive), and whether
    the match is ``exact``. Overlapping matches of the same item are merged. ``slop`` also allows proximity matches,
    where each word is at most that far from its expected position relative to the window's first word.

    Items are broadcast in blocks of about ``block_bytes`` of text, and each block requires one scan of the index.
    Items without words match nothing, and duplicate windows with the same item ID are looked up only once.
    """
    distinct_items = materialize(items.select("item_id", "text").distinct())
    total_bytes = (
        distinct_items.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    blocks = (
        distinct_items.where(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    return reduce(
        DataFrame.union, [_search_block(index, block, window, slop) for block in blocks]
    )


def _build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment. Each posting is a segment-level word offset, which determines its document and position."""
    words = TokenizedTexts(docs["text"], ALPHANUMERIC)
    term_ids, terms = pd.factorize(words.hashes, sort=True)
    postings = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    documents = pa.StructArray.from_arrays(
        [docs["key"], docs["doc_id"], words.counts], ["key", "doc_id", "n_words"]
    )
    arrays = {
        "terms": terms.astype("<u8"),
        "counts": np.bincount(term_ids).astype("<u4"),
        "postings": postings,
    }
    columns = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.record_batch(
        {"documents": to_list_array(np.array([0, len(docs)]), documents), **columns}
    )


def _search_block(
    index: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    broadcast_items = index.sparkSession.sparkContext.broadcast(items.toArrow())

    def scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
        windows = _distinct_windows(
            TokenizedTexts(texts, ALPHANUMERIC),
            encoded_ids.indices.to_numpy().astype(np.int64),
            window,
        )
        for segment in (
            _Segment(batch, row) for batch in batches for row in range(len(batch))
        ):
            for item_indices, starts, ends, exact in segment.find(windows, slop):
                matched_ids = encoded_ids.dictionary.take(item_indices)
                yield segment.describe(
                    starts,
                    ends,
                    item_id=matched_ids,
                    exact=pa.repeat(exact, len(item_indices)),
                )

    item_id_type = items.schema["item_id"].dataType.simpleString()
    matches = materialize(
        index.mapInArrow(
            scan_segments,
            f"key long, start long, end long, item_id {item_id_type}, exact boolean",
        )
    )
    broadcast_items.destroy()
    return matches


class _Windows(NamedTuple):
    """Query windows: the items' word ``hashes``, plus each window's start offset, length and item index."""

    hashes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def _distinct_windows(
    words: TokenizedTexts, item_indices: np.ndarray, window: int
) -> _Windows:
    lengths = np.minimum(words.remaining(), window)
    starts = np.flatnonzero((lengths == window) | (words.positions == 0))
    lengths = lengths[starts]
    window_items = item_indices[words.rows[starts]]
    is_first_occurrence = ~pd.Index(
        RollingHash(words).of(starts, lengths) ^ mix64(window_items)
    ).duplicated()
    return _Windows(
        words.hashes,
        starts[is_first_occurrence],
        lengths[is_first_occurrence],
        window_items[is_first_occurrence],
    )


class _Segment:
    """One index row, deserialized for searching."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        def read_array(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(batch[name][row].as_py(), dtype)

        self.keys, _, n_words = batch["documents"][row].values.flatten()
        self.first = sizes_to_offsets(n_words.to_numpy())
        self.terms = read_array("terms", "<u8")
        self.counts = read_array("counts", "<u4").astype(np.int64)
        self.list_offsets = sizes_to_offsets(self.counts)
        # Pack term ID and position into one sort key, so a single binary search finds a position in a posting list.
        entries = np.repeat(np.arange(len(self.terms)) << 32, self.counts) | read_array(
            "postings", "<u4"
        )
        self.entries = np.concatenate([[-1 << 62], entries, [1 << 62]])

    def find(
        self, windows: _Windows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
        """Yield batches of matches as item indices, segment-level start and end offsets, and an exact-match flag."""
        if not len(self.terms):
            return
        hashes, window_starts, lengths, item_indices = windows
        term_ids = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        missing_cumsum = sizes_to_offsets(self.terms[term_ids] != hashes)
        candidate_windows = np.flatnonzero(
            missing_cumsum[window_starts + lengths] == missing_cumsum[window_starts]
        )
        for length in np.unique(lengths[candidate_windows]):
            length_group = candidate_windows[lengths[candidate_windows] == length]
            for window_batch in np.array_split(
                length_group, math.ceil(len(length_group) / _WINDOWS_PER_BATCH)
            ):
                phrases = term_ids[
                    window_starts[window_batch, None] + np.arange(length)
                ]
                for chunk in slice_by_size(
                    self.counts[phrases].min(axis=1) * (2 * slop + 1),
                    _CANDIDATES_PER_BATCH,
                ):
                    phrase_ids, starts, ends, is_inexact = self._intersect(
                        phrases[chunk], slop
                    )
                    for exact in np.unique(~is_inexact).tolist():
                        mask = is_inexact != exact
                        yield *_merge_spans_by_item(
                            item_indices[window_batch[chunk][phrase_ids[mask]]],
                            starts[mask],
                            ends[mask],
                        ), exact

    def describe(
        self, starts: np.ndarray, ends: np.ndarray, **columns: pa.Array
    ) -> pa.RecordBatch:
        """Convert segment-level spans to a batch of document keys and document-level offsets."""
        doc_indices = np.searchsorted(self.first, starts, side="right") - 1
        keys = self.keys.take(doc_indices)
        doc_starts = self.first[doc_indices]
        return pa.record_batch(
            {
                "key": keys,
                "start": starts - doc_starts,
                "end": ends - doc_starts,
                **columns,
            }
        )

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Intersect posting lists and return each match's phrase index, start, end and whether it is inexact.

        Candidate starts come from the posting list of the phrase's rarest term, shifted by that term's offset. The
        other terms filter the candidates from rarest to most frequent, so long posting lists are rarely probed.
        """
        frequency_order = np.argsort(self.counts[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        phrase_ids, posting_indices = explode_indices(self.counts[rarest_terms])
        starts = (
            self.entries[
                1 + self.list_offsets[rarest_terms][phrase_ids] + posting_indices
            ]
            & _POSITION_MASK
        ) - frequency_order[phrase_ids, 0]
        starts = np.clip(
            starts[:, None] + np.arange(-slop, slop + 1), 0, self.first[-1] - 1
        )
        candidates = pd.unique((phrase_ids[:, None] << 32 | starts).ravel())
        phrase_ids = candidates >> 32
        starts = candidates & _POSITION_MASK
        last_positions = (
            self.first[np.searchsorted(self.first, starts, side="right")] - 1
        )
        ends = starts
        is_inexact = np.zeros(len(starts), bool)
        for rank in range(phrases.shape[1]):
            offsets = frequency_order[phrase_ids, rank]
            lower_bounds = starts + np.maximum(offsets - slop, np.minimum(offsets, 1))
            upper_bounds = np.minimum(
                starts + offsets + slop * (offsets > 0), last_positions
            )
            positions, found = self._nearest(
                phrases[phrase_ids, offsets],
                starts + offsets,
                lower_bounds,
                upper_bounds,
            )
            ends = np.maximum(ends, positions + 1)[found]
            is_inexact = (is_inexact | (positions != starts + offsets))[found]
            phrase_ids = phrase_ids[found]
            starts = starts[found]
            last_positions = last_positions[found]
        return phrase_ids, starts, ends, is_inexact

    def _nearest(
        self,
        term_ids: np.ndarray,
        targets: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's in-bounds position nearest its target (the earlier on ties) and whether one exists."""
        term_prefixes = term_ids << 32
        next_indices = np.searchsorted(
            self.entries,
            term_prefixes + np.minimum(targets, upper_bounds),
            side="right",
        )
        left = self.entries[next_indices - 1] - term_prefixes
        right = self.entries[next_indices] - term_prefixes
        use_left = (left >= lower_bounds) & (
            (right > upper_bounds) | (targets - left <= right - targets)
        )
        return np.where(use_left, left, right), use_left | (right <= upper_bounds)


def _merge_spans_by_item(
    item_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.argsort(item_indices << 32 | starts)
    starts, ends = merge_spans(
        (item_indices << 32 | starts)[order], (item_indices << 32 | ends)[order]
    )
    return starts >> 32, starts & _POSITION_MASK, ends & _POSITION_MASK
