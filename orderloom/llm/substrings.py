"""Exact substring deduplication: remove long repeated passages from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_list_array, merge_spans, sizes_to_offsets
from orderloom.llm.corpus import assign_doc_keys
from orderloom.llm.exchange import RECORDS_PER_BUCKET
from orderloom.llm.suffix_tree import find_repeats
from orderloom.llm.words import VERBATIM, TokenizedTexts, split_batches

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 35, bucket_records: int = RECORDS_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` for each input row.

    Words are split on ASCII whitespace. Any sequence of ``min_words`` words that occurs more than once, within or
    across documents, is removed everywhere, including its first occurrence. ``removed`` lists the spans as word
    offsets. Whitespace following a removed word is also removed; all other whitespace is preserved.

    Null text stays null and has no words. Each row is a separate document, so duplicate rows match each other
    regardless of ID. Other columns are ignored. ``bucket_records`` is the number of suffixes a task holds at once.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    corpus = assign_doc_keys(docs)
    repeats = find_repeats(corpus, min_words, bucket_records)
    # The collected list is bounded: at most two repeats per word in the document.
    repeats_by_doc = repeats.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("repeats")
    )
    docs_with_repeats = corpus.join(repeats_by_doc, "key", "left").select(
        "doc_id", "text", "repeats"
    )
    return docs_with_repeats.mapInArrow(
        _remove_repeated_spans,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_RESULT_SCHEMA}",
    )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        words = TokenizedTexts(docs["text"], VERBATIM)
        starts, lengths = (
            column.to_numpy() for column in docs["repeats"].flatten().flatten()
        )
        starts = starts + np.repeat(
            words.first[:-1], pc.list_value_length(docs["repeats"]).fill_null(0)
        )
        starts, ends = merge_spans(starts, starts + lengths)
        rows = words.rows[starts]

        parts_by_row, cursors = [[] for _ in range(len(docs))], (
            words.text_offsets[:-1] + 1
        ).tolist()
        next_word_starts = np.append(words.starts, len(words.raw))[ends]
        for row, start_byte, end_byte in zip(
            rows.tolist(), words.starts[starts].tolist(), next_word_starts.tolist()
        ):
            parts_by_row[row].append(words.raw[cursors[row] : start_byte])
            cursors[row] = end_byte
        texts = [
            b"".join([*parts, words.raw[cursor:end]])
            for parts, cursor, end in zip(parts_by_row, cursors, words.text_offsets[1:])
        ]
        null_mask = docs["text"].is_null().to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays(
            [starts - words.first[rows], ends - words.first[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text": pa.array(texts, pa.binary(), mask=null_mask).view(pa.string()),
                "n_words": words.counts,
                "n_removed": words.total(rows, ends - starts),
                "removed": to_list_array(sizes_to_offsets(words.total(rows)), spans),
            }
        )
