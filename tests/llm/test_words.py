import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.exchange import pack_records, to_record_array, unpack_records
from orderloom.llm.words import (
    ALPHANUMERIC,
    VERBATIM,
    RollingHash,
    TokenizedTexts,
    split_batches,
)
from tests.llm.corpora import lower_ascii, tokenize

TEXTS = st.lists(
    st.none() | st.text("aAbé😀\x00_9 \t\n\x0b\x1c\u00a0", max_size=60), max_size=6
)


def decode_words(tokenized, row_index):
    word_slice = slice(tokenized.first[row_index], tokenized.first[row_index + 1])
    return [
        tokenized.folded[start:end].decode()
        for start, end in zip(tokenized.starts[word_slice], tokenized.ends[word_slice])
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_reference_patterns(texts):
    verbatim, alphanumeric = (
        TokenizedTexts(pa.array(texts, pa.string()), normalization)
        for normalization in (VERBATIM, ALPHANUMERIC)
    )
    for row_index, text in enumerate(texts):
        assert decode_words(verbatim, row_index) == tokenize(text)
        assert decode_words(alphanumeric, row_index) == re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)
        )


def test_word_hash_depends_on_every_byte():
    variants = {
        "x" * prefix_len + char + "x" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(30)
        for char in "xy\0"
    }
    tokenized = TokenizedTexts(pa.array([" ".join([*variants, *variants])]), VERBATIM)
    assert len(set(tokenized.hashes)) == len(variants)


def test_rolling_hash_depends_only_on_words_and_their_order():
    hashes = RollingHash(TokenizedTexts(pa.array(["a b a b", "b  a\nb"]), VERBATIM)).of(
        np.array([0, 1, 2, 4, 5]), 2
    )
    assert hashes[0] == hashes[2] == hashes[4] != hashes[1] == hashes[3]


def test_split_batches_preserves_rows_and_order():
    texts = ["x" * 50, None, "", "y" * 5, "z" * 7, "w"]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], limit=10)
    ]
    assert len(batches) > 1 and sum(batches, []) == texts


def test_packed_records_round_trip_per_bucket():
    dtype = np.dtype([("hash", "<u8"), ("key", "<i8"), ("flag", "?")])
    keys = np.arange(-500, 500)
    records = to_record_array(
        dtype, keys.astype(np.uint64) * np.uint64(2**55 + 1), keys, keys % 2 == 0
    )
    (packed_batch,) = pack_records(
        [(records[:300], keys[:300] % 7), (records[300:], keys[300:] % 7)]
    )
    for row_index, bucket in enumerate(packed_batch["bucket"].to_pylist()):
        assert (
            unpack_records([packed_batch[row_index : row_index + 1]], dtype).tolist()
            == records[keys % 7 == bucket].tolist()
        )


@pytest.mark.parametrize("n_buckets", [1, 300, 20_000, 16_000_000])
def test_records_pack_as_byte_planes_and_unpack_in_order_for_any_bucket_size(n_buckets):
    dtype = np.dtype([("hash", "<u8"), ("flag", "?")])
    rng = np.random.default_rng(n_buckets)
    records = to_record_array(
        dtype, rng.integers(2**63, size=40_000), rng.integers(2, size=40_000)
    )
    buckets = rng.integers(n_buckets, size=len(records))
    (packed_batch,) = pack_records([(records, buckets)])
    first_bucket_bytes = records[buckets == buckets.min()].tobytes()
    assert packed_batch["records"][0].as_py() == b"".join(
        first_bucket_bytes[offset :: dtype.itemsize] for offset in range(dtype.itemsize)
    )
    unpacked = unpack_records(
        [packed_batch[:7], packed_batch[:0], packed_batch[7:]], dtype
    )
    assert unpacked.tolist() == records[np.argsort(buckets, kind="stable")].tolist()
    assert not len(unpack_records([], dtype))
