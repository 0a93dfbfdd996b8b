"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples from their standards."""

import random
import re
from hashlib import sha256

import pytest

from orderloom.llm.jobs import personal_data_report
from orderloom.llm.pii import detect_pii, mask_pii, passes_luhn, passes_mod97
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_doc_id,
    make_documents_df,
    make_documents_table,
    read_rows,
    write_tables,
)


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn_check(number):
    weighted_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(number))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
        and passes_luhn_check(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
    ),
}
MASKING_CASES = {
    "😀 write to a.b@example.org.": "😀 write to [EMAIL].",
    "pay DE89370400440532013000 or GB82 WEST 1234 5698 7654 32": "pay [IBAN] or [IBAN]",
    "ES91 2100 0418 4502 0005 1332 100 EUR": "[IBAN] 100 EUR",
    "BE68 5390 0754 7034 BE68 5390 0754 7034": "[IBAN] [IBAN]",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "[IBAN]",
    "DE89-3704-0044-0532-0130-00, NL91\xa0ABNA\xa00417\xa01643\xa000": "[IBAN], [IBAN]",
    "Konto de89 3704 0044 0532 0130 00": "Konto [IBAN]",
    "commit be68539007547034": None,
    "not DE89370400440532013001, nor 4111111111111112, nor 1.2.3.256": None,
    "+1 (202) 555-0143 4111111111111111": "[PHONE] [CARD]",
    "amex 3782 822463 10005 from 2001:db8::1 at 12:30:45": "amex [CARD] from [IP] at 12:30:45",
    "my SSN is 078-05-1120": "my SSN is [SSN]",
    "part 078-05-1120": None,
    "call 202-555-0143": "call [PHONE]",
    "scores 202-555-0143": None,
    "tracking 378282246310005": None,
    "version 10.0.0.1": "version [IP]",
    "4111111111111111@example.org": "[EMAIL]",
}


def find_reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_rules(spark, shop, tmp_path):
    rng = random.Random(2)
    fragments = [
        "4111111111111111",
        "4111 1111-1111 1111",
        "1.2.3.4",
        "000255.",
        "256",
        "a@b.c",
        "+4",
        "555",
    ]
    fragments += "@.-_ (é😀\n07"
    texts = [
        *EDGE_CASE_TEXTS,
        *MASKING_CASES,
        *("".join(rng.choices(fragments, k=12)) for _ in range(3000)),
    ]
    texts += [row["text"] for row in read_rows(shop)]
    rows = collect_by_doc_id(
        personal_data_report(
            spark, write_tables(tmp_path, documents=make_documents_table(texts))
        )
    )
    for doc_id, text in enumerate(texts):
        row, expected = rows[doc_id], find_reference_spans(text)
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest(), text
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_masking_depends_on_checksums_and_context(spark):
    rows = collect_by_doc_id(mask_pii(make_documents_df(spark, list(MASKING_CASES))))
    assert [rows[i].text for i in range(len(MASKING_CASES))] == [
        masked or text for text, masked in MASKING_CASES.items()
    ]


def test_context_words_adjust_span_score(spark):
    texts = [f"{word} 4111111111111111" for word in ("Visa", "hello", "serial")]
    rows = collect_by_doc_id(detect_pii(make_documents_df(spark, texts)))
    assert [[span.score for span in rows[i].spans] for i in range(3)] == [
        [1.0],
        [0.8],
        [0.5],
    ]


def test_very_long_runs_are_fully_scanned_in_linear_time(spark):
    texts = [
        filler * 1_000_000 + " x@y.zz 1.2.3.4" for filler in ("a", "1", "9 ", "a.")
    ] + ["0" * 9000 + "1.2.3.4 x@y.zz"]
    for row in detect_pii(make_documents_df(spark, texts)).collect():
        assert [span.kind for span in row.spans] == ["email", "ip"]


def test_masking_preserves_rows_and_columns(spark):
    docs = make_documents_df(spark, ["a@b.cc", "a@b.cc", None, ""], ids=[1, 1, None, 2])
    masked_df = mask_pii(docs)
    assert masked_df.columns == docs.columns
    assert collect_multiset(masked_df, "doc_id", "text") == {
        (1, "[EMAIL]"): 2,
        (None, None): 1,
        (2, ""): 1,
    }
    assert detect_pii(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "check, valid", [(passes_luhn, "79927398713"), (passes_mod97, "NL91ABNA0417164300")]
)
def test_checksum_rejects_incorrect_last_digit(check, valid):
    assert [digit for digit in "0123456789" if check(valid[:-1] + digit)] == [valid[-1]]
