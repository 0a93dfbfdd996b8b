"""Detect and mask personally identifiable information (PII).

A regex finds candidate spans, a checksum or range check validates them, and context words raise or lower their
scores. Each text is scanned independently in linear time, so no shuffle is needed.
"""

import ipaddress
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.words import make_text_udf

MIN_SCORE = 0.5
_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, score double, base boolean>>"
)
_CONTEXT_CHARS = 48
_CONTEXT_WEIGHT = 0.3

# Context words that raise a span's score for each PII kind, in English, German, French and Spanish.
_POSITIVE_CONTEXT_WORDS = {
    "email": {"email", "mail", "contact", "kontakt", "courriel", "correo"},
    "ip": {"ip", "ipv4", "ipv6", "address", "host", "client", "adresse", "dirección"},
    "card": {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "call",
        "mobile",
        "tel",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    },
    "iban": {"iban", "account", "bank", "konto", "compte", "banque", "cuenta", "banco"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
}
# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = {
    "isbn",
    "sku",
    "serial",
    "tracking",
    "invoice",
    "version",
    "build",
    "barcode",
    "timestamp",
}
# Country codes grouped by IBAN length, per ISO 13616.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The country-specific length determines where an IBAN ends, regardless of grouping or trailing text.
_COUNTRY_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[ \xa0\u202f-]?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    ``hint`` is an RE2 prefilter that must match part of every match; texts without it are skipped. Matches of
    ``pattern`` that pass the ``confirms`` validator get ``score`` as their initial score. Spans from a ``base``
    recognizer bypass the score threshold.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    base: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost, non-overlapping match that passes validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                context = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
                context_words = set(regex.findall(r"\w+", context.lower()))
                context_score = bool(
                    context_words & _POSITIVE_CONTEXT_WORDS.get(self.kind, set())
                ) - bool(context_words & _NEGATIVE_CONTEXT_WORDS)
                score = min(max(self.score + _CONTEXT_WEIGHT * context_score, 0.0), 1.0)
                yield Span(self.kind, start, end, round(score, 2), self.base)


def passes_luhn(number: str) -> bool:
    """Validate a payment card number with the Luhn checksum, ignoring non-digit characters."""
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate an IBAN with the ISO 7064 mod-97 checksum, ignoring separators."""
    normalized = regex.sub("[^A-Za-z0-9]", "", iban)
    return (
        15 <= len(normalized) <= 34
        and int("".join(str(int(c, 36)) for c in normalized[4:] + normalized[:4])) % 97
        == 1
    )


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _is_long_card(number: str) -> bool:
    return 16 <= len(_extract_digits(number)) <= 19 and passes_luhn(number)


def _is_phone(number: str) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15


def _is_ipv4(address: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in address.split("."))
    )


def _is_ipv6(address: str) -> bool:
    try:
        return not ipaddress.IPv6Address(address).is_reserved
    except ValueError:
        return False


def _is_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# (*SKIP) avoids retrying inside a failed run, where the match would fail again. The later card and phone patterns
# catch shorter formats, and values that the greedy patterns merge with an adjacent number.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        base=True,
    ),
    Recognizer(
        "card",
        "[0-9]([ -]?[0-9]){15}",
        "[0-9](?:[ -]?[0-9])++",
        _is_long_card,
        0.8,
        base=True,
    ),
    Recognizer(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, base=True
    ),
    Recognizer(
        "ip",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b",
        _is_ipv6,
        0.6,
    ),
    Recognizer(
        "card", "[0-9]{15}", r"\b(?:[2-6][0-9]{15}|3[47][0-9]{13})\b", passes_luhn, 0.6
    ),
    Recognizer(
        "card",
        "[0-9]{4}[ -][0-9]{4}",
        r"\b[2-6][0-9]{3}([ -])(?:[0-9]{4}\1){2}[0-9]{4}\b",
        passes_luhn,
        0.6,
    ),
    Recognizer(
        "card",
        "[ -][0-9]{6}[ -]",
        r"\b3[0-9]{3}([ -])[0-9]{6}\1[0-9]{4,5}\b",
        passes_luhn,
        0.6,
    ),
    Recognizer("card", "[0-9]{13}", r"\b[0-9]{13,19}\b", passes_luhn, 0.3),
    Recognizer(
        "phone",
        r"\([0-9]{3}\)",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        _is_phone,
        0.6,
    ),
    Recognizer(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"\b[2-9][0-9]{2}([ .-])[0-9]{3}\1[0-9]{4}\b",
        _is_phone,
        0.3,
    ),
    Recognizer(
        "phone",
        "0[1-9][ ./-]?[0-9]",
        r"\b0[1-9](?:[ ./-]?[0-9]){7,11}\b",
        _is_phone,
        0.3,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        rf"\b(?=..[0-9])(?:{_COUNTRY_IBAN_PATTERN})\b",
        passes_mod97,
        0.9,
    ),
    Recognizer(
        "iban",
        r"\b[a-z]{2}[0-9]{2}",
        rf"(?ai)\b(?=..[0-9])(?:{_COUNTRY_IBAN_PATTERN})\b",
        passes_mod97,
        0.3,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\b",
        passes_mod97,
        0.9,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2} ",
        r"\b[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?\b",
        passes_mod97,
        0.9,
    ),
    Recognizer(
        "ssn", "-[0-9]{2}-[0-9]{4}", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", _is_ssn, 0.3
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, with spans sorted by kind (in recognizer order), then start.

    Non-``base`` spans must score at least ``min_score`` and are dropped if they overlap an earlier recognizer's
    span of the same kind. Null or empty text has no spans. IDs, duplicate rows and other columns do not affect
    detection.
    """
    spans_col = _apply_recognizers(
        lambda _, spans: spans, _SPANS_SCHEMA, min_score, recognizers
    )
    return docs.select("doc_id", spans_col.alias("spans"))


def mask_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    return docs.withColumn(
        "text", _apply_recognizers(_mask_spans, "text string", min_score, recognizers)
    )


def _apply_recognizers(
    result_fn: Callable,
    field_ddl: str,
    min_score: float,
    recognizers: Sequence[Recognizer],
) -> Column:
    """Build a column that computes ``result_fn(text, spans)``, with the name and type given by ``field_ddl``."""
    field_name = field_ddl.split()[0]
    kinds = [recognizer.kind for recognizer in recognizers]

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        hint_masks = [
            pc.match_substring_regex(texts, recognizer.hint).to_pylist()
            for recognizer in recognizers
        ]
        results = []
        for text, *hint_matches in zip(texts.to_pylist(), *hint_masks):
            spans = {kind: [] for kind in kinds}
            for recognizer in (
                recognizer
                for recognizer, has_hint in zip(recognizers, hint_matches)
                if has_hint
            ):
                _add_non_overlapping_spans(
                    spans[recognizer.kind],
                    [
                        s
                        for s in recognizer.spans(text)
                        if s.base or s.score >= min_score
                    ],
                )
            results.append(
                result_fn(
                    text, [span for kind_spans in spans.values() for span in kind_spans]
                )
            )
        return {field_name: results}

    return make_text_udf(scan_batch, field_ddl)(F.make_valid_utf8("text"))[field_name]


def _add_non_overlapping_spans(existing: list[Span], candidates: list[Span]) -> None:
    """Add candidates that overlap no span in ``existing``, a sorted list of disjoint spans of one kind."""

    def overlaps(span: Span) -> bool:
        idx = bisect_left(existing, span.end, key=lambda other: other.start)
        return idx > 0 and existing[idx - 1].end > span.start

    existing.extend([span for span in candidates if not overlaps(span)])
    existing.sort()


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text
