"""Quality filters based on repetition within a document.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.1.1. Each text is evaluated
independently, so no shuffle is needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import merge_spans, mix64, sizes_to_offsets
from orderloom.llm.words import (
    VERBATIM,
    RollingHash,
    TokenizedTexts,
    hash_spans,
    make_text_udf,
)

SYMBOLS = b"#*$%&|<>"
NGRAM_LENGTHS = (2, 3, 5, 7, 10)
COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
RATIO_METRICS = (
    "dup_line_share",
    "top_2gram_share",
    *(f"dup_{n}gram_share" for n in NGRAM_LENGTHS),
)

# These thresholds allow a header repeated in the footer, but reject text that repeats continuously.
_MAX_RATIOS = {
    "dup_line_share": 0.3,
    "top_2gram_share": 0.3,
    "dup_3gram_share": 0.6,
    "dup_5gram_share": 0.55,
    "dup_7gram_share": 0.5,
    "dup_10gram_share": 0.45,
}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. ``max_shares`` accepts any metric in :data:`RATIO_METRICS`."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_shares: Mapping[str, float] = field(default_factory=_MAX_RATIOS.copy)


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, the repetition metrics, ``base_failed``, ``kept`` and ``broken_rules`` for each input row.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts lines with
    at least one word, ``n_dup_lines`` counts duplicates of an earlier line, and ``n_repeat_words`` counts words in
    repeated trigrams. The ratio metrics are the fractions of ``word_chars`` in duplicate lines, in the repeated
    bigram that covers the most characters, and in any occurrence of a repeated n-gram.

    ``base_failed`` flags text that is too short or mostly repeated words; ``kept`` flags text that passes all rules.
    Null or empty text gets 0 for every metric and counts as too short. IDs, duplicate rows and other columns do not
    affect the metrics.
    """
    metrics_df = docs.select("doc_id", _repetition_metrics("text").alias("measures"))
    evaluated_df = metrics_df.select(
        "doc_id",
        "measures.*",
        _violated_rules(F.col("measures"), rules).alias("broken_rules"),
    )
    return evaluated_df.select(
        "doc_id",
        *COUNT_METRICS[:-1],
        F.arrays_overlap("broken_rules", F.lit(["n_words", "n_repeat_words"])).alias(
            "base_failed"
        ),
        (F.size("broken_rules") == 0).alias("kept"),
        "broken_rules",
        COUNT_METRICS[-1],
        *RATIO_METRICS,
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_repetition` marks as ``kept``, with all columns unchanged."""
    return docs.where(F.size(_violated_rules(_repetition_metrics("text"), rules)) == 0)


def measure_repetition(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute :data:`COUNT_METRICS` and :data:`RATIO_METRICS` for each text."""
    char_offsets = sizes_to_offsets(_count_code_points(words))
    word_chars = np.diff(char_offsets[words.first])

    def compute_char_ratio(
        span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        return words.total(
            words.rows[span_starts], char_offsets[span_ends] - char_offsets[span_starts]
        ) / np.maximum(word_chars, 1)

    line_starts, line_ends, is_duplicate = _find_lines(words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_lines": words.total(words.rows[line_starts]),
        "n_dup_lines": words.total(words.rows[line_starts[is_duplicate]]),
        "dup_line_share": compute_char_ratio(
            line_starts[is_duplicate], line_ends[is_duplicate]
        ),
    }
    rolling_hash = RollingHash(words)
    remaining = words.remaining()
    row_salts = mix64(words.rows)
    starts = np.arange(len(words.rows))
    for n in NGRAM_LENGTHS:
        # An n-gram can only repeat if its prefix does, so each iteration hashes fewer positions.
        starts = starts[remaining[starts] >= n]
        ngram_ids, _ = pd.factorize(rolling_hash.of(starts, n) ^ row_salts[starts])
        occurrences = np.bincount(ngram_ids)[ngram_ids]
        starts = starts[occurrences > 1]
        occurrences = occurrences[occurrences > 1]
        span_starts, span_ends = merge_spans(starts, starts + n)
        metrics[f"dup_{n}gram_share"] = compute_char_ratio(span_starts, span_ends)
        if n == 2:
            top_bigram_chars = np.zeros_like(word_chars)
            np.maximum.at(
                top_bigram_chars,
                words.rows[starts],
                occurrences * (char_offsets[starts + n] - char_offsets[starts]),
            )
            metrics["top_2gram_share"] = np.minimum(
                top_bigram_chars / np.maximum(word_chars, 1), 1
            )
        if n == 3:
            metrics["n_repeat_words"] = words.total(
                words.rows[span_starts], span_ends - span_starts
            )
    return metrics


def _repetition_metrics(text_col: str) -> Column:
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_METRICS),
            *(f"{name} double" for name in RATIO_METRICS),
        ]
    )
    return make_text_udf(
        lambda texts: measure_repetition(TokenizedTexts(texts, VERBATIM)), schema
    )(text_col)


def _violated_rules(metrics: Column, rules: RepetitionRules) -> Column:
    violations = {
        "n_words": metrics.n_words < rules.min_words,
        "n_repeat_words": 100 * metrics.n_repeat_words
        > rules.max_repeat_word_percent * metrics.n_words,
        "n_symbols": metrics.n_symbols > rules.max_symbols_per_word * metrics.n_words,
        **{
            name: metrics[name] > threshold
            for name, threshold in rules.max_shares.items()
        },
    }
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in violations.items()])
    )


def _count_code_points(words: TokenizedTexts) -> np.ndarray:
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.raw, np.uint8) >> 6 == 0b10
    )
    word_indices = np.searchsorted(words.ends, continuation_offsets, side="right")
    return (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _find_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's half-open word range and whether it duplicates an earlier line of its text."""
    newline_offsets = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))
    word_offsets = np.searchsorted(words.starts, newline_offsets)
    line_indices = np.flatnonzero(np.diff(word_offsets))
    line_starts = word_offsets[line_indices]
    hashes = hash_spans(
        words.raw, newline_offsets[line_indices] + 1, newline_offsets[line_indices + 1]
    ) ^ mix64(words.rows[line_starts])
    return line_starts, word_offsets[line_indices + 1], pd.Index(hashes).duplicated()
