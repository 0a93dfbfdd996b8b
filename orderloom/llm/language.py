"""Identify the languages of a document and estimate their proportions.

A document is modelled as a mixture: each passage of a few words comes from one language's byte n-gram model.
Expectation-maximisation estimates the proportions, and a language is selected only if it improves
the likelihood by more than a penalty. See Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents" (2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_list_array, explode_indices, mix64, sizes_to_offsets
from orderloom.llm.words import (
    ALPHABETIC,
    TokenizedTexts,
    split_batches,
    leading_bytes,
    make_text_udf,
    use_small_batches,
)
from orderloom.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_BYTES = (1, 2, 3, 4, 5)
_SLOT_BITS = 17
_SMOOTHING = 0.1
_PASSAGE_WORDS = 5
_EM_STEPS = 8
# Likelihood floor: a passage that is very unlikely in a language may just be a name or noise.
_MIN_LIKELIHOOD = 1e-5
_MIXTURE_SCHEMA = "languages array<struct<lang string, share double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of 2**17 hashed n-grams for each language (0.5 MB per language)."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``. Rows with a null in either are ignored.

    Counts are pre-aggregated per task, so a dominant language does not cause skew. More than 256 languages raise
    an error, which bounds the model at 128 MB.
    """
    if examples.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    use_small_batches(examples.sparkSession)
    labelled = examples.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, slot long, n long"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    )
    languages = sorted(row.lang for row in totals.select("lang").distinct().collect())

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    sparse_counts = totals.select(
        lang_index.cast("short"), F.col("slot").cast("int"), F.col("n").cast("float")
    ).toArrow()
    lang_indices, slots, slot_counts = (
        column.to_numpy() for column in sparse_counts.columns
    )
    counts = np.full((len(languages), 1 << _SLOT_BITS), _SMOOTHING, np.float32)
    counts[lang_indices, slots] += slot_counts
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Return each row's ``doc_id``, main language (``lang_pred``), that language's share (``score``) and ``languages``.

    ``languages`` lists the selected languages by descending share, then name; shares sum to 1. Each additional
    language must improve the log likelihood by more than ``penalty`` plus half the log of the passage count. The result
    is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Predictions depend only on the text, not on ids, duplicate rows or other columns.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_mixtures(texts: pa.Array) -> dict[str, pa.Array]:
        shares = np.zeros((len(texts), len(languages)))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if languages and len(rows_with_letters):
            likelihoods, passage_counts = _passage_likelihoods(
                _tokenize(texts.take(rows_with_letters)), broadcast_log_probs.value
            )
            shares[rows_with_letters] = _select_mixture(
                likelihoods, passage_counts, penalty
            ).T
        rows, lang_indices = np.nonzero(shares)
        order = np.lexsort((-shares[rows, lang_indices], rows))
        field_arrays = [
            pa.array(languages, pa.string()).take(lang_indices[order]),
            shares[rows, lang_indices][order],
        ]
        mixture = pa.StructArray.from_arrays(field_arrays, ["lang", "share"])
        return {
            "languages": to_list_array(
                sizes_to_offsets(np.count_nonzero(shares, axis=1)), mixture
            )
        }

    top_language = F.get("languages", 0)
    mixtures = make_text_udf(predict_mixtures, _MIXTURE_SCHEMA)(
        F.make_valid_utf8("text")
    ).languages
    return docs.select("doc_id", mixtures.alias("languages")).select(
        "doc_id",
        F.coalesce(top_language.lang, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(top_language.share, F.lit(0.0)).alias("score"),
        "languages",
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), ALPHABETIC)


def _extract_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's vocabulary id, plus the word id and hash slot of each n-gram in the vocabulary."""
    word_ids, vocabulary = pd.factorize(words.hashes)
    example_indices = np.empty(len(vocabulary), np.int64)
    example_indices[word_ids] = np.arange(len(word_ids))
    # Include the surrounding spaces so that n-grams capture word boundaries.
    starts = words.starts[example_indices] - 1
    ends = words.ends[example_indices] + 1
    ngram_word_ids, slots = [], []
    for n in _NGRAM_BYTES:
        parent_ids, offsets = explode_indices(np.maximum(ends - starts - n + 1, 0))
        ngram_word_ids.append(parent_ids)
        slots.append(
            mix64(leading_bytes(words.folded, starts[parent_ids] + offsets, n))
            >> 64 - _SLOT_BITS
        )
    return (
        word_ids,
        np.concatenate(ngram_word_ids),
        np.concatenate(slots).astype(np.int64),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _SLOT_BITS))
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in split_batches([batch.filter(pc.equal(batch["lang"], lang))]):
                word_ids, ngram_word_ids, slots = _extract_ngrams(
                    _tokenize(chunk["text"])
                )
                counts[lang.as_py()] += np.bincount(
                    slots, np.bincount(word_ids)[ngram_word_ids], 1 << _SLOT_BITS
                )
    for lang, totals in counts.items():
        slots = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(slots)),
                "slot": slots,
                "n": totals[slots].astype(np.int64),
            }
        )


def _passage_likelihoods(
    words: TokenizedTexts, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return passage likelihoods per language, relative to the most likely language, and each text's passage count."""
    word_ids, ngram_word_ids, slots = _extract_ngrams(words)
    passage_starts = np.flatnonzero(words.positions % _PASSAGE_WORDS == 0)
    log_likelihoods = np.array(
        [
            np.add.reduceat(
                np.bincount(ngram_word_ids, row[slots])[word_ids], passage_starts
            )
            for row in log_probabilities
        ]
    )
    # Average over the n-gram lengths, since each length counts the same bytes again.
    relative_likelihoods = np.exp(
        (log_likelihoods - log_likelihoods.max(axis=0)) / len(_NGRAM_BYTES)
    )
    return relative_likelihoods + _MIN_LIKELIHOOD, words.total(
        words.rows[passage_starts]
    )


def _fit_mixture(
    likelihoods: np.ndarray, passage_counts: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``lang_mask`` and return each text's language shares and log likelihood."""
    text_starts = sizes_to_offsets(passage_counts)[:-1]
    shares = lang_mask / lang_mask.sum(axis=0)
    for _ in range(_EM_STEPS if shares.max() < 1 else 1):
        joint = likelihoods * np.repeat(shares, passage_counts, axis=1)
        evidence = joint.sum(axis=0)
        shares = np.add.reduceat(joint / evidence, text_starts, axis=1) / passage_counts
    return shares, np.add.reduceat(np.log(evidence), text_starts)


def _select_mixture(
    likelihoods: np.ndarray, passage_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily add languages by descending share in the full mixture while the penalised likelihood improves."""
    full_shares, _ = _fit_mixture(
        likelihoods, passage_counts, np.ones((len(likelihoods), len(passage_counts)))
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    best_shares, best_loglik = _fit_mixture(likelihoods, passage_counts, ranks == 0)
    active = np.ones(len(passage_counts), bool)
    for rank in range(1, len(likelihoods)):
        text_indices = np.flatnonzero(active)
        if not len(text_indices):
            break
        shares, loglik = _fit_mixture(
            likelihoods[:, np.repeat(active, passage_counts)],
            passage_counts[text_indices],
            ranks[:, text_indices] <= rank,
        )
        active[text_indices] = improved = (
            loglik - best_loglik[text_indices]
            > penalty + np.log(passage_counts[text_indices]) / 2
        )
        best_shares[:, active], best_loglik[active] = (
            shares[:, improved],
            loglik[improved],
        )
    return best_shares
