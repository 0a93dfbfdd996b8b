"""A sparse logistic regression classifier for toxic text.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Per-coordinate learning rates let it learn rare insults from few examples, and L1 regularization leaves most
weights at exactly zero, which keeps the model small.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import mix64, run_offsets
from orderloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    split_batches,
    leading_bytes,
    make_text_udf,
    use_small_batches,
)

_SLOT_BITS = 22
_BIAS = 1 << _SLOT_BITS
# Distance 1 gives bigrams; larger distances give skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
# Word prefixes are features too, so unseen inflections of a known word are recognised.
_STEM_BYTES = (4, 5, 6, 7)
# Per-example overhead added to the text size when sizing shards.
_EXAMPLE_BYTES = 50


@dataclass(frozen=True)
class Training:
    """FTRL-proximal hyperparameters. A weight's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Word pairs are numerous and mostly noise, so their feature value is ``pair_value``, versus 1 for unigrams.
    ``shard_bytes`` is the approximate amount of training text per task.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    epochs: int = 6
    pair_value: float = 0.5
    shard_bytes: int = 24 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights and their feature hash slots. Model size is bounded by 2**22 slots plus a bias."""

    slots: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    examples: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train on the ``text`` of every row whose ``label`` is 0 or 1. Null text is treated as empty.

    Rows are deduplicated and sharded by the hash of ``doc_id``, ``text`` and ``label``. Each shard is trained
    online in a deterministic order derived from that hash, and the models are averaged, weighted by shard
    size. With no examples, the model scores every text as 0.5.
    """
    use_small_batches(examples.sparkSession)
    labelled = examples.filter(F.col("label").isin(0, 1)).select(
        F.xxhash64("doc_id", "text", "label").alias("draw"),
        "text",
        F.col("label").cast("int"),
    )
    total_bytes = (
        labelled.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _EXAMPLE_BYTES)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / config.shard_bytes)

    def train_shard(table: pa.Table) -> pa.Table:
        weights = _train_ftrl(table, config)
        slots = np.union1d(np.flatnonzero(weights), _BIAS)
        return pa.table(
            {
                "slot": slots,
                "weight": weights[slots],
                "n": np.full(len(slots), len(table)),
            }
        )

    sharded = labelled.dropDuplicates(["draw"]).withColumn(
        "shard", F.pmod("draw", F.lit(n_shards)).cast("int")
    )
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    shard_weights = shards.applyInArrow(train_shard, "slot long, weight float, n long")
    weighted_sums = (
        shard_weights.groupBy("slot")
        .agg(F.expr("sum(double(weight) * n) AS weight"), F.sum("n").alias("n"))
        .toArrow()
    )
    slots, weights, counts = (
        column.to_numpy() for column in weighted_sums.sort_by("slot").columns
    )
    return ToxicityModel(slots, (weights / counts.max(initial=1)).astype(np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each input row.

    Null or empty text is scored from the bias alone. Scores depend only on the text, so ids, duplicate rows
    and other columns have no effect.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        weights = np.zeros(_BIAS + 1, np.float32)
        weights[broadcast_model.value[0]] = broadcast_model.value[1]
        rows, slots = _extract_features(TokenizedTexts(texts, ALPHANUMERIC))
        return {
            "score": (1 + np.tanh(np.bincount(rows, weights[slots], len(texts)) / 2))
            / 2
        }

    return docs.select(
        "doc_id",
        make_text_udf(score_batch, "score double")("text").score.alias("score"),
    )


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, slot) features. Words hash to the lower half of the slots, pairs to the upper."""
    features = [np.arange(len(words.counts)) << 32 | _BIAS]
    row_bits = words.rows << 32
    word_lengths = words.ends - words.starts
    remaining = words.remaining()

    def add_features(
        indices: np.ndarray | slice, hashes: np.ndarray, slot_offset: int = 0
    ) -> None:
        features.append(
            row_bits[indices]
            | (hashes >> 65 - _SLOT_BITS).astype(np.int64)
            | slot_offset
        )

    add_features(slice(None), words.hashes)
    for n in _STEM_BYTES:
        indices = np.flatnonzero(word_lengths >= n)
        add_features(
            indices, mix64(leading_bytes(words.folded, words.starts[indices], n))
        )
    for distance in _PAIR_DISTANCES:
        indices = np.flatnonzero(remaining > distance)
        add_features(
            indices,
            mix64(
                words.hashes[indices] * np.uint64(3 if distance == 1 else 5)
                + words.hashes[indices + distance]
            ),
            _BIAS // 2,
        )
    entries = np.sort(np.concatenate(features))
    entries = entries[run_offsets(entries)[:-1]]
    return entries >> 32, entries.astype(np.int32)


def _train_ftrl(examples: pa.Table, config: Training) -> np.ndarray:
    """Run FTRL-proximal on one shard and return the dense weight vector."""
    features = []
    for batch in split_batches(examples.to_batches()):
        rows, slots = _extract_features(TokenizedTexts(batch["text"], ALPHANUMERIC))
        features += [slots[start:end] for start, end in pairwise(run_offsets(rows))]
    labels = examples["label"].to_pylist()
    row_hashes = examples["draw"].to_numpy()
    # Per-slot state: the sum of adjusted gradients (z in the paper) and the L2 norm of past gradients.
    z_sums, norms = np.zeros((2, _BIAS + 1), np.float32)

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-config.l1, config.l1)
        return -soft_thresholded / ((config.beta + norm) / config.alpha + config.l2)

    for epoch in range(config.epochs):
        for example_index in np.argsort(mix64(row_hashes + epoch)).tolist():
            slots = features[example_index].astype(np.int64)
            values = np.ones(len(slots), np.float32)
            values[slots.searchsorted(_BIAS // 2) : -1] = config.pair_value
            z, norm = z_sums[slots], norms[slots]
            weights = compute_weights(z, norm)
            gradient = (
                (1 + math.tanh(weights @ values / 2)) / 2 - labels[example_index]
            ) * values
            norms[slots] = new_norm = np.sqrt(norm * norm + gradient * gradient)
            z_sums[slots] = z + gradient - (new_norm - norm) / config.alpha * weights
    return compute_weights(z_sums, norms)
