"""Probabilistic record linkage of customer accounts (Fellegi and Sunter, 1969).

Comparing two accounts on four fields gives sixteen possible agreement patterns. Fitting the model
requires the number of account pairs with each pattern. These counts are derived from the sizes of
the groups that share values on each set of fields, without generating any pairs. The same groups
are then scored by pattern and value frequency, and only likely matches are expanded into pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import (
    normalize_email,
    normalize_name,
    normalize_phone,
)
from orderloom.functions.dates import to_calendar_date
from orderloom.functions.values import flag
from orderloom.operators.joins import lookup_join
from orderloom.operators.quality import find_duplicate_keys
from orderloom.operators.skew import KeySketch
from orderloom.plans.identity.resolution import find_email_typo_pairs
from orderloom.plans.inputs import read_dimension
from orderloom.sources.frames import create_literal_df
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike

MATCH_FIELDS = ("name", "email", "phone", "signup")
# Pattern p agrees on field i if bit i of p is set.
_AGREEMENT_PATTERNS = np.arange(2 ** len(MATCH_FIELDS))
_AGREEMENT_MATRIX = (_AGREEMENT_PATTERNS[:, None] >> np.arange(len(MATCH_FIELDS))) & 1
_SHARED_BY_CHANCE = np.isin(MATCH_FIELDS, ("name", "signup"))
_EM_STEPS = 500


@dataclass(frozen=True)
class MatchModel:
    """The match prior and per-field agreement probabilities for matches (m) and non-matches (u)."""

    match_share: float
    if_same: np.ndarray
    if_different: np.ndarray

    def weights(self) -> np.ndarray:
        """Return each pattern's match weight as a log2 likelihood ratio."""
        m_likelihoods, u_likelihoods = (
            np.where(_AGREEMENT_MATRIX, p, 1 - p)
            for p in (self.if_same, self.if_different)
        )
        return np.log2(m_likelihoods / u_likelihoods).sum(axis=1)

    def probabilities(self) -> np.ndarray:
        """Return each pattern's posterior match probability."""
        odds = self.match_share / (1 - self.match_share) * 2 ** self.weights()
        return odds / (1 + odds)


def fit_match_model(pair_counts: np.ndarray) -> MatchModel:
    """Fit the model to per-pattern pair counts using unsupervised expectation maximization.

    Pairs that agree on at least two fields are initialized as matches. For names and signup dates,
    the u probability is fixed at the agreement rate over all pairs; otherwise the fit drifts toward
    matching all accounts with the same name. A pseudocount of 0.5 is added to every count so that
    no probability is 0 or 1.
    """

    def estimate_agreement_rates(counts: np.ndarray) -> np.ndarray:
        return (counts @ _AGREEMENT_MATRIX + 0.5) / (counts.sum() + 1)

    probabilities = (_AGREEMENT_MATRIX.sum(axis=1) >= 2).astype(float)
    for _ in range(_EM_STEPS):
        matches = pair_counts * probabilities
        non_matches = pair_counts * (1 - probabilities)
        u_probs = np.where(
            _SHARED_BY_CHANCE,
            estimate_agreement_rates(pair_counts),
            estimate_agreement_rates(non_matches),
        )
        match_share = (matches.sum() + 0.5) / (pair_counts.sum() + 1)
        model = MatchModel(
            match_share, np.maximum(estimate_agreement_rates(matches), u_probs), u_probs
        )
        probabilities = np.where(_AGREEMENT_PATTERNS > 0, model.probabilities(), 0)
    return model


def learn_match_weights(
    spark: SparkSession, source: SourceLike, *, accounts_per_person: int = 5
) -> DataFrame:
    """Estimate each field's agreement and disagreement weights in bits, before term frequency adjustment."""
    groups = _build_candidate_groups(_normalize_accounts(read_dimension(spark, source)))
    model = fit_match_model(_count_pairs_per_pattern(groups, accounts_per_person))
    rows = [
        (
            field,
            m_prob,
            u_prob,
            math.log2(m_prob / u_prob),
            math.log2((1 - m_prob) / (1 - u_prob)),
        )
        for field, m_prob, u_prob in zip(
            MATCH_FIELDS, model.if_same.tolist(), model.if_different.tolist()
        )
    ]
    metrics_schema = "agree_if_same double, agree_if_different double, agree_weight double, disagree_weight double"
    return create_literal_df(spark, rows, f"field string, {metrics_schema}")


def match_customers_probabilistically(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_probability: float = 0.1,
    accounts_per_person: int = 5,
) -> DataFrame:
    """Return account pairs that agree on at least one field and reach ``min_probability``, most likely first.

    Agreement on a frequent value carries less weight. ``accounts_per_person`` is the most accounts one
    person plausibly has, so a higher frequency suggests that different people share the value. A large
    enough group therefore falls below any positive threshold and is never expanded into pairs.
    """
    if not 0 < min_probability <= 1:
        raise ValueError("min_probability must be above 0 and at most 1")
    accounts = _normalize_accounts(read_dimension(spark, source))
    groups = _build_candidate_groups(accounts)
    model = fit_match_model(_count_pairs_per_pattern(groups, accounts_per_person))
    scored_groups = _score_groups(
        groups.filter("pattern > 0"), model, accounts.count(), accounts_per_person
    )
    likely_groups = materialize(
        scored_groups.filter(F.col("match_probability") >= min_probability)
    )
    members = materialize(
        lookup_join(
            _build_blocking_keys(accounts),
            likely_groups,
            ["pattern", "values"],
            "inner",
        )
    )

    left = members.withColumnsRenamed({"customer_id": "customer_a", "fields": "a"})
    right = members.selectExpr(
        "pattern", "values", "customer_id AS customer_b", "fields AS b"
    )
    agreements = {
        field: (F.col(f"a.{field}") == F.col(f"b.{field}")).eqNullSafe(True)
        for field in MATCH_FIELDS
    }
    # A pair belongs to a group for every subset of its matching fields; score it only under its full pattern.
    pattern = sum(
        flag(agrees) * 2**bit for bit, agrees in enumerate(agreements.values())
    )
    pairs = (
        left.join(right, ["pattern", "values"])
        .filter("customer_a < customer_b")
        .filter(F.col("pattern") == pattern)
    )
    return pairs.select(
        "customer_a",
        "customer_b",
        *[agrees.alias(f"{field}_agrees") for field, agrees in agreements.items()],
        "match_weight",
        "match_probability",
    ).orderBy(F.desc("match_weight"), "customer_a", "customer_b")


def _score_groups(
    groups: DataFrame, model: MatchModel, n_accounts: int, accounts_per_person: int
) -> DataFrame:
    """Compute the match weight and probability for pairs that agree on exactly each group's values."""
    weight = F.get(F.lit(model.weights().tolist()), "pattern")
    for bit, (field, u_prob) in enumerate(
        zip(MATCH_FIELDS, model.if_different.tolist())
    ):
        non_match_frequency = (F.col(f"{field}_holders") - accounts_per_person) / max(
            n_accounts, 1
        )
        weight -= F.when(
            _agrees_on(bit),
            F.log2(F.greatest(non_match_frequency / u_prob, F.lit(1.0))),
        ).otherwise(0)
    # Field agreements in large groups are correlated rather than independent, so also cap the odds at the
    # ratio of a person's other accounts to unrelated accounts in the group.
    prior_log_odds = math.log2(model.match_share / (1 - model.match_share))
    n_unrelated = F.col("accounts") - accounts_per_person
    weight = F.least(
        weight,
        F.when(
            n_unrelated > 0,
            F.log2((accounts_per_person - 1) / n_unrelated) - prior_log_odds,
        ),
    )
    probability = 1 / (1 + F.pow(2.0, -prior_log_odds - weight))
    return groups.select(
        "pattern",
        "values",
        weight.alias("match_weight"),
        probability.alias("match_probability"),
    )


def _agrees_on(bit: int) -> Column:
    return F.bit_get("pattern", F.lit(bit)) == 1


def _normalize_accounts(dimension: DataFrame) -> DataFrame:
    """Normalize the match fields, canonicalize email typos and add the frequency of each shared value."""
    normalized = materialize(
        dimension.filter(F.isnotnull("customer_id")).select(
            "customer_id",
            normalize_name("full_name").alias("name"),
            normalize_email("email").alias("email"),
            normalize_phone("phone").alias("phone"),
            to_calendar_date("signup_date").alias("signup"),
        )
    )
    email_mapping = (
        find_email_typo_pairs(normalized)
        .groupBy(F.col("email_b").alias("email"))
        .agg(F.min("email_a").alias("usual"))
    )
    joined = lookup_join(normalized, materialize(email_mapping), ["email"])
    canonicalized = materialize(
        joined.withColumn("email", F.coalesce("usual", "email")).drop("usual")
    )
    accounts = canonicalized
    sketch = KeySketch(canonicalized, *([field] for field in MATCH_FIELDS))
    for field in MATCH_FIELDS:
        value_counts = find_duplicate_keys(canonicalized, field).withColumnRenamed(
            "occurrence_count", f"{field}_holders"
        )
        accounts = lookup_join(accounts, value_counts, [field], sized_by=sketch)
    return materialize(accounts)


def _build_blocking_keys(accounts: DataFrame) -> DataFrame:
    """Build a hashed blocking key for every subset of an account's non-null match fields."""
    hash_exprs = []
    for field_mask in _AGREEMENT_MATRIX:
        fields = [
            field for field, included in zip(MATCH_FIELDS, field_mask) if included
        ]
        all_non_null = " AND ".join(
            ["true", *[f"{field} IS NOT NULL" for field in fields]]
        )
        hash_exprs.append(
            f"if({all_non_null}, xxhash64({', '.join(['0', *fields])}), NULL)"
        )
    patterns = F.expr(
        f"posexplode(array({', '.join(hash_exprs)})) AS (pattern, values)"
    )
    return accounts.select(
        "customer_id", F.struct(*MATCH_FIELDS).alias("fields"), patterns
    ).filter(F.isnotnull("values"))


def _build_candidate_groups(accounts: DataFrame) -> DataFrame:
    """Return groups of two or more accounts that agree on at least the fields of a pattern."""
    group_sizes = (
        _build_blocking_keys(accounts)
        .groupBy("pattern", "values")
        .agg(F.count("*").alias("accounts"), F.min("customer_id").alias("first_id"))
    )
    value_counts = accounts.drop(*MATCH_FIELDS).withColumnRenamed(
        "customer_id", "first_id"
    )
    return materialize(
        group_sizes.filter(F.col("accounts") > 1).join(value_counts, "first_id")
    )


def _count_pairs_per_pattern(groups: DataFrame, accounts_per_person: int) -> np.ndarray:
    """Count the pairs that agree on exactly each pattern's fields, using inclusion-exclusion.

    A single widely shared email would dominate the counts, so each email or phone is downweighted to
    contribute no more pairs than one person's accounts could form.
    """
    if accounts_per_person < 2:
        raise ValueError("accounts_per_person must be at least 2")
    pair_weight = F.lit(1.0)
    for contact in ("email", "phone"):
        frequency = F.col(f"{contact}_holders")
        contact_weight = F.least(
            accounts_per_person
            * (accounts_per_person - 1)
            / frequency
            / (frequency - 1),
            F.lit(1.0),
        )
        pair_weight *= F.when(
            _agrees_on(MATCH_FIELDS.index(contact)), contact_weight
        ).otherwise(1.0)
    pair_count = F.sum(
        (pair_weight * F.col("accounts") * (F.col("accounts") - 1) / 2).cast(
            "decimal(30,6)"
        )
    )
    inclusive_counts = dict(groups.groupBy("pattern").agg(pair_count).collect())
    exact_counts = [
        sum(
            (-1) ** (superset ^ pattern).bit_count() * n
            for superset, n in inclusive_counts.items()
            if superset & pattern == pattern
        )
        for pattern in _AGREEMENT_PATTERNS.tolist()
    ]
    return np.maximum(np.array(exact_counts, dtype=float), 0)
