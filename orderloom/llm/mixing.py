"""Sample a training mix whose token counts follow target weights for domains, languages and sources.

The token budget is allocated top-down through the tree of domains, languages and sources. Each leaf then repeats its
documents, in a new seeded order each epoch, until its budget is reached. Only built-in DataFrame
functions are used, and the texts are not shuffled unless the tree is too large to broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import assign_doc_keys
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Target composition of a training mix.

    ``domains`` maps sources to domains; unmapped sources, including null, belong to ``default_domain``. ``weights``
    gives, for each of :data:`LEVELS`, the weights of its values relative to their siblings. Unlisted values, including
    null, get ``default_weight``, and a weight of 0 excludes a value. ``total_tokens`` defaults to the size of
    the input. No document is used more than ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = [
            self.default_weight,
            *(weight for level in self.weights.values() for weight in level.values()),
        ]
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"weights can only be given for {', '.join(LEVELS)}")
        if not all(
            0 <= value < float("inf")
            for value in (*weights, self.total_tokens or 0, self.max_epochs - 1)
        ):
            raise ValueError(
                "weights and total_tokens must be finite and not negative, and max_epochs at least 1"
            )


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def plan_mix(
    docs: DataFrame, config: MixConfig, tokens: str | None = None
) -> DataFrame:
    """Return ``n_docs``, ``tokens`` and ``budget`` for each leaf (``domain``, ``lang``, ``source``).

    Budget that a leaf cannot fill within ``max_epochs`` is redistributed to its siblings by weight. Any remaining
    shortfall goes to the siblings of their parent, and so on. The budgets sum to the requested total, or to
    the available supply if that is smaller.
    """
    return _compute_budgets(
        _add_mix_columns(docs.select(F.struct("*").alias("row")), config, tokens),
        config,
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: str | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with the input columns plus ``domain``, ``n_tokens`` and ``epoch``.

    ``docs`` must have ``doc_id``, ``text``, ``lang`` and ``source``. Token counts come from the column named by
    ``tokens``, or default to word counts. Each leaf contributes full epochs plus a partial one, cut at the document
    boundary nearest to its budget. The result is deterministic for a given input and seed, regardless of partitioning.

    A null language or source is treated as a regular node. Documents without tokens are excluded, and empty input
    yields an empty mix. Every row is a document, even if its id is null or duplicated. Input columns with the same
    names as the three added columns are replaced.
    """
    corpus = _add_mix_columns(assign_doc_keys(docs), config, tokens)
    doc_sizes = materialize(corpus.select(*LEVELS, "key", "n_tokens"))
    budgets = _compute_budgets(doc_sizes, config)
    leaves = budgets.selectExpr(
        *LEVELS, "n_docs", "budget div tokens AS epochs", "budget % tokens AS rest"
    )
    cutoffs = _find_partial_epoch_cutoffs(doc_sizes, leaves, config.seed)
    plan = materialize(
        lookup_join(leaves, cutoffs, LEVELS, null_safe=True).select(
            *LEVELS, "epochs", "last_taken"
        )
    )

    with_plan = lookup_join(
        corpus, plan, LEVELS, "inner", null_safe=True, sized_by=doc_sizes
    )
    n_uses = F.col("epochs") + F.coalesce(
        (_sampling_order(config.seed) <= F.col("last_taken")).cast("int"), F.lit(0)
    )
    sampled = with_plan.filter(n_uses > 0).select(
        "row", "domain", "n_tokens", n_uses.cast("int").alias("uses")
    )
    epochs = F.when(F.col("n_tokens") > 0, F.sequence(F.lit(0), F.col("uses") - 1))
    added_cols = ("domain", "n_tokens", "epoch")
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return sampled.withColumn("epoch", F.explode(epochs)).select(
        *input_cols, *added_cols
    )


def _add_mix_columns(
    corpus: DataFrame, config: MixConfig, tokens: str | None
) -> DataFrame:
    row = F.col("row")
    source = row.source.cast("string")
    n_tokens = (
        count_words(row.text) if tokens is None else F.greatest(row[tokens], F.lit(0))
    )
    return corpus.withColumns(
        {
            "domain": _lookup_or_default(config.domains, source, config.default_domain),
            "lang": row.lang.cast("string"),
            "source": source,
            "n_tokens": n_tokens.cast("long"),
        }
    )


def _lookup_or_default(mapping: Mapping, key: Column, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _compute_budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    totals = F.count("*").alias("n_docs"), F.sum("n_tokens").alias("tokens")
    leaves = materialize(
        doc_sizes.filter("n_tokens > 0")
        .groupBy(F.lit("all").alias("root"), *LEVELS)
        .agg(*totals)
    )
    weights = {
        level: _lookup_or_default(
            config.weights.get(level, {}), F.col(level), config.default_weight
        ).cast("double")
        for level in LEVELS
    }
    supply = F.sum(
        F.when(
            F.least(*weights.values()) > 0, F.col("tokens") * config.max_epochs
        ).otherwise(0)
    )
    target_tokens = (
        F.sum("tokens")
        if config.total_tokens is None
        else F.max(F.lit(config.total_tokens))
    )

    path_cols = ["root"]
    budgets = leaves.groupBy("root").agg(F.least(target_tokens, supply).alias("budget"))
    for level in LEVELS:
        children = (
            leaves.groupBy(*path_cols, level)
            .agg(supply.alias("supply"))
            .withColumn("weight", weights[level])
        )
        with_parent_budget = lookup_join(
            children.filter("supply > 0"), budgets, path_cols, "inner", null_safe=True
        )
        budgets = materialize(_allocate_budget(with_parent_budget, path_cols, level))
        path_cols.append(level)
    leaf_budgets = lookup_join(leaves, budgets, path_cols, null_safe=True).fillna(
        0, "budget"
    )
    return materialize(leaf_budgets.select(*LEVELS, "n_docs", "tokens", "budget"))


def _allocate_budget(
    children: DataFrame, parent_cols: list[str], child_col: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, capping each at its ``supply``.

    Uses water-filling: children saturate in order of supply / weight, and the water level is the maximum remaining
    budget per unit of remaining weight over all prefixes of that order. The windows hold one row per child.
    """
    parent_window = Window.partitionBy(*parent_cols)
    asc_window = parent_window.orderBy(F.col("supply") / F.col("weight"), child_col)
    cumulative_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = parent_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc(child_col)
    )
    remaining_budget = (
        F.col("budget") - F.sum("supply").over(cumulative_window) + F.col("supply")
    )
    water_levels = children.withColumn(
        "level",
        remaining_budget
        / F.sum("weight").over(desc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    shares = water_levels.withColumn(
        "share", F.least("supply", F.col("weight") * F.max("level").over(parent_window))
    )

    # Round to whole tokens using the largest remainder method.
    floored_share = F.floor("share")
    remainder_rank = F.row_number().over(
        parent_window.orderBy(
            floored_share - F.col("share"), floored_share - F.col("supply"), child_col
        )
    )
    rounds_up = remainder_rank <= F.col("budget") - F.sum(floored_share).over(
        parent_window
    )
    return shares.select(
        *parent_cols,
        child_col,
        (floored_share + rounds_up.cast("long")).alias("budget"),
    )


def _sampling_order(seed: int) -> Column:
    """Return a document's seeded sort key for its leaf's final, partial epoch."""
    return F.struct(F.xxhash64(F.lit(seed), "epochs", "key").alias("draw"), "key")


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Return the sort key of the last document included in each leaf's partial epoch.

    A running total over a whole leaf would sort it in one task, so a leaf of n documents is split into sqrt(n)
    slices by hash range. The slice totals identify the slice where the budget runs out, and only that one is sorted.
    """
    docs = lookup_join(
        doc_sizes.filter("n_tokens > 0"),
        leaves.filter("rest > 0"),
        LEVELS,
        "inner",
        null_safe=True,
    )
    docs = docs.withColumn("turn", _sampling_order(seed))
    docs = docs.withColumn(
        "slice", F.floor(F.col("turn.draw") / 2.0**64 * F.sqrt("n_docs"))
    )
    slice_key = [*LEVELS, "slice"]

    def sum_preceding(
        value_col: str, partition_cols: list[str], order_col: str
    ) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col(value_col)

    slices = docs.groupBy(*slice_key, "rest").agg(F.sum("n_tokens").alias("total"))
    slices = slices.withColumn(
        "room", F.col("rest") - sum_preceding("total", list(LEVELS), "slice")
    )
    cutoff_slices = materialize(
        slices.filter("room > 0 AND room <= total").select(*slice_key, "room")
    )
    candidates = lookup_join(docs, cutoff_slices, slice_key, "inner", null_safe=True)
    is_selected = 2 * sum_preceding("n_tokens", slice_key, "turn") + F.col(
        "n_tokens"
    ) <= 2 * F.col("room")
    # If no document in the slice is selected, place the cutoff just before its first document.
    fallback_cutoff = F.min("turn").withField("key", F.min("turn").key - 1)
    cutoff = F.coalesce(F.max(F.when(F.col("taken"), F.col("turn"))), fallback_cutoff)
    return materialize(
        candidates.withColumn("taken", is_selected)
        .groupBy(*LEVELS)
        .agg(cutoff.alias("last_taken"))
    )
