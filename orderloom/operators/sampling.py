"""Deterministic stratified sampling with a fixed sample size per stratum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_on, lookup_join
from orderloom.operators.ranking import top_per_group
from orderloom.sources.scratch import materialize

_CELL_BITS = 12
# At three numbers per cell, this caps the broadcast at 24 MB.
_MAX_BROADCAST_CELLS = 1_000_000


def sample_per_stratum(
    df: DataFrame, stratum: str, size: int, seed: int, count_as: str | None = None
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement. Smaller strata are returned in full.

    Each stratum is split into 4,096 hash buckets (cells) by seed and row content. Draws are allocated
    to cells using only their row counts, and selected cells are subdivided while they remain large.
    Only rows in the final cells are shuffled. All rows, including exact duplicates, have equal
    probability, and the sample is independent of input order and task retries. If ``count_as`` is
    set, the stratum size is added as a column with that name.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(
        F.lit(seed), *df.columns, *[F.isnull(name) for name in df.columns]
    )
    hashed = df.withColumn("_content", row_hash)

    def cell_id(bits: int) -> Column:
        hash_prefix = F.shiftrightunsigned("_content", 64 - bits) if bits else F.lit(0)
        return F.xxhash64(stratum, F.isnull(stratum), F.lit(bits), hash_prefix)

    def count_rows(
        candidates: DataFrame, subcell: Column, *extra_cols: str
    ) -> DataFrame:
        return candidates.groupBy(
            "_cell", "_draws", subcell.alias("_part"), *extra_cols
        ).agg(F.count("*").alias("_rows"))

    bits = _CELL_BITS
    subcells = materialize(
        count_rows(
            hashed.withColumns({"_cell": cell_id(0), "_draws": F.lit(size)}),
            cell_id(bits),
            stratum,
        )
    )
    stratum_sizes = subcells.groupBy(stratum).agg(
        F.sum("_rows").alias(count_as or "_rows")
    )
    while True:
        selected = materialize(
            _sample_from_cells(subcells, size, seed)
            .groupBy("_part", "_rows")
            .count()
            .toDF("_cell", "_rows", "_draws")
        )
        n_cells, max_cell_size = selected.agg(F.count("*"), F.max("_rows")).first()
        bucketed = hashed.withColumn("_cell", cell_id(bits))
        draws = selected.drop("_rows")
        if n_cells <= _MAX_BROADCAST_CELLS:
            candidates = join_on(bucketed, F.broadcast(draws), ["_cell"], "inner")
        else:
            candidates = lookup_join(bucketed, draws, ["_cell"], "inner")
        bits += _CELL_BITS
        if (max_cell_size or 0) <= 1 << _CELL_BITS or bits > 3 * _CELL_BITS:
            break
        subcells = count_rows(candidates, cell_id(bits))
    sampled = _sample_from_cells(
        count_rows(candidates, F.col("_content"), *df.columns), size, seed
    ).select(*df.columns)
    return (
        join_on(sampled, stratum_sizes, [stratum], null_safe=True)
        if count_as
        else sampled
    )


def _sample_from_cells(subcells: DataFrame, max_draws: int, seed: int) -> DataFrame:
    """Allocate each ``_cell``'s ``_draws`` to its subcells, weighted by ``_rows``; return one subcell row per draw.

    Each row has an exponentially distributed arrival time, and the earliest arrivals are selected. Only the
    first arrivals of each subcell are generated: with ``k`` rows remaining, the interarrival time is
    exponential with rate ``k`` (Renyi, 1953).
    """

    def interarrival_time(draw_index: Column) -> Column:
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "_part", draw_index), 11
        )
        return -F.log((random_bits + 1) / 2.0**53) / (F.col("_rows") - draw_index + 1)

    first_draw = F.lit(1)
    candidates = top_per_group(
        subcells,
        ["_cell"],
        [interarrival_time(first_draw), "_part"],
        max_draws,
        "_place",
    )
    draws = candidates.withColumn(
        "_turn",
        F.explode(F.sequence(first_draw, F.least("_rows", "_draws").cast("int"))),
    )
    arrival_time = F.sum(interarrival_time(F.col("_turn"))).over(
        Window.partitionBy("_cell", "_place").orderBy("_turn")
    )
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_wait", "_part"))
    return (
        draws.withColumn("_wait", arrival_time)
        .withColumn("_place", rank)
        .filter("_place <= _draws")
    )
