"""An exact self-join of documents on the Jaccard similarity of their shingle sets.

Candidates come from prefix filtering: similar sets must overlap in their rarest tokens. Rare tokens are indexed
individually. Frequent tokens would match unrelated documents, so the prefix is extended and they are only indexed in
combinations of two or three (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

Documents that share a signature are never expanded into all pairs. Each is verified against the signature's most
representative document, the pivot. If a pivot's neighbours end up in several groups, their overlaps with the pivot
bound their overlaps with each other. Only the remaining candidates are compared, in tiles of bounded size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import slice_by_size
from orderloom.llm.corpus import assign_doc_keys, drop_by_keys
from orderloom.llm.exchange import RECORDS_PER_BUCKET, materialize_and_clean_shuffles
from orderloom.llm.shingles import SimilarityConfig, build_shingle_sets
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join, salted_join
from orderloom.sources.scratch import materialize

_TOKENS_PER_BATCH = 200_000
# Token budget per document slot on each side of a tile.
_TOKENS_PER_TILE_SLOT = 500
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class JoinPlan:
    """Performance settings for the join. None of them affect the result.

    A token's combination size (arity) grows by one for each of the ``class_limits`` that its frequency exceeds.
    ``bucket_records`` is the number of shingles a task counts at once; ``tile_documents`` is the side length of a tile.
    """

    class_limits: tuple[int, ...] = (32, 1024)
    bucket_records: int = RECORDS_PER_BUCKET
    tile_documents: int = 500


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    plan: JoinPlan = JoinPlan(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms one
    shingle; null or blank text has no shingles and matches nothing. Every row is a document, so repeated rows
    are duplicates of each other. Null ids sort last, and other columns are ignored.
    """
    corpus = assign_doc_keys(docs)
    sizes, roots = _find_duplicate_groups(corpus, similarity, plan)
    ids = corpus.select("key", "doc_id")
    component_ids = lookup_join(roots, ids.toDF("root", "component_id"), ["root"])
    joined = ids.join(sizes, "key").join(component_ids, "key", "left")
    return joined.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(root IS NULL, doc_id, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    plan: JoinPlan = JoinPlan(),
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`group_near_duplicates` group, with all its columns."""
    corpus = assign_doc_keys(docs)
    return drop_by_keys(corpus, _find_duplicate_groups(corpus, similarity, plan)[1])


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    plan: JoinPlan = JoinPlan(),
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct sets (``doc_id``, ``other_id``) and exact duplicates (``doc_id``, ``copy_of``).

    Documents with identical sets are represented in the pairs by their smallest id. Unlike the grouped output,
    the number of pairs can be quadratic in the group size.
    """
    corpus = assign_doc_keys(docs)
    sets, duplicates = _deduplicate_sets(
        build_shingle_sets(corpus, similarity, plan.bucket_records)[1]
    )
    neighbours = _compare_with_pivots(
        _find_candidate_neighbours(sets, similarity, plan), sets, similarity
    )
    unresolved = _filter_unresolved_candidates(
        neighbours.withColumn("group", F.col("key")), similarity
    )
    neighbour_edges = _compare_in_tiles(
        unresolved, sets, similarity, plan, all_links=True
    )
    edges = neighbour_edges.union(neighbours.where("linked").select("key", "pivot"))
    ids = corpus.select("key", "doc_id")

    def resolve_doc_ids(pairs: DataFrame, other_id_col: str) -> DataFrame:
        with_doc_id = lookup_join(pairs.toDF("key", "other"), ids, ["key"])
        return lookup_join(
            with_doc_id, ids.toDF("other", other_id_col), ["other"]
        ).select("doc_id", other_id_col)

    pairs = materialize(
        edges.selectExpr("least(key, other)", "greatest(key, other)")
        .toDF("low", "high")
        .distinct()
    )
    return resolve_doc_ids(pairs, "other_id"), resolve_doc_ids(duplicates, "copy_of")


def compute_signatures(
    tokens: list[int],
    arities: list[int],
    size: int,
    similarity: SimilarityConfig,
    max_arity: int,
) -> dict:
    """Map each signature of a set to the number of tokens a candidate must be missing if it is their first match.

    The tokens of each frequency class are hashed into buckets and combined only within a bucket. A candidate that
    shares no combination of arity k has at most k - 1 of a bucket's tokens, so each additional token counts as
    missing. The prefix ends once too many are missing. Larger sets use more buckets, which keeps the number of
    combinations linear; a pair uses the bucket count for its smaller set's size, rounded down to a power of two.
    """
    signatures = {}
    min_overlap = similarity.least_overlap(size)
    for power in range(min_overlap.bit_length() - 1, size.bit_length()):
        # Limit the bucket count so that tokens not counted as missing can never exhaust the set.
        n_buckets = (similarity.least_overlap(1 << power) - 1) // max(
            math.comb(max_arity, 2), 1
        )
        n_missing = size - len(tokens)
        buckets = defaultdict(list)
        for token, arity in zip(tokens, arities):
            if n_missing > size - min_overlap:
                break
            if arity == 1 or not n_buckets:
                new_signatures = [token]
            else:
                bucket = buckets[arity, token % n_buckets]
                new_signatures = [
                    reduce(xor, others, token)
                    for others in combinations(bucket, arity - 1)
                ]
                bucket.append(token)
            for signature in new_signatures:
                signatures[signature] = min(
                    n_missing, signatures.get(signature, n_missing)
                )
            n_missing += bool(new_signatures)
    return signatures


def _find_duplicate_groups(
    corpus: DataFrame, similarity: SimilarityConfig, plan: JoinPlan
) -> tuple[DataFrame, DataFrame]:
    """Return all set sizes, and the ``root`` of every ``key`` that is not the smallest in its group."""
    sizes, all_sets = build_shingle_sets(corpus, similarity, plan.bucket_records)
    sets, duplicates = _deduplicate_sets(all_sets)
    neighbours = _compare_with_pivots(
        _find_candidate_neighbours(sets, similarity, plan), sets, similarity
    )
    pivot_components = connected_components(
        neighbours.where("linked").select("key", "pivot")
    )
    grouped = materialize(
        _map_to_roots(
            neighbours.withColumn("group", F.col("key")), "group", pivot_components
        )
    )
    merged_components = connected_components(
        materialize_and_clean_shuffles(
            _compare_in_tiles(
                _filter_unresolved_candidates(grouped, similarity),
                sets,
                similarity,
                plan,
            )
        )
    )
    roots = duplicates
    for components in (pivot_components, merged_components):
        roots = _map_to_roots(roots, "root", components).union(components)
    return sizes, materialize(roots)


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each value of a column with its root, if it has one."""
    joined = lookup_join(df, roots.toDF(column, "further"), [column])
    return joined.withColumn(column, F.coalesce("further", column)).drop("further")


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, keeping the smallest key, and a mapping from each duplicate ``key`` to that ``root``."""
    digests = sets.where("digest IS NOT NULL").select("digest", "key")
    roots = digests.groupBy("digest").agg(F.min("key").alias("root"))
    duplicates = materialize(
        lookup_join(digests, roots, ["digest"], "inner")
        .where("key != root")
        .select("key", "root")
    )
    return lookup_join(sets, duplicates.select("key"), ["key"], "left_anti"), duplicates


def _find_candidate_neighbours(
    sets: DataFrame, similarity: SimilarityConfig, plan: JoinPlan
) -> DataFrame:
    """Return ``pivot``, ``key`` and ``size`` rows. Similar sets share a pivot, or one is the pivot of the other."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["size"].to_numpy(), _TOKENS_PER_BATCH):
                yield _build_index_entries(batch[row_slice], similarity, plan)

    entries = materialize_and_clean_shuffles(
        sets.mapInArrow(
            index_batches, "signature long, key long, size long, lacking long"
        )
    )
    pivots = entries.groupBy("signature").agg(
        F.expr("min_by(key, (lacking << 32) + pmod(xxhash64(key), 1L << 32)) AS pivot"),
        F.min("size").alias("smallest"),
    )
    # Materialize the pivots, because ties may be broken differently when a task is retried.
    joined = salted_join(
        entries, materialize_and_clean_shuffles(pivots), ["signature"], "inner"
    ).where("key != pivot")
    can_match = similarity.holds(
        F.col("size") - F.col("lacking"), F.col("size"), F.col("smallest")
    )
    return materialize_and_clean_shuffles(
        joined.where(can_match).select("pivot", "key", "size").distinct()
    )


def _build_index_entries(
    sets: pa.RecordBatch, similarity: SimilarityConfig, plan: JoinPlan
) -> pa.RecordBatch:
    signature_maps = []
    for tokens, frequencies, size in zip(
        sets["tokens"], sets["frequencies"], sets["size"].to_pylist()
    ):
        arities = np.searchsorted(plan.class_limits, frequencies.values.to_numpy()) + 1
        ordered_tokens = tokens.values.to_numpy().tolist()
        signature_maps.append(
            compute_signatures(
                ordered_tokens,
                arities.tolist(),
                size,
                similarity,
                len(plan.class_limits) + 1,
            )
        )
    counts = [len(signatures) for signatures in signature_maps]
    return pa.record_batch(
        {
            "signature": pa.array(
                [
                    signature
                    for signatures in signature_maps
                    for signature in signatures
                ],
                pa.int64(),
            ),
            "key": np.repeat(sets["key"].to_numpy(), counts),
            "size": np.repeat(sets["size"].to_numpy(), counts),
            "lacking": pa.array(
                [
                    n_missing
                    for signatures in signature_maps
                    for n_missing in signatures.values()
                ],
                pa.int64(),
            ),
        }
    )


def _compare_with_pivots(
    neighbours: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each neighbour's non-unique tokens ``inside`` and ``outside`` its pivot, and flag matches as ``linked``."""
    with_tokens = neighbours.join(sets.select("key", "tokens"), "key")
    pivots = sets.selectExpr(
        "key AS pivot", "size AS pivot_size", "tokens AS pivot_tokens"
    )
    pairs = salted_join(with_tokens, pivots, ["pivot"], "inner", sized_by=neighbours)
    pairs = pairs.withColumn(
        "inside", F.size(F.array_intersect("tokens", "pivot_tokens")).cast("long")
    )
    n_outside = F.size("tokens") - F.col("inside")
    is_similar = similarity.holds(F.col("inside"), F.col("size"), F.col("pivot_size"))
    return materialize_and_clean_shuffles(
        pairs.select(
            "pivot",
            "key",
            "size",
            "inside",
            n_outside.alias("outside"),
            is_similar.alias("linked"),
        )
    )


def _filter_unresolved_candidates(
    neighbours: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the neighbours that could still match a set in another ``group`` with the same pivot.

    The overlap of two sets is at most one's tokens inside the pivot plus the other's tokens outside it. Each set is
    checked against the maximum margins of all other groups, so large groups can be pruned without generating pairs.
    """
    sides = "inside", "outside"

    def is_best_group(side: str) -> Column:
        return F.col("group") == F.col(f"best_{side}.group")

    def max_other_margin(side: str) -> Column:
        return F.when(is_best_group(side), F.col(f"second_{side}")).otherwise(
            F.col(f"best_{side}.{side}")
        )

    margins = neighbours.withColumns(
        {side: similarity.margin(F.col(side), F.col("size")) for side in sides}
    )
    group_margins = margins.groupBy("pivot", "group").agg(
        *[F.max(side).alias(side) for side in sides]
    )
    best = group_margins.groupBy("pivot").agg(
        *[F.max(F.struct(side, "group")).alias(f"best_{side}") for side in sides]
    )
    second_best_aggs = [
        F.max(F.when(~is_best_group(side), F.col(side))).alias(f"second_{side}")
        for side in sides
    ]
    top_margins = (
        lookup_join(group_margins, best, ["pivot"], "inner", sized_by=neighbours)
        .groupBy(*best.columns)
        .agg(*second_best_aggs)
    )
    candidates = lookup_join(
        margins,
        materialize(top_margins.where("second_inside IS NOT NULL")),
        ["pivot"],
        "inner",
    )
    can_match = (F.col("inside") + max_other_margin("outside") >= 0) & (
        F.col("outside") + max_other_margin("inside") >= 0
    )
    return materialize(
        candidates.where(can_match).select("pivot", "key", "size", "group")
    )


def _compare_in_tiles(
    neighbours: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    plan: JoinPlan,
    all_links: bool = False,
) -> DataFrame:
    """Compare each pivot's neighbours across groups and return edges (``key``, ``other``) between matching groups.

    Neighbours are hash-partitioned into blocks, and a tile is a pair of blocks. The largest group gets its own blocks,
    which are not compared with each other. Unless ``all_links`` is set, a tile emits just enough edges for connectivity.
    """

    def count_blocks(n_slots: Column) -> Column:
        return F.ceil(n_slots / plan.tile_documents)

    n_slots = F.sum(F.ceil(F.col("size") / _TOKENS_PER_TILE_SLOT)).alias("places")
    layouts = (
        neighbours.groupBy("pivot", "group")
        .agg(n_slots)
        .groupBy("pivot")
        .agg(
            F.max(F.struct("places", "group")).group.alias("main_group"),
            count_blocks(F.max("places")).alias("main_blocks"),
            count_blocks(F.sum("places") - F.max("places")).alias("other_blocks"),
        )
        .where("other_blocks > 0")
    )
    block_expr = "if(group = main_group, other_blocks + pmod(xxhash64(key), main_blocks), pmod(xxhash64(key), other_blocks))"
    with_blocks = lookup_join(neighbours, layouts, ["pivot"], "inner").withColumn(
        "block", F.expr(block_expr)
    )
    partner_blocks = F.expr(
        "explode(sequence(0, other_blocks + if(group = main_group, 0, main_blocks) - 1))"
    )
    tiles = with_blocks.join(sets.select("key", "tokens"), "key").withColumn(
        "partner", partner_blocks
    )
    tiles = tiles.selectExpr(
        "pivot",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "group",
        "size",
        "tokens",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        )
        is_similar = similarity.holds(
            _intersection_sizes(left, right),
            left["size"].to_numpy()[:, None],
            right["size"].to_numpy(),
        )
        left_groups = left["group"].to_numpy()
        right_groups = right["group"].to_numpy()
        rows, columns = np.nonzero(is_similar & (left_groups[:, None] != right_groups))
        edges = left_groups[rows], right_groups[columns]
        return pa.table(
            list(edges if all_links else _to_star_edges(*edges)), ["key", "other"]
        )

    return tiles.groupBy("pivot", "low", "high").applyInArrow(
        compare_tile, "key long, other long"
    )


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets of two tables by multiplying incidence matrices."""
    sides = [side["tokens"].combine_chunks() for side in (left, right)]
    common_tokens = pd.Index(
        np.intersect1d(*(side.flatten().to_numpy() for side in sides))
    )
    coordinates = [
        (
            pc.list_parent_indices(side).to_numpy(),
            common_tokens.get_indexer(side.flatten().to_numpy()),
        )
        for side in sides
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_tokens), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(common_tokens) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from every node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]
