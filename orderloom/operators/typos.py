"""Find all pairs of strings at edit distance 1 without an all-pairs comparison.

Such strings are identical outside one short segment. Each string is split into quarters and hashed
with each quarter omitted in turn; a quarter remains a candidate only if another string produces the
same hash. Very long quarters are split again. The remaining segments are hashed with a wildcard at
each position, and strings that share a wildcard hash form a pair. The work per string grows with its
length, and the final join produces few rows beyond the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.operators.quality import find_duplicate_keys
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

_PARTS = 4
_MAX_WILDCARD_SPAN = 256


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return pairs of rows whose ``text_col`` differs by one inserted, deleted or substituted code point.

    ``text_col`` must be unique and non-null. Every column is returned twice, suffixed ``_a`` for the
    string that sorts first and ``_b`` for the other.
    """
    indexed = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
    max_length = indexed.agg(F.max(F.length(text_col))).first()[0] or 0

    # Split points must align in both strings of a pair, so they use the shorter one's length (`span`).
    # Each string is emitted twice: as the shorter or equal-length side, and as the longer side.
    spans = F.sequence(F.greatest(F.length(text_col) - 1, F.lit(0)), F.length(text_col))
    candidates = (
        indexed.repartition(get_shuffle_partitions(df.sparkSession), "_id")
        .select("_id", F.col(text_col).alias("stretch"), F.explode(spans).alias("span"))
        .withColumn("outside", F.xxhash64("span"))
    )
    while True:
        candidates = _narrow_candidates(candidates)
        max_length = max_length // _PARTS + 2
        if max_length <= _MAX_WILDCARD_SPAN:
            break

    pairs = _match_by_wildcard(candidates)
    for side in ("a", "b"):
        suffixed = indexed.toDF(*[f"{name}_{side}" for name in indexed.columns])
        pairs = lookup_join(pairs, suffixed, [f"_id_{side}"], "inner").drop(
            f"_id_{side}"
        )
    # Hashes can collide, so verify the edit distance on the original strings.
    text_a = F.col(f"{text_col}_a")
    text_b = F.col(f"{text_col}_b")
    return pairs.filter((text_a < text_b) & (F.levenshtein(text_a, text_b, 1) == 1))


def _narrow_candidates(candidates: DataFrame) -> DataFrame:
    """Split each candidate into segments and keep those whose prefix and suffix match another string's."""
    segments = (
        candidates.selectExpr("*", f"explode(sequence(0, {_PARTS - 1})) AS part")
        .selectExpr(
            "*",
            f"int(span * part div {_PARTS}) AS head",
            f"int(span - span * (part + 1) div {_PARTS}) AS tail",
        )
        .selectExpr(
            "_id",
            "substr(stretch, head + 1, length(stretch) - head - tail) AS stretch",
            "span - head - tail AS span",
            "xxhash64(outside, part, left(stretch, head), right(stretch, tail)) AS outside",
        )
    )
    shared_hashes = materialize(
        find_duplicate_keys(segments, "outside").select("outside")
    )
    return materialize(lookup_join(segments, shared_hashes, ["outside"], "left_semi"))


def _match_by_wildcard(candidates: DataFrame) -> DataFrame:
    """Hash each segment with a wildcard at every character and insertion point, and return matching ID pairs."""
    wildcards = (
        candidates.selectExpr("*", "explode(sequence(0, length(stretch))) AS head")
        .selectExpr("*", "explode(array(0, 1)) AS covered")
        .filter("head + covered <= length(stretch)")
        .selectExpr(
            "xxhash64(outside, head, left(stretch, head), substr(stretch, head + covered + 1))",
            "_id",
        )
    )
    # Size estimates ignore the explodes above, so force a sort-merge join to prevent a broadcast.
    matches = (
        wildcards.toDF("key", "_id_a")
        .hint("merge")
        .join(wildcards.toDF("key", "_id_b"), "key")
    )
    return matches.filter("_id_a != _id_b").select("_id_a", "_id_b").distinct()
