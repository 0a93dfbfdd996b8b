"""Tests comparing the generic operators with brute-force results on data with nulls, duplicates and a hot key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.functions.values import ceil_div
from orderloom.operators.asof import asof_join, asof_join_daily
from orderloom.operators.components import connected_components
from orderloom.operators.diff import diff_tables
from orderloom.operators.joins import join_on, lookup_join
from orderloom.operators.ordered import (
    last_before,
    lead_value,
    running_total,
    scan_in_order,
)
from orderloom.operators.quantiles import order_statistics
from orderloom.operators.ranking import top_per_group
from orderloom.operators.sampling import sample_per_stratum
from orderloom.operators.sessions import with_session_start
from orderloom.operators.skew import (
    HOT_KEY_MIN_ROWS,
    ROWS_PER_TASK,
    find_hot_keys,
    repeat_rows,
)
from orderloom.operators.typos import find_one_edit_pairs
from tests.helpers import (
    assert_tables_equal,
    make_df_from_columns,
    sort_rows,
    measured,
    create_session,
    collect_tuples,
)


def make_skewed_keys(size, seed=1):
    rng = random.Random(seed)
    return [
        1 if rng.random() < 0.4 else rng.choice([None] * 12 + list(range(30)))
        for _ in range(size)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(as_if_huge, how, null_safe):
    df = make_df_from_columns(
        as_if_huge, key=make_skewed_keys(400), left=[i % 3 for i in range(400)]
    )
    lookup_df = make_df_from_columns(
        as_if_huge, key=pa.array([1, 1, 2, None, 99], pa.int32()), right=[0, 2, 1, 1, 1]
    )
    options = {"null_safe": null_safe, "condition": F.col("left") <= F.col("right")}
    assert_tables_equal(
        lookup_join(df, lookup_df, ["key"], how, **options),
        join_on(df, lookup_df, ["key"], how, **options),
    )


def test_detects_only_skewed_keys_as_hot(as_if_huge):
    df = make_df_from_columns(as_if_huge, key=make_skewed_keys(2000))
    hot_keys = find_hot_keys(df, ["key"])
    assert sort_rows(df.filter(hot_keys.test()).distinct()) == [(1,), (None,)]
    assert find_hot_keys(as_if_huge.range(5000), ["id"]) is None


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    session.conf.set(HOT_KEY_MIN_ROWS, "1")
    df = session.range(1_200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3000 = 1 THEN -2 ELSE id END id"
    )
    hot_keys = find_hot_keys(df, ["id"])
    assert len(hot_keys.hashes) == 2 and df.filter(hot_keys.test()).count() == 400_400
    assert hot_keys.tasks > 20000 / 3


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_scans_match_window_functions(any_session, keys):
    rng = random.Random(2)
    values = [rng.choice([None] * 30 + [-2, 5]) for _ in range(500)]
    df = make_df_from_columns(
        any_session,
        key=make_skewed_keys(500),
        at=[None, *rng.sample(range(9999), 499)],
        value=values,
    )
    value = F.col("value")
    label = F.coalesce("at", F.lit(-1))
    scans = {
        "total": running_total(value),
        "last": last_before(value),
        "next": lead_value(label),
    }
    window = Window.partitionBy(*keys).orderBy("at")
    expected_df = df.withColumns(
        {
            "total": F.coalesce(F.sum(value).over(window), F.lit(0)),
            "last": F.expr("lag(value) IGNORE NULLS").over(window),
            "next": F.lead(label).over(window),
        }
    )
    assert_tables_equal(scan_in_order(df, keys, ["at"], scans), expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_large_scan_keeps_rows_per_task_bounded(spark, keys):
    session = create_session(spark, {ROWS_PER_TASK: "500", HOT_KEY_MIN_ROWS: "1"})
    df = session.range(24_000).selectExpr("id", "IF(id % 9 = 0, -1, id % 2000) AS key")
    with measured(session) as metrics:
        actual = scan_in_order(
            df, keys, ["id"], {"total": running_total(F.col("id"))}
        ).toArrow()
    assert metrics.most_rows_dealt < 2600
    assert_tables_equal(
        actual,
        df.withColumn(
            "total", F.sum("id").over(Window.partitionBy(*keys).orderBy("id"))
        ),
    )


def test_order_statistics_are_exact(any_session):
    rng = random.Random(3)
    keys = make_skewed_keys(900)
    values = [
        rng.choice([None, 7, rng.randrange(500), rng.randrange(500)]) for _ in keys
    ]
    groups = defaultdict(list)
    for key, value in zip(keys, values):
        groups[key] += [] if value is None else [value]
    expected = [
        (key, sorted(group)[(len(group) - 1) // 2], max(group))
        for key, group in groups.items()
        if group
    ]
    positions = {"median": lambda size: ceil_div(size, 2), "last": lambda size: size}
    actual_df = order_statistics(
        make_df_from_columns(any_session, key=keys, value=values),
        ["key"],
        "value",
        positions,
    )
    assert sort_rows(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_rows_per_group_for_small_and_large_counts(spark, count):
    df = spark.range(4000).withColumn("key", F.col("id") % 2)
    expected = [(i, i % 2, i // 2 + 1) for i in range(2 * count)]
    assert (
        sorted(collect_tuples(top_per_group(df, ["key"], ["id"], count, "place")))
        == expected
    )


@pytest.mark.parametrize(
    "join, version_count", [(asof_join, 40), (asof_join, 400), (asof_join_daily, 400)]
)
def test_asof_joins_select_latest_version_at_or_before_timestamp(
    any_session, join, version_count
):
    rng = random.Random(4)

    def random_timestamp(start, stop):
        return datetime(2024, 1, 1) + timedelta(hours=6 * rng.randrange(start, stop))

    versions = list(
        {
            (key, random_timestamp(0, 400))
            for key in make_skewed_keys(version_count)
            if key is not None
        }
    )
    rows = [
        (key, rng.choice([None, *[random_timestamp(-50, 450)] * 9]))
        for key in make_skewed_keys(300, seed=5)
    ] * 2
    expected = [
        (
            key,
            ts,
            max(
                (
                    valid_from
                    for k, valid_from in versions
                    if k == key and ts and valid_from <= ts
                ),
                default=None,
            ),
        )
        for key, ts in rows
    ]
    left_df = make_df_from_columns(
        any_session, key=[row[0] for row in rows], at=[row[1] for row in rows]
    )
    right_df = make_df_from_columns(
        any_session,
        key=[row[0] for row in versions],
        since=[row[1] for row in versions],
    )
    assert sort_rows(join(left_df, right_df, "key", "at", "since")) == sort_rows(
        expected
    )


def test_sessions_split_at_exact_gap_including_before_unix_epoch(any_session):
    rng = random.Random(6)
    keys = [key or 0 for key in make_skewed_keys(400)]
    base_time = datetime(1969, 12, 31, 12)
    timestamps = [
        base_time
        + timedelta(minutes=10 * rng.randrange(200), microseconds=rng.choice([0, -1]))
        for _ in keys
    ]
    expected, previous = [], None
    for key, ts in sorted(zip(keys, timestamps)):
        is_same_session = (
            previous and previous[0] == key and ts - previous[1] < timedelta(minutes=30)
        )
        previous = (key, ts, previous[2] if is_same_session else ts)
        expected.append(previous)
    actual_df = with_session_start(
        make_df_from_columns(any_session, key=keys, at=timestamps),
        "key",
        "at",
        30,
        "start",
    )
    assert sorted(collect_tuples(actual_df)) == expected


def test_connected_components_on_chain_star_and_random_graphs(any_session):
    rng = random.Random(7)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(-20, 50)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9000, n) for n in range(200, 400)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ] + [(5, 5), (7777, 7777)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    actual_df = connected_components(
        make_df_from_columns(
            any_session, a=[a for a, _ in edges], b=[b for _, b in edges]
        )
    )
    assert sorted(collect_tuples(actual_df)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def is_one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    edit_pos = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[edit_pos + 1 :] == b[edit_pos + 1 :]
        or a[edit_pos:] == b[edit_pos + 1 :]
        or a[edit_pos + 1 :] == b[edit_pos:]
    )


@pytest.mark.parametrize("longest", [40, 5000])
def test_finds_all_pairs_at_edit_distance_one_for_any_string_length(
    any_session, longest
):
    rng = random.Random(8)
    texts = {
        "".join(chars)
        for size in range(5)
        for chars in product("ab\U0001f600", repeat=size)
    }
    base_text = "".join(rng.choices("abc\u00e9", k=longest))
    for edit_pos in [
        0,
        longest // 4,
        longest // 2,
        longest - 1,
        longest,
        *rng.sample(range(longest), 10),
    ]:
        prefix = base_text[:edit_pos]
        suffix = base_text[edit_pos:]
        texts |= {
            base_text,
            prefix + suffix[1:],
            prefix + "x" + suffix,
            prefix + "y" + suffix[1:],
        }
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert (
        sorted(
            collect_tuples(
                find_one_edit_pairs(
                    make_df_from_columns(any_session, text=list(texts)), "text"
                )
            )
        )
        == expected
    )


def test_stratified_sample_depends_on_seed_but_not_input_order(spark):
    df = make_df_from_columns(
        spark, key=make_skewed_keys(3000), value=[i % 700 for i in range(3000)]
    )
    sampled_rows = sort_rows(sample_per_stratum(df, "key", 50, seed=1))
    assert sampled_rows == sort_rows(
        sample_per_stratum(df.repartition(3), "key", 50, seed=1)
    )
    assert sampled_rows != sort_rows(sample_per_stratum(df, "key", 50, seed=2))
    assert not Counter(sampled_rows) - Counter(collect_tuples(df))
    assert Counter(key for key, _ in sampled_rows) == {
        key: min(size, 50) for key, size in Counter(make_skewed_keys(3000)).items()
    }


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark):
    df = spark.range(120_000).select(
        (F.col("id") % 20).alias("key"), F.greatest("id", F.lit(40_000)).alias("value")
    )
    duplicate_counts = Counter(
        key
        for key, value in collect_tuples(sample_per_stratum(df, "key", 200, seed=1))
        if value == 40_000
    )
    assert len(duplicate_counts) == 20 and all(
        40 <= count <= 95 for count in duplicate_counts.values()
    )
    assert sum(duplicate_counts.values()) / 4000 == pytest.approx(1 / 3, abs=0.025)


def test_repeats_rows_across_chunk_boundary(spark):
    counts = [1, 2, 10_000, 10_001, 25_000]
    repeated_df = repeat_rows(make_df_from_columns(spark, times=counts), F.col("times"))
    assert sorted(collect_tuples(repeated_df.groupBy("times").count())) == list(
        zip(counts, counts)
    )


def test_diff_detects_removed_duplicates_and_values_swapped_between_rows(spark):
    notes = ["a", "a", "a", "b", None, ""]
    old_df = make_df_from_columns(
        spark, id=[1, 1, 2, 2, 3, None], usd=[1.0, 1.0, 1.0, 2.0, 5.0, 1.0], note=notes
    )
    new_df = make_df_from_columns(
        spark,
        id=[1, 2, 2, 3, None],
        usd=[1.0, 1.0, 2.0, 5.0, 1.0],
        note=["a", "b", "a", None, None],
    )
    diff_df = diff_tables(old_df, new_df, "id", "usd").select(
        "id", "old_rows", "new_rows", "changed_columns"
    )
    assert sort_rows(diff_df) == [(1, 2, 1, []), (2, 2, 2, []), (None, 1, 1, ["note"])]
    assert diff_tables(old_df, old_df, "id", "usd").isEmpty()
