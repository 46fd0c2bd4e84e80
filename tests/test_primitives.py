"""Tests of distributed primitives against brute-force results, with groups spanning many partitions."""

import random
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from casewright.primitives import skew
from casewright.primitives.edits import apply_edits, build_cell_edits, combine_edits
from casewright.primitives.episodes import aggregate_by_time_slot, with_episode_start
from casewright.primitives.graph import find_connected_components, find_roots
from casewright.primitives.intervals import find_gaps, find_overlapping_pairs
from casewright.primitives.lists import collect_list_per_label
from casewright.primitives.merge import update_from, upsert
from casewright.primitives.ordering import (
    number_rows,
    with_running_total,
    with_next_row,
)
from casewright.primitives.skew import id_block, salted_join, with_group_aggregates
from tests.helpers import assert_rows_equal, at, get_max_partition_fraction

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def grouped_values(rng):
    """Return (group, value) rows with distinct values, skewed so that about half are in group 0."""
    return [
        (rng.choice([0, rng.randrange(40)]), value)
        for value in rng.sample(range(9999), 900)
    ]


def group_rows_by_key(rows):
    return [
        list(group_rows)
        for _, group_rows in groupby(sorted(rows), key=lambda row: row[0])
    ]


def test_number_rows(spark, grouped_values):
    df = spark.createDataFrame(grouped_values, "g long, v long")
    expected = [
        (*row, row_number)
        for group_rows in group_rows_by_key(grouped_values)
        for row_number, row in enumerate(reversed(group_rows), 1)
    ]
    assert_rows_equal(number_rows(df, ["g"], [F.desc("v")], "n"), "g v n", expected)


def test_with_next_row(spark, grouped_values):
    df = spark.createDataFrame(grouped_values, "g long, v long")
    expected = [
        (*row, next_row[1])
        for group_rows in group_rows_by_key(grouped_values)
        for row, next_row in pairwise([*group_rows, (None, None)])
    ]
    assert_rows_equal(with_next_row(df, ["g"], ["v"], ["v"]), "g v next.v", expected)


def test_group_aggregates_skip_null_keys_and_rows_excluded_by_needed_by(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None)], "id long, g string"
    )
    counts_df = with_group_aggregates(
        df, ["g"], {"n": F.count("*")}, "id", needed_by=F.col("id") > 1
    )
    assert_rows_equal(counts_df, "id n", [(1, None), (2, 2), (3, 1), (4, None)])


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_spread_across_partitions(spark, hot_key):
    df = spark.range(200_000).withColumn(
        "g", F.when(F.col("id") > 9, hot_key).otherwise(1)
    )
    counts_df = with_group_aggregates(df, ["g"], {"n": F.count("*")}, id_block("id"))
    assert get_max_partition_fraction(counts_df) < 0.25
    lookup_df = spark.createDataFrame([(0, "hot"), (1, "cold")], "g int, name string")
    joined_df = salted_join(df, lookup_df, ["g"], id_block("id"), "left")
    assert get_max_partition_fraction(joined_df) < 0.25
    expected = [("cold", 10), ("hot" if hot_key == 0 else None, 199_990)]
    assert_rows_equal(joined_df.groupBy("name").count(), "*", expected)


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_filter_by_keys_avoids_skew_on_hot_key(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    df = spark.range(0, 8000, 1, 8).selectExpr("id", "id % 2 AS key")
    filtered_df = skew.filter_by_keys(df, spark.range(1).toDF("key"), "id")
    assert (
        filtered_df.count() == 4000 and get_max_partition_fraction(filtered_df) < 0.25
    )


def test_update_and_upsert_can_write_nulls(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "k long, v string, w string"
    )
    changes_df = spark.createDataFrame([(1, None), (3, "c")], "k long, v string")
    updated_rows = [(1, None, "x"), (2, "b", "y")]
    assert_rows_equal(update_from(target_df, changes_df, ["k"]), "*", updated_rows)
    assert_rows_equal(
        upsert(target_df, changes_df, ["k"]), "*", [*updated_rows, (3, "c", None)]
    )


def test_find_gaps(spark, rng):
    rows = [(0, rng.randrange(3000)) for _ in range(4000)]
    rows += [(1, number) for number in (0, 63, 64, 127, 129, 10**18 - 1)]
    rows += [(2, number) for number in range(60, 400)] + [(3, 5), (3, 5)]
    expected = [
        (low[0], low[1] + 1, high[1] - 1)
        for group_rows in group_rows_by_key(set(rows))
        for low, high in pairwise(group_rows)
        if high[1] - low[1] > 1
    ]
    df = spark.createDataFrame(rows, "g long, number long")
    assert_rows_equal(find_gaps(df, ["g"], "number"), "*", expected)


def test_find_overlapping_pairs(spark, rng):
    bounds = [
        (0, 0),
        (0, 15),
        (16, 31),
        (16, 31),
        (255, 256),
        (0, 10**18 - 1),
        (10**17, 10**17),
    ]
    for low in rng.choices(range(6000), k=250):
        bounds.append(
            (low, low + rng.choice([0, 1, 14, 15, 16, 29, 255, 256, 700, 4095]))
        )
    ranges = [
        (index % 2 * (index > 9), index, *pair) for index, pair in enumerate(bounds)
    ]
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(ranges, 2)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    df = spark.createDataFrame(ranges, "g long, id long, low long, high long")
    assert_rows_equal(find_overlapping_pairs(df, ["g"]), "*", expected)


def test_episodes_split_on_inactivity_gap(spark, rng):
    gap = timedelta(seconds=5)
    delays = [
        timedelta(0),
        timedelta(seconds=1.7),
        gap,
        gap + timedelta(microseconds=1),
    ]
    events, expected = [], []
    for group, ts in enumerate([at("06-30 23:59"), at("01-01").replace(year=1969)]):
        expected.append([group, ts, 0])
        for delay in [timedelta(0), *rng.choices(delays, k=300)]:
            ts += delay
            if delay > gap:
                expected.append([group, ts, 0])
            expected[-1][2] += 1
            events.append((group, ts))
    df = spark.createDataFrame(events, "g long, ts timestamp_ntz")
    spans_df = with_episode_start(
        aggregate_by_time_slot(df, ["g"], gap, F.count("*").alias("n")), ["g"], gap
    )
    assert_rows_equal(
        spans_df.groupBy("g", "episode_start").sum("n"), "*", list(map(tuple, expected))
    )


@pytest.mark.parametrize("length", [1, 3, 4, 5, 16, 17, 70])
def test_find_roots(spark, length):
    chain = [(1, node, node - 1) for node in range(1, length + 1)]
    cycle_with_tail = [(2, 1, 2), (2, 2, 3), (2, 3, 1), (2, 4, 3), (2, 5, 4)]
    df = spark.createDataFrame(
        chain + cycle_with_tail, "g long, node long, parent long"
    )
    expected = [(1, node, 0, node) for _, node, _ in chain]
    expected += [(2, node, None, None) for _, node, _ in cycle_with_tail]
    assert_rows_equal(find_roots(df, ["g"]), "g node root depth", expected)


def test_find_connected_components(spark, rng):
    edges = [(1, *pair) for pair in pairwise(rng.sample(range(60), 60))]
    edges += [(2, rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    edges += [(3, 999, leaf) for leaf in range(50)]
    components = {}
    for group, source, target in edges:
        merged = set().union(
            *(components.get((group, node), {node}) for node in (source, target))
        )
        components.update({(group, node): merged for node in merged})
    expected = [
        (*key, min(nodes)) for key, nodes in components.items() if key[1] != min(nodes)
    ]
    df = spark.createDataFrame(edges, "g long, source long, target long")
    assert_rows_equal(find_connected_components(df, ["g"]), "g node root", expected)


def test_pairs_of_identical_ranges_are_spread_across_partitions(spark):
    ranges_df = spark.range(2000).selectExpr(
        "1 AS scope", "id", "7L AS low", "7L AS high"
    )
    pairs_df = find_overlapping_pairs(ranges_df, ["scope"])
    assert pairs_df.count() == 2000 * 1999 // 2
    assert get_max_partition_fraction(pairs_df) < 0.25


def test_variants_of_hot_label_are_spread_across_partitions(spark):
    entries_df = spark.range(100_000).selectExpr(
        "1 AS scope",
        "'N1' AS label",
        "string(id) AS variant",
        "if(id = 5, 'Ann', NULL) AS item",
    )
    result = collect_list_per_label(
        entries_df, ["scope"], "label", "variant", "item", "items"
    )
    assert_rows_equal(
        result.groupBy("label", "items").count(), "*", [("N1", "Ann", 100_000)]
    )
    assert get_max_partition_fraction(result) < 0.25


@pytest.mark.parametrize(
    ("large_rows", "large_groups"), [(99, 99), (2, 99), (0, 1), (0, 99)]
)
def test_collect_list_per_label_is_independent_of_skew_thresholds(
    spark, monkeypatch, large_rows, large_groups
):
    monkeypatch.setattr(skew, "LARGE_GROUP_ROWS", large_rows)
    monkeypatch.setattr(skew, "MAX_LARGE_GROUPS", large_groups)
    rows = [
        *[
            (1, "n1", "B1", "b"),
            (1, "N1 ", "b1", "b"),
            (1, "n1", None, "B"),
            (1, "n1", None, None),
        ],
        *[(1, None, "B2", "a"), (1, None, "b2 ", "a"), (1, None, None, "a")],
        *[
            (1, " ", "", ""),
            (1, "", " ", "a"),
            (2, "N1", "B1", None),
            (None, "N1", "B1", "a"),
        ],
    ]
    entries_df = spark.createDataFrame(
        rows, "scope int, label string, variant string, item string"
    )
    expected = [
        *[(1, "N1 ", "B1", "B; b; b"), (1, "n1", None, "B; b; b")],
        *[(1, None, "B2", None), (1, None, None, None)],
        *[(1, "", "", "; a"), (2, "N1", "B1", None), (None, "N1", "B1", None)],
    ]
    result = collect_list_per_label(
        entries_df, ["scope"], "label", "variant", "item", "items"
    )
    assert_rows_equal(result, "*", expected)


def test_edits_apply_until_source_value_changes(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, a string, b string")

    original_df = make_df((1, "x", "x"), (2, None, "x"), (3, "y", "x"))
    first_edits = build_cell_edits(original_df, ["key"], {"a": ("a", F.lit("y"))})
    assert_rows_equal(first_edits, "key", [(1,), (2,)])
    current_df = make_df(
        (1, "typed", "x"), (2, None, "x"), (3, "y", "x"), (4, "x", "x")
    )
    assert_rows_equal(
        apply_edits(current_df, first_edits),
        "key a",
        [(1, "typed"), (2, "y"), (3, "y"), (4, "x")],
    )

    null_string = F.lit(None).cast("string")
    edited_df = apply_edits(current_df, first_edits).filter("key = 2")
    second_edits = build_cell_edits(
        edited_df, ["key"], {"a": ("a", null_string), "b": ("b", null_string)}
    )
    assert_rows_equal(
        combine_edits(current_df, first_edits, second_edits),
        "*",
        [(2, None, ("x", None))],
    )


def test_running_total_accumulates_across_partitions(spark, rng):
    rows = [(rng.choice([1, 1, 1, 2, 3]), key, rng.randrange(9)) for key in range(600)]
    df = spark.createDataFrame(rows, "team int, key int, size int")
    result = with_running_total(df, ["team"], [F.desc("key")], "size", "total")
    expected = [
        (key, sum(row[2] for row in rows[key:] if row[0] == team))
        for team, key, _ in rows
    ]
    assert_rows_equal(result, "key total", expected)
    assert get_max_partition_fraction(result) < 0.5
