"""Tests for distributed operators against brute force, with low thresholds to cover every path."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import lit, repeat

from caserelay.operators.changes import changed_since, get_latest_per_key, split_by_time
from caserelay.operators.components import connected_components, link_by_shared_values
from caserelay.operators.skew import (
    MAX_BROADCAST_KEYS,
    HotKeySalter,
    broadcast_if_small,
    salted_left_join,
    broadcast_keys_if_small,
    salted_lookup_join,
)
from caserelay.schema import BIGINT, TIMESTAMP, build_schema
from caserelay.session import session_settings, create_small_df
from tests.brute_force import find_connected_components
from tests.building import day, get_physical_plan
from tests.comparing import collect_sorted_rows


def make_bigint_df(spark, rows, *columns):
    return create_small_df(spark, rows, build_schema(**dict.fromkeys(columns, BIGINT)))


def make_timestamped_df(spark, rows):
    return create_small_df(
        spark, rows, build_schema(id=BIGINT, updated_at=TIMESTAMP, value=BIGINT)
    )


def test_cursor_is_exclusive_and_upper_bound_is_inclusive(spark):
    df = make_timestamped_df(
        spark, [(0, None, 0), *((n, day(n), 0) for n in (1, 2, 3))]
    )
    assert collect_sorted_rows(changed_since(df, day(1), until=day(2)), "id") == [(2,)]
    batches = split_by_time(df, "updated_at", day(2), day(3))
    assert [collect_sorted_rows(batch, "id") for batch in batches] == [
        [(1,)],
        [(2,)],
        [(3,)],
    ]


def test_latest_per_key_ranks_nulls_last_and_prunes_before_shuffle(spark):
    df = make_timestamped_df(
        spark, [(1, None, 9), *[(1, day(1), 1)] * 2, (2, None, 1), (2, None, 2)]
    )
    latest = get_latest_per_key(df, ["id"], ["updated_at", "value"])
    latest_with_ties = get_latest_per_key(
        df, ["id"], ["updated_at", "value"], keep_ties=True
    )
    assert collect_sorted_rows(latest) == [(1, day(1), 1), (2, None, 2)]
    assert collect_sorted_rows(latest_with_ties) == [
        (1, day(1), 1),
        (1, day(1), 1),
        (2, None, 2),
    ]
    assert "1, Partial" in get_physical_plan(
        latest
    ) and "1, Partial" in get_physical_plan(latest_with_ties)


def test_keys_are_broadcast_only_within_count_limit(spark):
    assert broadcast_keys_if_small(spark.range(MAX_BROADCAST_KEYS), ["id"]) is not None
    assert broadcast_keys_if_small(spark.range(MAX_BROADCAST_KEYS + 1), ["id"]) is None


def test_lookup_is_broadcast_only_within_size_limit(spark):
    lookup = spark.range(10).withColumn("name", repeat(lit("x"), 1_000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_bytes, strategy in (
            (20_000, "BroadcastHashJoin"),
            (5_000, "SortMergeJoin"),
        ):
            joined = spark.range(100).join(broadcast_if_small(lookup, max_bytes), "id")
            assert strategy in get_physical_plan(joined)


def test_salted_joins_match_unsalted_joins_and_distribute_hot_key(spark):
    rows = (
        [(7, n) for n in range(90)]
        + [(8, 0)] * 30
        + [(None, 1)] * 20
        + [(1, 1), (2, 2)]
    )
    skewed = make_bigint_df(spark, rows, "key", "n")
    lookup = make_bigint_df(spark, [(7, 70), (8, 80), (1, 10), (3, 30)], "key", "found")
    salted = HotKeySalter.find(skewed, ["key"], hot_rows=10).scatter(
        skewed, "lane", ["n"]
    )
    assert (
        max(Counter(collect_sorted_rows(salted.filter("key = 7"), "lane")).values())
        < 30
    )
    for how in ("inner", "left"):
        joined = salted_lookup_join(skewed, lookup, ["key"], ["n"], how, hot_rows=10)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            skewed.join(lookup, "key", how)
        )
    left_joined = salted_left_join(lookup, skewed, "key", hot_rows=10)
    assert collect_sorted_rows(left_joined) == collect_sorted_rows(
        lookup.join(skewed, "key", "left")
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, 300 + leaf) for leaf in range(50)),
        *((500 + pair, 600 + pair) for pair in range(20)),
        (500, 600),
        (2**62, 2**62),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_bigint_df(spark, edges, "a", "b")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == find_connected_components(edges[:-1])


def test_shared_value_produces_one_edge_per_node(spark):
    node_values = make_bigint_df(
        spark, [(node, 1) for node in range(100)] + [(100, 2)], "node", "value"
    )
    assert collect_sorted_rows(link_by_shared_values(node_values, ["value"])) == [
        (0, b) for b in range(100)
    ]
