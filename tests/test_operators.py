"""Tests comparing operators with plain Python or Spark window equivalents on data with a hot key, ties and nulls."""

import random
import re
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, rank, row_number, spark_partition_id

from tests.compare import assert_same_rows, collect_rows
from tests.tables import day
from tillhouse.operators.components import with_component
from tillhouse.operators.groups import find_duplicate_candidates, with_group_totals
from tillhouse.operators.history import (
    get_latest_daily_records,
    value_as_of,
    build_scd2_history,
    with_timeline,
)
from tillhouse.operators.joins import (
    BROADCAST_BYTES,
    fits_broadcast,
    join_lookup,
    filter_existing_keys,
)
from tillhouse.operators.pairs import build_basket_items, find_frequent_pairs
from tillhouse.operators.ranking import with_rank, with_surrogate_key
from tillhouse.operators.round_robin import round_robin_assign
from tillhouse.operators.sizes import estimate_stored_bytes
from tillhouse.sources.storage import materialize

NO_BROADCAST = {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def table(spark):
    """Return a factory that materializes Python rows as a multi-file table."""

    def create_table(columns: str, rows: list[tuple]):
        arrow_table = pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
        return materialize(spark.createDataFrame(arrow_table).repartition(8))

    return create_table


@pytest.fixture(scope="module")
def skewed(table):
    """Return a skewed DataFrame in which a third of the rows share the same group and value."""
    rng = random.Random(5)
    groups = ["a", "a", "b", "", None, 'quo"te\\', "😀", *map(str, range(5))]

    def random_group_and_value() -> tuple:
        return rng.choice(groups), rng.choice(
            [None, *(Decimal(rng.randrange(-900, 900)) / 100 for _ in range(9))]
        )

    return table(
        "id grp value",
        [
            (n, *(("a", Decimal(0)) if n % 3 == 0 else random_group_and_value()))
            for n in range(9000)
        ],
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("slices", [1, 2, 7, 300])
@pytest.mark.parametrize(
    "partition_by, descending", [([], False), (["grp"], False), (["grp"], True)]
)
def test_ranks_and_running_totals_match_window_functions(
    skewed, partition_by, descending, slices
):
    window = Window.partitionBy(*partition_by).orderBy(
        desc("value") if descending else asc("value")
    )
    expected_df = skewed.select("*", rank().over(window), F.sum("id").over(window))
    result_df = with_rank(
        skewed,
        "rank",
        ["value"],
        partition_by,
        descending,
        running={"so_far": "id"},
        slices=slices,
    )
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.mark.parametrize("slices", [1, 5, 300])
def test_surrogate_keys_follow_sort_order(skewed, slices):
    expected_df = skewed.select(
        "*", row_number().over(Window.orderBy("grp", "value", "id")) * 3 + 2**40 - 3
    )
    result_df = with_surrogate_key(
        skewed, "key", ["grp", "value", "id"], start=2**40, step=3, slices=slices
    )
    assert_same_rows(result_df, collect_rows(expected_df))


def test_surrogate_keys_are_contiguous_with_ties(skewed):
    keys_df = with_surrogate_key(skewed, "key", ["grp"], slices=20).select("key")
    assert sorted(key for [key] in collect_rows(keys_df)) == list(range(1, 9001))


@pytest.mark.parametrize("slices", [1, 8, 300])
def test_group_totals_match_window_aggregates(skewed, slices):
    aggregations = {"n": F.count("*"), "first": F.min("id")}
    expected_df = skewed.select(
        "*",
        *(
            agg.over(Window.partitionBy("grp", "value"))
            for agg in aggregations.values()
        ),
    )
    assert_same_rows(
        with_group_totals(skewed, ["grp", "value"], aggregations, slices),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("slices", [1, 8, 300])
def test_precomputed_group_totals_match_window_aggregates(skewed, slices):
    keys = ["grp", "value"]
    aggregations = {"first": F.min("id")}
    totals_df = skewed.groupBy(*keys).agg(
        F.min("id").alias("first"), F.count("*").alias("row_count")
    )
    expected_df = skewed.withColumn(
        "first", F.min("id").over(Window.partitionBy(*keys))
    )
    assert_same_rows(
        with_group_totals(skewed, keys, aggregations, slices, totals_df),
        collect_rows(expected_df),
    )


def test_hot_key_is_detected_from_precomputed_group_totals(skewed, configure):
    configure(NO_BROADCAST | FIXED_PARTITIONS)
    totals_df = skewed.groupBy("value").agg(F.count("*").alias("row_count"))
    assert (
        max_partition_share(
            with_group_totals(
                skewed, ["value"], {"row_count": F.count("*")}, 64, totals_df
            )
        )
        < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(skewed, table, configure, how):
    lookup_df = table(
        "grp label", [("a", 1), ("a", 2), ("b", 3), (None, 4), ("unused", 5)]
    )
    configure(NO_BROADCAST)
    assert_same_rows(
        join_lookup(skewed, lookup_df, "grp", how),
        collect_rows(skewed.join(lookup_df, "grp", how)),
    )


def test_key_filter_avoids_shuffle_join_when_keys_exceed_broadcast_limit(
    spark, table, configure, capsys
):
    existing_keys = [key for key in range(-3000, 3000) if key % 7] + [2**40]
    configure({BROADCAST_BYTES: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = filter_existing_keys(
        spark.range(-4000, 4000), table("id", [(key,) for key in existing_keys]), "id"
    )
    assert sorted(key for [key] in collect_rows(result_df)) == existing_keys[:-1]
    result_df.explain()
    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {"BroadcastHashJoin"}


def test_hot_key_is_split_across_partitions(skewed, table, configure):
    lookup_df = table("grp label", [("a", 1), ("b", 2)])
    configure(NO_BROADCAST | FIXED_PARTITIONS)
    assert max_partition_share(skewed.join(lookup_df, "grp", "left")) > 1 / 3
    assert max_partition_share(join_lookup(skewed, lookup_df, "grp", "left")) < 0.25
    assert (
        max_partition_share(with_rank(skewed, "rank", ["value"], ["grp"], slices=64))
        < 0.15
    )
    assert (
        max_partition_share(with_surrogate_key(skewed, "key", ["grp", "id"], slices=64))
        < 0.15
    )
    assert (
        max_partition_share(
            with_group_totals(skewed, ["value"], {"n": F.count("*")}, slices=64)
        )
        < 0.15
    )


def test_hot_key_in_single_input_partition_is_split(spark, table, configure):
    clustered_df = spark.range(0, 24_000, 1, 3).selectExpr(
        "id", "IF(id < 8000, 0, id) AS key"
    )
    lookup_df = table("key label", [(0, "hot")])
    configure(NO_BROADCAST | FIXED_PARTITIONS)
    assert (
        max_partition_share(join_lookup(clustered_df, lookup_df, "key", "left")) < 0.15
    )


def test_broadcast_check_uses_uncompressed_size(spark, configure):
    wide_df = materialize(
        spark.range(20_000).selectExpr("id", "repeat('garden ', 40) || id % 3 AS name")
    )
    configure({BROADCAST_BYTES: str(1024**2)})
    assert estimate_stored_bytes(wide_df) < 1024**2
    assert not fits_broadcast(wide_df)
    assert fits_broadcast(wide_df.select("id"))


def test_round_robin_avoids_shuffle_join_for_noncontiguous_keys(
    spark, configure, capsys
):
    key_dfs = [
        materialize(spark.range(0, 3 * size, 3).toDF(f"key_{size}"))
        for size in (30_000, 8_000, 240)
    ]
    configure({"spark.sql.adaptive.enabled": "false"})
    round_robin_assign(spark.range(500_000), "id", *key_dfs).explain()
    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {"BroadcastHashJoin"}


@pytest.mark.parametrize("keys", [[40, 5, 9], [7, 8, 9]])
def test_round_robin_assigns_keys_in_sorted_order(spark, table, keys):
    assigned_df = round_robin_assign(
        spark.range(5), "id", table("key", [(key,) for key in keys])
    )
    assert sorted(collect_rows(assigned_df)) == [
        (row_id, sorted(keys)[row_id % 3]) for row_id in range(5)
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_connected_components_of_chain_star_cycle_and_pair(table, configure, settings):
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(n, 1000) for n in range(1001, 4000)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    configure(settings)
    nodes_by_component = {}
    for a, b, component in collect_rows(
        with_component(
            table(
                "a b",
                chain_edges + star_edges + cycle_edges + [(2**50, 5000), (6000, 6000)],
            )
        )
    ):
        nodes_by_component.setdefault(component, set()).update((a, b))
    expected = [
        [-3, -2, -1],
        [*range(201)],
        [*range(1000, 4000)],
        [5000, 2**50],
        [6000],
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("min_baskets, block_size", [(3, 256), (3, 4), (1, 4), (5, 1)])
def test_frequent_pairs_match_brute_force_counts(table, min_baskets, block_size):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [60, 55, 30, 30, 12, *rng.choices(range(1, 7), k=200)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items_df = table(
        "basket item",
        [
            (str(basket_id), item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(
            build_basket_items(items_df, "basket", "item"), min_baskets, block_size
        ),
        expected,
    )


def test_two_full_catalog_baskets_do_not_cause_pair_explosion(table):
    large_basket_rows = [
        (basket, item) for basket in ("w1", "w2") for item in range(100_000)
    ]
    items_df = table(
        "basket item",
        [
            *large_basket_rows,
            ("small", 4),
            ("small", 9),
            ("small", 9),
            (None, 4),
            (None, 5),
        ],
    )
    assert collect_rows(
        find_frequent_pairs(
            build_basket_items(items_df, "basket", "item"), min_baskets=3
        )
    ) == [(4, 9, 3)]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_value_as_of_returns_latest_change_on_or_before_date(
    table, configure, settings
):
    rng = random.Random(7)
    ids = ["busy"] * 40 + ["calm", "Calm", None]
    changes = [
        (n, rng.choice(ids), day(rng.randrange(300)), rng.choice([1, 2, 3, None]))
        for n in range(400)
    ]
    events = [
        (rng.choice([*ids, "new"]), day(rng.randrange(-5, 320))) for _ in range(4000)
    ]

    def get_expected_value(entity_id, event_date):
        prior_changes = [
            (effective_date, n, value)
            for n, key, effective_date, value in changes
            if key == entity_id and effective_date <= event_date
        ]
        return max(prior_changes)[2] if prior_changes and entity_id else None

    configure(settings)
    changes_df = table("change_id id effective_date value", changes)
    history_df = build_scd2_history(
        get_latest_daily_records(changes_df, "id", ["value"]), "id", "value"
    )
    result_df = with_timeline(
        table("id day", events), history_df, "id", "value"
    ).select("id", "day", value_as_of("day"))
    assert_same_rows(
        result_df, [(*event, get_expected_value(*event)) for event in events]
    )


@pytest.mark.parametrize("limit, most_passing", [(2**26, 204), (1000, 600), (0, 5102)])
def test_duplicate_candidates_have_no_false_negatives_at_any_broadcast_limit(
    table, configure, limit, most_passing
):
    configure({BROADCAST_BYTES: str(limit)})
    duplicates = [(n, "a") for n in range(100)] * 2 + [(None, None)] * 2
    df = table("id name", duplicates + [(n, "a") for n in range(100, 5000)])
    candidate_counts = Counter(
        collect_rows(find_duplicate_candidates(df, ["id", "name"]))
    )
    assert candidate_counts >= Counter(duplicates)
    assert candidate_counts.total() <= most_passing
