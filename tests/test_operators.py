"""Tests comparing the skew-resistant operators with naive reference implementations."""

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsift.operators import graph, lookup
from cardsift.operators.correlation import pairwise_correlations
from cardsift.operators.quantiles import amount_percentiles
from cardsift.operators.sequences import with_next, with_previous, with_running_totals
from cardsift.operators.slices import Slices
from cardsift.session import configured
from tests.builders import make_df, values
from tests.compare import assert_same_rows, collect_rows

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MEMBERSHIP_SCHEMA = "member bigint, hub bigint"


@pytest.fixture(scope="module")
def events(spark):
    """Return events with few groups, many tied timestamps and null values, including leading nulls."""
    rng = Random(3)
    groups = [None, "", "a", "a", "a", '"\\', "￿", "𝔸"]
    times = [rng.choice([0, 5, 5, 5, rng.randrange(50)]) for _ in range(300)]
    rows = [
        (rng.choice(groups), t, n, rng.choice([None, 1, -4, 9]) if t else None)
        for n, t in enumerate(times)
    ]
    return make_df(spark, rows, "g string, t bigint, id bigint, x bigint")


@pytest.mark.parametrize("n_slices", [1, 7, 1000])
def test_lag_and_lead_match_unsliced_window(events, n_slices):
    slices = Slices.of(events, ["g", "t", "id"], n_slices)
    window = Window.partitionBy("g").orderBy("t", "id")
    for sliced_fn, window_fn in ((with_previous, F.lag), (with_next, F.lead)):
        expected = events.withColumn("y", window_fn("x").over(window))
        assert_same_rows(
            collect_rows(sliced_fn(events, "g", slices, {"y": "x"})),
            collect_rows(expected),
        )


@pytest.mark.parametrize(("group", "n_slices"), [([], 1), ([], 1000), (["g"], 13)])
def test_running_totals_match_unsliced_window(events, group, n_slices):
    slices = Slices.of(events, [*group, "t", "id"], n_slices)
    sliced = slices.numbered(events, "slice")
    window = Window.partitionBy(*group)
    expected = collect_rows(
        sliced.select(
            "*", F.sum("x").over(window.orderBy("t", "id")), F.sum("x").over(window)
        )
    )
    for buckets in ("slice", slices):
        assert_same_rows(
            collect_rows(
                with_running_totals(
                    sliced, group, ["t", "id"], buckets, {"y": F.col("x")}
                )
            ),
            expected,
        )


def test_slices_stay_balanced_with_skewed_key_and_timestamp(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 7, id % 1000) AS card", "if(id % 2 = 0, 0, id) AS t", "id"
    )
    sizes = values(
        Slices.of(df, df.columns, 50).numbered(df, "slice").groupBy("slice").count(),
        "count",
    )
    assert sizes[-1] < 2.5 * 200_000 / 50


def test_slice_count_scales_with_row_count(spark):
    assert [
        len(Slices.of(spark.range(n_rows), ["id"]).cuts) + 1
        for n_rows in (10**6, 6 * 10**7)
    ] == [8, 30]


def test_slices_from_empty_input_assign_all_rows_to_one_slice(events):
    assert set(
        values(Slices.of(events.limit(0), ["t"]).numbered(events, "slice"), "slice")
    ) == {0}


def test_percentiles_interpolate_like_numpy(events):
    amounts = events.selectExpr("g", "CAST(x * t * t / 7 AS DECIMAL(12, 2)) AS amount")
    by_group = defaultdict(list)
    percents = [0, 25, 95, 100]
    for group, amount in amounts.dropna(subset="amount").collect():
        by_group[group].append(float(amount))
    percentiles = amount_percentiles(amounts, ["g"], "amount", percents)
    actual = {group: list(map(float, rest)) for group, *rest in percentiles.collect()}
    assert actual == {
        group: pytest.approx(np.percentile(samples, percents))
        for group, samples in by_group.items()
    }


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join_without_hot_key_skew(spark, how):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = spark.range(0, 60_000, 2).selectExpr("id AS k", "-id AS v")
    with configured(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = lookup.join_lookup(df, lookup_df, ["k"], how)
        assert_same_rows(
            collect_rows(joined), collect_rows(df.join(lookup_df, "k", how))
        )
        # Each of the eight input partitions holds 1/8 of a hot key's rows; no output partition may hold more.
        before, after = (
            values(frame.groupBy(F.spark_partition_id(), "k").count(), "count")
            for frame in (df, joined)
        )
        assert after[-1] == before[-1]


@pytest.mark.parametrize("limit", [0, lookup.MAX_BROADCAST_BYTES])
def test_group_metrics_join_is_null_safe_with_and_without_broadcast(
    spark, events, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    df = events.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100))))
    with configured(spark, NO_AUTOMATIC_BROADCAST):
        joined = lookup.join_group_metrics(df, df.groupBy("g").count(), ["g"])
        assert_same_rows(
            collect_rows(joined),
            collect_rows(df.select("*", F.count("*").over(Window.partitionBy("g")))),
        )


@pytest.mark.parametrize(("limit", "n_rows"), [(0, 9), (lookup.MAX_BROADCAST_BYTES, 2)])
def test_pruning_uses_key_range_for_large_batch_and_exact_keys_for_small_batch(
    spark, monkeypatch, limit, n_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    batch = make_df(spark, [(3,), (3,), (None,), (8,), (-1,)], "id bigint")
    remaining_ids = values(
        lookup.prune_to_batch_keys(spark.range(1000), batch, ["id"]), "id"
    )
    assert len(remaining_ids) == n_rows and {3, 8} <= set(remaining_ids)


def test_few_rows_with_long_strings_exceed_broadcast_limit(spark):
    def measure_size(length: int) -> lookup.Measured:
        return lookup.Measured.of(
            spark.range(40).selectExpr(
                "id", f"struct(array(repeat('x', {length}))) AS nested"
            )
        )

    assert measure_size(100)[1:] == (40, True)
    assert measure_size(1 << 20)[1:] == (40, False)


def breadth_first_search(memberships: list[tuple], sources: set) -> dict:
    """Map each reachable member to (hop count, nearest source), breaking ties by lowest source ID."""
    visited, frontier, hops = {}, {member: member for member in sources}, 0
    while frontier:
        visited |= {member: (hops, source) for member, source in frontier.items()}
        hub_sources = [
            (hub, frontier[member]) for member, hub in memberships if member in frontier
        ]
        reached = [
            (member, source)
            for member, hub in memberships
            for frontier_hub, source in hub_sources
            if frontier_hub == hub
        ]
        frontier = {
            member: source
            for member, source in sorted(reached, reverse=True)
            if member not in visited
        }
        hops += 1
    return visited


def build_chain_and_star_graph(chain_length: int) -> list[tuple]:
    rng = Random(5)
    ids = rng.sample(range(-10_000, 10_000), chain_length + 160)
    chain_edges = [
        (member, index + offset)
        for index, member in enumerate(ids[:chain_length])
        for offset in (0, 1)
    ]
    star_edges = [(member, -1) for member in ids[chain_length : chain_length + 100]]
    random_edges = [
        (rng.choice(ids[chain_length + 100 :]), rng.randrange(-60, -2))
        for _ in range(70)
    ]
    return sorted({*chain_edges, *star_edges, *random_edges})


@pytest.mark.parametrize(
    ("chain", "limit"), [(400, lookup.MAX_BROADCAST_BYTES), (20, 0)]
)
def test_connected_components_match_bfs(spark, monkeypatch, chain, limit):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    memberships = build_chain_and_star_graph(chain)
    components = defaultdict(set)
    labelled = graph.connected_members(
        graph.Memberships(make_df(spark, memberships, MEMBERSHIP_SCHEMA))
    ).collect()
    for member, component in labelled:
        components[component].add(member)
    assert sorted(row.member for row in labelled) == sorted(
        {member for member, _ in memberships}
    )
    assert all(
        members == breadth_first_search(memberships, {min(members)}).keys()
        for members in components.values()
    )


def test_long_chain_needing_many_iterations_converges_to_one_component(spark):
    chain = spark.range(30_000).selectExpr(
        "id AS member", "explode(array(id, id + 1)) AS hub"
    )
    components = (
        graph.connected_members(graph.Memberships(chain)).groupBy("component").count()
    )
    assert values(components, "count") == [30_000]


def test_isolated_members_form_singleton_components(spark):
    labelled = graph.connected_members(
        graph.Memberships(make_df(spark, [(1, 1), (2, 2), (2, 3)], MEMBERSHIP_SCHEMA))
    )
    assert len(set(values(labelled, "component"))) == 2


def assert_distances(
    spark, memberships: graph.Memberships, edges: list[tuple], sources: set
) -> None:
    actual = graph.shortest_distances(
        memberships, make_df(spark, [(member,) for member in sources], "member bigint")
    )
    assert_same_rows(
        collect_rows(actual),
        [
            (member, *label)
            for member, label in breadth_first_search(edges, sources).items()
        ],
    )


def test_shortest_distances_match_bfs(spark):
    edges = build_chain_and_star_graph(41)
    sources = {member for member, hub in edges if hub in (0, 41, -7, -8, -9)}
    assert_distances(
        spark,
        graph.Memberships(make_df(spark, edges, MEMBERSHIP_SCHEMA)),
        edges,
        sources,
    )


def test_large_bicliques_give_exact_distances_and_components_without_materializing_all_edges(
    spark,
):
    # Two large bicliques share only their highest hub ID and have short chains attached. A third has no members.
    bicliques = [
        (range(100, 140), range(0, 30)),
        (range(200, 240), [*range(-30, 0), 29]),
        ([], range(50, 90)),
        ([1, 1], [28]),
        ([2], [-1, 60]),
        ([3], [60]),
        ([4], [61]),
    ]
    members, hubs = (
        make_df(
            spark,
            [(n, node) for n, sides in enumerate(bicliques) for node in sides[side]],
            f"occasion int, {field_ddl}",
        )
        for side, field_ddl in enumerate(MEMBERSHIP_SCHEMA.split(", "))
    )
    memberships = graph.Memberships.from_occasions(members, hubs)
    edges = [edge for sides in bicliques for edge in product(*sides)]
    assert (
        memberships.pairs.count()
        <= graph.CROWD_HUBS * members.count() + hubs.count()
        < len(edges) / 2
    )
    assert_distances(spark, memberships, edges, {1})
    assert_distances(spark, memberships, edges, {139, 3})
    assert values(
        graph.connected_members(memberships).groupBy("component").count(), "count"
    ) == [1, 83]


def test_correlations_handle_missing_values_large_offsets_and_pairwise_constant_columns(
    spark,
):
    rng = np.random.default_rng(2)
    base = rng.normal(size=2000)
    is_missing = rng.random(2000) < 0.5
    columns = {
        "far": 1e9 + base + rng.normal(size=2000),
        "gappy": np.where(is_missing, np.nan, base),
        "flat_there": np.where(is_missing, base, 0.1),
        "wild_elsewhere": np.where(is_missing, 1e12, base / 1000),
        "lone": np.where(np.arange(2000) == 3, 1.0, np.inf),
    }
    df = make_df(
        spark,
        list(zip(*columns.values())),
        ", ".join(f"{name} double" for name in columns),
    ).repartition(5)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        actual = pairwise_correlations(df, list(columns)).collect()
    assert len(actual) == 10
    for a, b, n_pairs, correlation in actual:
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][both_finite]
        y = columns[b][both_finite]
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        assert n_pairs == both_finite.sum()
        assert correlation == (
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-7) if has_variance else None
        )
