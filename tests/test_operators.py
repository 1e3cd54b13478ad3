"""Test distributed operators against brute-force results, with groups spanning partitions."""

import itertools
import random
import re
import statistics
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from equilake.operators.as_of import with_max_as_of
from equilake.operators.clustering import fill_empty_clusters, with_clusters
from equilake.operators.components import with_components
from equilake.operators.correlation import (
    top_correlated_peers,
    correlated_pairs,
    correlation_links,
)
from equilake.operators.factors import leading_factors
from equilake.operators.keyed import salted_join
from equilake.operators.ordering import exact_median, with_position
from equilake.operators.regression import with_fitted_values
from equilake.operators.set_similarity import similar_sets
from equilake.operators.upsert import deduplicate_updates, upsert
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows,
    get_final_plan,
    make_df,
    settings,
)

SERIES_SCHEMA = (
    "ticker string, peer_group string, days array<int>, values array<double>"
)


@pytest.fixture(autouse=True)
def as_at_scale(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


def expected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    ("broadcast_bytes", "shuffles"),
    [("1000", False), ("80", True), ("-1", True)],
    ids=["updates fit", "only their hashes fit", "nothing fits"],
)
def test_upsert_updates_inserts_and_preserves_rows(spark, broadcast_bytes, shuffles):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    target_df = make_df(
        spark,
        "k string, v int, other string, version long",
        [("twice", 1, "x", None)] * 2
        + [(None, 1, "x", 1), ("newer", 1, "x", 9), ("k", 1, "x", 1)],
    )
    updates_df = make_df(
        spark,
        "k string, v int, version long",
        [("twice", None, 5), (None, 2, 5), ("newer", 2, 5), ("new", 2, 5)],
    )
    expected = [("twice", None, "x", 5)] * 2
    expected += [
        (None, 2, "x", 5),
        ("newer", 1, "x", 9),
        ("k", 1, "x", 1),
        ("new", 2, None, 5),
    ]
    merged_df = upsert(target_df, updates_df, ["k"], "version")
    assert_rows(merged_df, expected)
    assert (
        bool(
            re.search(
                "(SortMerge|ShuffledHash)Join.*LeftOuter", get_final_plan(merged_df)
            )
        )
        == shuffles
    )
    assert_rows(upsert(merged_df, updates_df, ["k"], "version"), expected)


def test_unversioned_updates_allow_duplicates_but_reject_conflicts(spark):
    duplicates_df = make_df(spark, "k string, v int", [("a", 1), ("a", 1)])
    assert_rows(deduplicate_updates(duplicates_df, ["k"], "version"), [("a", 1)])
    conflicting_df = make_df(spark, "k string, v int", [("a", 1), ("a", 2)])
    with pytest.raises(SparkRuntimeException, match="Conflicting updates"):
        deduplicate_updates(conflicting_df, ["k"], "version").collect()


def test_salted_join_distributes_hot_key_and_returns_all_matches(spark):
    left = [("hot", n) for n in range(90)] + [("cold", 0), ("alone", 0)]
    right = [("hot", 1), ("hot", 2), ("cold", 3), ("single", 4)]
    dfs = make_df(spark, "k string, a int", left), make_df(
        spark, "k string, b int", right
    )
    joined_df = salted_join(*dfs, "k", rows_per_salt=5)
    assert_rows(
        joined_df,
        [(k, a, b) for k, a in left for right_key, b in right if k == right_key],
    )
    assert (
        joined_df.where("k = 'hot'").select(spark_partition_id()).distinct().count()
        == 3
    )


def test_positions_and_neighbours_are_correct_across_partitions(spark):
    sizes = {"hot": 300, None: 5, "single": 1}
    rows = [
        (key, n, n if n % 3 else None)
        for key, size in sizes.items()
        for n in range(size)
    ]
    df = make_df(spark, "k string, n int, v int", rows[::-1])
    result_df = with_position(df, ["k"], ["n"], neighbours=["v"])
    values = {(key, n): (value,) for key, n, value in rows}
    assert {
        (row.k, row.n): (row.position, row.group_size, row.previous, row.next)
        for row in result_df.collect()
    } == {
        (k, n): (n, sizes[k], values.get((k, n - 1)), values.get((k, n + 1)))
        for k, n in values
    }


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)] for size in range(1, 12)
    }
    groups[None] = [rng.random() for _ in range(400)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        make_df(spark, "k int, v double", rows), ["k"], "v", "median"
    )
    assert_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_as_of_includes_same_day_and_excludes_future_events(spark):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    probes_df = make_df(
        spark, "k int, day date", [(1, day) for day in days] + [(2, days[2])]
    )
    events_df = make_df(
        spark, "k int, day date, v int", [(1, days[1], 7), (1, days[2], 5)]
    )
    result_df = with_max_as_of(probes_df, events_df, ["k"], "day", {"best": col("v")})
    assert_rows(
        result_df,
        [(1, days[0], None), (1, days[1], 7), (1, days[2], 7), (2, days[2], None)],
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(500, n) for n in range(400, 600)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    nodes_df = make_df(spark, "node int", [(node,) for node in range(800)])
    result_df = with_components(
        nodes_df, make_df(spark, "source int, target int", edges), "node"
    )
    components = expected_components(range(800), edges)
    assert_rows(
        result_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


@pytest.fixture(scope="module")
def daily_table():
    """Return a day-by-ticker table with gaps and duplicate, constant and partly constant series."""
    rng = np.random.default_rng(7)
    trends = rng.normal(size=(40, 3))
    noise = rng.normal(scale=0.6, size=(40, 24))
    pdf = pd.DataFrame(trends[:, np.arange(24) % 3] + noise).add_prefix("T")
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["copy"], pdf["constant"] = pdf["T0"], 0.1
    pdf["step"] = np.where(pdf.index < 15, 0.3, trends[:, 0])
    pdf["early"] = pd.Series(trends[:15, 1])
    return pdf


def make_series_df(spark, pdf):
    non_null_series = {name: column.dropna() for name, column in pdf.items()}
    rows = [
        (name, "all", s.index.tolist(), s.tolist())
        for name, s in non_null_series.items()
    ]
    return make_df(spark, SERIES_SCHEMA, rows)


def expected_correlations(pdf, min_days):
    for a, b in itertools.combinations(sorted(pdf), 2):
        overlap = pdf[[a, b]].dropna()
        if len(overlap) >= min_days:
            has_variance = (overlap.nunique() > 1).all()
            yield a, b, "all", len(overlap), (
                float(overlap[a].corr(overlap[b])) if has_variance else None
            )


@pytest.mark.parametrize("block_size", [4, 512])
def test_correlations_are_independent_of_block_size(
    spark, daily_table, block_size, monkeypatch
):
    monkeypatch.setattr("equilake.operators.correlation._SERIES_PER_PRODUCT", 5)
    pairs_df = correlated_pairs(make_series_df(spark, daily_table), 12, block_size)
    assert_rows(pairs_df, expected_correlations(daily_table, 12))


def test_link_summaries_preserve_degrees_and_connectivity(spark, daily_table):
    links = [
        row[:2]
        for row in expected_correlations(daily_table, 12)
        if (row[4] or 0) >= 0.7
    ]
    summary = correlation_links(
        make_series_df(spark, daily_table), 12, 0.7, block_size=6
    ).toPandas()
    assert summary.groupby("ticker").link_count.sum().to_dict() == Counter(
        sum(links, ())
    )
    anchor_links = zip(summary.ticker, summary.anchor)
    assert expected_components(daily_table, anchor_links) == expected_components(
        daily_table, links
    )


def test_top_correlated_peers_are_found_across_blocks(spark, daily_table):
    pairs = [
        row for row in expected_correlations(daily_table, 12) if row[4] is not None
    ]
    candidates = sorted(
        (a, -round(row[4], 9), b) for row in pairs for a, b in (row[:2], row[1::-1])
    )
    expected = [
        (ticker, peer, -negated_corr, rank)
        for ticker, group in itertools.groupby(
            candidates, lambda candidate: candidate[0]
        )
        for rank, (_, negated_corr, peer) in zip((1, 2), group)
    ]
    assert_rows(
        top_correlated_peers(make_series_df(spark, daily_table), 12, 2, block_size=6),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(11)
    sets = []
    for size in (1, 2, 3, 4, 5, 10, 44, 45, 50, 104, 110, 420):
        base = rng.sample(range(2 * size + 5), size)
        sets += [set(base), set(base), set(base[: -(-4 * size // 5)])]
        sets += [
            set(base[n:]) | set(rng.sample(range(900), n))
            for n in (1, size // 9, size // 3)
        ]
    rows = [
        (owner, element) for owner, members in enumerate(sets) for element in members
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(enumerate(sets), 2)
        if len(x & y) / len(x | y) >= threshold
    ]
    memberships_df = make_df(spark, "who int, what int", rows * 2)
    assert_rows(similar_sets(memberships_df, "who", "what", threshold), expected)


def test_identical_sets_produce_each_pair_once(spark):
    memberships_df = spark.range(600).withColumn("element", lit("same"))
    pairs_df = similar_sets(memberships_df, "id", "element", 0.8)
    counts_df = pairs_df.select(count("*"), count_distinct("owner_a", "owner_b"))
    assert_rows(counts_df, [(600 * 599 // 2,) * 2])


def test_least_squares_handles_small_and_collinear_groups(spark):
    x, z, y = np.random.default_rng(13).normal(20, 1, size=(3, 30))
    groups = {
        "usual": (x, z),
        "collinear": (x, 3 * x + 1),
        "nearly collinear": (x, x + 1e-4 * z),
        "first constant": (np.full(30, 0.1), z),
        "both zero": (np.zeros(30), np.zeros(30)),
        "one row": (x[:1], z[:1]),
        "two rows": (x[:2], z[:2]),
    }
    expected = []
    for name, (a, b) in groups.items():
        design = np.column_stack([np.ones(len(a)), a, b])
        fitted = design @ np.linalg.lstsq(design, y[: len(a)], rcond=1e-12)[0]
        expected += [(name, *map(float, row)) for row in zip(a, b, y, fitted)]
    df = make_df(
        spark, "k string, a double, b double, y double", [r[:4] for r in expected]
    )
    assert_rows(with_fitted_values(df, ["k"], "y", ["a", "b"], "fitted"), expected)


def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    df = make_df(spark, "x double", [(0.5,), (0.1,), (0.5,)])
    assert_rows(with_clusters(df, ["x"], 8, "cluster"), [(0.1, 0), (0.5, 1), (0.5, 1)])


def test_empty_clusters_are_reseeded_with_farthest_points(spark):
    points_df = make_df(
        spark, "point array<double>", [([x],) for x in (0.0, 0.1, 5.0, 9.0)]
    )
    assert fill_empty_clusters(points_df, [[0.0], [0.0], [-7.0]], 3) == [
        [0.0],
        [9.0],
        [5.0],
    ]


def test_factor_count_is_capped_at_matrix_rank(spark):
    rows = [
        ("a", "", [1, 2], [1.0, -1.0]),
        ("b", "", [2, 1], [2.0, -2.0]),
        ("c", "", [9], [1.0]),
    ]
    shares_df = leading_factors(make_df(spark, SERIES_SCHEMA, rows), 5).select(
        "factor_no", "variance_share"
    )
    assert_rows(shares_df.distinct(), [(1, 10 / 11), (2, 1 / 11)])


@pytest.mark.parametrize("days", [750, 6000])
def test_factors_of_white_noise_are_orthonormal_and_match_svd_variance(spark, days):
    matrix = np.random.default_rng(17).normal(size=(400, days))
    factors_df = leading_factors(
        make_series_df(spark, pd.DataFrame(matrix.T).add_prefix("T")), 5
    )
    weights = factors_df.toPandas().pivot(
        index="day", columns="factor_no", values="day_weight"
    )
    np.testing.assert_allclose(weights.T @ weights, np.eye(5), atol=1e-9)
    explained_variance = ((matrix @ weights.to_numpy()) ** 2).sum(axis=0)
    np.testing.assert_allclose(
        explained_variance, np.linalg.svdvals(matrix)[:5] ** 2, rtol=1e-3
    )
