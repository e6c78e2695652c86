"""Test operators against brute-force results, and partition balance when one key has a third of the rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, measured, physical_plan, rows, same
from viewtally.operators import ranking, similarity
from viewtally.operators.as_of import as_of_join
from viewtally.operators.communities import communities
from viewtally.operators.components import connected_components
from viewtally.operators.dedup import collapse_hot_duplicates
from viewtally.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from viewtally.operators.ordered import OrderSpec, apply_in_order
from viewtally.operators.overlap import intersections
from viewtally.operators.pagerank import pagerank
from viewtally.operators.ranking import recommend_new_items
from viewtally.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    detect_hot_keys,
    aggregate_for_skew_join,
)

EDGES_SCHEMA = "source string, target string, weight bigint"


@pytest.fixture
def sixteen_partitions(configure):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark, size=60_000):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(0, size, numPartitions=16).withColumn("key", key)


def test_hot_key_requires_high_row_count_and_share(spark):
    assert detect_hot_keys(create_skewed_df(spark), ["key"]) is None
    large_df = create_skewed_df(spark, 600_000)
    assert rows(
        large_df.filter(detect_hot_keys(large_df, ["key"])).select("key").distinct()
    ) == [(0,)]
    assert (
        detect_hot_keys(
            spark.range(4_000_000).withColumn("key", F.col("id") % 40), ["key"]
        )
        is None
    )


def test_skew_join_to_aggregates_spreads_hot_key_across_partitions(
    spark, no_broadcasts, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = create_skewed_df(spark)
    joined_df = df.join(
        aggregate_for_skew_join(df, ["key"], lowest=F.min("id")), "key"
    ).filter("id >= lowest")
    assert max_partition_share(joined_df) < 0.15


def test_deduplicates_only_hot_records(spark, small_keys_are_hot):
    log_df = create_skewed_df(spark).select(
        F.lit(0).alias("log_partition"), F.col("key").alias("log_offset")
    )
    assert rows(collapse_hot_duplicates(log_df).groupBy("copies").count()) == [
        (1, 39_992),
        (20_008, 1),
    ]


@pytest.mark.parametrize("in_blocks", [False, True])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_and_lag_lead_span_blocks(spark, descending, in_blocks):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-500, 500), 300), reverse=descending)
    records = [
        (rng.choice(["a", "b", None]), position, rng.choice([None, *range(50)]))
        for position in positions
    ]
    expected = []
    for i, (key, position, value) in enumerate(records):
        preceding = [row[2] for row in records[:i] if row[0] == key]
        values = [number for number in preceding if number is not None]
        aggregates = (max(values), sum(values)) if values else (None, None)
        expected.append(
            (
                key,
                position,
                value,
                *aggregates,
                {"value": preceding[-1]} if preceding else None,
            )
        )

    order = OrderSpec(
        ["key"], ["position"], F.shiftright("position", 4) if in_blocks else None
    )
    df = spark.createDataFrame(
        rng.sample(records, len(records)), "key string, position int, value int"
    )
    aggregated_df = order.fold(
        df,
        {"highest": (F.max, F.col("value")), "total": (F.sum, F.col("value"))},
        descending,
    )
    with_neighbour = order.with_next if descending else order.with_previous
    assert rows(with_neighbour(aggregated_df, "value")) == sorted(expected, key=repr)


def test_ordering_spreads_hot_key_with_identical_timestamps(
    spark, sixteen_partitions, small_keys_are_hot
):
    log_df = create_skewed_df(spark).withColumn("time", F.lit(at(0)))
    lagged_df = apply_in_order(
        log_df, ["key"], ["time", "id"], lambda df, order: order.with_previous(df, "id")
    )
    assert lagged_df.filter(F.col("previous").isNull()).count() == 5_000
    assert max_partition_share(lagged_df.filter(F.col("previous").isNotNull())) < 0.15


def test_ordering_without_hot_keys_uses_one_shuffle(spark, sixteen_partitions):
    def count_neighbours(df, order):
        return (
            order.with_next(order.with_previous(df, "id"), "id")
            .groupBy("key")
            .agg(F.count("previous"), F.count("next"))
        )

    assert (
        physical_plan(
            apply_in_order(create_skewed_df(spark), ["key"], ["id"], count_neighbours)
        ).count(") Exchange")
        == 1
    )


@pytest.mark.parametrize("node_bits", [5, 1])
def test_as_of_join_includes_equal_timestamps_for_any_history_length(spark, node_bits):
    rng = random.Random(2)
    facts = [
        {
            "key": rng.choice("aaab"),
            "time": at(300 * rng.randrange(40)),
            "value": rng.randrange(1_000),
        }
        for _ in range(30)
    ]
    probes = [
        {"key": rng.choice([*"abc", None]), "time": at(150 * rng.randrange(-4, 84))}
        for _ in range(200)
    ]

    def expected_row(key, time):
        return (
            key,
            time,
            max(
                (
                    fact["value"]
                    for fact in facts
                    if fact["key"] == key and fact["time"] <= time
                ),
                default=None,
            ),
        )

    schema = "key string, time timestamp"
    probes_df = create_df(spark, probes, schema)
    facts_df = create_df(spark, facts, f"{schema}, value int")
    assert same(
        rows(as_of_join(probes_df, facts_df, "key", "time", "value", node_bits)),
        [expected_row(**probe) for probe in probes],
    )


def test_as_of_join_shuffles_facts_once(spark):
    facts_df = spark.createDataFrame(
        [(key, at(0), key) for key in range(5_000)],
        "key int, time timestamp, value int",
    )
    with measured(spark) as metrics:
        assert (
            as_of_join(facts_df.drop("value"), facts_df, "key", "time", "value")
            .filter("key = value")
            .count()
            == 5_000
        )
    assert metrics.rows_shuffled < 5_100


@pytest.mark.parametrize("hot_rows", ["1", "1000000"])
def test_as_of_join_returns_max_with_ties_duplicates_and_nulls(
    spark, configure, hot_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_rows})
    facts = [("a", at(10), value) for value in [None, *range(40)]] + [
        ("a", at(20), 7),
        ("a", at(30), 50),
    ]
    facts += [
        ("b", at(10), None),
        ("b", at(20), 1),
        (None, at(0), 9),
        ("c", None, 5),
        ("c", None, 6),
        ("c", at(20), 2),
    ]
    expected_by_key = {
        "a": [None, 39, 39, 50],
        "b": [None, None, 1, 1],
        "c": [None, None, 6, 6],
        None: [None] * 4,
    }
    expected = [
        (key, at(10 * i), value)
        for key, values in expected_by_key.items()
        for i, value in enumerate(values)
    ] * 2
    schema = "key string, time timestamp, value int"
    probes_df = spark.createDataFrame(expected, schema).drop("value")
    facts_df = spark.createDataFrame(facts * 2, schema)
    assert same(rows(as_of_join(probes_df, facts_df, "key", "time", "value")), expected)
    assert rows(
        as_of_join(probes_df, facts_df.limit(0), "key", "time", "value"), "value"
    ) == [(None,)] * len(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(
    spark, no_broadcasts, small_keys_are_hot, how
):
    df = (
        create_skewed_df(spark)
        .filter("id < 9000")
        .withColumn("key", F.nullif("key", F.lit(7)))
    )
    lookup_df = spark.range(0, 5_000, 2).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("value")
    )
    assert rows(Lookup(lookup_df, ["key"]).join(df, how)) == rows(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_identical_rows(
    spark, no_broadcasts, small_keys_are_hot, sixteen_partitions
):
    lookup = Lookup(spark.range(5_000).toDF("key"), ["key"])
    assert not lookup.broadcasts
    assert (
        max_partition_share(lookup.join(create_skewed_df(spark).select("key"))) < 0.25
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "10000"})
    values = [F.struct(F.lit("x" * width).alias("text")) for width in (10, 2_000)]
    assert [
        Lookup(spark.range(10).withColumn("value", value), ["id"]).broadcasts
        for value in values
    ] == [True, False]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        Lookup(spark.range(10), ["id"]).join(
            spark.range(10).select(F.col("id").cast("int"))
        )


def test_many_to_many_join_spreads_key_skewed_on_both_sides(
    spark, no_broadcasts, sixteen_partitions, monkeypatch
):
    monkeypatch.setattr(similarity, "ROWS_PER_LANE", 4)
    df = spark.range(400).withColumn(
        "key", F.when(F.col("id") < 300, -1).otherwise(F.col("id"))
    )
    pairs_df = similarity.many_to_many_join(
        df, df.withColumnRenamed("id", "other"), "key"
    )
    assert pairs_df.count() == pairs_df.distinct().count() == 300 * 300 + 100
    assert max_partition_share(pairs_df) < 0.25


def collect_candidate_pairs(spark, sets, crowd):
    records = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    elements_df = spark.createDataFrame(records, "owner int, element bigint")
    return set(
        rows(
            similarity.candidate_pairs(
                similarity.minhash_signatures(elements_df), elements_df, 0.6, crowd
            ),
            "a",
            "b",
        )
    )


def test_candidate_pairs_prunes_sets_sharing_only_frequent_elements(spark):
    sets = {
        owner: {*range(60), *range(100 * owner, 100 * owner + 25)}
        for owner in range(1, 300)
    }
    sets[0] = sets[1] - {100}
    pairs = collect_candidate_pairs(spark, sets, crowd=8)
    assert (0, 1) in pairs and len(pairs) < len(sets)


def test_candidate_pairs_finds_all_similar_pairs_in_oversized_buckets(spark):
    rng = random.Random(5)
    sets = {
        owner: {*range(12), *rng.sample(range(12, 40), rng.randint(4, 12))}
        for owner in range(80)
    }
    pairs = itertools.combinations(sets, 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.6
    }
    assert similar_pairs and similar_pairs <= collect_candidate_pairs(
        spark, sets, crowd=1
    )


@pytest.mark.parametrize("sets_per_tile", [100, 4])
def test_intersections_match_brute_force_across_tile_sizes(spark, sets_per_tile):
    rng = random.Random(3)
    sets = {
        f"s{i}": set(rng.sample(range(9_000), rng.choice([1, 30, 3_000])))
        for i in range(14)
    }
    records = [
        (name, str(member), 1 + member % 2)
        for name, members in sets.items()
        for member in members
    ]
    overlaps = [
        (a, b, sum(1 + member % 2 for member in sets[a] & sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    ]
    result_df = intersections(
        spark.createDataFrame(records, "set string, member string, weight int"),
        sets_per_tile,
    )
    assert same(rows(result_df), [pair for pair in overlaps if pair[2]])


@pytest.mark.parametrize("rows_per_block", [10_000, 15])
def test_recommendations_match_brute_force_across_block_sizes(
    spark, monkeypatch, rows_per_block
):
    monkeypatch.setattr(ranking, "SCORES_AT_ONCE", 50)
    rng = random.Random(7)
    items = ["", "a", "a\0", "b", "c", "d", "～", "\U0001f4fa"]
    affinity = {(None, item): rng.randrange(3) for item in items}
    affinity |= {
        pair: rng.randrange(4)
        for pair in itertools.permutations(items[1:], 2)
        if rng.random() < 0.5
    }
    users = {
        str(user): {item: rng.randint(1, 2) for item in rng.sample(items, 1 + user % 8)}
        for user in range(40)
    }
    expected = []
    for user, user_items in users.items():
        weights = {None: 1, **user_items}
        scores = {
            item: sum(weights[seen] * affinity.get((seen, item), 0) for seen in weights)
            for item in items
        }
        ranked = sorted(
            (-score, item) for item, score in scores.items() if item not in user_items
        )
        expected += [(user, rank, item) for rank, (_, item) in enumerate(ranked[:3], 1)]

    interests = [
        (user, item, weight)
        for user, user_items in users.items()
        for item, weight in user_items.items()
    ]
    affinities = [(*pair, score) for pair, score in affinity.items()]
    result_df = recommend_new_items(
        spark.createDataFrame(interests, "user string, item string, weight int"),
        spark.createDataFrame(affinities, "item string, candidate string, score int"),
        places=3,
        rows_per_block=rows_per_block,
    )
    assert same(rows(result_df), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = [f"n{i:03d}" for i in range(300)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:290]
    cycle = nodes[290:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *itertools.pairwise([*cycle, cycle[0]]),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert same(
        rows(
            connected_components(spark.createDataFrame(edges * 2, "a string, b string"))
        ),
        expected,
    )


@pytest.mark.parametrize(("damping", "tolerance"), [(0.85, 1e-12), (0.3, 1e-4)])
def test_pagerank_converges_to_stationary_distribution(spark, damping, tolerance):
    weights = np.array([[0, 5, 1, 0], [2, 0, 0, 3], [0, 1, 0, 0], [0, 0, 0, 0]])
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0,
        damping * weights / np.maximum(out_weights, 1) + (1 - damping) / 4,
        1 / 4,
    )
    edges_df = spark.createDataFrame(
        [(str(i), str(j), int(weights[i, j])) for i, j in zip(*weights.nonzero())],
        EDGES_SCHEMA,
    )
    scores = [score for _, score in rows(pagerank(edges_df, damping, tolerance))]
    assert scores == pytest.approx(
        np.linalg.matrix_power(transitions, 500)[0], abs=tolerance
    )


def test_communities_split_at_low_weight_edge(spark):
    cliques = [
        (a, b, 10)
        for group in ("abc", "xyz")
        for a, b in itertools.combinations(group, 2)
    ]
    edges_df = spark.createDataFrame(
        [*cliques, ("c", "x", 1), ("d", "a", 2), ("w", "y", 2), ("w", "a", 1)],
        EDGES_SCHEMA,
    )
    expected = [(node, group[0]) for group in ("abcd", "wxyz") for node in group]
    assert rows(communities(edges_df), "node", "community") == expected


def test_many_disjoint_pairs_form_separate_communities(spark, no_broadcasts):
    edges_df = spark.range(4_000).selectExpr(
        "concat('a', id) AS source", "concat('b', id) AS target", "id + 1 AS weight"
    )
    expected = [
        (f"{side}{pair}", pair + 1, f"a{pair}")
        for pair in range(4_000)
        for side in "ab"
    ]
    assert same(rows(communities(edges_df)), expected)
