"""Test search-based and iterative reports against brute-force implementations."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    client,
    deletion,
    make_event,
    create_df,
    execute_sql,
    rows,
    same,
)
from viewtally import schemas
from viewtally.audience.reach import run_reach_plan
from viewtally.behaviour import switches
from viewtally.catalogue import load_sql_spec
from viewtally.clients.history import (
    find_device_components,
    run_client_device_components,
)
from viewtally.quality.devices import mirrored_devices, run_mirrored_devices


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


def switch_matrix(data_dir):
    counts = execute_sql(data_dir, load_sql_spec(switches.run_channel_switches))
    channels = sorted({channel for row in counts for channel in row[:2]})
    matrix = np.zeros((len(channels), len(channels)))
    for source, target, count, *_ in counts:
        matrix[channels.index(source), channels.index(target)] = count
    return channels, matrix


def test_channel_rank_matches_stationary_distribution(spark, data_dir):
    channels, matrix = switch_matrix(data_dir)
    out_weights = matrix.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0,
        0.85 * matrix / np.maximum(out_weights, 1) + 0.15 / len(channels),
        1 / len(channels),
    )
    expected = dict(
        zip(channels, np.linalg.matrix_power(transitions, 1_000)[0], strict=True)
    )
    assert dict(rows(switches.run_channel_rank(spark, data_dir))) == pytest.approx(
        expected, abs=1e-10
    )


def test_no_move_or_merge_improves_community_modularity(spark, data_dir, sample_dir):
    channels, matrix = switch_matrix(data_dir)
    adjacency = matrix + matrix.T
    degrees = adjacency.sum(axis=1)
    result = {
        channel: rest
        for channel, *rest in rows(switches.run_channel_communities(spark, data_dir))
    }
    assert [result[channel][0] for channel in channels] == list(degrees) and len(
        result
    ) == len(channels)
    labels = np.array([channels.index(result[channel][1]) for channel in channels])
    assert all(label == np.flatnonzero(labels == label)[0] for label in labels)

    def modularity(assignment):
        return (
            (adjacency - np.outer(degrees, degrees) / adjacency.sum())
            * (assignment[:, None] == assignment)
        ).sum() / adjacency.sum()

    moves = [
        np.where(np.arange(len(channels)) == node, label, labels)
        for node in range(len(channels))
        for label in [*set(labels), -1]
    ]
    merges = [
        np.where(labels == a, b, labels)
        for a, b in itertools.combinations(set(labels), 2)
    ]
    assert max(map(modularity, moves + merges)) <= modularity(labels) + 1e-9
    # Channel switches in the edge-case tables are random, so only the sample has community structure.
    assert data_dir != sample_dir or modularity(labels) >= 0.2


def test_reach_plan_is_greedy(spark, data_dir):
    slots = group_pairs(
        ((hour, channel), mac)
        for hour, channel, mac in execute_sql(
            data_dir, "SELECT date_trunc('hour', event_ts), channel, mac FROM viewing"
        )
    )
    reached, expected = set(), []
    for step in range(1, 11):
        hour, channel = best_slot = min(
            slots, key=lambda slot: (-len(slots[slot] - reached), slot)
        )
        if new_devices := slots[best_slot] - reached:
            reached |= new_devices
            expected.append(
                (
                    step,
                    channel,
                    hour,
                    len(slots[best_slot]),
                    len(new_devices),
                    len(reached),
                )
            )
    assert same(rows(run_reach_plan(spark, data_dir)), expected)


def brute_force_components(edges):
    components = []
    for edge in edges:
        endpoints = {("box", edge[0]), ("client", edge[1])}
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if component not in overlapping
        ] + [endpoints.union(*overlapping)]
    devices_by_component = [
        [name for kind, name in component if kind == "box"] for component in components
    ]
    return [
        (device, min(devices), len(devices), len(component) - len(devices))
        for component, devices in zip(components, devices_by_component, strict=True)
        for device in devices
    ]


def test_client_log_components_match_brute_force(spark, data_dir):
    edges = execute_sql(
        data_dir,
        "SELECT record_key, client.client_id FROM client_log WHERE record_key <> '' AND client.client_id <> ''",
    )
    assert same(
        rows(run_client_device_components(spark, data_dir)),
        brute_force_components(edges),
    )


def test_components_are_transitive_and_distinguish_device_and_client_ids(spark):
    rng = random.Random(6)
    edges = [(str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(170)]
    records = [client(i, *edge) for i, edge in enumerate(edges)] + [
        deletion(999, edges[0][0]),
        client(1_000, "1", ""),
        client(1_001, "", "1"),
    ]
    assert same(
        rows(find_device_components(create_df(spark, records, schemas.CLIENTS))),
        brute_force_components(edges),
    )


def assert_mirrors(actual, traces):
    eligible_macs = sorted(mac for mac, trace in traces.items() if len(trace) >= 20)
    scored_pairs = [
        (
            a,
            b,
            len(traces[a] & traces[b]),
            len(traces[a] & traces[b]) / len(traces[a] | traces[b]),
        )
        for a, b in itertools.combinations(eligible_macs, 2)
    ]
    expected = {pair for pair in scored_pairs if pair[3] >= 0.6}
    assert expected and len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(len(expected) / 10)


def test_mirrored_devices_on_sample_data(spark, sample_dir):
    traces = group_pairs(
        (mac, tuple(element))
        for mac, *element in execute_sql(
            sample_dir,
            "SELECT mac, channel, date_trunc('minute', event_ts) FROM viewing",
        )
    )
    assert_mirrors(rows(run_mirrored_devices(spark, sample_dir)), traces)


def test_mirrored_devices_at_threshold_and_with_identical_traces(spark):
    # Pairs that share exactly 30 of 50 minutes, a group with identical traces plus a near-duplicate,
    # and two traces below the minimum length.
    traces = {
        f"{side}{i}": {(f"c{i}", minute) for minute in range(start, start + 40)}
        for i in range(100)
        for side, start in (("a", 40), ("b", 50))
    }
    traces |= {f"crowd{i}": {("", minute) for minute in range(20)} for i in range(6)}
    traces |= {"near": {("", minute) for minute in range(21)}}
    traces |= {f"short{i}": {("", minute) for minute in range(19)} for i in range(2)}
    events = [
        make_event(0, 60 * minute, channel, mac)
        for mac, trace in traces.items()
        for channel, minute in trace
    ]
    actual = rows(mirrored_devices(create_df(spark, events * 2)))
    assert_mirrors(actual, traces)
    assert sum(a.startswith("crowd") for a, *_ in actual) == 15 + 6
