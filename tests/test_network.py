"""Tests comparing graph algorithms and trip chains with brute-force results."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from meterhouse.operators import chains, network
from meterhouse.queries.snapshot import clean_trips
from meterhouse.schema import DROPOFF, PICKUP, ROUTE
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    read_clean_trips,
    create_trips_df,
    rows,
    settings,
    trip,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def compute_exact_flow_rank(routes: list[tuple[int, int]]) -> list[tuple]:
    zones = sorted({zone for route in routes for zone in route})
    counts = np.zeros((len(zones), len(zones)), int)
    for origin, destination in routes:
        counts[zones.index(origin), zones.index(destination)] += 1
    edge_weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    damped_transitions = 0.85 * edge_weights / edge_weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(zones)) - damped_transitions.T,
        np.full(len(zones), 0.15 / len(zones)),
    )
    return list(
        zip(zones, counts.sum(1).tolist(), counts.sum(0).tolist(), scores.tolist())
    )


def compute_exact_travel_times(timed_routes: list[tuple[int, int, int]]) -> list[tuple]:
    durations = defaultdict(list)
    for origin, destination, seconds in timed_routes:
        durations[origin, destination].append(seconds)
    direct_times = {
        route: sorted(times)[(len(times) - 1) // 2]
        for route, times in durations.items()
    }
    shortest = {route: (seconds, 1) for route, seconds in direct_times.items()}
    for via, a, b in product(
        {zone for route in direct_times for zone in route}, repeat=3
    ):
        if a != b and (a, via) in shortest and (via, b) in shortest:
            candidate = (
                shortest[a, via][0] + shortest[via, b][0],
                shortest[a, via][1] + shortest[via, b][1],
            )
            shortest[a, b] = min(shortest.get((a, b), candidate), candidate)
    return [
        (*route, *path, direct_times.get(route)) for route, path in shortest.items()
    ]


def test_flow_rank_converges_to_exact_solution(spark, awkward_dir):
    expected = compute_exact_flow_rank(
        read_clean_trips(awkward_dir, *ROUTE)[list(ROUTE)].values.tolist()
    )
    assert_same_rows(rows(network.flow_rank(clean_trips(spark, awkward_dir))), expected)


def test_flow_rank_handles_dangling_nodes_without_broadcast(spark):
    routes = [(0, zone) for zone in range(1, 30)] + [(0, 1)] * 20
    trips = create_trips_df(spark, [trip(origin=a, destination=b) for a, b in routes])
    with settings(spark, NO_BROADCAST_CONF):
        actual = rows(network.flow_rank(trips))
    assert_same_rows(actual, compute_exact_flow_rank(routes))


def test_travel_times_match_brute_force_on_edge_cases(spark, awkward_dir):
    columns = [*ROUTE, PICKUP, DROPOFF]
    trips = read_clean_trips(awkward_dir, *columns)[columns].values
    timed_routes = [
        (a, b, (end - start) // timedelta(seconds=1)) for a, b, start, end in trips
    ]
    edges = [
        (a, b, seconds) for a, b, seconds in timed_routes if a != b and seconds >= 1
    ]
    matrix = network.travel_time_matrix(clean_trips(spark, awkward_dir))
    assert_same_rows(rows(matrix), compute_exact_travel_times(edges))


def test_travel_times_on_long_paths_break_ties_by_fewest_legs(spark):
    rng = random.Random(3)
    edges = [(zone, zone + 1, 60) for zone in range(30)] + [(30, 10, 60), (50, 51, 60)]
    edges += [
        (zone, zone + 3, rng.choice([120, 180, 240]))
        for zone in rng.sample(range(27), 6)
    ]
    trips = create_trips_df(
        spark, [trip(minutes=s / 60, origin=a, destination=b) for a, b, s in edges]
    )
    assert_same_rows(
        rows(network.travel_time_matrix(trips)), compute_exact_travel_times(edges)
    )


def test_catchments_handle_long_paths_and_cycles(spark):
    path = [(zone, zone + 1) for zone in range(40)]
    cycle = [(100 + step, 100 + (step + 1) % 21) for step in range(21)] + [(50, 107)]
    trips = create_trips_df(
        spark, [trip(origin=a, destination=b) for a, b in path + cycle]
    )
    actual = rows(
        network.find_catchments(trips),
        "catchment_id",
        "catchment_zones",
        "catchment_trips",
    )
    assert sorted(actual) == [(0, 41, 40)] * 41 + [(50, 22, 22)] * 22


def test_balance_routes_is_independent_of_partition_coalescing(spark, awkward_dir):
    trips = clean_trips(spark, awkward_dir)
    recent_trips = trips.filter("payment_type = 2 AND pulocationid != 3")
    coalesced_df = network.balance_routes(trips, recent_trips, iterations=6)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        uncoalesced_df = network.balance_routes(trips, recent_trips, iterations=6)
    assert_same_rows(rows(uncoalesced_df), rows(coalesced_df))


def test_chain_can_span_multiple_days(spark):
    start = parse_timestamp("2025-03-08 22:00")
    trips = [
        trip(start + timedelta(minutes=25 * step), destination=1) for step in range(150)
    ]
    summary = chains.summarize_chains(create_trips_df(spark, trips * 2))
    assert rows(summary) == [(1, start.date(), 150, 1, (149 * 25 + 10) * 60.0)]


def test_pickup_after_midnight_matches_only_latest_dropoff(spark):
    trips = [
        trip("2025-01-06 23:45"),
        trip("2025-01-06 23:52"),
        trip("2025-01-07 00:05", origin=2),
    ]
    summary = chains.summarize_chains(create_trips_df(spark, trips))
    assert sorted(rows(summary, "chain_length", "total_seconds")) == [
        (1, 600),
        (2, 1380),
    ]


@pytest.mark.parametrize("algorithm", [network.flow_rank, network.travel_time_matrix])
def test_result_is_empty_without_valid_routes(spark, algorithm):
    assert algorithm(create_trips_df(spark, [trip(origin=None)])).count() == 0
