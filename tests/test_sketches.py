"""Tests that approximate queries match the exact results within their stated error bounds."""

import math
from collections import defaultdict

import pandas as pd
import pytest

from meterhouse.operators import sketches
from meterhouse.queries import analytics
from meterhouse.queries.snapshot import clean_trips
from meterhouse.schema import PICKUP, ROUTE
from tests.support import read_clean_trips, rows, run_reference_query


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    trips = run_reference_query("pickup_enrichment", data_dir)
    exact = defaultdict(list)
    for pickup, borough, total in trips[
        [PICKUP, "pickup_borough", "total_amount"]
    ].values:
        exact[
            None if pd.isna(pickup) else pickup.date().replace(day=1), borough
        ].append(total)
    for month, borough, count, *estimates in rows(
        analytics.approx_fare_quantiles(spark, data_dir)
    ):
        totals = sorted(exact.pop((month, borough)))
        assert count == len(totals)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((p - 0.001) * count)
            max_rank = math.ceil((p + 0.001) * count)
            assert estimate in totals[max(min_rank, 1) - 1 : max_rank]
    assert not exact


def test_distinct_route_counts_are_within_five_percent(spark, data_dir):
    exact = defaultdict(list)
    for pickup, *route in read_clean_trips(data_dir, PICKUP, *ROUTE)[
        [PICKUP, *ROUTE]
    ].values:
        month = pickup.date().replace(day=1)
        for period in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ):
            exact[period].append(tuple(route))
    for grain, start, trip_count, estimate in rows(
        analytics.approx_distinct_routes(spark, data_dir)
    ):
        routes = exact.pop((grain, start))
        assert (trip_count, estimate) == (
            len(routes),
            pytest.approx(len(set(routes)), rel=0.05, abs=2),
        )
    assert not exact


def test_all_frequent_routes_are_found(spark, data_dir):
    exact = read_clean_trips(data_dir).value_counts(list(ROUTE)).to_dict()
    total = sum(exact.values())
    results = rows(analytics.approx_heavy_routes(spark, data_dir))
    frequent_routes = {
        route for route, count in exact.items() if count >= 0.002 * total
    }
    assert frequent_routes <= {row[:2] for row in results}
    for origin, destination, estimate, reported_total in results:
        assert reported_total == total
        assert (
            abs(estimate - exact[origin, destination])
            <= 0.001 * total
            <= exact[origin, destination]
        )


def test_frequent_routes_are_found_when_cardinality_exceeds_sketch_size(spark):
    zone_expr = "CASE WHEN id % 3 = 1 THEN -1 WHEN id % 300 = 0 AND id < 360000 THEN -2 ELSE id END"
    trips = spark.range(600_000).selectExpr(
        f"{zone_expr} AS pulocationid", "7L AS dolocationid"
    )
    estimates = dict(
        rows(sketches.find_frequent_routes(trips), "pulocationid", "estimated_trips")
    )
    assert estimates == {
        -1: pytest.approx(200_000, abs=600),
        -2: pytest.approx(1200, abs=600),
    }


def test_hourly_preview_is_within_tolerance_and_deterministic(spark, data_dir):
    exact = read_clean_trips(data_dir, PICKUP)
    preview = rows(analytics.approx_hourly_preview(spark, data_dir))
    assert [hour for hour, *_ in preview] == list(range(24))
    for hour, sampled_trips, estimated_trips, estimated_revenue in preview:
        totals = exact.total_amount[exact[PICKUP].dt.hour == hour]
        assert estimated_trips == 10 * sampled_trips
        assert abs(estimated_trips - len(totals)) <= 18 * math.sqrt(len(totals))
        assert abs(estimated_revenue - totals.sum()) <= 18 * math.sqrt(
            (totals**2).sum()
        )
    assert (
        rows(
            sketches.estimate_hourly_totals(clean_trips(spark, data_dir).repartition(5))
        )
        == preview
    )
