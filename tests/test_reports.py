"""Tests for cleaning, reports and the mart, using synthetic trips with hand-computed results."""

from datetime import date

import pytest

from meterhouse.operators import cleaning
from meterhouse.operators.mart import build_trips_summary
from meterhouse.operators.reports import REPORTS, report
from meterhouse.operators.zones import with_pickup_borough
from meterhouse.sources.datasets import read_trips, read_zones, create_local_df
from tests.support import NAN, to_multiset, create_trips_df, rows, settings, trip

AS_OF = date(2025, 6, 15)

_COLUMNS = (
    "passengers miles origin destination payment fare tip airport_fee total".split()
)
_VALID_ROWS = [
    ("2024-10-31 23:59:59", 1, 2.0, 1, 2, 1, 10, 2, None, 12),
    ("2024-11-01 00:00:00", 2, 1.0, 1, 1, 1, 8, 2, 0, 10),
    ("2024-11-01 00:30:00", 2.5, 3.0, 1, 1, 1, 8, 2.01, 0, 10.01),
    ("2024-11-01 08:00:00", 0.4, 5.0, 2, 99, 2, 20, 0, 1.75, 21.75),
    ("2024-11-01 08:15:00", 1, 1.5, 99, 1, 0, 7, 0, 0, 7),
    ("2024-11-02 12:00:00", 1, 2.5, 3, 1, 4, 9, 0, 0, 9),
    ("2024-11-02 12:00:00", 1, 2.5, 3, 1, 4, 9, 0, 0, 9),
    ("2025-12-31 23:59:59", 1, 4.0, 2, 2, 2, 15, 0, 0, 15),
    ("2026-01-01 00:00:00", 1, 4.0, 2, 2, 1, 15, 3, 0, 18),
]
_REJECTED_OVERRIDES = [
    {"passengers": 0},
    {"passengers": None},
    {"miles": 0},
    {"miles": NAN},
    {"payment": 6},
    {"payment": None},
    {"total": 0},
    {"total": -5, "miles": -1},
]


@pytest.fixture(scope="module")
def raw(spark):
    valid_trips = [
        trip(pickup, **dict(zip(_COLUMNS, values))) for pickup, *values in _VALID_ROWS
    ]
    return create_trips_df(
        spark, valid_trips + [trip(**overrides) for overrides in _REJECTED_OVERRIDES]
    )


@pytest.fixture(scope="module")
def cleaned(raw):
    return cleaning.clean(raw)


@pytest.fixture(scope="module")
def zones(spark):
    zone_rows = [(1, "North"), (2, "East"), (3, None)]
    return create_local_df(spark, zone_rows, "locationid long, borough string")


def test_cleaned_and_rejected_trips_reconcile_with_raw(raw, cleaned):
    rejected = cleaning.get_rejected_trips(raw)
    assert to_multiset(cleaned) + to_multiset(rejected.drop("reasons")) == to_multiset(
        raw
    )
    assert to_multiset(cleaning.clean(cleaned)) == to_multiset(cleaned)
    assert rows(rejected, "reasons")[-1] == ("bad_trip_distance,bad_total_amount",)


def test_audits_report_row_counts_and_percentages(raw, cleaned):
    assert rows(cleaning.audit_cleaning(raw)) == [(17, 9, 8, 47.06)]
    assert rows(cleaning.audit_training_retention(cleaned, AS_OF)) == [(9, 4, 44.44)]


def test_passenger_count_is_rounded_after_filtering(raw):
    assert rows(cleaning.stage_trips(raw), "passenger_count")[2:4] == [(3,), (0,)]


def test_training_window_spans_start_date_to_end_of_as_of_year(cleaned):
    totals = rows(cleaning.filter_training_trips(cleaned, AS_OF), "total_amount")
    assert totals == [(10,), (10.01,), (21.75,), (15,)]


def test_training_window_ends_with_current_year_by_default(spark):
    year = date.today().year
    trips = create_trips_df(
        spark, [trip(f"{year}-12-31 23:59"), trip(f"{year + 1}-01-01 00:00")]
    )
    assert cleaning.filter_training_trips(trips).count() == 1


def test_daily_reports_are_sorted_by_date_and_preserve_null_sums(cleaned):
    demand = rows(report("demand_over_time", cleaned))
    assert demand == sorted(demand)
    assert demand[1] == (date(2024, 11, 1), 4, 12.19, 48.76)
    assert rows(report("revenue_over_time", cleaned), "total_airport_fee")[:2] == [
        (None,),
        (1.75,),
    ]


def test_payment_breakdown_sorts_by_volume_and_includes_unmapped_codes(cleaned):
    breakdown = report("payment_type_breakdown", cleaned)
    assert rows(
        breakdown, "payment_type", "payment_label", "total_trips", "pct_of_trips"
    ) == [
        (1, "Credit card", 4, 44.44),
        (2, "Cash", 2, 22.22),
        (4, "Dispute", 2, 22.22),
        (0, None, 1, 11.11),
    ]


def test_borough_report_sorts_by_fare_and_groups_nulls_together(cleaned, zones):
    assert rows(report("avg_fare_by_borough", cleaned, zones)) == [
        ("East", 3, 16.67, 1.0, 4.33, 18.25, 54.75),
        ("North", 3, 8.67, 2.0, 2.0, 10.67, 32.01),
        (None, 3, 8.33, 0.0, 2.17, 8.33, 25.0),
    ]


def test_mart_rounds_half_cents_up(raw, zones):
    mart = build_trips_summary(cleaning.stage_trips(raw), zones)
    assert mart.count() == 7
    assert rows(mart.filter("trip_date = '2024-11-01' AND pickup_hour = 0")) == [
        (
            date(2024, 11, 1),
            2024,
            11,
            0,
            "North",
            "North",
            1,
            2,
            10.01,
            2.0,
            2.01,
            20.01,
        )
    ]


def test_duplicate_zone_id_causes_join_fan_out(cleaned, zones):
    assert (
        with_pickup_borough(
            cleaned, zones.union(zones.filter("locationid = 1"))
        ).count()
        == 12
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_count_every_clean_trip(cleaned, zones, name):
    assert (
        sum(count for (count,) in rows(report(name, cleaned, zones), "total_trips"))
        == 9
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_do_not_depend_on_partitioning_or_session_settings(
    spark, awkward_dir, name
):
    trips = cleaning.clean(read_trips(spark, awkward_dir))
    lookup = read_zones(spark, awkward_dir)
    expected = rows(report(name, trips, lookup))
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        assert rows(report(name, trips.repartition(7), lookup)) == expected
