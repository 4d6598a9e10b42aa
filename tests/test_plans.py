"""Tests that physical plans use scans, joins and shuffles that scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from meterhouse.cli import QUERIES
from meterhouse.operators import audits, ranks
from meterhouse.operators.inventory import source_file_in
from meterhouse.operators.mart import build_trips_summary
from meterhouse.operators.reports import REPORTS
from meterhouse.operators.zones import with_pickup_borough
from meterhouse.plans.load import import_history
from meterhouse.plans.refresh import refresh
from meterhouse.sources.datasets import read_trips, create_local_df
from meterhouse.sources.warehouse import (
    RAW_TRIPS,
    REPORT_VIEWS,
    STAGED_TRIPS,
    ZONES,
    Warehouse,
)
from tests.support import to_multiset, create_trips_df, settings, trip, write_trip_file


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_uses_one_pruned_scan_and_one_preaggregated_shuffle(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    (scan,) = re.findall(r"FileScan.*trips\.parquet.*", plan)
    assert (
        "GreaterThan(total_amount,0.0)" in scan
        and "Not(EqualTo(payment_type,6))" in scan
    )
    assert "store_and_fwd_flag" not in scan and "tpep_dropoff_datetime" not in scan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "Python" not in plan


def test_lookup_is_broadcast_only_below_threshold(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["route_enrichment"](spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in plan_of(QUERIES["route_enrichment"](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "lookups"),
    [
        ("refund_matching", 0),
        ("peak_concurrent_trips", 0),
        ("next_pickup_wait", 0),
        ("demand_moving_average", 1),
    ],
)
def test_matching_and_gap_filling_use_no_joins_except_zone_lookup(
    spark, small_dir, plan_of, name, lookups
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert re.findall(r"\w*Join|Cartesian", plan) == ["BroadcastHashJoin"] * lookups


def test_table_row_counts_use_single_scan(spark, small_dir, plan_of):
    assert plan_of(QUERIES["table_row_counts"](spark, small_dir)).count("FileScan") == 1


def test_correlations_aggregate_before_any_shuffle_or_explode(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["feature_correlations"](spark, small_dir))
    pre_aggregation_plan = plan.rpartition("partial_sum")[2]
    assert "FileScan" in pre_aggregation_plan and not re.search(
        "Generate|Exchange", pre_aggregation_plan
    )


def test_linear_baseline_does_not_explode_rows(spark, small_dir, plan_of, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(plan_of(df)) or original_collect(df),
    )
    QUERIES["fare_linear_baseline"](spark, small_dir)
    assert len(plans) == 2 and "Generate" not in "".join(plans)


def test_only_tip_rates_near_quantile_are_sorted(spark):
    rates = spark.range(1000, 3000).selectExpr("id / 10000 AS rate")
    assert ranks.rank_near_quantiles(rates, [], "rate", ranks.MEDIAN).count() < 150


def test_find_duplicates_returns_same_rows_without_broadcast(
    spark, awkward_dir, plan_of
):
    trips = read_trips(spark, awkward_dir)
    no_broadcast_df = audits.find_duplicates(trips, max_broadcast_hashes=0)
    assert "Broadcast" not in plan_of(no_broadcast_df)
    assert to_multiset(no_broadcast_df) == to_multiset(audits.find_duplicates(trips))


def test_source_file_filter_prunes_partitions(spark, warehouse, plan_of):
    import_history(
        warehouse, create_trips_df(spark, [trip(file="a.parquet"), trip(file=None)])
    )
    for names in (["a.parquet"], ["a.parquet", None]):
        plan = plan_of(warehouse.read(RAW_TRIPS).filter(~source_file_in(names)))
        assert re.search(r"PartitionFilters: \[[^]]*a\.parquet", plan)
        assert "DataFilters: []" in plan


def test_mart_joins_stored_lookup_without_shuffling_trips(spark, warehouse, plan_of):
    warehouse.replace(RAW_TRIPS, create_trips_df(spark, [trip()]))
    warehouse.replace(
        ZONES, create_local_df(spark, [(1, "North")], "locationid long, borough string")
    )
    for instance in (warehouse, warehouse.reopened()):
        plan = plan_of(
            build_trips_summary(instance.read(STAGED_TRIPS), instance.read(ZONES))
        )
        assert re.findall(r"\w*Join", plan) == ["BroadcastHashJoin"] * 2
        assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["trip_date"]


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.write_partitions])
def test_join_strategy_reflects_lookup_size_after_overwrite(
    spark, warehouse, plan_of, write
):
    warehouse.replace(RAW_TRIPS, create_trips_df(spark, [trip()]))
    join_strategies = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for count in (2, 5000, 2):
            ids = spark.range(count, numPartitions=1)
            write(
                warehouse,
                ZONES,
                ids.selectExpr("id AS locationid", "md5(string(id)) borough"),
            )
            joined_df = with_pickup_borough(
                warehouse.read(RAW_TRIPS), warehouse.read(ZONES)
            )
            join_strategies += re.findall(r"\w*Join", plan_of(joined_df))
    assert join_strategies == [
        "BroadcastHashJoin",
        "SortMergeJoin",
        "BroadcastHashJoin",
    ]


def test_refreshed_report_views_shuffle_only_aggregates(
    spark, warehouse, landing, plan_of
):
    write_trip_file(landing / "january.parquet", [trip()])
    zones = create_local_df(spark, [(1, "North")], "locationid long, borough string")
    refresh(warehouse, landing, zones)
    for view in REPORT_VIEWS:
        plan = plan_of(warehouse.read(view))
        assert (
            plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
        )
