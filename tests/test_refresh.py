"""Tests for the weekly refresh and the CLI, using small synthetic files."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from meterhouse.cli import main
from meterhouse.plans import rebuild
from meterhouse.plans.gate import GateFailed, check_warehouse
from meterhouse.plans.history import summarize_runs
from meterhouse.plans.load import import_history
from meterhouse.plans.refresh import RELATIONS, RefreshFailed, refresh
from meterhouse.sources.datasets import read_trips, create_local_df
from meterhouse.sources.warehouse import RAW_TRIPS, RUN_HISTORY, TRAINING_TRIPS, ZONES
from tests.awkward import generate_edge_case_trips
from tests.support import (
    create_trips_arrow_table,
    to_multiset,
    create_trips_df,
    rows,
    trip,
    spy_on_partitioned_writes,
    write_trip_file,
)

AS_OF = date(2025, 6, 15)
JANUARY_TRIPS = [
    trip(),
    trip("2025-01-07 09:00", payment=2, origin=99),
    trip(payment=3),
    trip(miles=0),
]


@pytest.fixture
def zones(spark):
    return create_local_df(
        spark, [(1, "North"), (2, "East")], "locationid long, borough string"
    )


def test_failed_checks_keep_the_last_good_training_table(
    spark, warehouse, landing, zones
):
    write_trip_file(landing / "january.parquet", JANUARY_TRIPS)
    (landing / "zero.parquet").touch()
    assert refresh(warehouse, landing, zones, AS_OF).row_counts == {
        "trips": 4,
        "cleaned_and_filtered": 3,
        "stg_trips": 3,
        "mart_trips_summary": 3,
        "demand_over_time": 2,
        "trips_by_borough": 2,
        "trips_by_hour": 2,
        "revenue_over_time": 2,
        "payment_type_breakdown": 3,
        "avg_fare_by_borough": 2,
        "trips_ml_data": 2,
    }

    write_trip_file(landing / "february.parquet", [trip("2025-02-03 08:00")])
    with pytest.raises(RefreshFailed, match="duplicate_zone_id") as exc_info:
        refresh(warehouse, landing, zones.union(zones), AS_OF)
    report = exc_info.value.report
    assert isinstance(exc_info.value.__cause__, GateFailed)
    assert [(check.name, check.violations) for check in report.gate.failures] == [
        ("duplicate_zone_id", 2),
        ("mart_count_mismatch", 10),
    ]
    assert [file.source_file for file in report.load.failed] == ["zero.parquet"]
    assert (report.row_counts["trips"], report.row_counts["trips_ml_data"]) == (5, None)
    assert warehouse.read(TRAINING_TRIPS).count() == 2

    counts = refresh(warehouse, landing, zones, AS_OF, incremental=True).row_counts
    assert (counts["trips"], counts["trips_ml_data"]) == (5, 3)
    dashboard = spark.newSession().table(
        f"{warehouse.prefix}_dashboard.avg_fare_by_borough"
    )
    assert rows(dashboard, "pickup_borough", "total_trips") == [(None, 1), ("North", 3)]

    reopened = warehouse.reopened()
    assert {
        relation.name: reopened.read(relation).count() for relation in RELATIONS
    } == counts
    run_summary = summarize_runs(reopened).filter(
        "item IN ('february.parquet', 'training_rows')"
    )
    assert set(rows(run_summary, "run_no", "run_status", "outcome", "amount")) == {
        (1, "succeeded", None, 2),
        (2, "failed", "loaded", 1),
        (2, "failed", None, None),
        (3, "succeeded", "skipped", 0),
        (3, "succeeded", None, 3),
    }


def test_refresh_stopped_by_quality_gate_does_not_sort_trips(
    warehouse, landing, zones, monkeypatch
):
    write_trip_file(landing / "january.parquet", JANUARY_TRIPS)
    writes = spy_on_partitioned_writes(monkeypatch)
    with pytest.raises(RefreshFailed, match="duplicate_zone_id"):
        refresh(warehouse, landing, zones.union(zones), AS_OF)
    assert [has_sort for column, has_sort in writes if column == "source_file"] == [
        False
    ] * 2


def test_full_refresh_writes_every_table_without_sorting(
    warehouse, landing, zones, monkeypatch
):
    write_trip_file(landing / "january.parquet", JANUARY_TRIPS)
    writes = spy_on_partitioned_writes(monkeypatch)
    assert refresh(warehouse, landing, zones, AS_OF).row_counts["trips_ml_data"] == 2
    partition_columns = ["_part", "run_no", *["source_file"] * 3, "year"]
    assert sorted(writes) == [(column, False) for column in partition_columns]


def test_refresh_counts_each_table_at_most_once(
    spark, warehouse, landing, zones, monkeypatch, capsys
):
    def with_explain(action):
        return lambda df: df.explain() or action(df)

    write_trip_file(landing / "january.parquet", JANUARY_TRIPS)
    df_class = type(zones)
    monkeypatch.setattr(df_class, "collect", with_explain(df_class.collect))
    monkeypatch.setattr(
        df_class, "count", lambda df: df.groupBy().count().collect()[0][0]
    )
    refresh(warehouse, landing, zones, AS_OF)

    plans = capsys.readouterr().out
    counted_tables = re.findall(
        r"FileScan parquet \S+\.(\w+)\[.*PartitionFilters: \[].*struct<>", plans
    )
    assert sorted(counted_tables) == [
        "cleaned_and_filtered",
        "mart_trips_summary",
        "trips",
        "trips_ml_data",
    ]


def test_failed_refresh_reports_progress_and_retry_completes(
    warehouse, landing, zones, monkeypatch
):
    write_trip_file(landing / "january.parquet", JANUARY_TRIPS)

    def fail_rebuild(_):
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(RefreshFailed) as exc_info:
        patch.setattr(rebuild, "rebuild_mart", fail_rebuild)
        refresh(warehouse, landing, zones, AS_OF)
    counts = exc_info.value.report.row_counts
    assert (counts["trips"], counts["mart_trips_summary"]) == (4, None)
    assert exc_info.value.report.gate is None

    report = refresh(warehouse.reopened(), landing, as_of=AS_OF)
    assert [file.status for file in report.load.files] == ["skipped"]
    assert (report.row_counts["trips"], report.row_counts["avg_fare_by_borough"]) == (
        4,
        2,
    )


@pytest.mark.parametrize("broken", ["sink", "count"])
def test_warehouse_error_fails_refresh_and_is_recorded(
    spark, warehouse, landing, monkeypatch, broken
):
    write_trip_file(landing / "january.parquet", JANUARY_TRIPS)
    warehouse.setup()
    if broken == "sink":
        (
            landing.parent
            / "ware house"
            / RAW_TRIPS.namespace
            / RAW_TRIPS.name
            / "data"
        ).touch()
    else:
        failing_df = spark.sql("SELECT 'trips', raise_error('made to fail')")
        monkeypatch.setattr("meterhouse.plans.refresh.row_counts", lambda _: failing_df)

    with pytest.raises(RefreshFailed):
        refresh(warehouse, landing)
    assert (
        main(["refresh", warehouse.root, str(landing), "--prefix", warehouse.prefix])
        == 1
    )
    runs = (
        warehouse.reopened()
        .read(RUN_HISTORY)
        .filter("kind = 'run' AND message IS NOT NULL")
    )
    assert sorted(rows(runs, "run_no", "run_status")) == [(1, "failed"), (2, "failed")]


def test_incremental_refresh_matches_full_refresh_and_reports_actual_row_counts(
    spark, warehouse, landing, zones, awkward_dir
):
    def snapshot_relations() -> dict:
        return {
            relation.name: to_multiset(warehouse.read(relation))
            for relation in RELATIONS
        }

    import_history(warehouse, read_trips(spark, awkward_dir))
    refresh(warehouse, landing, zones, AS_OF, incremental=True)
    write_trip_file(
        landing / "late.parquet", generate_edge_case_trips(100, [None], seed=9)
    )
    report = refresh(warehouse, landing, zones, AS_OF, incremental=True)

    snapshot = snapshot_relations()
    assert report.row_counts == {
        name: records.total() for name, records in snapshot.items()
    }
    assert refresh(warehouse, landing, zones, AS_OF).gate == report.gate
    assert snapshot_relations() == snapshot


def test_incremental_check_detects_all_changes_and_reads_only_changed_files(
    spark, warehouse, zones, tmp_path
):
    unchanged = [
        trip(file="old", origin=3),
        trip(file="old", miles=0),
        trip(file=None, origin=None),
    ]
    warehouse.replace(
        RAW_TRIPS,
        create_trips_df(spark, [*unchanged, trip(file="again"), trip(file="gone")]),
    )
    warehouse.replace(ZONES, zones)
    assert check_warehouse(warehouse, incremental=True).clean_trips == 4

    changed = create_trips_df(
        spark, [trip(file="again", total=0), trip(file="new", payment=9)]
    )
    warehouse.replace(RAW_TRIPS, changed, only=["again", "gone"])
    warehouse.replace(ZONES, zones.filter("locationid = 1"))
    expected = check_warehouse(warehouse)
    assert {
        check.name: check.violations for check in expected.checks if check.violations
    } == {
        "mart_count_mismatch": -3,
        "bad_total_amount": 1,
        "bad_trip_distance": 1,
        "unknown_payment_code": 1,
        "unmatched_dropoff_zone": 3,
        "unmatched_pickup_zone": 2,
    }

    # Corrupt the unchanged file so that any further read of it fails.
    (old_file,) = tmp_path.glob(
        "*/raw/trips/data/*/source_file=old/part-00000*.parquet"
    )
    old_file.write_bytes(bytes(old_file.stat().st_size))
    assert check_warehouse(warehouse, incremental=True) == expected
    assert rebuild.update_trip_metrics(warehouse) == set()


def test_empty_warehouse_can_be_refreshed(warehouse, landing):
    assert set(refresh(warehouse, landing).row_counts.values()) == {0}


def test_cli_end_to_end(spark, warehouse, landing, tmp_path, capsys):
    def run_cli(command: str, *args, exit_code: int = 0) -> str:
        argv = [command, warehouse.root, *map(str, args)]
        assert main([*argv, "--prefix", warehouse.reopened().prefix]) == exit_code
        return capsys.readouterr().out

    pq.write_table(
        create_trips_arrow_table([trip(file="history.parquet")]),
        tmp_path / "history.parquet",
    )
    write_trip_file(landing / "yellow_tripdata_2025-01.parquet", JANUARY_TRIPS)
    (tmp_path / "zones.csv").write_text("1,North,a,b\n2,East,a,b\n")
    (tmp_path / "faulty.csv").write_text("1,North,a,b\n1,East,a,b\nx,East,a,b\n")

    run_cli("setup", "--history", tmp_path / "history.parquet")
    missing = run_cli("missing-months", landing, "--first-year", 2025, "--as-of", AS_OF)
    assert missing.count(".parquet") == 11
    assert "loaded" in run_cli("load", landing)
    assert "trips_ml_data" in run_cli(
        "refresh", landing, "--zones", tmp_path / "zones.csv"
    )
    assert "North" in run_cli("show", "avg_fare_by_borough")
    assert "unmatched_pickup_zone" in run_cli("check")
    assert "succeeded" in run_cli("history")

    run_cli("evaluate", exit_code=1)
    assert "gain_share" in run_cli("train")
    assert "holdout_rows" in run_cli("evaluate")
    assert "attribution" in run_cli("explain")
    run_cli("predict", "--model", "fare_model_tuned", exit_code=1)
    run_cli("predict", "--output", tmp_path / "scored")
    scored = spark.read.parquet(str(tmp_path / "scored"))
    assert rows(scored, "predicted_total_amount") == [(12.0,)] * 3

    assert "bad_trip_distance" in run_cli("quarantine")
    assert "North" in run_cli(
        "stream", "mart", tmp_path / "history.parquet", "--compact"
    )
    assert "history.parquet" in run_cli(
        "stream", "scoring", tmp_path / "history.parquet"
    )

    assert "bad_id" in run_cli("load-zones", tmp_path / "faulty.csv")
    run_cli("check", exit_code=1)


def test_cli_runs_query(spark, small_dir, capsys):
    assert main(["query", "payment_type_breakdown", small_dir]) == 0
    assert "Credit card" in capsys.readouterr().out
