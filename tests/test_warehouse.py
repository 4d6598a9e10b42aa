"""Tests for catalog tables, versioned tables and temporary storage."""

from collections import defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from meterhouse.operators.cleaning import clean, stage_trips
from meterhouse.operators.mart import build_trips_summary
from meterhouse.plans import rebuild, zone_lookup
from meterhouse.plans.load import import_history
from meterhouse.plans.merge import IncrementalMart
from meterhouse.schema import PICKUP, RAW_SCHEMA
from meterhouse.sources import storage
from meterhouse.sources.datasets import read_table, read_trips, read_zones
from meterhouse.sources.landing import SPARK_ERRORS
from meterhouse.sources.versioned import ManifestLog, VersionedTable
from meterhouse.sources.warehouse import (
    CLEANED_TRIPS,
    MART,
    NAMESPACES,
    QUARANTINE,
    RAW_TRIPS,
    TRAINING_TRIPS,
    ZONE_REJECTS,
    ZONES,
    Warehouse,
)
from meterhouse.sources.zone_files import read_zone_lookup
from tests.awkward import FILES, EDGE_CASE_FILES
from tests.support import (
    create_trips_arrow_table,
    to_multiset,
    create_trips_df,
    rows,
    settings,
    trip,
    watch_jobs,
    spy_on_partitioned_writes,
)


def inject_failure(trips):
    return trips.withColumn("total_amount", raise_error("made to fail").cast("double"))


def test_history_import_is_idempotent_and_completes_partial_import(spark, warehouse):
    history = create_trips_df(
        spark, [trip(file=name) for name in FILES + EDGE_CASE_FILES] * 2
    )
    import_history(warehouse, history.filter(col("source_file") == FILES[0]))
    import_history(warehouse, history)
    files = set(warehouse.read(RAW_TRIPS).inputFiles())
    import_history(warehouse, history)

    assert all(
        spark.catalog.databaseExists(f"{warehouse.prefix}_{name}")
        for name in NAMESPACES
    )
    assert set(warehouse.read(RAW_TRIPS).inputFiles()) == files
    assert to_multiset(warehouse.reopened().read(RAW_TRIPS)) == to_multiset(history)
    assert warehouse.partitions(RAW_TRIPS) == {*FILES, *EDGE_CASE_FILES}


def test_unordered_history_is_imported_without_sorting(
    spark, warehouse, tmp_path, monkeypatch
):
    names = [None, "", *map(str, range(60))]
    (tmp_path / "trips.parquet").mkdir()
    for part in range(3):
        interleaved = create_trips_arrow_table(
            trip(total=total, file=name) for total in (5, 6) for name in names
        )
        pq.write_table(interleaved, tmp_path / f"trips.parquet/{part}.parquet")
    history = read_trips(spark, tmp_path)
    writes = spy_on_partitioned_writes(monkeypatch)

    # With so little data, AQE would otherwise coalesce all shuffle partitions into one task.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        import_history(warehouse, history)
    assert writes == [("source_file", False)]
    assert len(warehouse.read(RAW_TRIPS).inputFiles()) == len(names)
    assert to_multiset(warehouse.read(RAW_TRIPS)) == to_multiset(history)


def test_replace_drops_stale_partitions(spark, warehouse):
    warehouse.replace(
        CLEANED_TRIPS,
        create_trips_df(spark, [trip(file=name) for name in FILES + EDGE_CASE_FILES]),
    )
    remaining = create_trips_df(spark, [trip(total=5, file=FILES[0])])
    warehouse.replace(CLEANED_TRIPS, remaining)
    for instance in (warehouse, warehouse.reopened()):
        assert to_multiset(instance.read(CLEANED_TRIPS)) == to_multiset(remaining)
        assert instance.partitions(CLEANED_TRIPS) == {FILES[0]}

    reloaded = create_trips_df(
        spark, [trip(total=6, file=name) for name in EDGE_CASE_FILES]
    )
    warehouse.replace(CLEANED_TRIPS, reloaded)
    assert to_multiset(warehouse.read(CLEANED_TRIPS)) == to_multiset(reloaded)


def test_replace_is_atomic_and_writes_to_new_directory(spark, warehouse, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    old_df = create_trips_df(spark, [trip(file="a"), trip(file="b")])
    new_df = create_trips_df(spark, [trip(file="a", total=5)])
    warehouse.replace(CLEANED_TRIPS, old_df)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ManifestLog, "commit", interrupt)
        warehouse.replace(CLEANED_TRIPS, new_df)
    assert to_multiset(warehouse.reopened().read(CLEANED_TRIPS)) == to_multiset(old_df)

    warehouse.replace(CLEANED_TRIPS, new_df)
    details = spark.sql(f"DESCRIBE EXTENDED {warehouse.name(CLEANED_TRIPS)}")
    location = dict(rows(details, "col_name", "data_type"))["Location"]
    assert to_multiset(spark.read.parquet(unquote(location))) == to_multiset(new_df)
    assert len(warehouse.unused_folders(CLEANED_TRIPS)) == 3


def test_mart_rebuild_drops_years_without_trips(spark, warehouse):
    rebuild.publish_staging(warehouse)
    for pickups in (["2009-01-01", None, "2025-01-01"], ["2025-01-01"]):
        warehouse.replace(RAW_TRIPS, create_trips_df(spark, map(trip, pickups)))
        rebuild.rebuild_mart(warehouse)
    assert rows(warehouse.reopened().read(MART), "year") == [(2025,)]


@pytest.mark.parametrize(
    "table", [CLEANED_TRIPS, QUARANTINE], ids=lambda table: table.name
)
def test_failed_replace_preserves_existing_data(spark, warehouse, table):
    trips = create_trips_df(spark, [trip()])
    warehouse.replace(table, trips)
    with pytest.raises(SPARK_ERRORS):
        warehouse.replace(table, inject_failure(warehouse.read(table)))
    assert to_multiset(warehouse.reopened().read(table), *trips.columns) == to_multiset(
        trips
    )


def test_update_cleaned_rewrites_only_changed_partitions(spark, warehouse):
    names = {"same", "gone", "spoilt", None}
    import_history(
        warehouse, create_trips_df(spark, [trip(file=name) for name in names])
    )
    assert rebuild.update_cleaned(warehouse) == names
    assert rebuild.update_cleaned(warehouse) == set()
    files = set(warehouse.read(CLEANED_TRIPS).inputFiles())

    changed_partitions = {"gone", "spoilt", "new", None}
    new_trips = [
        trip(file="spoilt", total=0),
        trip(file="new"),
        trip(file=None, total=7),
    ]
    warehouse.replace(
        RAW_TRIPS, create_trips_df(spark, new_trips), only=changed_partitions
    )
    reopened = warehouse.reopened()
    assert rebuild.update_cleaned(reopened) == changed_partitions
    assert to_multiset(reopened.read(CLEANED_TRIPS)) == to_multiset(
        clean(reopened.read(RAW_TRIPS))
    )
    assert len(files & set(reopened.read(CLEANED_TRIPS).inputFiles())) == 1


def test_update_training_detects_as_of_year_change_and_other_writers(spark, warehouse):
    trips = [trip("2025-01-01", file="this year"), trip("2026-01-01", file="next year")]
    warehouse.replace(CLEANED_TRIPS, create_trips_df(spark, trips))

    def update_and_get_source_files(year: int) -> set[str]:
        rebuild.update_training(warehouse, date(year, 6, 1))
        return {name for (name,) in rows(warehouse.read(TRAINING_TRIPS), "source_file")}

    assert update_and_get_source_files(2026) == {"this year", "next year"}
    assert update_and_get_source_files(2025) == {"this year"}
    assert rebuild.update_training(warehouse, date(2025, 7, 1)) == set()
    rebuild.rebuild_training(warehouse, date(2026, 6, 1))
    assert update_and_get_source_files(2025) == {"this year"}


def test_two_warehouses_cannot_share_a_prefix(spark, warehouse, tmp_path):
    warehouse.setup()
    Warehouse(spark, warehouse.root, warehouse.prefix).setup()
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, tmp_path / "other", warehouse.prefix).read(RAW_TRIPS)
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, tmp_path, "no; good")


def test_rebuilds_return_retention_stats(spark, warehouse):
    import_history(
        warehouse, create_trips_df(spark, [trip(), trip("2020-01-01"), trip(total=0)])
    )
    cleaned = rebuild.rebuild_cleaned(warehouse)
    training = rebuild.rebuild_training(warehouse)
    assert (cleaned.source_rows, cleaned.removed_rows, cleaned.removed_pct) == (
        3,
        1,
        33.33,
    )
    assert (training.kept_rows, training.kept_pct) == (1, 50.0)
    assert rebuild.RetentionStats(0, 0).kept_pct == 0


def test_row_count_is_cached_and_invalidated_by_writes(spark, warehouse):
    assert warehouse.count(RAW_TRIPS) == 0
    names = FILES + EDGE_CASE_FILES
    warehouse.replace(
        RAW_TRIPS, create_trips_df(spark, [trip(None, file=name) for name in names] * 2)
    )
    assert warehouse.count(RAW_TRIPS) == 2 * len(names)
    with watch_jobs(spark) as jobs:
        assert warehouse.count(RAW_TRIPS) == 2 * len(names)
    assert jobs == []

    warehouse.reopened().write_partitions(
        RAW_TRIPS, create_trips_df(spark, [trip(file=None)])
    )
    assert warehouse.count(RAW_TRIPS) == 2 * len(names) - 1
    warehouse.replace(RAW_TRIPS, create_trips_df(spark, []), only=[FILES[0]])
    assert warehouse.count(RAW_TRIPS) == 2 * len(names) - 3
    warehouse.replace(RAW_TRIPS, create_trips_df(spark, []))
    assert warehouse.count(RAW_TRIPS) == 0


def test_mounted_table_row_count_is_not_cached(spark, warehouse, landing):
    warehouse.mount(RAW_TRIPS, str(landing))
    for num_files in (1, 2):
        pq.write_table(
            create_trips_arrow_table([trip()]), landing / f"{num_files}.parquet"
        )
        spark.catalog.refreshTable(warehouse.name(RAW_TRIPS))
        assert warehouse.count(RAW_TRIPS) == num_files


def test_zone_load_stores_accepted_and_rejected_rows(spark, warehouse, awkward_dir):
    parsed_df = zone_lookup.load_lookup_lines(
        warehouse, read_table(spark, awkward_dir, "zone_csv")
    )
    accepted = parsed_df.filter("reject_reason IS NULL")
    rejected = parsed_df.filter("reject_reason IS NOT NULL")
    assert to_multiset(warehouse.read(ZONES)) == to_multiset(
        accepted, "locationid", "borough"
    )
    assert to_multiset(warehouse.read(ZONE_REJECTS), "line_no") == to_multiset(
        rejected, "line_no"
    )


def test_upsert_revisions_is_idempotent(spark, warehouse, awkward_dir):
    warehouse.replace(ZONES, read_zones(spark, awkward_dir))
    revisions = read_table(spark, awkward_dir, "zone_revisions")
    first = zone_lookup.upsert_revisions(warehouse, revisions)
    second = zone_lookup.upsert_revisions(warehouse, revisions)
    warehouse.replace(ZONES, warehouse.read(ZONES))
    assert set(rows(second, "merge_action")) == {("unchanged",)}
    assert to_multiset(warehouse.read(ZONES)) == to_multiset(
        first, "locationid", "borough"
    )


def test_zone_lookup_is_read_from_csv_parquet_or_table(spark, tmp_path):
    text = 'LocationID,Borough,Zone,service_zone\r\n1,"North",a,b\r\nx,East,a,b\r\n'
    (tmp_path / "zones.csv").write_bytes(text.encode("utf-8-sig"))
    source_df = spark.sql("SELECT 'North' AS Borough, 1 AS LocationID, 'a' AS Zone")
    source_df.write.parquet(str(tmp_path / "zones"))
    source_df.createOrReplaceTempView("delivered_zones")
    for source in (tmp_path / "zones.csv", tmp_path / "zones", "delivered_zones"):
        zones = read_zone_lookup(spark, str(source))
        assert zones.dtypes == [("locationid", "bigint"), ("borough", "string")]
        assert rows(zones) == [(1, "North")]


def test_versioned_table_commits_are_atomic_and_isolated(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, tmp_path / "table", RAW_SCHEMA, time=PICKUP)

    table = open_table()
    table.commit(
        create_trips_df(spark, [trip("2025-01-31"), trip("2025-02-01"), trip(None)]),
        "first",
    )
    snapshot = open_table().read()
    concurrent_writer = open_table()

    update = create_trips_df(spark, [trip("2025-02-09", total=1)])
    with pytest.raises(SPARK_ERRORS):
        table.commit(inject_failure(table.read()), "failed", replacing=table.months)
    table.commit(update, "second", replacing=table.months_touched(update))
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(update, "conflicting")

    assert open_table().progress == "second"
    assert to_multiset(open_table().read(), "total_amount") == {(12.0,): 2, (1.0,): 1}
    assert to_multiset(snapshot, "total_amount") == {(12.0,): 3}
    assert len(table.unused_folders()) == 2


def test_compaction_preserves_rows_and_progress(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, RAW_SCHEMA, time=PICKUP)
    for batch_id in range(3):
        table.commit(create_trips_df(spark, [trip()]), batch_id)
    assert table.compact(file_bytes=1) == set()
    assert table.compact() == table.months
    assert (table.read().count(), len(table.read().inputFiles()), table.progress) == (
        3,
        1,
        2,
    )
    assert list(table.files_per_month().values()) == [1]
    assert table.compact() == set()


def test_compaction_writes_one_file_per_task_without_sorting(
    spark, tmp_path, monkeypatch
):
    large_month = [trip(minutes=n, total=n / 7, tip=n / 11) for n in range(6000)]
    small_months = [trip(f"2024-{month:02d}-01", file=None) for month in range(1, 7)]
    trips = create_trips_df(spark, [*large_month, *small_months, trip(None)])
    table = VersionedTable(spark, tmp_path, RAW_SCHEMA, time=PICKUP)
    for batch_id in range(4):
        table.commit(trips, batch_id)
    expected = to_multiset(table.read())
    writes = spy_on_partitioned_writes(monkeypatch)

    max_file_bytes = max(
        file.stat().st_size for file in tmp_path.rglob("part-*.parquet")
    )
    assert table.compact(file_bytes=max_file_bytes * 3 // 2) == table.months
    assert writes == [("month_number", False)]
    assert sorted(table.files_per_month().values()) == [1] * 7 + [3]
    assert (
        len({Path(file).name.split("-")[1] for file in table.read().inputFiles()}) == 10
    )
    assert to_multiset(table.read()) == expected


def test_compaction_preserves_files_written_by_earlier_process(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, tmp_path, RAW_SCHEMA, time=PICKUP)
    table.commit(create_trips_df(spark, [trip()]), 0)
    monkeypatch.setattr("meterhouse.sources.versioned._written_here", defaultdict(set))
    table.commit(create_trips_df(spark, [trip()]), 1)
    table.compact()
    assert (table.read().count(), len(table.unused_folders())) == (2, 1)


def test_incremental_merge_matches_full_rebuild(spark, tmp_path, awkward_dir):
    trips = read_trips(spark, awkward_dir)
    zones = read_zones(spark, awkward_dir)
    first_batch = trips.filter(col("source_file") == FILES[1])
    assert IncrementalMart(spark, tmp_path).merge(first_batch, zones) == [FILES[1]]
    assert None in IncrementalMart(spark, tmp_path).merge(trips, zones)

    mart = IncrementalMart(spark, tmp_path)
    assert mart.merge(trips, zones) == []
    assert mart.version == 2
    assert to_multiset(mart.read()) == to_multiset(
        build_trips_summary(stage_trips(trips), zones)
    )

    files = set(mart.read().inputFiles())
    mart.merge(
        create_trips_df(spark, [trip("2024-12-31 23:55", file="late.parquet")]), zones
    )
    assert len(files - set(mart.read().inputFiles())) == 1
    changed = mart.changes_since(2).filter("merge_action != 'unchanged'")
    assert rows(changed, "merge_action") == [("updated",)]


def test_mart_sync_applies_loads_reloads_and_lookup_changes(spark, warehouse, tmp_path):
    def sync_and_get_version() -> int:
        mart = IncrementalMart(spark, tmp_path / "mart")
        mart.sync(warehouse)
        rebuilt = build_trips_summary(
            stage_trips(warehouse.read(RAW_TRIPS)), warehouse.read(ZONES)
        )
        assert to_multiset(mart.read()) == to_multiset(rebuilt)
        return mart.version

    new_trips = [trip(file="a"), trip(file="b"), trip(file="a", total=3)]
    for version, new_trip in enumerate(new_trips, start=1):
        warehouse.write_partitions(RAW_TRIPS, create_trips_df(spark, [new_trip]))
        assert sync_and_get_version() == version

    zones = spark.sql("SELECT 1L AS locationid, 'North' AS borough")
    with pytest.raises(ValueError, match="another zone lookup"):
        IncrementalMart(spark, tmp_path / "mart").merge(
            create_trips_df(spark, [trip(file="c")]), zones
        )
    for _ in range(2):
        warehouse.replace(ZONES, zones)
        assert sync_and_get_version() == 4


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized = storage.materialize(spark.range(3), "numbers")
    assert all(
        Path(urlparse(file).path).is_relative_to(tmp_path)
        for file in materialized.inputFiles()
    )
    assert materialized.count() == 3


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(spark)
