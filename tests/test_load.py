"""Tests for batch and streaming ingestion. All files, including corrupt ones, are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.plans import load
from meterhouse.sources.landing import scan_folder, detect_schema_drift
from meterhouse.sources.versioned import ManifestLog
from meterhouse.sources.warehouse import RAW_TRIPS, Warehouse
from meterhouse.streaming.file_load import ingest_new_files
from tests.awkward import EDGE_CASE_FILES
from tests.support import (
    NAN,
    create_trips_arrow_table,
    to_multiset,
    create_trips_df,
    rows,
    settings,
    trip,
    write_trip_file,
)


def get_file_statuses(report: load.LoadReport) -> dict[str, tuple]:
    return {
        f.source_file: (f.status, f.rows_added, f.rows_in_table) for f in report.files
    }


def count_rows_by_source_file(warehouse: Warehouse) -> Counter:
    return Counter(name for (name,) in rows(warehouse.read(RAW_TRIPS), "source_file"))


def write_corrupt_file(path) -> None:
    """Write a Parquet file with a valid footer and first row group but a corrupt last row group."""
    table = create_trips_arrow_table([trip(total=n) for n in range(200)]).drop_columns(
        "source_file"
    )
    pq.write_table(table, path, row_group_size=100)
    offset = pq.ParquetFile(path).metadata.row_group(1).column(0).data_page_offset
    content = bytearray(path.read_bytes())
    content[offset : offset + 400] = b"\xff" * 400
    path.write_bytes(content)


def write_mixed_batch(folder) -> None:
    write_trip_file(folder / "good.parquet", [trip(), trip()])
    write_trip_file(folder / "whole.parquet", [trip()], passenger_count=pa.int64())
    write_trip_file(folder / "no_rows.parquet", [])
    write_trip_file(folder / "upload.parquet.tmp", [trip()])
    write_trip_file(folder / "loud.PARQUET", [trip()])
    pq.write_table(
        create_trips_arrow_table([trip()]).drop_columns("airport_fee"),
        folder / "short.parquet",
    )
    (folder / "page.parquet").write_text("<html>not found</html>")
    (folder / "zero.parquet").touch()


EXPECTED_MIXED_STATUSES = {
    "good.parquet": ("loaded", 2, 2),
    "whole.parquet": ("loaded", 1, 1),
    "no_rows.parquet": ("empty", 0, 0),
    "short.parquet": ("failed", 0, 0),
    "page.parquet": ("failed", 0, 0),
    "zero.parquet": ("failed", 0, 0),
}


def test_scan_unifies_file_schemas_without_changing_values(spark, landing):
    row = trip("2025-03-09 02:30:00.000001", tip=NAN, airport_fee=None)
    integer_types = {"passenger_count": pa.int64(), "airport_fee": pa.int32()}
    write_trip_file(landing / "a.parquet", [row], **integer_types)
    write_trip_file(
        landing / "b.parquet", [row], tpep_pickup_datetime=pa.timestamp("us", "UTC")
    )
    write_trip_file(landing / "c +%41[1].parquet", [row], vendorid=pa.float64())
    base_table = create_trips_arrow_table([row]).drop_columns(
        ["source_file", "airport_fee"]
    )
    reordered = base_table.select(base_table.column_names[::-1]).append_column(
        "Airport_fee", pa.nulls(1)
    )
    pq.write_table(
        reordered.append_column("new.fee", pa.array([0.75])), landing / "d.parquet"
    )

    scanned_df, rejected_files = scan_folder(spark, str(landing))

    expected = [row | {"source_file": path.name} for path in landing.iterdir()]
    assert not rejected_files
    assert scanned_df.dtypes == create_trips_df(spark, []).dtypes
    assert to_multiset(scanned_df) == to_multiset(create_trips_df(spark, expected))


def test_schema_drift_is_detected_per_file(spark, landing):
    write_trip_file(landing / "same.parquet", [trip()])
    write_trip_file(landing / "no_rows.parquet", [], vendorid=pa.int32())
    table = create_trips_arrow_table([trip(), trip()]).drop_columns(
        ["source_file", "extra", "vendorid"]
    )
    table = table.append_column("VendorID", pa.array([1, None], pa.int32()))
    pq.write_table(
        table.append_column("New.Fee", pa.array([NAN, 1.0])), landing / "odd.parquet"
    )
    (landing / "page.parquet").write_text("<html>not found</html>")

    assert set(rows(detect_schema_drift(spark, str(landing)))) == {
        ("no_rows.parquet", "vendorid", "retyped", "int", "bigint", 0),
        ("odd.parquet", "vendorid", "retyped", "int", "bigint", 1),
        ("odd.parquet", "extra", "missing", None, "double", 0),
        ("odd.parquet", "new.fee", "extra", "double", None, 2),
    }


def test_failed_files_are_retried_and_loaded_files_are_skipped(warehouse, landing):
    write_mixed_batch(landing)
    first_report = load.load_new_files(warehouse, landing)
    assert get_file_statuses(first_report) == EXPECTED_MIXED_STATUSES
    assert first_report.table_rows == 3
    assert all(
        bool(file.error) == (file.status == "failed") for file in first_report.files
    )

    write_trip_file(landing / "good.parquet", [trip()] * 5)
    write_trip_file(landing / "page.parquet", [trip()] * 4)
    second_report = load.load_new_files(warehouse.reopened(), landing)
    assert get_file_statuses(second_report) == EXPECTED_MIXED_STATUSES | {
        "good.parquet": ("skipped", 0, 2),
        "whole.parquet": ("skipped", 0, 1),
        "page.parquet": ("loaded", 4, 4),
    }
    assert second_report.table_rows == 7


def test_file_that_fails_mid_read_adds_no_rows(spark, warehouse, landing):
    write_corrupt_file(landing / "damaged.parquet")
    write_trip_file(landing / "good.parquet", [trip()])
    table = create_trips_arrow_table([trip()]).drop_columns(
        ["source_file", "pulocationid"]
    )
    pq.write_table(
        table.append_column("pulocationid", pa.array([1.5])), landing / "half.parquet"
    )

    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        report = load.load_new_files(warehouse, landing)

    assert [file.source_file for file in report.failed] == [
        "damaged.parquet",
        "half.parquet",
    ]
    assert "pulocationid" in report.failed[1].error
    assert count_rows_by_source_file(warehouse.reopened()) == {"good.parquet": 1}


@pytest.fixture(params=["batch", "stream"])
def run_load(request, landing, tmp_path):
    if request.param == "batch":
        return lambda warehouse: load.load_new_files(warehouse, landing)
    return lambda warehouse: ingest_new_files(
        warehouse, str(landing), str(tmp_path / "checkpoint")
    )


def stop(*_):
    raise KeyboardInterrupt


def test_uncommitted_partial_write_is_not_marked_as_loaded(
    warehouse, landing, monkeypatch, run_load
):
    write_trip_file(landing / "a.parquet", [trip()] * 10)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ManifestLog, "commit", stop)
        load.load_new_files(warehouse, landing)
    (uncommitted_file,) = landing.parent.rglob("source_file=a.parquet/*.parquet")
    write_trip_file(uncommitted_file, [trip()] * 4)

    reopened_warehouse = warehouse.reopened()
    assert count_rows_by_source_file(reopened_warehouse) == {}
    assert get_file_statuses(run_load(reopened_warehouse)) == {
        "a.parquet": ("loaded", 10, 10)
    }
    assert count_rows_by_source_file(warehouse) == {"a.parquet": 10}


def test_crash_between_commit_and_partition_registration_loses_no_data(
    warehouse, landing, monkeypatch
):
    write_trip_file(landing / "a.parquet", [trip(), trip()])
    warehouse.setup()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "_add_partitions", stop)
        load.load_new_files(warehouse, landing)

    same_catalog = Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)
    assert get_file_statuses(load.load_new_files(same_catalog, landing)) == {
        "a.parquet": ("skipped", 0, 2)
    }


def test_subfolders_are_ignored_and_hidden_files_are_loaded(
    warehouse, landing, run_load
):
    for name in ("a.parquet", "_b.parquet", "retry=1/c.parquet", "old/a.parquet"):
        (landing / name).parent.mkdir(exist_ok=True)
        write_trip_file(landing / name, [trip()] * len(name))
    expected = {"a.parquet": ("loaded", 9, 9), "_b.parquet": ("loaded", 10, 10)}
    assert get_file_statuses(run_load(warehouse)) == expected
    assert count_rows_by_source_file(warehouse) == {"a.parquet": 9, "_b.parquet": 10}


def test_reload_replaces_only_requested_readable_files(spark, warehouse, landing):
    names = [
        "fixed.parquet",
        "emptied.parquet",
        "broken.parquet",
        "other.parquet",
        None,
    ]
    load.import_history(
        warehouse, create_trips_df(spark, [trip(file=name) for name in names])
    )
    write_trip_file(landing / "fixed.parquet", [trip(total=1.1), trip(total=2.2)])
    write_trip_file(landing / "emptied.parquet", [])
    write_corrupt_file(landing / "broken.parquet")
    write_trip_file(landing / "other.parquet", [trip()] * 9)
    write_trip_file(landing / "new.parquet", [trip()])
    assert load.find_republished_files(warehouse, landing) == set(names[:4])

    assert set(rows(load.reload_and_compare(warehouse, landing, names[:3]))) == {
        ("fixed.parquet", True, 1, 2, 3.3),
        ("broken.parquet", False, 1, 1, 12.0),
        ("other.parquet", False, 1, 1, 12.0),
        (None, False, 1, 1, 12.0),
    }
    counts_after_first_reload = count_rows_by_source_file(warehouse)
    load.reload_files(warehouse, landing, names[:2])
    assert count_rows_by_source_file(warehouse.reopened()) == counts_after_first_reload
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        load.reload_files(warehouse, landing, ["absent.parquet"])


def test_noop_load_does_not_rescan_history(spark, warehouse, landing, tmp_path):
    names = ["old", *EDGE_CASE_FILES]
    load.import_history(
        warehouse, create_trips_df(spark, [trip(None, file=name) for name in names] * 2)
    )
    write_trip_file(landing / "empty.parquet", [])
    write_trip_file(landing / "new.parquet", [trip()] * 3)
    assert load.load_new_files(warehouse, landing).table_rows == 2 * len(names) + 3

    # Deliberately corrupt this file so that any further read of it would fail.
    history_file, *_ = tmp_path.glob(
        "*/raw/trips/data/*/source_file=old/part-*.parquet"
    )
    history_file.write_bytes(bytes(history_file.stat().st_size))
    report = load.load_new_files(warehouse, landing)
    assert report.table_rows == 2 * len(names) + 3
    assert get_file_statuses(report) == {
        "empty.parquet": ("empty", 0, 0),
        "new.parquet": ("skipped", 0, 3),
    }


def test_load_raises_on_missing_landing_folder(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load.load_new_files(warehouse, tmp_path / "mistyped")


def test_streaming_ingestion_matches_batch_load(warehouse, landing, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    assert ingest_new_files(warehouse, str(landing), checkpoint).files == []
    write_mixed_batch(landing)
    assert (
        get_file_statuses(ingest_new_files(warehouse, str(landing), checkpoint, 2))
        == EXPECTED_MIXED_STATUSES
    )

    write_trip_file(landing / "page.parquet", [trip()] * 4)
    write_trip_file(landing / "late one.parquet", [trip()] * 3)
    reopened_warehouse = warehouse.reopened()
    report = ingest_new_files(reopened_warehouse, str(landing), checkpoint)
    assert {file.source_file for file in report.failed} == {
        "short.parquet",
        "zero.parquet",
    }

    ingest_new_files(
        reopened_warehouse, str(landing), str(tmp_path / "lost checkpoint")
    )
    expected = {
        "good.parquet": 2,
        "whole.parquet": 1,
        "page.parquet": 4,
        "late one.parquet": 3,
    }
    assert count_rows_by_source_file(reopened_warehouse) == expected
