"""Tests that streams converge to the batch result regardless of order, batching and restarts."""

from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from meterhouse.plans.merge import cached
from meterhouse.queries import streams
from meterhouse.queries.sql import duckdb_sql
from meterhouse.sources.datasets import read_zones, stream_parquet
from meterhouse.sources.versioned import ManifestLog
from meterhouse.streaming import matching
from meterhouse.streaming.appending import AppendedTrips
from meterhouse.streaming.matching import DistinctTrips, RefundAlerts
from meterhouse.streaming.routing import CleanAndQuarantine
from meterhouse.streaming.spells import BusySpells
from meterhouse.streaming.surges import SurgeAlerts
from meterhouse.streaming.totals import DailyRevenue, MartUpsert, ZoneDemandWindows
from tests.feed import TripFeed
from tests.support import (
    create_trips_arrow_table,
    assert_matches_sql,
    parse_timestamp,
    to_multiset,
    create_trips_df,
    rows,
    trip,
    spy_on_partitioned_writes,
)


@pytest.mark.parametrize(
    ("job", "stated_as"),
    [
        (MartUpsert, "mart_trips_summary"),
        (DailyRevenue, "revenue_over_time"),
        (ZoneDemandWindows, "stream_zone_demand_windows"),
        (BusySpells, "stream_zone_busy_spells"),
        (DistinctTrips, "stream_distinct_trips"),
        (RefundAlerts, "stream_refund_alerts"),
    ],
)
def test_exactly_once_output_across_crashes(
    spark, tmp_path, awkward_dir, monkeypatch, job, stated_as
):
    job_kwargs = {"zones": read_zones(spark, awkward_dir)} if job is MartUpsert else {}
    feed = TripFeed(spark, tmp_path, job, **job_kwargs)
    trips = pq.read_table(f"{awkward_dir}/trips.parquet")
    assert feed.job().read().count() == 0
    feed.deliver(trips[:300])
    feed.deliver_and_crash(trips[300:900], monkeypatch, after_commit=True)
    feed.resume()
    feed.deliver_and_crash(trips[900:], monkeypatch, after_commit=False)
    assert_matches_sql(feed.deliver(trips[:0]), duckdb_sql(stated_as), awkward_dir)


def test_trips_are_routed_once_across_restarts(spark, tmp_path, awkward_dir):
    feed = TripFeed(spark, tmp_path, CleanAndQuarantine)
    trips = pq.read_table(f"{awkward_dir}/trips.parquet")
    feed.deliver(trips[:700])
    feed.deliver(trips[700:])
    assert_matches_sql(
        feed.resume(), duckdb_sql("stream_clean_and_quarantine"), awkward_dir
    )
    quarantined = feed.job().quarantined()
    assert_matches_sql(
        quarantined, duckdb_sql("rejected_trips_quarantine"), awkward_dir
    )


def test_late_trip_merges_sessions_that_started_months_apart(spark, tmp_path):
    feed = TripFeed(spark, tmp_path, BusySpells)
    start = parse_timestamp("2024-12-31 23:45")
    long_session = [
        trip(start + timedelta(minutes=15 * step)) for step in range(59 * 96 + 1)
    ]
    assert feed.deliver([*long_session, trip("2025-03-01 00:15")]).count() == 2

    sessions = feed.deliver([trip("2025-03-01 00:00")])
    expected = [(start, parse_timestamp("2025-03-01 00:15"), len(long_session) + 2)]
    assert rows(sessions, "spell_start", "spell_end", "total_trips") == expected


def test_refund_alert_is_emitted_once_after_matching_charge_arrives(spark, tmp_path):
    feed = TripFeed(spark, tmp_path, RefundAlerts)
    assert feed.deliver([trip(total=-12), trip(total=13)]).count() == 0
    assert rows(feed.deliver([trip(total=12)]), "total_amount") == [(12,)]
    assert rows(feed.deliver([trip(total=12), trip(total=-12)]), "total_amount") == [
        (12,)
    ]


def test_surge_alert_is_emitted_once_when_threshold_is_crossed(
    spark, tmp_path, monkeypatch
):
    feed = TripFeed(spark, tmp_path, SurgeAlerts)
    now = parse_timestamp("2025-03-03 08:00")
    baseline_hours = [now - timedelta(weeks=weeks_ago) for weeks_ago in range(1, 9)]
    feed.deliver(
        [
            trip(hour, origin=zone)
            for hour in baseline_hours
            for zone in (1, 1, 1, 2, 2, 2)
        ]
    )

    assert feed.deliver([trip(now, origin=zone) for zone in (1, 2)] * 5).count() == 0
    feed.deliver_and_crash(
        [trip(now + timedelta(minutes=20))] * 6, monkeypatch, after_commit=True
    )
    alert = (1, now, 11, 3.0, 0.0, 4.0)
    assert rows(feed.resume()) == [alert]
    assert rows(feed.deliver([trip(now + timedelta(minutes=40))] * 30)) == [alert]


def test_steady_high_demand_raises_no_alert(spark, tmp_path):
    hours = [
        parse_timestamp("2025-01-06 08:00") + timedelta(weeks=week)
        for week in range(12)
    ]
    alerts = TripFeed(spark, tmp_path, SurgeAlerts).deliver(
        [trip(hour) for hour in hours] * 100
    )
    assert alerts.count() == 0


def test_missing_weeks_do_not_lower_surge_baseline(spark, tmp_path):
    def pickup_in_week(week: int):
        return parse_timestamp("2024-01-01 08:00") + timedelta(weeks=week)

    steady_trips = [
        trip(pickup_in_week(n)) for n in (*range(5), *range(10, 13), *range(25, 30))
    ] * 100
    sparse_trips = [trip(pickup_in_week(n), origin=2) for n in range(-8, 30)]
    feed = TripFeed(spark, tmp_path, SurgeAlerts)
    assert (
        feed.deliver(
            steady_trips + sparse_trips + [trip(pickup_in_week(1))] * 50
        ).count()
        == 0
    )
    alerts = feed.deliver([trip(pickup_in_week(13))] * 250)
    assert rows(alerts, "hour_start", "total_trips", "baseline_mean") == [
        (pickup_in_week(13), 250, 100.0)
    ]


def test_surge_query_alerts_only_on_injected_surge(spark, tmp_path):
    hours = [
        parse_timestamp("2025-01-06 08:00") + timedelta(weeks=week) for week in range(6)
    ]
    trips = [trip(hour, origin=zone) for hour in hours for zone in (1, 2)] * 20
    pq.write_table(
        create_trips_arrow_table(trips + [trip(hours[4])] * 30),
        tmp_path / "trips.parquet",
    )
    alerts = streams.stream_live_surge_alerts(spark, str(tmp_path))
    assert rows(alerts, "pulocationid", "hour_start", "baseline_mean") == [
        (1, hours[4], 20.0)
    ]


def test_batch_is_read_once_and_late_rows_avoid_full_month_shuffle(
    spark, tmp_path, monkeypatch
):
    def make_trips(day: str, count: int):
        trips = [
            trip(parse_timestamp(day) + timedelta(minutes=step))
            for step in range(count)
        ]
        return create_trips_df(spark, trips).drop("source_file")

    monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", 10)
    job = DistinctTrips(spark, tmp_path)
    rows_read = spark.sparkContext.accumulator(0)
    job.apply_batch(
        make_trips("2025-01-01", 500).union(make_trips("2025-02-01", 30)), 0
    )
    batch = make_trips("2025-01-01", 2).union(make_trips("2025-02-01", 50))
    assert (
        matching._union_with_stored(batch, job.table("trips"))
        .filter("is_stored")
        .count()
        == 2 + 30
    )

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    job.apply_batch(batch.mapInArrow(count_rows, batch.schema), 1)
    assert (rows_read.value, job.read().count()) == (52, 550)


@pytest.mark.parametrize("job_type", [DistinctTrips, RefundAlerts])
def test_no_cached_partition_holds_an_entire_input_file(
    spark, tmp_path, monkeypatch, job_type
):
    job = job_type(spark, tmp_path / "job")
    partition_sizes = []

    @contextmanager
    def spy_on_cached(df):
        with cached(df):
            partition_counts = df.groupBy(spark_partition_id()).count()
            partition_sizes.extend(
                count for (count,) in rows(partition_counts, "count")
            )
            yield df

    monkeypatch.setattr(matching, "cached", spy_on_cached)
    for batch_id, num_pickups in enumerate((400, 800)):
        pickups = [
            parse_timestamp("2025-01-01") + timedelta(minutes=step)
            for step in range(num_pickups)
        ]
        trips = [
            trip(pickup, total=total) for pickup in pickups for total in (12, 12, -12)
        ]
        path = f"{tmp_path}/{batch_id}.parquet"
        pq.write_table(create_trips_arrow_table(trips), path)
        job.apply_batch(job.prepare(spark.read.parquet(path)), batch_id)
        assert job.read().count() == num_pickups
    assert 0 < max(partition_sizes) < 400


def test_sessions_in_distant_months_are_not_read(spark, tmp_path):
    feed = TripFeed(spark, tmp_path, BusySpells)
    (old_file,) = feed.deliver([trip("2024-06-15")]).inputFiles()
    # Corrupt the file so that any read of it fails.
    Path(urlparse(old_file).path).write_bytes(b"no longer Parquet")
    feed.deliver([trip("2025-01-06")])
    assert len(feed.job().table("spells").months) == 2


def test_stream_resumes_after_interrupted_and_completed_compaction(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    feed = TripFeed(spark, tmp_path, AppendedTrips)
    feed.deliver([trip(), trip(None), trip(total=0)])
    feed.deliver_and_crash([trip()], monkeypatch, after_commit=True)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ManifestLog, "commit", interrupt)
        feed.job().compact()
    assert feed.job().read().count() == 3
    assert set(rows(feed.job().compact_and_describe())) == {
        (date(2025, 1, 1), 2, 1, 24.0, 3, 1),
        (None, 1, 1, 12.0, 1, 1),
    }
    assert feed.deliver([trip()]).count() == 4


def test_trips_are_appended_without_sorting(spark, tmp_path, monkeypatch):
    feed = TripFeed(spark, tmp_path, AppendedTrips)
    original_conf = spark.conf.getAll
    writes = spy_on_partitioned_writes(monkeypatch)
    trips = [trip(), trip(None), trip("2025-02-01", file=None)] * 2
    assert feed.deliver([trip(total=0)]).isEmpty()
    assert to_multiset(feed.deliver(trips)) == to_multiset(
        create_trips_df(spark, trips)
    )
    assert writes == [("month_number", False)] * 2
    assert list(feed.job().table("trips").files_per_month().values()) == [1] * 3
    assert spark.conf.getAll == original_conf


def test_large_batches_are_matched_without_a_broadcast(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr("meterhouse.streaming.matching.MAX_BROADCAST_ROWS", 0)
    feed = TripFeed(spark, tmp_path, DistinctTrips)
    trips = pq.read_table(f"{awkward_dir}/trips.parquet")
    feed.deliver(trips[:700])
    feed.deliver(trips[500:])
    feed.job().table("trips").compact()
    assert_matches_sql(
        feed.deliver(trips), duckdb_sql("stream_distinct_trips"), awkward_dir
    )


def test_running_job_updates_past_days_after_each_batch(spark, tmp_path):
    feed = TripFeed(spark, tmp_path, DailyRevenue)
    feed.deliver([trip("2031-08-09")])
    job = feed.job()
    (query,) = job.start(
        stream_parquet(spark, str(feed.inbox)), processingTime="0 seconds"
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        for count in (1, 2):
            feed.land([trip("2020-01-01")])
            query.processAllAvailable()
            assert rows(job.read().orderBy("trip_date"), "total_trips") == [
                (count,),
                (1,),
            ]
    finally:
        query.stop()


def test_existing_tables_without_checkpoints_are_rejected(spark, tmp_path):
    feed = TripFeed(spark, tmp_path, DistinctTrips)
    feed.job().apply_batch(create_trips_df(spark, [trip()]).drop("source_file"), 0)
    with pytest.raises(FileNotFoundError, match="no checkpoints"):
        feed.deliver([trip()])
