"""Holdout accuracy and edge-case tests for the quote, forecast, tip, clustering and anomaly models."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import expr

from meterhouse.ml import anomalies, clusters, forecast, quotes, tipping
from meterhouse.queries import models
from meterhouse.queries.snapshot import clean_trips
from meterhouse.schema import PICKUP
from tests.support import (
    NAN,
    parse_timestamp,
    to_multiset,
    read_clean_trips,
    create_trips_df,
    rows,
    run_reference_query,
    trip,
)


def test_quotes_outperform_mean_baseline_on_holdout_trips(spark, medium_dir):
    dataset = run_reference_query("ml_dataset_rebuild", medium_dir)
    train_mean = dataset.total_amount[dataset[PICKUP] < "2025-03-01"].mean()
    predictions = rows(
        models.pre_trip_fare_quote(spark, medium_dir), "total_amount", "quoted_total"
    )
    actual, predicted = np.array(predictions, float).T
    assert np.abs(actual - predicted).mean() < 0.6 * np.abs(actual - train_mean).mean()


def test_quotes_use_only_features_available_at_pickup(spark):
    model = quotes.fit_quotes(
        create_trips_df(spark, [trip(total=10), trip(destination=3, total=50)] * 50)
    )
    unknown_trip = trip(None, origin=None, destination=77, ratecodeid=NAN)
    short_trip = trip(miles=1, fare=1)
    long_trip = trip(miles=90, fare=200, minutes=99)
    test_rows = [short_trip, long_trip, trip(destination=3), unknown_trip]
    trips = create_trips_df(
        spark, [row | {"total_amount": i} for i, row in enumerate(test_rows)]
    )
    predictions = rows(model.quote(trips).orderBy("total_amount"), "quoted_total")
    assert predictions[0] == predictions[1]
    assert [quote for (quote,) in predictions[1:]] == pytest.approx(
        [10, 50, 30], abs=0.1
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    result = models.demand_forecast(spark, medium_dir)
    forecasts, actual, naive = np.array(rows(result, *result.columns[2:]), float).T
    assert np.mean((forecasts - actual) ** 2) < np.mean((naive - actual) ** 2)
    assert forecasts.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert forecasts.min() >= 0


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    saturdays = [
        parse_timestamp("2025-02-22 12:00") - timedelta(weeks=weeks_ago)
        for weeks_ago in range(10)
    ]
    train_trips = [trip(day) for day in saturdays] * 4 + [
        trip("2009-01-03", origin=2),
        trip(None),
    ]
    holdout_trips = [trip("2025-03-01 00:00")] * 9 + [trip("2025-03-02", origin=3)]
    result = forecast.backtest_forecast(
        create_trips_df(spark, train_trips + holdout_trips), date(2025, 3, 1)
    )
    by_zone_day = {(zone, str(day)): values for zone, day, *values in rows(result)}
    assert len(by_zone_day) == 2 * 28
    assert by_zone_day[1, "2025-03-01"] == pytest.approx([4, 9, 4])
    assert by_zone_day[1, "2025-03-22"] == pytest.approx([4, 0, 4])
    assert by_zone_day[1, "2025-03-28"] == [0, 0, 0]
    assert by_zone_day[2, "2025-03-01"] == pytest.approx([0, 0, 0], abs=1e-6)


def test_tip_probabilities_meet_auc_and_calibration_thresholds(spark, medium_dir):
    scored = models.tip_propensity(spark, medium_dir).withColumn(
        "label", expr("double(tipped)")
    )
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="tip_probability").evaluate(
            scored
        )
        > 0.7
    )
    assert abs(scored.agg(expr("avg(label - tip_probability)")).first()[0]) < 0.05


def test_tip_model_converges_before_max_iterations(spark, medium_dir):
    pipeline_model = tipping.fit_tip_model(
        tipping.label_card_trips(clean_trips(spark, medium_dir))
    ).regression
    regression = pipeline_model.stages[-1]
    losses = regression.summary.objectiveHistory
    assert len(losses) < regression.getMaxIter()
    assert losses[-5] - losses[-1] < 1e-5 * losses[0]


@pytest.mark.parametrize("tip", [0, 2])
def test_tip_model_handles_single_class_and_missing_features(spark, tip):
    model = tipping.fit_tip_model(
        tipping.label_card_trips(create_trips_df(spark, [trip(tip=tip)] * 3))
    )
    incomplete_trip = trip(origin=None, fare=NAN, ratecodeid=NAN, vendorid=None)
    edge_cases = [incomplete_trip, trip(tip=NAN), trip(payment=2)]
    scored = model.score(tipping.label_card_trips(create_trips_df(spark, edge_cases)))
    assert rows(scored, "tip_probability") == [(pytest.approx(tip / 2),)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_clustering_converges_and_is_deterministic(spark, request, folder):
    trips = clean_trips(spark, request.getfixturevalue(folder))
    result = clusters.cluster_zones(trips)
    shares, labels, distances = map(np.array, zip(*rows(result, *result.columns[2:])))
    assert set(labels) == {0, 1, 2, 3}
    assert shares.sum(axis=1) == pytest.approx(1)
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-6
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-6)
    repartitioned_result = clusters.cluster_zones(trips.repartition(5))
    assert to_multiset(
        repartitioned_result, "pulocationid", "cluster_id"
    ) == to_multiset(result, "pulocationid", "cluster_id")


@pytest.mark.parametrize("shapes", [0, 1, 3])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, shapes):
    trips = [
        trip(f"2025-01-06 0{zone % shapes}:00", origin=zone)
        for zone in range(4 * shapes)
    ]
    actual = set(
        rows(
            clusters.cluster_zones(create_trips_df(spark, trips)),
            "cluster_id",
            "distance",
        )
    )
    assert actual == {(label, 0.0) for label in range(shapes)}


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng = random.Random(5)

    def build_trip(
        zone,
        miles,
        minutes_per_mile=5.0,
        fare_per_mile=3.0,
        overcharge=0.0,
        **overrides,
    ):
        fare = 3 + fare_per_mile * miles
        charges = {"fare": fare, "total": fare + 2 + overcharge}
        return trip(
            minutes=minutes_per_mile * miles,
            destination=zone,
            miles=miles,
            **charges,
            **overrides,
        )

    normal_trips = [
        build_trip(
            zone, zone * rng.uniform(0.8, 1.2), minutes_per_mile=rng.uniform(4, 6)
        )
        for zone in [1, 2, 5, 20] * 100
    ]
    anomalous_trips = [
        build_trip(1, 20, file="distance_for_route"),
        build_trip(5, 5, minutes_per_mile=200, file="duration_for_distance"),
        build_trip(5, 5, minutes_per_mile=-1, file="duration_for_distance"),
        build_trip(2, 2, fare_per_mile=30, file="fare_for_distance"),
        build_trip(2, 2, overcharge=25, file="total_for_charges"),
    ]
    flagged = anomalies.score_trips(
        create_trips_df(spark, normal_trips + anomalous_trips)
    ).filter("is_anomaly")
    expected = [(row["source_file"],) * 2 for row in anomalous_trips]
    assert sorted(rows(flagged, "source_file", "main_reason")) == expected


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_every_clean_trip_gets_a_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = rows(
        models.trip_anomaly_scores(spark, data_dir), "anomaly_score", "is_anomaly"
    )
    assert len(scores) == len(read_clean_trips(data_dir))
    assert all(math.isfinite(score) and score >= 0 for score, _ in scores)
    if folder == "medium_dir":
        assert 0 < np.mean([is_anomaly for _, is_anomaly in scores]) < 0.05
