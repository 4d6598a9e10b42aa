"""Tests for fare model holdout accuracy, persistence, explainability and validation."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_pop, year

from meterhouse.ml import baselines, explain, fare_model, validation
from meterhouse.ml.fare_model import IMPUTED_FEATURES, PREDICTION, TreeSettings
from meterhouse.ml.features import (
    FEATURES,
    LABEL,
    assign_fold,
    is_held_out,
    select_model_inputs,
)
from meterhouse.ml.store import TUNED_FARE_MODEL, ModelStore
from meterhouse.operators.cleaning import clean, filter_training_trips
from meterhouse.plans.training import train_and_promote_if_better
from meterhouse.queries import models, streams
from meterhouse.queries.snapshot import (
    AS_OF,
    read_landed_trips,
    load_or_train_model,
    read_training_trips,
)
from meterhouse.schema import ORIGIN, PICKUP
from meterhouse.sources.datasets import read_zones
from meterhouse.streaming.routing import FareScoring
from tests.awkward import ZONES
from tests.feed import TripFeed
from tests.support import (
    NAN,
    assert_same_rows,
    to_multiset,
    create_trips_df,
    rows,
    run_reference_query,
    trip,
)

SMALL_TREE_SETTINGS = TreeSettings(max_depth=3, tree_count=3)


@pytest.fixture(scope="module")
def description(spark, medium_dir):
    return models.fare_model_train(spark, medium_dir).collect()


@pytest.fixture(scope="module")
def model(spark, medium_dir, description):
    return load_or_train_model(spark, medium_dir)


@pytest.fixture(scope="module")
def training(spark, medium_dir):
    return read_training_trips(spark, medium_dir)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_training_trips(spark, awkward_dir)


@pytest.fixture(scope="module")
def small_model(spark, awkward, tmp_path_factory):
    store = ModelStore(spark, tmp_path_factory.mktemp("models"))
    store.save(fare_model.fit(awkward, SMALL_TREE_SETTINGS))
    return store.load()


def test_training_summary_covers_every_feature(description, medium_dir):
    assert sum(row.gain_share for row in description) == pytest.approx(1)
    top_feature = max(description, key=lambda row: row.gain_share)
    assert top_feature.feature in ("fare_amount", "trip_distance")
    features = run_reference_query("ml_dataset_rebuild", medium_dir)[list(FEATURES)]
    assert {row[:5] for row in description} == {
        (name, len(x), x.isna().sum(), x.min(), x.max()) for name, x in features.items()
    }


def test_feature_table_has_all_training_trips_with_duplicates_in_same_split(
    spark, awkward_dir
):
    features_df = models.ml_features(spark, awkward_dir)
    expected = run_reference_query("ml_dataset_rebuild", awkward_dir)[
        [*FEATURES, LABEL]
    ].astype(float)
    expected_rows = (
        tuple(None if math.isnan(x) else x for x in row) for row in expected.values
    )
    assert to_multiset(features_df, *FEATURES, LABEL) == Counter(expected_rows)
    assert len(to_multiset(features_df)) == len(
        to_multiset(features_df, *FEATURES, LABEL)
    )


def test_holdout_metrics_match_mllib(spark, medium_dir, model, training):
    metrics = models.fare_model_evaluate(spark, medium_dir).first()
    assert metrics.slice_rows == training.count()
    assert 0.15 < metrics.holdout_rows / metrics.slice_rows < 0.25
    assert 0.9 < metrics.r2 <= metrics.explained_variance
    scored_df = fare_model.predict(model.pipeline, training.filter(is_held_out()))
    for name in ("mae", "mse", "rmse", "r2"):
        evaluator = RegressionEvaluator(
            predictionCol=PREDICTION, labelCol=LABEL, metricName=name
        )
        assert metrics[name] == pytest.approx(evaluator.evaluate(scored_df))


def test_holdout_trips_do_not_leak_into_training(model, training):
    train_df = training.filter(~is_held_out())
    assert model.nodes().filter("node = 0").first().row_count == train_df.count()
    missing_fare_df = training.limit(1).withColumn("fare_amount", lit(NAN))
    imputed_fare = model.pipeline.transform(missing_fare_df).first()[
        "_filled_fare_amount"
    ]
    assert imputed_fare == pytest.approx(train_df.agg(avg("fare_amount")).first()[0])


def test_predict_preserves_input_rows_and_does_not_require_label(
    spark, medium_dir, model, training
):
    assert to_multiset(
        models.fare_model_predict(spark, medium_dir).drop(PREDICTION)
    ) == to_multiset(training)
    incomplete_df = create_trips_df(
        spark, [trip(**dict.fromkeys(FEATURES)), trip(fare=NAN, origin=10**6)]
    )
    predictions = rows(
        fare_model.predict(model.pipeline, incomplete_df.select(*FEATURES)), PREDICTION
    )
    assert all(math.isfinite(prediction) for (prediction,) in predictions)


def test_error_sample_is_deterministic_and_not_just_largest_errors(
    spark, medium_dir, model, training
):
    sample = rows(models.fare_model_sample_errors(spark, medium_dir))
    actual, _, errors = zip(*sample)
    assert len(sample) == 100 and list(errors) == sorted(errors, reverse=True)
    assert np.median(errors) < np.median(actual) / 5
    assert (
        rows(fare_model.sample_errors(model.pipeline, training.repartition(5)))
        == sample
    )


def test_errors_by_borough(spark, medium_dir, model, training):
    groups = models.fare_model_error_by_borough(spark, medium_dir).collect()
    assert sum(group.total_trips for group in groups) == training.count()
    for group in groups:
        bias = abs(group.mean_actual - group.mean_predicted)
        assert bias - 1e-9 <= group.mae <= group.rmse + 1e-9
        assert group.total_trips < 500 or group.mae < group.mean_actual / 5


def test_errors_by_borough_counts_trip_once_per_lookup_match(
    spark, awkward_dir, small_model, awkward
):
    scored_df = fare_model.predict(small_model.pipeline, awkward)
    errors_by_group = defaultdict(list)
    for zone, payment, actual, predicted in rows(
        scored_df, ORIGIN, "payment_type", LABEL, PREDICTION
    ):
        boroughs = [
            borough
            for location_id, borough in ZONES
            if zone is not None and location_id == zone
        ]
        for borough in boroughs or [None]:
            errors_by_group[borough, payment].append(abs(actual - predicted))
    zones = read_zones(spark, awkward_dir)
    result = fare_model.errors_by_borough(small_model.pipeline, awkward, zones)
    assert_same_rows(
        rows(result, "pickup_borough", "payment_type", "total_trips", "mae"),
        [
            (*group, len(errors), sum(errors) / len(errors))
            for group, errors in errors_by_group.items()
        ],
    )


def test_r2_and_explained_variance_are_null_for_constant_label(spark, small_model):
    trips = create_trips_df(
        spark, [trip(miles=miles, total=0.3) for miles in range(1, 60)]
    )
    metrics = fare_model.evaluate(small_model.pipeline, trips).first()
    assert metrics.holdout_rows > 1 and metrics.mae > 0
    assert (metrics.r2, metrics.explained_variance) == (None, None)


def test_streamed_trips_are_scored_exactly_once_across_restarts(
    spark, tmp_path, small_model
):
    feed = TripFeed(
        spark, tmp_path, FareScoring, model=small_model.pipeline, as_of=AS_OF
    )
    valid_trips = [trip(), trip(), trip(fare=NAN, origin=None)]
    feed.deliver([valid_trips[0], trip(payment=3), trip(None)])
    feed.deliver(valid_trips[1:])
    assert to_multiset(feed.resume()) == to_multiset(
        fare_model.predict(small_model.pipeline, create_trips_df(spark, valid_trips))
    )


def test_streaming_predictions_match_batch(spark, medium_dir, model):
    new_trips = filter_training_trips(
        clean(read_landed_trips(spark, medium_dir, "landed_new")), AS_OF
    )
    batch_df = fare_model.predict(model.pipeline, new_trips)
    streamed_df = streams.stream_fare_scoring(spark, medium_dir)
    assert to_multiset(streamed_df) == to_multiset(
        batch_df, "source_file", *streamed_df.columns[1:]
    )


def test_base_value_and_contributions_sum_to_prediction(
    spark, medium_dir, model, training
):
    attributions = models.fare_model_trip_attributions(spark, medium_dir).collect()
    scored_train_df = fare_model.predict(
        model.pipeline, training.filter(~is_held_out())
    )
    assert attributions[0].base_value == pytest.approx(
        scored_train_df.agg(avg(PREDICTION)).first()[0]
    )
    for row in attributions:
        assert row.base_value + sum(row.contributions) == pytest.approx(row[PREDICTION])

    ranking = rows(models.fare_model_explain(spark, medium_dir))
    mean_abs_contributions = np.abs([row.contributions for row in attributions]).mean(
        axis=0
    )
    assert dict(ranking) == pytest.approx(dict(zip(FEATURES, mean_abs_contributions)))
    assert ranking[0][0] in ("fare_amount", "trip_distance")


def test_contributions_match_brute_force_shapley_values(small_model, awkward):
    nodes = {(node.tree, node.node): node for node in small_model.nodes().collect()}
    split_features = sorted(
        {node.feature for node in nodes.values() if not node.is_leaf}
    )

    def expected_value(node, x, coalition):
        if node.is_leaf:
            return node.value
        left = nodes[node.tree, node.left_child]
        right = nodes[node.tree, node.right_child]
        if node.feature in coalition:
            return expected_value(
                left if x[node.feature] <= node.threshold else right, x, coalition
            )
        return (
            sum(c.row_count * expected_value(c, x, coalition) for c in (left, right))
            / node.row_count
        )

    def coalition_value(x, coalition):
        weights = enumerate(small_model.tree_weights)
        return sum(
            weight * expected_value(nodes[tree, 0], x, coalition)
            for tree, weight in weights
        )

    def shapley_value(x, feature):
        other_features = [other for other in split_features if other != feature]
        return sum(
            (coalition_value(x, {*coalition, feature}) - coalition_value(x, coalition))
            / math.comb(len(other_features), size)
            for size in range(len(other_features) + 1)
            for coalition in combinations(other_features, size)
        ) / (len(other_features) + 1)

    sample_df = create_trips_df(
        awkward.sparkSession, [row.asDict() for row in awkward.distinct().take(5)]
    )
    attributions_df = small_model.pipeline.stages[0].transform(
        explain.explain_predictions(small_model, sample_df)
    )
    for *x, contributions in rows(attributions_df, *IMPUTED_FEATURES, "contributions"):
        assert contributions == pytest.approx(
            [shapley_value(x, f) for f in range(len(x))], abs=1e-9
        )
        assert contributions[FEATURES.index("mta_tax")] == 0


def test_gain_shares_weight_trees_by_error_reduction(spark, tmp_path):
    trips = [
        trip(fare=a, miles=b, total=10 * a + 5 * b) for a in (1, 2) for b in (1, 2)
    ]
    store = ModelStore(spark, tmp_path)
    store.save(
        fare_model.fit(create_trips_df(spark, trips), TreeSettings(1, 2, step_size=0.5))
    )
    shares = dict(rows(explain.gain_shares(store.load())))
    expected = dict.fromkeys(FEATURES, 0) | {"fare_amount": 0.8, "trip_distance": 0.2}
    assert shares == pytest.approx(expected)


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, tmp_path, awkward
):
    store = ModelStore(spark, tmp_path)
    assert not store.exists()
    null_fees_df = awkward.withColumn("airport_fee", lit(None).cast("double"))
    for trips, settings in [
        (null_fees_df, TreeSettings(1, 1)),
        (awkward, SMALL_TREE_SETTINGS),
    ]:
        fitted_model = fare_model.fit(trips, settings)
        store.save(fitted_model)
        reloaded_predictions = fare_model.predict(store.load().pipeline, awkward)
        assert to_multiset(reloaded_predictions) == to_multiset(
            fare_model.predict(fitted_model, awkward)
        )


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no trips"):
        fare_model.fit(create_trips_df(spark, []))


def test_tuning_matches_manual_cross_validation_and_saves_best_model(
    spark, tmp_path, training
):
    store = ModelStore(spark, tmp_path)
    cv_results = validation.tune(
        training, store, depths=(1, 3), tree_counts=(1, 3)
    ).collect()
    (best,) = (row for row in cv_results if row.is_best)
    assert best.cv_rmse == min(row.cv_rmse for row in cv_results)
    best_model = store.load(TUNED_FARE_MODEL).pipeline.stages[-1]
    assert (best_model.getMaxDepth(), best_model.getNumTrees) == best[:2] == (3, 3)

    errors = []
    for fold in range(3):
        fitted_model = fare_model.fit(
            training.filter(assign_fold(3) != fold), TreeSettings(3, 1)
        )
        scored_df = fare_model.predict(
            fitted_model, training.filter(assign_fold(3) == fold)
        )
        errors += [
            abs(actual - predicted)
            for actual, predicted in rows(scored_df, LABEL, PREDICTION)
        ]
    expected = (
        3,
        1,
        training.count(),
        np.mean(errors),
        np.sqrt(np.mean(np.square(errors))),
    )
    assert cv_results[2][:5] == pytest.approx(expected)


def test_tuning_query_covers_full_grid_and_meets_rmse_threshold(
    spark, medium_dir, training
):
    count, label_stddev = training.agg(F.count("*"), stddev_pop(LABEL)).first()
    grid = models.fare_model_tuning(spark, medium_dir).collect()
    assert {row[:3] for row in grid} == {
        (d, t, count) for d in (3, 6) for t in (10, 20)
    }
    (best,) = (row for row in grid if row.is_best)
    assert best.cv_rmse == min(row.cv_rmse for row in grid) <= 0.4 * label_stddev


@pytest.mark.parametrize(
    ("new_total", "test_rows", "promoted"),
    [(30, 1, True), (12, 1, False), (30, 0, False)],
)
def test_candidate_is_promoted_only_if_better(
    spark, tmp_path, new_total, test_rows, promoted
):
    store = ModelStore(spark, tmp_path)
    existing_trips = create_trips_df(spark, [trip()] * 2)
    new_trips = create_trips_df(spark, [trip(miles=9, total=new_total)])
    stump_settings = TreeSettings(1, 1)
    store.save(fare_model.fit(existing_trips, stump_settings))
    result = train_and_promote_if_better(
        store, existing_trips, new_trips, new_trips.limit(test_rows), stump_settings
    )
    assert rows(result, "model_role", "train_rows", "test_rows", "in_service") == [
        ("current", 2, test_rows, not promoted),
        ("candidate", 3, test_rows, promoted),
    ]
    scored_df = fare_model.predict(
        ModelStore(spark, tmp_path).load().pipeline, new_trips
    )
    assert rows(scored_df, PREDICTION) == [(new_total if promoted else 12,)]


def test_explain_predictions_supports_max_tree_depth(spark, tmp_path, training):
    store = ModelStore(spark, tmp_path)
    store.save(fare_model.fit(training, TreeSettings(max_depth=30, tree_count=1)))
    attributions_df = explain.explain_predictions(store.load(), training.limit(200))
    for predicted, base_value, contributions in rows(
        attributions_df, PREDICTION, "base_value", "contributions"
    ):
        assert base_value + sum(contributions) == pytest.approx(predicted)


def test_backtest_trains_only_on_earlier_months(spark):
    totals = {
        "2024-11-30 23:59": [10, 10],
        "2024-12-01 00:00": [40],
        "2025-03-09 02:30": [23, 24],
    }
    trips = [
        trip(pickup, total=total)
        for pickup, amounts in totals.items()
        for total in amounts
    ]
    months = rows(
        validation.backtest(create_trips_df(spark, trips), SMALL_TREE_SETTINGS)
    )
    assert [str(month) for month, *_ in months] == ["2024-12-01", "2025-03-01"]
    assert months[0][1:] == pytest.approx((2, 1, 30, 30, 30))
    assert months[1][1:] == pytest.approx((3, 2, 3.5, 3.5, math.sqrt(12.5)))
    assert validation.backtest(create_trips_df(spark, [trip()])).count() == 0


def test_backtest_query_uses_expanding_window_and_meets_mae_threshold(
    spark, medium_dir, training
):
    months = sorted(models.fare_model_backtest(spark, medium_dir).collect())
    assert months[-1].train_rows + months[-1].test_rows == training.count()
    assert all(
        a.train_rows + a.test_rows == b.train_rows for a, b in zip(months, months[1:])
    )
    large_months = [
        month for month in months if min(month.train_rows, month.test_rows) >= 500
    ]
    assert large_months and all(
        month.mae <= 0.35 * month.baseline_mae for month in large_months
    )


def test_backtested_model_outperforms_mean_baseline(training):
    (month,) = validation.backtest(training.filter(year(PICKUP) == 2024)).collect()
    assert month.mae < 0.35 * month.baseline_mae


@pytest.mark.parametrize("rows_of", ["training", "awkward"])
def test_ridge_coefficients_match_penalized_least_squares(request, rows_of):
    trips = request.getfixturevalue(rows_of).withColumn("extra", lit(NAN))
    model_inputs = np.array(rows(select_model_inputs(trips)), float)
    x = np.ma.masked_invalid(model_inputs[:, :-1])
    y = model_inputs[:, -1]
    non_constant_mask = (x.min(axis=0) < x.max(axis=0)).filled(False)
    x = x.filled(x.mean(axis=0).filled(0))[:, non_constant_mask]
    penalties = np.diag(np.append(np.sqrt(0.001 * len(y)) * x.std(axis=0), 0))
    design_matrix = np.vstack([np.column_stack([x, np.ones(len(y))]), penalties])
    solution = np.linalg.lstsq(design_matrix, np.append(y, np.zeros(len(penalties))))[0]
    expected = dict(
        zip([*np.array(FEATURES)[non_constant_mask], "intercept"], solution)
    )
    actual = dict(rows(baselines.fit_ridge_coefficients(trips)))
    assert actual == pytest.approx(dict.fromkeys(FEATURES, 0) | expected, rel=1e-7)
