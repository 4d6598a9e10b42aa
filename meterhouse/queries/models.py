"""Queries for model training, scoring and evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.functions.clock import start_of_day
from meterhouse.ml import (
    anomalies,
    baselines,
    clusters,
    explain,
    fare_model,
    forecast,
    monitoring,
    quotes,
    tipping,
    validation,
)
from meterhouse.ml.features import LABEL, is_held_out, select_model_inputs
from meterhouse.ml.store import ModelStore
from meterhouse.operators.cleaning import clean, filter_training_trips
from meterhouse.plans.training import train_and_promote_if_better, train_and_store
from meterhouse.queries.snapshot import (
    AS_OF,
    clean_trips,
    read_landed_trips,
    get_model_store,
    load_or_train_model,
    read_training_trips,
    read_pending_trips,
)
from meterhouse.schema import PICKUP, RIDE_KEY, ROUTE
from meterhouse.sources.datasets import read_zones
from meterhouse.sources.storage import scratch_path

# Cutoffs for time-based train/test splits: models train on trips picked up before these dates.
NEWEST_MONTH_START = date(2025, 5, 1)
LAST_MONTH_START = date(2025, 3, 1)
LAST_YEAR_START = date(2025, 1, 1)


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, label and holdout flag for each training trip."""
    return select_model_inputs(read_training_trips(spark, data_dir)).withColumn(
        "held_out", is_held_out()
    )


def fare_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model, replace the stored model, and return a feature summary."""
    return train_and_store(
        read_training_trips(spark, data_dir), get_model_store(spark, data_dir)
    )


def fare_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error metrics on the holdout set."""
    model = load_or_train_model(spark, data_dir).pipeline
    return fare_model.evaluate(model, read_training_trips(spark, data_dir))


def fare_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training trip with the stored model."""
    model = load_or_train_model(spark, data_dir).pipeline
    return fare_model.predict(model, read_training_trips(spark, data_dir))


def fare_model_sample_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted totals for a sample of 100 trips, largest error first."""
    model = load_or_train_model(spark, data_dir).pipeline
    return fare_model.sample_errors(model, read_training_trips(spark, data_dir))


def fare_model_error_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's bias and error per pickup borough and payment type."""
    model = load_or_train_model(spark, data_dir).pipeline
    trips = read_training_trips(spark, data_dir)
    return fare_model.errors_by_borough(model, trips, read_zones(spark, data_dir))


def fare_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their contribution to the stored model's predictions, in dollars."""
    model = load_or_train_model(spark, data_dir)
    return explain.global_attributions(model, read_training_trips(spark, data_dir))


def fare_model_trip_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each training trip's prediction into a base value and per-feature contributions."""
    attributions = explain.explain_predictions(
        load_or_train_model(spark, data_dir), read_training_trips(spark, data_dir)
    )
    return attributions.select(
        PICKUP,
        *ROUTE,
        "trip_distance",
        LABEL,
        fare_model.PREDICTION,
        "base_value",
        "contributions",
    )


def fare_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and count by cross-validation, and store the best model."""
    return validation.tune(
        read_training_trips(spark, data_dir), get_model_store(spark, data_dir)
    )


def fare_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month with a model trained only on earlier months."""
    return validation.backtest(read_training_trips(spark, data_dir))


def fare_model_promotion(
    spark: SparkSession, data_dir: str, cutoff: date = NEWEST_MONTH_START
) -> DataFrame:
    """Train a challenger on existing and new trips, and promote it if it beats the champion.

    Both are evaluated on the new trips from ``cutoff`` onward. Uses a separate scratch model store.
    """
    store = ModelStore(spark, scratch_path(spark, "models"))
    training_trips = read_training_trips(spark, data_dir)
    store.save(fare_model.fit(training_trips))
    new_trips = filter_training_trips(clean(read_pending_trips(spark, data_dir)), AS_OF)
    return train_and_promote_if_better(
        store, training_trips, *_split_at_cutoff(new_trips, cutoff)
    )


def component_sum_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for summing the fare components, the baseline the model must beat."""
    return baselines.component_sum_metrics(read_training_trips(spark, data_dir))


def fare_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on the fare model's features and return its coefficients."""
    return baselines.fit_ridge_coefficients(read_training_trips(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the features and label to detect redundancy and leakage."""
    return monitoring.compute_correlations(read_training_trips(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and newly landed trips."""
    new_trips = filter_training_trips(
        clean(read_landed_trips(spark, data_dir, "landed_new")), AS_OF
    )
    return monitoring.compute_population_stability(
        read_training_trips(spark, data_dir), new_trips
    )


def pre_trip_fare_quote(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH_START
) -> DataFrame:
    """Quote fares for trips from ``cutoff`` onward, using only features known at pickup."""
    train_df, test_df = _split_at_cutoff(read_training_trips(spark, data_dir), cutoff)
    quoted = quotes.fit_quotes(train_df).quote(test_df)
    return quoted.select("vendorid", PICKUP, *ROUTE, LABEL, "quoted_total")


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH_START
) -> DataFrame:
    """Return forecast and actual pickups per zone for the four weeks starting at ``cutoff``."""
    return forecast.backtest_forecast(clean_trips(spark, data_dir), cutoff)


def tip_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Predict the tip probability for each card trip from ``cutoff`` onward."""
    train_df, test_df = _split_at_cutoff(
        tipping.label_card_trips(clean_trips(spark, data_dir)), cutoff
    )
    scored = tipping.fit_tip_model(train_df).score(test_df)
    return scored.select("vendorid", PICKUP, *ROUTE, "tipped", "tip_probability")


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by daily demand profile."""
    return clusters.cluster_zones(clean_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's anomaly score and the main reason for it."""
    return anomalies.score_trips(clean_trips(spark, data_dir)).select(
        *(*RIDE_KEY, "trip_distance", "fare_amount", LABEL, "source_file"),
        *("anomaly_score", "main_reason", "is_anomaly"),
    )


def _split_at_cutoff(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(PICKUP) < start_of_day(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
