"""Fare model inputs and deterministic data splits for rows without a primary key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from meterhouse.functions.money import number

# The model's features, in order. The last six are components of the label, so the model applies to
# completed trips; ``meterhouse.ml.quotes`` makes predictions before a trip starts.
FEATURES = (
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)
FARE_COMPONENTS = FEATURES[5:]
LABEL = "total_amount"

_HOLDOUT_FOLDS = 5


def select_model_inputs(trips: DataFrame) -> DataFrame:
    """Select the features and label as doubles, converting NaN to null."""
    return trips.select(*(number(name).alias(name) for name in (*FEATURES, LABEL)))


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from 0 to ``num_folds`` - 1 by content hash, so duplicate rows share a fold."""
    return pmod(xxhash64(*map(number, (*FEATURES, LABEL))), lit(num_folds))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, which the stored model is never trained on."""
    return assign_fold(_HOLDOUT_FOLDS) == 0


def profile_features(trips: DataFrame) -> DataFrame:
    """Return the row count, missing count, minimum and maximum for each feature."""
    profiles = (
        struct(
            lit(name).alias("feature"),
            count("*").alias("slice_rows"),
            count_if(isnull(name)).alias("missing_rows"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in FEATURES
    )
    return (
        select_model_inputs(trips)
        .agg(array(*profiles).alias("all"))
        .select(inline("all"))
    )
