"""Data quality rules and the clean, rejected, staged and training datasets derived from them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, when

from meterhouse.functions.clock import start_of_day
from meterhouse.functions.money import percentage
from meterhouse.schema import CARD, CASH, PICKUP, RAW_COLUMNS, VOIDED

# Conditions that a clean trip must satisfy, keyed by rejection reason.
# Spark sorts NaN above every number, so NaN has to be excluded explicitly.
QUALITY_RULES = {
    "bad_passenger_count": "passenger_count > 0 AND NOT isnan(passenger_count)",
    "bad_trip_distance": "trip_distance > 0 AND NOT isnan(trip_distance)",
    "bad_payment_type": f"payment_type != {VOIDED}",
    "bad_total_amount": "total_amount > 0 AND NOT isnan(total_amount)",
}
_IS_CLEAN = " AND ".join(QUALITY_RULES.values())

# Column renames for the analyst-facing staging view. Other columns keep their names.
STAGED_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
_STAGED_VALUES = {"passenger_count": "try_cast(round(passenger_count) AS BIGINT)"}
_STAGED_COLUMNS = [
    f"{_STAGED_VALUES.get(name, name)} AS {STAGED_NAMES.get(name, name)}"
    for name in RAW_COLUMNS
]

# Earliest pickup date in the fare model's training data.
TRAINING_START = date(2024, 11, 1)


def is_clean() -> Column:
    """Return true for trips that satisfy every quality rule, and false or null otherwise."""
    return expr(_IS_CLEAN)


def violates_rule(rule: str) -> Column:
    """Return whether a trip violates the rule. Never null: missing values count as violations."""
    return expr(f"({QUALITY_RULES[rule]}) IS NOT TRUE")


def clean(trips: DataFrame) -> DataFrame:
    """Keep non-voided trips with a positive passenger count, distance and total."""
    return trips.filter(is_clean())


def get_rejected_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that :func:`clean` removes, listing the violated rules in ``reasons``."""
    reasons = concat_ws(
        ",", *(when(violates_rule(rule), rule) for rule in QUALITY_RULES)
    )
    return trips.filter(f"({_IS_CLEAN}) IS NOT TRUE").withColumn("reasons", reasons)


def cleaning_sql(trips: str) -> str:
    """Build the SQL equivalent of :func:`clean` for the named raw relation."""
    return f"SELECT * FROM {trips} WHERE {_IS_CLEAN}"


def staging_sql(trips: str) -> str:
    """Build SQL that cleans the named relation, renames columns and rounds passenger counts."""
    return f"SELECT {', '.join(_STAGED_COLUMNS)} FROM {trips} WHERE {_IS_CLEAN}"


def stage_trips(trips: DataFrame) -> DataFrame:
    """Apply the staging view's transformations to a DataFrame of raw trips."""
    return clean(trips).selectExpr(*_STAGED_COLUMNS)


def is_training_eligible(as_of: date | None = None) -> Column:
    """Match card or cash trips from ``TRAINING_START`` through the ``as_of`` (or current) year."""
    next_year = date((as_of or date.today()).year + 1, 1, 1)
    in_date_range = (col(PICKUP) >= start_of_day(TRAINING_START)) & (
        col(PICKUP) < start_of_day(next_year)
    )
    return in_date_range & col("payment_type").isin(CARD, CASH)


def filter_training_trips(cleaned: DataFrame, as_of: date | None = None) -> DataFrame:
    """Filter clean trips to the recent, paid ones used to train the fare model."""
    return cleaned.filter(is_training_eligible(as_of))


def audit_cleaning(trips: DataFrame) -> DataFrame:
    """Return a one-row summary of raw, retained and rejected trip counts."""
    counts = trips.agg(
        count("*").alias("raw_count"), count_if(is_clean()).alias("transformed_count")
    )
    rejected_count = col("raw_count") - col("transformed_count")
    return counts.withColumns(
        {
            "filtered_out": rejected_count,
            "filter_pct": percentage(rejected_count, col("raw_count")),
        }
    )


def audit_training_retention(
    cleaned: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return a one-row summary of the clean trip count and the share retained for training."""
    counts = cleaned.agg(
        count("*").alias("source_count"),
        count_if(is_training_eligible(as_of)).alias("ml_count"),
    )
    return counts.withColumn(
        "kept_pct", percentage(col("ml_count"), col("source_count"))
    )
