"""Detect anomalous trips whose values are individually valid but implausible in combination.

Each trip is described by four measures, such as fare per mile. Each measure is compared with its
peer group using a robust z-score, based on the median and interquartile range (IQR) so that
outliers barely affect the baseline. A trip's anomaly score is its largest absolute z-score.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    rint,
    when,
    year,
)

from meterhouse.functions.clock import whole_seconds_between
from meterhouse.operators.audits import TOTAL_COMPONENTS
from meterhouse.operators.ranks import MEDIAN, discrete_quantile, with_ranks
from meterhouse.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP
from meterhouse.sources.storage import materialize

ANOMALY_THRESHOLD = 6.0

_MIN_PEERS = 8
_STEPS_PER_UNIT = 20
_STANDARD_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class _Measure:
    """A SQL ``value`` to score, its ``peers`` grouping columns, and a lower bound on its spread."""

    value: str
    peers: str
    min_spread: float


_COMPONENT_SUM_SQL = " + ".join(
    f"nanvl(coalesce({name}, 0D), 0D)" for name in TOTAL_COMPONENTS
)
_MEASURES = {
    "distance_for_route": _Measure("_log_miles", f"{ORIGIN}, {DESTINATION}", 0.15),
    "duration_for_distance": _Measure(
        "ln(if(_seconds < 0, 0, _seconds) + 60) - _log_miles",
        "_distance_band, _hour",
        0.15,
    ),
    "fare_for_distance": _Measure(
        "log1p(if(fare_amount < 0, 0, nanvl(fare_amount, NULL))) - _log_miles",
        "_distance_band, _year, ratecodeid",
        0.1,
    ),
    "total_for_charges": _Measure(
        f"total_amount - ({_COMPONENT_SUM_SQL})", "_year, vendorid", 1.0
    ),
}


def score_trips(trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``main_reason`` (the highest-scoring measure) and ``is_anomaly``."""
    measures_df = _with_measures(trips)
    scored_df = _with_scores(
        measures_df, materialize(_compute_peer_stats(measures_df), "normal-trips")
    )
    score = col("anomaly_score")
    reason = coalesce(
        *(when(col(f"{name}_score") == score, name) for name in _MEASURES)
    )
    return scored_df.withColumn(
        "anomaly_score", greatest(*(f"{name}_score" for name in _MEASURES))
    ).select(
        *trips.columns,
        score,
        reason.alias("main_reason"),
        (score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def _with_measures(trips: DataFrame) -> DataFrame:
    helper_cols = {
        "_log_miles": log1p("trip_distance"),
        "_distance_band": floor(3 * log1p("trip_distance")),
        "_seconds": whole_seconds_between(PICKUP, DROPOFF),
        "_hour": hour(PICKUP),
        "_year": year(PICKUP),
    }
    measure_cols = {name: expr(measure.value) for name, measure in _MEASURES.items()}
    peer_keys = {
        f"{name}_peers": expr(f"xxhash64({m.peers})") for name, m in _MEASURES.items()
    }
    return trips.withColumns(helper_cols).withColumns(measure_cols | peer_keys)


def _compute_peer_stats(measures_df: DataFrame) -> DataFrame:
    """Compute the median and spread per measure and peer group, skipping small groups.

    Rows with null ``peers`` hold the global statistics over all trips.
    """
    keys = ["measure", "peers"]
    stack_args = ", ".join(
        f"{index}, {name}_peers, {name}" for index, name in enumerate(_MEASURES)
    )
    histogram = (
        measures_df.selectExpr(
            f"stack({len(_MEASURES)}, {stack_args}) AS (measure, peers, value)"
        )
        .withColumn("value", rint(col("value") * _STEPS_PER_UNIT) / _STEPS_PER_UNIT)
        .groupBy(*keys, "value")
        .count()
        .withColumn("peers", explode(array("peers", lit(None))))
        .groupBy(*keys, "value")
        .agg(F.sum("count").alias("copies"))
    )
    q1, q3 = (discrete_quantile("value", Fraction(quartile, 4)) for quartile in (1, 3))
    return (
        with_ranks(histogram, keys, "value")
        .filter(f"peers IS NULL OR group_size >= {_MIN_PEERS}")
        .groupBy(*keys)
        .agg(
            discrete_quantile("value", MEDIAN).alias("median"),
            ((q3 - q1) / _STANDARD_NORMAL_IQR).alias("spread"),
        )
    )


def _with_scores(df: DataFrame, peer_stats: DataFrame) -> DataFrame:
    """Add ``<measure>_score`` columns, falling back to global statistics for small peer groups."""
    global_stats = {
        row.measure: row.asDict()
        for row in peer_stats.filter("peers IS NULL").collect()
    }
    for index, (name, measure) in enumerate(_MEASURES.items()):
        measure_stats = peer_stats.filter(col("measure") == index).selectExpr(
            f"peers AS {name}_peers",
            f"median AS {name}_median",
            f"spread AS {name}_spread",
        )
        median, spread = (
            coalesce(f"{name}_{stat}", lit(global_stats.get(index, {}).get(stat)))
            for stat in ("median", "spread")
        )
        score = F.abs(col(name) - median) / greatest(spread, lit(measure.min_spread))
        df = df.join(measure_stats, f"{name}_peers", "left").withColumn(
            f"{name}_score", score
        )
    return df
