"""Estimate a trip's total amount before it starts.

Zone IDs are categorical and most routes are rare, so the quote is an additive model of group
effects, fitted from coarse to fine. Each effect is the group's mean residual after the earlier
effects, shrunk towards zero for small groups. Unseen groups have an effect of zero.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from meterhouse.functions.predicates import null_safe_join
from meterhouse.ml.features import LABEL
from meterhouse.schema import DESTINATION, ORIGIN, PICKUP
from meterhouse.sources.storage import materialize

# Quote model features. All of them are known at pickup time.
_PICKUP_FEATURES = {
    "_rate": "ratecodeid",
    "_origin": ORIGIN,
    "_destination": DESTINATION,
    "_within_zone": f"{ORIGIN} = {DESTINATION}",
    "_lower_zone": f"least({ORIGIN}, {DESTINATION})",
    "_higher_zone": f"greatest({ORIGIN}, {DESTINATION})",
    "_hour": f"hour({PICKUP})",
}

# Grouping keys in fitting order, mapped to their shrinkage penalty (the trip count at which the
# effect is halved). A route costs about the same in both directions, so they share one effect.
_EFFECT_PENALTIES = {
    ("_rate", "_within_zone"): 1.0,
    ("_origin",): 4.0,
    ("_destination",): 4.0,
    ("_hour",): 20.0,
    ("_lower_zone", "_higher_zone", "_within_zone"): 1.0,
}


@dataclass(frozen=True)
class QuoteModel:
    """Additive model with a global mean, a minimum quote and one effect table per grouping."""

    mean_total: float
    lowest_total: float
    effects: dict[tuple[str, ...], DataFrame]

    def quote(self, trips: DataFrame) -> DataFrame:
        """Add a ``quoted_total`` column, floored at ``lowest_total``."""
        quoted = _with_effects(
            _with_pickup_features(trips), self.mean_total, self.effects
        )
        floored = greatest("quoted_total", lit(self.lowest_total))
        return quoted.select(*trips.columns, floored.alias("quoted_total"))


def fit_quotes(trips: DataFrame) -> QuoteModel:
    """Fit the group effects. Trips are scanned once and pre-aggregated by rate, route and hour."""
    aggregated = materialize(
        _with_pickup_features(trips)
        .groupBy(*_PICKUP_FEATURES)
        .agg(
            count("*").alias("trips"),
            F.sum(LABEL).alias("paid"),
            F.min(LABEL).alias("lowest"),
        ),
        "quote-cells",
    )
    mean_total, lowest_total = aggregated.agg(
        F.sum("paid") / F.sum("trips"), F.min("lowest")
    ).first()
    if mean_total is None:
        raise ValueError("There are no trips to learn quotes from")

    residual_sum = F.sum(col("paid") - col("trips") * col("quoted_total"))
    effects: dict[tuple[str, ...], DataFrame] = {}
    for group_keys, shrinkage in _EFFECT_PENALTIES.items():
        grouped = _with_effects(aggregated, mean_total, effects).groupBy(*group_keys)
        effect_df = grouped.agg(
            (residual_sum / (F.sum("trips") + shrinkage)).alias("_effect")
        )
        effects[group_keys] = materialize(effect_df, "quote-effects")
    return QuoteModel(mean_total, lowest_total, effects)


def _with_pickup_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: F.expr(expr) for name, expr in _PICKUP_FEATURES.items()}
    )


def _with_effects(
    df: DataFrame, mean_total: float, effects: dict[tuple[str, ...], DataFrame]
) -> DataFrame:
    df = df.withColumn("quoted_total", lit(mean_total))
    for group_keys, effect_df in effects.items():
        df = (
            null_safe_join(df, effect_df, group_keys, "left")
            .withColumn("quoted_total", F.expr("quoted_total + coalesce(_effect, 0)"))
            .drop("_effect")
        )
    return df
