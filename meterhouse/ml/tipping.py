"""Predict whether a card trip is tipped, using logistic regression on location, time and fare."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterhouse.functions.money import number
from meterhouse.functions.predicates import all_not_null
from meterhouse.ml.fare_model import repartition_for_training
from meterhouse.schema import CARD, DESTINATION, ORIGIN, PICKUP
from meterhouse.sources.storage import materialize

# All features are categorical and hashed, so unseen zones and nulls need no special handling.
_CATEGORICAL_FEATURES = {
    "_vendor": "vendorid",
    "_origin": ORIGIN,
    "_destination": DESTINATION,
    "_rate": "try_cast(ratecodeid AS INT)",
    "_hour": f"hour({PICKUP})",
    "_fare_band": "floor(3 * ln(greatest(nanvl(fare_amount, NULL), 1)))",
    "_congestion_area": "congestion_surcharge > 0",
}
_NUM_HASHED_FEATURES = 2**14

# The L2 penalty does not scale with the dataset size, so it only shrinks rare categories.
_PENALTY = 4.0

# Training stops when the relative improvement in loss falls below this tolerance. MLlib also
# requires an iteration limit, so use one that is effectively unlimited.
_TOLERANCE = 1e-6
_NO_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class TipModel:
    """The training set's share of tipped trips, plus a classifier if both classes were present."""

    tipped_share: float
    regression: PipelineModel | None

    def score(self, trips: DataFrame) -> DataFrame:
        """Add a ``tip_probability`` column. The tip and total amounts are not used as features."""
        if self.regression is None:
            return trips.withColumn("tip_probability", lit(self.tipped_share))
        probability = vector_to_array(col("probability"))[1].alias("tip_probability")
        return self.regression.transform(_add_categorical_features(trips)).select(
            *trips.columns, probability
        )


def label_card_trips(cleaned: DataFrame) -> DataFrame:
    """Return card trips with a ``tipped`` label. Tips are only recorded for card payments."""
    labelled = cleaned.withColumn("tipped", number("tip_amount") > 0)
    return labelled.filter(
        (col("payment_type") == CARD) & all_not_null(PICKUP, "tipped")
    )


def fit_tip_model(trips: DataFrame) -> TipModel:
    """Fit on :func:`label_card_trips` output, grouped by features and label into weighted rows."""
    grouped = _add_categorical_features(trips).groupBy(
        *_CATEGORICAL_FEATURES, F.expr("double(tipped) AS label")
    )
    weighted_df = materialize(grouped.count(), "tipping")
    group_count, trip_count, tipped_share = weighted_df.selectExpr(
        "count(*)", "sum(count)", "sum(label * count) / sum(count)"
    ).first()
    if not group_count:
        raise ValueError("There are no card trips to learn tipping from")
    if tipped_share in (0, 1):
        return TipModel(tipped_share, None)
    input_cols = list(_CATEGORICAL_FEATURES)
    hasher = FeatureHasher(
        inputCols=input_cols,
        categoricalCols=input_cols,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PENALTY / trip_count,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_NO_LIMIT,
    )
    model = Pipeline(stages=[hasher, regression]).fit(
        repartition_for_training(weighted_df, group_count)
    )
    return TipModel(tipped_share, model)


def _add_categorical_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: F.expr(expr) for name, expr in _CATEGORICAL_FEATURES.items()}
    )
