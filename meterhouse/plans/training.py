"""Train the fare model on the warehouse's training table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from meterhouse.ml.explain import gain_shares
from meterhouse.ml.fare_model import PREDICTION, TreeSettings, fit, predict, train
from meterhouse.ml.features import LABEL, profile_features
from meterhouse.ml.metrics import mae
from meterhouse.ml.store import CANDIDATE_FARE_MODEL, FARE_MODEL, ModelStore
from meterhouse.sources.datasets import create_local_df


def train_and_store(
    train_df: DataFrame, store: ModelStore, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train and deploy the fare model, and return each feature's statistics and importance."""
    store.save(train(train_df, settings))
    return profile_features(train_df).join(gain_shares(store.load()), "feature")


def train_and_promote_if_better(
    store: ModelStore,
    base_df: DataFrame,
    new_df: DataFrame,
    test_df: DataFrame,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a candidate and promote it only if it outperforms the current model on ``test_df``.

    The current model was trained on ``base_df``; the candidate is also trained on ``new_df``.
    Promotion requires a lower mean absolute error (MAE), so a tie or an empty test set keeps the
    current model. Returns one row per model, with the baseline MAE of predicting its training mean.
    """
    full_df = base_df.unionByName(new_df)
    store.save(fit(full_df, settings), CANDIDATE_FARE_MODEL)

    def evaluate(model_name: str, train_df: DataFrame) -> tuple:
        train_rows, mean = train_df.agg(count("*"), avg(LABEL)).first()
        predictions = predict(store.load(model_name).pipeline, test_df)
        metrics = predictions.agg(
            count("*"), mae(LABEL, lit(mean)), mae(LABEL, PREDICTION)
        )
        return train_rows, *metrics.first()

    current = evaluate(FARE_MODEL, base_df)
    candidate = evaluate(CANDIDATE_FARE_MODEL, full_df)
    is_better = candidate[-1] is not None and candidate[-1] < current[-1]
    if is_better:
        store.promote(CANDIDATE_FARE_MODEL)
    return create_local_df(
        store.spark,
        [("current", *current, not is_better), ("candidate", *candidate, is_better)],
        "model_role string, train_rows bigint, test_rows bigint,"
        " baseline_mae double, mae double, in_service boolean",
    )
