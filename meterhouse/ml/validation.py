"""Hyperparameter tuning and monthly backtesting for the fare model.

Tree training runs many short jobs that underutilize the cluster, so models are fitted concurrently.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from meterhouse.concurrency import run_concurrently
from meterhouse.functions.clock import start_of_day, month_of
from meterhouse.ml.fare_model import (
    PREDICTION,
    TreeSettings,
    fit,
    get_fit_parallelism,
    predict,
)
from meterhouse.ml.features import FEATURES, LABEL, assign_fold
from meterhouse.ml.metrics import mae, rmse
from meterhouse.ml.store import TUNED_FARE_MODEL, ModelStore
from meterhouse.schema import PICKUP
from meterhouse.sources.datasets import create_local_df
from meterhouse.sources.storage import materialize


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold error metrics over all rows for one hyperparameter combination."""

    max_depth: int
    tree_count: int
    scored_rows: int
    cv_mae: float
    cv_rmse: float


def cross_validate(
    trips: DataFrame, depths: Sequence[int], tree_counts: Sequence[int], num_folds: int
) -> list[CrossValidationResult]:
    """Score every combination of depth and tree count on the same folds.

    Boosting adds trees sequentially, so smaller ensembles are evaluated as prefixes of the largest.
    """
    fold_sizes = dict(trips.groupBy(assign_fold(num_folds)).count().collect())
    spark = trips.sparkSession
    total_rows = sum(fold_sizes.values())

    def sum_fold_losses(depth: int, fold: int) -> dict[str, list[float]]:
        model = fit(
            trips.filter(assign_fold(num_folds) != fold),
            TreeSettings(depth, max(tree_counts)),
        )
        ensemble = model.stages[-1]
        holdout_df = model.transform(trips.filter(assign_fold(num_folds) == fold))
        holdout_df = holdout_df.withColumn(ensemble.getWeightCol(), lit(1))
        return {
            loss: [
                fold_sizes[fold] * mean
                for mean in ensemble.evaluateEachIteration(holdout_df, loss)
            ]
            for loss in ("absolute", "squared")
        }

    tasks = {
        args: partial(sum_fold_losses, *args) for args in product(depths, fold_sizes)
    }
    loss_sums = dict(
        zip(
            tasks,
            run_concurrently(
                spark, tasks.values(), get_fit_parallelism(spark, total_rows)
            ),
        )
    )

    def mean_loss(depth: int, tree_count: int, loss: str) -> float:
        return (
            sum(loss_sums[depth, fold][loss][tree_count - 1] for fold in fold_sizes)
            / total_rows
        )

    return [
        CrossValidationResult(
            depth,
            tree_count,
            total_rows,
            mean_loss(depth, tree_count, "absolute"),
            math.sqrt(mean_loss(depth, tree_count, "squared")),
        )
        for depth, tree_count in product(depths, tree_counts)
    ]


def tune(
    trips: DataFrame,
    store: ModelStore,
    depths: Sequence[int] = (3, 6),
    tree_counts: Sequence[int] = (10, 20),
    num_folds: int = 3,
) -> DataFrame:
    """Run a cross-validated grid search, refit the best model on all rows and save it.

    The tuned model is also trained on the holdout set, so it does not replace the evaluated model.
    """
    trips = _materialize_inputs(trips)
    candidates = cross_validate(trips, depths, tree_counts, num_folds)
    best = min(candidates, key=lambda c: (c.cv_rmse, c.tree_count, c.max_depth))
    store.save(
        fit(trips, TreeSettings(best.max_depth, best.tree_count)), TUNED_FARE_MODEL
    )
    return create_local_df(
        trips.sparkSession,
        [(*astuple(candidate), candidate is best) for candidate in candidates],
        "max_depth bigint, tree_count bigint, scored_rows bigint,"
        " cv_mae double, cv_rmse double, is_best boolean",
    )


def backtest(trips: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Evaluate each month after the first using a model trained only on the preceding months.

    ``baseline_mae`` is the error of always predicting the mean total of those training months.
    """
    trips = _materialize_inputs(trips, PICKUP)
    spark = trips.sparkSession
    monthly_counts = dict(trips.groupBy(month_of(PICKUP)).count().collect())

    def evaluate_month(month: date) -> tuple:
        train_df = trips.filter(col(PICKUP) < start_of_day(month))
        train_rows, mean_total = train_df.agg(count("*"), avg(LABEL)).first()
        predictions = predict(
            fit(train_df, settings), trips.filter(month_of(PICKUP) == month)
        )
        metrics = predictions.agg(
            count("*"),
            mae(LABEL, lit(mean_total)),
            mae(LABEL, PREDICTION),
            rmse(LABEL, PREDICTION),
        )
        return (month, train_rows, *metrics.first())

    tasks = [partial(evaluate_month, month) for month in sorted(monthly_counts)[1:]]
    return create_local_df(
        spark,
        run_concurrently(
            spark, tasks, get_fit_parallelism(spark, sum(monthly_counts.values()))
        ),
        "test_month date, train_rows bigint, test_rows bigint,"
        " baseline_mae double, mae double, rmse double",
    )


def _materialize_inputs(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize only the required columns so that repeated fits do not rescan the source."""
    return materialize(
        trips.select(*extra_cols, *FEATURES, LABEL).hint("rebalance"), "model-inputs"
    )
