"""The fare model: gradient-boosted trees that predict a trip's total."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, xxhash64

from meterhouse.ml.features import FEATURES, LABEL, is_held_out, select_model_inputs
from meterhouse.ml.metrics import mae, regression_metrics, rmse
from meterhouse.operators.zones import with_pickup_borough
from meterhouse.sources.storage import materialize

PREDICTION = f"predicted_{LABEL}"
IMPUTED_FEATURES = tuple(f"_filled_{name}" for name in FEATURES)
HELPER_COLUMNS = (*IMPUTED_FEATURES, "_features")

_MIN_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_CONCURRENT_FITS = 8


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the gradient-boosted trees."""

    max_depth: int = 6
    tree_count: int = 20
    step_size: float = 0.3
    max_bins: int = 256
    seed: int = 42


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition distinct rows evenly for an estimator that makes many passes over the data.

    Too few partitions leave cores idle in every pass; too many add scheduling overhead.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    return df.repartition(
        max(2, num_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK)), *df.columns
    )


def get_fit_parallelism(spark: SparkSession, row_count: int) -> int:
    """Return how many fits can run concurrently, given that each caches its own copy of the rows."""
    row_capacity = spark.sparkContext.defaultParallelism * _MAX_ROWS_PER_TASK
    return max(1, min(_MAX_CONCURRENT_FITS, row_capacity // max(row_count, 1)))


def fit(trips: DataFrame, settings: TreeSettings = TreeSettings()) -> PipelineModel:
    """Fit on all of ``trips``. The model imputes missing features with their training means.

    Under squared error, trips with identical features are equivalent to one row with their mean
    total, weighted by trip count. They are pre-aggregated once and the trees are fit on the result.
    """
    grouped = select_model_inputs(trips).groupBy(*FEATURES)
    weighted_df = materialize(
        grouped.agg(avg(LABEL).alias(LABEL), count("*").alias("trips")), "alike"
    )
    row_count, *means = weighted_df.selectExpr(
        "count(*)", *map(_mean_sql, FEATURES)
    ).first()
    if not row_count:
        raise ValueError("There are no trips to train the fare model on")
    # MLlib's Imputer fails on an all-null feature, such as the airport fee in older data.
    impute_exprs = (
        f"coalesce(nanvl(double({name}), NULL), double('{mean or 0.0!r}')) AS {output_col}"
        for name, mean, output_col in zip(FEATURES, means, IMPUTED_FEATURES)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=list(IMPUTED_FEATURES), outputCol="_features"),
        GBTRegressor(
            featuresCol="_features",
            labelCol=LABEL,
            weightCol="trips",
            predictionCol=PREDICTION,
            maxDepth=settings.max_depth,
            maxIter=settings.tree_count,
            stepSize=settings.step_size,
            maxBins=settings.max_bins,
            seed=settings.seed,
        ),
    ]
    return Pipeline(stages=stages).fit(repartition_for_training(weighted_df, row_count))


def train(
    training_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> PipelineModel:
    """Fit on the training table, excluding the 20% holdout set that :func:`evaluate` uses."""
    return fit(training_df.filter(~is_held_out()), settings)


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_total_amount`` to batch or streaming rows. Requires features but no label."""
    return model.transform(trips).drop(*HELPER_COLUMNS)


def evaluate(model: PipelineModel, training_df: DataFrame) -> DataFrame:
    """Return one row of regression metrics for the holdout set of the training table."""
    return predict(model, training_df.filter(is_held_out())).agg(
        lit(training_df.count()).cast("long").alias("slice_rows"),
        count("*").alias("holdout_rows"),
        *regression_metrics(LABEL, PREDICTION),
    )


def sample_errors(model: PipelineModel, trips: DataFrame, size: int = 100) -> DataFrame:
    """Score a sample of ``size`` trips selected by content hash, sorted by descending error."""
    hashed_df = trips.withColumn("_draw", xxhash64(*trips.columns))
    sample = (
        hashed_df.select("_draw", *FEATURES, LABEL)
        .orderBy("_draw", *FEATURES, LABEL)
        .limit(size)
    )
    return (
        predict(model, sample)
        .select(
            col(LABEL).alias("actual_total"),
            col(PREDICTION).alias("predicted_total"),
            F.round(F.abs(col(LABEL) - col(PREDICTION)), 2).alias("absolute_error"),
        )
        .orderBy(desc("absolute_error"), "actual_total")
    )


def errors_by_borough(
    model: PipelineModel, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Summarize model bias and error per pickup borough and payment type."""
    return (
        with_pickup_borough(predict(model, trips), zones)
        .groupBy("pickup_borough", "payment_type")
        .agg(
            count("*").alias("total_trips"),
            avg(LABEL).alias("mean_actual"),
            avg(PREDICTION).alias("mean_predicted"),
            mae(LABEL, PREDICTION).alias("mae"),
            rmse(LABEL, PREDICTION).alias("rmse"),
        )
    )


def _mean_sql(feature: str) -> str:
    """Build SQL for the trip-weighted mean, clamped so rounding can't make a constant feature vary."""
    mean = f"sum({feature} * trips) / sum(nvl2({feature}, trips, NULL))"
    return f"least(greatest({mean}, min({feature})), max({feature}))"
