"""Baseline models of the trip total, used to benchmark the gradient-boosted trees."""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from meterhouse.functions.money import number
from meterhouse.ml.features import FARE_COMPONENTS, FEATURES, LABEL, select_model_inputs
from meterhouse.ml.metrics import regression_metrics
from meterhouse.schema import CARD, CASH
from meterhouse.sources.datasets import create_local_df


def component_sum_metrics(training_df: DataFrame) -> DataFrame:
    """Evaluate the sum of the fare component features as a baseline for card, cash and all trips."""
    component_sum = reduce(
        add, (coalesce(number(name), lit(0.0)) for name in FARE_COMPONENTS)
    )
    payment = col("payment_type")
    segment = (
        when(payment == CARD, "card").when(payment == CASH, "cash").otherwise("all")
    )
    metrics = (
        training_df.withColumn("parts", component_sum)
        .rollup(payment)
        .agg(count("*").alias("slice_rows"), *regression_metrics(LABEL, "parts"))
    )
    return metrics.select(segment.alias("segment"), *metrics.columns[1:])


def fit_ridge_coefficients(training_df: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Fit a ridge regression and return one row per feature plus the intercept, in original units.

    Minimizes the mean squared error plus ``penalty`` times the squared coefficients of the
    standardized features. Missing values are mean-imputed; a constant feature gets coefficient 0.
    """
    inputs = select_model_inputs(training_df)
    summary = inputs.selectExpr(
        *(
            f"struct(avg({c}) AS mean, min({c}) < max({c}) AS varies) AS {c}"
            for c in inputs.columns
        )
    ).first()
    coefficients = {**dict.fromkeys(FEATURES, 0.0), "intercept": summary[LABEL].mean}
    if varying_cols := [name for name in FEATURES if summary[name].varies]:
        covariance = _compute_covariance(
            inputs, {name: summary[name].mean for name in (*varying_cols, LABEL)}
        )
        cov_xx = covariance[:-1, :-1]
        cov_xy = covariance[:-1, -1]
        penalty_matrix = penalty * np.diag(cov_xx.diagonal())
        for name, slope in zip(
            varying_cols, np.linalg.solve(cov_xx + penalty_matrix, cov_xy)
        ):
            coefficients[name] = float(slope)
            coefficients["intercept"] -= coefficients[name] * summary[name].mean
    return create_local_df(
        training_df.sparkSession,
        coefficients.items(),
        "term string, coefficient double",
    )


def _compute_covariance(df: DataFrame, means: dict[str, float]) -> np.ndarray:
    """Compute the population covariance matrix of the columns in ``means``, mean-imputing nulls."""
    centred = df.select(
        *((col(name) - mean).alias(name) for name, mean in means.items())
    )
    products = (
        avg(col(a) * col(b)) for a, b in combinations_with_replacement(means, 2)
    )
    upper = np.zeros((len(means), len(means)))
    upper[np.triu_indices(len(means))] = centred.fillna(0.0).agg(*products).first()
    return upper + np.triu(upper, 1).T
