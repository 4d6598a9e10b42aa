"""Regression metrics as aggregate expressions, to evaluate any number of segments in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when


def mae(actual: str, predicted: Column | str) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(_error(actual, predicted)))


def rmse(actual: str, predicted: Column | str) -> Column:
    """Return the root mean squared error."""
    return sqrt(_mse(actual, predicted))


def regression_metrics(actual: str, predicted: Column | str) -> list[Column]:
    """Return the ``mae``, ``mse``, ``rmse``, ``r2`` and ``explained_variance`` aggregates.

    The last two use the label's population variance and are null if the label is constant.
    """
    mse = _mse(actual, predicted)
    variance = when(F.min(actual) < F.max(actual), var_pop(actual))
    return [
        mae(actual, predicted).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, variance)).alias("r2"),
        (1 - try_divide(var_pop(_error(actual, predicted)), variance)).alias(
            "explained_variance"
        ),
    ]


def _error(actual: str, predicted: Column | str) -> Column:
    return col(actual) - (col(predicted) if isinstance(predicted, str) else predicted)


def _mse(actual: str, predicted: Column | str) -> Column:
    error = _error(actual, predicted)
    return avg(error * error)
