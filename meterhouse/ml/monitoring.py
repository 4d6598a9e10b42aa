"""Monitor the model's inputs: pairwise correlations and feature drift."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from meterhouse.ml.features import FEATURES, LABEL, select_model_inputs
from meterhouse.operators.ranks import with_ranks
from meterhouse.sources.datasets import create_local_df
from meterhouse.sources.storage import materialize


def compute_correlations(training_df: DataFrame) -> DataFrame:
    """Compute Pearson correlations among the features and label, using pairwise-complete rows.

    Sums of products are aggregated per null pattern. Each column pair then sums the patterns in
    which both columns are non-null. Values are mean-centred first for numerical stability.
    """
    columns = (*FEATURES, LABEL)
    pairs = list(combinations(range(len(columns)), 2))
    inputs = select_model_inputs(training_df)
    means = inputs.agg(*map(avg, columns)).first()
    centred = inputs.select(
        *((col(c) - (mean or 0.0)).alias(c) for c, mean in zip(columns, means))
    )
    moments = (
        f"struct(sum({c}) s, sum({c} * {c}) ss, min({c}) lo, max({c}) hi)"
        for c in columns
    )
    products = (
        f"struct({a} i, {b} j, sum({columns[a]} * {columns[b]}) ab)" for a, b in pairs
    )
    pattern_stats = centred.groupBy(*map(isnull, columns)).agg(
        count("*").alias("n"),
        expr(f"array({', '.join(moments)}) AS moments"),
        expr(f"array({', '.join(products)}) AS products"),
    )

    def comoment(product_col: str, x: str, y: str) -> Column:
        return F.sum(product_col) - F.sum(f"{x}.s") * F.sum(f"{y}.s") / F.sum("n")

    both_vary = (F.min("a.lo") < F.max("a.hi")) & (F.min("b.lo") < F.max("b.hi"))
    denominator = sqrt(comoment("a.ss", "a", "a")) * sqrt(comoment("b.ss", "b", "b"))
    pearson = try_divide(comoment("ab", "a", "b"), denominator)
    correlations = (
        pattern_stats.select("n", "moments", posexplode("products").alias("pair", "of"))
        .selectExpr("pair", "n", "of.ab", "moments[of.i] AS a", "moments[of.j] AS b")
        .filter("ab IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.sum("n").alias("pair_rows"), when(both_vary, pearson).alias("correlation")
        )
    )
    pair_names = create_local_df(
        training_df.sparkSession,
        [(pair_id, columns[a], columns[b]) for pair_id, (a, b) in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    return (
        pair_names.join(correlations, "pair", "left")
        .drop("pair")
        .fillna(0, "pair_rows")
    )


def compute_population_stability(
    training_df: DataFrame, recent_df: DataFrame, bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between recent and training data.

    Bin edges are exact quantiles of the training values (deciles by default), with a separate bin
    for nulls. Add-one smoothing of the bin counts in both datasets keeps the index finite.
    """
    combined_df = select_model_inputs(training_df).withColumn("is_new", lit(False))
    combined_df = combined_df.union(
        select_model_inputs(recent_df).withColumn("is_new", lit(True))
    )
    stack_args = ", ".join(
        f"{position}, {name}" for position, name in enumerate(FEATURES)
    )
    histogram = (
        combined_df.selectExpr(
            "is_new", f"stack({len(FEATURES)}, {stack_args}) AS (position, value)"
        )
        .groupBy("position", "value")
        .agg(
            count_if(~col("is_new")).alias("copies"),
            count_if("is_new").alias("new_copies"),
        )
    )
    # A value exceeds the k-th bin edge iff at least k / bins of the training values are below it.
    bin_index = expr(f"least({bins - 1}, below * {bins} div greatest(group_size, 1))")
    bin_counts = (
        with_ranks(materialize(histogram, "feature-values"), ["position"], "value")
        .groupBy("position", when(isnotnull("value"), bin_index))
        .agg(F.sum("copies").alias("old"), F.sum("new_copies").alias("new"))
    )

    feature_window = Window.partitionBy("position")
    shares = {
        f"{dataset}_share": (col(dataset) + 1)
        / F.sum(col(dataset) + 1).over(feature_window)
        for dataset in ("old", "new")
    }
    psi_df = (
        bin_counts.withColumns(shares)
        .groupBy("position")
        .agg(
            F.sum("old").alias("slice_rows"),
            F.sum("new").alias("new_rows"),
            count("*").alias("bins"),
            expr("sum((new_share - old_share) * ln(new_share / old_share))").alias(
                "psi"
            ),
        )
    )
    feature_names = create_local_df(
        training_df.sparkSession, enumerate(FEATURES), "position int, feature string"
    )
    return feature_names.join(psi_df, "position", "left").drop("position").fillna(0)
