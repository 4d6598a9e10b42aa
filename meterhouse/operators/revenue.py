"""Revenue analysis: routes, boroughs, tipping and high-fare trips."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    greatest,
    grouping_id,
    isnan,
    least,
    lit,
    month,
    row_number,
    sequence,
    sort_array,
    when,
)

from meterhouse.functions.clock import month_number, month_of, year_of
from meterhouse.functions.money import (
    as_decimal,
    exact_sum,
    number,
    safe_ratio,
    weighted_sum,
)
from meterhouse.functions.predicates import null_safe_join, all_not_null
from meterhouse.operators.ranks import (
    MEDIAN,
    discrete_quantile,
    interpolated_quantile,
    rank_near_quantiles,
    rank_values,
)
from meterhouse.operators.zones import with_pickup_borough, with_route_boroughs
from meterhouse.schema import CARD, CASH, ORIGIN, PICKUP, ROUTE
from meterhouse.sources.storage import materialize


def _trip_and_revenue_aggs() -> list[Column]:
    return [count("*").alias("total_trips"), exact_sum("total_amount").alias("revenue")]


def _total_revenue() -> Column:
    return col("revenue").cast("double").alias("total_revenue")


def _monthly_by_borough(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    enriched = with_pickup_borough(cleaned, zones)
    return enriched.groupBy("pickup_borough", month_of(PICKUP).alias("trip_month")).agg(
        *_trip_and_revenue_aggs()
    )


def borough_flows(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate yearly trips and revenue per borough pair, with origin share and return trips."""
    borough_cols = ("pickup_borough", "dropoff_borough")
    flows = (
        with_route_boroughs(cleaned, zones)
        .groupBy(year_of(PICKUP).alias("trip_year"), *borough_cols)
        .agg(*_trip_and_revenue_aggs())
    )
    trips = col("total_trips")
    origin_total = F.sum(trips).over(Window.partitionBy("trip_year", "pickup_borough"))
    pair_total = F.sum(trips).over(
        Window.partitionBy("trip_year", sort_array(array(*borough_cols)))
    )
    return_trips = when(equal_null(*borough_cols), trips).otherwise(pair_total - trips)
    return flows.select(
        "trip_year",
        *borough_cols,
        trips,
        _total_revenue(),
        safe_ratio(trips, origin_total).alias("share_of_origin"),
        return_trips.alias("return_trips"),
    )


def top_routes(cleaned: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` routes by revenue, with their overall rank the month before."""
    monthly = (
        cleaned.filter(all_not_null(PICKUP, *ROUTE))
        .groupBy(month_of(PICKUP).alias("trip_month"), *ROUTE)
        .agg(*_trip_and_revenue_aggs())
    )
    rank_window = Window.partitionBy("trip_month").orderBy(desc("revenue"), *ROUTE)
    ranked = monthly.withColumn(
        "route_rank", row_number().over(rank_window).cast("long")
    )
    route_window = Window.partitionBy(*ROUTE).orderBy(month_number("trip_month"))
    return ranked.select(
        "trip_month",
        "route_rank",
        *ROUTE,
        "total_trips",
        _total_revenue(),
        F.max("route_rank")
        .over(route_window.rangeBetween(-1, -1))
        .alias("previous_rank"),
    ).filter(col("route_rank") <= top_n)


def revenue_rollup(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue by year, month and pickup borough, with each row's share of its parent."""
    levels = ("trip_year", "month_no", "pickup_borough")
    totals = (
        _monthly_by_borough(cleaned, zones)
        .withColumns(
            {
                "trip_year": year_of("trip_month"),
                "month_no": month("trip_month").cast("long"),
            }
        )
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("total_trips").alias("total_trips"),
            F.sum("revenue").alias("revenue"),
        )
    )
    depth, revenue = col("depth"), col("revenue")
    sibling_window = Window.partitionBy(
        depth, when(depth > 1, col("trip_year")), when(depth > 2, col("month_no"))
    )
    return totals.select(
        lit(["all", "year", "month", "borough"])[depth].alias("grain"),
        *levels,
        "total_trips",
        _total_revenue(),
        safe_ratio(revenue, col("total_trips")).alias("avg_total_amount"),
        when(depth > 0, safe_ratio(revenue, F.sum(revenue).over(sibling_window))).alias(
            "share_of_parent"
        ),
    )


def revenue_growth(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios per borough and calendar month."""
    monthly = _monthly_by_borough(cleaned.filter(all_not_null(PICKUP)), zones)
    borough_window = Window.partitionBy("pickup_borough").orderBy("month_number")

    def growth_ratio(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            borough_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_ratio(col("revenue"), prior_revenue)

    return monthly.withColumn("month_number", month_number("trip_month")).select(
        "pickup_borough",
        "trip_month",
        "total_trips",
        _total_revenue(),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
    )


def payment_and_tipping(cleaned: DataFrame) -> DataFrame:
    """Summarize payment mix and card tipping per pickup zone. Only card tips are recorded."""
    fare = number("fare_amount")
    tip = number("tip_amount")
    payment = col("payment_type")
    has_tip_data = (payment == CARD) & (fare > 0) & tip.isNotNull()
    trips = count("*")
    measured_trips = count("tip")
    totals = (
        cleaned.withColumns(
            {"fare": when(has_tip_data, fare), "tip": when(has_tip_data, tip)}
        )
        .groupBy(ORIGIN)
        .agg(
            trips.alias("total_trips"),
            safe_ratio(count_if(payment == CARD), trips).alias("card_share"),
            safe_ratio(count_if(payment == CASH), trips).alias("cash_share"),
            measured_trips.alias("measured_trips"),
            safe_ratio(count_if(col("tip") > 0), measured_trips).alias("tipped_share"),
            safe_ratio(exact_sum("tip"), exact_sum("fare")).alias("tip_rate"),
        )
    )
    tip_rates = cleaned.filter(has_tip_data).select(ORIGIN, (tip / fare).alias("rate"))
    medians = (
        rank_near_quantiles(tip_rates, [ORIGIN], "rate", MEDIAN)
        .groupBy(ORIGIN)
        .agg(interpolated_quantile("rate", MEDIAN).alias("median_tip_rate"))
    )
    return null_safe_join(totals, medians, [ORIGIN], "left")


def revenue_by_bucket(cleaned: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Aggregate revenue over equal-frequency buckets of trips, in ascending order of total amount.

    Trips with the same total occupy a contiguous rank range, which is split across the buckets it
    overlaps. This avoids assigning a row number to each trip.
    """
    ranked = rank_values(cleaned, [], "total_amount")
    bucket_indices = sequence(
        expr(f"below * {num_buckets} div group_size"),
        expr(f"(below + copies - 1) * {num_buckets} div group_size"),
    )

    def bucket_start(index_sql: str) -> Column:
        return expr(
            f"(({index_sql}) * group_size + {num_buckets - 1}) div {num_buckets}"
        )

    start = greatest("below", bucket_start("index"))
    stop = least(col("below") + col("copies"), bucket_start("index + 1"))
    totals = (
        ranked.withColumn("index", explode(bucket_indices))
        .withColumn("trips", stop - start)
        .filter(col("trips") > 0)
        .groupBy((col("index") + 1).alias("bucket"))
        .agg(
            F.sum("trips").alias("total_trips"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
            weighted_sum("total_amount", "trips").alias("revenue"),
        )
    )
    running_total = F.sum("revenue").over(Window.orderBy("bucket"))
    return totals.select(
        "bucket",
        "total_trips",
        "min_total",
        "max_total",
        _total_revenue(),
        safe_ratio(running_total, F.sum("revenue").over(Window.partitionBy())).alias(
            "cumulative_share"
        ),
    )


def find_fare_outliers(cleaned: DataFrame) -> DataFrame:
    """Find trips whose fare exceeds the upper Tukey fence, Q3 + 1.5 * IQR.

    Quartiles are computed per route and year.
    """
    keys = [*ROUTE, "trip_year"]
    valid_trips = cleaned.filter(
        all_not_null(PICKUP, *ROUTE, "fare_amount") & ~isnan("fare_amount")
    )
    valid_trips = valid_trips.withColumn("trip_year", year_of(PICKUP))
    quartiles = (
        rank_values(valid_trips, keys, "fare_amount")
        .groupBy(*keys)
        .agg(
            F.max("group_size").alias("peer_trips"),
            discrete_quantile("fare_amount", Fraction(1, 4)).alias("q1_fare"),
            discrete_quantile("fare_amount", Fraction(3, 4)).alias("q3_fare"),
            F.max("fare_amount").alias("top_fare"),
        )
    )
    q1 = as_decimal("q1_fare")
    q3 = as_decimal("q3_fare")
    thresholds = quartiles.withColumn(
        "fence", (q3 + (q3 - q1) * expr("1.5")).cast("double")
    )
    outlier_groups = materialize(
        thresholds.filter(col("top_fare") > col("fence")), "fences"
    )
    return (
        valid_trips.join(outlier_groups, keys)
        .filter(col("fare_amount") > col("fence"))
        .select(
            *(
                "vendorid",
                PICKUP,
                *ROUTE,
                "trip_distance",
                "fare_amount",
                "source_file",
            ),
            *("peer_trips", "q1_fare", "q3_fare"),
        )
    )
