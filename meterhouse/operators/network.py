"""Graph algorithms with zones as vertices and routes as edges.

Trips are scanned once and aggregated to one row per route. Iterations run as joins on those rows
and periodically checkpoint their state to shared storage, so losing an executor requires
recomputing at most a few steps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    min_by,
    stack,
    struct,
    try_divide,
    when,
)

from meterhouse.functions.clock import whole_seconds_between
from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.ranks import MEDIAN, discrete_quantile, rank_values
from meterhouse.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP, ROUTE
from meterhouse.sources.storage import materialize

_CHECKPOINT_INTERVAL = 10
_MAX_LEGS = 2**20


def route_counts(cleaned: DataFrame) -> DataFrame:
    """Count ``trips`` per route, excluding those with a null origin or destination."""
    return (
        cleaned.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(count("*").alias("trips"))
    )


def _zone_totals(routes: DataFrame) -> DataFrame:
    endpoints = routes.selectExpr(
        f"stack(2, {ORIGIN}, trips, 0L, {DESTINATION}, 0L, trips) AS (locationid, leaving, coming)"
    )
    return endpoints.groupBy("locationid").agg(
        F.sum("leaving").alias("departures"), F.sum("coming").alias("arrivals")
    )


def flow_rank(
    cleaned: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank of each zone, with edges weighted by trip count.

    Iterates until the total absolute change in scores over ten steps is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    routes = materialize(route_counts(cleaned), "routes")
    zones = _zone_totals(routes)
    zone_count = max(zones.count(), 1)
    transitions = materialize(
        _build_transitions(routes, zones, zone_count, damping), "moves"
    )

    join_condition = expr("locationid <=> source")
    target = expr("target AS locationid")
    inflow = expr("sum(score * chance) AS score")
    scores = zones.select("locationid", lit(1 / zone_count).alias("score"))
    delta, zone_score_sum = float("inf"), 1.0
    while delta >= tolerance:
        previous_scores = scores
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = (
                scores.join(transitions, join_condition).groupBy(target).agg(inflow)
            )
        scores = materialize(scores, "scores")
        delta, zone_score_sum = (
            scores.join(previous_scores.toDF("locationid", "previous"), "locationid")
            .selectExpr("coalesce(sum(abs(score - previous)), 0)", "sum(score)")
            .first()
        )
    return zones.join(scores, "locationid").withColumn(
        "score", col("score") / zone_score_sum
    )


def _build_transitions(
    routes: DataFrame, zones: DataFrame, zone_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``source`` to ``target``.

    Teleportation goes through a virtual hub, the null zone, which needs two rows per zone instead
    of one per pair. The hub has a self-loop with probability 0.5 to prevent oscillation.
    """
    route_transitions = routes.join(zones, col(ORIGIN) == col("locationid")).select(
        col(ORIGIN).alias("source"),
        col(DESTINATION).alias("target"),
        (damping * col("trips") / col("departures")).alias("chance"),
    )
    teleport_prob = when(col("departures") > 0, 1.0 - damping).otherwise(1.0)
    zone = col("locationid")
    hub = lit(None)
    hub_prob = lit(0.5 / zone_count)
    teleports = zones.select(
        stack(lit(3), zone, hub, teleport_prob, hub, zone, hub_prob, hub, hub, hub_prob)
    )
    return route_transitions.union(teleports)


def travel_time_matrix(cleaned: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between connected zones, weighting edges by median duration.

    Uses path doubling: each iteration extends the shortest paths of exactly ``hops`` legs by all
    known shortest paths, which finds those with up to twice as many legs.
    """
    edges = materialize(_build_median_time_edges(cleaned), "links")
    paths = edges.selectExpr(*ROUTE, "direct_seconds AS seconds", "1L AS legs")
    num_partitions = cleaned.sparkSession.sparkContext.defaultParallelism
    hops = 1
    while not (frontier := paths.filter(col("legs") == hops)).isEmpty():
        # The join fans out, so repartition its small input across all cores first.
        prefixes = frontier.repartition(num_partitions, ORIGIN).toDF(
            ORIGIN, "via", "seconds_to", "legs_to"
        )
        extended_paths = (
            prefixes.join(paths.withColumnRenamed(ORIGIN, "via"), "via")
            .filter(col(ORIGIN) != col(DESTINATION))
            .selectExpr(*ROUTE, "seconds_to + seconds", "legs_to + legs")
        )
        paths = materialize(
            _select_shortest_paths(paths.union(extended_paths)), "paths"
        )
        hops *= 2
    return paths.join(edges, list(ROUTE), "left").withColumnsRenamed(
        {
            ORIGIN: "from_locationid",
            DESTINATION: "to_locationid",
            "seconds": "shortest_seconds",
        }
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Select the fastest path per route, breaking ties by fewest legs.

    Both values are packed into one integer, because ``min`` of a struct would sort all candidates.
    """
    min_costs = paths.groupBy(*ROUTE).agg(
        expr(f"min(seconds * {_MAX_LEGS} + legs) AS cost")
    )
    return min_costs.selectExpr(
        *ROUTE, f"cost div {_MAX_LEGS} seconds", f"cost % {_MAX_LEGS} legs"
    )


def _build_median_time_edges(cleaned: DataFrame) -> DataFrame:
    durations = cleaned.select(
        *ROUTE, whole_seconds_between(PICKUP, DROPOFF).alias("seconds")
    ).filter((col("seconds") >= 1) & (col(ORIGIN) != col(DESTINATION)))
    return (
        rank_values(durations, ROUTE, "seconds")
        .groupBy(*ROUTE)
        .agg(discrete_quantile("seconds", MEDIAN).alias("direct_seconds"))
    )


def find_catchments(cleaned: DataFrame) -> DataFrame:
    """Find service areas: the connected components formed by each zone's busiest outgoing route."""
    routes = route_counts(cleaned.filter(col(ORIGIN) != col(DESTINATION)))
    endpoints = routes.selectExpr(
        f"stack(2, {ORIGIN}, {DESTINATION}, trips, {DESTINATION}, NULL, 0L)"
        " AS (locationid, target, trips)"
    )
    zones = materialize(
        endpoints.groupBy("locationid").agg(
            min_by("target", struct(-col("trips"), "target")).alias("main_destination"),
            F.sum("trips").alias("departures"),
        ),
        "main-destinations",
    )
    labelled = zones.join(_label_by_cycle(zones), "locationid")
    catchments = labelled.groupBy("loop").agg(
        F.min("locationid").alias("catchment_id"),
        count("*").alias("catchment_zones"),
        F.sum("departures").alias("catchment_trips"),
    )
    return labelled.join(catchments, "loop").drop("loop", "departures")


def _label_by_cycle(zones: DataFrame) -> DataFrame:
    """Label each zone with the smallest ID on the cycle reached by following main destinations.

    Each zone has one outgoing edge, so a catchment has exactly one cycle. Pointer jumping doubles
    each walk per iteration; once its length reaches the zone count, it ends on and can cover that cycle.
    """
    walks = zones.select(
        "locationid",
        coalesce("main_destination", "locationid").alias("end"),
        col("locationid").alias("lowest"),
    )
    for iteration in range(1, zones.count().bit_length() + 1):
        successors = walks.toDF("end", "further_end", "further_lowest")
        walks = walks.join(successors, "end").select(
            "locationid",
            col("further_end").alias("end"),
            least("lowest", "further_lowest").alias("lowest"),
        )
        if iteration % 2 == 0:
            walks = materialize(walks, "walks")
    cycle_labels = walks.selectExpr("locationid AS end", "lowest AS loop")
    return walks.join(cycle_labels, "end").select("locationid", "loop")


def balance_routes(
    history: DataFrame, recent: DataFrame, iterations: int = 20
) -> DataFrame:
    """Scale the historical route counts to the recent pickups and dropoffs of each zone.

    Uses iterative proportional fitting: each iteration matches the origin totals, then the
    destination totals. Both inputs are clean trips. Routes that sum to 0 stay 0.
    """
    targets = _zone_totals(route_counts(recent))
    pickups = targets.select(col("locationid").alias(ORIGIN), "departures")
    dropoffs = targets.select(col("locationid").alias(DESTINATION), "arrivals")
    routes = materialize(
        route_counts(history)
        .join(pickups, ORIGIN, "left")
        .join(dropoffs, DESTINATION, "left")
        .withColumn("projected_trips", col("trips").cast("double")),
        "routes",
    )
    steps = [(ORIGIN, "departures"), (DESTINATION, "arrivals")] * iterations
    for batch_start in range(0, len(steps), _CHECKPOINT_INTERVAL):
        for zone_col, target_col in steps[
            batch_start : batch_start + _CHECKPOINT_INTERVAL
        ]:
            total = F.sum("projected_trips").over(Window.partitionBy(zone_col))
            scaled = try_divide("projected_trips", total) * col(target_col)
            routes = routes.withColumn("projected_trips", coalesce(scaled, lit(0.0)))
        routes = materialize(routes, "routes")
    return routes.select(*ROUTE, col("trips").alias("base_trips"), "projected_trips")
