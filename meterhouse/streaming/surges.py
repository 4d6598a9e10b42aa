"""Demand surge alerts for hours in which a zone's pickups far exceed its baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    greatest,
    size,
    sqrt,
    struct,
)
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from meterhouse.functions.clock import day_of, hour_of, hour_start
from meterhouse.functions.predicates import all_not_null
from meterhouse.operators.cleaning import clean
from meterhouse.operators.demand import weekly_baseline_window, with_weekly_baseline
from meterhouse.plans.merge import upsert_totals, cached
from meterhouse.schema import ORIGIN, PICKUP, struct_of
from meterhouse.streaming.job import TableJob, is_batch_pending

_KEYS = [ORIGIN, "hour_start"]
_COUNT_SCHEMA = struct_of(
    pulocationid=LongType(), hour_start=TimestampNTZType(), total_trips=LongType()
)
_ALERT_SCHEMA = struct_of(
    _COUNT_SCHEMA,
    baseline_mean=DoubleType(),
    baseline_stddev=DoubleType(),
    surge_score=DoubleType(),
)

# The eight-week baseline lookback extends into the two previous calendar months.
_BASELINE_MONTHS = 2
_MIN_BASELINE_WEEKS = 3

# A prior day counts as loaded if its city-wide trip count reaches these fractions of the busiest
# baseline day and of the current day so far. Misdated and late rows alone stay far below both.
_MIN_SHARE_OF_BUSIEST_DAY = 0.5
_MIN_SHARE_OF_CURRENT_DAY = 0.1


class SurgeAlerts(TableJob):
    """Emit one alert per zone and hour, in the first batch in which it reaches the surge threshold.

    The baseline is the same hour and weekday over the previous eight weeks, using only days whose
    city-wide volume shows they have been loaded. At least three such days are required to alert.
    A surge needs at least twice the baseline mean and a ``surge_score`` of at least ``min_score``.
    The score is a z-score whose standard deviation is floored at the Poisson noise, sqrt(mean + 1).
    An alert keeps the metrics known when it was emitted and is never retracted.
    """

    tables = {
        "counts": (_COUNT_SCHEMA, "hour_start"),
        "alerts": (_ALERT_SCHEMA, "hour_start"),
    }

    def __init__(self, spark: SparkSession, folder: str, min_score: float = 4.0):
        super().__init__(spark, folder)
        self.min_score = min_score

    def prepare(self, trips: DataFrame) -> DataFrame:
        valid_trips = clean(trips).filter(all_not_null(PICKUP, ORIGIN))
        return valid_trips.select(ORIGIN, hour_start(PICKUP).alias("hour_start"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = self.table("counts")
        alerts = self.table("alerts")
        with cached(
            batch.groupBy(*_KEYS).agg(count("*").alias("total_trips"))
        ) as batch_counts:
            if is_batch_pending(counts, batch_id):
                upsert_totals(counts, batch_counts, _KEYS, batch_id)
            if is_batch_pending(alerts, batch_id):
                months = counts.months_touched(batch_counts)
                lookback_months = {
                    m - offset for m in months for offset in range(_BASELINE_MONTHS + 1)
                }
                surges = self._surging(counts.read(lookback_months)).join(
                    batch_counts, _KEYS, "left_semi"
                )
                alerts.commit(
                    surges.join(alerts.read(months), _KEYS, "left_anti"), batch_id
                )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.table("alerts").read()

    def _surging(self, counts: DataFrame) -> DataFrame:
        counts = counts.withColumn("day", day_of("hour_start"))
        with_history = counts.join(_days_with_history(counts), "day", "left")
        series_keys = [ORIGIN, hour_of("hour_start")]
        history = col("history")
        with_baseline = with_weekly_baseline(
            with_history, series_keys, "hour_start", only_days=history
        )
        trips = col("total_trips")
        mean = col("baseline_mean")
        score = (trips - mean) / greatest("baseline_stddev", sqrt(mean + 1))
        return with_baseline.withColumn("surge_score", score).filter(
            history.isNotNull()
            & (col("surge_score") >= self.min_score)
            & (trips >= 2 * mean)
        )


def _days_with_history(counts: DataFrame) -> DataFrame:
    """Return each ``day`` that has enough loaded baseline days, listing them in ``history``."""
    daily_totals = counts.groupBy("day").agg(F.sum("total_trips").alias("trips"))
    min_trips = greatest(
        array_max("earlier.trips") * _MIN_SHARE_OF_BUSIEST_DAY,
        col("trips") * _MIN_SHARE_OF_CURRENT_DAY,
    )
    prior_days = collect_list(struct("day", "trips")).over(
        weekly_baseline_window([], "day")
    )
    loaded_days = F.filter("earlier", lambda day: day["trips"] >= min_trips)
    return (
        daily_totals.withColumn("earlier", prior_days)
        .select("day", loaded_days["day"].alias("history"))
        .filter(size("history") >= _MIN_BASELINE_WEEKS)
    )
