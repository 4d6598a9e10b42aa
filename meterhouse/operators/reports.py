"""The six dashboard reports.

Each is a SQL template over ``{trips}`` (clean trips) and ``{zones}``, so that one definition serves
both as a catalog view and as a DataFrame. Each query plan has one scan and one pre-aggregated shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterhouse.functions.money import rounded_mean_sql as mean
from meterhouse.functions.money import rounded_sql
from meterhouse.functions.money import rounded_sum_sql as total
from meterhouse.schema import PAYMENT_LABELS, PICKUP

# Maps each total in the daily revenue report to the source column it sums.
REVENUE_SUMS = {
    "total_fare": "fare_amount",
    "total_tips": "tip_amount",
    "total_tolls": "tolls_amount",
    "total_congestion": "congestion_surcharge",
    "total_airport_fee": "airport_fee",
    "total_revenue": "total_amount",
}

_TRIPS = "{trips}"
_TRIPS_WITH_ZONE = (
    "{trips} AS t LEFT JOIN {zones} AS z ON t.pulocationid = z.locationid"
)

_DATE = f"CAST({PICKUP} AS DATE)"
_HOUR = f"CAST(hour({PICKUP}) AS BIGINT)"
_COUNT = "count(*)"
_PAYMENT_LABEL = "CASE payment_type {} END".format(
    " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items())
)
# The window runs after the aggregation, over one row per group.
_PERCENT_OF_TRIPS = rounded_sql(
    "100 * CAST(count(*) AS DECIMAL(16, 0)) / sum(count(*)) OVER ()"
)


@dataclass(frozen=True)
class Report:
    """A report grouped by ``keys``. Keys and measures map column names to SQL expressions."""

    source: str
    keys: dict[str, str]
    measures: dict[str, str]
    order: str

    @property
    def template(self) -> str:
        """The SQL query, with ``{trips}`` and ``{zones}`` placeholders."""
        columns = (
            f"{expr} AS {name}" for name, expr in (self.keys | self.measures).items()
        )
        return (
            f"SELECT {', '.join(columns)} FROM {self.source}"
            f" GROUP BY {', '.join(self.keys.values())} ORDER BY {self.order}"
        )


# avg_fare averages total_amount in the three demand reports, but fare_amount in avg_fare_by_borough.
REPORTS = {
    "demand_over_time": Report(
        _TRIPS,
        keys={"trip_date": _DATE},
        measures={
            "total_trips": _COUNT,
            "avg_fare": mean("total_amount"),
            "total_revenue": total("total_amount"),
        },
        order="trip_date",
    ),
    "trips_by_borough": Report(
        _TRIPS_WITH_ZONE,
        keys={"pickup_borough": "z.borough", "trip_date": _DATE},
        measures={"total_trips": _COUNT, "avg_fare": mean("total_amount")},
        order="trip_date, pickup_borough",
    ),
    "trips_by_hour": Report(
        _TRIPS,
        keys={"pickup_hour": _HOUR},
        measures={
            "total_trips": _COUNT,
            "avg_fare": mean("total_amount"),
            "avg_distance": mean("trip_distance"),
        },
        order="pickup_hour",
    ),
    "revenue_over_time": Report(
        _TRIPS,
        keys={"trip_date": _DATE},
        measures={
            **{name: total(amount_col) for name, amount_col in REVENUE_SUMS.items()},
            "total_trips": _COUNT,
        },
        order="trip_date",
    ),
    "payment_type_breakdown": Report(
        _TRIPS,
        keys={"payment_type": "payment_type"},
        measures={
            "payment_label": _PAYMENT_LABEL,
            "total_trips": _COUNT,
            "avg_tip": mean("tip_amount"),
            "total_revenue": total("total_amount"),
            "pct_of_trips": _PERCENT_OF_TRIPS,
        },
        order="total_trips DESC, payment_type",
    ),
    "avg_fare_by_borough": Report(
        _TRIPS_WITH_ZONE,
        keys={"pickup_borough": "z.borough"},
        measures={
            "total_trips": _COUNT,
            "avg_fare": mean("fare_amount"),
            "avg_tip": mean("tip_amount"),
            "avg_distance": mean("trip_distance"),
            "avg_total_amount": mean("total_amount"),
            "total_revenue": total("total_amount"),
        },
        order="avg_fare DESC NULLS LAST, pickup_borough",
    ),
}


def report_sql(name: str, cleaned: str, zones: str) -> str:
    """Render the named report's SQL against the given catalog relations."""
    return REPORTS[name].template.format(trips=cleaned, zones=zones)


def report(name: str, cleaned: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Build the named report from clean trips. The two borough reports require ``zones``."""
    return cleaned.sparkSession.sql(REPORTS[name].template, trips=cleaned, zones=zones)
