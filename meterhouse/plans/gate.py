"""Quality gate: validate the stored tables and decide whether the pipeline can continue."""

import logging
from collections import Counter
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators import quality
from meterhouse.plans.rebuild import update_trip_metrics
from meterhouse.sources.datasets import create_local_df
from meterhouse.sources.warehouse import MART, RAW_TRIPS, TRIP_METRICS, ZONES, Warehouse

log = logging.getLogger(__name__)


class GateFailed(RuntimeError):
    """Raised when a check with severity ``error`` finds violations."""


@dataclass(frozen=True)
class Check:
    """The result of one data quality check."""

    name: str
    severity: str
    violations: int


@dataclass(frozen=True)
class GateResult:
    """All check results and the count of clean raw trips. Only errors fail the gate."""

    checks: list[Check]
    clean_trips: int

    @property
    def failures(self) -> list[Check]:
        return [
            check
            for check in self.checks
            if check.severity == "error" and check.violations
        ]

    @property
    def passed(self) -> bool:
        return not self.failures

    def enforce(self) -> None:
        """Raise :class:`GateFailed` if the gate failed."""
        if self.failures:
            summary = ", ".join(
                f"{check.name} ({check.violations})" for check in self.failures
            )
            raise GateFailed(f"Data checks failed: {summary}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        schema = "check_name string, severity string, violations bigint"
        return create_local_df(spark, map(astuple, self.checks), schema)


def check_warehouse(warehouse: Warehouse, incremental: bool = False) -> GateResult:
    """Run the data quality checks on the stored raw table, zone lookup and mart.

    An ``incremental`` run persists per-file metrics and reads trips only from changed files.
    """
    if incremental:
        update_trip_metrics(warehouse)
        metrics = warehouse.read(TRIP_METRICS)
    else:
        metrics = quality.compute_trip_metrics(warehouse.read(RAW_TRIPS))
    totals_df = quality.aggregate_check_totals(
        metrics, warehouse.read(ZONES), warehouse.read(MART)
    )
    totals = Counter({name: n for name, n in totals_df.collect() if n})
    totals["mart_count_mismatch"] = (
        totals[quality.MART_TRIPS] - totals[quality.CLEAN_TRIPS]
    )
    checks = [
        Check(name, "error", totals[name]) for name in sorted(quality.ERROR_CHECKS)
    ]
    checks += [
        Check(name, "warning", totals[name]) for name in sorted(quality.WARNING_CHECKS)
    ]
    for check in checks:
        if check.violations:
            level = logging.ERROR if check.severity == "error" else logging.INFO
            log.log(level, "Check %s found %d violations", check.name, check.violations)
    return GateResult(checks, totals[quality.CLEAN_TRIPS])
