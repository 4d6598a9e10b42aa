"""The weekly refresh pipeline, from landed files to the training table.

The load is idempotent and every later step overwrites its output, so a failed or interrupted
refresh can be recovered by rerunning it.
"""

import logging
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.concurrency import run_concurrently
from meterhouse.operators.quality import row_counts
from meterhouse.plans import rebuild
from meterhouse.plans.gate import GateResult, check_warehouse
from meterhouse.plans.history import record_run
from meterhouse.plans.load import LoadReport, load_new_files
from meterhouse.sources.datasets import create_local_df
from meterhouse.sources.warehouse import (
    CLEANED_TRIPS,
    MART,
    RAW_TRIPS,
    REPORT_VIEWS,
    STAGED_TRIPS,
    TRAINING_TRIPS,
    ZONES,
    Table,
    View,
    Warehouse,
)

log = logging.getLogger(__name__)

RELATIONS = (
    RAW_TRIPS,
    CLEANED_TRIPS,
    STAGED_TRIPS,
    MART,
    *REPORT_VIEWS,
    TRAINING_TRIPS,
)


@dataclass
class RefreshReport:
    """Summary of a refresh. Results and row counts are ``None`` for steps it did not reach."""

    load: LoadReport | None = None
    gate: GateResult | None = None
    row_counts: dict[str, int | None] = field(
        default_factory=lambda: {relation.name: None for relation in RELATIONS}
    )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the row count of each relation."""
        return create_local_df(
            spark, self.row_counts.items(), "relation_name string, row_count bigint"
        )


class RefreshFailed(RuntimeError):
    """Raised from the original error when a refresh fails. ``report`` holds the partial results."""

    def __init__(self, message: str, report: RefreshReport):
        super().__init__(message)
        self.report = report


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    zones: DataFrame | None = None,
    as_of: date | None = None,
    incremental: bool = False,
) -> RefreshReport:
    """Load new files, rebuild all tables and views, and replace the training table if checks pass.

    If given, ``zones`` overwrites the stored lookup. ``as_of`` defaults to today. An
    ``incremental`` run produces the same tables but processes only changed files.

    Files that fail are reported without stopping the run; failed checks and any other error raise
    :class:`RefreshFailed`. Either way, the run is appended to the warehouse's run history.
    """
    report = RefreshReport()
    started_at = datetime.now(UTC)
    errors: list[Exception] = []
    refreshed: list[Table | View] = []
    refresh_cleaned = rebuild.update_cleaned if incremental else rebuild.rebuild_cleaned
    refresh_mart = rebuild.update_mart if incremental else rebuild.rebuild_mart
    refresh_training = (
        rebuild.update_training if incremental else rebuild.rebuild_training
    )

    def refresh_dashboard() -> None:
        refresh_cleaned(warehouse)
        rebuild.publish_reports(warehouse)
        refreshed.extend([CLEANED_TRIPS, *REPORT_VIEWS])

    def refresh_and_check_mart() -> None:
        rebuild.publish_staging(warehouse)
        refresh_mart(warehouse)
        refreshed.append(MART)
        report.gate = check_warehouse(warehouse, incremental)
        report.row_counts[STAGED_TRIPS.name] = report.gate.clean_trips

    def refresh_tables() -> None:
        warehouse.setup()
        report.load = load_new_files(warehouse, landing_dir)
        report.row_counts[RAW_TRIPS.name] = report.load.table_rows
        if zones is not None:
            warehouse.replace(ZONES, zones)
        run_concurrently(warehouse.spark, [refresh_dashboard, refresh_and_check_mart])
        report.gate.enforce()
        refresh_training(warehouse, as_of)
        refreshed.append(TRAINING_TRIPS)

    def count() -> None:
        views = {
            view.name: warehouse.read(view)
            for view in refreshed
            if isinstance(view, View)
        }
        if views:
            report.row_counts.update(row_counts(views).collect())
        for table in refreshed:
            if isinstance(table, Table):
                report.row_counts[table.name] = warehouse.count(table)
        log.info("Row counts after the refresh: %s", report.row_counts)

    def record() -> None:
        cause = errors[0] if errors else None
        record_run(
            warehouse, started_at, report.load, report.gate, report.row_counts, cause
        )

    # Collect row counts and record the run even after a failure. The first error remains the cause.
    for step in (refresh_tables, count, record):
        try:
            step()
        except Exception as error:
            log.error("The step %s failed: %s", step.__name__, error)
            errors.append(error)
    if errors:
        raise RefreshFailed(f"The refresh stopped: {errors[0]}", report) from errors[0]
    return report
