"""Rebuild the tables and views derived from the raw table. Every step is idempotent."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when

from meterhouse.operators import cleaning, quality
from meterhouse.operators.inventory import list_source_files, source_file_in
from meterhouse.operators.mart import build_trips_summary
from meterhouse.plans.merge import IncrementalMart
from meterhouse.sources.versioned import ManifestLog
from meterhouse.sources.warehouse import (
    CLEANED_TRIPS,
    MART,
    QUARANTINE,
    RAW_TRIPS,
    REPORT_VIEWS,
    STAGED_TRIPS,
    TRAINING_TRIPS,
    TRIP_METRICS,
    ZONES,
    Partitions,
    Table,
    View,
    Warehouse,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionStats:
    """Row counts before and after filtering a source table."""

    source_rows: int
    kept_rows: int

    @property
    def removed_rows(self) -> int:
        return self.source_rows - self.kept_rows

    @property
    def kept_pct(self) -> float:
        return self._percentage(self.kept_rows)

    @property
    def removed_pct(self) -> float:
        return self._percentage(self.removed_rows)

    def __str__(self) -> str:
        return (
            f"kept {self.kept_rows} of {self.source_rows} rows ({self.kept_pct}%), "
            f"removed {self.removed_rows} ({self.removed_pct}%)"
        )

    def _percentage(self, rows: int) -> float:
        return float(round(Fraction(100 * rows, self.source_rows or 1), 2))


def rebuild_cleaned(warehouse: Warehouse) -> RetentionStats:
    """Overwrite the cleaned table, reusing the raw table's partitioning to avoid a shuffle."""
    cleaned = cleaning.clean(warehouse.read(RAW_TRIPS))
    return _replace_filtered(warehouse, CLEANED_TRIPS, RAW_TRIPS, cleaned)


def update_cleaned(warehouse: Warehouse) -> set[str | None]:
    """Like :func:`rebuild_cleaned`, but rewrite only changed partitions and return their names."""
    return _update_filtered_table(
        warehouse, CLEANED_TRIPS, RAW_TRIPS, cleaning.is_clean()
    )


def update_cleaned_with_actions(
    warehouse: Warehouse, known_files: Partitions
) -> DataFrame:
    """Update the cleaned table, log retention stats, and return it with a ``file_action`` column.

    Rewritten files are ``replaced`` if in ``known_files`` and ``added`` otherwise; unchanged files
    are ``kept``.
    """
    changed = update_cleaned(warehouse)
    _log_retention(warehouse, CLEANED_TRIPS, RAW_TRIPS)
    action = when(~source_file_in(changed), "kept").when(
        source_file_in(known_files), "replaced"
    )
    return warehouse.read(CLEANED_TRIPS).withColumn(
        "file_action", action.otherwise("added")
    )


def publish_cleaned_view(warehouse: Warehouse) -> None:
    """Publish the cleaned table as a view, for when it is read too rarely to materialize."""
    view = View(
        CLEANED_TRIPS.namespace, CLEANED_TRIPS.name, cleaning.cleaning_sql, (RAW_TRIPS,)
    )
    warehouse.publish(view)


def rebuild_quarantine(warehouse: Warehouse) -> None:
    """Overwrite the quarantine table with the trips rejected by the cleaning rules."""
    warehouse.replace(
        QUARANTINE, cleaning.get_rejected_trips(warehouse.read(RAW_TRIPS))
    )


def rebuild_training(warehouse: Warehouse, as_of: date | None = None) -> RetentionStats:
    """Rebuild the training table from the cleaned table. ``as_of`` defaults to today."""
    training_trips = cleaning.filter_training_trips(
        warehouse.read(CLEANED_TRIPS), as_of
    )
    # Spark cannot prune Parquet row groups on TIMESTAMP_NTZ, and any file may contain any month.
    # Scan two columns to find the files with recent trips, then read only those files in full.
    training_trips = training_trips.filter(
        source_file_in(list_source_files(training_trips))
    )
    return _replace_filtered(warehouse, TRAINING_TRIPS, CLEANED_TRIPS, training_trips)


def update_training(warehouse: Warehouse, as_of: date | None = None) -> set[str | None]:
    """Like :func:`rebuild_training`, but rewrite only changed partitions and return their names."""
    is_eligible = cleaning.is_training_eligible(as_of)
    return _update_filtered_table(warehouse, TRAINING_TRIPS, CLEANED_TRIPS, is_eligible)


def publish_staging(warehouse: Warehouse) -> None:
    """Publish the staging view over the raw table."""
    warehouse.publish(STAGED_TRIPS)


def rebuild_mart(warehouse: Warehouse) -> None:
    """Rebuild the mart from the published staging view and the stored zone lookup."""
    _replace_mart(
        warehouse,
        build_trips_summary(warehouse.read(STAGED_TRIPS), warehouse.read(ZONES)),
    )


def update_mart(warehouse: Warehouse) -> None:
    """Like :func:`rebuild_mart`, but use stored aggregates and merge in only new files."""
    incremental_mart = IncrementalMart(
        warehouse.spark, f"{warehouse.root}/{MART.namespace}/totals"
    )
    incremental_mart.sync(warehouse)
    _replace_mart(warehouse, incremental_mart.read())


def update_trip_metrics(warehouse: Warehouse) -> set[str | None]:
    """Recompute the quality gate's metrics for changed files and return those files' names."""

    def compute_metrics(trips: DataFrame) -> DataFrame:
        return quality.compute_trip_metrics(trips, "source_file").hint(
            "rebalance", "source_file"
        )

    rule = str(quality.get_metric_conditions())
    return _update_changed_partitions(
        warehouse, TRIP_METRICS, RAW_TRIPS, compute_metrics, rule
    )


def publish_reports(warehouse: Warehouse) -> None:
    """Publish the dashboard views over the cleaned table."""
    for view in REPORT_VIEWS:
        warehouse.publish(view)


def view_totals(warehouse: Warehouse) -> DataFrame:
    """Return row and trip counts for the staging view and each report view, read by name."""
    trip_counts = {STAGED_TRIPS: count("*")} | dict.fromkeys(
        REPORT_VIEWS, F.sum("total_trips")
    )
    totals = (
        warehouse.read(view).agg(
            lit(view.name).alias("view_name"),
            count("*").alias("row_count"),
            coalesce(trip_count, lit(0)).alias("total_trips"),
        )
        for view, trip_count in trip_counts.items()
    )
    return reduce(DataFrame.union, totals)


def _replace_mart(warehouse: Warehouse, mart: DataFrame) -> None:
    # Without the hint, every aggregation task would write a small file to every year partition.
    warehouse.replace(MART, mart.hint("rebalance", MART.partition_by))


def _replace_filtered(
    warehouse: Warehouse, target: Table, source: Table, filtered_df: DataFrame
) -> RetentionStats:
    warehouse.replace(target, filtered_df)
    return _log_retention(warehouse, target, source)


def _log_retention(
    warehouse: Warehouse, target: Table, source: Table
) -> RetentionStats:
    retention = RetentionStats(warehouse.count(source), warehouse.count(target))
    log.info("%s: %s", target.name, retention)
    return retention


def _update_filtered_table(
    warehouse: Warehouse, target: Table, source: Table, predicate: Column
) -> set[str | None]:
    return _update_changed_partitions(
        warehouse, target, source, lambda df: df.filter(predicate), str(predicate)
    )


def _update_changed_partitions(
    warehouse: Warehouse,
    target: Table,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
    rule: str,
) -> set[str | None]:
    """Rewrite partitions whose rule or version in either table differs from the lineage log."""

    def get_state() -> dict[str | None, list[str | None]]:
        inputs = warehouse.editions(source)
        outputs = warehouse.editions(target)
        return {
            name: [rule, inputs.get(name), outputs.get(name)]
            for name in inputs | outputs
        }

    lineage_log = ManifestLog(
        warehouse.spark, f"{warehouse.root}/lineage/{target.name}"
    )
    version, manifest = lineage_log.latest()
    previous_state = dict(manifest.get("files", []))
    changed = {
        name for name, state in get_state().items() if previous_state.get(name) != state
    }
    if changed:
        updated_df = transform(warehouse.read(source).filter(source_file_in(changed)))
        warehouse.replace(target, updated_df, only=changed)
        lineage_log.commit(version + 1, {"files": list(get_state().items())})
    log.info("%s: brought %d files up to date", target.name, len(changed))
    return changed
