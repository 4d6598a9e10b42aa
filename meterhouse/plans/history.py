"""Audit log of the weekly runs, with one row per file, check and relation in each run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterhouse.plans.gate import GateResult
from meterhouse.plans.load import LoadReport
from meterhouse.sources.datasets import create_local_df
from meterhouse.sources.warehouse import (
    CLEANED_TRIPS,
    RAW_TRIPS,
    RUN_HISTORY,
    TRAINING_TRIPS,
    Warehouse,
)

_SUMMARY_CHECK = "duplicate_zone_id"
_SUMMARY_COUNTS = {
    RAW_TRIPS.name: "raw_rows",
    CLEANED_TRIPS.name: "cleaned_rows",
    TRAINING_TRIPS.name: "training_rows",
}


def record_run(
    warehouse: Warehouse,
    started_at: datetime,
    load_report: LoadReport | None,
    gate_result: GateResult | None,
    row_counts: dict[str, int | None],
    error: BaseException | None,
) -> None:
    """Append a run with the next run number. Any error is recorded in the row of kind ``run``."""
    entries = [
        ("run", "refresh", None, None, error and f"{type(error).__name__}: {error}")
    ]
    for file in load_report.files if load_report else ():
        entries.append(
            ("file", file.source_file, file.status, file.rows_added, file.error)
        )
    for check in gate_result.checks if gate_result else ():
        entries.append(("check", check.name, None, check.violations, check.severity))
    entries += [
        ("count", name, None, count, None) for name, count in row_counts.items()
    ]
    run_columns = {
        "run_no": lit(max(map(int, warehouse.partitions(RUN_HISTORY)), default=0) + 1),
        "started_at": lit(started_at),
        "run_status": lit("failed" if error else "succeeded"),
    }
    schema = "kind string, item string, outcome string, amount bigint, message string"
    run_df = create_local_df(warehouse.spark, entries, schema).withColumns(run_columns)
    warehouse.write_partitions(RUN_HISTORY, run_df.coalesce(1))


def summarize_runs(warehouse: Warehouse) -> DataFrame:
    """Return each run's file outcomes, duplicate zone count and raw/cleaned/training row counts."""
    kind, item = col("kind"), col("item")
    is_summary_row = (
        (kind == "file")
        | (kind == "check") & (item == _SUMMARY_CHECK)
        | (kind == "count") & item.isin(*_SUMMARY_COUNTS)
    )
    return (
        warehouse.read(RUN_HISTORY)
        .filter(is_summary_row)
        .replace(_SUMMARY_COUNTS, subset="item")
        .select("run_no", "run_status", "kind", "item", "outcome", "amount")
    )
