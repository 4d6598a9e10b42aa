"""Raw table ingestion: historical backfills, newly landed files and forced reloads.

Each file is one partition of the raw table, and counts as loaded only once its write is committed
to the table's manifest. Loads are therefore atomic per file and safe to retry after an
interruption.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from meterhouse.functions.money import exact_sum, rounded
from meterhouse.functions.predicates import null_safe_join
from meterhouse.operators.inventory import source_file_in
from meterhouse.sources import landing
from meterhouse.sources.datasets import create_local_df
from meterhouse.sources.landing import LandedFile
from meterhouse.sources.partitioned import repartition_for_write
from meterhouse.sources.storage import FileEntry, materialize
from meterhouse.sources.warehouse import RAW_TRIPS, Warehouse

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "source_file string, status string, rows_added bigint, rows_in_table bigint, error string"


@dataclass(frozen=True)
class FileOutcome:
    """The load result for one file: ``loaded``, ``skipped``, ``empty`` or ``failed``."""

    source_file: str
    status: str
    rows_added: int
    rows_in_table: int
    error: str | None = None


@dataclass(frozen=True)
class LoadReport:
    """Per-file outcomes and the raw table's row count after a load."""

    files: list[FileOutcome]
    table_rows: int

    @property
    def failed(self) -> list[FileOutcome]:
        """The files that failed to load. They stay pending and are retried on the next load."""
        return [file for file in self.files if file.status == "failed"]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per file."""
        return create_local_df(spark, map(astuple, self.files), OUTCOME_SCHEMA)


def import_history(warehouse: Warehouse, history: DataFrame) -> None:
    """Initialize the warehouse and backfill trips from source files that are not yet loaded."""
    warehouse.setup()
    missing_trips = history.filter(~source_file_in(warehouse.partitions(RAW_TRIPS)))
    if not missing_trips.isEmpty():
        warehouse.write_partitions(
            RAW_TRIPS, repartition_for_write(missing_trips, "source_file")
        )


def load_new_files(warehouse: Warehouse, landing_dir: str) -> LoadReport:
    """Load landed files whose names are not in the raw table, continuing past files that fail."""
    files = landing.list_trip_files(warehouse.spark, landing_dir)
    return build_load_report(warehouse, load_files(warehouse, files))


def reload_files(
    warehouse: Warehouse, landing_dir: str, names: Collection[str]
) -> LoadReport:
    """Overwrite the raw partitions of the named files with their current contents.

    If a file cannot be read, its existing rows are preserved.
    """
    landed_files = landing.list_trip_files(warehouse.spark, landing_dir)
    files = [file for file in landed_files if file.name in names]
    if missing_names := set(names) - {file.name for file in files}:
        raise FileNotFoundError(
            f"Not in {landing_dir}: {', '.join(sorted(missing_names))}"
        )
    return build_load_report(warehouse, load_files(warehouse, files, force=True))


def find_republished_files(warehouse: Warehouse, landing_dir: str) -> set[str]:
    """Return the landed file names that are already loaded, which a normal load skips."""
    landed_names = {
        file.name for file in landing.list_trip_files(warehouse.spark, landing_dir)
    }
    return landed_names & warehouse.partitions(RAW_TRIPS)


def reload_and_compare(
    warehouse: Warehouse, landing_dir: str, names: Collection[str]
) -> DataFrame:
    """Reload the named files and return every file's old and new row count and new total amount."""
    counts = (
        warehouse.read(RAW_TRIPS)
        .groupBy("source_file")
        .agg(F.count("*").alias("rows_before"))
    )
    before = materialize(counts, "rows-before")
    failed = {
        file.source_file for file in reload_files(warehouse, landing_dir, names).failed
    }
    after = (
        warehouse.read(RAW_TRIPS)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows_after"),
            rounded(exact_sum("total_amount")).alias("total_after"),
        )
    )
    is_reloaded = coalesce(
        col("source_file").isin(list(set(names) - failed)), lit(False)
    )
    return null_safe_join(after, before, ["source_file"], "left").select(
        "source_file",
        is_reloaded.alias("reloaded"),
        coalesce("rows_before", lit(0)).alias("rows_before"),
        "rows_after",
        "total_after",
    )


def load_files(
    warehouse: Warehouse, files: Sequence[FileEntry], force: bool = False
) -> list[FileOutcome]:
    """Load the given files, skipping file names that are already loaded unless ``force`` is set."""
    skipped = set() if force else warehouse.partitions(RAW_TRIPS)
    pending = landing.inspect_files(
        warehouse.spark, (f for f in files if f.name not in skipped)
    )
    errors = {file.name: file.problem for file in pending if file.problem}
    errors |= _write(warehouse, [file for file in pending if not file.problem])
    row_counts = _collect_file_row_counts(warehouse, [file.name for file in files])

    outcomes = []
    for name in (file.name for file in files):
        count = row_counts.get(name, 0)
        if name in skipped:
            outcomes.append(FileOutcome(name, "skipped", 0, count))
        elif name in errors:
            log.warning("Could not load %s: %s", name, errors[name])
            outcomes.append(FileOutcome(name, "failed", 0, count, errors[name]))
        else:
            outcomes.append(
                FileOutcome(name, "loaded" if count else "empty", count, count)
            )
    return outcomes


def build_load_report(warehouse: Warehouse, outcomes: list[FileOutcome]) -> LoadReport:
    """Build a report with the raw table's row count after a load, and log the totals."""
    report = LoadReport(outcomes, warehouse.count(RAW_TRIPS))
    rows_added = sum(outcome.rows_added for outcome in outcomes)
    log.info(
        "Loaded %d rows; the raw table now holds %d", rows_added, report.table_rows
    )
    return report


def _write(warehouse: Warehouse, files: Sequence[LandedFile]) -> dict[str, str]:
    """Write all files in one job and return any read or conversion errors by file name.

    Corruption in a file with a valid footer only surfaces at read time, so a failing batch is
    bisected to isolate the bad files. Errors unrelated to the input, such as a full disk, are
    re-raised.
    """
    if not files:
        return {}
    try:
        trips = landing.scan_files(warehouse.spark, files)
        warehouse.replace(RAW_TRIPS, trips, only={file.name for file in files})
    except landing.SPARK_ERRORS as error:
        if not landing.is_input_error(error):
            raise
        if len(files) == 1:
            return {files[0].name: landing.describe_error(error)}
        mid = len(files) // 2
        return _write(warehouse, files[:mid]) | _write(warehouse, files[mid:])
    return {}


def _collect_file_row_counts(warehouse: Warehouse, names: list[str]) -> dict[str, int]:
    trips = warehouse.read(RAW_TRIPS).filter(col("source_file").isin(names))
    return dict(trips.groupBy("source_file").count().collect()) if names else {}
