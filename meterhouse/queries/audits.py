"""Audit queries for the source files, raw trips and zone lookup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from meterhouse.operators import audits, cleaning, inventory, zones
from meterhouse.operators.quality import count_subsets
from meterhouse.queries.snapshot import AS_OF, clean_trips, read_landed_trips
from meterhouse.sources.datasets import read_table, read_trips, read_zones
from meterhouse.sources.warehouse import (
    CLEANED_TRIPS,
    QUARANTINE,
    RAW_TRIPS,
    TRAINING_TRIPS,
)


def missing_months(
    spark: SparkSession,
    data_dir: str,
    first_year: int = inventory.FIRST_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """List the monthly files that have not landed and still need to be downloaded."""
    objects = read_table(spark, data_dir, "landing_objects")
    return inventory.find_missing_files(objects, first_year, as_of)


def loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table by source file."""
    return inventory.count_rows_by_file(read_trips(spark, data_dir))


def pending_and_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files as pending, loaded, or loaded but no longer in the object store."""
    objects = read_table(spark, data_dir, "landing_objects")
    return inventory.get_file_states(objects, read_trips(spark, data_dir))


def table_row_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return row counts for the raw, cleaned, quarantine and training tables."""
    is_valid = coalesce(cleaning.is_clean(), lit(False))
    table_filters = {
        RAW_TRIPS.name: lit(True),
        CLEANED_TRIPS.name: is_valid,
        QUARANTINE.name: ~is_valid,
        TRAINING_TRIPS.name: is_valid & cleaning.is_training_eligible(as_of),
    }
    return count_subsets(read_trips(spark, data_dir), table_filters)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips removed by the quality rules."""
    return cleaning.audit_cleaning(read_trips(spark, data_dir))


def ml_retention_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of clean trips retained in the training table."""
    return cleaning.audit_training_retention(clean_trips(spark, data_dir), as_of)


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pickup months that each monthly file actually contains."""
    return audits.audit_pickup_months(read_trips(spark, data_dir))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within and across source files."""
    return audits.find_duplicates(read_trips(spark, data_dir))


def republished_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between republished files and their already loaded versions."""
    landed = read_landed_trips(spark, data_dir, "landed_old", "landed_new")
    return audits.diff_republished_files(read_trips(spark, data_dir), landed)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each month's reported revenue was later refunded."""
    return audits.match_refunds(read_trips(spark, data_dir))


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals against the sum of their fare components, per vendor and month."""
    return audits.reconcile_totals(clean_trips(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and min/max for each numeric column in each loaded file."""
    return audits.profile_columns(read_trips(spark, data_dir))


def vendor_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a vendor reported no trips."""
    return audits.find_coverage_gaps(read_trips(spark, data_dir))


def unmatched_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone IDs that resolve to a null borough in the reports."""
    return zones.find_unmatched_zones(
        clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def borough_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how borough totals change under a point-in-time zone lookup as of each pickup."""
    lookup = read_zones(spark, data_dir)
    revisions = read_table(spark, data_dir, "zone_revisions")
    return zones.restate_boroughs(clean_trips(spark, data_dir), lookup, revisions)
