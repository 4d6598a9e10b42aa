"""Queries that build individual warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.operators.quality import describe_columns
from meterhouse.operators.zones import with_pickup_borough, with_route_boroughs
from meterhouse.plans import rebuild, zone_lookup
from meterhouse.plans.gate import check_warehouse
from meterhouse.plans.load import import_history
from meterhouse.plans.merge import IncrementalMart
from meterhouse.queries.snapshot import (
    AS_OF,
    clean_trips,
    read_landed_trips,
    create_scratch_warehouse,
    read_pending_trips,
)
from meterhouse.schema import FILE_SUFFIX
from meterhouse.sources.datasets import read_table, read_trips, read_zones
from meterhouse.sources.storage import materialize, scratch_path
from meterhouse.sources.warehouse import (
    CLEANED_TRIPS,
    MART,
    QUARANTINE,
    RAW_TRIPS,
    STAGED_TRIPS,
    TRAINING_TRIPS,
    ZONES,
    Warehouse,
)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the trip history into a new warehouse twice, then describe the raw table."""
    warehouse = Warehouse.scratch(spark)
    history = read_trips(spark, data_dir)
    import_history(warehouse, history)
    import_history(warehouse, history)
    return describe_columns(warehouse.read(RAW_TRIPS))


def cleaned_trips_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned table from the trips that pass the quality rules."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rebuild.rebuild_cleaned(warehouse)
    return warehouse.read(CLEANED_TRIPS)


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the quarantine table of rejected trips and the quality rules they violate."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rebuild.rebuild_quarantine(warehouse)
    return warehouse.read(QUARANTINE)


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: clean trips with renamed columns and integer passenger counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rebuild.publish_staging(warehouse)
    return warehouse.read(STAGED_TRIPS)


def dashboard_views_reopened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the seven views of a reopened warehouse, before and after a new load."""
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, read_trips(spark, data_dir))
    warehouse.replace(ZONES, read_zones(spark, data_dir))
    rebuild.rebuild_cleaned(warehouse)
    rebuild.publish_staging(warehouse)
    rebuild.publish_reports(warehouse)

    def snapshot_view_totals(reading_no: int) -> DataFrame:
        totals = rebuild.view_totals(warehouse.reopened())
        return materialize(
            totals.selectExpr(f"{reading_no}L AS reading_no", "*"), "view-totals"
        )

    initial_totals = snapshot_view_totals(1)
    reopened_warehouse = warehouse.reopened()
    import_history(reopened_warehouse, read_pending_trips(spark, data_dir))
    rebuild.rebuild_cleaned(reopened_warehouse)
    return initial_totals.union(snapshot_view_totals(2))


def mart_trips_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of trips and revenue per hour, borough pair and payment type."""
    return _create_warehouse_with_mart(spark, data_dir).read(MART)


def mart_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newly landed files into a stored mart and flag the changed rows."""
    mart = IncrementalMart(spark, scratch_path(spark, "mart"))
    zones = read_zones(spark, data_dir)
    mart.merge(read_trips(spark, data_dir), zones)
    base_version = mart.version
    landed = read_landed_trips(spark, data_dir, "landed_old", "landed_new")
    mart.merge(landed.filter(col("source_file").endswith(FILE_SUFFIX)), zones)
    return mart.changes_since(base_version)


def quality_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Build the mart and run the quality checks. Failures are logged, and raise if ``enforce``."""
    gate = check_warehouse(_create_warehouse_with_mart(spark, data_dir))
    if enforce:
        gate.enforce()
    return gate.to_frame(spark)


def ml_dataset_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild the training table from recent clean trips paid by card or cash."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rebuild.publish_cleaned_view(warehouse)
    rebuild.rebuild_training(warehouse, as_of)
    return warehouse.read(TRAINING_TRIPS)


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup from CSV and return the load status of each line."""
    lines = read_table(spark, data_dir, "zone_csv")
    return zone_lookup.load_lookup_lines(Warehouse.scratch(spark), lines)


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert borough corrections and new zones into a stored copy of the zone lookup."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(ZONES, read_zones(spark, data_dir))
    return zone_lookup.upsert_revisions(
        warehouse, read_table(spark, data_dir, "zone_revisions")
    )


def pickup_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean trip with its pickup borough."""
    return with_pickup_borough(
        clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def route_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean trip with its pickup and dropoff boroughs."""
    return with_route_boroughs(
        clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def _create_warehouse_with_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    rebuild.publish_staging(warehouse)
    rebuild.rebuild_mart(warehouse)
    return warehouse
