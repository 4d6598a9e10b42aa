"""Maintain the warehouse's zone lookup by loading CSV files and applying revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from meterhouse.operators.zones import apply_revisions, parse_lookup_lines
from meterhouse.sources.storage import materialize
from meterhouse.sources.warehouse import ZONE_REJECTS, ZONES, Warehouse


def load_lookup_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the lookup with the valid CSV lines and quarantine the rejected ones.

    ``lines`` must have ``line_no`` and ``line_text``. Returns the parse result for each data line.
    """
    parsed = parse_lookup_lines(lines)
    warehouse.replace(ZONE_REJECTS, parsed.filter(isnotnull("reject_reason")))
    warehouse.replace(ZONES, parsed.filter(isnull("reject_reason")))
    return parsed.select("line_no", "locationid", "borough", "reject_reason")


def upsert_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Upsert corrections and new zones into the lookup and return each zone's merge result."""
    merged = materialize(apply_revisions(warehouse.read(ZONES), revisions), "zones")
    warehouse.replace(ZONES, merged)
    return merged
