"""Merge new trips into stored aggregates, rewriting only the affected monthly partitions."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.types import LongType

from meterhouse.operators.cleaning import stage_trips
from meterhouse.operators.inventory import list_source_files, source_file_in
from meterhouse.operators.mart import (
    MART_KEYS,
    MART_TOTALS_SCHEMA,
    finalize_mart,
    build_mart_facts,
    aggregate_mart_totals,
)
from meterhouse.schema import struct_of
from meterhouse.sources.versioned import VersionedTable
from meterhouse.sources.warehouse import RAW_TRIPS, ZONES, Warehouse


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def upsert_totals(
    table: VersionedTable,
    totals: DataFrame,
    keys: Sequence[str],
    progress: Any,
    **aggs: Column
) -> None:
    """Upsert ``totals`` by ``keys``. Measures are summed unless overridden in ``aggs``."""
    if not table.months:
        table.commit(totals, progress)
        return
    measures = [name for name in table.schema.names if name not in keys]
    with cached(totals):
        affected_months = table.months_touched(totals)
        merged = (
            totals.unionByName(table.read(affected_months))
            .groupBy(*keys)
            .agg(*(aggs.get(name, F.sum(name)).alias(name) for name in measures))
        )
        table.commit(merged, progress, replacing=affected_months)


class IncrementalMart:
    """A stored mart that merges whole files incrementally, with the same result as a full rebuild.

    Each merge records the files processed so far and a hash of the zone lookup used for them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = struct_of(
            MART_TOTALS_SCHEMA, inserted_in=LongType(), updated_in=LongType()
        )
        self._table = VersionedTable(spark, path, schema, time="trip_date")

    @property
    def version(self) -> int:
        """The number of merges committed to the mart."""
        return self._table.version

    def merge(self, trips: DataFrame, zones: DataFrame) -> list[str | None]:
        """Merge the raw ``trips`` from unprocessed files and return those files' names."""
        lookup_hash = _hash_zone_lookup(zones)
        merged = self._files_under(lookup_hash)
        if merged is None:
            raise ValueError(
                "The mart was built with another zone lookup; sync it instead"
            )
        names = list_source_files(trips.filter(~source_file_in(merged)))
        if names:
            totals = self._totals(trips.filter(source_file_in(names)), zones)
            self._add(
                totals,
                _build_progress_metadata(merged | dict.fromkeys(names), lookup_hash),
            )
        return names

    def sync(self, warehouse: Warehouse) -> None:
        """Sync the mart with the raw table, reading only new files.

        Falls back to a full rebuild if a merged file was reloaded or the lookup has changed.
        """
        trips = warehouse.read(RAW_TRIPS)
        zones = warehouse.read(ZONES)
        versions = warehouse.editions(RAW_TRIPS)
        lookup_hash = _hash_zone_lookup(zones)
        merged = self._files_under(lookup_hash)
        progress = _build_progress_metadata(versions, lookup_hash)
        if merged is None or not merged.items() <= versions.items():
            self._table.commit(
                self._totals(trips, zones), progress, replacing=self._table.months
            )
        elif merged != versions:
            self._add(
                self._totals(trips.filter(~source_file_in(merged)), zones), progress
            )

    def read(self) -> DataFrame:
        """Return the finalized mart."""
        return finalize_mart(self._table.read())

    def changes_since(self, version: int) -> DataFrame:
        """Return the mart with each row's ``merge_action`` relative to ``version``."""
        action = (
            when(col("inserted_in") > version, "inserted")
            .when(col("updated_in") > version, "updated")
            .otherwise("unchanged")
        )
        return finalize_mart(
            self._table.read().withColumn("merge_action", action), "merge_action"
        )

    def _files_under(self, lookup_hash: str) -> dict[str | None, str | None] | None:
        """Return the merged files and their versions, or ``None`` if the lookup hash differs."""
        progress = self._table.progress or _build_progress_metadata({}, lookup_hash)
        return dict(progress["files"]) if progress["lookup"] == lookup_hash else None

    def _totals(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        next_version = lit(self.version + 1).cast("long")
        totals = aggregate_mart_totals(build_mart_facts(stage_trips(trips), zones))
        return totals.withColumns(
            {"inserted_in": next_version, "updated_in": next_version}
        )

    def _add(self, totals: DataFrame, progress: dict[str, Any]) -> None:
        version_aggs = {
            "inserted_in": F.min("inserted_in"),
            "updated_in": F.max("updated_in"),
        }
        upsert_totals(self._table, totals, MART_KEYS, progress, **version_aggs)


def _build_progress_metadata(
    versions: Mapping[str | None, str | None], lookup_hash: str
) -> dict[str, Any]:
    return {"files": list(versions.items()), "lookup": lookup_hash}


def _hash_zone_lookup(zones: DataFrame) -> str:
    """Return an order-independent hash of the zone lookup's rows."""
    row_hash = xxhash64("locationid", "borough").cast("decimal(20, 0)")
    return str(zones.agg(F.sum(row_hash)).first()[0])
