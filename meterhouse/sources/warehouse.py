"""The warehouse: six catalog namespaces of Parquet tables and views under one root folder.

Every write goes to a new folder and becomes visible only once a manifest lists its partitions, so
table writes are atomic on any file system. The manifests are the source of truth: a session with a
missing or stale catalog entry for a table or view syncs it on first use. A single writer is
assumed; a concurrent writer fails at commit time.
"""

import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructType

from meterhouse.operators.cleaning import staging_sql
from meterhouse.operators.reports import REPORTS, report_sql
from meterhouse.schema import (
    MART_SCHEMA,
    RAW_SCHEMA,
    RUN_HISTORY_SCHEMA,
    ZONE_SCHEMA,
    struct_of,
)
from meterhouse.sources import storage
from meterhouse.sources.partitioned import write_partitioned
from meterhouse.sources.versioned import ManifestLog

NAMESPACES = ("raw", "transformed", "dashboard", "staging", "marts", "ml")

Partitions = Collection[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_PROPERTY = "meterhouse.version"
_PARTITIONS_PER_STATEMENT = 500

# Spark stores an empty partition value as null, so use a sentinel that cannot be a file name.
_EMPTY_PARTITION_VALUE = "/"

# Constant partition column for tables that are otherwise unpartitioned.
_DUMMY_PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class Table:
    """A Parquet table in one of the namespaces."""

    namespace: str
    name: str
    schema: StructType
    partition_by: str = _DUMMY_PARTITION_COLUMN

    @property
    def partition_ddl(self) -> str:
        """The partition column DDL for a ``PARTITIONED BY`` clause."""
        return (
            f"{_DUMMY_PARTITION_COLUMN} INT"
            if self.partition_by == _DUMMY_PARTITION_COLUMN
            else self.partition_by
        )


@dataclass(frozen=True)
class View:
    """A SQL view in one of the namespaces. ``query`` takes the catalog names of ``tables``."""

    namespace: str
    name: str
    query: Callable[..., str]
    tables: tuple[Table, ...]


RAW_TRIPS = Table("raw", "trips", RAW_SCHEMA, "source_file")
ZONES = Table("raw", "taxi_zone", ZONE_SCHEMA)
ZONE_REJECTS = Table(
    "raw",
    "taxi_zone_rejects",
    struct_of(line_no=LongType(), line_text=StringType(), reject_reason=StringType()),
)
RUN_HISTORY = Table("raw", "run_history", RUN_HISTORY_SCHEMA, "run_no")
CLEANED_TRIPS = Table("transformed", "cleaned_and_filtered", RAW_SCHEMA, "source_file")
QUARANTINE = Table(
    "transformed", "rejected_trips", struct_of(RAW_SCHEMA, reasons=StringType())
)
TRIP_METRICS = Table(
    "staging",
    "trip_tallies",
    struct_of(
        tally=StringType(), zone=LongType(), n=LongType(), source_file=StringType()
    ),
    "source_file",
)
MART = Table("marts", "mart_trips_summary", MART_SCHEMA, "year")
TRAINING_TRIPS = Table("ml", "trips_ml_data", RAW_SCHEMA, "source_file")

STAGED_TRIPS = View("staging", "stg_trips", staging_sql, (RAW_TRIPS,))
REPORT_VIEWS = tuple(
    View("dashboard", name, partial(report_sql, name), (CLEANED_TRIPS, ZONES))
    for name in REPORTS
)


@dataclass(frozen=True)
class _TableState:
    """A committed snapshot: the last full write's ``base`` folder and each partition's folder."""

    version: int
    base: str
    partitions: dict[str | None, str]


class Warehouse:
    """Tables under ``root``, in the catalog namespaces ``<prefix>_raw`` to ``<prefix>_ml``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "taxi"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", prefix):
            raise ValueError(
                f"A namespace prefix must be a lower-case identifier, not {prefix!r}"
            )
        self.spark = spark
        self.root = storage.qualify_path(spark, str(root))
        self.prefix = prefix
        self._known_namespaces: set[str] = set()
        self._served: dict[str, _TableState] = {}
        self._counted: dict[tuple[str, frozenset[str]], int] = {}
        self._catalog_lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse in scratch space for a trial run."""
        return cls(spark, storage.scratch_path(spark, "warehouse")).reopened()

    def reopened(self) -> "Warehouse":
        """Reopen the same root folder under fresh namespaces, simulating a new application."""
        return Warehouse(self.spark, self.root, f"trial_{uuid.uuid4().hex[:12]}")

    def setup(self) -> None:
        """Create the namespaces and the raw table if they do not already exist."""
        for namespace in NAMESPACES:
            self._create_namespace(namespace)
        self.attach(RAW_TRIPS)

    def name(self, relation: Table | View) -> str:
        """Return the relation's qualified catalog name."""
        return f"{self.prefix}_{relation.namespace}.{relation.name}"

    def attach(self, table: Table) -> str:
        """Sync the table's catalog entry with its latest commit, and return its name."""
        name = self.name(table)
        with self._catalog_lock:
            self._create_namespace(table.namespace)
            state = self._committed(table)
            cached_state = self._served.pop(name, None)
            if cached_state and cached_state.base == state.base:
                self._update_entry(table, cached_state, state)
            elif self._catalog_version(name) != state.version:
                self._replace_entry(table, state)
            self._served[name] = state
        return name

    def mount(self, table: Table, path: str) -> None:
        """Register external Parquet files as a table for reading, without copying them."""
        self._create_namespace(table.namespace)
        self._create_table(self.name(table), table, path)

    def read(self, relation: Table | View) -> DataFrame:
        """Read a table or view through the catalog.

        A table that was never written is empty. A view missing from the catalog is created first.
        """
        if isinstance(relation, View):
            for table in relation.tables:
                self.attach(table)
            if not self.spark.catalog.tableExists(self.name(relation)):
                self.publish(relation)
            return self.spark.table(self.name(relation))
        df = self.spark.table(self.attach(relation)).selectExpr(*relation.schema.names)
        if "" in self.partitions(relation):
            return df.replace(_EMPTY_PARTITION_VALUE, "", relation.partition_by)
        return df

    def count(self, table: Table) -> int:
        """Return the table's row count, which is cached until a partition changes."""
        partition_versions = frozenset(self.editions(table).values())
        if not partition_versions:
            # A mounted table has no manifest to signal changes, so its count cannot be cached.
            return self.read(table).count()
        cache_key = (self.name(table), partition_versions)
        if cache_key not in self._counted:
            self._counted[cache_key] = self.read(table).count()
        return self._counted[cache_key]

    def publish(self, view: View) -> None:
        """Create or replace the view."""
        query = view.query(*map(self.attach, view.tables))
        self._create_namespace(view.namespace)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def partitions(self, table: Table) -> set[str | None]:
        """Return the table's committed partition values as strings, without scanning data."""
        return set(self.editions(table))

    def editions(self, table: Table) -> dict[str | None, str]:
        """Return a version token per partition that changes whenever the partition is written."""
        return self._committed(table).partitions

    def replace(
        self, table: Table, df: DataFrame, only: Partitions | None = None
    ) -> None:
        """Atomically overwrite the whole table, or ``only`` some partitions, with ``df``."""
        state = self._committed(table)
        folder = f"data/{state.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        retained = (
            {}
            if only is None
            else {v: f for v, f in state.partitions.items() if v not in only}
        )
        partitions = retained | self._write(table, df, folder)
        manifest = {
            "base": state.base if retained else folder,
            "partitions": list(partitions.items()),
        }
        self._log(table).commit(state.version + 1, manifest)
        self.attach(table)

    def write_partitions(self, table: Table, df: DataFrame) -> None:
        """Add or overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.replace(table, df, only=())

    def unused_folders(self, table: Table) -> list[str]:
        """List folders from superseded or aborted writes, which a retention job may delete."""
        state = self._committed(table)
        return self._log(table).unused_folders(state.version, state.partitions.values())

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.namespace}/{table.name}"

    def _log(self, table: Table) -> ManifestLog:
        return ManifestLog(self.spark, f"{self._folder(table)}/manifests")

    def _committed(self, table: Table) -> _TableState:
        log = self._log(table)
        cached_state = self._served.get(self.name(table))
        if cached_state and not log.has(cached_state.version + 1):
            return cached_state
        version, manifest = log.latest()
        return _TableState(
            version, manifest.get("base", "empty"), dict(manifest.get("partitions", []))
        )

    def _write(self, table: Table, df: DataFrame, folder: str) -> dict[str | None, str]:
        df = df.to(table.schema)
        path = f"{self._folder(table)}/{folder}"
        if table.partition_by == "source_file":
            df = df.replace("", _EMPTY_PARTITION_VALUE, "source_file")
        if table.partition_by == _DUMMY_PARTITION_COLUMN:
            df = df.withColumn(_DUMMY_PARTITION_COLUMN, lit(1))
        write_partitioned(df, table.partition_by, path)
        return {
            _parse_partition_value(entry.name): f"{folder}/{entry.name}"
            for entry in storage.list_folder(self.spark, path)
            if entry.name.startswith(f"{table.partition_by}=")
        }

    def _create_namespace(self, namespace: str) -> None:
        if namespace in self._known_namespaces:
            return
        name = f"{self.prefix}_{namespace}"
        folder = f"{self.root}/{namespace}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION ?", args=[folder]
        )
        location = unquote(self.spark.catalog.getDatabase(name).locationUri)
        if storage.qualify_path(self.spark, location) != folder:
            raise ValueError(
                f"Namespace {name} belongs to {location}; choose another prefix"
            )
        self._known_namespaces.add(namespace)

    def _create_table(
        self, name: str, table: Table, path: str, clauses: str = ""
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) "
            f"USING parquet {clauses} LOCATION ?",
            args=[storage.qualify_path(self.spark, path)],
        )

    def _catalog_version(self, name: str) -> int | None:
        if not self.spark.catalog.tableExists(name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        return int(properties.get(_VERSION_PROPERTY, 0))

    def _replace_entry(self, table: Table, state: _TableState) -> None:
        """Rebuild the catalog entry under a temporary name so queries never see it incomplete."""
        name = self.name(table)
        base_path = f"{self._folder(table)}/{state.base}"
        temp_name = f"{name}_{uuid.uuid4().hex[:8]}"
        storage.create_folder(self.spark, base_path)
        clauses = f"PARTITIONED BY ({table.partition_ddl}) {_version_clause(state)}"
        self._create_table(temp_name, table, base_path, clauses)
        self._add_partitions(temp_name, table, state.partitions.items())
        self._record_size(temp_name, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"ALTER TABLE {temp_name} RENAME TO {name}")

    def _update_entry(
        self, table: Table, cached_state: _TableState, state: _TableState
    ) -> None:
        if cached_state == state:
            return
        name = self.name(table)
        for value, _ in cached_state.partitions.items() - state.partitions.items():
            if value in state.partitions:
                location = self._location(table, state.partitions[value])
                self.spark.sql(
                    f"ALTER TABLE {name} {_partition_clause(table, value)} SET {location}"
                )
            else:
                self.spark.sql(
                    f"ALTER TABLE {name} DROP IF EXISTS {_partition_clause(table, value)}"
                )
        added = state.partitions.keys() - cached_state.partitions.keys()
        self._add_partitions(
            name, table, ((value, state.partitions[value]) for value in added)
        )
        self._record_size(name, table)
        self.spark.sql(f"ALTER TABLE {name} SET {_version_clause(state)}")
        self.spark.catalog.refreshTable(name)

    def _record_size(self, name: str, table: Table) -> None:
        """Compute size statistics for a single-partition table by listing its folder.

        Spark assumes a partitioned table without statistics is huge, and would shuffle every trip
        by zone to join even the smallest lookup table.
        """
        if table.partition_by == _DUMMY_PARTITION_COLUMN:
            self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")

    def _add_partitions(
        self, name: str, table: Table, partitions: Iterable[tuple]
    ) -> None:
        specs = [
            f"{_partition_clause(table, v)} {self._location(table, f)}"
            for v, f in partitions
        ]
        for offset in range(0, len(specs), _PARTITIONS_PER_STATEMENT):
            batch = " ".join(specs[offset : offset + _PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {batch}")

    def _location(self, table: Table, folder: str) -> str:
        return f"LOCATION {_sql_string_literal(f'{self._folder(table)}/{folder}')}"


def _version_clause(state: _TableState) -> str:
    return f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{state.version}')"


def _partition_clause(table: Table, value: str | None) -> str:
    literal = (
        "NULL"
        if value is None
        else _sql_string_literal(value or _EMPTY_PARTITION_VALUE)
    )
    return f"PARTITION ({table.partition_by} = {literal})"


def _sql_string_literal(text: str) -> str:
    """Quote a SQL string. Parameter markers bind out of order in PARTITION ... LOCATION lists."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def _parse_partition_value(folder_name: str) -> str | None:
    """Parse the partition value from a ``column=value`` folder name."""
    value = unquote(folder_name.partition("=")[2])
    return {_NULL_PARTITION: None, _EMPTY_PARTITION_VALUE: ""}.get(value, value)
