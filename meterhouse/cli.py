"""Run warehouse jobs from a shell or a scheduler. Exits with status 1 if a job fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from meterhouse.ml import explain, fare_model, validation
from meterhouse.ml.store import FARE_MODEL, TUNED_FARE_MODEL, ModelStore
from meterhouse.operators.inventory import FIRST_YEAR, find_missing_files
from meterhouse.plans import load, rebuild, zone_lookup
from meterhouse.plans.gate import GateFailed, check_warehouse
from meterhouse.plans.refresh import RELATIONS, RefreshFailed, refresh
from meterhouse.plans.training import train_and_store
from meterhouse.queries import analytics, audits, dashboard, models, streams, tables
from meterhouse.sources import landing
from meterhouse.sources.datasets import create_local_df, stream_parquet
from meterhouse.sources.warehouse import (
    QUARANTINE,
    RUN_HISTORY,
    TRAINING_TRIPS,
    ZONES,
    Warehouse,
)
from meterhouse.sources.zone_files import read_lines, read_zone_lookup
from meterhouse.streaming.appending import AppendedTrips
from meterhouse.streaming.file_load import ingest_new_files
from meterhouse.streaming.job import TableJob
from meterhouse.streaming.matching import DistinctTrips, RefundAlerts
from meterhouse.streaming.routing import CleanAndQuarantine, FareScoring
from meterhouse.streaming.spells import BusySpells
from meterhouse.streaming.surges import SurgeAlerts
from meterhouse.streaming.totals import DailyRevenue, MartUpsert, ZoneDemandWindows

log = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (analytics, audits, dashboard, models, streams, tables)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

JobHandler = Callable[[Warehouse, argparse.Namespace], DataFrame | None]

_STREAMING_JOBS = {
    "append": AppendedTrips,
    "clean": CleanAndQuarantine,
    "distinct": DistinctTrips,
    "mart": MartUpsert,
    "refunds": RefundAlerts,
    "revenue": DailyRevenue,
    "scoring": FareScoring,
    "spells": BusySpells,
    "surges": SurgeAlerts,
    "windows": ZoneDemandWindows,
}

_ARGUMENTS = {
    "job": {"choices": list(_STREAMING_JOBS)},
    "landing": {"help": "folder of monthly trip files"},
    "names": {"nargs": "+", "help": "base names of files in the landing folder"},
    "path": {"help": "file or folder to read"},
    "relation": {"choices": [relation.name for relation in RELATIONS]},
    "--history": {
        "help": "Parquet trips in the raw schema, to start the raw table with"
    },
    "--checkpoint": {
        "help": "follow the folder as a stream, with its progress kept here"
    },
    "--zones": {
        "help": "zone lookup to store first: a CSV file, a Parquet path or a table"
    },
    "--incremental": {
        "action": "store_true",
        "help": "work only on the files that changed",
    },
    "--trips": {"help": "Parquet rows to score (default: the training table)"},
    "--model": {"choices": [FARE_MODEL, TUNED_FARE_MODEL], "default": FARE_MODEL},
    "--compact": {
        "action": "store_true",
        "help": "merge the small files of the job's tables",
    },
    "--as-of": {"type": date.fromisoformat, "help": "YYYY-MM-DD (default: today)"},
    "--first-year": {
        "type": int,
        "default": FIRST_YEAR,
        "help": "first year that is expected",
    },
}


def _setup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the namespaces and the raw table if they do not exist."""
    warehouse.setup()
    if args.history:
        load.import_history(warehouse, warehouse.spark.read.parquet(args.history))


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load new files and rebuild all tables and views, subject to the quality gate."""
    zones_df = read_zone_lookup(warehouse.spark, args.zones) if args.zones else None
    report = refresh(warehouse, args.landing, zones_df, args.as_of, args.incremental)
    return report.to_frame(warehouse.spark)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load new landing files into the raw table."""
    if args.checkpoint:
        return ingest_new_files(warehouse, args.landing, args.checkpoint).to_frame(
            warehouse.spark
        )
    return load.load_new_files(warehouse, args.landing).to_frame(warehouse.spark)


def _reload(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Reload republished files, replacing their existing rows."""
    return load.reload_files(warehouse, args.landing, args.names).to_frame(
        warehouse.spark
    )


def _missing_months(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List the monthly files missing from the landing directory."""
    file_rows = [
        (file.name,) for file in landing.list_trip_files(warehouse.spark, args.landing)
    ]
    objects_df = create_local_df(warehouse.spark, file_rows, "object_path string")
    return find_missing_files(objects_df, args.first_year, args.as_of, prefix="")


def _schema_drift(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show schema drift between the landing files and the raw table."""
    return landing.detect_schema_drift(warehouse.spark, args.landing)


def _load_zones(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Overwrite the zone lookup from a CSV file and show the rejected lines."""
    lines_df = read_lines(warehouse.spark, args.path)
    return zone_lookup.load_lookup_lines(warehouse, lines_df).filter(
        "reject_reason IS NOT NULL"
    )


def _revise_zones(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Upsert revisions from a Parquet table into the zone lookup and show the changes."""
    revisions_df = warehouse.spark.read.parquet(args.path)
    return zone_lookup.upsert_revisions(warehouse, revisions_df).filter(
        "merge_action != 'unchanged'"
    )


def _check(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Run data quality checks on the warehouse tables."""
    quality_report = check_warehouse(warehouse)
    quality_report.enforce()
    return quality_report.to_frame(warehouse.spark)


def _show(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Read a table or a dashboard report."""
    return warehouse.read(next(r for r in RELATIONS if r.name == args.relation))


def _history(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Show the weekly run history, most recent first."""
    return warehouse.read(RUN_HISTORY).orderBy(desc("run_no"), desc("kind"), "item")


def _quarantine(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Rebuild the quarantine table and count trips by rejection reasons."""
    rebuild.rebuild_quarantine(warehouse)
    return warehouse.read(QUARANTINE).groupBy("reasons").count()


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on a directory of raw trips, resuming from its checkpoint."""
    spark, job_kwargs = warehouse.spark, {}
    if _STREAMING_JOBS[args.job] is MartUpsert:
        job_kwargs["zones"] = warehouse.read(ZONES)
    if _STREAMING_JOBS[args.job] is FareScoring:
        job_kwargs["model"] = ModelStore.of(warehouse).load().pipeline
    job = _STREAMING_JOBS[args.job](
        spark, f"{warehouse.root}/streams/{args.job}", **job_kwargs
    )
    job.catch_up(stream_parquet(spark, args.path))
    if args.compact and isinstance(job, TableJob):
        job.compact()
    return job.read()


def _train(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Train the fare model on the training table and deploy it."""
    return train_and_store(warehouse.read(TRAINING_TRIPS), ModelStore.of(warehouse))


def _tune(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Tune tree hyperparameters by cross-validation and save the best fit as the tuned model."""
    return validation.tune(warehouse.read(TRAINING_TRIPS), ModelStore.of(warehouse))


def _evaluate(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Evaluate the fare model on the held-out trips."""
    model = ModelStore.of(warehouse).load()
    return fare_model.evaluate(model.pipeline, warehouse.read(TRAINING_TRIPS))


def _explain(warehouse: Warehouse, _args: argparse.Namespace) -> DataFrame:
    """Rank the fare model's features by their contribution."""
    model = ModelStore.of(warehouse).load()
    return explain.global_attributions(model, warehouse.read(TRAINING_TRIPS))


def _predict(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Score trips with the default or tuned fare model."""
    reader = warehouse.spark.read
    trips_df = (
        reader.parquet(args.trips) if args.trips else warehouse.read(TRAINING_TRIPS)
    )
    return fare_model.predict(
        ModelStore.of(warehouse).load(args.model).pipeline, trips_df
    )


_JOBS: dict[str, tuple[JobHandler, list[str]]] = {
    "setup": (_setup, ["--history"]),
    "refresh": (_refresh, ["landing", "--zones", "--as-of", "--incremental"]),
    "load": (_load, ["landing", "--checkpoint"]),
    "reload": (_reload, ["landing", "names"]),
    "missing-months": (_missing_months, ["landing", "--first-year", "--as-of"]),
    "schema-drift": (_schema_drift, ["landing"]),
    "load-zones": (_load_zones, ["path"]),
    "revise-zones": (_revise_zones, ["path"]),
    "check": (_check, []),
    "show": (_show, ["relation"]),
    "history": (_history, []),
    "quarantine": (_quarantine, []),
    "stream": (_stream, ["job", "path", "--compact"]),
    "train": (_train, []),
    "tune": (_tune, []),
    "evaluate": (_evaluate, []),
    "explain": (_explain, []),
    "predict": (_predict, ["--trips", "--model"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=100, help="rows to print otherwise"
    )

    for name, (handler, arguments) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=[output_parser], help=handler.__doc__
        )
        job_parser.add_argument("warehouse", help="root folder of the warehouse")
        job_parser.add_argument(
            "--prefix", default="taxi", help="prefix of its catalog namespaces"
        )
        for argument in arguments:
            job_parser.add_argument(argument, **_ARGUMENTS[argument])

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="Run a query on a data folder."
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "data", help="folder with trips.parquet, taxi_zone.parquet and so on"
    )
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command == "query":
        return QUERIES[args.name](spark, args.data)
    handler, _ = _JOBS[args.command]
    return handler(Warehouse(spark, args.warehouse, args.prefix), args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"meterhouse {args.command}").getOrCreate()
    status = 0
    try:
        result_df = _run(spark, args)
    except (RefreshFailed, GateFailed, FileNotFoundError) as exc:
        log.error("%s", exc)
        status = 1
        result_df = (
            exc.report.to_frame(spark) if isinstance(exc, RefreshFailed) else None
        )
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)
    return status
