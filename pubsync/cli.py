"""Command-line interface. Run ``pubsync --help`` to list the commands."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync import models, plans, streaming
from pubsync.config import SiteConfig, load_config
from pubsync.delivery.http import HttpRegistry
from pubsync.delivery.lanes import read_current_ledger
from pubsync.delivery.registry import RecordedRegistry, Registry
from pubsync.delivery.run import RunOptions
from pubsync.delivery.run_log import FIRST_STAGES
from pubsync.delivery.searches import RangeSearch, build_initial_ranges
from pubsync.delivery.write_back import write_back
from pubsync.errors import InvalidInput
from pubsync.functions.text import translate
from pubsync.operators.candidates import FLOWS, MEDIA, METADATA, NEW
from pubsync.operators.issues import issue_search_params, count_issues
from pubsync.plans.reconciliation import audit_submissions
from pubsync.plans.registry import (
    registry_search_plan,
    report_searched_issues,
    search_registry,
)
from pubsync.plans.runs import run, run_with_databases
from pubsync.session import build_session
from pubsync.sources.partitioned_ledger import PartitionedLedger
from pubsync.sources.registry_export import ingest_search_results
from pubsync.sources.schemas import LEDGER_TABLE, SCHEMAS, SOURCE_TABLES
from pubsync.sources.storage import Folder
from pubsync.sources.tables import Tables, open_tables

_OPTION_PARSERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    datetime: datetime.fromisoformat,
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions that take ``spark`` and ``source`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, inspect.isfunction):
                signature = inspect.signature(job)
                takes_source = list(signature.parameters)[:2] == ["spark", "source"]
                if (
                    takes_source
                    and signature.return_annotation == "DataFrame"
                    and name[0] != "_"
                ):
                    jobs[name] = job
    return dict(sorted(jobs.items()))


def _load_tables(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> Tables:
    """Resolve each table from ``--table``, then its configured database, then ``--source``."""
    paths = dict(entry.split("=", 1) for entry in args.table)
    databases = dict.fromkeys(SOURCE_TABLES, config.source_database)
    databases[LEDGER_TABLE] = config.ledger_database

    def load_table(name: str) -> DataFrame:
        if name in paths:
            return Folder(spark, paths[name]).read(SCHEMAS[name])
        if database := databases.get(name):
            return database.read(spark, name)
        if args.source is None:
            raise InvalidInput(f"say with --source or --table where {name} is")
        return open_tables(spark, args.source)[name]

    ledger_folder = (
        Folder(spark, paths[LEDGER_TABLE]) if LEDGER_TABLE in paths else None
    )
    if ledger_folder and PartitionedLedger.is_at(ledger_folder):
        return Tables(load_table, PartitionedLedger.open(ledger_folder))
    return Tables(load_table)


def _build_registry(tables: Tables, config: SiteConfig) -> Registry:
    return _build_http_registry(config) if config.registry else RecordedRegistry(tables)


def _run(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> DataFrame:
    flows = args.flows or ([METADATA, MEDIA] if args.only_works else [NEW])
    batch_cap = args.batch_cap or None
    options = RunOptions(
        flows, args.only_works, batch_cap, args.dry_run, journalled=args.journal
    )
    tables = _load_tables(spark, args, config)
    registry = _build_registry(tables, config)
    if ledger_store := config.ledger_database:
        result = run_with_databases(
            spark,
            tables,
            ledger_store,
            registry,
            config.policy,
            args.output,
            options,
            args.buckets,
        )
    else:
        result = run(spark, tables, config.policy, args.output, registry, options)
    if args.dry_run:
        return result.coverage()
    stage = translate(F.col("flow"), FIRST_STAGES).alias("run_stage")
    remaining_counts = result.coverage().select(stage, "left_over")
    return result.summary.join(remaining_counts, "run_stage", "left").fillna(
        {"left_over": 0}
    )


def _progress(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> DataFrame:
    return Folder(spark, args.output).write(
        read_current_ledger(Folder(spark, args.run), config.policy)
    )


def _write_back(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> DataFrame:
    tables = _load_tables(spark, args, config)
    writes = (Folder(spark, args.run) / "writes").read()
    target_ledger = tables.partitioned_ledger or tables.submission_ledger
    return (
        write_back(writes, target_ledger, Folder(spark, args.output))
        .effects.groupBy("effect")
        .count()
    )


def _audit(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> DataFrame:
    registry = _build_registry(_load_tables(spark, args, config), config)
    return audit_submissions(spark, args.list, registry, config.policy, args.output)


def _build_http_registry(config: SiteConfig) -> HttpRegistry:
    if config.registry is None:
        raise InvalidInput("a search needs the section [registry] in the settings")
    return HttpRegistry(config.registry, policy=config.policy)


def _search(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> DataFrame:
    registry = _build_http_registry(config)
    policy = config.policy
    plan = None
    if args.source or args.table:
        plan = registry_search_plan(spark, _load_tables(spark, args, config), policy)
    records = search_registry(spark, registry, policy, args.output, plan=plan)
    return records.groupBy("workflow_status").count()


def _issues(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> DataFrame:
    registry = _build_http_registry(config)
    folder = Folder(spark, args.output)
    ranges = build_initial_ranges(spark, issue_search_params(config.policy))
    responses = RangeSearch(registry, config.policy).fetch(ranges, folder / "searches")
    return count_issues(
        report_searched_issues(responses, registry, config.policy, folder)
    )


def _ingest(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> DataFrame:
    return ingest_search_results(
        args.landing, Folder(spark, args.output), config.policy
    )


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``NAME=VALUE`` job options, casting each value to the type of the parameter's default."""
    parsers = {
        name: parser
        for name, parameter in inspect.signature(job).parameters.items()
        if (parser := _OPTION_PARSERS.get(type(parameter.default)))
    }
    options = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := options.keys() - parsers.keys():
        raise InvalidInput(f"{job.__name__} has no option {', '.join(sorted(unknown))}")
    return {name: parsers[name](value) for name, value in options.items()}


def _job(
    spark: SparkSession, args: argparse.Namespace, config: SiteConfig
) -> DataFrame:
    job = find_jobs()[args.name]
    tables = _load_tables(spark, args, config)
    folder = Folder(spark, args.output)
    available_kwargs = {
        "policy": config.policy,
        "output": folder / "files",
        "registry": _build_registry(tables, config),
        "ledger_store": config.ledger_database,
        **_parse_job_options(job, args.set),
    }
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    return (folder / "result").write_once(lambda: job(spark, tables, **job_kwargs))


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    common_parser.add_argument("--source", help="folder of the tables NAME.parquet")
    common_parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="one table from elsewhere",
    )
    common_parser.add_argument(
        "--config", help="TOML file with the site's policy and connections"
    )
    common_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )

    parser = argparse.ArgumentParser(
        prog="pubsync", description="Report funded publications."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[common_parser], help=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    run_parser = add_command(
        "run", _run, "send what is due and publish the next ledger"
    )
    run_parser.add_argument(
        "--flows",
        nargs="+",
        choices=FLOWS,
        help="default: new, or both updates with --only-works",
    )
    run_parser.add_argument(
        "--only-works", nargs="+", type=int, default=(), metavar="PUB_ID"
    )
    run_parser.add_argument(
        "--batch-cap",
        type=int,
        metavar="N",
        help="send only N new works and N metadata updates",
    )
    run_parser.add_argument(
        "--dry-run", action="store_true", help="write payloads, send nothing"
    )
    run_parser.add_argument(
        "--journal",
        action="store_true",
        help="go item by item, and store each step at once",
    )
    run_parser.add_argument(
        "--buckets",
        type=int,
        default=0,
        metavar="N",
        help="buckets of a database's snapshot",
    )
    add_command(
        "progress", _progress, "copy the ledger of a journalled run so far"
    ).add_argument("run")
    add_command(
        "write-back", _write_back, "apply a run's writes to another ledger"
    ).add_argument("run")
    add_command("audit", _audit, "check a CSV list of submissions").add_argument("list")
    add_command(
        "issues", _issues, "report the live registry's unreleased and hidden records"
    )
    add_command("search", _search, "fetch the site's records from the live registry")
    add_command("ingest", _ingest, "load search results from JSON files").add_argument(
        "landing"
    )
    job_parser = add_command("job", _job, "run any job by name")
    job_parser.add_argument("name", choices=find_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        config = load_config(args.config, args.as_of)
        args.action(spark or build_session(), args, config).show(truncate=60)
    except (InvalidInput, FileExistsError) as error:
        parser.exit(2, f"pubsync: {error}\n")
