"""Command-line interface with one subcommand per job. Each job prints a one-line JSON summary."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlint.hr.identity import duplicate_email_groups, duplicate_email_parts
from rosterlint.jobs.database import AuditDatabase
from rosterlint.jobs.exports import export_synthetic_employees
from rosterlint.jobs.landing import land_export
from rosterlint.jobs.repair import repair_employees
from rosterlint.jobs.report import audit_export
from rosterlint.plans.registry import discover_queries
from rosterlint.schema import CHANGE_SCHEMA
from rosterlint.session import build_session
from rosterlint.sources.datasets import FILE_FORMATS, read_dataset, write_dataset
from rosterlint.sources.delivery import SOURCE_FORMATS
from rosterlint.sources.releases import Releases
from rosterlint.sources.tables import read_table, stream_table
from rosterlint.streaming import dashboard, ingest, monitoring, shared_emails

# Monitoring jobs read only the change feed; CDC jobs also bootstrap from the employee table.
_MONITORING_JOBS = {
    "alerts": monitoring.start_alerts,
    "daily-issues": monitoring.start_daily_issue_counts,
}
_CDC_JOBS = {
    "shared-emails": shared_emails.start_shared_emails,
    "dashboard": dashboard.start_dashboard,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rosterlint").setLevel(logging.INFO)
    summary = arguments.run(arguments)
    if summary is not None:
        print(json.dumps(summary))


def _run_report(arguments: Namespace) -> dict:
    """Audit a CSV export and publish the dashboard tables, the audit log and the extracts."""
    report = audit_export(
        build_session(),
        arguments.source,
        arguments.output,
        arguments.date,
        arguments.source_format,
        arguments.format,
    )
    return {"folder": report.folder, **report.summary.asDict()}


def _run_database(arguments: Namespace) -> dict:
    """Load a CSV export into the audit database, store the results and run the audit queries."""
    database = AuditDatabase(build_session(), arguments.database, arguments.output)
    email_listing_fn = (
        duplicate_email_parts if arguments.email_parts else duplicate_email_groups
    )
    manifest = database.audit_export(
        arguments.source, arguments.date, arguments.source_format, email_listing_fn
    )
    return {"folder": database.latest_audit(), **dict(manifest.collect())}


def _run_refresh(arguments: Namespace) -> dict:
    """Apply one batch of changes to the audit database's employees and results."""
    spark = build_session()
    database = AuditDatabase(spark, arguments.database, arguments.output)
    database.refresh(
        read_dataset(spark, arguments.changes, CHANGE_SCHEMA), arguments.run_time
    )
    action_counts = database.results().groupBy("action").count()
    return {"folder": database.latest_audit(), **dict(action_counts.collect())}


def _run_repair(arguments: Namespace) -> dict:
    """Publish the employees with the safe repairs applied, a change log and a review queue."""
    employees = read_table(build_session(), arguments.tables, "hr_employees")
    result = repair_employees(employees, arguments.output, arguments.date)
    return {"folder": result.folder, **result.summaries}


def _run_generate(arguments: Namespace) -> dict:
    """Write a CSV export of synthetic employees with known defects."""
    export, counts = export_synthetic_employees(
        build_session(),
        arguments.rows,
        arguments.seed,
        arguments.output,
        arguments.position,
    )
    return {"folder": export.location, **counts}


def _run_land(arguments: Namespace) -> dict:
    """Convert a CSV export into a folder of tables for the named queries."""
    source = arguments.source
    output = arguments.output
    return {
        "folder": land_export(build_session(), source, output, arguments.source_format)
    }


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: Namespace) -> dict | None:
    """Run a named query on a folder of tables; publish its result or show the first rows."""
    spark = build_session()
    query = discover_queries()[arguments.name]
    options = _build_query_options(spark, arguments)
    accepted_params = options.keys() & inspect.signature(query).parameters.keys()
    result = query(
        spark, arguments.tables, **{name: options[name] for name in accepted_params}
    )
    if arguments.output is None:
        result.show()
        return None
    with Releases(spark, arguments.output).publish() as release:
        output_dir = f"{release}/{arguments.name}"
        written_df = write_dataset(result, output_dir, arguments.format)
    return {"folder": output_dir, "rows": written_df.count()}


def _build_query_options(spark: SparkSession, arguments: Namespace) -> dict:
    """Map CLI arguments to named-query parameters. Each query accepts only a subset of them."""
    options = {
        "audit_date": arguments.date,
        "report_date": arguments.date,
        "run_time": datetime.combine(arguments.date, time(), UTC),
        "refresh_time": datetime.now(UTC),
    }
    if arguments.store:
        options["output_folder"] = arguments.store
        options["database"] = AuditDatabase(spark, arguments.database, arguments.store)
    return options


def _run_stream(arguments: Namespace) -> dict:
    """Run a streaming job on incoming table files, resuming from its last checkpoint."""
    spark = build_session()
    for query in _start_streams(spark, arguments):
        if arguments.every is None:
            query.awaitTermination()
    if arguments.every is not None:
        spark.streams.awaitAnyTermination()
    return {"folder": arguments.output}


def _start_streams(
    spark: SparkSession, arguments: Namespace
) -> Iterator[StreamingQuery]:
    """Lazily start and yield the job's streaming queries, one at a time."""
    job = arguments.job
    tables_dir = arguments.tables
    output_dir = arguments.output
    interval = arguments.every
    source_table = "hr_export_lines" if job == "ingest" else "hr_changes"
    stream_df = stream_table(spark, tables_dir, source_table, arguments.files_per_batch)
    if job in _MONITORING_JOBS:
        yield _MONITORING_JOBS[job](stream_df, output_dir, interval)
    elif job in _CDC_JOBS:
        yield _CDC_JOBS[job](
            read_table(spark, tables_dir, "hr_employees"),
            stream_df,
            output_dir,
            interval,
        )
    else:
        yield ingest.start_ingest(stream_df, output_dir, interval)
        yield ingest.start_file_counts(spark, output_dir, interval)


_ARGUMENTS = {
    "source": {"help": "CSV file, folder or glob"},
    "changes": {"help": "Parquet file or folder with one batch of the change feed"},
    "tables": {"help": "folder of the input tables"},
    "output": {"help": "folder in which the job publishes"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "see `list`",
    },
    "job": {"choices": ["ingest", *_MONITORING_JOBS, *_CDC_JOBS]},
    "--source-format": {
        "choices": SOURCE_FORMATS,
        "default": "csv",
        "help": "csv: columns by header; positional: a record per line; lines: once landed",
    },
    "--format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "of the written tables",
    },
    "--date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "audit date (today)",
    },
    "--database": {"default": "employee_audit", "help": "name in the catalog"},
    "--rows": {"type": int, "default": 500},
    "--seed": {"type": int, "default": 42},
    "--output": {"help": "folder in which the result is published"},
    "--store": {"help": "where a query that stores tables keeps them for good"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {"type": int},
    "--run-time": {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "(now)",
    },
    "--email-parts": {
        "action": "store_true",
        "help": "list the holders of an email in parts",
    },
    "--position": {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("DEPARTMENT", "ROLE"),
        "help": "a position to draw from; repeat it for each",
    },
}
_COMMANDS = {
    "report": (_run_report, "source output --source-format --format --date"),
    "database": (
        _run_database,
        "source output --source-format --database --date --email-parts",
    ),
    "refresh": (_run_refresh, "changes output --database --run-time"),
    "repair": (_run_repair, "tables output --date"),
    "generate": (_run_generate, "output --position --rows --seed"),
    "land": (_run_land, "source output --source-format"),
    "list": (_list_queries, ""),
    "query": (_run_query, "name tables --output --format --date --store --database"),
    "stream": (_run_stream, "job tables output --every --files-per-batch"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "rosterlint", description="Audit and risk-score employee records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
