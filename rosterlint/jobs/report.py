"""Audit employee records and publish the report as a single release."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterlint.concurrency import run_concurrently
from rosterlint.hr import reports
from rosterlint.hr.checks import ROW_RULES, STANDARD_RULES, complete_audit
from rosterlint.operators.materialize import checkpoint, stage
from rosterlint.schema import EMPLOYEE_COLUMNS, LINE_COLUMNS
from rosterlint.sources.datasets import write_datasets, write_manifest
from rosterlint.sources.delivery import read_delivery
from rosterlint.sources.releases import Releases

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A published report with its output folder, persisted tables and audited records."""

    folder: str
    tables: dict[str, DataFrame]
    manifest: DataFrame
    summary: Row
    audited: DataFrame


def audit_records(
    records: DataFrame,
    output_folder: str,
    report_date: date,
    file_format: str = "parquet",
) -> Report:
    """Audit typed records once and publish the nine report tables with a manifest.

    The new report fully replaces the previous one, and only after all writes succeed.
    """
    audited = STANDARD_RULES.audit(records, reused=True)
    return _publish_report(audited, {}, output_folder, report_date, file_format)


def audit_export(
    spark: SparkSession,
    source: str,
    output_folder: str,
    report_date: date,
    source_format: str = "csv",
    file_format: str = "parquet",
) -> Report:
    """Audit a CSV export and publish the report, as in `audit_records`.

    All files are read as one table and parsed once. No key constraint is enforced. Malformed
    records are written to the report's `quarantine` table. See `read_delivery` for `source_format`.
    """
    delivery = read_delivery(spark, source, source_format)
    parsed = delivery.export_format.scan(delivery.lines).drop("mistyped")
    text_if_malformed = F.expr("if(malformed, line_text, NULL)")
    lines = stage(ROW_RULES.flag(parsed).withColumn("line_text", text_if_malformed))
    records = lines.filter("NOT malformed").select(
        "line_id", *EMPLOYEE_COLUMNS, *ROW_RULES.names
    )
    extra_tables = {"quarantine": lines.filter("malformed").select(*LINE_COLUMNS)}
    extra_tables |= delivery.set_aside
    audited = complete_audit(records, reused=True)
    return _publish_report(
        audited, extra_tables, output_folder, report_date, file_format
    )


def _publish_report(
    audited: DataFrame,
    extra_tables: dict[str, DataFrame],
    output_folder: str,
    report_date: date,
    file_format: str,
) -> Report:
    spark = audited.sparkSession
    with Releases(spark, output_folder).publish() as folder:
        write = partial(write_datasets, folder=folder, file_format=file_format)
        sections = run_concurrently(
            spark,
            {
                "extracts": lambda: write({**_build_extracts(audited), **extra_tables}),
                "headlines": lambda: write(_build_summary_tables(audited, report_date)),
                "departments": lambda: write(_build_department_tables(audited)),
            },
        )
        written = {
            name: table
            for tables in sections.values()
            for name, table in tables.items()
        }
        manifest = write_manifest(written, folder, file_format)
    summary = written["audit_summary"].first()
    logger.info("Published %s: %s", folder, summary.asDict())
    return Report(folder, written, manifest, summary, audited)


def _build_extracts(audited: DataFrame) -> dict[str, DataFrame]:
    return {
        "audit_log": reports.audit_log(audited),
        "clean_records": reports.clean_records(audited),
        "high_risk_records": reports.high_risk_records(audited),
    }


def _build_summary_tables(
    audited: DataFrame, report_date: date
) -> dict[str, DataFrame]:
    totals = checkpoint(reports.audit_totals(audited))
    return {
        "audit_summary": reports.audit_summary(totals),
        "dashboard_kpis": reports.dashboard_kpis(totals, report_date),
        "issue_counts": reports.issue_counts(totals),
        "issue_breakdown": reports.issue_breakdown(totals),
    }


def _build_department_tables(audited: DataFrame) -> dict[str, DataFrame]:
    summary = checkpoint(reports.department_summary(audited))
    return {
        "department_summary": summary,
        "department_dashboard": reports.department_dashboard(summary),
    }
