"""The audit database: an employee table, a result table and the queries that run on them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlint.concurrency import run_concurrently
from rosterlint.hr import identity, listings, profiles, results, salaries
from rosterlint.hr.changes import CHANGE_ORDER, filter_newer_changes, get_upsert_rows
from rosterlint.hr.checks import TABLE_RULE_COLUMNS
from rosterlint.hr.loading import validate_lines
from rosterlint.operators.joins import KeySet
from rosterlint.operators.materialize import checkpoint
from rosterlint.schema import CHANGE_SCHEMA, DECLARED_EMPLOYEE_SCHEMA, EMPLOYEE_SCHEMA
from rosterlint.sources.catalog import create_database, drop_table, recreate_table
from rosterlint.sources.datasets import (
    read_dataset,
    write_dataset,
    write_datasets,
    write_manifest,
)
from rosterlint.sources.delivery import Delivery, read_delivery
from rosterlint.sources.filesystem import make_folder, qualify_path
from rosterlint.sources.releases import Releases

_KEY = ["employee_id"]
# Datasets in every release. `applied_changes` holds the latest change per changed employee,
# including deletes as tombstones, so that a late-arriving older change cannot overwrite it.
_DATASETS = {
    "employees": EMPLOYEE_SCHEMA,
    "results": results.STORED_RESULT_SCHEMA,
    "applied_changes": StructType(
        [CHANGE_SCHEMA[name] for name in (*_KEY, *CHANGE_ORDER)]
    ),
}
# Maps each catalog table to its dataset, declared schema and column defaults; parent table first.
_TABLES = {
    "hr_employees": ("employees", DECLARED_EMPLOYEE_SCHEMA, {}),
    "hr_audit_results": ("results", results.RESULT_SCHEMA, results.RESULT_DEFAULTS),
}

EmailListing = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AuditDatabase:
    """A catalog database whose files are published under `folder`.

    Every write publishes both tables atomically in one release, then points the catalog at it.
    Results are therefore never orphaned, an interrupted run leaves both tables old or both new,
    and a rerun loads no duplicates.
    """

    spark: SparkSession
    name: str
    folder: str

    def employees(self) -> DataFrame:
        return self._read(self.latest_audit(), "employees")

    def results(self) -> DataFrame:
        """Return the stored results, each with the `action` that the last run took on it."""
        return self._read(self.latest_audit(), "results").drop(*TABLE_RULE_COLUMNS)

    def latest_audit(self) -> str:
        """Return the current release folder, which holds the tables and any query outputs."""
        return self._releases().current()

    def load(self, lines: DataFrame) -> dict[str, DataFrame]:
        """Overwrite `employees` with an export's valid lines and store the `rejected_lines`.

        Existing results refer to the replaced employees, so they are cleared until the next audit.
        """
        with self._publishing() as release:
            return _write_loaded_tables(Delivery(lines), release)

    def store(self, employees: DataFrame, run_time: datetime) -> None:
        """Overwrite the tables with the given employees and their audit results."""
        tables = {
            "employees": employees.selectExpr(*EMPLOYEE_SCHEMA.names),
            "results": results.build_initial_results(employees, run_time),
        }
        with self._publishing() as release:
            write_datasets(tables, release)

    def refresh(self, changes: DataFrame, run_time: datetime) -> None:
        """Merge a batch of changes into both tables, ignoring stale and duplicate changes.

        Only new and updated results get `run_time`. Results of deleted employees are removed.
        """
        current_release = self.latest_audit()
        employees, stored_results, applied_changes = (
            self._read(current_release, name) for name in _DATASETS
        )
        if stored_results.isEmpty():
            stored_results = results.build_initial_results(employees, run_time)
        newer_changes = checkpoint(
            filter_newer_changes(changes, applied_changes, employees.columns)
        )
        changed_keys = KeySet(newer_changes.select(*_KEY))

        def replace_changed_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
            return changed_keys.others(table).unionByName(
                new_rows.selectExpr(*table.columns)
            )

        tables = {
            "employees": replace_changed_rows(
                employees, get_upsert_rows(newer_changes)
            ),
            "results": results.refresh_results(
                stored_results, newer_changes, changed_keys, run_time
            ),
            "applied_changes": replace_changed_rows(applied_changes, newer_changes),
        }
        with self._publishing() as release:
            write_datasets(tables, release)

    def audit_export(
        self,
        source: str,
        audit_date: date,
        source_format: str = "csv",
        email_listing: EmailListing = identity.duplicate_email_groups,
    ) -> DataFrame:
        """Load an export, audit it and write the twelve audit queries; return the manifest.

        Pass `duplicate_email_parts` if one email's id list could be too large for a single value.
        """
        delivery = read_delivery(self.spark, source, source_format)
        with self._publishing() as release:
            loaded_tables = _write_loaded_tables(delivery, release)
            query_args = (loaded_tables["employees"], audit_date, release)
            employee_outputs, result_outputs = run_concurrently(
                self.spark,
                {
                    "plain": lambda: _write_employee_queries(
                        *query_args, email_listing
                    ),
                    "scored": lambda: _write_result_queries(*query_args),
                },
            ).values()
            return write_manifest(
                {**loaded_tables, **result_outputs, **employee_outputs}, release
            )

    def _releases(self) -> Releases:
        return Releases(self.spark, f"{self.folder}/audits")

    def _read(self, release: str, dataset: str) -> DataFrame:
        return read_dataset(self.spark, f"{release}/{dataset}", _DATASETS[dataset])

    @contextmanager
    def _publishing(self) -> Iterator[str]:
        """Yield a release folder and publish it on exit. Any dataset not written is left empty.

        Catalog updates are not atomic across tables. The results table is dropped first and
        recreated last, so it is never visible alongside employees from a different release.
        """
        with self._releases().publish() as release:
            yield release
            for dataset in _DATASETS:
                make_folder(self.spark, f"{release}/{dataset}")
        create_database(
            self.spark, self.name, qualify_path(self.spark, f"{self.folder}/catalog")
        )
        drop_table(self.spark, self.name, "hr_audit_results")
        for table, (dataset, schema, defaults) in _TABLES.items():
            recreate_table(
                self.spark, self.name, table, schema, f"{release}/{dataset}", defaults
            )


def _write_loaded_tables(delivery: Delivery, release: str) -> dict[str, DataFrame]:
    validated = validate_lines(delivery.lines, delivery.export_format)
    outputs = {"employees": validated.accepted, "rejected_lines": validated.rejected}
    return write_datasets(outputs | delivery.set_aside, release)


def _write_employee_queries(
    employees: DataFrame, audit_date: date, release: str, email_listing: EmailListing
) -> dict[str, DataFrame]:
    """Write the outputs of the nine queries that do not depend on audit results."""
    queries = {
        "department_share": profiles.department_share(employees),
        "missing_field_profile": profiles.missing_field_profile(employees),
        "malformed_emails": listings.malformed_emails(employees),
        "nonpositive_salaries": listings.nonpositive_salaries(employees),
        "underage_compliance": listings.underage_compliance(employees),
        "salary_zscores": salaries.salary_zscores(employees),
        email_listing.__name__: email_listing(employees),
        "monthly_hiring": profiles.monthly_hiring(employees),
        "expired_contracts": listings.expired_contracts(employees, audit_date),
    }
    return write_datasets(queries, release)


def _write_result_queries(
    employees: DataFrame, audit_date: date, release: str
) -> dict[str, DataFrame]:
    """Write the audit results and the outputs of the three queries that depend on them."""
    audited = results.build_initial_results(
        employees, datetime.combine(audit_date, time(), UTC)
    )
    scores = write_dataset(audited, f"{release}/results")
    queries = {
        "risk_distribution": results.risk_distribution(scores),
        "department_risk": results.department_risk(employees, scores),
        "top_risk_records": results.top_risk_records(employees, scores),
    }
    return {"results": scores, **write_datasets(queries, release)}
