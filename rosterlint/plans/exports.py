"""Queries to parse, load and write raw CSV exports and to audit them end to end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr.loading import file_quality
from rosterlint.hr.reports import LOG_COLUMNS, LOG_FLAGS
from rosterlint.jobs.database import AuditDatabase
from rosterlint.jobs.exports import export_employees, export_rejected_lines
from rosterlint.jobs.report import audit_export
from rosterlint.operators.scoring import SCORE_COLUMNS
from rosterlint.plans import employees as queries
from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import (
    AUDIT_DATE,
    resolve_database,
    load_export_lines,
    resolve_output_folder,
    load_records,
)
from rosterlint.schema import EMPLOYEE_COLUMNS
from rosterlint.sources.export import EMPLOYEE_EXPORT, NULL_MARKERS, ExportFormat
from rosterlint.sources.headers import check_headers
from rosterlint.sources.tables import table_path

_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'
_MARKERS = str(["", *NULL_MARKERS])
_CELLS = rf"""
split AS (
    SELECT *, [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] AS fields,
           NOT regexp_full_match(line_text || ',', '(?:(?:{_FIELD}),){{1,15}}') AS malformed
    FROM hr_export_lines WHERE line_no > 1 AND line_text <> ''),
tokens AS (
    SELECT line_id, unnest({list(EMPLOYEE_COLUMNS)}) AS field_name,
           unnest([10, 100, NULL, NULL, 10, 100, 20, 50, 80, NULL, NULL, 20, 10, 20, NULL])
               AS longest,
           unnest(list_resize(fields, 15, '')) AS token
    FROM split WHERE NOT malformed),
cells AS (
    SELECT *, if(token IN {_MARKERS}, NULL, token) AS written, CASE
        WHEN written IS NULL THEN NULL
        WHEN longest IS NOT NULL THEN if(length(written) > longest, 'too_long', NULL)
        WHEN field_name = 'age' THEN if(regexp_full_match(written, '-?[0-9]+')
            AND try_cast(written AS INT) IS NOT NULL, NULL, 'bad_int')
        WHEN field_name = 'salary' THEN if(regexp_full_match(written, '-?[0-9]+(\.[0-9]+)?')
            AND abs(try_cast(written AS DECIMAL(18, 2))) < 1e10, NULL, 'bad_decimal')
        ELSE if(regexp_full_match(written, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND year(try_cast(written AS DATE)) > 0, NULL, 'bad_date') END AS violation
    FROM tokens)"""
_PIVOTED = ", ".join(
    f"any_value(written) FILTER (field_name = '{name}') AS {name}"
    for name in EMPLOYEE_COLUMNS
)
_PARSED = f"""{_CELLS},
parsed AS (
    SELECT * REPLACE (age::INT AS age, salary::DECIMAL(12, 2) AS salary,
                      date_of_birth::DATE AS date_of_birth, join_date::DATE AS join_date,
                      contract_expiry::DATE AS contract_expiry)
    FROM split LEFT JOIN (
        SELECT line_id, {_PIVOTED} FROM cells
        WHERE coalesce(violation, 'too_long') = 'too_long' GROUP BY line_id) USING (line_id))"""
_JUDGED = f"""{_PARSED},
faults AS (
    SELECT *, CASE WHEN malformed THEN 'malformed' WHEN employee_id IS NULL THEN 'null_key'
        WHEN full_name IS NULL THEN 'null_name'
        WHEN line_id IN (SELECT line_id FROM cells WHERE violation IS NOT NULL) THEN 'bad_type'
        END AS fault
    FROM parsed),
judged AS MATERIALIZED (
    SELECT *, coalesce(fault, if(kept_line_id IS NULL, NULL, 'repeated_key')) AS reason
    FROM (SELECT *, if(fault IS NULL,
                       nullif(min(line_id) OVER (PARTITION BY employee_id, fault), line_id),
                       NULL) AS kept_line_id
          FROM faults))"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's data lines into typed records, flagging malformed lines."""
    parsed = EMPLOYEE_EXPORT.scan(load_export_lines(spark, data_dir))
    return parsed.select("line_id", *EMPLOYEE_COLUMNS, "malformed")


CSV_SCAN_SQL = (
    f"WITH {_PARSED} SELECT line_id, {sql.EMPLOYEE_COLUMN_LIST}, malformed FROM parsed"
)


def null_tokens(
    spark: SparkSession, data_dir: str, markers: tuple[str, ...] = NULL_MARKERS
) -> DataFrame:
    """Count occurrences of each null marker in each field of the export."""
    return ExportFormat(markers=markers).marker_counts(
        load_export_lines(spark, data_dir)
    )


NULL_TOKENS_SQL = f"""
WITH {_CELLS}
SELECT field_name, token, count(*) AS occurrences FROM cells WHERE written IS NULL GROUP BY ALL"""


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export values that exceed the length limit or fail number or date parsing."""
    return EMPLOYEE_EXPORT.type_violations(
        load_export_lines(spark, data_dir), key="employee_id"
    )


TYPE_VIOLATIONS_SQL = f"""
WITH {_PARSED}
SELECT line_id, employee_id, field_name, written AS field_value, violation
FROM cells JOIN parsed USING (line_id) WHERE violation IS NOT NULL"""


def bulk_load(
    spark: SparkSession, data_dir: str, database: AuditDatabase | None = None
) -> DataFrame:
    """Load the export with key, name and type constraints enforced; return the employee table."""
    return resolve_database(spark, database).load(load_export_lines(spark, data_dir))[
        "employees"
    ]


BULK_LOAD_SQL = (
    f"WITH {_JUDGED} SELECT {sql.EMPLOYEE_COLUMN_LIST} FROM judged WHERE reason IS NULL"
)


def rejected_lines(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Publish rejected lines with their source location and reason so offices can resend them."""
    folder = resolve_output_folder(spark, output_folder)
    return export_rejected_lines(load_export_lines(spark, data_dir), folder).rows


REJECTED_LINES_SQL = f"""
WITH {_JUDGED}
SELECT line_id, file_name, line_no, line_text, reason, kept_line_id
FROM judged WHERE reason IS NOT NULL"""


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per input file, with rejections broken down by reason."""
    return file_quality(load_export_lines(spark, data_dir))


EXPORT_FILE_QUALITY_SQL = f"""
WITH {_JUDGED}
SELECT file_name, count(*) AS data_lines, count(*) - count(reason) AS accepted,
       count(*) FILTER (reason = 'malformed') AS malformed,
       count(*) FILTER (reason = 'null_key') AS null_key,
       count(*) FILTER (reason = 'null_name') AS null_name,
       count(*) FILTER (reason = 'bad_type') AS bad_type,
       count(*) FILTER (reason = 'repeated_key') AS repeated_key,
       count(reason) / count(*) AS rejected_share
FROM judged GROUP BY file_name"""


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input file for a missing, mismatched, reordered or repeated header."""
    return check_headers(load_export_lines(spark, data_dir), EMPLOYEE_COLUMNS)


EXPORT_HEADER_CHECK_SQL = rf"""
WITH named AS (
    SELECT *, {list(EMPLOYEE_COLUMNS)} AS wanted,
           lower(regexp_replace(line_text, '^\x{{FEFF}}', '')) || ',' AS line,
           if(regexp_full_match(line, '(?:(?:{_FIELD}),)+'),
              [if(f[1] = '"', f[2:-2], f) FOR f IN regexp_extract_all(line, '({_FIELD}),', 1)],
              []) AS fields,
           line_no = 1 AND line_id = min(line_id) OVER (PARTITION BY file_name, line_no) AS heads
    FROM hr_export_lines),
files AS (
    SELECT file_name, wanted, coalesce(any_value(fields) FILTER (heads), []) AS header,
           count(*) FILTER (NOT heads AND list_has_all(fields, wanted)) AS repeated_headers
    FROM named GROUP BY ALL)
SELECT file_name,
       CASE WHEN NOT list_has_any(header, wanted) THEN 'absent'
            WHEN len(header) <> 15 OR NOT list_has_all(header, wanted) THEN 'different'
            WHEN header <> wanted THEN 'reordered' ELSE 'ok' END AS status,
       coalesce(array_to_string([c FOR c IN wanted IF NOT list_contains(header, c)], ', '), '')
           AS missing_columns,
       coalesce(array_to_string([c FOR c IN wanted IF list_contains(header, c)
                                 AND header[list_position(wanted, c)] IS DISTINCT FROM c],
                                ', '), '') AS misplaced_columns,
       repeated_headers
FROM files"""


def csv_sink(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the records to CSV files with headers and return the rows read back from them."""
    return export_employees(
        load_records(spark, data_dir), resolve_output_folder(spark, output_folder)
    ).rows


CSV_SINK_SQL = "SELECT if(COLUMNS(*)::TEXT = '', NULL, COLUMNS(*)) FROM hr_records"


def audit_report_job(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    report_date: date = AUDIT_DATE,
) -> DataFrame:
    """Audit the raw export, publish the report and return the result for each audited line."""
    source_path = table_path(data_dir, "hr_export_lines")
    folder = resolve_output_folder(spark, output_folder)
    report = audit_export(
        spark, source_path, folder, report_date, source_format="lines"
    )
    return report.audited.select("line_id", *LOG_COLUMNS, *SCORE_COLUMNS, *LOG_FLAGS)


AUDIT_REPORT_JOB_SQL = f"""
WITH {_PARSED}
SELECT line_id, {", ".join((*LOG_COLUMNS, *SCORE_COLUMNS, *LOG_FLAGS))}
FROM {sql.audited("(FROM parsed WHERE NOT malformed)")}"""


def database_audit_job(
    spark: SparkSession,
    data_dir: str,
    database: AuditDatabase | None = None,
    audit_date: date = AUDIT_DATE,
) -> DataFrame:
    """Load and audit the export, write the twelve query results and return output row counts."""
    source_path = table_path(data_dir, "hr_export_lines")
    return resolve_database(spark, database).audit_export(
        source_path, audit_date, "lines"
    )


DATABASE_AUDIT_JOB_SQL = (
    f"WITH hr_employees AS MATERIALIZED ({BULK_LOAD_SQL})\n"
    + sql.row_counts(
        employees="FROM hr_employees",
        results=queries.AUDIT_RESULTS_SQL,
        rejected_lines=REJECTED_LINES_SQL,
        department_share=queries.DEPARTMENT_SHARE_SQL,
        missing_field_profile=queries.MISSING_FIELD_PROFILE_SQL,
        malformed_emails=queries.MALFORMED_EMAILS_SQL,
        nonpositive_salaries=queries.NONPOSITIVE_SALARIES_SQL,
        underage_compliance=queries.UNDERAGE_COMPLIANCE_SQL,
        salary_zscores=queries.SALARY_ZSCORES_SQL,
        duplicate_email_groups=queries.DUPLICATE_EMAIL_GROUPS_SQL,
        risk_distribution=queries.RISK_DISTRIBUTION_SQL,
        department_risk=queries.DEPARTMENT_RISK_SQL,
        top_risk_records=queries.TOP_RISK_RECORDS_SQL,
        monthly_hiring=queries.MONTHLY_HIRING_SQL,
        expired_contracts=queries.EXPIRED_CONTRACTS_SQL,
    )
)
