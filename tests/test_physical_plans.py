"""Tests for the physical plan properties that determine performance at scale."""

import re
from unittest.mock import Mock

import pytest

from rosterlint.hr import loading
from rosterlint.plans.registry import discover_queries
from rosterlint.sources.export import EMPLOYEE_EXPORT
from rosterlint.sources.tables import read_table

_AUDIT_QUERIES = [
    "audited_table",
    "audit_log",
    "clean_records",
    "policy_risk_scores",
    "rule_set_audit",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str, session=spark) -> str:
        discover_queries()[name](session, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", [*_AUDIT_QUERIES, "csv_scan", "inject_defects", "peer_salary_outliers"]
)
def test_plan_avoids_shuffles_python_udfs_and_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Arrow|Window|Cartesian|NestedLoop", plan)


def test_duplicate_emails_above_size_threshold_are_not_broadcast(
    plan_of, shuffling_spark
):
    assert "Broadcast" in plan_of("audited_table")
    assert "Broadcast" not in plan_of("audited_table", shuffling_spark)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("underage_records", "LessThan(age,18)"),
        ("expired_contracts", "LessThan(contract_expiry,2025-01-01)"),
        ("missing_pan_records", "IsNull(pan_number)"),
        ("salary_above_mean_multiple", "GreaterThan(salary,"),
        ("salary_zscores", "Or(LessThan(salary,"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    assert pushed in re.search("PushedFilters: (.*)", plan_of(name))[1]


def test_audit_summary_prunes_unused_columns(plan_of):
    columns = re.findall(
        r"(\w+):", re.search("ReadSchema: (.*)", plan_of("audit_summary"))[1]
    )
    assert columns == [
        "age",
        "date_of_birth",
        "email",
        "phone",
        "department",
        "salary",
        "pan_number",
    ]


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_risk_records")
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_risk_per_department"))
    assert re.search(r"row_number\(\), 20, Partial", plan_of("review_sample"))


@pytest.mark.parametrize("name", ["csv_scan", "type_violations", "null_tokens"])
def test_line_is_split_once_for_all_field_checks(plan_of, name):
    assert plan_of(name).count("split(line_text") == 1


def test_filters_on_parsed_columns_do_not_repeat_the_split(spark, sample_dir, capsys):
    parsed_df = EMPLOYEE_EXPORT.scan(read_table(spark, sample_dir, "hr_export_lines"))
    parsed_df.filter("NOT malformed AND NOT mistyped AND age < 18").explain("formatted")
    assert capsys.readouterr().out.count("split(line_text") == 1


@pytest.mark.parametrize(
    "name", [*_AUDIT_QUERIES, "csv_scan", "type_violations", "issue_worklist"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, name):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    discover_queries()[name](no_aqe_spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
    assert max(map(int, method_sizes)) < 8000


def count_shuffled_rows(df, column: str) -> int:
    """Run the query and count the rows written by shuffle exchanges that include `column`."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += map(node.children().apply, range(node.children().size()))
    return total


@pytest.mark.parametrize(
    ("name", "share"),
    [("audited_table", 0.2), ("clean_records", 0.08), ("best_record_per_id", 0.3)],
)
def test_only_duplicate_candidates_are_shuffled(
    shuffling_spark, sample_dir, name, share
):
    record_count = read_table(shuffling_spark, sample_dir, "hr_records").count()
    result_df = discover_queries()[name](shuffling_spark, sample_dir)
    assert 0 < count_shuffled_rows(result_df, "full_name") < share * record_count


def test_load_parses_once_and_shuffles_few_rows(
    shuffling_spark, sample_dir, monkeypatch, capsys
):
    monkeypatch.setattr(loading, "stage", spy := Mock(wraps=loading.stage))
    lines_df = read_table(shuffling_spark, sample_dir, "hr_export_lines")
    result = loading.validate_lines(lines_df)
    dfs = [
        *(call.args[0] for call in spy.call_args_list),
        result.accepted,
        result.rejected,
    ]
    for df in dfs:
        df.explain("formatted")
    assert capsys.readouterr().out.count("split(line_text") == 1
    assert (
        0
        < sum(count_shuffled_rows(df, "line_text") for df in dfs)
        < 0.1 * lines_df.count()
    )
