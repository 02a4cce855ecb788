"""Tests for sampling and trained models, including evaluation on holdout data."""

import math
from collections import defaultdict
from datetime import date, datetime
from random import Random
from statistics import mean, median, mode

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from rosterlint import audit
from rosterlint.hr import (
    anomalies,
    department_model,
    repairs,
    reviews,
    salary_model,
    sampling,
)
from rosterlint.hr.checks import FLAGS
from rosterlint.plans import estimates
from rosterlint.plans.registry import get_equivalent_sql, discover_queries
from rosterlint.sources.tables import TABLE_SCHEMAS, read_table
from tests.builders import AUDIT_DATE, employee, employee_id, frame
from tests.compare import assert_same_rows

_WITHOUT_SQL = [
    name for name, query in discover_queries().items() if not get_equivalent_sql(query)
]
_HOLDOUT_PREDICATE = "pmod(hash(employee_id), 5) = 0"


@pytest.fixture(scope="module")
def employees(spark, sample_dir):
    return read_table(spark, sample_dir, "hr_employees")


@pytest.fixture(scope="module")
def verdicts(spark, sample_dir):
    return read_table(spark, sample_dir, "audit_reviews")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_typical_employees(count: int) -> list[dict]:
    """Build sales clerks and higher-paid lawyers, with salaries within 5% of the role's base."""
    rng = Random(1)
    jobs = [("Sales", "Clerk", 40_000), ("Legal", "Lawyer", 100_000)]
    records = []
    for i in range(count):
        department, role, base_salary = jobs[i % 2]
        salary = round(base_salary * rng.uniform(0.95, 1.05))
        records.append(employee(i, department=department, job_role=role, salary=salary))
    return records


@pytest.mark.parametrize("name", _WITHOUT_SQL)
def test_result_is_independent_of_join_strategy(
    spark, shuffling_spark, awkward_dir, name
):
    query = discover_queries()[name]
    assert_same_rows(query(shuffling_spark, awkward_dir), query(spark, awkward_dir))


@pytest.mark.parametrize("name", _WITHOUT_SQL)
def test_empty_input_returns_only_fixed_rows(spark, empty_dir, name):
    expected_counts = {"approx_field_profile": 15, "learned_risk_weights": 12}
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == expected_counts.get(name, 0)


def test_review_sample_is_uniform_within_each_stratum(spark, data_dir):
    audited_df = audit(read_table(spark, data_dir, "hr_employees"))
    strata = defaultdict(list)
    sample_by_stratum = defaultdict(list)
    for row in audited_df.orderBy("employee_id").collect():
        strata[row.department or None, row.risk_level].append(row.employee_id)
    sample = sampling.review_sample(audited_df, seed=42).collect()
    for row in sample:
        sample_by_stratum[row.department, row.risk_level].append(row)

    assert sample_by_stratum.keys() == strata.keys()
    relative_ranks = []
    for stratum, members in strata.items():
        rows, size = sample_by_stratum[stratum], min(20, len(members))
        assert sorted(row.draw_no for row in rows) == list(range(1, size + 1))
        assert {row[-2:] for row in rows} == {(len(members), len(members) / size)}
        relative_ranks += [
            (members.index(row.employee_id) + 0.5) / len(members) for row in rows
        ]
    assert len({row.employee_id for row in sample}) == len(sample)
    assert mean(relative_ranks) == pytest.approx(
        0.5, abs=4 / math.sqrt(12 * len(relative_ranks))
    )
    assert_same_rows(sampling.review_sample(audited_df.repartition(7), seed=42), sample)
    assert set(sampling.review_sample(audited_df, seed=43).collect()) != set(sample)


def test_learned_weights_match_spark_ml(spark, data_dir):
    audited_df = audit(read_table(spark, data_dir, "hr_employees"))
    reviews_df = read_table(spark, data_dir, "audit_reviews")
    train_df = audited_df.join(reviews_df.filter("confirmed IN (0, 1)"), "employee_id")
    features_df = VectorAssembler(
        inputCols=list(FLAGS), outputCol="features"
    ).transform(train_df)
    regression = LogisticRegression(
        labelCol="confirmed",
        regParam=2 * reviews.REGULARIZATION_STRENGTH,
        standardization=False,
        tol=1e-10,
    )
    reference_model = regression.fit(features_df)

    weights = reviews.fit_flag_weights(audited_df, reviews_df).collect()
    assert [row.term for row in weights] == ["intercept", *FLAGS]
    expected = [reference_model.intercept, *reference_model.coefficients]
    assert [row.coefficient for row in weights] == pytest.approx(expected, abs=1e-3)
    counts = train_df.select(F.count("*"), *map(F.count_if, FLAGS)).first()
    assert tuple(row.example_count for row in weights) == counts


def test_single_class_labels_yield_null_coefficients(employees, verdicts):
    weights_df = reviews.fit_flag_weights(
        audit(employees), verdicts.filter("confirmed = 1")
    )
    assert {row.coefficient for row in weights_df.collect()} == {None}


def test_weight_is_finite_under_perfect_separation(spark):
    records = [employee(i, phone="1" if i % 2 else None) for i in range(40)]
    rows = [(n, employee_id(n), datetime(2024, 8, 1), 1 - n % 2) for n in range(40)]
    reviews_df = frame(spark, rows, TABLE_SCHEMAS["audit_reviews"])
    weights_df = reviews.fit_flag_weights(audit(frame(spark, records)), reviews_df)
    weights = dict(weights_df.select("term", "coefficient").collect())
    assert 5 < weights["missing_phone"] < 15
    assert weights["missing_pan"] == 0


def test_outcome_model_generalizes_to_temporal_holdout(employees, verdicts):
    audited_df = audit(employees)
    is_holdout = F.to_date("reviewed_at") >= estimates.LEARN_BEFORE
    model = reviews.predict_outcomes(
        audited_df, verdicts, estimates.LEARN_BEFORE, AUDIT_DATE
    )
    holdout = (
        verdicts.filter(is_holdout).dropna().join(model.scores, "employee_id").collect()
    )

    def roc_auc(score_col: str) -> float:
        positives, negatives = (
            [row[score_col] for row in holdout if row.confirmed == label]
            for label in (1, 0)
        )
        return mean(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )

    metrics = {row.predictor: row for row in model.quality.collect()}
    brier_score = mean((row.probability - row.confirmed) ** 2 for row in holdout)
    assert metrics["model"][1:] == pytest.approx(
        (len(holdout), roc_auc("probability"), brier_score)
    )
    assert metrics["risk_score"].roc_auc == pytest.approx(roc_auc("risk_score"))
    assert metrics["model"].roc_auc > metrics["risk_score"].roc_auc - 0.02
    assert brier_score < metrics["base_rate"].squared_error

    flipped_df = verdicts.withColumn(
        "confirmed", F.abs(F.col("confirmed") - is_holdout.cast("int"))
    )
    retrained = reviews.predict_outcomes(
        audited_df, flipped_df, estimates.LEARN_BEFORE, AUDIT_DATE
    )
    assert_same_rows(retrained.scores, model.scores)


def test_outcome_model_learns_defect_not_covered_by_checks(spark):
    records = [employee(i, age=55 if i % 4 == 0 else 30) for i in range(200)]
    train_ts = datetime(2024, 10, 31, 23, 59)
    test_ts = datetime(2024, 11, 1)
    rows = [
        (n, employee_id(n), train_ts if n < 100 else test_ts, int(n % 4 == 0))
        for n in range(200)
    ]
    invalid_rows = [
        (901, None, train_ts, 1),
        (902, "E0001", None, 1),
        (903, "E0001", test_ts, None),
    ]
    reviews_df = frame(spark, rows + invalid_rows, TABLE_SCHEMAS["audit_reviews"])
    audited_df = audit(frame(spark, [*records, {"employee_id": "all blank"}]))
    model = reviews.predict_outcomes(
        audited_df, reviews_df, date(2024, 11, 1), AUDIT_DATE
    )
    expected = [("model", 100, 1.0), ("risk_score", 100, 0.5), ("base_rate", 100, 0.5)]
    assert_same_rows(model.quality.drop("squared_error"), expected)
    assert model.scores.filter("probability BETWEEN 0 AND 1").count() == 201


def test_salary_model_beats_role_median_baseline_on_holdout(employees):
    masked_df = employees.withColumn(
        "salary", F.expr(f"if({_HOLDOUT_PREDICATE}, NULL, salary)")
    )
    predictions_df = salary_model.expected_salaries(masked_df)
    predicted = dict(predictions_df.select("employee_id", "expected_salary").collect())
    role_medians = dict(
        masked_df.filter("salary > 0")
        .groupBy("job_role")
        .agg(F.median("salary"))
        .collect()
    )
    holdout = employees.filter(f"{_HOLDOUT_PREDICATE} AND salary > 0").collect()

    model_error = median(
        abs(predicted[row.employee_id] / float(row.salary) - 1) for row in holdout
    )
    baseline_error = median(
        abs(role_medians.get(row.job_role, 0) / float(row.salary) - 1)
        for row in holdout
    )
    assert model_error < baseline_error


def test_salary_model_is_robust_to_outliers_and_unknown_roles(spark):
    invalid_records = [
        employee(901, salary=4_000_000),
        employee(902, salary=None),
        employee(
            903, salary=-1, job_role="Unheard of", department=None, join_date=None
        ),
    ]
    predictions_df = salary_model.expected_salaries(
        frame(spark, make_typical_employees(200) + invalid_records)
    )
    flagged = {
        row[0]: row.expected_salary
        for row in predictions_df.filter("needs_review").collect()
    }
    assert flagged.keys() == {"E0901", "E0902", "E0903"}
    assert flagged["E0901"] == flagged["E0902"] == pytest.approx(40_000, rel=0.03)
    assert 38_000 < flagged["E0903"] < 105_000


def test_department_imputation_is_as_accurate_as_role_mode_on_holdout(employees):
    masked_df = employees.withColumn(
        "department", F.expr(f"if({_HOLDOUT_PREDICATE}, '', department)")
    )
    predicted = {
        row[0]: row[2]
        for row in department_model.impute_departments(masked_df).collect()
    }
    departments_by_role = defaultdict(list)
    for row in masked_df.filter("department <> ''").collect():
        departments_by_role[row.job_role].append(row.department)
    holdout = employees.filter(f"{_HOLDOUT_PREDICATE} AND department <> ''").collect()
    holdout = [row for row in holdout if row.job_role in departments_by_role]

    model_accuracy = mean(
        predicted[row.employee_id] == row.department for row in holdout
    )
    baseline_accuracy = mean(
        mode(departments_by_role[row.job_role]) == row.department for row in holdout
    )
    assert model_accuracy > baseline_accuracy - 0.02
    assert all(
        predicted[row.employee_id] in departments_by_role[row.job_role]
        for row in holdout
    )


def test_salary_distinguishes_departments_that_share_a_role(spark):
    records = [
        {**record, "job_role": "Analyst"} for record in make_typical_employees(201)
    ]
    records += [
        employee(901, job_role="Analyst", department=None, salary=100_000),
        employee(902, job_role="Analyst", department="", salary=40_000),
        employee(903, job_role=None, department=None, salary=None, join_date=None),
    ]
    imputed_df = department_model.impute_departments(frame(spark, records)).filter(
        "imputed"
    )
    expected = [("E0901", "Legal"), ("E0902", "Sales"), ("E0903", "Sales")]
    assert_same_rows(imputed_df.select("employee_id", "predicted_department"), expected)


def test_anomalies_that_pass_all_checks_rank_first_with_reasons(spark):
    overrides_by_reason = {
        "salary_for_role": {"salary": 100_000},
        "role_for_department": {"department": "Legal", "salary": 40_000},
        "age_for_birth_date": {"age": 55},
        "phone_format": {"phone": "ask reception"},
        "email_domain": {"email": "someone@exmaple.test"},
        "status_spelling": {"employment_status": "ACTIVE "},
    }
    anomalous = [
        employee(901 + i, **values)
        for i, values in enumerate(overrides_by_reason.values())
    ]
    employees_df = frame(spark, make_typical_employees(400) + anomalous)
    assert audit(employees_df).filter("risk_score > 0").isEmpty()

    ranked = anomalies.anomaly_scores(employees_df, AUDIT_DATE).collect()
    top = ranked[: len(anomalous)]
    rest = ranked[len(anomalous) :]
    for row, reason in zip(
        sorted(top, key=lambda row: row.employee_id), overrides_by_reason
    ):
        assert reason in row.reasons
    assert {(row.anomaly_rank, row.anomaly_score, row.reasons) for row in rest} == {
        (7, 0, "")
    }
    assert len(rest) == 400


def test_repairs_are_suggested_only_for_repairable_errors(spark):
    # Synthetic errors: (field, corrupted value, expected suggestion, expected reason).
    cases = [
        ("department", " SALES", "Sales", "usual_spelling"),
        ("email", "Pat@Example.com\n", "pat@example.com", "case_or_spacing"),
        ("pan_number", " abcde1234f", "ABCDE1234F", "case_or_spacing"),
        ("age", 999, "30", "from_birth_date"),
        ("age", None, "30", "from_birth_date"),
        ("salary", -41_000, "41000.00", "wrong_sign"),
        ("salary", 410_000, "41000.00", "extra_zero"),
        ("salary", 4_100_000, "41000.00", "two_extra_zeros"),
        ("salary", 3500, "42000.00", "monthly_pay"),
    ]
    unrepairable = [
        employee(
            801, email="No Mail", pan_number="abc", salary=9_999_999_999, department=" "
        ),
        employee(802, age=999, date_of_birth=date(1900, 1, 1), salary=None),
    ]
    corrupted = [
        employee(901 + i, **{case[0]: case[1]}) for i, case in enumerate(cases)
    ]
    employees_df = frame(spark, make_typical_employees(200) + unrepairable + corrupted)
    expected = [
        (employee_id(901 + i), case[0], *case[2:]) for i, case in enumerate(cases)
    ]
    suggestions_df = repairs.repair_suggestions(employees_df, AUDIT_DATE)
    assert_same_rows(suggestions_df.drop("field_value", "needs_review"), expected)
