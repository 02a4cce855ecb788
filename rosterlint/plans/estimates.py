"""Sketches, samples and models, tested on error bounds and held-out accuracy, not against SQL."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr import (
    anomalies,
    department_model,
    reviews,
    salaries,
    salary_model,
    sampling,
)
from rosterlint.operators import sketches
from rosterlint.plans.common import (
    AUDIT_DATE,
    SEED,
    load_audited_employees,
    employees,
    load_records,
)
from rosterlint.sources.tables import read_table

logger = logging.getLogger(__name__)

LEARN_BEFORE = date(2024, 11, 1)


def approx_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column cheaply with a missing value count and an approximate distinct count."""
    return sketches.profile_columns(load_records(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per department, giving ranges robust to data entry errors."""
    return salaries.salary_percentiles(load_records(spark, data_dir))


def frequent_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: values that reach 0.5% frequency in a high-cardinality column."""
    columns = ("email", "phone", "pan_number", "manager_id")
    return sketches.find_frequent_values(
        load_records(spark, data_dir), columns, share=0.005, tolerance=0.001
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Draw a reproducible stratified sample of 20 employees per department and risk level."""
    return sampling.review_sample(load_audited_employees(spark, data_dir), seed)


def learned_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit check weights to manual review outcomes and return them with the configured weights."""
    audit_reviews = read_table(spark, data_dir, "audit_reviews")
    return reviews.fit_flag_weights(
        load_audited_employees(spark, data_dir), audit_reviews
    )


def _fit_outcome_model(
    spark: SparkSession, data_dir: str, learn_before: date
) -> reviews.OutcomeModel:
    audited = load_audited_employees(spark, data_dir)
    audit_reviews = read_table(spark, data_dir, "audit_reviews")
    return reviews.predict_outcomes(audited, audit_reviews, learn_before, AUDIT_DATE)


def review_outcome_scores(
    spark: SparkSession, data_dir: str, learn_before: date = LEARN_BEFORE
) -> DataFrame:
    """Predict the probability that a review confirms an issue per employee; log model metrics."""
    model = _fit_outcome_model(spark, data_dir, learn_before)
    for metrics in model.quality.collect():
        logger.info("Quality on reviews since %s: %s", learn_before, metrics.asDict())
    return model.scores


def review_model_quality(
    spark: SparkSession, data_dir: str, learn_before: date = LEARN_BEFORE
) -> DataFrame:
    """Compare the outcome model with the standard risk score on held-out reviews."""
    return _fit_outcome_model(spark, data_dir, learn_before).quality


def expected_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employee's salary to impute missing values and flag implausible ones."""
    return salary_model.expected_salaries(employees(spark, data_dir))


def department_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employee's department so that missing values can be imputed for reporting."""
    return department_model.impute_departments(employees(spark, data_dir))


def record_anomaly_scores(
    spark: SparkSession, data_dir: str, audit_date: date = AUDIT_DATE
) -> DataFrame:
    """Rank records by how anomalous their values and value combinations are, with reasons."""
    return anomalies.anomaly_scores(load_records(spark, data_dir), audit_date)
