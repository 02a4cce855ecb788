"""Evaluate the risk score against manual review outcomes and fit alternative models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.functions.bits import pack_bits, unpack_bits
from rosterlint.hr.checks import FLAGS, STANDARD_RULES
from rosterlint.hr.consistency import cross_field_conditions
from rosterlint.hr.listings import has_expired_contract
from rosterlint.operators.logistic import fit_logistic, evaluate_predictors
from rosterlint.operators.materialize import checkpoint_summary

# L2 penalty that keeps the coefficients of rare flags from growing too large.
REGULARIZATION_STRENGTH = 0.0005


def _count_labels_per_employee(reviews: DataFrame, *period_columns: str) -> DataFrame:
    """Count labeled reviews (`examples`) and confirmed issues (`positives`) per employee.

    Aggregating before the join reduces a frequently reviewed employee to one row per period.
    """
    labeled = reviews.filter("confirmed IN (0, 1)").groupBy(
        "employee_id", *period_columns
    )
    return labeled.agg(
        F.expr("count(*) AS examples"), F.expr("sum(confirmed) AS positives")
    )


def _label_count_aggregates() -> list[Column]:
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("examples", "positives")
    ]


def _count_labels_by_features(
    employees: DataFrame,
    reviews: DataFrame,
    features: Sequence[str],
    *period_columns: str,
) -> DataFrame:
    """Count `examples` and `positives` for each combination of boolean features."""
    reviewed = employees.join(
        _count_labels_per_employee(reviews, *period_columns), "employee_id"
    )
    bitmask = F.expr(f"{pack_bits(features)} AS pattern")
    counts = checkpoint_summary(
        reviewed.groupBy(bitmask, *period_columns).agg(*_label_count_aggregates())
    )
    unpacked = unpack_bits("pattern", features)
    return counts.selectExpr(
        "*", *[f"{is_set} AS {name}" for name, is_set in unpacked.items()]
    )


def evaluate_score_cutoffs(audited: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute workload, precision and recall at each score cutoff, to help tune the risk bands.

    Each row covers the employees scoring at least `cutoff`. `precision` is the fraction of their
    reviews that confirmed an issue, and `recall` is their share of all confirmed issues.
    """
    reviewed = audited.join(_count_labels_per_employee(reviews), "employee_id", "left")
    per_score = reviewed.groupBy(F.col("risk_score").alias("cutoff")).agg(
        F.count("*").alias("employees"), *_label_count_aggregates()
    )
    # Unpartitioned windows are safe here: there is only one row per distinct score.
    cumulative_window = Window.orderBy(F.desc("cutoff"))
    examples, positives = (
        F.sum(name).over(cumulative_window) for name in ("examples", "positives")
    )
    cutoffs = per_score.select(
        "cutoff",
        F.sum("employees").over(cumulative_window).alias("employees"),
        examples.alias("reviews"),
        F.try_divide(positives, examples).alias("precision"),
        F.try_divide(positives, F.sum("positives").over(Window.partitionBy())).alias(
            "recall"
        ),
    )
    return cutoffs.orderBy("cutoff")


def fit_flag_weights(
    audited: DataFrame, reviews: DataFrame, penalty: float = REGULARIZATION_STRENGTH
) -> DataFrame:
    """Fit each flag's log-odds coefficient for a confirmed issue; include its standard weight."""
    counts = _count_labels_by_features(audited, reviews, FLAGS)
    model = fit_logistic(counts, FLAGS, penalty)
    coefficients = {"intercept": model.intercept, **model.coefficients} if model else {}
    conditions = {"intercept": F.lit(True), **{flag: F.col(flag) for flag in FLAGS}}
    terms = [
        F.struct(
            F.lit(term).alias("term"),
            F.coalesce(F.sum(F.when(condition, F.col("examples"))), F.lit(0)).alias(
                "example_count"
            ),
            F.lit(STANDARD_RULES.weights.get(term))
            .cast("int")
            .alias("standard_weight"),
            F.lit(coefficients.get(term)).cast("double").alias("coefficient"),
        )
        for term, condition in conditions.items()
    ]
    return counts.agg(F.array(*terms).alias("terms")).select(F.inline("terms"))


@dataclass(frozen=True)
class OutcomeModel:
    """Per-employee probabilities of a confirmed issue (`scores`) and test metrics (`quality`)."""

    scores: DataFrame
    quality: DataFrame


def predict_outcomes(
    audited: DataFrame, reviews: DataFrame, split_date: date, audit_date: date
) -> OutcomeModel:
    """Train a model on reviews before `split_date` and evaluate it on reviews from that date on.

    The features are the audit flags plus issues that no standard check covers. Metrics are also
    reported for two baselines: the standard risk score and the training set's base rate.
    """
    extra_features = {
        **cross_field_conditions(audit_date),
        "inactive": F.col("employment_status") == "Inactive",
        "contract_expired": has_expired_contract(audit_date),
        "zero_salary": F.col("salary") == 0,
    }
    employee_features = audited.withColumns(
        {
            name: F.coalesce(condition, F.lit(False))
            for name, condition in extra_features.items()
        }
    )
    features = [*FLAGS, *extra_features]
    dated_reviews = reviews.filter(F.isnotnull("reviewed_at"))
    dated_reviews = dated_reviews.withColumn(
        "training", F.to_date("reviewed_at") < split_date
    )
    counts = STANDARD_RULES.score(
        _count_labels_by_features(
            employee_features, dated_reviews, features, "training"
        )
    )

    training = counts.filter("training")
    base_rate = _base_rate(training)
    model = fit_logistic(training, features, REGULARIZATION_STRENGTH)
    probability = model.probability() if model else base_rate
    predictors = {
        "model": probability,
        "risk_score": F.col("risk_score"),
        "base_rate": base_rate,
    }
    metrics = evaluate_predictors(counts.filter("NOT training"), predictors)
    is_probability = F.col("predictor") != "risk_score"
    return OutcomeModel(
        scores=employee_features.select(
            "employee_id", "risk_score", probability.alias("probability")
        ),
        quality=metrics.withColumn(
            "squared_error", F.when(is_probability, F.col("squared_error"))
        ),
    )


def _base_rate(counts: DataFrame) -> Column:
    """Return the fraction of labeled reviews that confirmed an issue, or 0.5 if there are none."""
    (rate,) = counts.agg(F.sum("positives") / F.sum("examples")).first()
    return F.lit(0.5 if rate is None else rate)
