"""Data-quality audits and risk scoring of employee records on Apache Spark."""

from rosterlint.hr.checks import STANDARD_RULES, audit
from rosterlint.operators.checks import (
    Below,
    Duplicate,
    Fails,
    Mismatch,
    Missing,
    Outlier,
)
from rosterlint.operators.scoring import RiskBands, Rule, RuleSet
from rosterlint.session import build_session

__all__ = [
    "STANDARD_RULES",
    "Below",
    "Duplicate",
    "Fails",
    "Mismatch",
    "Missing",
    "Outlier",
    "RiskBands",
    "Rule",
    "RuleSet",
    "audit",
    "build_session",
]
