"""Weighted rules that assign flags, a risk score and a risk level to the records of any table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.concurrency import run_concurrently
from rosterlint.functions.quoting import quote_name, quote_text
from rosterlint.operators.bloom import apply_where
from rosterlint.operators.checks import FlagStep, RowCheck, TableCheck
from rosterlint.operators.materialize import stage

HIGH, MEDIUM, LOW, CLEAN = LEVELS = ("HIGH", "MEDIUM", "LOW", "CLEAN")
SCORE_COLUMNS = ("risk_score", "risk_level", "total_issues")


@dataclass(frozen=True)
class RiskBands:
    """The minimum score for each risk level. Scores below `low` are clean."""

    high: int = 7
    medium: int = 3
    low: int = 1

    def __post_init__(self):
        if not self.low <= self.medium <= self.high:
            raise ValueError(f"The bands must rise from low to high: {self}")

    def level(self) -> Column:
        """Return an expression that maps `risk_score` to its risk level."""
        return F.expr(f"""CASE WHEN risk_score >= {self.high} THEN '{HIGH}'
                     WHEN risk_score >= {self.medium} THEN '{MEDIUM}'
                     WHEN risk_score >= {self.low} THEN '{LOW}' ELSE '{CLEAN}' END""")


STANDARD_BANDS = RiskBands()


@dataclass(frozen=True)
class Rule:
    """A check with its flag column name and the weight that a failure adds to the score."""

    name: str
    weight: int
    check: RowCheck | TableCheck


@dataclass(frozen=True)
class RuleSet:
    """Rules that are applied together, and the bands that map their score to a risk level."""

    rules: Sequence[Rule]
    bands: RiskBands = STANDARD_BANDS

    def __post_init__(self):
        if len(set(self.names)) < len(self.rules):
            raise ValueError(f"Rule names must be unique: {self.names}")

    def __getitem__(self, name: str) -> Rule:
        return {rule.name: rule for rule in self.rules}[name]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(rule.name for rule in self.rules)

    @property
    def weights(self) -> dict[str, int]:
        return {rule.name: rule.weight for rule in self.rules}

    def only(self, *names: str) -> "RuleSet":
        return replace(self, rules=[self[name] for name in names])

    def without(self, *names: str) -> "RuleSet":
        return self.only(*[name for name in self.names if name not in names])

    def plus(self, *rules: Rule) -> "RuleSet":
        return replace(self, rules=[*self.rules, *rules])

    def row_local(self) -> "RuleSet":
        """Return the row-level rules, which evaluate each record independently."""
        return self.only(
            *[rule.name for rule in self.rules if isinstance(rule.check, RowCheck)]
        )

    def table_wide(self) -> "RuleSet":
        """Return the table-level rules, which compare a record with other records."""
        return self.without(*self.row_local().names)

    def flag(
        self, df: DataFrame, *, among: DataFrame | None = None, reused: bool = False
    ) -> DataFrame:
        """Append one boolean flag column per rule, leaving the records otherwise unchanged.

        Table checks run their aggregations eagerly, each reading only the columns it needs. Flags
        are then computed in place, so no primary key is required and duplicates are preserved.

        If `df` is a subset, pass the full table to compare against as `among`.
        Set `reused` if the result will be read several times, to materialize the shuffled rows.
        The remaining rows are recomputed, which is cheaper than storing them.
        """
        reference_df = df if among is None else among
        measure_tasks = {
            rule.name: partial(rule.check.measure, reference_df, rule.name)
            for rule in self.table_wide().rules
        }
        flag_steps = run_concurrently(df.sparkSession, measure_tasks)
        flagged_df = df.withColumns(
            {
                rule.name: rule.check.condition(df.schema)
                for rule in self.row_local().rules
            }
        )
        shuffle_steps = {
            name: step for name, step in flag_steps.items() if step.suspects is not None
        }
        for name, flag_step in flag_steps.items():
            if name not in shuffle_steps:
                flagged_df = flag_step.add_flag(flagged_df)
        # Run shuffle steps last, so that they shuffle flags instead of the underlying values.
        if shuffle_steps:
            flagged_df = _flag_candidates(flagged_df, shuffle_steps, reused)
        input_cols = [column for column in df.columns if column not in self.names]
        return flagged_df.selectExpr(*map(quote_name, (*input_cols, *self.names)))

    def score(self, flagged_df: DataFrame) -> DataFrame:
        """Add `risk_score`, `risk_level` and `total_issues`, computed from the flag columns."""
        input_cols = [
            quote_name(column)
            for column in flagged_df.columns
            if column not in SCORE_COLUMNS
        ]
        scored_df = flagged_df.selectExpr(
            *input_cols, f"int({_weighted_sum_sql(self.weights)}) AS risk_score"
        )
        return scored_df.withColumns(
            {
                "risk_level": self.bands.level(),
                "total_issues": F.expr(_true_count_sql(self.names)),
            }
        )

    def audit(
        self, df: DataFrame, *, among: DataFrame | None = None, reused: bool = False
    ) -> DataFrame:
        """`flag` and `score` every record."""
        return self.score(self.flag(df, among=among, reused=reused))


def score_by_weighting(
    flagged_df: DataFrame,
    weightings: Mapping[str, Mapping[str, int]],
    label_col: str,
    bands: RiskBands = STANDARD_BANDS,
) -> DataFrame:
    """Return one scored row per record and named weighting scheme, computed in a single pass."""
    scores_sql = ", ".join(
        f"struct({quote_text(name)}, {_weighted_sum_sql(weights)}, {_true_count_sql(weights)})"
        for name, weights in weightings.items()
    )
    scores_type = f"array<struct<{quote_name(label_col)}: string, risk_score: bigint, total_issues: int>>"
    scored_df = flagged_df.selectExpr(
        "*", f"inline(CAST(array({scores_sql}) AS {scores_type}))"
    )
    return scored_df.withColumn("risk_level", bands.level())


def flag_counts(flags: Iterable[str]) -> list[Column]:
    """Return aggregates that count the rows with each flag set, aliased to the flag's name."""
    return [F.expr(f"count_if({flag}) AS {flag}") for flag in map(quote_name, flags)]


def _flag_candidates(
    df: DataFrame, flag_steps: Mapping[str, FlagStep], reused: bool
) -> DataFrame:
    """Evaluate flags only for rows that may fail a check. Other rows pass without a shuffle."""

    def add_flags(candidates_df: DataFrame) -> DataFrame:
        for step in flag_steps.values():
            candidates_df = step.add_flag(candidates_df)
        return stage(candidates_df) if reused else candidates_df

    is_candidate = reduce(or_, (step.suspects for step in flag_steps.values()))
    flagged_df = apply_where(df.drop(*flag_steps), is_candidate, add_flags)
    return flagged_df.withColumns(
        {flag: F.expr(f"{quote_name(flag)} IS TRUE") for flag in flag_steps}
    )


def _weighted_sum_sql(weights: Mapping[str, int]) -> str:
    terms = [
        f"if({quote_name(flag)}, {weight:d}L, 0L)" for flag, weight in weights.items()
    ]
    return " + ".join(terms) or "0L"


def _true_count_sql(flags: Iterable[str]) -> str:
    return " + ".join(f"if({quote_name(flag)}, 1, 0)" for flag in flags) or "0"
