"""Config-driven data quality rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.text import sql_string_literal

WARN = "warn"
DROP = "drop"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. A row fails if it evaluates to false or null; `drop` removes the row, `warn` keeps it."""

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self):
        if self.action not in (WARN, DROP):
            raise ValueError(
                f"rule {self.name!r} has the unknown action {self.action!r}"
            )

    def fails(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")


def keep_condition(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate matching the rows that pass every `drop` rule."""
    return (
        " AND ".join(f"({rule.condition})" for rule in rules if rule.action == DROP)
        or "true"
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove the rows that fail a `drop` rule."""
    return df.filter(keep_condition(rules))


def get_rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `enforce_rules` removes."""
    return df.filter(f"({keep_condition(rules)}) IS NOT TRUE")


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row fails, in rule order, or an empty string if all pass."""
    return F.concat_ws(",", *(F.when(rule.fails(), rule.name) for rule in rules))


def count_rule_results(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count passed and failed rows per rule and `by` group in a single scan."""
    result_exprs = [
        f"({sql_string_literal(rule.name)} AS rule_name, {sql_string_literal(rule.action)} AS rule_action,"
        f" count_if({rule.condition}) AS passed_count, count(*) - count_if({rule.condition}) AS failed_count)"
        for rule in rules
    ]
    totals = df.groupBy(*by).agg(F.expr(f"array({', '.join(result_exprs)}) AS results"))
    return totals.selectExpr(*by, "inline(results)")
