"""Named row-level validation rules. A condition that evaluates to null counts as a violation."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from balcao.functions.expressions import named, explode_rows, quoted


def not_null_rules(*columns: str) -> dict[str, str]:
    """Build a not-null rule for each column. Empty strings pass."""
    return {f"{column}_present": f"{column} IS NOT NULL" for column in columns}


def positive_rules(*columns: str) -> dict[str, str]:
    """Build rules requiring each column to be greater than zero."""
    return {f"{column}_positive": f"{column} > 0" for column in columns}


@dataclass(frozen=True, eq=False)
class Rules:
    """A set of SQL conditions keyed by rule name."""

    conditions: Mapping[str, str]

    @property
    def all_met(self) -> str:
        """SQL condition that is true when a row passes every rule."""
        return (
            " AND ".join(f"({condition})" for condition in self.conditions.values())
            or "true"
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass every rule."""
        return rows.filter(self.all_met)

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that violate any rule, with the violated rule names in ``broken_rules``."""
        name_exprs = ", ".join(
            f"if({condition}, NULL, {quoted(name)})"
            for name, condition in self.conditions.items()
        )
        return rows.filter(f"({self.all_met}) IS NOT TRUE").selectExpr(
            "*", f"concat_ws(',', {name_exprs}) AS broken_rules"
        )

    def watch(
        self, rows: DataFrame, **extra_metrics: str
    ) -> tuple[DataFrame, Observation]:
        """Attach an ``Observation`` to ``rows`` and return both, so a write collects metrics without an extra pass.

        The metrics are ``checked_rows``, ``violating_rows``, each rule's violation count, and ``extra_metrics``.
        """
        observation = Observation()
        return (
            rows.observe(observation, *self._counts(), *named(**extra_metrics)),
            observation,
        )

    def tally(self, rows: DataFrame, **extra_metrics: str) -> dict[str, Any]:
        """Eagerly compute the same metrics as ``watch``, without writing any data."""
        return rows.agg(*self._counts(), *named(**extra_metrics)).first().asDict()

    def report(self, rows: DataFrame, table_name: str) -> DataFrame:
        """Return one row per rule with the number of rows checked and the number of violations."""
        unpivot_expr = explode_rows(
            {
                "rule_name": quoted(name),
                "checked_rows": "checked_rows",
                "violations": name,
            }
            for name in self.conditions
        )
        return rows.agg(*self._counts()).selectExpr(
            f"{quoted(table_name)} AS table_name", unpivot_expr
        )

    def _counts(self) -> list[Column]:
        conditions = {"violating_rows": self.all_met, **self.conditions}
        violations = {
            name: f"count_if(({condition}) IS NOT TRUE)"
            for name, condition in conditions.items()
        }
        return named(checked_rows="count(*)", **violations)
