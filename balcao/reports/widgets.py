"""Compute all of a dashboard's counters and charts in a single pass over its table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from balcao.functions.expressions import (
    case_when,
    create_literal_df,
    named,
    explode_rows,
    quoted,
)

ALL = "all"


@dataclass(frozen=True)
class Widget:
    """A dashboard counter, or a chart if ``label`` is set.

    ``value`` is a SQL expression over the dashboard's summed measures. ``label`` and ``series`` are string-valued SQL
    expressions over its dimensions.
    """

    name: str
    value: str
    label: str | None = None
    series: str | None = None


def build_dashboard(
    rows: DataFrame,
    dimensions: Sequence[str],
    widgets: Sequence[Widget],
    **measures: str,
) -> DataFrame:
    """Return one ``value`` per ``widget``, ``label`` and ``series``. Counters are included even for empty input.

    ``measures`` are pre-aggregated once by ``dimensions``; each widget then rolls up that small set of subtotals.
    """
    subtotals_df = rows.groupBy(*dimensions).agg(
        *named(**{name: f"sum({expr})" for name, expr in measures.items()})
    )
    explode_expr = explode_rows(
        {
            "widget": quoted(widget.name),
            "label": widget.label or quoted(ALL),
            "series": widget.series or quoted(ALL),
        }
        for widget in widgets
    )
    counters_df = create_literal_df(
        rows.sparkSession,
        [(widget.name, ALL, ALL) for widget in widgets if not widget.label],
        "widget string, label string, series string",
    )
    value_expr = case_when(
        "widget",
        {widget.name: f"cast({widget.value} AS decimal(24,6))" for widget in widgets},
    )
    return (
        subtotals_df.selectExpr(explode_expr, *measures)
        .unionByName(counters_df, allowMissingColumns=True)
        .groupBy("widget", "label", "series")
        .agg(*named(**{name: f"coalesce(sum({name}), 0)" for name in measures}))
        .selectExpr("widget", "label", "series", f"{value_expr} AS value")
    )


# Rank of each bar within its chart, by descending value.
RANK_BY_VALUE_DESC = (
    "row_number() OVER (PARTITION BY widget ORDER BY value DESC, label NULLS LAST)"
)
