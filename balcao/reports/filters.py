"""Dashboard filters, single-pass totals for multiple selections, and facet counts."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from balcao.functions.calendar import is_in_period
from balcao.functions.expressions import named, explode_rows, quoted, quoted_list


class FilterError(ValueError):
    """Raised when a report receives an unsupported filter."""


@dataclass(frozen=True)
class Filters:
    """A filter selection. Active filters are combined with AND; strings match exactly and nulls never match.

    ``period`` is an inclusive range of sale dates. The other filters accept one or more values.
    """

    period: tuple[date, date] | None = None
    channel: str | Sequence[str] = ()
    region: str | Sequence[str] = ()
    category: str | Sequence[str] = ()
    brand: str | Sequence[str] = ()
    segment: str | Sequence[str] = ()
    price_class: str | Sequence[str] = ()

    def by_column(self) -> dict[str, str]:
        """Return the SQL condition for each active filter, keyed by column name."""
        conditions = {
            column: f"{column} IN ({quoted_list([values] if isinstance(values, str) else values)})"
            for column, values in vars(self).items()
            if column != "period" and values
        }
        if self.period:
            conditions["sale_date"] = is_in_period("sale_date", self.period)
        return conditions

    def only(self, *supported: str) -> Self:
        """Return this selection unchanged, or raise ``FilterError`` if an active filter is not in ``supported``."""
        if unsupported := [
            name
            for name, values in vars(self).items()
            if values and name not in supported
        ]:
            raise FilterError(
                f"this report filters by {', '.join(supported)}, not by {', '.join(unsupported)}"
            )
        return self

    def condition(self, on: Collection[str] | None = None) -> str:
        """Combine the active filters into one SQL condition, optionally restricted to the columns in ``on``."""
        return (
            " AND ".join(
                sql
                for column, sql in self.by_column().items()
                if on is None or column in on
            )
            or "true"
        )


NO_FILTERS = Filters()


def totals_by_selection(
    rows: DataFrame, selections: Mapping[str, Filters], **metric_exprs: str
) -> DataFrame:
    """Sum each expression in a single pass, returning one row per named ``selection``. Sums are 0 if no rows match."""
    sums, entries = {}, []
    for index, (selection, filters) in enumerate(selections.items()):
        for name, expr in metric_exprs.items():
            sums[f"{name}_{index}"] = (
                f"coalesce(sum({expr}) FILTER (WHERE {filters.condition()}), 0)"
            )
        entries.append(
            {
                "selection": quoted(selection),
                **{name: f"{name}_{index}" for name in metric_exprs},
            }
        )
    return rows.agg(*named(**sums)).selectExpr(explode_rows(entries))


def facet_counts(rows: DataFrame, fields: Sequence[str], filters: Filters) -> DataFrame:
    """For each field value, count the rows matching the other fields' filters and flag whether it is selected."""
    facets_expr = explode_rows(
        {
            "field": quoted(field),
            "value": f"string({field})",
            "selected": f"({filters.condition(on=[field])}) IS TRUE",
            "shown": f"if({filters.condition(on=set(fields) - {field})}, row_count, 0)",
        }
        for field in fields
    )
    return (
        rows.groupBy(*fields)
        .agg(*named(row_count="count(*)"))
        .selectExpr(facets_expr)
        .groupBy("field", "value")
        .agg(*named(matching_rows="sum(shown)", selected="bool_or(selected)"))
    )
