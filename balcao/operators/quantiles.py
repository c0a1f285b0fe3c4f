"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from balcao.functions import money
from balcao.functions.expressions import named
from balcao.operators.ordered import group_total, with_window_columns, running_total


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[Fraction],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the value at position ``ceil(n * p)`` of each group's ``n`` ascending rows, for each probability ``p``.

    ``value_col`` must contain integers or amounts in cents. The result has the ``within`` columns, ``row_count``
    and a ``quantiles`` array, in the same ascending order as ``probabilities``. Rows are first aggregated into a
    histogram, so ties add no cost and no task has to collect all of a group's values.
    """
    histogram = df.groupBy(*within, value_col).agg(*named(_rows="count(*)"))
    cumulative = with_window_columns(
        histogram,
        within=within,
        order_by=[value_col],
        slice_by=money.amount_bucket(value_col),
        _through=running_total("_rows"),
        _total=group_total("_rows"),
    )
    conditions = [
        f"_through * {p.denominator} >= _total * {p.numerator}" for p in probabilities
    ]
    quantiles = ", ".join(
        f"min({value_col}) FILTER (WHERE {condition})" for condition in conditions
    )
    return cumulative.groupBy(*within).agg(
        *named(row_count="max(_total)", quantiles=f"array({quantiles})")
    )
