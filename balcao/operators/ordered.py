"""Ranks, running totals, lag/lead and as-of joins over groups of any size.

A native window function sends a whole group to one task, and a global rank sends the whole table. Instead,
``with_window_columns`` splits the ordered rows into slices and evaluates the window in each. One summary row per slice
then carries state across the group's slice boundaries, such as the preceding row count, sum or last value.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from balcao.functions.expressions import named
from balcao.operators.joins import null_safe_join
from balcao.storage.scratch import checkpoint_eagerly

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class OrderedColumn:
    """A window function decomposed into four SQL templates.

    ``in_slice`` evaluates the function within one slice, producing ``{own}``. ``slice_summary`` aggregates a slice
    into ``{summary}``. ``from_other_slices`` is a window over those summaries, producing ``{carried}``.
    ``combined`` computes the final result; its ``{carried}`` is null when the group fits in one slice.
    """

    in_slice: str
    slice_summary: str
    from_other_slices: str
    combined: str


def running_total(value: str) -> OrderedColumn:
    """Return the group's cumulative sum of ``value`` through the current row, or 0 if all those values are null."""
    return OrderedColumn(
        f"sum({value}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        f"sum({value})",
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "coalesce({own}, 0) + coalesce({carried}, 0)",
    )


def row_number() -> OrderedColumn:
    """Return the 1-based row number within the group."""
    return running_total("1L")


def group_total(value: str) -> OrderedColumn:
    """Return the sum of ``value`` over the whole group."""
    return OrderedColumn(
        f"sum({value}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        f"sum({value})",
        f"sum({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        "coalesce({carried}, {own})",
    )


def forward_fill(value: str) -> OrderedColumn:
    """Return the last non-null ``value`` up to and including the current row."""
    return OrderedColumn(
        f"last({value}, true) OVER ({{window}} {_CUMULATIVE_FRAME})",
        f"max_by({value}, {{order}}) FILTER (WHERE {value} IS NOT NULL)",
        f"last({{summary}}, true) OVER ({{window}} {_PRECEDING_FRAME})",
        "coalesce({own}, {carried})",
    )


def lag(value: str) -> OrderedColumn:
    """Return ``value`` from the previous row in the group."""
    return _offset_column(value, "lag", "max_by")


def lead(value: str) -> OrderedColumn:
    """Return ``value`` from the next row in the group."""
    return _offset_column(value, "lead", "min_by")


def _offset_column(value: str, offset_func: str, boundary_agg: str) -> OrderedColumn:
    """Build a lag or lead column, wrapping the value in a struct to distinguish a null from a slice boundary."""
    value_struct = f"named_struct('value', {value})"
    return OrderedColumn(
        f"{offset_func}({value_struct}) OVER ({{window}})",
        f"{boundary_agg}({value_struct}, {{order}})",
        f"{offset_func}({{summary}}) OVER ({{window}})",
        "coalesce({own}, {carried}).value",
    )


def with_window_columns(
    rows: DataFrame,
    *,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    slice_by: str | None = None,
    **columns: OrderedColumn,
) -> DataFrame:
    """Add window ``columns`` to ``rows``, partitioned by ``within`` and sorted ascending by ``order_by`` expressions.

    By default, slices are equal-sized range partitions chosen by sampling. They are checkpointed so both consumers see
    the same ranges even if an executor is lost. To skip sampling and keep the result lazy, pass ``slice_by``: an
    expression that is non-decreasing in the sort order and bounds the size of each slice.
    """
    if slice_by:
        sliced = rows.selectExpr("*", f"{slice_by} AS _slice")
    else:
        range_partitioned = rows.repartitionByRange(*map(expr, [*within, *order_by]))
        sliced = checkpoint_eagerly(
            range_partitioned.selectExpr("*", "spark_partition_id() AS _slice")
        )

    slice_key = ["_slice", *within]
    order = ", ".join(order_by)
    window = f"PARTITION BY {', '.join(slice_key)} ORDER BY {order}"
    in_slice_exprs = [
        f"{column.in_slice.format(window=window)} AS _own_{name}"
        for name, column in columns.items()
    ]
    if slice_by:
        with_carries = null_safe_join(
            sliced.selectExpr("*", *in_slice_exprs),
            _compute_slice_carries(sliced, within, order, columns),
            slice_key,
            "left",
        )
    elif (num_slices := sliced.rdd.getNumPartitions()) > 1:
        # Only a range's first and last groups can span ranges, so this has at most two rows per shuffle partition.
        carries = broadcast(_compute_slice_carries(sliced, within, order, columns))
        # Hash partitioning on the slice ID would give some tasks several slices and leave others empty.
        repartitioned = sliced.repartitionById(num_slices, "_slice")
        with_carries = null_safe_join(
            repartitioned.selectExpr("*", *in_slice_exprs), carries, slice_key, "left"
        )
    else:
        with_carries = sliced.selectExpr(
            "*", *in_slice_exprs, *(f"NULL AS _carried_{name}" for name in columns)
        )

    result_exprs = (
        f"{column.combined.format(own=f'_own_{name}', carried=f'_carried_{name}')} AS {name}"
        for name, column in columns.items()
    )
    return with_carries.selectExpr(
        *(name for name in rows.columns if name not in columns), *result_exprs
    )


def _compute_slice_carries(
    sliced: DataFrame,
    within: Sequence[str],
    order: str,
    columns: Mapping[str, OrderedColumn],
) -> DataFrame:
    """Compute the values carried into each slice of a multi-slice group, using a window over one row per slice."""
    # With no group columns, partition by a non-foldable constant to avoid Spark's unpartitioned window warning.
    constant_key = "hash(_slice) % 1"
    window = f"PARTITION BY {', '.join(within) or '_whole'} ORDER BY _slice"
    summary_exprs, carry_exprs = {}, {}
    for name, column in columns.items():
        summary_exprs[f"_summary_{name}"] = column.slice_summary.format(
            order=f"struct({order})"
        )
        carry_exprs[f"_carried_{name}"] = column.from_other_slices.format(
            summary=f"_summary_{name}", window=window
        )
    return (
        sliced.groupBy("_slice", *within)
        .agg(*named(**summary_exprs, _whole=constant_key))
        .select(
            "_slice",
            *within,
            *named(
                **carry_exprs, _slices=f"count(*) OVER ({window} {_UNBOUNDED_FRAME})"
            ),
        )
        .filter("_slices > 1")
    )


def rank_by(
    rows: DataFrame,
    measure: str,
    tiebreak: str,
    rank_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank_column``, ordered by ``measure`` descending, then ``tiebreak`` ascending."""
    return with_window_columns(
        rows,
        order_by=[f"-{measure}", tiebreak],
        within=within,
        **{rank_column: row_number()},
    )


def top_n(
    rows: DataFrame, n: int, measure: str, tiebreak: str, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of ``rank_by``, using a per-partition top N to avoid a global sort."""
    top_rows = rows.orderBy(desc(measure), tiebreak).limit(n)
    sorted_array_expr = f"sort_array(collect_list(struct(-{measure}, {tiebreak}, struct({', '.join(rows.columns)}) AS entry)))"
    return top_rows.selectExpr(f"posexplode({sorted_array_expr})").selectExpr(
        f"pos + 1L AS {rank_column}", "col.entry.*"
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    event_time: str,
    state_time: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, with nulls if there is none.

    ``states`` must have one row per key and time. Both sides are unioned into one timeline and the states are
    forward-filled, so the cost grows with the sum of the input sizes rather than their product.
    """
    state_columns = [name for name in states.columns if name not in (*key, state_time)]
    timeline = events.selectExpr(
        "*", f"{event_time} AS _at", "xxhash64(*) AS _event"
    ).unionByName(
        states.selectExpr(
            *key,
            f"{state_time} AS _at",
            f"struct({', '.join(state_columns)}) AS _state",
        ),
        allowMissingColumns=True,
    )
    # States have a null _event, so they sort first on ties. Event hashes let a skewed timestamp span multiple slices.
    filled = with_window_columns(
        timeline, within=key, order_by=["_at", "_event"], _match=forward_fill("_state")
    )
    return filled.filter("_event IS NOT NULL").selectExpr(*events.columns, "_match.*")


def sum_prior_events(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    probe_time: str,
    event_time: str,
    **measures: str,
) -> DataFrame:
    """For each probe row, sum each measure over the events with the same key strictly before ``probe_time``.

    An interval's total is the difference between two probes, so overlapping intervals never duplicate event rows.
    """
    timeline = probes.selectExpr("*", f"{probe_time} AS _at").unionByName(
        events.select(*key, *named(_at=event_time, _event="xxhash64(*)", **measures)),
        allowMissingColumns=True,
    )
    running_totals = {name: running_total(name) for name in measures}
    totals = with_window_columns(
        timeline, within=key, order_by=["_at", "_event"], **running_totals
    )
    return totals.filter("_event IS NULL").selectExpr(*probes.columns, *measures)
