"""Drift detection between consecutive loads, based on row counts, revenue and rule violation rates."""

from decimal import Decimal

from pyspark.sql import DataFrame

from balcao.functions import money
from balcao.functions.expressions import named, explode_rows, quoted, union_all
from balcao.plans.views import ExportViews
from balcao.quality.rules import Rules
from balcao.storage.namespace import Namespace
from balcao.storage.spec import TableSpec
from balcao.storage.table import MissingTableError
from balcao.tables import silver
from balcao.tables.glossary import DATE, FIGURE, INT, TEXT, columns

MAX_RATE_CHANGE = Decimal("0.01")
MAX_RELATIVE_CHANGE = Decimal("0.10")

LOAD_METRICS = TableSpec(
    "load_figures",
    "The size, revenue and rule violations of every recorded load.",
    columns(
        load_number=(INT, "The load's place in the order of recording, from 1."),
        load_name=(TEXT, "The name under which it was recorded."),
        table_name=(TEXT, "The silver table that the figure is about."),
        metric=(
            TEXT,
            "raw_rows, clean_rows, revenue, daily_revenue, or the name of a rule.",
        ),
        sale_date=(DATE, "The day of a daily_revenue; otherwise null."),
        value=(
            FIGURE,
            "The figure. For a rule, the share of the checked rows that break it.",
        ),
    ),
    key=("load_number", "table_name", "metric", "sale_date"),
    partition_by="load_number",
)

_VOLUME_METRICS_SQL = "'raw_rows', 'clean_rows', 'revenue', 'daily_revenue'"


def record_load(namespace: Namespace, load_name: str, exports: ExportViews) -> int:
    """Persist a load's metrics and return its load number. Reusing a ``load_name`` overwrites that load's partition."""
    table = namespace.table(LOAD_METRICS)
    load_names = list(dict.fromkeys([*table.notes().get("loads", []), load_name]))
    load_number = load_names.index(load_name) + 1
    metrics_df = compute_load_metrics(exports).select(
        "*", *named(load_number=load_number, load_name=quoted(load_name))
    )
    table.replace_partitions([str(load_number)], metrics_df, {"loads": load_names})
    return load_number


def compute_load_metrics(exports: ExportViews) -> DataFrame:
    """Compute one ``value`` per ``table_name`` and ``metric``, plus the revenue for each ``sale_date``."""
    tables, metric_dfs = exports.for_many_passes(), []
    for entity in silver.ENTITIES:
        raw_df = tables.raw(entity.source)
        rules = entity.fail_rules
        metric_dfs.append(_figures(entity, raw_df, raw_rows="count(*)"))
        clean_count_expr = f"count_if({rules.all_met})"
        metric_dfs.append(
            _figures(
                entity,
                entity.candidates(raw_df, tables.policy),
                clean_rows=clean_count_expr,
                **_violation_rate_exprs(rules),
            )
        )
        totals = {"revenue": money.total("revenue")} if entity is silver.SALES else {}
        if silver_metrics := totals | _violation_rate_exprs(entity.warn_rules):
            metric_dfs.append(
                _figures(entity, tables.unranked(entity.table), **silver_metrics)
            )
    daily_columns = named(
        table_name=quoted(silver.SALES.table.name),
        metric="'daily_revenue'",
        value=_cast_metric("sum(revenue)"),
    )
    return union_all(
        [*metric_dfs, tables.sales.groupBy("sale_date").agg(*daily_columns)],
        fill_missing=True,
    )


def build_drift_report(
    namespace: Namespace,
    max_rate_change: Decimal = MAX_RATE_CHANGE,
    max_relative_change: Decimal = MAX_RELATIVE_CHANGE,
) -> DataFrame:
    """Compare the metrics of the last two recorded loads. Dates present only in the latest load are excluded.

    ``alert`` is set when a rule's violation rate changes by more than ``max_rate_change``, or any other metric changes
    by more than ``max_relative_change`` of its previous value.
    """
    latest_load = len(namespace.table(LOAD_METRICS).notes().get("loads", []))
    if latest_load < 2:
        raise MissingTableError(
            f"{LOAD_METRICS.name} needs two loads to compare, and has {latest_load}"
        )
    is_previous = f"load_number = {latest_load - 1}"
    is_current = f"load_number = {latest_load}"
    threshold = f"if(metric IN ({_VOLUME_METRICS_SQL}), previous_value * {max_relative_change:f}BD, {max_rate_change:f}BD)"
    return (
        namespace.read(LOAD_METRICS)
        .filter(f"{is_previous} OR {is_current}")
        .groupBy("table_name", "metric", "sale_date")
        .agg(
            *named(
                previous_value=f"max(value) FILTER (WHERE {is_previous})",
                current_value=f"coalesce(max(value) FILTER (WHERE {is_current}), 0)",
            )
        )
        .filter("previous_value IS NOT NULL")
        .selectExpr(
            "*", f"{_cast_metric('current_value - previous_value')} AS difference"
        )
        .selectExpr("*", f"abs(difference) > {threshold} AS alert")
    )


def _violation_rate_exprs(rules: Rules) -> dict[str, str]:
    """Build SQL for each rule's violation rate, rounded half up to six decimal places using integer division."""
    ppm_template = "(2000000BD * count_if(({}) IS NOT TRUE) + count(*)) DIV greatest(2 * count(*), 1)"
    return {
        name: f"{ppm_template.format(condition)} * 0.000001"
        for name, condition in rules.conditions.items()
    }


def _figures(entity: silver.Entity, rows: DataFrame, **metrics: str) -> DataFrame:
    entries = (
        {
            "table_name": quoted(entity.table.name),
            "metric": quoted(name),
            "value": _cast_metric(name),
        }
        for name in metrics
    )
    return rows.agg(*named(**metrics)).selectExpr(explode_rows(entries))


def _cast_metric(expr: str) -> str:
    return f"cast({expr} AS {FIGURE.simpleString()})"
