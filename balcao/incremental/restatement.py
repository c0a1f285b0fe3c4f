"""Restate stored tables after business thresholds change, without reloading the exports."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from balcao.functions import labels
from balcao.functions.expressions import (
    named,
    explode_rows,
    quoted,
    row_hash,
    union_all,
    with_columns,
)
from balcao.incremental import flags, marts
from balcao.incremental.differences import side_by_side
from balcao.incremental.price_history import PRICE_HISTORY
from balcao.plans.marts import MartWriter
from balcao.plans.refresh import require_consistent_load
from balcao.plans.views import record_policy
from balcao.policy import Policy
from balcao.session import run_concurrently
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import checkpoint_eagerly
from balcao.storage.spec import TableSpec
from balcao.tables import gold, specs

# Mart columns whose labels depend on the policy thresholds.
LABEL_COLUMNS = {
    specs.GOLD_CUSTOMER_SEGMENTS: ("segment",),
    specs.GOLD_SALES_DETAIL: ("segment", "price_band"),
    specs.GOLD_PRODUCT_RANKING: ("price_band",),
    specs.GOLD_PRICE_POSITION: ("has_suspicious_quote",),
}


def restate(namespace: Namespace, policy: Policy) -> None:
    """Apply ``policy``, rewriting only tables with a column that depends on a changed threshold.

    Each table records its policy in its metadata, so rerunning completes an interrupted restatement.
    """
    record_policy(namespace, require_consistent_load(namespace), policy)

    def is_affected(spec: TableSpec) -> bool:
        table = namespace.table(spec)
        return bool(table.version()) and spec.comments(table.policy()) != spec.comments(
            policy
        )

    def relabel(spec: TableSpec, transform: Callable[[DataFrame], DataFrame]) -> None:
        table = namespace.table(spec)
        table.replace(
            transform(table.state()), {**table.notes(), "policy": policy.to_text()}
        )

    def make_band_transform(price_col: str) -> Callable[[DataFrame], DataFrame]:
        return partial(with_columns, price_band=labels.price_band(price_col, policy))

    steps = {
        specs.SILVER_PRODUCTS: partial(
            relabel, specs.SILVER_PRODUCTS, make_band_transform("current_price")
        ),
        specs.SILVER_QUOTES: partial(flags.rejudge_quotes, namespace),
        specs.SILVER_SALES: partial(flags.rejudge_sales, namespace),
        PRICE_HISTORY: partial(relabel, PRICE_HISTORY, make_band_transform("price")),
        marts.CUSTOMER_TOTALS: partial(
            relabel, marts.CUSTOMER_TOTALS, partial(marts.with_segments, policy=policy)
        ),
    }
    writer = MartWriter(namespace, policy)
    affected_marts = list(filter(is_affected, specs.GOLD))
    relabel_only = all(map(writer.is_current, affected_marts)) and not is_affected(
        specs.SILVER_SALES
    )
    run_concurrently(
        namespace.spark, *(step for spec, step in steps.items() if is_affected(spec))
    )
    if not relabel_only:
        writer.update_all(affected_marts)
        return

    # The marts were in sync with silver, so their totals, ranks and joins are still valid.
    low_quote_expr = labels.is_low_quote("competitor_min", "our_price", policy)
    transforms = {
        specs.GOLD_CUSTOMER_SEGMENTS: partial(gold.customer_segments, policy=policy),
        specs.GOLD_PRODUCT_RANKING: partial(
            gold.with_price_band, products=writer.products
        ),
        specs.GOLD_PRICE_POSITION: partial(
            with_columns, has_suspicious_quote=low_quote_expr
        ),
    }
    tasks = (
        partial(writer.relabel, spec, transform)
        for spec, transform in transforms.items()
        if spec in affected_marts
    )
    run_concurrently(namespace.spark, *tasks)
    if specs.GOLD_SALES_DETAIL in affected_marts:
        writer.relabel_detail()
    writer.update_all(filter(is_affected, specs.GOLD))


def count_label_transitions(
    namespace: Namespace, snapshots: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Count rows per label transition from ``snapshots`` to the current tables, with each column's stored comment."""
    transition_dfs = []
    for spec, label_cols in LABEL_COLUMNS.items():
        stored_schema = namespace.table(spec).stored_schema()
        unpivot_expr = explode_rows(
            {
                "table_name": quoted(spec.name),
                "column_name": quoted(name),
                "old_value": f"string(before.{name})",
                "new_value": f"string(after.{name})",
                "comment": quoted(stored_schema[name].metadata["comment"]),
            }
            for name in label_cols
        )
        transition_dfs.append(
            _pair_labels(namespace, spec, snapshots[spec]).selectExpr(
                unpivot_expr, "row_count"
            )
        )
    group_cols = ("table_name", "column_name", "old_value", "new_value")
    counts_df = (
        union_all(transition_dfs)
        .groupBy(*group_cols, "comment")
        .agg(*named(row_count="sum(row_count)"))
    )
    return counts_df.select(*group_cols, "row_count", "comment")


def _pair_labels(
    namespace: Namespace, spec: TableSpec, before_df: DataFrame
) -> DataFrame:
    """Return old and new labels as ``before`` and ``after`` structs, with a ``row_count`` for each pair."""
    after_df = namespace.read(spec)
    if spec is specs.GOLD_SALES_DETAIL:
        # Skip the join if the relabelled snapshot matches the stored sales by row count and sum of row hashes.
        checksum_aggs = named(
            row_count="count(*)",
            hashes=f"sum(cast({row_hash([*spec.key, *LABEL_COLUMNS[spec]])} AS decimal(19)))",
        )
        pairs_df = checkpoint_eagerly(
            _relabel_sales(namespace, before_df)
            .groupBy("before", "after")
            .agg(*checksum_aggs)
        )
        if (
            pairs_df.selectExpr("sum(row_count)", "sum(hashes)").first()
            == after_df.select(*checksum_aggs).first()
        ):
            return pairs_df
    return side_by_side(spec, before_df, after_df).selectExpr("*", "1L AS row_count")


def _relabel_sales(namespace: Namespace, detail_df: DataFrame) -> DataFrame:
    """Return each sale in a sales detail snapshot with its current labels, plus ``before`` and ``after`` structs."""
    products_df = namespace.read(specs.SILVER_PRODUCTS)
    segments_df = namespace.read(specs.GOLD_CUSTOMER_SEGMENTS)
    resolved_df, unresolved_df = gold.relabel_sales_detail(
        detail_df, products_df, segments_df
    )
    joined_df = gold.with_customer(
        gold.with_product(unresolved_df, products_df, like=detail_df),
        segments_df,
        like=detail_df,
    )
    label_cols = LABEL_COLUMNS[specs.GOLD_SALES_DETAIL]
    before_fields = ", ".join(f"former_{name} AS {name}" for name in label_cols)
    label_structs = named(
        before=f"struct({before_fields})", after=f"struct({', '.join(label_cols)})"
    )
    return union_all(
        df.select("sale_id", *label_cols, *label_structs)
        for df in (resolved_df, joined_df)
    )
