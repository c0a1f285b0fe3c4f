"""Reporting of holdout evaluation metrics, which are stored alongside each model."""

import logging

from pyspark.sql import DataFrame

from balcao.functions.expressions import explode_rows, quoted
from balcao.storage.namespace import Namespace
from balcao.storage.spec import TableSpec
from balcao.tables.glossary import REAL, TEXT, columns

log = logging.getLogger(__name__)


def quality_table_spec(model_name: str) -> TableSpec:
    """Return the table spec for a model's evaluation metrics."""
    return TableSpec(
        f"{model_name}_quality",
        f"How the {model_name} model did on held-out data, next to its baseline.",
        columns(
            metric=(TEXT, "What was measured."),
            value=(REAL, "The figure; null if there was nothing to measure."),
        ),
        key=("metric",),
    )


def report_quality(namespace: Namespace, model_name: str, metrics: DataFrame) -> None:
    """Store and log a model's metrics, given as a single row with one column per metric."""
    unpivot_expr = explode_rows(
        {"metric": quoted(name), "value": f"double({name})"} for name in metrics.columns
    )
    stored_metrics = namespace.store(
        quality_table_spec(model_name), metrics.selectExpr(unpivot_expr)
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", model_name, dict(stored_metrics.collect()))
