"""Helpers for building test data and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from balcao import crosscheck
from balcao.plans.refresh import PUBLISHED_TABLES
from balcao.session import run_concurrently
from balcao.sources.exports import (
    CUSTOMER_FEED,
    EXPORTS,
    NEXT_EXPORT_PREFIX,
    PRODUCT_FEED,
    SALES_FEED,
)
from balcao.storage.files import Folder

NEXT_EXPORTS = tuple(source.under(NEXT_EXPORT_PREFIX) for source in EXPORTS)
SOURCES = (*EXPORTS, *NEXT_EXPORTS, SALES_FEED, PRODUCT_FEED, CUSTOMER_FEED)
NOON = datetime(2025, 12, 14, 12)
LONG_AGO = datetime(2024, 1, 1)

_SQL_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sale(sale_id, **values):
    defaults = {
        "sold_at": NOON,
        "customer_id": "c1",
        "product_id": "p1",
        "channel": "ecommerce",
    }
    return {"sale_id": sale_id, **defaults, "quantity": 1, "unit_price": 10.0, **values}


def product(product_id, **values):
    defaults = {
        "product_name": "Caneca",
        "category": "Cozinha",
        "brand": "Marca",
        "current_price": 100.0,
    }
    return {"product_id": product_id, **defaults, "created_at": LONG_AGO, **values}


def customer(customer_id, **values):
    # The customer name is fictitious test data.
    defaults = {
        "customer_name": "Fulana",
        "state": "SP",
        "country": "Brasil",
        "registered_at": LONG_AGO,
    }
    return {"customer_id": customer_id, **defaults, **values}


def quote(product_id, competitor, price, collected_at="2025-12-01 08:00:00"):
    return {
        "product_id": product_id,
        "competitor": competitor,
        "competitor_price": price,
        "collected_at": collected_at,
    }


def make_feed_record(record_id, received_at, row):
    return {"record_id": record_id, "received_at": received_at, **row}


def make_arrow_table(source, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(source.schema))


def make_df(spark, source, records):
    return spark.createDataFrame(make_arrow_table(source, records), source.schema)


def write_exports(folder, only_given=False, **records):
    """Write exports and feeds as Parquet. Omitted sources are written empty, or skipped if ``only_given`` is set."""
    Path(folder).mkdir(exist_ok=True)
    for source in SOURCES:
        if source.name in records or not only_given:
            pq.write_table(
                make_arrow_table(source, records.pop(source.name, [])),
                Path(folder) / source.file_name,
            )
    assert not records
    return str(folder)


def read_records(folder, source):
    return pq.read_table(Path(folder) / source.file_name).to_pylist()


def sort_rows(rows):
    """Return rows as tuples sorted by their non-float values, so rounding errors cannot affect the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def collect_sorted_rows(result, *columns):
    table = (result.selectExpr(*columns) if columns else result).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_as_dict(result, key_expr, value_expr):
    return dict(collect_sorted_rows(result, key_expr, value_expr))


def connect_duckdb(folder, *definitions):
    """Return a DuckDB connection with the exports and feeds as views and the named SQL definitions as tables."""
    connection = duckdb.connect()
    for source in SOURCES:
        connection.execute(
            f"CREATE VIEW {source.name} AS SELECT * FROM '{folder}/{source.file_name}'"
        )
    for name in definitions:
        connection.execute(f"CREATE TABLE {name} AS {crosscheck.build_statement(name)}")
    return connection


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def assert_matches_sql(result, name, folder):
    """Assert that ``result`` has the schema and rows of the SQL definition ``name`` run on the data in ``folder``."""
    connection = connect_duckdb(folder)
    expected = connection.sql(crosscheck.build_statement(name))
    expected_types = [
        _SQL_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(collect_sorted_rows(result), expected.fetchall())


def assert_tables_match_sql(namespace, folder, prefix=""):
    """Assert that all twelve published tables match their SQL definitions, or the variants under ``prefix``."""
    checks = (
        partial(assert_matches_sql, namespace.read(spec), prefix + spec.name, folder)
        for spec in PUBLISHED_TABLES
    )
    run_concurrently(namespace.spark, *checks)


def get_table_folders(namespace):
    """Return the partition folders of each published table, keyed by table name."""
    return {
        spec.name: namespace.table(spec).version().partitions
        for spec in PUBLISHED_TABLES
    }


def get_final_plan(result):
    """Execute a query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def outage_before_commit(table_name):
    """Fail any write to the table after its data files are written but before the commit."""
    create_text = Folder.create_text

    def fail_or_create(folder, name, text):
        if name.startswith(f"{table_name}/"):
            raise SimulatedJobFailure(table_name)
        create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", fail_or_create)
        yield
