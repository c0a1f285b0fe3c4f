"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, e.g. ``named(units="sum(quantity)")``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the original input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``fill_missing`` is set."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping dollar signs to prevent ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quoted_list(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals."""
    return ", ".join(map(quoted, values))


def case_when(value: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression that matches ``value`` against the string keys of ``cases``, defaulting to null."""
    branches = " ".join(
        f"WHEN {quoted(case)} THEN {result}" for case, result in cases.items()
    )
    return f"CASE {value} {branches} END"


def row_hash(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of ``columns``, including a null indicator for each column."""
    return f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into one row per mapping of column names to expressions."""
    structs = (
        ", ".join(f"{quoted(name)}, {sql}" for name, sql in row.items()) for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literal rows as a local relation, so the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
