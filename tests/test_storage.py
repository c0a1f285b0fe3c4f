"""Tests for table publishing, partition rewrites and catalog registration."""

import random
import re
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from balcao.functions.expressions import create_literal_df
from balcao.storage.files import Folder
from balcao.storage.namespace import Namespace
from balcao.storage.scratch import checkpoint_root
from balcao.storage.spec import TableSpec, hash_partition_expr
from balcao.storage.table import MissingTableError
from balcao.storage.versions import VersionLog
from balcao.tables.glossary import columns
from tests.support import (
    SimulatedJobFailure,
    get_final_plan,
    collect_as_dict,
    outage_before_commit,
    collect_sorted_rows,
    settings,
)

STOCK = TableSpec(
    "stock", "The shop's stock.", columns("product_id", "units"), key=("product_id",)
)
BUCKETED_STOCK = replace(STOCK, partition_by=hash_partition_expr("product_id", 3))
STOCK_PARTITIONED_BY_UNITS = replace(STOCK, partition_by="units")


def make_stock_df(spark, **units):
    return create_literal_df(spark, units.items(), "product_id string, units int")


def upsert(table, rows):
    table.rewrite(rows.select("product_id"), rows.filter("units > 0"))


def stored(namespace, spec=STOCK):
    return collect_as_dict(namespace.read(spec), "product_id", "units")


def test_unpublished_table_raises_on_read_and_has_empty_state(namespace):
    with pytest.raises(MissingTableError, match="stock"):
        namespace.read(STOCK)
    assert collect_sorted_rows(namespace.table(STOCK).state()) == []


def test_store_rejects_missing_columns(spark, namespace):
    with pytest.raises(ValueError, match="lack units"):
        namespace.store(STOCK, make_stock_df(spark, a=1).drop("units"))


def test_stored_schema_preserves_types_and_comments(spark, namespace):
    namespace.store(
        STOCK,
        make_stock_df(spark, a=1)
        .groupBy("product_id")
        .max("units")
        .toDF("product_id", "units"),
    )
    assert namespace.table(STOCK).stored_schema() == STOCK.schema


def test_reader_keeps_snapshot_after_overwrite(spark, namespace):
    snapshot_df = namespace.store(STOCK, make_stock_df(spark, a=1))
    namespace.store(STOCK, snapshot_df.selectExpr("product_id", "units + 1 AS units"))
    assert (collect_sorted_rows(snapshot_df), stored(namespace)) == (
        [("a", 1)],
        {"a": 2},
    )


def test_failed_write_preserves_previous_version(spark, namespace):
    namespace.store(STOCK, make_stock_df(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS product_id", "if(id < 7, id, raise_error('lost')) AS units"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        namespace.store(STOCK, failing_df)
    with outage_before_commit("stock"), pytest.raises(SimulatedJobFailure):
        upsert(namespace.table(STOCK), make_stock_df(spark, a=2))
    assert stored(namespace) == {"a": 1}


def test_two_writers_cannot_commit_same_version(spark, namespace):
    namespace.store(STOCK, make_stock_df(spark, a=1))
    with pytest.raises(FileExistsError):
        VersionLog(namespace.folder, "stock").add(namespace.table(STOCK).version())


@pytest.mark.parametrize("spec", [STOCK, BUCKETED_STOCK], ids=["whole", "bucketed"])
def test_rewrites_insert_update_and_delete_keys_and_reads_use_single_scan(
    spark, namespace, spec
):
    rng, table, expected = random.Random(1), namespace.table(spec), {}
    for _ in range(7):
        batch = {
            key: rng.randrange(3)
            for key in rng.sample(["a", "b", "c", "d", "e", None], 4)
        }
        upsert(table, create_literal_df(spark, batch.items(), STOCK.schema))
        expected = {key: units for key, units in (expected | batch).items() if units}
        assert stored(namespace, spec) == expected
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(table.read())
    assert (plan.count("FileScan"), "Join" in plan, "Exchange" in plan) == (
        1,
        False,
        False,
    )


def test_rewrite_writes_only_affected_partitions(spark, namespace):
    table = namespace.table(STOCK_PARTITIONED_BY_UNITS)
    table.replace(make_stock_df(spark, a=1, b=1, c=2, d=3), {"load": "x"})
    base_version = table.version()
    table.rewrite(
        scope=make_stock_df(spark, a=1, d=3).union(make_stock_df(spark, a=5)),
        rows=make_stock_df(spark, a=5),
    )
    assert (table.version().partitions["2"], table.notes()) == (
        base_version.partitions["2"],
        {"load": "x"},
    )
    assert table.rewritten_since(base_version.number) == ["1", "3", "5"]
    assert collect_sorted_rows(
        table.changes_since(base_version.number, *STOCK.columns)
    ) == [("a", 1, -1), ("a", 5, 1), ("d", 3, -1)]
    assert stored(namespace, STOCK_PARTITIONED_BY_UNITS) == {"a": 5, "b": 1, "c": 2}


def test_deleting_last_partition_preserves_schema(spark, namespace):
    table = namespace.table(STOCK_PARTITIONED_BY_UNITS)
    table.replace(make_stock_df(spark, a=1))
    table.rewrite(make_stock_df(spark, a=1), make_stock_df(spark))
    assert (stored(namespace, STOCK_PARTITIONED_BY_UNITS), table.stored_schema()) == (
        {},
        STOCK.schema,
    )


def test_latest_version_is_found_without_directory_listing(namespace, monkeypatch):
    version_log = VersionLog(namespace.folder, "stock")
    checked_names = []
    original_has = Folder.has
    for number in range(1, 101):
        version_log.write(number, {})
    monkeypatch.delattr(Folder, "names")
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: checked_names.append(name) or original_has(folder, name),
    )
    assert (version_log.last_number(), len(checked_names)) == (100, 14)


def test_clustered_files_are_sorted(spark, namespace):
    table = namespace.table(replace(STOCK, cluster_by=("units",)))
    table.replace(
        spark.range(500).selectExpr("string(id) AS product_id", "id * 37 % 11 AS units")
    )
    for file in Path(table.location.removeprefix("file:")).glob("write=*/*.parquet"):
        units = pq.read_table(file)["units"].to_pylist()
        assert units == sorted(units)


def test_only_superseded_folders_are_listed_as_unused(spark, namespace):
    table = namespace.table(STOCK)
    table.replace(make_stock_df(spark, a=1))
    [first_folder] = table.version().partitions.values()
    table.replace(make_stock_df(spark, a=2))
    assert namespace.unused_folders(keep=2) == []
    upsert(table, make_stock_df(spark, b=1))
    assert namespace.unused_folders(keep=2) == [f"{table.location}/{first_folder}"]


@pytest.mark.parametrize("spec", [STOCK, BUCKETED_STOCK], ids=["whole", "bucketed"])
def test_every_write_updates_catalog_view_without_dropping_it(
    spark, tmp_path, monkeypatch, spec
):
    namespace = Namespace.named(spark, "shop", str(tmp_path))
    statements = []
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    table = namespace.table(spec)
    for write, units, expected in [
        (table.replace, {"a": 1}, [("a", 1)]),
        (table.replace, {}, []),
        (table.replace, {"a": 2}, [("a", 2)]),
        (partial(upsert, table), {"b": 3}, [("a", 2), ("b", 3)]),
        (partial(upsert, table), {"a": 4}, [("a", 4), ("b", 3)]),
        (table.replace, {"c": 5}, [("c", 5)]),
    ]:
        write(make_stock_df(spark, **units))
        assert collect_sorted_rows(spark.table("shop.stock")) == expected
        assert spark.catalog.getTable("shop.stock").description == STOCK.comment
        assert all(
            column.description for column in spark.catalog.listColumns("shop.stock")
        )

    namespace.store(
        replace(STOCK, schema=columns("product_id")), make_stock_df(spark, d=1)
    )
    assert collect_sorted_rows(spark.table("shop.stock")) == [("d",)]
    assert all(statement.startswith("ALTER VIEW") for statement in statements[1:])


def test_catalog_view_prunes_partitions_and_preserves_partition_column_comment(
    spark, tmp_path
):
    Namespace.named(spark, "depot", str(tmp_path)).store(
        STOCK_PARTITIONED_BY_UNITS, make_stock_df(spark, a=1, b=2)
    )
    assert all(
        column.description for column in spark.catalog.listColumns("depot.stock")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(spark.table("depot.stock").filter("units = 2"))
    assert re.search(r"PartitionFilters: .*part#\d+ = 2", plan)


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Namespace.scratch(spark).location


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(fake_spark)
