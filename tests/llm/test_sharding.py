"""Shard assignment is balanced and stays stable when shards are added or removed."""

import re
from collections import Counter

import pytest

from balcao.llm.sharding import (
    assign_shards,
    build_slot_table,
    shard_names,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_final_plan, collect_as_dict, collect_sorted_rows


def test_slot_table_is_balanced_and_independent_of_shard_order():
    shards = shard_names(100)
    assert set(Counter(build_slot_table(shards)).values()) == {655, 656}
    assert build_slot_table(shards) == build_slot_table(shards[::-1])


def test_removing_a_shard_reassigns_few_slots_of_remaining_shards():
    removed, *remaining = shards = shard_names(50)
    reassigned = sum(
        removed != before != after
        for before, after in zip(build_slot_table(shards), build_slot_table(remaining))
    )
    assert reassigned < 0.01 * 65_537


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (shard_names(8), 7), (["a"], 2**31 - 1)],
)
def test_slot_table_rejects_invalid_shards_or_size(shards, size):
    with pytest.raises(ValueError, match="shards"):
        build_slot_table(shards, size)


def test_rows_are_assigned_to_shards_by_slot_table(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, "again"), (None, "x"), (None, "x")]
    shards = shard_names(5)
    input_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(
        input_df.selectExpr("*", "1 AS slot", "2 AS shard"), shards, size=101
    )
    assert (sharded_df.columns, sharded_df.count()) == (
        [*input_df.columns, "slot", "shard"],
        len(rows),
    )
    assert all(
        build_slot_table(shards, 101)[slot] == shard
        for slot, shard in collect_sorted_rows(sharded_df, "slot", "shard")
    )
    assert len(set(collect_sorted_rows(sharded_df, "doc_id", "slot"))) == len(
        dict(rows)
    )
    assert assign_shards(make_documents_df(spark, []), shards).isEmpty()


def test_shard_assignment_uses_no_shuffle_or_python_udf(spark):
    plan = get_final_plan(assign_shards(spark.range(100), shard_names(8), key="id"))
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|Python|Arrow|ExistingRDD", plan)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    df = spark.range(4000)
    shards = shard_names(4)
    path = str(tmp_path / "shards")
    write_shards(df, path, shards, key="id")
    shard_by_id = collect_as_dict(spark.read.parquet(path), "id", "shard")
    assert shard_by_id == collect_as_dict(
        assign_shards(df, shards, key="id"), "id", "shard"
    )
    assert all(900 < count < 1100 for count in Counter(shard_by_id.values()).values())
