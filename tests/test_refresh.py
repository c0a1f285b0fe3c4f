"""Tests for the refresh job: quarantine, quality checks, resumed runs and policy thresholds."""

from decimal import Decimal

import pytest

from balcao.plans import refresh
from balcao.plans.refresh import Refresh, ResumeError, RefreshStatus
from balcao.plans.views import get_published_policy
from balcao.policy import Policy
from balcao.sources.exports import SourceError
from balcao.tables import silver, specs
from tests.support import (
    SimulatedJobFailure,
    connect_duckdb,
    customer,
    sort_rows,
    outage_before_commit,
    product,
    quote,
    collect_sorted_rows,
    sale,
    write_exports,
)

VALID_EXPORTS = {
    "raw_sales": [sale("s1"), sale("s2")],
    "raw_products": [product("p1")],
    "raw_customers": [customer("c1")],
    "raw_competitor_prices": [quote("p1", "a", 90.0)],
}


def get_specs_with_status(results, status):
    return {spec for spec, result in results.items() if result.status is status}


@pytest.mark.parametrize(
    "entity", silver.ENTITIES, ids=lambda entity: entity.table.name
)
def test_bronze_matches_source_and_every_key_is_in_silver_or_quarantine(
    spark, published, awkward, entity
):
    raw_df = entity.source.read(spark, awkward)
    key_cols = entity.source.key
    json_expr = "to_json(struct(*))"
    assert collect_sorted_rows(
        published.read(specs.BRONZE[entity.source]), json_expr
    ) == collect_sorted_rows(raw_df, json_expr)
    valid_keys, quarantined_keys = (
        collect_sorted_rows(published.read(spec), *key_cols)
        for spec in (entity.table, entity.quarantine())
    )
    assert quarantined_keys
    assert sort_rows(valid_keys + quarantined_keys) == collect_sorted_rows(
        raw_df.select(*key_cols).distinct()
    )


def test_missing_export_fails_before_any_write(namespace, tmp_path):
    folder = write_exports(
        tmp_path / "exports", only_given=True, raw_sales=VALID_EXPORTS["raw_sales"]
    )
    with pytest.raises(SourceError):
        Refresh(namespace, folder).run()
    assert namespace.folder.names("*") == []


def test_resume_rebuilds_tables_from_older_load(published_copy, tmp_path):
    folder = write_exports(tmp_path / "exports", **VALID_EXPORTS)
    policy = Policy(vip_from=Decimal(20), top_tier_from=Decimal(10))
    Refresh(published_copy, folder, policy).run([specs.SILVER_PRODUCTS])
    results = Refresh(published_copy, folder, policy, resume=True).run()

    assert {
        spec.name for spec in get_specs_with_status(results, RefreshStatus.KEPT)
    } == {"bronze_products", "silver_products"}
    assert collect_sorted_rows(
        published_copy.read(specs.GOLD_CUSTOMER_SEGMENTS), "revenue", "segment"
    ) == [(20, "VIP")]
    assert get_published_policy(published_copy) == policy


def test_resume_after_failure_before_first_commit_does_not_reuse_previous_load(
    published_copy, awkward
):
    with outage_before_commit("bronze_products"), pytest.raises(SimulatedJobFailure):
        Refresh(published_copy, awkward).run([specs.SILVER_PRODUCTS])
    results = Refresh(published_copy, awkward, resume=True).run([specs.SILVER_PRODUCTS])
    assert not get_specs_with_status(results, RefreshStatus.KEPT)
