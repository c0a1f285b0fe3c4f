"""End-to-end tests for the CLI."""

import pytest

from balcao.cli import QUERIES, main
from tests.support import (
    NOON,
    customer,
    make_feed_record,
    product,
    quote,
    collect_sorted_rows,
    sale,
    write_exports,
)


@pytest.fixture
def run(spark, tmp_path, capsys, request):
    def run_command(*args):
        status = main(
            [*args, "--namespace", request.node.name, "--warehouse", str(tmp_path)]
        )
        return status, *capsys.readouterr()

    return run_command


def test_list_command_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_a_day_at_the_shop(spark, run, tmp_path):
    folder = write_exports(
        tmp_path / "exports",
        raw_sales=[sale("s1"), sale("s2", channel="loja_fisica", quantity=2)],
        raw_products=[product("p1")],
        raw_customers=[customer("c1")],
        raw_competitor_prices=[quote("p1", "a", 90.0)],
        sales_feed=[make_feed_record(1, NOON, sale("s3", quantity=7))],
    )
    status, stdout, _ = run(
        "refresh",
        "--source",
        folder,
        "--check",
        "--vip-from",
        "100",
        "--top-tier-from",
        "50",
    )
    assert (status, stdout.count("PASS")) == (0, 18)
    assert "price_plausible" in run("describe")[1]
    assert "30.00" in run("ask", "Quanto faturamos?")[1]

    assert (
        run(
            "query",
            "executive_kpis",
            "--channel",
            "loja_fisica",
            "--output",
            str(tmp_path / "out"),
        )[0]
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "revenue"
    ) == [(20,)]

    assert run("apply-feeds", "--feeds", folder)[0] == 0
    assert collect_sorted_rows(
        spark.table("test_a_day_at_the_shop.gold_daily_sales"), "sum(revenue)"
    ) == [(100,)]
    assert collect_sorted_rows(
        spark.table("test_a_day_at_the_shop.customer_totals"), "segment"
    ) == [("VIP",)]

    spark.read.parquet(f"{folder}/sales_feed.parquet").write.parquet(
        f"{tmp_path}/landing/sales_feed.parquet"
    )
    assert run("stream", "hourly_sales", "--landing", f"{tmp_path}/landing")[0] == 0
    assert collect_sorted_rows(
        spark.table("test_a_day_at_the_shop.live_hourly_sales"), "units"
    ) == [(7,)]

    assert run("restate", "--vip-from", "500")[0] == 0
    for table in ("customer_totals", "gold_customer_segments"):
        assert collect_sorted_rows(
            spark.table(f"test_a_day_at_the_shop.{table}"), "segment"
        ) == [("TOP_TIER",)]

    assert run("load", "--source", folder)[0] == 0
    assert run("unused", "--keep", "1")[1].count("/bronze_") == 4

    assert run("reload", "--source", folder, "--check")[0] == 0
    changes_df = spark.table("test_a_day_at_the_shop.silver_sales_changes")
    assert collect_sorted_rows(changes_df, "row_id", "change_type") == [
        ("s3", "deleted")
    ]


def test_failures_are_fully_reported_with_nonzero_exit_status(run, tmp_path):
    folder = write_exports(
        tmp_path / "exports", raw_sales=[sale("s1"), sale("s2", channel="app")]
    )
    status, stdout, stderr = run("refresh", "--source", folder, "--strict")
    assert (status, stdout.count("skipped")) == (1, 8)
    assert "silver_sales (channel_valid: 1)" in stderr
    assert "silver_sales has not been published" in run("check")[2]

    status, stdout, stderr = run("refresh", "--source", folder, "--check")
    assert (status, stdout.count("PASS"), stdout.count("FAIL")) == (1, 15, 3)
    assert "failed checks: 3, G1, G11" in stderr
    assert "takes no filters" in run("query", "top_products", "--region", "Sul")[2]
