"""End-to-end tests for CLI commands, chained as an operator would run them."""

import json

import pytest

from tests import made_up
from tests.comparison import bag, read_all_files
from tillhouse.catalog import QUERIES
from tillhouse.cli import main
from tillhouse.plans.incremental import read_merged_fact
from tillhouse.plans.role_history import ROLE_HISTORY
from tillhouse.sources.target import Target


@pytest.fixture
def extracts(spark, tmp_path):
    return made_up.write_extracts(tmp_path / "extracts", made_up.make_valid_tables())


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_list_prints_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}


def test_run_writes_query_result(spark, extracts, tmp_path):
    run("run", "dim_employee", extracts, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_sql_queries_published_tables(spark, target, capsys):
    target.store("numbers", spark.range(101))
    run("sql", target.folder.path, "SELECT sum(id) FROM numbers")
    assert "5050" in capsys.readouterr().out


def test_pipeline_runs_from_extracts_to_reports(spark, extracts, tmp_path):
    operational, warehouse, output = (
        tmp_path / name for name in ("op", "warehouse", "reports")
    )
    run("refresh-source", extracts, operational)
    run("load", operational, warehouse, "--load-id", "first")
    run("report", warehouse, output, "--as-of", "2024-03-31")
    assert Target(spark, warehouse).published()["dim_date"].count() == 366
    assert (
        Target(spark, output).published()["report_last_purchase"].first().days_elapsed
        == 30
    )


def test_strict_load_fails_and_reports_violated_rules(spark, tmp_path, capsys):
    invalid_extracts = made_up.write_extracts(
        tmp_path / "in", made_up.make_valid_tables(categories=[])
    )
    assert (
        main(["load", invalid_extracts, str(tmp_path / "out"), "--rules", "strict"])
        == 1
    )
    assert "product_category (1)" in capsys.readouterr().err


def test_refresh_source_rejects_nonexistent_path(extracts, tmp_path):
    operational = str(tmp_path / "operational")
    run("refresh-source", extracts, operational)
    files_before = read_all_files(operational)
    assert (
        main(["refresh-source", f"{extracts}-typo", operational, "--empty-absent"]) == 1
    )
    assert read_all_files(operational) == files_before


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            ["start-warehouse"],
            "fact_sales JOIN dim_date USING (date_key) WHERE grain = 'store_day'",
        ),
        (["stream", "--table", "store-day-visits"], "store_day_visits"),
        (["stream", "--table", "product-totals"], "product_totals"),
        (["stream", "--table", "last-purchases"], "last_purchases"),
        (["stream", "--table", "customer-spells"], "customer_spells"),
    ],
)
def test_sql_resolves_merged_table_by_name(extracts, target, capsys, command, table):
    run(*command, extracts, target.folder.path)
    run("sql", target.folder.path, f"SELECT count(*) || ' found' FROM {table}")
    assert "|1 found" in capsys.readouterr().out


def test_merge_roles_updates_role_history(extracts, target):
    batch = f"{extracts}/employee_roles.parquet"
    run("merge-roles", batch, extracts, target.folder.path, "--batch-id", "first")
    assert ROLE_HISTORY.read(target.published()).first().role_name == "Clerk"


def test_merge_sales_is_idempotent(spark, extracts, target, tmp_path):
    batch = f"{extracts}/retail_sales.parquet"
    path = target.folder.path
    run("start-fact", extracts, path)
    for _ in range(2):
        run("merge-sales", batch, extracts, path, "--batch-id", "monday")
    assert (
        read_merged_fact(target.published())
        .filter("grain = 'product'")
        .first()
        .quantity
        == 2
    )
    run("changes", path, tmp_path / "changes", "--old", 1)
    changes = Target(spark, tmp_path / "changes").published()["fact_changes"]
    assert bag(changes.select("change")) == {("update",): 5}


def test_reload_month_leaves_old_directory_unused(extracts, target, capsys):
    path = target.folder.path
    run("store-history", extracts, path)
    run(
        "reload-month",
        f"{extracts}/retail_sales.parquet",
        path,
        "--month",
        "2024-03-01",
    )
    run("unused", path, "--versions-kept", 1)
    [unused_dir] = capsys.readouterr().out.splitlines()
    assert target.published(version=1).paths("sales_history")[0].startswith(unused_dir)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["load-feed"], "sales"),
        (["load-purchases"], "fact_purchases"),
        (["upsert-customers"], "customers"),
        (["stream", "--table", "feed"], "sales"),
        (["stream", "--table", "product-totals"], "product_totals_settled"),
    ],
)
def test_command_populates_target_table(extracts, target, command, table):
    run(*command, extracts, target.folder.path)
    assert target.published()[table].count() == 1
