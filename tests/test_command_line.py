"""End-to-end CLI tests against a shared warehouse loaded from the sample data."""

import json

import duckdb
import pytest

from tallyhouse.cli import main
from tallyhouse.plans.defaults import YEAR_END
from tallyhouse.warehouse import audit
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.warehouse_model import WarehouseModel, members


@pytest.fixture(scope="module")
def warehouse_dir(spark, sample_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        main(
            ["load", "--source", sample_dir, "--warehouse", path, "--at", str(YEAR_END)]
        )
        == 0
    )
    assert main(["score", "--warehouse", path]) == 1
    assert main(["train", "--warehouse", path]) == 0
    return path


@pytest.fixture
def run(warehouse_dir, capsys):
    def run_command(*args: str) -> str:
        capsys.readouterr()
        assert main([*args, "--warehouse", warehouse_dir]) == 0
        return capsys.readouterr().out

    return run_command


def test_sql_command_queries_marts(spark, sample_dir, run, tmp_path):
    run("sql", "SELECT * FROM weekly_sales", "--out", str(tmp_path / "weeks"))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "weeks")), sample_dir, "weekly_sales_mart"
    )


def test_report_command_applies_slicers(spark, sample_dir, run, tmp_path):
    slicers = json.dumps({"year": [2022, 2024], "customer_type": ["Store", None]})
    run(
        "report",
        "--measures",
        "net_sales",
        "--by",
        "quarter",
        "--slicers",
        slicers,
        "--out",
        str(tmp_path / "report"),
    )
    expected = dict.fromkeys(range(1, 5), 0)
    for fact in WarehouseModel(sample_dir).load(YEAR_END).facts.values():
        if (
            fact["status"] == 5
            and fact["order_date"].year in (2022, 2024)
            and fact["customer_type"] == "Store"
        ):
            expected[(fact["order_date"].month + 2) // 3] += fact["net_sales"]
    assert_rows(spark.read.parquet(str(tmp_path / "report")), expected.items())


def test_pages_command_returns_null_cards_when_no_sales_match(spark, run, tmp_path):
    run(
        "pages",
        "--years",
        "1999",
        "--categories",
        "No such category",
        "--out",
        str(tmp_path / "pages"),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "pages")), [("cards", "all", *[None] * 8)]
    )
