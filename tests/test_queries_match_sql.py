"""Tests that queries expressible in plain SQL match their DuckDB reference results."""

import json
from collections import defaultdict

import pytest

from tallyhouse.plans import reports, sql
from tests.support.compare import run_reference_query


@pytest.fixture
def source_dir(awkward_dir):
    return awkward_dir


def test_approximate_order_counts_are_within_tolerance_and_totals_are_exact(
    spark, source_dir
):
    sales_by_group = defaultdict(list)
    for sale in run_reference_query(source_dir, "sales_star"):
        sales_by_group[sale["category"], sale["year_month"]].append(sale)
        sales_by_group[sale["category"], "all"].append(sale)
    rows = reports.approximate_order_counts(spark, source_dir).collect()
    assert len(rows) == len(sales_by_group)
    for row in rows:
        sales = sales_by_group[row.category, row.period]
        assert (row.lines, row.net_sales) == (
            len(sales),
            sum(sale["net_sales"] for sale in sales),
        )
        assert row.approx_orders == pytest.approx(
            len({sale["order_id"] for sale in sales}), rel=0.03
        )
        assert row.approx_aov == pytest.approx(float(row.net_sales) / row.approx_orders)
