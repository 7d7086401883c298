"""Tests that jobs succeed on empty extracts and return only the rows that are always present, such as totals."""

import pytest

from tallyhouse.plans import quality, reports
from tests.support.compare import assert_rows
from tests.support.extracts import Extracts


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return Extracts().write(tmp_path_factory.mktemp("empty"))


def test_measures_are_null_and_control_totals_are_zero(spark, empty_dir):
    assert_rows(reports.executive_kpis(spark, empty_dir), [("all", *[None] * 9)])
    assert_rows(
        quality.source_reconciliation(spark, empty_dir),
        [(0, 0, 0, True, 0, 0, 0, 0, True)],
    )
