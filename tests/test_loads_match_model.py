"""Tests that the stored warehouse matches a row-by-row reference implementation of the load."""

import hashlib
import json
from datetime import datetime

import pytest

from tallyhouse.plans import dimensions
from tallyhouse.plans.defaults import (
    HALF_YEARLY_LOAD_TIMES,
    MID_YEAR,
    YEAR_END,
    YEAR_START,
)
from tests.support.compare import assert_rows
from tests.support.extracts import Extracts
from tests.support.warehouse_model import COUNT_COLUMNS, WarehouseModel, as_of, members


@pytest.fixture
def source_dir(loadable_dir):
    return loadable_dir


def test_loadable_extracts_exercise_every_audit_count(loadable_dir):
    audit = (
        WarehouseModel(loadable_dir)
        .load(YEAR_START)
        .load(MID_YEAR)
        .load(YEAR_END)
        .audit
    )
    assert all(batch[column] > 0 for batch in audit[1:] for column in COUNT_COLUMNS)


def test_staged_dimension_rows_have_ordered_payloads_and_matching_hashes(
    spark, source_dir
):
    expected = members(Extracts.read(source_dir), datetime.max)
    rows = dimensions.dimension_snapshot_staging(spark, source_dir).collect()
    assert len(rows) == sum(map(len, expected.values()))
    for row in rows:
        assert list(json.loads(row.payload).items()) == list(
            expected[row.entity.lower()].pop(row.business_key).items()
        )
        assert row.hash_diff == hashlib.sha256(row.payload.encode()).hexdigest()


def test_customer_snapshots_merge_into_scd2_versions(spark, source_dir):
    model = WarehouseModel(source_dir)
    for batch_id, load_time in enumerate(HALF_YEARLY_LOAD_TIMES, start=1):
        model.versions = model.merged_versions(load_time, batch_id)
    expected = [
        (
            key,
            *version["attributes"].values(),
            version["valid_from"],
            next_version["valid_from"] if next_version else datetime(9999, 12, 31),
            next_version is None,
            "INITIAL_SNAPSHOT" if version is history[0] else "OBSERVED_CHANGE",
            version["batch"],
        )
        for key, history in model.versions["customer"].items()
        for version, next_version in zip(history, [*history[1:], None], strict=True)
    ]
    dim_customer_df = dimensions.dim_customer_scd2_merge(spark, source_dir)
    assert_rows(dim_customer_df.drop("customer_key"), expected)
    assert dim_customer_df.select("customer_key").distinct().count() == len(expected)


def test_promotion_upsert_overwrites_only_changed_offers(spark, source_dir):
    extracts, expected = Extracts.read(source_dir), {}
    for batch_id, load_time in enumerate(HALF_YEARLY_LOAD_TIMES, start=1):
        for key, offer in as_of(extracts, "special_offers", load_time).items():
            values = (
                key,
                offer["description"],
                offer["discount_pct"],
                offer["start_date"],
                offer["end_date"],
            )
            if expected.get(key, ())[:-1] != values:
                expected[key] = (*values, batch_id)
    dim_promotion_df = dimensions.dim_promotion_upsert(spark, source_dir)
    assert_rows(dim_promotion_df.drop("promotion_key"), expected.values())
    assert dim_promotion_df.select("promotion_key").distinct().count() == len(expected)
