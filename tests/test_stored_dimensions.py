"""Tests for dimensions persisted in the same store directory across runs."""

from datetime import datetime

import pytest

from tallyhouse.operators.scd import assign_surrogate_keys
from tallyhouse.plans import dimensions
from tallyhouse.plans.defaults import YEAR_END, YEAR_START
from tallyhouse.sources.store import open_store
from tallyhouse.warehouse.tables import DIM_DATE
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.extracts import Extracts


@pytest.mark.parametrize(
    ("merge", "identity"),
    [
        (
            dimensions.dim_customer_scd2_merge,
            ["customer_key", "customer_id", "valid_from"],
        ),
        (dimensions.dim_promotion_upsert, ["promotion_key", "offer_id"]),
    ],
)
def test_merge_preserves_surrogate_keys_and_is_idempotent(
    spark, loadable_dir, tmp_path, merge, identity
):
    load_times = (YEAR_START, YEAR_END, YEAR_END)
    first_df, second_df, rerun_df = (
        merge(spark, loadable_dir, [load_time], str(tmp_path))
        for load_time in load_times
    )
    assert not first_df.exceptAll(second_df).isEmpty()
    assert first_df.select(identity).exceptAll(second_df.select(identity)).isEmpty()
    assert_rows(rerun_df, second_df.collect())


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(batch_id: int, num_partitions: int):
        return assign_surrogate_keys(
            spark.range(-1, 200_000, numPartitions=num_partitions),
            "key",
            "id",
            batch_id,
        )

    assert generate_keys(1, 3).union(generate_keys(1, 7)).distinct().count() == 200_001
    assert (
        generate_keys(1, 3).union(generate_keys(2, 3)).select("key").distinct().count()
        == 400_002
    )


def test_date_dimension_appends_only_missing_dates(spark, tmp_path):
    extracts = Extracts()
    store_dir = str(tmp_path / "store")
    for key, order_date in enumerate(
        (datetime(2020, 12, 31, 23), datetime(2021, 1, 3), datetime(2020, 12, 26))
    ):
        extracts.header(key, order_date=order_date)
        extracts.line(key, order_id=key)
        calendar_df = dimensions.dim_date_calendar(
            spark, extracts.write(tmp_path), store_dir
        )
    assert_matches_sql(calendar_df, str(tmp_path), "dim_date_calendar")
    row_counts = [
        spark.read.parquet(folder).count()
        for folder in open_store(spark, store_dir).folders(DIM_DATE)
    ]
    assert row_counts == [731, 3, 5]
