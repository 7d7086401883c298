import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.capture import poll
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.layout import SchemaMismatch
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import CUSTOMER_ACCOUNTS, ORDER_DETAILS
from tallyhouse.streaming.lines import build_line_upsert_job
from tallyhouse.warehouse.snapshot import stage_snapshot
from tallyhouse.warehouse.tables import FACT_SALES
from tests.support.compare import assert_rows
from tests.support.extracts import Extracts
from tests.support.warehouse_model import as_of


def test_verify_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    source_dir = Extracts.with_members().write(tmp_path)
    persons = pq.read_table(tmp_path / "persons.parquet").drop_columns("last_name")
    pq.write_table(
        persons.set_column(0, "person_id", pa.array(["1"])),
        tmp_path / "persons.parquet",
    )
    expected = "persons.person_id must be bigint but is string; persons.last_name must be string but is missing"
    with pytest.raises(SchemaMismatch, match=expected):
        Source(spark, source_dir).verify()


def write_multi_file_order_lines(base_dir, transform_last_part) -> str:
    """Write extracts with order lines split across three files, applying `transform_last_part` to the last."""
    extracts = Extracts.with_members()
    extracts.header(1)
    for line_id in range(3):
        extracts.line(line_id)
    single_file_dir = Path(extracts.write(base_dir / "whole"))
    source_dir = base_dir / "source"
    shutil.copytree(
        single_file_dir,
        source_dir,
        ignore=shutil.ignore_patterns("order_details.parquet"),
    )
    lines = pq.read_table(single_file_dir / "order_details.parquet")
    (source_dir / "order_details.parquet").mkdir()
    for file_index, part in enumerate(
        [lines[:1], lines[1:2], transform_last_part(lines[2:])]
    ):
        pq.write_table(
            part, source_dir / "order_details.parquet" / f"{file_index}.parquet"
        )
    return str(source_dir)


def test_verify_distinguishes_missing_column_from_all_null_column(spark, tmp_path):
    null_column_dir = write_multi_file_order_lines(
        tmp_path / "a",
        lambda part: part.set_column(4, "order_qty", pa.array([None], "int32")),
    )
    Source(spark, null_column_dir).verify([ORDER_DETAILS])
    missing_columns_dir = write_multi_file_order_lines(
        tmp_path / "b",
        lambda part: part.drop_columns(["order_qty", "unit_price", "seen_at"]),
    )
    with pytest.raises(
        SchemaMismatch,
        match=r"order_qty is missing in \S+/2.parquet; .*unit_price .*seen_at",
    ):
        Source(spark, missing_columns_dir).verify([ORDER_DETAILS])


def test_rejects_timezone_aware_timestamp(spark, sample_dir):
    with pytest.raises(ValueError, match="without a time zone"):
        Source(spark, sample_dir, datetime(2024, 1, 1, tzinfo=UTC)).rows(ORDER_DETAILS)


def test_snapshot_overwrites_previous_snapshot(spark, awkward_dir, tmp_path):
    for snapshot_time in (datetime(2025, 1, 1), datetime(2024, 4, 1)):
        snapshot = stage_snapshot(
            Source(spark, awkward_dir, snapshot_time), str(tmp_path)
        )
    assert_rows(
        snapshot.read(ORDER_DETAILS),
        as_of(Extracts.read(awkward_dir), "order_details", snapshot_time).values(),
    )


def test_poll_captures_changes_needed_to_rebuild_each_snapshot(spark, tmp_path):
    stores_by_day = {
        1: {1: None, 2: 7, 3: 7},
        2: {1: None, 2: None, 4: 8},
        3: {1: None, 2: None, 4: 8},
        4: {3: 7},
    }
    change_counts = []
    for day, stores in stores_by_day.items():
        accounts = [
            {"customer_id": customer_id, "store_id": store_id}
            for customer_id, store_id in stores.items()
        ]
        live_df = create_local_df(spark, CUSTOMER_ACCOUNTS.schema, accounts).drop(
            "is_deleted", "seen_at"
        )
        change_counts.append(
            poll(CUSTOMER_ACCOUNTS, live_df, str(tmp_path), datetime(2024, 1, day))
        )
    assert change_counts == [3, 3, 0, 4]
    for day, stores in stores_by_day.items():
        rebuilt_df = Source(spark, str(tmp_path), datetime(2024, 1, day)).rows(
            CUSTOMER_ACCOUNTS
        )
        assert_rows(rebuilt_df.select("customer_id", "store_id"), stores.items())
