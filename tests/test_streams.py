"""Tests for streaming jobs under failures, retries and many small micro-batches."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import main
from tallyhouse.plans.streams import stream_line_upsert
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import MAX_PARTS, open_store
from tallyhouse.streaming import replay as replay_module
from tallyhouse.streaming import runner
from tallyhouse.streaming.forecasts import (
    BASELINE_FORECASTS,
    build_baseline_scoring_job,
)
from tallyhouse.streaming.jobs import STREAM_JOBS
from tallyhouse.streaming.lines import (
    WEEKLY_LATENESS,
    current_lines,
    build_late_change_monitor_job,
    build_line_upsert_job,
)
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.streaming.weekly_sales import WEEKLY_TOTALS
from tallyhouse.warehouse.tables import QUARANTINE
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.extracts import Extracts


def write_inbox_files(
    source_dir: str, table_name: str, inbox: Path, num_files: int
) -> str:
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    table_dir = inbox / f"{table_name}.parquet"
    table_dir.mkdir(parents=True)
    for file_index in range(num_files):
        pq.write_table(
            rows.take(list(range(file_index, len(rows), num_files))),
            table_dir / f"{file_index}.parquet",
        )
    return str(inbox)


class FailsAfterPublishing(StreamJob):
    def process(self, batch_df, epoch_id, store_dir):
        super().process(batch_df, epoch_id, store_dir)
        raise RuntimeError("Lost before Spark recorded the micro-batch")


def test_rows_are_applied_exactly_once_despite_failures_before_and_after_publish(
    spark, awkward_dir, tmp_path
):
    # A week applied twice would be treated as a duplicate, leaving its series without forecasts.
    inbox = write_inbox_files(awkward_dir, "weekly_series", tmp_path / "inbox", 2)
    store_dir = str(tmp_path / "store")
    job = build_baseline_scoring_job()

    def fail_before_publishing(batch):
        job.apply(batch)
        raise RuntimeError("Lost with everything written")

    for failing_job in (
        FailsAfterPublishing(job.tables, job.apply),
        StreamJob(job.tables, fail_before_publishing),
    ):
        with pytest.raises(StreamingQueryException):
            failing_job.start(spark, inbox, store_dir, max_files=1).awaitTermination()
        assert open_store(spark, store_dir).version == 1
    job.start(spark, inbox, store_dir, max_files=1).awaitTermination()
    assert_matches_sql(
        open_store(spark, store_dir).read(BASELINE_FORECASTS),
        awkward_dir,
        "baseline_forecasts",
    )


def test_stream_can_be_started_from_cli(spark, awkward_dir, tmp_path):
    inbox = write_inbox_files(awkward_dir, "order_details", tmp_path / "inbox", 2)
    store_dir = str(tmp_path / "store")
    assert main(["stream", "lines", "--source", inbox, "--to", store_dir]) == 0
    assert_matches_sql(
        current_lines(open_store(spark, store_dir)), awkward_dir, "current_lines"
    )


def test_source_folder_is_streamed_in_place_in_bounded_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.delattr(replay_module, "_cut")
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)
    inbox = write_inbox_files(awkward_dir, "order_details", tmp_path / "inbox", 3)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert_matches_sql(
            stream_line_upsert(spark, inbox, store_dir), awkward_dir, "current_lines"
        )
        assert open_store(spark, store_dir).version == 3


def test_small_batch_prunes_unaffected_state_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "LARGE_TABLE_ROWS", 0)
    extracts = Extracts()
    store_dir = tmp_path / "store"
    for line_id, year in ((1, 2020), (2**40, 2020), (1, 2021)):
        extracts.line(line_id, datetime(year, 1, 1))
    lines = pq.read_table(
        f"{extracts.write(tmp_path / 'source')}/order_details.parquet"
    )
    (landing_dir := tmp_path / "order_details.parquet").mkdir()
    for file_index, part in enumerate((lines[:2], lines[2:])):
        pq.write_table(part, landing_dir / f"{file_index}.parquet")
        build_line_upsert_job().start(
            spark, str(tmp_path), str(store_dir)
        ).awaitTermination()
        # Corrupt this partition's files so that any batch that reads them fails.
        assert [
            path.write_bytes(b"?" * 100)
            for path in store_dir.rglob(f"line_id_range={2**40}/*.parquet")
        ]
    assert open_store(spark, str(store_dir)).version == 2


def test_late_change_monitor_prunes_unaffected_week_partitions(spark, tmp_path):
    extracts = Extracts()
    store_dir = tmp_path / "store"
    for day in (1, 8, 8, 9):
        extracts.line(1, datetime(2024, 1, day))
    lines = pq.read_table(
        f"{extracts.write(tmp_path / 'source')}/order_details.parquet"
    ).sort_by("seen_at")
    (landing_dir := tmp_path / "order_details.parquet").mkdir()
    for file_index, part in enumerate((lines[:2], lines[2:])):
        pq.write_table(part, landing_dir / f"{file_index}.parquet")
        build_late_change_monitor_job().start(
            spark, str(tmp_path), str(store_dir)
        ).awaitTermination()
        # Corrupt this partition's files so that any batch that reads them fails.
        assert [
            path.write_bytes(b"?" * 100)
            for path in store_dir.rglob("week_start=2024-01-01/*.parquet")
        ]
    weekly_lateness_df = open_store(spark, str(store_dir)).read(WEEKLY_LATENESS)
    assert_rows(
        weekly_lateness_df.selectExpr("day(week_start)", "changes"), [(1, 1), (8, 2)]
    )


def test_weekly_totals_remain_correct_after_state_compaction(
    spark, loadable_dir, tmp_path
):
    source = Source(spark, loadable_dir)
    store = replay(
        source,
        STREAM_JOBS["weekly-sales"](source),
        str(tmp_path),
        deliveries=MAX_PARTS + 2,
    )
    assert_matches_sql(store.read(WEEKLY_TOTALS), loadable_dir, "weeks_with_sales")
