"""The audit trail for loads: each load's batch row, the watermarks it advanced and any error that failed it.

A running batch is recorded in the store's manifest before any work starts, which locks out other loads for as long as
it renews its lease. Its final audit row is committed atomically with the tables it wrote, or without them if it failed.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from tallyhouse.session import run_in_parallel
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCT_COSTS,
    Table,
)
from tallyhouse.sources.store import Draft, StoreState
from tallyhouse.warehouse.tables import BATCHES, QUALITY_ISSUES, WATERMARKS

logger = logging.getLogger(__name__)

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# A running load touches this file as a heartbeat, and is considered abandoned if none arrives within the timeout.
LEASE_FILE = "load.lease"
LEASE_RENEWAL_INTERVAL = timedelta(minutes=1)
LEASE_TIMEOUT = timedelta(minutes=15)

# Source tables that use modified_date for change detection.
WATERMARKED_TABLES = (ORDER_HEADERS, ORDER_DETAILS, PRODUCT_COSTS)


class LoadFailed(RuntimeError):
    """Raised when a load is deliberately aborted; ``code`` identifies the reason."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


class LoadInProgress(RuntimeError):
    """Raised when another load of the same warehouse is still running."""


@dataclass(frozen=True)
class Batch:
    """A single load attempt. ``load_time`` and ``watermark`` use the source system's clock; other times are UTC."""

    batch_id: int
    load_time: datetime
    is_full: bool
    started_at: datetime
    watermark: datetime | None = None
    finished_at: datetime | None = None
    status: str = RUNNING
    error: str | None = None
    rows_read: int = 0
    rows_rejected: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    dimension_versions: int = 0


def read_batches(state: StoreState) -> DataFrame:
    """Return the audit table, including any batch that is still running."""
    running = _get_running_batch(state)
    finished = state.read(BATCHES)
    return (
        finished
        if running is None
        else finished.union(
            create_local_df(state.spark, BATCHES.schema, [asdict(running)])
        )
    )


def watermark(state: StoreState) -> datetime | None:
    """Return the time up to which the source has been loaded, or None before the first successful load."""
    return min(
        (row.watermark for row in state.read(WATERMARKS).collect()), default=None
    )


def next_batch_id(draft: Draft) -> int:
    """Allocate the store's next batch id, starting at 1."""
    draft.notes["last_batch_id"] = draft.notes.get("last_batch_id", 0) + 1
    return draft.notes["last_batch_id"]


def start_batch(
    state: StoreState, load_time: datetime, full: bool, abandon_after: timedelta
) -> tuple[StoreState, Batch]:
    """Register a new running batch, first failing any running batch whose lease is older than ``abandon_after``."""
    last_watermark = watermark(state)
    if last_watermark is not None and load_time < last_watermark:
        raise ValueError(
            f"Cannot load as of {load_time}: the warehouse is already loaded as of {last_watermark}"
        )
    running = _get_running_batch(state)
    if running is not None:
        renewed_at = (
            state.root.touched_at(LEASE_FILE)
            if state.root.has(LEASE_FILE)
            else running.started_at
        )
        if (
            abandon_after
            and _utc_now() - max(running.started_at, renewed_at) < abandon_after
        ):
            raise LoadInProgress(
                f"Batch {running.batch_id} has been running since {running.started_at} UTC"
            )
        state = record_failure(
            state, running, LoadFailed("ABANDONED", "The batch never reported its end")
        )
    with state.publishing() as draft:
        batch = Batch(
            next_batch_id(draft),
            load_time,
            full or last_watermark is None,
            _utc_now(),
            last_watermark,
        )
        serialized = {
            name: str(value) if isinstance(value, datetime) else value
            for name, value in asdict(batch).items()
        }
        draft.notes["running"] = serialized
    return draft, batch


@contextmanager
def holding_lease(state: StoreState) -> Iterator[None]:
    """Renew the lease from a heartbeat thread until the block exits, so other loads know this one is alive."""
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_RENEWAL_INTERVAL.total_seconds()):
            try:
                state.root.touch(LEASE_FILE)
            except Py4JJavaError:
                logger.warning(
                    "Could not renew the lease on %s", state.root.path, exc_info=True
                )

    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()


def record_success(draft: Draft, batch: Batch, **counts: int) -> Batch:
    """Write the batch's audit row and the new watermarks to the same draft as its tables."""
    finished = replace(
        batch,
        status=SUCCESS,
        watermark=batch.load_time,
        finished_at=_utc_now(),
        **counts,
    )
    watermark_rows = [
        {
            "source_table": table.name,
            "watermark": batch.load_time,
            "batch_id": batch.batch_id,
        }
        for table in WATERMARKED_TABLES
    ]
    run_in_parallel(
        draft.spark,
        lambda: _append_row(draft, BATCHES, asdict(finished)),
        lambda: draft.replace(
            WATERMARKS, create_local_df(draft.spark, WATERMARKS.schema, watermark_rows)
        ),
    )
    del draft.notes["running"]
    return finished


def record_failure(state: StoreState, batch: Batch, error: Exception) -> StoreState:
    """Publish the failed batch's audit row and quality issue, leaving all other tables unchanged."""
    code = error.code if isinstance(error, LoadFailed) else type(error).__name__
    failed = replace(batch, status=FAILED, error=code, finished_at=_utc_now())
    issue = {
        "batch_id": batch.batch_id,
        "recorded_at": failed.finished_at,
        "error": code,
        "message": str(error),
    }
    with state.publishing() as draft:
        run_in_parallel(
            draft.spark,
            lambda: _append_row(draft, BATCHES, asdict(failed)),
            lambda: _append_row(draft, QUALITY_ISSUES, issue),
        )
        del draft.notes["running"]
    return draft


def _append_row(draft: Draft, table: Table, row: dict) -> None:
    draft.add(table, create_local_df(draft.spark, table.schema, [row]))


def _get_running_batch(state: StoreState) -> Batch | None:
    serialized = state.notes.get("running")
    if serialized is None:
        return None
    timestamp_fields = [
        name for name in ("load_time", "started_at", "watermark") if serialized[name]
    ]
    return Batch(
        **serialized
        | {name: datetime.fromisoformat(serialized[name]) for name in timestamp_fields}
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
