"""Streaming jobs over order lines: a current-state table, a live quarantine and a late-change monitor."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import with_columns, summarize
from tallyhouse.functions.dates import cast_to_date, seconds_between, week_start
from tallyhouse.operators.changes import LOOKBACK_DAYS
from tallyhouse.operators.images import drop_deleted
from tallyhouse.operators.lines import validate_lines, order_lines
from tallyhouse.sources.schemas import ORDER_DETAILS, Table
from tallyhouse.sources.store import StoreState
from tallyhouse.streaming.runner import MicroBatch, StreamJob

POLL_INTERVAL = timedelta(minutes=5)

LIVE_QUARANTINE = Table(
    "live_quarantine",
    "line_id bigint, order_id bigint, seen_at timestamp_ntz, reason string, payload string",
    key=("line_id",),
    ranged_by="line_id",
)
COUNTED_CHANGES = Table(
    "counted_changes",
    "line_id bigint, seen_at timestamp_ntz, modified_date timestamp_ntz, week_start date",
    partition_by=("week_start",),
)
WEEKLY_LATENESS = Table(
    "weekly_lateness",
    "week_start date, changes bigint, missed_changes bigint, early_changes bigint, max_lag_seconds bigint",
)


def build_line_upsert_job() -> StreamJob:
    """Build a job that upserts each line's latest row image. Read the result with :func:`current_lines`."""

    def process_batch(batch: MicroBatch) -> None:
        batch.keep_latest(ORDER_DETAILS, batch.arrived[ORDER_DETAILS])

    return StreamJob((ORDER_DETAILS,), process_batch)


def current_lines(store: StoreState) -> DataFrame:
    """Return the non-deleted lines from a store of order line images."""
    return drop_deleted(store.read(ORDER_DETAILS)).drop("is_deleted")


def build_live_quarantine_job(headers: DataFrame) -> StreamJob:
    """Build a job that maintains ``LIVE_QUARANTINE``.

    A line stays quarantined while its latest row image is not deleted, has a header and fails validation.
    """

    def process_batch(batch: MicroBatch) -> None:
        changed = batch.keep_latest(ORDER_DETAILS, batch.arrived[ORDER_DETAILS])
        rejected = validate_lines(order_lines(drop_deleted(changed), headers)).filter(
            "reason != ''"
        )
        stale_entries = batch.stored(LIVE_QUARANTINE, changed.select("line_id")).join(
            changed.select("line_id"), "line_id"
        )
        batch.draft.add(LIVE_QUARANTINE, rejected, removed=stale_entries)

    return StreamJob((ORDER_DETAILS,), process_batch)


def build_late_change_monitor_job(lookback_days: int = LOOKBACK_DAYS) -> StreamJob:
    """Build a job that counts in ``WEEKLY_LATENESS`` the changes too late for an incremental load, or future-dated.

    The first load to see a change looks back from the previous poll, so it misses a ``modified_date`` older than the
    lookback window plus one poll interval. Such changes are picked up by the nightly reconciliation. Duplicate rows
    share the same ``seen_at``, so a micro-batch is deduplicated only against the counted changes for the weeks it covers.
    """
    late_threshold = int(
        (timedelta(days=lookback_days) + POLL_INTERVAL).total_seconds()
    )

    def process_batch(batch: MicroBatch) -> None:
        incoming = with_columns(
            drop_deleted(batch.arrived[ORDER_DETAILS]),
            week_start=week_start(cast_to_date("seen_at")),
        )
        week_filter = F.col("week_start").isin(
            incoming.agg(F.collect_set("week_start")).first()[0]
        )
        counted = batch.draft.read(COUNTED_CHANGES).filter(week_filter)
        dedup_key = ["line_id", "seen_at"]
        uncounted = (
            incoming.select(*COUNTED_CHANGES.columns)
            .dropDuplicates(dedup_key)
            .join(counted, dedup_key, "left_anti")
        )
        batch.draft.add(COUNTED_CHANGES, uncounted.hint("rebalance", "week_start"))
        deltas = with_columns(
            batch.draft.added(COUNTED_CHANGES),
            lag=seconds_between("modified_date", "seen_at"),
        ).selectExpr(
            "week_start",
            "1",
            f"IF(lag > {late_threshold}, 1, 0)",
            "IF(lag < 0, 1, 0)",
            "bigint(floor(lag))",
        )
        weekly_lateness = summarize(
            batch.draft.read(WEEKLY_LATENESS).union(deltas),
            ["week_start"],
            changes="sum(changes)",
            missed_changes="sum(missed_changes)",
            early_changes="sum(early_changes)",
            max_lag_seconds="max(max_lag_seconds)",
        )
        batch.draft.replace(WEEKLY_LATENESS, weekly_lateness)

    return StreamJob((ORDER_DETAILS,), process_batch)
