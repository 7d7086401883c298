"""Continuous fact table load from the order header and order line streams."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import union_by_name
from tallyhouse.operators.costs import with_costs
from tallyhouse.operators.facts import compute_merge_actions, find_facts_to_delete
from tallyhouse.operators.joins import Timeline, lookup_join
from tallyhouse.operators.lines import validate_lines, order_lines
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import ORDER_DETAILS, ORDER_HEADERS, Table
from tallyhouse.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize_measured
from tallyhouse.streaming.runner import MicroBatch, StreamJob
from tallyhouse.warehouse.steps import apply_merge_actions, update_quarantine
from tallyhouse.warehouse.tables import FACT_LINES

MICRO_BATCHES = Table(
    "micro_batches",
    """batch_id bigint, rows_read bigint, rows_rejected bigint, rows_waiting bigint, rows_inserted bigint,
    rows_updated bigint, rows_deleted bigint""",
)

_IS_STAGED = "NOT is_deleted AND order_date IS NOT NULL"
_LINE_COUNTS = {
    "rows_read": f"count_if({_IS_STAGED})",
    "rows_rejected": f"count_if({_IS_STAGED} AND reason != '')",
    "rows_waiting": "count_if(NOT is_deleted AND order_date IS NULL)",
}


def build_fact_load_job(costs: Timeline) -> StreamJob:
    """Build a job that keeps ``FACT_LINES`` and ``QUARANTINE`` equal to a full load of the data received so far.

    Each micro-batch writes an audit row. A line is deferred until its header arrives, and a header change restages all
    of the order's lines.
    """
    return StreamJob((ORDER_HEADERS, ORDER_DETAILS), partial(_apply, costs=costs))


def _apply(batch: MicroBatch, costs: Timeline) -> None:
    draft = batch.draft
    validated = validate_lines(
        with_costs(
            _upsert_and_get_affected_lines(batch),
            costs.spread(batch.arrived[ORDER_DETAILS]),
        )
    )
    validated, counts = materialize_measured(
        validated.drop("seen_at", "line_total"),
        "lines",
        COMPACT_PARQUET_OPTIONS,
        **_LINE_COUNTS,
    )
    staged = validated.filter(_IS_STAGED)
    unstaged = validated.filter(f"NOT ({_IS_STAGED})")

    existing = batch.stored(FACT_LINES, validated.select("line_id"))
    merge_actions = compute_merge_actions(
        existing, staged.filter("reason = ''"), batch.batch_id
    )
    deletes = find_facts_to_delete(
        existing,
        staged,
        unstaged,
        count=counts["rows"] - counts["rows_read"] + counts["rows_rejected"],
    )
    stats, _ = run_in_parallel(
        draft.spark,
        lambda: apply_merge_actions(draft, FACT_LINES, merge_actions, deletes),
        lambda: update_quarantine(draft, staged, unstaged, batch.batch_id),
    )
    change_counts = {
        "rows_inserted": stats["inserted"],
        "rows_updated": stats["updated"],
        "rows_deleted": stats["removed"],
    }
    audit_row = {"batch_id": batch.batch_id, **counts, **change_counts}
    draft.add(
        MICRO_BATCHES, create_local_df(draft.spark, MICRO_BATCHES.schema, [audit_row])
    )


def _upsert_and_get_affected_lines(batch: MicroBatch) -> DataFrame:
    """Upsert the new row images and return the lines that changed or whose header did, left-joined to their headers."""
    existing_lines = batch.stored(
        ORDER_DETAILS, batch.arrived[ORDER_HEADERS].select("order_id")
    )
    new_headers, new_lines = run_in_parallel(
        batch.draft.spark,
        lambda: batch.keep_latest(ORDER_HEADERS, batch.arrived[ORDER_HEADERS]),
        lambda: batch.keep_latest(ORDER_DETAILS, batch.arrived[ORDER_DETAILS]),
    )
    restaged_lines = lookup_join(
        existing_lines, new_headers.select("order_id"), ["order_id"], "left_semi"
    )
    affected_lines = union_by_name(
        new_lines,
        restaged_lines.join(new_lines.select("line_id"), "line_id", "left_anti"),
    )
    return order_lines(
        affected_lines,
        batch.stored(ORDER_HEADERS, affected_lines.select("order_id")),
        "left",
    )
