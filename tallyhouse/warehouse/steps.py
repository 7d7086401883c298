"""Warehouse load steps. Each updates one table in a draft and returns the metrics collected during the write."""

import time
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns
from tallyhouse.functions.dates import NOW, local_time
from tallyhouse.operators import quarantine
from tallyhouse.operators.calendar import find_missing_days
from tallyhouse.operators.dimensions import Dimension
from tallyhouse.operators.facts import compute_merge_actions, with_derived_columns
from tallyhouse.operators.joins import Timeline, lookup_join
from tallyhouse.operators.scd import compute_scd1_upserts, compute_scd2_upserts
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.store import Draft, RowFilter, StoreState
from tallyhouse.warehouse.scope import versions_for
from tallyhouse.warehouse.tables import (
    DIM_DATE,
    DIM_PROMOTION,
    FACT_SALES,
    QUARANTINE,
    SOURCE_FILES,
    STAGED_LINES,
    SURROGATE_KEYS,
    VERSIONED_DIMENSIONS,
)

OFFER_ATTRIBUTES = ("description", "discount_pct", "start_date", "end_date")
# The only columns a merge needs to read from existing facts.
COMPARED_COLUMNS = (
    "line_id",
    "hash_diff",
    "source_modified",
    "load_batch_id",
    *SURROGATE_KEYS,
)


def record_new_files(draft: Draft, source: Source) -> int:
    """Record unprocessed source files and return their earliest landing time, or the current time if there are none."""
    now_micros = time.time_ns() // 1000
    new_files = source.files().join(
        draft.read(SOURCE_FILES), SOURCE_FILES.columns, "left_anti"
    )
    return draft.add(
        SOURCE_FILES, new_files, first=f"least(min(landed_at), {now_micros})"
    )["first"]


def stage_lines(
    draft: Draft, lines: DataFrame, batch_id: int, extracted_at: datetime
) -> dict[str, Any]:
    """Overwrite the staged lines and return counts of ``rejected`` lines and lines with ``overlapping`` costs."""
    staged_lines = with_columns(
        lines, batch_id=f"{batch_id}L", extracted_at=local_time(extracted_at)
    )
    return draft.replace(
        STAGED_LINES,
        staged_lines,
        rejected="count_if(reason != '')",
        overlapping="count_if(cost_matches > 1)",
    )


def merge_scd2_dimension(
    draft: Draft,
    dimension: Dimension,
    members: DataFrame,
    load_time: datetime,
    batch_id: int,
    row_filter: RowFilter | None = None,
) -> dict[str, Any]:
    """Merge members into an SCD Type 2 dimension, counting new ``versions`` and ``empty`` (zero-duration) ones.

    ``row_filter`` limits which existing versions are read. It must retain the versions of every incoming member.
    """
    table = VERSIONED_DIMENSIONS[dimension]
    upserts = compute_scd2_upserts(
        draft.read(table, row_filter), members, dimension, load_time, batch_id
    )
    count_exprs = {
        "versions": "count_if(is_current)",
        "empty": "count_if(valid_to <= valid_from)",
    }
    return draft.add(table, upserts, is_new="is_current", **count_exprs)


def upsert_promotions(draft: Draft, offers: DataFrame, batch_id: int) -> dict[str, Any]:
    """Insert new offers and overwrite changed ones."""
    existing = draft.read(DIM_PROMOTION)
    upserts = compute_scd1_upserts(
        existing, offers, "promotion_key", "offer_id", OFFER_ATTRIBUTES, batch_id
    )
    return draft.add(DIM_PROMOTION, upserts)


def extend_calendar(draft: Draft, orders: DataFrame) -> dict[str, Any]:
    """Append any missing dates needed for the date dimension to cover the orders."""
    return draft.add(DIM_DATE, find_missing_days(draft.read(DIM_DATE), orders))


def update_quarantine(
    draft: Draft,
    lines: DataFrame,
    deleted: DataFrame,
    batch_id: int,
    as_of: str = NOW,
    row_filter: RowFilter | None = None,
) -> dict[str, Any]:
    """Upsert rejected lines into quarantine, timestamped ``as_of``, and release lines that are now valid or ``deleted``."""
    existing = draft.read(QUARANTINE, row_filter)
    released = quarantine.find_released_rows(existing, lines, deleted)
    return draft.add(
        QUARANTINE,
        quarantine.build_quarantine_rows(existing, lines, batch_id, as_of),
        removed=released,
    )


def merge_facts(
    draft: Draft,
    existing: DataFrame,
    lines: DataFrame,
    removed: DataFrame,
    batch_id: int,
) -> dict[str, Any]:
    """Upsert valid staged lines that differ from the ``existing`` facts, and delete the facts in ``removed``.

    Return counts of ``inserted``, ``updated``, ``removed`` and ``unresolved`` (missing a dimension key) rows.
    """
    merged = compute_merge_actions(
        existing, lines.filter("reason = ''"), batch_id, keep=SURROGATE_KEYS
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in SURROGATE_KEYS)
    return apply_merge_actions(
        draft,
        FACT_SALES,
        with_derived_columns(_with_surrogate_keys(merged, lines, draft)),
        removed,
        unresolved=f"count_if(action IS NOT NULL AND ({has_null_key}))",
    )


def apply_merge_actions(
    draft: Draft,
    table: Table,
    merged: DataFrame,
    removed: DataFrame | None = None,
    **metrics: str,
) -> dict[str, Any]:
    """Write the facts whose merge action is not ``NOOP``. ``TOUCH`` actions count as ``updated``."""
    count_exprs = {
        "inserted": "count_if(action = 'INSERT')",
        "updated": "count_if(action IN ('UPDATE', 'TOUCH'))",
    }
    return draft.add(
        table,
        merged.filter("action != 'NOOP'"),
        removed,
        is_new="action = 'INSERT'",
        **count_exprs,
        **metrics,
    )


def _with_surrogate_keys(
    facts: DataFrame, staged_lines: DataFrame, state: StoreState
) -> DataFrame:
    """Fill null surrogate keys from the dimension versions valid on the order date. ``TOUCH`` rows keep their keys."""

    def build_timeline(dimension: Dimension) -> Timeline:
        table = VERSIONED_DIMENSIONS[dimension]
        key = dimension.business_key
        versions = versions_for(
            state, table, staged_lines.select(key), state.written_rows(STAGED_LINES)
        )
        # Prune columns first: Spark sizes a broadcast by the joined columns only, and salting would just enlarge it.
        return Timeline.of(
            versions.select(key, *table.key, "valid_from", "valid_to"), [key]
        ).spread(staged_lines)

    tasks = (partial(build_timeline, dimension) for dimension in VERSIONED_DIMENSIONS)
    for dimension, timeline in zip(
        VERSIONED_DIMENSIONS, run_in_parallel(state.spark, *tasks), strict=True
    ):
        facts = timeline.attach(
            facts,
            "order_date",
            **{f"found_{dimension.surrogate_key}": dimension.surrogate_key},
        )
    offers = state.read(DIM_PROMOTION).selectExpr(
        "offer_id", "promotion_key AS found_promotion_key"
    )
    facts = lookup_join(facts, offers, ["offer_id"])
    return with_columns(
        facts, **{key: f"coalesce({key}, found_{key})" for key in SURROGATE_KEYS}
    )
