"""Build SCD Type 2 history from all observations of each dimension member."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, union_by_name
from tallyhouse.functions.dates import (
    MIN_TIMESTAMP,
    HISTORY_END,
    HISTORY_START,
    FAR_FUTURE_TIMESTAMP,
    cast_to_date,
)
from tallyhouse.operators.joins import Timeline, lookup_join
from tallyhouse.sources.scratch import materialize

INITIAL_SNAPSHOT = "INITIAL_SNAPSHOT"
OBSERVED_CHANGE = "OBSERVED_CHANGE"


def build_validity_intervals(
    observations: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per interval ``[seen_at, until)`` in which a key's attributes are unchanged (null-safe).

    ``observations`` must have at most one row per key and ``seen_at``. Each key's earliest interval has ``is_first``.

    To avoid skew from sending all of a key's observations to one task, rows are first compared within each day. Only
    boundary rows are then compared across days: the day's first row, which may duplicate the previous day's state; its
    second, which starts the next interval in that case; and its last, whose interval ends on a later day.
    """
    daily_window = f"OVER (PARTITION BY {key}, day ORDER BY seen_at)"
    states = observations.selectExpr(
        key,
        "seen_at",
        f"{cast_to_date('seen_at')} AS day",
        f"struct({', '.join(attributes)}) AS state",
    )
    changes = with_columns(states, before=f"lag(state) {daily_window}").filter(
        "NOT state <=> before"
    )
    ranked = with_columns(
        changes,
        place=f"row_number() {daily_window}",
        until=f"lead(seen_at) {daily_window}",
    )
    grouped = with_columns(
        ranked, inner_day="IF(place <= 2 OR until IS NULL, NULL, day)"
    )

    cross_day_window = f"OVER (PARTITION BY {key}, inner_day ORDER BY seen_at)"
    starts = with_columns(grouped, before=f"lag(state) {cross_day_window}").filter(
        "place > 1 OR NOT state <=> before"
    )
    return starts.selectExpr(
        key,
        "state.*",
        "seen_at",
        f"coalesce(until, lead(seen_at) {cross_day_window}, {FAR_FUTURE_TIMESTAMP}) AS until",
        "place = 1 AND before IS NULL AS is_first",
    )


def join_parent_history(
    spans: DataFrame, parents: DataFrame, key: str, required: bool
) -> DataFrame:
    """Split spans at each change to the parent referenced by ``key`` and add the parent's attributes.

    Periods before the parent is first seen are dropped if it is ``required`` and have null attributes otherwise.
    Unchanged parent images are removed first, so spans are joined only to actual changes.
    """
    attributes = [
        column for column in parents.columns if column not in (key, "seen_at")
    ]
    changes = build_validity_intervals(parents.distinct(), key, attributes)
    known_flags = (
        "array(true)" if required else "IF(is_first, array(true, false), array(true))"
    )
    parent_spans = changes.selectExpr(
        "*", f"explode({known_flags}) AS known"
    ).selectExpr(
        key,
        *(f"IF(known, {attribute}, NULL) AS {attribute}" for attribute in attributes),
        f"IF(known, seen_at, {MIN_TIMESTAMP}) AS parent_from",
        "IF(known, until, seen_at) AS parent_until",
    )
    overlap_condition = "parent_from < until AND seen_at < parent_until"
    joined = lookup_join(
        spans, parent_spans, [key], "inner" if required else "left", overlap_condition
    )
    clipped = with_columns(
        joined,
        seen_at="greatest(seen_at, parent_from)",
        until="least(until, parent_until)",
    )
    return clipped.drop("parent_from", "parent_until")


def merged_timeline(*inputs: tuple[Timeline, dict[str, str]]) -> Timeline:
    """Merge the selected columns of timelines that share a key into one timeline, so facts need only one join."""
    (key,) = inputs[0][0].key
    bounds = (
        timeline.spans.selectExpr(
            key, "explode(array(valid_from, valid_to)) AS seen_at"
        )
        for timeline, _ in inputs
    )
    change_points = union_by_name(*bounds).distinct()
    names = [name for _, columns in inputs for name in columns]
    for timeline, columns in inputs:
        change_points = timeline.attach(change_points, "seen_at", **columns)
    spans = build_validity_intervals(change_points, key, names).selectExpr(
        key, *names, "seen_at AS valid_from", "until AS valid_to"
    )
    return Timeline.of(materialize(spans, "merged-timeline"), [key])


def versions(observations: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return the SCD Type 2 dimension that would result from running a load at every observation.

    Each member's first version is backdated to the start of history, so orders that predate it still resolve.
    """
    return build_validity_intervals(observations, key, attributes).selectExpr(
        key,
        *attributes,
        f"IF(is_first, {HISTORY_START}, seen_at) AS valid_from",
        f"IF(until = {FAR_FUTURE_TIMESTAMP}, {HISTORY_END}, until) AS valid_to",
        f"until = {FAR_FUTURE_TIMESTAMP} AS is_current",
        f"IF(is_first, '{INITIAL_SNAPSHOT}', '{OBSERVED_CHANGE}') AS history_basis",
    )
