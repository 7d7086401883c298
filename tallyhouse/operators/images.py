"""Reconstruct table snapshots from CDC row images, which may be duplicated or arrive out of order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, summarize
from tallyhouse.functions.dates import FAR_FUTURE_TIMESTAMP, local_time
from tallyhouse.operators.id_ranges import IdFilter
from tallyhouse.operators.joins import is_broadcast


def latest_images(images: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest image per key by ``seen_at``, including deletes.

    Spark also applies the rank limit before the shuffle, so only one row per key and input partition is shuffled,
    regardless of how many images or duplicates the key has.
    """
    ranked = with_columns(
        images,
        _rank=f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY seen_at DESC)",
    )
    return ranked.filter("_rank = 1").drop("_rank")


def drop_deleted(images: DataFrame) -> DataFrame:
    return images.filter("NOT is_deleted") if "is_deleted" in images.columns else images


def get_current_rows(images: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest image per key, excluding keys whose latest image is a delete."""
    return drop_deleted(latest_images(images, key))


def get_current_rows_sparse(images: DataFrame, key: str) -> DataFrame:
    """Return the same result as :func:`get_current_rows`, optimized for large tables where most IDs have one image.

    Images are first counted per ID, which triggers a Spark job. Only IDs with multiple images then have their full
    rows shuffled and ranked.
    """
    if is_broadcast(images):
        return get_current_rows(images, [key])
    duplicate_filter = IdFilter.of(
        summarize(images, [key], images="count(1)").filter("images > 1").select(key)
    )
    if not duplicate_filter.is_broadcast:
        return get_current_rows(images, [key])
    images_to_dedupe = duplicate_filter(images).unionByName(
        images.filter(f"{key} IS NULL")
    )
    unique_images = duplicate_filter.others(images.filter(f"{key} IS NOT NULL"))
    return drop_deleted(unique_images).unionByName(
        get_current_rows(images_to_dedupe, [key])
    )


def first_visible_load_sql(load_times: Sequence[datetime]) -> str:
    """Return a SQL expression for the earliest load time at or after ``seen_at``, or null if there is none."""
    cases = (
        f"WHEN seen_at <= {time} THEN {time}"
        for time in map(local_time, sorted(load_times))
    )
    return f"CASE {' '.join(cases)} END"


def get_snapshots_at(
    images: DataFrame, key: Sequence[str], load_times: Sequence[datetime]
) -> DataFrame:
    """Return a snapshot of the table as of each load time, identified by ``load_time``, in a single scan.

    Only a key's latest image between consecutive load times is shuffled. It is then replicated to later load times.
    """
    time_literals = [local_time(time) for time in sorted(set(load_times))]
    visible = with_columns(
        images.filter(f"seen_at <= {time_literals[-1]}"),
        _since=first_visible_load_sql(load_times),
    )
    spans = with_columns(
        latest_images(visible, [*key, "_since"]),
        _until=f"lead(_since, 1, {FAR_FUTURE_TIMESTAMP}) OVER (PARTITION BY {', '.join(key)} ORDER BY _since)",
    )
    exploded = drop_deleted(spans).selectExpr(
        "*", f"explode(array({', '.join(time_literals)})) AS load_time"
    )
    return exploded.filter("_since <= load_time AND load_time < _until").drop(
        "_since", "_until"
    )


def count_images_by_status(images: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with counts of total, duplicate, superseded and deleted images. The remainder are current."""
    deleted_expr = "is_deleted" if "is_deleted" in images.columns else "false"
    image_counts = summarize(
        images, [*key, "seen_at"], copies="count(1)", deleted=f"bool_or({deleted_expr})"
    )
    key_counts = summarize(
        image_counts,
        key,
        copies="sum(copies)",
        images="count(1)",
        deleted="max_by(deleted, seen_at)",
    )
    return summarize(
        key_counts,
        rows_read="coalesce(sum(copies), 0)",
        repeated_rows="coalesce(sum(copies - images), 0)",
        superseded_rows="coalesce(sum(images - 1), 0)",
        deleted_rows="count_if(deleted)",
    )
