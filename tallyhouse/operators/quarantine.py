"""Quarantine rejected lines, with their rejection reasons and raw values, until they are repaired or deleted."""

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, union_by_name
from tallyhouse.functions.dates import NOW
from tallyhouse.functions.rules import DETAIL_IS_VALID, HEADER_IS_VALID
from tallyhouse.operators.id_ranges import IdFilter


def build_candidate_filter(
    quarantined: DataFrame, detail_images: DataFrame, header_images: DataFrame
) -> IdFilter:
    """Build a filter for the lines that can enter or leave quarantine.

    Candidates are already quarantined or have an invalid line or header row image. The rules are applied to each image
    during the scan, so a line that has always been valid is never ranked or joined.
    """
    invalid_order_filter = IdFilter.of(
        header_images.filter(f"NOT ({HEADER_IS_VALID})").select("order_id")
    )
    candidate_dfs = (
        quarantined,
        detail_images.filter(f"NOT ({DETAIL_IS_VALID})"),
        invalid_order_filter(detail_images),
    )
    return IdFilter.of(union_by_name(*(df.select("line_id") for df in candidate_dfs)))


def build_quarantine_rows(
    quarantined: DataFrame, lines: DataFrame, batch_id: int, rejected_at: str = NOW
) -> DataFrame:
    """Build quarantine rows for the rejected lines. Lines already in quarantine keep their ``first_batch_id``."""
    rejected = lines.filter("reason != ''").join(
        quarantined.select("line_id", "first_batch_id"), "line_id", "left"
    )
    first_batch_id = f"coalesce(first_batch_id, {batch_id})"
    return with_columns(
        rejected,
        first_batch_id=first_batch_id,
        last_batch_id=f"{batch_id}L",
        last_rejected_at=rejected_at,
    )


def find_released_rows(
    quarantined: DataFrame, lines: DataFrame, deleted_lines: DataFrame
) -> DataFrame:
    """Return the rows leaving quarantine, with ``outcome`` REPAIRED if now valid or DELETED if in ``deleted_lines``."""
    repaired = lines.filter("reason = ''").selectExpr(
        "line_id", "'REPAIRED' AS outcome"
    )
    return quarantined.join(
        repaired.union(deleted_lines.selectExpr("line_id", "'DELETED'")), "line_id"
    )
