"""Snapshot-based change data capture for sources that expose only current rows, such as a database read over JDBC."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import local_time
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.scratch import write_parquet


def capture_changes(
    table: Table, live_df: DataFrame, landed_df: DataFrame, poll_time: datetime
) -> DataFrame:
    """Diff ``live_df`` against ``landed_df`` and return the changed row images, cast to the declared types.

    Whole rows are compared, so change detection does not rely on a modification timestamp. In tables that track
    deletes, a row missing from ``live_df`` becomes a tombstone carrying its last values.
    """
    column_casts = zip(table.columns, table.typed_columns, strict=True)
    struct_fields = ", ".join(
        cast for column, cast in column_casts if column not in ("is_deleted", "seen_at")
    )
    joined_df = live_df.selectExpr(*table.key, f"struct({struct_fields}) AS live").join(
        landed_df.selectExpr(*table.key, f"struct({struct_fields}) AS landed"),
        list(table.key),
        "full" if "is_deleted" in table.columns else "left",
    )
    changes_df = joined_df.filter("NOT live <=> landed").selectExpr(
        "inline(array(coalesce(live, landed)))",
        "live IS NULL AS is_deleted",
        f"{local_time(poll_time)} AS seen_at",
    )
    return changes_df.select(*table.columns)


def poll(table: Table, live_df: DataFrame, source_dir: str, poll_time: datetime) -> int:
    """Append the changed row images to a table's extract and return the number of rows written.

    A partially failed poll needs no recovery: the next one captures any remaining differences.
    """
    source = Source(live_df.sparkSession, source_dir)
    Folder(source.spark, source.path(table)).create()
    changes_df = capture_changes(table, live_df, source.rows(table), poll_time)
    return write_parquet(changes_df, source.path(table), table.columns, {})["rows"]
