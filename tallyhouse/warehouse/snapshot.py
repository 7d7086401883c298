"""Stage a consistent point-in-time snapshot of the entire order system."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import combine_columns
from tallyhouse.operators.images import count_images_by_status
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import SOURCE_TABLES
from tallyhouse.sources.store import StoreState, open_store


def stage_snapshot(source: Source, snapshot_dir: str) -> StoreState:
    """Overwrite the staged copy of every source table with its rows as of ``source.as_of``."""
    source.verify()
    with open_store(source.spark, snapshot_dir).publishing() as draft:
        run_in_parallel(
            source.spark,
            *(
                partial(draft.replace, table, source.rows(table))
                for table in SOURCE_TABLES
            ),
        )
        draft.notes["as_of"] = str(source.as_of)
    return draft


def reconcile_snapshot_counts(source: Source, snapshot: StoreState) -> DataFrame:
    """Return each table's source row image counts by status, alongside its snapshot row count."""
    count_dfs = []
    for table in SOURCE_TABLES:
        table_name_expr = f"'{table.name}' AS table_name"
        count_dfs.append(
            count_images_by_status(source.images(table), table.key).selectExpr(
                table_name_expr, "*"
            )
        )
        count_dfs.append(
            snapshot.read(table).selectExpr(table_name_expr, "count(1) AS rows_written")
        )
    return combine_columns(*count_dfs, by=["table_name"])
