"""DataFrame helpers for checkpointing intermediate results and handling null or duplicate ids."""

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize_measured

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_ID = 2**63 - 1


def checkpoint_with_metrics(
    rows: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` under ``spark.checkpoint.dir``; return the reloaded DataFrame and metrics from the same pass.

    Upstream shuffle files are not needed after the write, so shuffle cleanup is enabled to free disk space immediately.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_measured(rows, label, **metrics)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``rows`` so that the result is computed once and survives executor loss."""
    return checkpoint_with_metrics(rows, label)[0]


def id_nulls_last(id_col: str) -> Column:
    """Return the id as a join and sort key, replacing null with ``MAX_ID`` so that it sorts last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per value of ``keys``. The choice is deterministic unless the rows differ only in map columns."""
    hashable_cols = [
        F.col(f"`{name}`") for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    row_number_col = unique_column_name(rows, "place")
    ranked = rows.withColumn(
        row_number_col,
        F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.xxhash64(*hashable_cols))
        ),
    )
    return ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
