"""Materialize intermediate results as Parquet files in the cluster's shared checkpoint directory.

A materialized result survives executor loss, is computed only once, and has a known size that Spark uses to decide
whether to broadcast it in a join.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder, OwnFolder

# Parquet options for long, narrow tables: compact files with row groups small enough to split across tasks.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "short_lived", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir``, deleted when the scratch scope or application exits."""
    folder = Folder(spark, resolve_checkpoint_dir(spark)).new_folder(label)
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in a long-running application."""
    created_folders: list[OwnFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def write_parquet(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    metrics: dict[str, str],
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> dict[str, Any]:
    """Append ``columns`` to ``path`` as Parquet and compute aggregate metrics in the same pass.

    The metrics may use any column of ``rows``. The result always includes the row count under the key ``rows``.
    """
    observation = Observation()
    aggregates = [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(1)", **metrics}.items()
    ]
    observed_df = rows.observe(observation, *aggregates).selectExpr(*columns)
    observed_df.write.mode("append").options(**options or {}).partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get


def materialize_measured(
    rows: DataFrame, label: str, options: dict[str, str] | None = None, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows to a scratch folder and return a DataFrame over it, with the metrics from :func:`write_parquet`."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, label)
    metric_values = write_parquet(rows, path, ["*"], metrics, options=options)
    return spark.read.schema(rows.schema).parquet(path), metric_values


def materialize(
    rows: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write rows to a scratch folder and return a DataFrame over it."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, label)
    rows.write.mode("append").options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the context's checkpoint directory, setting the latter if it is unset.

    If neither is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
