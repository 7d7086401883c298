"""Replay previously landed extracts through a streaming job, in arrival order."""

import re
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.session import run_in_parallel
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope
from tallyhouse.sources.store import StoreState, open_store
from tallyhouse.streaming.runner import StreamJob, read_table_stream

NUM_DELIVERIES = 3
# A delivery has only a few files, so use small row groups to parallelize the read across all cores.
ROW_GROUP_BYTES = 4 * 2**20


@scratch_scope()
def replay(
    source: Source, job: StreamJob, store_dir: str, deliveries: int = NUM_DELIVERIES
) -> StoreState:
    """Stream all rows of the job's source tables through it and return the resulting store snapshot.

    The query runs several times, each time resuming from its checkpoint and stopping once caught up. A table stored as
    a directory is streamed in place: its first file in the first run, then the rest in bounded micro-batches. Spark
    cannot stream a single file incrementally, so a single-file table is split into one delivery per run. That case
    requires a new store, because every replay writes its deliveries as new files.
    """
    spark = source.spark
    single_file_tables = [
        table for table in job.tables if Folder(spark, source.path(table)).is_file()
    ]
    if single_file_tables and open_store(spark, store_dir).version:
        raise ValueError(
            f"{store_dir} has already been fed; only tables that are folders can be resumed"
        )
    inbox_dir = create_scratch_folder(spark, "inbox")
    staging = Folder(spark, inbox_dir).new_folder("waiting")
    source.verify(job.tables, landed_since=None)
    run_in_parallel(
        spark,
        *(
            partial(_cut, source, table, staging.child(table.name), deliveries)
            for table in single_file_tables
        ),
    )

    def open_stream(table: Table, delivery: int) -> DataFrame:
        if table not in single_file_tables:
            first_file = (
                []
                if delivery
                else Folder(spark, source.path(table)).names("[0-9A-Za-z]*.parquet")[:1]
            )
            return read_table_stream(
                source,
                table,
                pathGlobFilter=re.sub(r"\W", "?", first_file[0]) if first_file else "*",
            )
        inbox = Source(spark, inbox_dir)
        landing = Folder(spark, inbox.path(table))
        landing.create()
        for name in staging.names(f"{table.name}/delivery={delivery}"):
            staging.hand_over(
                f"{table.name}/{name}", landing.child(f"delivery-{delivery}")
            )
        return read_table_stream(inbox, table)

    for delivery in range(deliveries if single_file_tables else 2):
        job.consume(
            {table: open_stream(table, delivery) for table in job.tables}, store_dir
        ).awaitTermination()
    return open_store(spark, store_dir)


def _cut(source: Source, table: Table, output_dir: str, deliveries: int) -> None:
    """Split a single-file table into one partition of consecutive rows per delivery."""
    df = source.read(table)
    row_count = max(df.count(), 1)
    with_delivery = df.selectExpr(
        "*", f"_metadata.row_index * {deliveries} DIV {row_count} AS delivery"
    )
    with_delivery.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        "delivery"
    ).parquet(output_dir)
