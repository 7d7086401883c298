"""Run a streaming query into a store, applying each micro-batch exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import union_by_name
from tallyhouse.operators.id_ranges import MIN_RANGE_BITS, IdFilter
from tallyhouse.operators.images import latest_images
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.layout import schema_with_sentinels, fail_on_sentinels
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    create_scratch_folder,
    scratch_scope,
)
from tallyhouse.sources.store import Draft, open_store

# A stored table no larger than one id range is cheaper to join in full than to prune.
LARGE_TABLE_ROWS = 1 << MIN_RANGE_BITS
# Maximum bytes per table in a micro-batch, unless a file limit is given.
BATCH_BYTES = 32 << 30
# Spark ignores files much older than the newest it has seen, but these jobs must accept arbitrarily late files.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    source: Source, table: Table, max_files: int | None = None, **options: str
) -> DataFrame:
    """Stream a table's files in place, in bounded micro-batches. A file with a missing column fails its batch."""
    options |= (
        {"maxFilesPerTrigger": str(max_files)}
        if max_files
        else {"maxBytesPerTrigger": str(BATCH_BYTES)}
    )
    reader = source.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE, **options
    )
    return fail_on_sentinels(
        table, reader.schema(schema_with_sentinels(table)).parquet(source.path(table))
    )


@dataclass(frozen=True)
class MicroBatch:
    """The incoming rows from each source table and the store draft to write them to. Batch ids start at 1."""

    batch_id: int
    arrived: dict[Table, DataFrame]
    draft: Draft

    def stored(self, table: Table, ids: DataFrame) -> DataFrame:
        """Read a stored table. If it is large, prune it to the files and rows matching the single-column ``ids``."""
        is_large = self.draft.written_rows(table) > LARGE_TABLE_ROWS
        return self.draft.read(table, only=IdFilter.of(ids) if is_large else None)

    def keep_latest(
        self, table: Table, images: DataFrame, remember: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert each key's latest row image if it is newer than the stored one, and return the upserted rows.

        Deletes are stored like any other image, so an older image that arrives late cannot restore a deleted row. The
        ``remember`` columns of the replaced image are carried over in the ``previous`` struct.
        """
        existing = self.stored(table, images.select(*table.key)).selectExpr(
            *table.key,
            "seen_at AS stored_at",
            f"struct({', '.join(remember)}) AS previous",
        )
        joined = latest_images(images, table.key).join(
            existing, list(table.key), "left"
        )
        self.draft.add(
            table,
            joined.filter("stored_at IS NULL OR seen_at > stored_at"),
            is_new="stored_at IS NULL",
        )
        return self.draft.added(table)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its source tables and the function that processes each micro-batch."""

    tables: tuple[Table, ...]
    apply: Callable[[MicroBatch], None]

    def start(
        self,
        spark: SparkSession,
        inbox_dir: str,
        store_dir: str,
        every: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint in the store directory.

        With a trigger interval such as ``every="5 minutes"`` it keeps running; otherwise it stops once caught up.
        A micro-batch reads at most ``max_files`` files per table, or ``BATCH_BYTES`` if no file limit is given.
        """
        source = Source(spark, inbox_dir)
        source.verify(self.tables, landed_since=None)
        return self.consume(
            {
                table: read_table_stream(source, table, max_files)
                for table in self.tables
            },
            store_dir,
            every,
        )

    def consume(
        self,
        streams: Mapping[Table, DataFrame],
        store_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Like :meth:`start`, but take each table's stream as returned by :func:`read_table_stream`."""
        tagged = (
            stream.selectExpr(f"struct(*) AS {table.name}")
            for table, stream in streams.items()
        )
        combined = (
            union_by_name(*tagged) if len(self.tables) > 1 else streams[self.tables[0]]
        )
        writer = combined.writeStream.foreachBatch(
            lambda rows, epoch_id: self.process(rows, epoch_id, store_dir)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{store_dir}/checkpoint"
        )

    def process(self, rows: DataFrame, epoch_id: int, store_dir: str) -> None:
        """Apply and publish one micro-batch idempotently.

        Spark retries a batch whose completion it did not checkpoint. If that batch was already published, it is skipped.
        """
        state = open_store(rows.sparkSession, store_dir)
        batch_id = epoch_id + 1
        last_batch_id = state.notes.get("last_batch_id", 0)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{store_dir} is at micro-batch {last_batch_id} but its checkpoint is at {batch_id}"
            )
        with scratch_scope(), state.publishing() as draft:
            self.apply(MicroBatch(batch_id, self._arrivals(rows), draft))
            draft.notes["last_batch_id"] = batch_id

    def _arrivals(self, rows: DataFrame) -> dict[Table, DataFrame]:
        """Partition a micro-batch by source table in one pass, so that each step reads only the data it needs.

        A single-table batch is returned as is, because rereading it is cheaper than copying it.
        """
        if len(self.tables) == 1:
            return {self.tables[0]: rows}
        spark = rows.sparkSession
        when_clauses = " ".join(
            f"WHEN {table.name} IS NOT NULL THEN '{table.name}'"
            for table in self.tables
        )
        scratch_dir = create_scratch_folder(spark, "arrivals")
        tagged = rows.selectExpr("*", f"CASE {when_clauses} END AS origin")
        tagged.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            scratch_dir, "append", partitionBy="origin"
        )
        partitioned = spark.read.schema(
            f"{rows.schema.toDDL()}, origin string"
        ).parquet(scratch_dir)
        return {
            table: partitioned.filter(f"origin = '{table.name}'").select(
                f"{table.name}.*"
            )
            for table in self.tables
        }
