"""Reader for the order system's extracts: one Parquet table of CDC row images per source table.

The system is polled, and each inserted or updated row is written as a full row image with a ``seen_at`` timestamp.
Row images can be duplicated and can arrive out of order.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import local_time
from tallyhouse.operators.images import get_current_rows
from tallyhouse.operators.joins import repartition_by_key, estimate_size_in_bytes
from tallyhouse.session import (
    run_in_parallel,
    limit_scan_partition_size,
    configure_shuffle_partitions,
)
from tallyhouse.sources.layout import (
    SchemaMismatch,
    schema_with_sentinels,
    find_missing_columns,
)
from tallyhouse.sources.schemas import (
    ORDER_DETAILS,
    ORDER_HEADERS,
    SOURCE_TABLES,
    Table,
)
from tallyhouse.sources.scratch import materialize

# Modification time of a row's file, in epoch microseconds according to the file system's clock.
LANDED_AT_SQL = "unix_micros(_metadata.file_modification_time)"


@dataclass(frozen=True)
class Source:
    """A point-in-time view of a folder of extracts at ``as_of``, or of all its data if ``as_of`` is None.

    Each table's file listing is cached, so every step of a job sees the same rows even as new files arrive.
    """

    spark: SparkSession
    folder: str
    as_of: datetime | None = None
    _listed: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def at(self, as_of: datetime) -> "Source":
        """Return a view of the same files as of another time."""
        return replace(self, as_of=as_of)

    def narrowed(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> "Source":
        """Return a copy with one table's row images filtered by ``filter_fn`` and eagerly materialized."""
        return replace(
            self,
            _listed=self._listed
            | {table.name: materialize(filter_fn(self.read(table)), table.name)},
        )

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Return all row images of a table, ignoring ``as_of``."""
        if table.name not in self._listed:
            limit_scan_partition_size(self.spark)
            df = self.spark.read.schema(table.ddl).parquet(
                self.path(table), recursiveFileLookup=True
            )
            configure_shuffle_partitions(self.spark, estimate_size_in_bytes(df))
            self._listed.setdefault(table.name, df)
        return self._listed[table.name]

    def images(self, table: Table) -> DataFrame:
        """Return the row images seen at or before ``as_of``, including duplicates and tombstones."""
        images_df = self.read(table)
        return (
            images_df
            if self.as_of is None
            else images_df.filter(f"seen_at <= {local_time(self.as_of)}")
        )

    def rows(self, table: Table, tasks: int | None = None) -> DataFrame:
        """Return a snapshot of the table: the latest row image per key, excluding deleted keys.

        If ``tasks`` is set, the images are ranked in that many partitions, which avoids sorting in the scan tasks.
        """
        return get_current_rows(
            repartition_by_key(self.images(table), table.key, tasks), table.key
        )

    def orders(self) -> tuple[DataFrame, DataFrame]:
        """Return snapshots of the order details and the order headers."""
        return self.rows(ORDER_DETAILS), self.rows(ORDER_HEADERS)

    def files(self) -> DataFrame:
        """List the ``path``, ``size`` and ``landed_at`` (see ``LANDED_AT_SQL``) of every file without opening it."""
        files_df = self.spark.read.load(
            [self.path(t) for t in SOURCE_TABLES],
            "binaryFile",
            recursiveFileLookup=True,
        )
        return files_df.selectExpr(
            "path", "length AS size", "unix_micros(modificationTime) AS landed_at"
        )

    def verify(
        self, tables: Iterable[Table] = SOURCE_TABLES, landed_since: int | None = 0
    ) -> None:
        """Validate every file against its declared schema, on the executors.

        Types are checked using the Parquet footers of all files. Detecting a column missing from only some files
        requires reading rows, so files written at or after ``landed_since`` are also scanned. Streaming jobs read
        those files anyway and pass None to skip the scan.
        """
        errors_by_table = run_in_parallel(
            self.spark,
            *(partial(self._schema_faults, table, landed_since) for table in tables),
        )
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _type_faults(self, table: Table) -> list[str]:
        """Return errors for columns that are missing from all files or have the wrong type in any file."""
        if not self._file_count(table):
            return []
        try:
            actual_types = dict(
                self.spark.read.parquet(
                    self.path(table), mergeSchema=True, recursiveFileLookup=True
                ).dtypes
            )
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            return [f"the files of {table.name} differ in the type of a column"]
        return [
            f"{table.name}.{column.name} must be {expected_type} but is {actual_types.get(column.name, 'missing')}"
            for column in table.schema
            if actual_types.get(column.name)
            != (expected_type := column.dataType.simpleString())
        ]

    def _schema_faults(self, table: Table, landed_since: int | None) -> list[str]:
        errors = self._type_faults(table)
        if errors or landed_since is None or self._file_count(table) < 2:
            return errors
        sentinel_df = self.spark.read.schema(schema_with_sentinels(table)).parquet(
            self.path(table), recursiveFileLookup=True
        )
        return find_missing_columns(
            table, sentinel_df.filter(f"{LANDED_AT_SQL} >= {landed_since}")
        )

    def _file_count(self, table: Table) -> int:
        return len(self.read(table)._jdf.inputFiles())
