"""A versioned store of Parquet tables with atomic multi-table commits.

Data files are immutable. A job writes new folders (segments), then commits by creating the next numbered manifest,
which lists the segments of each table::

    versions/0000000007.json
    tables/fact_sales/0000000002-<random>/part-*.parquet

Readers resolve a single manifest, so they never see a partial batch. Concurrency is optimistic: if two jobs start from
the same version, only the first can publish. Upserts are merge-on-read: only the changed rows are written, and the
older rows they override are filtered out at read time.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import union_by_name, summarize
from tallyhouse.operators.id_ranges import (
    IdFilter,
    build_id_bitmaps,
    filter_by_id_bitmaps,
    range_column_name,
    range_start_sql,
)
from tallyhouse.operators.joins import is_broadcastable, broadcast_if_small
from tallyhouse.sources.files import Folder, OwnFolder
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.scratch import COMPACT_PARQUET_OPTIONS, write_parquet

# When a table has more segments than this, its newest segments are compacted.
MAX_PARTS = 8
# Compaction also includes an older segment once the newer ones total at least this fraction of its row count.
COMPACTION_RATIO = 0.25

RowFilter = Callable[[DataFrame], DataFrame]


class PublishConflict(RuntimeError):
    """Raised when another job has published a new version since this job read the store."""


class Segment(NamedTuple):
    """One data folder of a table, with its row count and the number of its rows that may override older ones.

    ``rewritten`` lists the id ranges that a later segment has fully replaced; readers skip them.
    """

    folder: str
    rows: int
    overriding: int
    rewritten: Sequence[int] = ()


class StoreState:
    """A snapshot of the store at one manifest version: its tables and a small dict of job metadata, ``notes``."""

    def __init__(
        self,
        root: Folder,
        version: int,
        segments: dict[str, list[Segment]],
        notes: dict[str, Any],
    ):
        self.spark = root.spark
        self.root = root
        self.version = version
        self.notes = notes
        self._parts = segments
        self._listed: dict[str, DataFrame] = {}

    def read(self, table: Table, only: RowFilter | None = None) -> DataFrame:
        """Read a table, which is empty if never written. The ``only`` filter runs before upserts are applied."""
        if not self.written_rows(table):
            return create_local_df(self.spark, table.schema)
        return (
            self._newest(table, self._parts[table.name], only)
            .filter("NOT _removed")
            .selectExpr(*table.columns)
        )

    def written_rows(self, table: Table) -> int:
        """Return an upper bound on the row count, including overridden rows, without running a Spark job."""
        return sum(segment.rows for segment in self._parts.get(table.name, []))

    def folders(self, table: Table) -> list[str]:
        """Return the table's segment paths. After ``replace`` there is only one, readable as plain Parquet."""
        return [
            self.root.child(segment.folder)
            for segment in self._parts.get(table.name, [])
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders used only by earlier versions, for a retention policy to delete once readers finish."""
        in_use = {
            segment.folder for segments in self._parts.values() for segment in segments
        }
        written_folders = (
            f"tables/{table}/{name}"
            for table in self.root.names("tables/*")
            for name in self.root.names(f"tables/{table}/*")
            if int(name.partition("-")[0]) <= self.version
        )
        return [
            self.root.child(folder)
            for folder in written_folders
            if folder not in in_use
        ]

    @contextmanager
    def publishing(self) -> Iterator["Draft"]:
        """Open a transaction. The draft is published on exit; if the block raises, its files are deleted."""
        draft = Draft(self)
        try:
            yield draft
        except Exception:
            draft.discard()
            raise
        if (draft._parts, draft.notes) != (self._parts, self.notes):
            draft.publish()

    def _newest(
        self, table: Table, segments: list[Segment], only: RowFilter | None = None
    ) -> DataFrame:
        """Return each key's rows, or its tombstone, from the latest segment that contains the key."""
        layers = [
            self._read_part(table, segment, layer)
            for layer, segment in enumerate(segments)
        ]
        rows = only(union_by_name(*layers)) if only else union_by_name(*layers)
        override_count = sum(segment.overriding for segment in segments[1:])
        if not override_count:
            return rows
        overrides = union_by_name(*layers[1:]).filter("_overrides")
        if isinstance(only, IdFilter) and only.column in table.key:
            overrides = only.nearby(overrides)
        overrides = overrides.select(*table.key, "_layer")
        if table.key == (table.ranged_by,) and not is_broadcastable(override_count):
            bitmaps = build_id_bitmaps(
                overrides, table.ranged_by, ["_layer"]
            ).withColumnRenamed("_layer", "_newer")
            bitmaps = broadcast_if_small(bitmaps, bitmaps.count())
            return filter_by_id_bitmaps(
                rows, bitmaps, table.ranged_by, "left_anti", "_layer < _newer"
            )
        if table.grouped:
            overrides = summarize(overrides, table.key, _layer="max(_layer)")
        overrides = broadcast_if_small(overrides, override_count).alias("newer")
        join_conditions = [
            *(f"older.{column} = newer.{column}" for column in table.key),
            "older._layer < newer._layer",
        ]
        return rows.alias("older").join(
            overrides, F.expr(" AND ".join(join_conditions)), "left_anti"
        )

    def _read_part(self, table: Table, part: Segment, layer: int) -> DataFrame:
        range_cols = [range_column_name(table.ranged_by)] if table.ranged_by else []
        if part.folder not in self._listed:
            ddl = ", ".join(
                [
                    table.ddl,
                    "_removed boolean, _overrides boolean",
                    *(f"{name} bigint" for name in range_cols),
                ]
            )
            self._listed[part.folder] = self.spark.read.schema(ddl).parquet(
                self.root.child(part.folder)
            )
        metadata_cols = (
            "_removed IS TRUE AS _removed",
            "_overrides",
            f"{layer} AS _layer",
        )
        rows = self._listed[part.folder].selectExpr(
            *table.columns, *metadata_cols, *range_cols
        )
        return (
            rows.filter(f"NOT {_range_predicate_sql(table, part.rewritten)}")
            if part.rewritten
            else rows
        )


class Draft(StoreState):
    """The uncommitted next version of a store. Different tables may be written from different threads.

    Write methods accept aggregate expressions as keyword arguments and return their values, plus the row count as
    ``rows``.
    """

    def __init__(self, base: StoreState):
        super().__init__(base.root, base.version, dict(base._parts), dict(base.notes))
        self._written: list[OwnFolder] = []
        self._last_added: dict[str, list[Segment]] = {}

    def replace(
        self, table: Table, rows: DataFrame, /, **metrics: str
    ) -> dict[str, Any]:
        """Overwrite the table with ``rows``."""
        folder, stats = self._write(table, rows, [], metrics)
        self._parts[table.name] = [Segment(folder.name, stats["rows"], 0)]
        return stats

    def add(
        self,
        table: Table,
        rows: DataFrame,
        /,
        removed: DataFrame | None = None,
        is_new: str = "false",
        **metrics: str,
    ) -> dict[str, Any]:
        """Append to an unkeyed table, or upsert into a keyed one after deleting the keys in ``removed``.

        ``is_new`` is a SQL predicate for rows whose key the caller knows is not stored yet. Readers skip the lookup of
        older rows for those keys, which usually leaves few enough keys to broadcast. The returned metrics include the
        number of tombstones as ``removed``.
        """
        changes = rows.selectExpr(
            "*",
            "false AS _removed",
            f"{bool(table.key)} AND NOT ({is_new}) AS _overrides",
        )
        if removed is not None:
            changes = union_by_name(
                changes,
                removed.selectExpr(
                    *table.key, "true AS _removed", "true AS _overrides"
                ),
            )
        segments, stats = self._write_changes(table, changes, metrics)
        self._last_added[table.name] = segments
        if segments:
            self._parts[table.name] = self._parts.get(table.name, []) + segments
            self._limit_parts(table)
        return stats

    def remove(self, table: Table, keys: DataFrame) -> dict[str, Any]:
        """Delete the rows with these keys from the table."""
        return self.add(table, create_local_df(self.spark, table.schema), removed=keys)

    def added(self, table: Table) -> DataFrame:
        """Read back the rows written by this draft's most recent ``add`` to the table."""
        return StoreState(self.root, self.version, self._last_added, self.notes).read(
            table
        )

    def compact(self, table: Table) -> None:
        """Merge a table's upserts into its data files, so that reading it is a plain scan again.

        For a table partitioned by id range, only the ranges with upserts are rewritten. Any other table is rewritten
        as a single segment.
        """
        segments = self._parts.get(table.name, [])
        if len(segments) > 1 and not table.ranged_by:
            self.replace(table, self.read(table))
        elif upserts := [
            self._read_part(table, segment, 0)
            for segment in segments[1:]
            if segment.overriding
        ]:
            overrides = union_by_name(*upserts).filter("_overrides")
            changed_ranges = overrides.agg(
                F.collect_set(range_column_name(table.ranged_by))
            ).first()[0]
            self.replace(
                table,
                self.read(
                    table,
                    lambda rows: rows.filter(
                        _range_predicate_sql(table, changed_ranges)
                    ),
                ),
            )
            pruned = (
                Segment(
                    seg.folder, seg.rows, 0, sorted({*seg.rewritten, *changed_ranges})
                )
                for seg in segments
            )
            self._parts[table.name][:0] = [
                seg for seg in pruned if not self._read_part(table, seg, 0).isEmpty()
            ]

    def publish(self) -> None:
        manifest = {
            "tables": {
                name: [segment._asdict() for segment in segments]
                for name, segments in self._parts.items()
            },
            "notes": self.notes,
        }
        try:
            self.root.create_json(_manifest_name(self.version + 1), manifest)
        except FileExistsError as error:
            self.discard()
            raise PublishConflict(
                f"{self.root.path} changed since version {self.version} was read"
            ) from error
        self.version += 1
        self._written = []

    def discard(self) -> None:
        for folder in self._written:
            folder.remove()
        self._written = []

    def _limit_parts(self, table: Table) -> None:
        """Run size-tiered compaction, so that a series of small batches does not keep rewriting a large segment."""
        segments = self._parts[table.name]
        if len(segments) <= MAX_PARTS:
            return
        retained = segments[:-2]
        to_compact = segments[-2:]
        while (
            retained
            and sum(segment.rows for segment in to_compact)
            >= COMPACTION_RATIO * retained[-1].rows
        ):
            to_compact.insert(0, retained.pop())
        if retained:
            compacted, _ = self._write_changes(
                table, self._newest(table, to_compact).hint("rebalance"), {}
            )
            self._parts[table.name] = retained + compacted
        else:
            self.replace(table, self.read(table))

    def _write_changes(
        self, table: Table, changes: DataFrame, metrics: dict[str, str]
    ) -> tuple[list[Segment], dict]:
        count_metrics = {
            "removed": "count_if(_removed)",
            "overriding": "count_if(_overrides)",
        }
        folder, stats = self._write(
            table, changes, ["_removed", "_overrides"], count_metrics | metrics
        )
        segment = Segment(folder.name, stats["rows"], stats.pop("overriding"))
        if not segment.rows:
            folder.remove()
        return [segment] if segment.rows else [], stats

    def _write(
        self, table: Table, rows: DataFrame, metadata_cols: list[str], metrics: dict
    ) -> tuple[OwnFolder, dict]:
        folder = self.root.new_folder(f"tables/{table.name}/{self.version + 1:010d}")
        self._written.append(folder)
        columns = [*table.typed_columns, *metadata_cols]
        partition_by = list(table.partition_by)
        if table.ranged_by:
            partition_by.append(range_column_name(table.ranged_by))
            columns.append(f"{range_start_sql(table.ranged_by)} AS {partition_by[-1]}")
        return folder, write_parquet(
            rows, folder.path, columns, metrics, partition_by, COMPACT_PARQUET_OPTIONS
        )


def open_store(spark: SparkSession, store_dir: str) -> StoreState:
    """Return the latest published snapshot of a store. A missing directory is treated as an empty store."""
    root = Folder(spark, store_dir)
    version = _find_latest_version(root)
    if not version:
        return StoreState(root, 0, {}, {})
    manifest = root.read_json(_manifest_name(version))
    segments = {
        table: [Segment(**entry) for entry in entries]
        for table, entries in manifest["tables"].items()
    }
    return StoreState(root, version, segments, manifest["notes"])


def _range_predicate_sql(table: Table, range_starts: Sequence[int]) -> str:
    """Build a null-safe SQL predicate that matches the rows in these id ranges and allows partition pruning."""
    return f"(({range_column_name(table.ranged_by)} IN ({', '.join(map(str, range_starts)) or 'NULL'})) IS TRUE)"


def _manifest_name(version: int) -> str:
    return f"versions/{version:010d}.json"


def _find_latest_version(root: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
    upper_bound = 1
    while root.has(_manifest_name(upper_bound)):
        upper_bound *= 2
    candidates = range(upper_bound // 2 + 1, upper_bound)
    return upper_bound // 2 + bisect_left(
        candidates, True, key=lambda version: not root.has(_manifest_name(version))
    )
