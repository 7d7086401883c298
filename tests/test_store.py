import random
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from tallyhouse.operators import joins
from tallyhouse.operators.id_ranges import IdFilter
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import store as store_module
from tallyhouse.sources.files import Folder
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    resolve_checkpoint_dir,
)
from tallyhouse.sources.store import PublishConflict, open_store
from tests.support.compare import assert_rows

KEYED_TABLE = Table("keyed", "id bigint, value int", key=("id",))
GROUPED_TABLE = Table("grouped", KEYED_TABLE.ddl, key=("id",), grouped=True)
LOG_TABLE = Table("log", KEYED_TABLE.ddl)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(
        spark, KEYED_TABLE.schema, [{"id": key, "value": value} for key, value in pairs]
    )


@pytest.fixture
def latest(spark, tmp_path):
    return lambda: open_store(spark, str(tmp_path))


def test_new_store_has_empty_tables(latest):
    assert latest().read(KEYED_TABLE).dtypes == [("id", "bigint"), ("value", "int")]
    assert latest().read(KEYED_TABLE).isEmpty()


def test_publish_is_atomic_and_readers_have_snapshot_isolation(latest, rows):
    with latest().publishing() as draft:
        draft.replace(KEYED_TABLE, rows((1, 1)))
    reader = latest()
    with latest().publishing() as draft:
        draft.replace(KEYED_TABLE, rows((2, 2)))
        draft.add(LOG_TABLE, rows((3, 3)))
        assert latest().version == reader.version
    assert_rows(reader.read(KEYED_TABLE).union(reader.read(LOG_TABLE)), [(1, 1)])
    assert_rows(
        latest().read(KEYED_TABLE).union(latest().read(LOG_TABLE)), [(2, 2), (3, 3)]
    )
    assert latest().superseded_folders() == reader.folders(KEYED_TABLE)


def test_failed_transaction_leaves_no_version_or_data_files(latest, rows, tmp_path):
    with pytest.raises(KeyError), latest().publishing() as draft:
        draft.add(KEYED_TABLE, rows((1, 1)))
        raise KeyError
    assert latest().version == 0
    assert not list(tmp_path.rglob("*.parquet"))


def test_only_one_of_two_concurrent_writers_publishes(latest, rows):
    with pytest.raises(PublishConflict), latest().publishing() as slow_draft:
        slow_draft.add(KEYED_TABLE, rows((1, 1)))
        with latest().publishing() as fast_draft:
            fast_draft.add(KEYED_TABLE, rows((2, 2)))
    assert_rows(latest().read(KEYED_TABLE), [(2, 2)])
    assert latest().superseded_folders() == []


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    barrier = Barrier(8)

    def try_create(name: str, writer_id: int) -> bool:
        barrier.wait()
        try:
            return bool(folder.create_json(name, writer_id))
        except FileExistsError:
            return False

    for name in map(str, range(20)):
        outcomes = run_in_parallel(
            spark, *(partial(try_create, name, writer_id) for writer_id in range(8))
        )
        assert sum(outcomes) == 1 and outcomes[folder.read_json(name)]
    assert len(list(tmp_path.iterdir())) == 20


def test_open_store_finds_latest_version_without_listing_files(latest, monkeypatch):
    monkeypatch.delattr(Folder, "_matches")
    for version in range(1, 19):
        with latest().publishing() as draft:
            draft.notes["written"] = version
        assert latest().version == latest().notes["written"] == version


def test_id_filter_matches_exact_ids_in_partitioned_and_unpartitioned_tables(
    latest, rows
):
    partitioned_table = Table("ranged", KEYED_TABLE.ddl, key=("id",), ranged_by="id")
    ids = [
        -(2**63),
        -1,
        0,
        2**20 - 1,
        2**63 - 1,
        *(2**bit + offset for bit in range(20, 62) for offset in (0, 1)),
    ]
    with latest().publishing() as draft:
        for table in (partitioned_table, KEYED_TABLE):
            draft.add(table, rows(*((key, 0) for key in ids)))
            draft.add(table, rows((0, 1)), removed=rows((2**63 - 1, None)))
    id_filter = IdFilter.of(rows(*((key, None) for key in ids[::2])).select("id"))
    for table in (partitioned_table, KEYED_TABLE):
        assert_rows(
            latest().read(table, id_filter),
            [(key, int(key == 0)) for key in ids[::2] if key != 2**63 - 1],
        )


def test_empty_write_does_not_publish_a_version(latest, rows):
    with latest().publishing() as draft:
        assert draft.add(KEYED_TABLE, rows(), total="sum(value)") == {
            "rows": 0,
            "removed": 0,
            "total": None,
        }
    assert latest().version == 0


@pytest.mark.parametrize(
    "first_rows", [5, 500], ids=["rewrites everything", "folds the changes"]
)
def test_compaction_preserves_upserts_and_deletes(
    latest, rows, monkeypatch, first_rows
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng, expected = random.Random(3), dict.fromkeys(range(first_rows), 0)
    with latest().publishing() as draft:
        draft.add(KEYED_TABLE, rows(*expected.items()))
    first_folder = draft.folders(KEYED_TABLE)[0]
    for step in range(1, 7):
        deleted_key, *upserted_keys = rng.sample(range(8), 4)
        is_new = " OR ".join(
            ["false", *(f"id = {key}" for key in upserted_keys if key not in expected)]
        )
        with latest().publishing() as draft:
            draft.add(
                KEYED_TABLE,
                rows(*((key, step) for key in upserted_keys)),
                removed=rows((deleted_key, None)),
                is_new=is_new,
            )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | dict.fromkeys(upserted_keys, step)
        assert_rows(latest().read(KEYED_TABLE), expected.items())
    assert len(draft.folders(KEYED_TABLE)) <= 3
    assert (first_folder in draft.folders(KEYED_TABLE)) == (first_rows == 500)


def test_compaction_rewrites_only_partitions_with_upserts(spark, latest, rows):
    partitioned_table = Table("ranged", KEYED_TABLE.ddl, key=("id",), ranged_by="id")
    unchanged_id = 2**30
    deleted_id = 2**40
    inserted_id = 2**50
    with latest().publishing() as draft:
        draft.add(
            partitioned_table,
            rows((1, 0), (2, 0), (unchanged_id, 0), (deleted_id, 0), (None, 0)),
        )
        draft.add(
            partitioned_table,
            rows((1, 1), (inserted_id, 1)),
            removed=rows((deleted_id, None)),
            is_new=f"id = {inserted_id}",
        )
        draft.compact(partitioned_table)
    assert_rows(
        spark.read.parquet(draft.folders(partitioned_table)[-1]).select("id", "value"),
        [(1, 1), (2, 0)],
    )
    assert_rows(
        latest().read(partitioned_table),
        [(1, 1), (2, 0), (unchanged_id, 0), (inserted_id, 1), (None, 0)],
    )
    with latest().publishing() as draft:
        draft.add(partitioned_table, rows((inserted_id, 2), (deleted_id, 2)))
        draft.compact(partitioned_table)
    assert_rows(
        spark.read.parquet(draft.folders(partitioned_table)[-1]).select("id", "value"),
        [(inserted_id, 2), (deleted_id, 2)],
    )
    assert_rows(
        latest().read(partitioned_table),
        [
            (1, 1),
            (2, 0),
            (unchanged_id, 0),
            (deleted_id, 2),
            (inserted_id, 2),
            (None, 0),
        ],
    )
    assert len(draft.folders(partitioned_table)) == 3
    assert (
        "Join"
        not in latest()
        .read(partitioned_table)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_small_batches_are_compacted_without_rewriting_larger_ones(
    latest, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    with latest().publishing() as draft:
        for value, row_count in enumerate((300, 40)):
            draft.add(KEYED_TABLE, rows(*((key, value) for key in range(row_count))))
        large_batch_folders = draft.folders(KEYED_TABLE)
        draft.add(KEYED_TABLE, rows((0, 2)))
        draft.remove(KEYED_TABLE, rows((1, None)))
    assert draft.folders(KEYED_TABLE)[:-1] == large_batch_folders
    assert_rows(
        latest().read(KEYED_TABLE),
        [(0, 2), *((key, int(key < 40)) for key in range(2, 300))],
    )


def test_grouped_table_upsert_replaces_all_rows_for_key(latest, rows):
    with latest().publishing() as draft:
        draft.add(GROUPED_TABLE, rows((1, 1), (1, 2), (1, 3), (2, 1), (3, 1)))
        draft.add(
            GROUPED_TABLE, rows((1, 8), (1, 9)), removed=rows((1, None), (3, None))
        )
    assert_rows(latest().read(GROUPED_TABLE), [(1, 8), (1, 9), (2, 1)])


def test_filtered_read_excludes_superseded_rows(latest, rows):
    with latest().publishing() as draft:
        draft.add(KEYED_TABLE, rows((1, 1), (2, 1)))
        draft.add(KEYED_TABLE, rows((1, 2)))
    assert_rows(
        latest().read(KEYED_TABLE, only=lambda df: df.filter("value = 1")), [(2, 1)]
    )


def test_updated_keys_are_broadcast_only_within_threshold(latest, rows, monkeypatch):
    def get_analyzed_plan() -> str:
        return latest().read(KEYED_TABLE)._jdf.queryExecution().analyzed().toString()

    with latest().publishing() as draft:
        draft.add(KEYED_TABLE, rows((1, 1), (2, 1)))
        draft.add(KEYED_TABLE, rows((3, 1)), is_new="true")
    assert "Join" not in get_analyzed_plan()
    with latest().publishing() as draft:
        draft.add(KEYED_TABLE, rows((2, 2), (3, 2), (4, 2)), is_new="id = 4")
    for threshold in (2, 1):
        monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", threshold)
        assert ("broadcast" in get_analyzed_plan()) == (threshold == 2)
        assert_rows(latest().read(KEYED_TABLE), [(1, 1), (2, 2), (3, 2), (4, 2)])


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "lasting")
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark, "brief"),
            *run_in_parallel(spark, lambda: create_scratch_folder(spark, "threaded")),
        ]
        assert all(
            Path(folder.removeprefix("file:")).is_dir() for folder in scoped_folders
        )
    assert not any(
        Path(folder.removeprefix("file:")).exists() for folder in scoped_folders
    )
    assert (
        unscoped_folder.startswith(resolve_checkpoint_dir(spark))
        and Path(unscoped_folder.removeprefix("file:")).is_dir()
    )
