"""Tests for shuffle volume, written data and partition sizes when tables are too large to broadcast."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import images, joins
from tallyhouse.operators.changes import ChangeWindow, find_changed_lines
from tallyhouse.operators.id_ranges import IdFilter
from tallyhouse.plans import marts, reports
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCT_COSTS,
    Table,
)
from tallyhouse.sources.store import open_store
from tallyhouse.streaming import facts as streamed_facts
from tallyhouse.streaming.jobs import STREAM_JOBS
from tallyhouse.streaming.runner import MicroBatch
from tallyhouse.warehouse.tables import FACT_SALES, QUARANTINE
from tests.support.compare import assert_matches_sql
from tests.support.extracts import DEFAULT_MODIFIED_DATE, Extracts
from tests.test_query_plans import configured, get_executed_plan


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", joins.SAMPLES_PER_SALT)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="module")
def best_seller_dir(spark, tmp_path_factory) -> str:
    """Write skewed extracts with 400 orders for one customer and one product. The last line has zero quantity."""
    extracts = Extracts.with_members()
    for order_id in range(1, 401):
        extracts.header(order_id)
        extracts.line(order_id, order_id=order_id, order_qty=2 if order_id < 400 else 0)
    return extracts.write(tmp_path_factory.mktemp("best-seller"))


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\n(Input .*)", plan.getvalue())
    ]


def get_max_partition_rows(df) -> int:
    """Return the row count of the largest partition, evaluating every column."""
    return max(df.rdd.glom().map(len).collect())


def record_calls(monkeypatch, module, name: str, capture) -> list:
    """Spy on a module's function and return a list that collects ``capture(*args)`` for each call."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


def test_cost_change_detection_does_not_shuffle_order_lines(spark, best_seller_dir):
    source = Source(spark, best_seller_dir)
    changed_df = find_changed_lines(
        source.read(ORDER_DETAILS),
        source.read(PRODUCT_COSTS),
        ChangeWindow(DEFAULT_MODIFIED_DATE, DEFAULT_MODIFIED_DATE),
    )
    assert not any("order_id" in columns for columns in get_shuffle_columns(changed_df))
    assert changed_df.filter("by_cost").count() == 400


def test_hot_key_with_many_intervals_is_not_replicated(spark):
    hour_expr = "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, {})".format
    intervals_df = spark.range(400).selectExpr(
        "IF(id < 300, 1L, 2L) AS member",
        f"{hour_expr('id')} AS valid_from",
        f"{hour_expr('id + 1')} AS valid_to",
        "id AS span",
    )
    sales_df = intervals_df.selectExpr("member", "valid_from AS at", "span AS order_id")
    timeline = joins.Timeline.of(intervals_df, ["member"]).spread(sales_df)
    assert timeline.hot == {2: 5}
    joined_rows = timeline.attach(sales_df, "at", span="span").collect()
    assert sorted((row.order_id, row.span) for row in joined_rows) == [
        (order_id, order_id) for order_id in range(400)
    ]


def test_micro_batch_salts_hot_key_and_prunes_unused_columns(
    spark, best_seller_dir, tmp_path, monkeypatch
):
    source = Source(spark, best_seller_dir)
    materialized_dfs = record_calls(
        monkeypatch, streamed_facts, "materialize_measured", lambda df, *_: df
    )
    with open_store(spark, str(tmp_path)).publishing() as draft:
        batch_inputs = {
            table: source.read(table) for table in (ORDER_HEADERS, ORDER_DETAILS)
        }
        STREAM_JOBS["facts"](source).apply(MicroBatch(1, batch_inputs, draft))
    assert not {"seen_at", "line_total"} & set(materialized_dfs[0].columns)
    assert get_max_partition_rows(materialized_dfs[0]) < 200


def test_product_dimension_join_salts_hot_key(spark, best_seller_dir):
    sales_df = marts.sales_star(spark, best_seller_dir)
    assert any(
        {"product_name", "_share"} <= columns
        for columns in get_shuffle_columns(sales_df)
    )
    assert_matches_sql(sales_df, best_seller_dir, "sales_star")


@pytest.mark.parametrize(("chosen", "used"), [(None, "16m"), ("64m", "64m")])
def test_input_partition_size_is_small_unless_overridden(
    spark, best_seller_dir, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    Source(session, best_seller_dir).read(ORDER_DETAILS)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == used


def test_cost_join_salts_hot_key(spark, best_seller_dir):
    kpis_df = reports.executive_kpis(spark, best_seller_dir)
    assert any(
        {"unit_cost", "_share"} <= columns for columns in get_shuffle_columns(kpis_df)
    )
    assert_matches_sql(kpis_df, best_seller_dir, "executive_kpis")


def test_id_filter_avoids_shuffle_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 20)
    ids = [-(2**63), *range(-200, 201), 2**63 - 1, None]
    df = spark.createDataFrame([(value,) for value in ids], "id long")
    id_filter = IdFilter.of(
        spark.createDataFrame(
            [(value,) for value in [*ids[::3], *ids[::6], None]], "id long"
        )
    )
    assert not get_shuffle_columns(id_filter(df))
    assert id_filter.count == len(ids[::3])
    assert sorted(row.id for row in id_filter(df).collect()) == ids[::3]
    assert {row.id for row in id_filter.others(df).collect()} == set(ids) - set(
        ids[::3]
    )


def test_read_after_many_upserts_does_not_shuffle_value_columns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 20)
    table = Table("amounts", "id bigint, amount int", key=("id",), ranged_by="id")
    with open_store(spark, str(tmp_path)).publishing() as draft:
        for step in (1, 2, 3):
            draft.add(
                table, spark.range(0, 300, step).selectExpr("id", f"{step} AS amount")
            )
        draft.remove(table, spark.range(0, 300, 5))
    assert not any(
        "amount" in columns for columns in get_shuffle_columns(draft.read(table))
    )
    expected = [
        (key, max(step for step in (1, 2, 3) if key % step == 0))
        for key in range(300)
        if key % 5
    ]
    assert sorted(draft.read(table).collect()) == expected


@pytest.mark.parametrize(("limit", "ranked_images"), [(20, 8), (0, 10)])
def test_only_row_images_with_duplicate_keys_are_ranked(
    spark, monkeypatch, limit, ranked_images
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    current_rows = [(1, 1, False), (2, 2, False), (3, 1, False), (None, 2, False)]
    dropped_rows = [
        (2, 1, False),
        (3, 1, False),
        (4, 1, False),
        (4, 2, True),
        (5, 1, True),
        (None, 1, False),
    ]
    images_df = spark.createDataFrame(
        current_rows + dropped_rows, "line_id long, seen_at int, is_deleted boolean"
    )
    ranked_counts = record_calls(
        monkeypatch, images, "latest_images", lambda df, key: df.count()
    )
    assert (
        sorted(
            images.get_current_rows_sparse(images_df, "line_id").collect(),
            key=lambda row: row.line_id or 9,
        )
        == current_rows
    )
    assert ranked_counts == [ranked_images]


@pytest.fixture
def narrow_session(spark, best_seller_dir, monkeypatch):
    """Return a session with one shuffle partition and a target task size of one eighth of the skewed order lines."""
    file_size = Path(best_seller_dir, "order_details.parquet").stat().st_size
    monkeypatch.setattr("tallyhouse.session.BYTES_PER_SHUFFLE_TASK", file_size // 8)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    return session


def test_executive_kpis_scale_partition_count_with_input_size(
    narrow_session, best_seller_dir, monkeypatch
):
    max_partition_rows = record_calls(
        monkeypatch,
        reports.reports,
        "by_year_and_overall",
        lambda df, *_: get_max_partition_rows(df),
    )
    assert_matches_sql(
        reports.executive_kpis(narrow_session, best_seller_dir),
        best_seller_dir,
        "executive_kpis",
    )
    assert max_partition_rows[0] < 200


@pytest.mark.parametrize(("chosen", "used"), [(None, str(8 << 20)), ("32m", "32m")])
def test_advisory_partition_size_is_small_unless_overridden(
    spark, best_seller_dir, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", chosen)
    Source(session, best_seller_dir).read(ORDER_DETAILS)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == used


def test_executive_kpi_partitions_are_not_coalesced(
    narrow_session, best_seller_dir, monkeypatch
):
    narrow_session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    narrow_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    max_partition_rows = record_calls(
        monkeypatch,
        reports.reports,
        "by_year_and_overall",
        lambda df, *_: get_max_partition_rows(df),
    )
    assert_matches_sql(
        reports.executive_kpis(narrow_session, best_seller_dir),
        best_seller_dir,
        "executive_kpis",
    )
    assert max_partition_rows[0] < 200


@pytest.fixture
def merging_session(spark):
    """Return a session with large partition sizes, so AQE coalesces each shuffle in these tests into one partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def force_more_tasks_than_cores(spark, source_dir: str, monkeypatch) -> None:
    """Lower the target bytes per shuffle task so the order lines need more tasks than there are cores."""
    file_size = Path(source_dir, "order_details.parquet").stat().st_size
    num_tasks = spark.sparkContext.defaultParallelism + 8
    monkeypatch.setattr(
        "tallyhouse.session.BYTES_PER_SHUFFLE_TASK", file_size // num_tasks
    )


@pytest.mark.parametrize("partitions", [1, 200])
def test_sales_partitions_stay_small_with_large_advisory_size(
    merging_session, best_seller_dir, monkeypatch, partitions
):
    merging_session.conf.set("spark.sql.shuffle.partitions", partitions)
    force_more_tasks_than_cores(merging_session, best_seller_dir, monkeypatch)
    max_partition_rows = record_calls(
        monkeypatch,
        reports.reports,
        "by_year_and_overall",
        lambda df, *_: get_max_partition_rows(df),
    )
    kpis_df = reports.executive_kpis(merging_session, best_seller_dir)
    assert_matches_sql(kpis_df, best_seller_dir, "executive_kpis")
    assert max_partition_rows[0] < 200
    plan = get_executed_plan(kpis_df)
    repartition_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*REPARTITION_BY_NUM", plan
    )
    assert repartition_keys == ["product_id", "order_id", "line_id"]
    assert plan.count("Sort [line_id") == 1


@pytest.mark.parametrize(
    "query", [reports.executive_kpis, reports.slicer_measures, reports.territory_sales]
)
def test_reports_on_dirty_extracts_match_sql_with_small_partitions(
    merging_session, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "SHARES_PER_TASK", 1_000_000)
    force_more_tasks_than_cores(merging_session, awkward_dir, monkeypatch)
    assert_matches_sql(query(merging_session, awkward_dir), awkward_dir, query.__name__)


def test_partition_estimate_defers_to_aqe_for_skewed_key(
    spark, best_seller_dir, monkeypatch
):
    lines_df = Source(spark, best_seller_dir).images(ORDER_DETAILS)
    assert joins.estimate_shuffle_partitions(lines_df, "order_id") is None
    force_more_tasks_than_cores(spark, best_seller_dir, monkeypatch)
    assert joins.estimate_shuffle_partitions(lines_df, "product_id") is None
    assert (
        joins.estimate_shuffle_partitions(lines_df, "product_id", spread=[1])
        == joins.estimate_shuffle_partitions(lines_df, "order_id")
        > 8
    )
