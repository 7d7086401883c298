"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re
from contextlib import contextmanager

import pytest

from tallyhouse.operators import star
from tallyhouse.operators.costs import build_cost_timeline
from tallyhouse.operators.dimensions import CUSTOMER, PRODUCT
from tallyhouse.operators.images import latest_images
from tallyhouse.operators.joins import SPANS_PER_SLOT, Timeline, lookup_join
from tallyhouse.plans import forecasts, marts, reports
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import ORDER_DETAILS, PRODUCT_COSTS
from tests.support.compare import assert_matches_sql


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_skew_join_splits_hot_key_between_deduplication_and_distinct_count(spark):
    lines_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS order_id", "uuid() AS note"
    )
    headers_df = latest_images(
        spark.range(90_000).selectExpr("id AS order_id", "id AS seen_at"), ["order_id"]
    )
    low_skew_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, low_skew_thresholds):
        aggregated_df = lookup_join(
            lines_df, headers_df, ["order_id"], "inner"
        ).selectExpr("count(DISTINCT order_id)", "max(note)")
        assert "skew=true" in get_executed_plan(aggregated_df)


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(Source(spark, sample_dir).rows(ORDER_DETAILS))
    assert re.search(
        r"Exchange hashpartitioning\(line_id.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_only_keys_with_many_intervals_are_split_into_time_buckets(spark):
    hour_expr = "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, {})".format
    intervals_df = spark.range(5_003).selectExpr(
        "IF(id < 5000, 1L, 2L) AS member",
        f"{hour_expr('id')} AS valid_from",
        f"{hour_expr('id + 1')} AS valid_to",
        "id AS span",
    )
    timeline = Timeline.of(intervals_df, ["member"])
    bucket_sizes_df = timeline.spans.groupBy("member", "slot").count()
    assert max(row["count"] for row in bucket_sizes_df.collect()) <= SPANS_PER_SLOT + 3
    assert bucket_sizes_df.filter("member = 2").count() == 1

    probe_df = spark.range(-5, 5_005).selectExpr(
        "1L AS member", f"{hour_expr('id')} AS at", "id"
    )
    joined_df = timeline.attach(probe_df, "at", span="span")
    assert (
        joined_df.count()
        == joined_df.filter("span <=> IF(id BETWEEN 0 AND 4999, id, NULL)").count()
        == 5_010
    )


def test_time_buckets_stay_small_with_dense_intervals_and_outlier_date(spark):
    second_expr = "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(IF({0} < 3000, 0, 900000), 0, 0, {0})".format
    validity_exprs = (
        f"{second_expr('id')} AS valid_from",
        f"{second_expr('id + 1')} AS valid_to",
    )
    intervals_df = spark.range(3_001).selectExpr("1L AS member", *validity_exprs)
    bucket_sizes_df = (
        Timeline.of(intervals_df, ["member"]).spans.groupBy("slot").count()
    )
    assert max(row["count"] for row in bucket_sizes_df.collect()) <= SPANS_PER_SLOT + 3


def test_lines_join_product_versions_and_costs_in_one_shuffle(spark, sample_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(reports.product_performance(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(product_id") == 1


def test_small_product_timelines_are_broadcast_without_merging(
    spark, sample_dir, monkeypatch
):
    monkeypatch.delattr(star, "merged_timeline")
    plan = get_executed_plan(reports.product_performance(spark, sample_dir))
    assert len(re.findall(r"BroadcastHashJoin \[product_id", plan)) == 2


@pytest.mark.parametrize("broadcast", [True, False])
def test_merged_and_separate_timelines_produce_same_report(
    spark, awkward_dir, monkeypatch, broadcast
):
    monkeypatch.setattr(star, "is_broadcast", lambda table: broadcast)
    assert_matches_sql(
        reports.product_performance(spark, awkward_dir),
        awkward_dir,
        "product_performance",
    )


def test_edge_case_extracts_exercise_time_bucketing(spark, awkward_dir):
    source = Source(spark, awkward_dir)
    timelines = (
        PRODUCT.timeline(source),
        CUSTOMER.timeline(source),
        build_cost_timeline(source.rows(PRODUCT_COSTS)),
    )
    assert all(timeline.grid is not None for timeline in timelines)


@pytest.mark.parametrize(
    "query",
    [
        marts.weekly_sales_mart,
        reports.executive_kpis,
        reports.daily_sales_comparison,
        reports.slicer_measures,
    ],
)
def test_reports_scan_lines_once_without_cross_joins_or_python_udfs(
    spark, sample_dir, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[line_id", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_backtest_fits_once_and_shuffles_only_to_group_series(spark, sample_dir):
    with configured(spark, {"spark.sql.debug.maxToStringFields": "500"}):
        plan = get_executed_plan(forecasts.champion_selection(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert len(re.findall(r"\bsign\(", plan, re.IGNORECASE)) == 1
    assert "Python" not in plan
