"""Queries that stage the source and build dimensions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.calendar import filter_orders_with_lines
from tallyhouse.operators.dimensions import (
    CUSTOMER,
    PRODUCT,
    SALESPERSON,
    TERRITORY,
    build_member_payloads,
)
from tallyhouse.plans.defaults import (
    HALF_YEARLY_LOAD_TIMES,
    MID_YEAR,
    YEAR_END,
    published,
    open_or_create_store,
)
from tallyhouse.sources.capture import capture_changes
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import ORDER_DETAILS, SPECIAL_OFFERS
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.warehouse import steps
from tallyhouse.warehouse.audit import next_batch_id
from tallyhouse.warehouse.snapshot import reconcile_snapshot_counts, stage_snapshot
from tallyhouse.warehouse.tables import (
    DIM_DATE,
    DIM_PROMOTION,
    STAGED_MEMBERS,
    VERSIONED_DIMENSIONS,
)


def source_snapshot_extract(
    spark: SparkSession,
    source_dir: str,
    load_time: datetime = YEAR_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage a consistent snapshot of the eleven source tables and reconcile the row counts."""
    source = Source(spark, source_dir, load_time)
    return reconcile_snapshot_counts(
        source,
        stage_snapshot(source, store_dir or create_scratch_folder(spark, "snapshot")),
    )


def source_change_capture(
    spark: SparkSession,
    source_dir: str,
    last_poll: datetime = MID_YEAR,
    poll_time: datetime = YEAR_END,
) -> DataFrame:
    """Return CDC row images for the order lines inserted, updated or deleted between two polls."""
    source = Source(spark, source_dir)
    previous, current = (
        source.at(time).rows(ORDER_DETAILS) for time in (last_poll, poll_time)
    )
    return capture_changes(ORDER_DETAILS, current, previous, poll_time)


def dim_product_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current products with their subcategory and category."""
    return PRODUCT.members(Source(spark, source_dir))


def dimension_snapshot_staging(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage the current members of the four versioned dimensions as hashed JSON payloads."""
    return published(
        STAGED_MEMBERS, build_member_payloads(Source(spark, source_dir)), store_dir
    ).read(STAGED_MEMBERS)


def dim_customer_scd2_merge(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = HALF_YEARLY_LOAD_TIMES,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge a snapshot into the SCD type 2 customer dimension at each load time and return the table."""
    source = Source(spark, source_dir)
    store = open_or_create_store(spark, store_dir)
    for load_time in load_times:
        with store.publishing() as store:
            members = CUSTOMER.hashed_members(source.at(load_time))
            steps.merge_scd2_dimension(
                store, CUSTOMER, members, load_time, next_batch_id(store)
            )
    return store.read(VERSIONED_DIMENSIONS[CUSTOMER]).drop("hash_diff")


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product version history, including versions caused by subcategory or category changes."""
    return PRODUCT.history(Source(spark, source_dir))


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer version history."""
    return CUSTOMER.history(Source(spark, source_dir))


def dim_salesperson_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the salesperson version history, plus the unknown member for online and unassigned orders."""
    return SALESPERSON.history(Source(spark, source_dir))


def dim_territory_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the territory version history, plus the unknown member for orders without a territory."""
    return TERRITORY.history(Source(spark, source_dir))


def dim_promotion_upsert(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = HALF_YEARLY_LOAD_TIMES,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert the offers into the SCD type 1 promotion dimension at each load time and return the table."""
    source = Source(spark, source_dir)
    store = open_or_create_store(spark, store_dir)
    for load_time in load_times:
        with store.publishing() as store:
            steps.upsert_promotions(
                store, source.at(load_time).rows(SPECIAL_OFFERS), next_batch_id(store)
            )
    return store.read(DIM_PROMOTION)


def dim_date_calendar(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return the date dimension, from the earliest order with lines to two years after the latest."""
    with open_or_create_store(spark, store_dir).publishing() as store:
        steps.extend_calendar(
            store, filter_orders_with_lines(*Source(spark, source_dir).orders())
        )
    return store.read(DIM_DATE)
