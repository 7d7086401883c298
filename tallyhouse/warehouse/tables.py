"""Warehouse table definitions."""

from tallyhouse.operators.dimensions import DIMENSIONS
from tallyhouse.sources.schemas import Table

_LINE_DDL = """line_id bigint, order_id bigint, order_date timestamp_ntz, status smallint, is_online boolean,
    order_qty int, unit_price decimal(19,4), discount decimal(9,4), net_sales decimal(19,6), cost_basis string,
    source_modified timestamp_ntz"""
_BUSINESS_KEYS_DDL = "customer_id bigint, salesperson_id bigint, territory_id bigint, product_id bigint, offer_id bigint"
_FACT_DDL = f"""{_LINE_DDL}, date_key int, gross_sales decimal(19,6), discount_amount decimal(19,6),
    estimated_cost decimal(19,6), hash_diff bigint, load_batch_id bigint"""

SURROGATE_KEYS = (
    *(dimension.surrogate_key for dimension in DIMENSIONS),
    "promotion_key",
)

STAGED_LINES = Table(
    "staged_lines",
    f"""{_LINE_DDL}, {_BUSINESS_KEYS_DDL}, unit_cost decimal(19,4), reason string, payload string, batch_id bigint,
    extracted_at timestamp_ntz""",
    key=("line_id",),
)
# Facts deleted by the most recent load.
REMOVED_FACTS = Table("removed_facts", "line_id bigint, cause string", key=("line_id",))
STAGED_MEMBERS = Table(
    "staged_members",
    "entity string, business_key bigint, payload string, hash_diff string",
    key=("entity", "business_key"),
)

VERSIONED_DIMENSIONS = {
    dimension: Table(
        f"dim_{dimension.name}",
        f"""{dimension.surrogate_key} bigint, {dimension.business_key} bigint, {dimension.attribute_ddl},
        valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, history_basis string,
        load_batch_id bigint, hash_diff string""",
        key=(dimension.surrogate_key,),
    )
    for dimension in DIMENSIONS
}
DIM_PROMOTION = Table(
    "dim_promotion",
    """promotion_key bigint, offer_id bigint, description string, discount_pct decimal(9,4), start_date date,
    end_date date, load_batch_id bigint""",
    key=("promotion_key",),
)
DIM_DATE = Table(
    "dim_date",
    """date_key int, calendar_date date, year int, quarter int, month int, month_name string, year_month string,
    week_start date, iso_week int, iso_year int, day_of_week int""",
)

FACT_SALES = Table(
    "fact_sales",
    f"{_FACT_DDL}, {', '.join(f'{key} bigint' for key in SURROGATE_KEYS)}, order_year int",
    key=("line_id",),
    partition_by=("order_year",),
    ranged_by="line_id",
)
# Facts with business keys instead of surrogate keys, for jobs that run without the dimensions.
FACT_LINES = Table(
    "fact_lines",
    f"{_FACT_DDL}, {_BUSINESS_KEYS_DDL}, order_year int",
    key=("line_id",),
    partition_by=("order_year",),
    ranged_by="line_id",
)

QUARANTINE = Table(
    "quarantine",
    """line_id bigint, order_id bigint, reason string, payload string, first_batch_id bigint, last_batch_id bigint,
    last_rejected_at timestamp_ntz""",
    key=("line_id",),
)

BATCHES = Table(
    "batches",
    """batch_id bigint, load_time timestamp_ntz, is_full boolean, status string, error string, rows_read bigint,
    rows_rejected bigint, rows_inserted bigint, rows_updated bigint, rows_deleted bigint, dimension_versions bigint,
    watermark timestamp_ntz, started_at timestamp_ntz, finished_at timestamp_ntz""",
)
SOURCE_FILES = Table("source_files", "path string, size bigint, landed_at bigint")
WATERMARKS = Table(
    "watermarks", "source_table string, watermark timestamp_ntz, batch_id bigint"
)
QUALITY_ISSUES = Table(
    "quality_issues",
    "batch_id bigint, recorded_at timestamp_ntz, error string, message string",
)
