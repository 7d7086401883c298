"""Export the thirteen tables imported by the report model, limited to the columns its reports use."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.forecasting import marts
from tallyhouse.operators.marts import shipped_facts
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.store import StoreState, open_store
from tallyhouse.warehouse import audit, tables
from tallyhouse.warehouse.forecasts import complete_weeks

_PREDICTION_INTERVAL_DDL = "predicted double, lower_bound double, upper_bound double"

REPORT_MODEL = (
    Table(
        "fact_sales",
        """line_id bigint, order_id bigint, date_key int, product_key bigint, customer_key bigint,
        salesperson_key bigint, territory_key bigint, promotion_key bigint, order_qty int, net_sales decimal(19,6),
        estimated_cost decimal(19,6), estimated_gross_profit decimal(19,6)""",
    ),
    Table(
        "dim_date",
        """date_key int, calendar_date date, year int, quarter int, month int, month_name string, year_month string,
        week_start date, iso_week int, iso_year int""",
    ),
    Table(
        "dim_product",
        """product_key bigint, product_id bigint, product_name string, category string, subcategory string,
        is_current boolean""",
    ),
    Table(
        "dim_customer", "customer_key bigint, customer_id bigint, customer_type string"
    ),
    Table(
        "dim_salesperson",
        "salesperson_key bigint, salesperson_id bigint, salesperson_name string",
    ),
    Table(
        "dim_territory",
        """territory_key bigint, territory_id bigint, territory_name string, country_region_code string,
        territory_group string""",
    ),
    Table("dim_promotion", "promotion_key bigint, offer_id bigint, description string"),
    Table(
        "forecast",
        f"""run_no int, week_start date, horizon int, {_PREDICTION_INTERVAL_DDL}, champion string, origin_date date,
        release_status string, created_at timestamp""",
    ),
    Table(
        "forecast_chart", f"week_start date, actual double, {_PREDICTION_INTERVAL_DDL}"
    ),
    Table(
        "model_evaluation",
        """model_name string, evaluation_set string, mae double, rmse double, wmape double, bias double,
        interval_coverage double, n int""",
    ),
    Table(
        "backtest",
        f"model_name string, evaluation_set string, target_date date, actual double, {_PREDICTION_INTERVAL_DDL}",
    ),
    Table(
        "etl_batch",
        """batch_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, status string, rows_read bigint,
        rows_inserted bigint, rows_updated bigint, rows_rejected bigint""",
    ),
    Table("quarantine", "line_id bigint, reason string"),
)

# Each dimension joins to the fact table on its first column. The forecast covers total sales, so it has no relationships.
RELATIONSHIPS = {
    table.name: table.ddl.split()[0]
    for table in REPORT_MODEL
    if table.name.startswith("dim_")
}


def export_report_model(
    warehouse: StoreState, registry: StoreState, export_dir: str
) -> StoreState:
    """Overwrite the export from one warehouse version and one forecast registry version, one Parquet folder per table."""
    export_dfs = _build_export_tables(warehouse, registry)
    with open_store(warehouse.spark, export_dir).publishing() as draft:
        run_in_parallel(
            warehouse.spark,
            *(
                partial(draft.replace, table, export_dfs[table.name])
                for table in REPORT_MODEL
            ),
        )
        draft.notes.update(
            warehouse_version=warehouse.version,
            registry_version=registry.version,
            relationships=RELATIONSHIPS,
        )
    return draft


def _build_export_tables(
    warehouse: StoreState, registry: StoreState
) -> dict[str, DataFrame]:
    facts = warehouse.read(tables.FACT_SALES)
    passthrough_tables = (
        *tables.VERSIONED_DIMENSIONS.values(),
        tables.DIM_DATE,
        tables.DIM_PROMOTION,
        tables.QUARANTINE,
    )
    return {
        **{table.name: warehouse.read(table) for table in passthrough_tables},
        "fact_sales": shipped_facts(facts),
        "forecast": marts.latest_forecast(registry),
        "forecast_chart": marts.forecast_chart(registry, complete_weeks(facts)),
        "model_evaluation": marts.latest_evaluations(registry),
        "backtest": marts.latest_backtest(registry),
        "etl_batch": audit.read_batches(warehouse),
    }
