"""Registry of streaming jobs by name. Each factory supplies the static tables that its job reads once at startup."""

from collections.abc import Callable

from tallyhouse.operators.costs import build_cost_timeline
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import ORDER_HEADERS, PRODUCT_COSTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming import customers, facts, forecasts, lines, weekly_sales
from tallyhouse.streaming.runner import StreamJob

STREAM_JOBS: dict[str, Callable[[Source], StreamJob]] = {
    "facts": lambda source: facts.build_fact_load_job(
        build_cost_timeline(source.rows(PRODUCT_COSTS)).materialized()
    ),
    "lines": lambda source: lines.build_line_upsert_job(),
    "late-changes": lambda source: lines.build_late_change_monitor_job(),
    "quarantine": lambda source: lines.build_live_quarantine_job(
        materialize(source.rows(ORDER_HEADERS), "headers")
    ),
    "customers": lambda source: customers.build_customer_history_job(),
    "weekly-sales": lambda source: weekly_sales.build_weekly_totals_job(),
    "baselines": lambda source: forecasts.build_baseline_scoring_job(),
}
