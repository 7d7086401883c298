"""The SCD Type 2 customer dimension, maintained from a stream of out-of-order changes."""

from tallyhouse.operators.dimensions import CUSTOMER
from tallyhouse.operators.history import versions
from tallyhouse.operators.images import drop_deleted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.schemas import CUSTOMER_ACCOUNTS, Table
from tallyhouse.streaming.runner import MicroBatch, StreamJob

# Unchanged observations are stored too: a late-arriving earlier observation can turn one into a change.
CUSTOMER_OBSERVATIONS = Table(
    "customer_observations",
    f"customer_id bigint, {CUSTOMER.attribute_ddl}, seen_at timestamp_ntz",
    ranged_by="customer_id",
)
CUSTOMER_HISTORY = Table(
    "customer_history",
    f"""customer_id bigint, {CUSTOMER.attribute_ddl}, valid_from timestamp_ntz, valid_to timestamp_ntz,
    is_current boolean, history_basis string""",
    key=("customer_id",),
    grouped=True,
)


def build_customer_history_job() -> StreamJob:
    """Build a job that maintains ``CUSTOMER_HISTORY`` by rebuilding all versions of each micro-batch's customers."""
    return StreamJob((CUSTOMER_ACCOUNTS,), _apply)


def _apply(batch: MicroBatch) -> None:
    batch.draft.add(
        CUSTOMER_OBSERVATIONS,
        CUSTOMER.describe(drop_deleted(batch.arrived[CUSTOMER_ACCOUNTS])).distinct(),
    )
    affected_ids = (
        batch.draft.added(CUSTOMER_OBSERVATIONS).select("customer_id").distinct()
    )
    observations = lookup_join(
        batch.stored(CUSTOMER_OBSERVATIONS, affected_ids),
        affected_ids,
        ["customer_id"],
        "left_semi",
    )
    batch.draft.add(
        CUSTOMER_HISTORY,
        versions(observations.distinct(), "customer_id", list(CUSTOMER.attributes)),
    )
