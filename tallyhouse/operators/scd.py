"""Merge a snapshot into a slowly changing dimension (SCD), with history (type 2) or without (type 1)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns
from tallyhouse.functions.dates import HISTORY_END, HISTORY_START, local_time
from tallyhouse.operators.dimensions import Dimension
from tallyhouse.operators.history import INITIAL_SNAPSHOT, OBSERVED_CHANGE

# Each batch reserves a range of surrogate keys. New rows are hashed into buckets that are numbered independently.
KEYS_PER_BATCH = 2**40
KEY_BUCKETS = 2**16


def assign_surrogate_keys(
    df: DataFrame, surrogate_key: str, business_key: str, batch_id: int
) -> DataFrame:
    """Assign surrogate keys that are unique across rows and batches. Business keys must be distinct.

    The keys are deterministic, so a retried task produces the same values. Unlike hashes they cannot collide, and
    unlike a global row number they do not require a single partition.
    """
    bucketed = with_columns(
        df, _counter=f"xxhash64({business_key}) & {KEY_BUCKETS - 1}"
    )
    row_index = f"CAST(row_number() OVER (PARTITION BY _counter ORDER BY {business_key}) - 1 AS bigint)"
    key_expr = f"{batch_id * KEYS_PER_BATCH} + {row_index} * {KEY_BUCKETS} + _counter"
    return with_columns(bucketed, **{surrogate_key: key_expr}).drop("_counter")


def compute_scd2_upserts(
    target: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    load_time: datetime,
    batch_id: int,
) -> DataFrame:
    """Return the rows to upsert by surrogate key to apply a snapshot to an SCD type 2 dimension.

    A new member's first version is backdated to the start of history. When a member's ``hash_diff`` changes, its
    current version is closed at the load time and a new one is opened. Members missing from the snapshot stay current.
    """
    business_key = dimension.business_key
    effective_time = local_time(load_time)
    current = target.filter("is_current").selectExpr(
        business_key, "struct(*) AS replaced"
    )
    changed = snapshot.join(current, business_key, "left").filter(
        "NOT hash_diff <=> replaced.hash_diff"
    )
    new_versions = with_columns(
        assign_surrogate_keys(changed, dimension.surrogate_key, business_key, batch_id),
        valid_from=f"IF(replaced IS NULL, {HISTORY_START}, {effective_time})",
        valid_to=HISTORY_END,
        is_current="true",
        history_basis=f"IF(replaced IS NULL, '{INITIAL_SNAPSHOT}', '{OBSERVED_CHANGE}')",
        load_batch_id=f"{batch_id}L",
    )
    explode_versions = f"posexplode(array(struct({', '.join(target.columns)}), replaced)) AS (is_replaced, version)"
    upserts = (
        new_versions.selectExpr(explode_versions)
        .filter("version IS NOT NULL")
        .selectExpr("is_replaced = 1 AS closes", "version.*")
    )
    return with_columns(
        upserts,
        valid_to=f"IF(closes, {effective_time}, valid_to)",
        is_current="NOT closes",
    ).drop("closes")


def compute_scd1_upserts(
    target: DataFrame,
    snapshot: DataFrame,
    surrogate_key: str,
    business_key: str,
    attributes: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Return new and changed rows to upsert into an SCD type 1 dimension. Changed rows keep their surrogate key."""
    attribute_struct = f"struct({', '.join(attributes)})"
    existing = target.selectExpr(
        business_key,
        f"{surrogate_key} AS stored_key",
        f"{attribute_struct} AS stored_values",
    )
    changed = snapshot.join(existing, business_key, "left").filter(
        f"NOT {attribute_struct} <=> stored_values"
    )
    return assign_surrogate_keys(changed, "new_key", business_key, batch_id).selectExpr(
        f"coalesce(stored_key, new_key) AS {surrogate_key}",
        business_key,
        *attributes,
        f"{batch_id}L AS load_batch_id",
    )
