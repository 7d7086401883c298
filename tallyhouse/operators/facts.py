"""Merge logic for the fact table: classify incoming rows and find rows to delete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, union_by_name, summarize
from tallyhouse.functions.hashing import change_hash
from tallyhouse.operators.id_ranges import IdFilter
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.lines import with_amounts

# A change to any of these columns updates the fact. The source timestamp and dimension versions are excluded.
BUSINESS_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "salesperson_id",
    "territory_id",
    "product_id",
    "offer_id",
    "status",
    "is_online",
    "order_qty",
    "unit_price",
    "discount",
    "net_sales",
    "estimated_cost",
    "cost_basis",
)

_MERGE_ACTION_SQL = """CASE
    WHEN old_hash_diff IS NULL THEN 'INSERT'
    WHEN hash_diff IS NULL THEN 'DELETE'
    WHEN old_hash_diff != hash_diff THEN 'UPDATE'
    WHEN old_source_modified != source_modified THEN 'TOUCH'
    ELSE 'NOOP'
END"""


def build_initial_facts(incoming: DataFrame, batch_id: int) -> DataFrame:
    """Prepare facts for insertion by adding the change hash and batch ID."""
    return with_columns(
        incoming, hash_diff=change_hash(BUSINESS_COLUMNS), load_batch_id=f"{batch_id}L"
    )


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add the amounts and change hash to valid, costed lines. Call after a join to avoid shuffling these columns."""
    return with_columns(with_amounts(lines), hash_diff=change_hash(BUSINESS_COLUMNS))


def compute_merge_actions(
    stored: DataFrame, incoming: DataFrame, batch_id: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the post-merge fact row and merge ``action`` for each incoming valid, costed line.

    The action is INSERT for a new line, UPDATE if business values changed, TOUCH if only ``source_modified`` changed
    and NOOP otherwise. Only the hash, source timestamp, batch ID and ``keep`` columns are read from the stored facts.
    The ``keep`` columns retain their stored values for TOUCH and NOOP and are null otherwise.
    """
    old_facts = _with_old_prefix(stored, ["load_batch_id", *keep])
    classified = with_columns(
        with_derived_columns(incoming.join(old_facts, "line_id", "left")),
        action=_MERGE_ACTION_SQL,
    )
    return with_columns(
        classified,
        load_batch_id=f"IF(action = 'NOOP', old_load_batch_id, {batch_id}L)",
        **{
            column: f"IF(old_hash_diff = hash_diff, old_{column}, NULL)"
            for column in keep
        },
    ).drop(*old_facts.columns[1:])


def build_merge_candidate_filter(
    stored: DataFrame, lines: DataFrame, quarantined: DataFrame
) -> IdFilter:
    """Build an ID filter for stored, staged and quarantined lines, skipping valid staged lines that match their fact.

    Only each line's ID and hash are shuffled. The hashes of a fact and its unchanged line XOR to zero.
    """
    hash_exprs = (
        "line_id",
        f"{change_hash(['hash_diff', 'source_modified'])} AS state",
    )
    valid = with_derived_columns(lines.filter("reason = ''"))
    row_hashes = (
        stored.selectExpr(*hash_exprs)
        .union(valid.selectExpr(*hash_exprs))
        .repartition("line_id")
    )
    changed = summarize(row_hashes, ["line_id"], difference="bit_xor(state)").filter(
        "difference != 0"
    )
    candidate_dfs = changed, lines.filter("reason != ''"), quarantined
    return IdFilter.of(union_by_name(*(df.select("line_id") for df in candidate_dfs)))


def diff_facts(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return lines that differ between two fact snapshots, with the ``action`` and each column's old and new value."""
    new_facts = after.select("line_id", "hash_diff", "source_modified", *columns)
    value_exprs = (
        expr
        for column in columns
        for expr in (f"old_{column}", f"{column} AS new_{column}")
    )
    joined = _with_old_prefix(before, columns).join(new_facts, "line_id", "full")
    return joined.selectExpr(
        "line_id", f"{_MERGE_ACTION_SQL} AS action", *value_exprs
    ).filter("action != 'NOOP'")


def compute_load_actions(
    lines: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each processed line with its post-load fact and ``action``, or REJECT if neither snapshot has its fact."""
    joined = lines.join(_with_old_prefix(before, []), "line_id", "left").join(
        after, "line_id", "left"
    )
    return with_columns(
        joined,
        action=f"IF(coalesce(old_hash_diff, hash_diff) IS NULL, 'REJECT', {_MERGE_ACTION_SQL})",
    )


def find_deleted_lines(known_lines: DataFrame, details: DataFrame) -> DataFrame:
    """Return known line IDs that are no longer in the source. Hard deletes leave no timestamp, so keys are compared."""
    return known_lines.select("line_id").join(
        details.select("line_id"), "line_id", "left_anti"
    )


def find_facts_to_delete(
    stored: DataFrame, lines: DataFrame, deleted: DataFrame, count: int | None = None
) -> DataFrame:
    """Return stored facts to delete, with a ``cause``: SOURCE_DELETED if in ``deleted``, QUARANTINED if now rejected.

    ``count`` is the number of deleted and rejected lines. If given and small, they are broadcast to avoid shuffling
    the stored facts.
    """
    rejected = lines.filter("reason != ''").selectExpr(
        "line_id", "'QUARANTINED' AS cause"
    )
    to_delete = rejected.union(deleted.selectExpr("line_id", "'SOURCE_DELETED'"))
    return stored.join(
        to_delete if count is None else broadcast_if_small(to_delete, count), "line_id"
    )


def _with_old_prefix(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    compare_cols = ("hash_diff", "source_modified", *columns)
    return facts.selectExpr(
        "line_id", *(f"{column} AS old_{column}" for column in compare_cols)
    )
