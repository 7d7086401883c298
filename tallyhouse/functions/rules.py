"""The six validation rules an order line must pass to become a fact, as SQL predicates that never evaluate to null."""

from tallyhouse.functions.columns import reason_codes
from tallyhouse.functions.dates import HISTORY_START

# Order statuses: 1 to 3 are open, 4 is rejected.
SHIPPED = 5
CANCELLED = 6

# Spark keeps only six decimal places when a product could exceed 38 digits, so narrow the gross amount first. An amount
# that overflows the cast is far larger than any valid line total, and so is the sentinel value that replaces it.
_GROSS = "coalesce(try_cast(order_qty * unit_price AS decimal(26,4)), CAST(1e21 AS decimal(26,4)))"

QUANTITY_IS_VALID = "order_qty IS NOT NULL AND order_qty > 0"
PRICE_IS_VALID = "unit_price IS NOT NULL AND unit_price >= 0"
DISCOUNT_IS_VALID = "discount >= 0 AND discount <= 1"
DATE_IS_VALID = f"order_date >= {HISTORY_START}"
STATUS_IS_VALID = "status >= 1 AND status <= 6"
TOTAL_IS_VALID = f"(order_qty IS NULL OR unit_price IS NULL OR abs({_GROSS} * (1 - discount) - line_total) <= 0.01)"

# Reason codes in reporting order.
RULES = {
    "INVALID_QUANTITY": QUANTITY_IS_VALID,
    "INVALID_PRICE": PRICE_IS_VALID,
    "INVALID_DISCOUNT": DISCOUNT_IS_VALID,
    "INVALID_DATE": DATE_IS_VALID,
    "INVALID_STATUS": STATUS_IS_VALID,
    "AMOUNT_MISMATCH": TOTAL_IS_VALID,
}

AMOUNTS_IN_RANGE = f"{QUANTITY_IS_VALID} AND {PRICE_IS_VALID} AND {DISCOUNT_IS_VALID}"
DETAIL_IS_VALID = f"{AMOUNTS_IN_RANGE} AND {TOTAL_IS_VALID}"
HEADER_IS_VALID = f"{DATE_IS_VALID} AND {STATUS_IS_VALID}"
IS_SHIPPED = f"status = {SHIPPED}"

REJECTION_REASON = reason_codes(
    {code: f"NOT ({predicate})" for code, predicate in RULES.items()}
)
