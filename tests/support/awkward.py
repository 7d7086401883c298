"""Random extracts with far more edge cases than real data. All values, including the corrupt ones, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.operators.joins import HOT_KEY_SPAN_THRESHOLD
from tallyhouse.plans.defaults import QUARTERLY_LOAD_TIMES
from tests.support.extracts import (
    FIRST_MONDAY,
    DEFAULT_MODIFIED_DATE,
    TABLES_BY_NAME,
    Extracts,
)

EDGE_CASE_NAMES = [
    "Lamp",
    "lamp",
    "Lamp ",
    "",
    "null",
    'Say "hi"\\\t',
    "Décor",
    "Décor",
    "～",
    "\U0001f4a1",
]
EDGE_CASE_DISCOUNTS = [Decimal(1), Decimal("1.0001"), Decimal("-0.1")]
NUM_CUSTOMERS = 15
START = datetime(2022, 11, 1)
# Half of all timestamps are drawn from this list to make ties likely. It covers load times, lookback window
# boundaries, a leap day, and a time in the daylight saving gap of the test time zone.
BOUNDARY_TIMES = [
    *QUARTERLY_LOAD_TIMES,
    *(time - timedelta(days=2) for time in QUARTERLY_LOAD_TIMES),
    *(time + timedelta(microseconds=1) for time in QUARTERLY_LOAD_TIMES),
    datetime(2023, 2, 28),
    datetime(2023, 3, 31),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
]
LAGS = [timedelta(0)] * 4 + [
    timedelta(days=2, minutes=5),
    timedelta(days=2, minutes=5, microseconds=1),
    timedelta(days=400),
    timedelta(seconds=-1.5),
]


class _EdgeCaseRandom(random.Random):
    def moment(self) -> datetime:
        return (
            self.choice(BOUNDARY_TIMES)
            if self.random() < 0.5
            else START + timedelta(minutes=self.randrange(1_160_000))
        )

    def moments(self, max_count: int) -> list[datetime]:
        return sorted({self.moment() for _ in range(self.randint(1, max_count))})

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default


def generate_edge_case_extracts(seed: int, loadable: bool) -> Extracts:
    """Generate random extracts for all tables.

    With ``loadable``, every dimension member exists from the start, no customer with orders is deleted and no cost
    periods overlap.
    """
    rng, extracts = _EdgeCaseRandom(seed), Extracts()
    _add_dimension_members(extracts, rng, loadable)
    _add_cost_history(extracts, rng, loadable)
    _add_orders(extracts, rng, spare_ids=0 if loadable else 1)
    for name, rows in extracts.rows.items():
        distinct = list(
            {
                (*(row[key] for key in TABLES_BY_NAME[name].key), row["seen_at"]): row
                for row in rows
            }.values()
        )
        rows[:] = distinct + rng.sample(distinct, len(distinct) // 10)
    _add_weekly_series(extracts, rng)
    for rows in extracts.rows.values():
        rng.shuffle(rows)
    return extracts


def _add_dimension_members(
    extracts: Extracts, rng: _EdgeCaseRandom, loadable: bool
) -> None:
    table_specs = {
        "product_categories": (3, {"category_name": EDGE_CASE_NAMES}),
        "product_subcategories": (
            5,
            {"category_id": [1, 2, 3, 4], "subcategory_name": EDGE_CASE_NAMES[:3]},
        ),
        "products": (
            12,
            {
                "product_name": EDGE_CASE_NAMES,
                "subcategory_id": [None, 1, 2, 3, 4, 5, 6],
                "color": [None, ""],
            },
        ),
        "customer_accounts": (
            25,
            {
                "store_id": [None, 7, 8],
                "territory_id": [None, 1, 9],
                "is_deleted": [0, 0, 0, 1],
            },
        ),
        "salespersons": (4, {"territory_id": [None, 1, 9]}),
        "persons": (
            4 if loadable else 3,
            {"first_name": [None, "", "Sam"], "last_name": [None, "Example "]},
        ),
        "territories": (
            4,
            {
                "territory_name": EDGE_CASE_NAMES[:4],
                "territory_group": ["Isles", "Belt"],
            },
        ),
        "special_offers": (
            3,
            {
                "description": EDGE_CASE_NAMES[:3],
                "end_date": [date(2025, 1, 1), date(2026, 1, 1)],
            },
        ),
    }
    for table, (num_members, columns) in table_specs.items():
        for key in [
            *range(1, num_members + 1),
            *([-1] if table in ("salespersons", "persons", "territories") else []),
        ]:
            timestamps = rng.moments(5)
            if key == 1 and table in ("products", "customer_accounts"):
                days = [rng.moment() for _ in range(60)]
                timestamps += [
                    rng.choice(days) + timedelta(hours=rng.randrange(30))
                    for _ in range(4 * HOT_KEY_SPAN_THRESHOLD)
                ]
            if loadable:
                extracts.add(table, key, DEFAULT_MODIFIED_DATE)
            for seen_at in timestamps:
                row = extracts.add(
                    table,
                    key,
                    seen_at,
                    **{name: rng.choice(choices) for name, choices in columns.items()},
                )
                row["is_deleted"] = bool(row.get("is_deleted")) and (
                    key > NUM_CUSTOMERS or not loadable
                )


def _add_cost_history(extracts: Extracts, rng: _EdgeCaseRandom, loadable: bool) -> None:
    for product_id in range(1, 11):
        days = sorted(
            rng.sample(range(820), 2 * HOT_KEY_SPAN_THRESHOLD if product_id == 1 else 4)
        )
        for day, next_day in zip(days, [*days[1:], None], strict=True):
            start = START + timedelta(days=day, hours=rng.choice([0, 0, 13]))
            for seen_at in rng.moments(2):
                if loadable:
                    end = next_day and START + timedelta(
                        days=next_day - rng.choice([1, 1, 20]), hours=9
                    )
                else:
                    duration = timedelta(days=rng.choice([-1, 0, 3, 200]))
                    end = rng.mostly(start + duration, None, datetime(9999, 12, 31))
                cost = Decimal(rng.randrange(4))
                modified_at = seen_at - rng.choice(LAGS)
                extracts.add(
                    "product_costs",
                    product_id,
                    seen_at,
                    start_date=start,
                    end_date=end,
                    standard_cost=cost,
                    modified_date=(
                        modified_at if product_id in (2, 3) else DEFAULT_MODIFIED_DATE
                    ),
                )


def _add_orders(extracts: Extracts, rng: _EdgeCaseRandom, spare_ids: int) -> None:
    def pick_member_id(num_members: int) -> int:
        return rng.choice([1, rng.randint(1, num_members + spare_ids)])

    def pick_order_id() -> int:
        return 1 if rng.random() < 0.2 else rng.randint(2, 215)

    header_generators = {
        "order_date": lambda: rng.mostly(rng.moment(), datetime(1899, 12, 31, 23, 59)),
        "customer_id": lambda: pick_member_id(25 if spare_ids else NUM_CUSTOMERS),
        "salesperson_id": lambda: rng.choice([None, pick_member_id(4)]),
        "territory_id": lambda: rng.choice([None, pick_member_id(4)]),
        "status": lambda: rng.mostly(rng.choice([5, 5, 5, 1, 6]), 0, 7),
    }
    line_generators = {
        "order_id": pick_order_id,
        "product_id": lambda: pick_member_id(12),
        "offer_id": lambda: pick_member_id(3),
        "order_qty": lambda: rng.mostly(rng.randint(1, 9), None, 0, -1),
        "unit_price": lambda: rng.mostly(
            Decimal(rng.randrange(999_999)) / 10_000, None, Decimal(0), Decimal(-1)
        ),
        "discount": lambda: rng.mostly(
            Decimal(rng.randrange(5_000)) / 10_000, *EDGE_CASE_DISCOUNTS
        ),
        "is_deleted": lambda: rng.random() < 0.2,
    }
    for add_row, num_keys, generators in (
        (extracts.header, 210, header_generators),
        (extracts.line, 900, line_generators),
    ):
        for key in range(1, num_keys + 1):
            values = {name: generate() for name, generate in generators.items()}
            for seen_at in rng.moments(4):
                changed_column = rng.choice(list(generators))
                values[changed_column] = generators[changed_column]()
                row = add_row(
                    key, seen_at, modified_date=seen_at - rng.choice(LAGS), **values
                )
                if "line_total" in row:
                    row["line_total"] += Decimal(
                        rng.mostly("0", "0.01", "-0.01", "0.010001", "5")
                    )


def _add_weekly_series(extracts: Extracts, rng: _EdgeCaseRandom) -> None:
    def generate_seasonal(num_weeks: int, phi: float = 0.6) -> list[float]:
        values, ar_noise = [], 0.0
        for week in range(num_weeks):
            ar_noise = phi * ar_noise + rng.gauss(0, 20)
            values.append(
                round(
                    max(
                        500 + 300 * math.sin(week * math.tau / 52) + week + ar_noise, 0
                    ),
                    2,
                )
            )
        return values

    series_values = [
        *(
            generate_seasonal(num_weeks)
            for num_weeks in (
                1,
                3,
                51,
                52,
                53,
                103,
                104,
                111,
                112,
                143,
                144,
                147,
                148,
                151,
                152,
                159,
                160,
            )
        ),
        generate_seasonal(200, phi=0.99),
        generate_seasonal(200, phi=-0.9),
        [rng.randrange(2 * 10**7) / 1e7 for _ in range(90)],
        [
            5e-7,
            1.5e-6,
            2**-7,
            3 * 2**-7,
            0.9999995,
            9.9999999,
            123456789012.34,
            2.0**62,
        ],
        [0.0] * 170,
        [-0.0] + [0.1] * 169,
        [float(week) for week in range(170)],
        [float(week % 52) for week in range(170)],
        [100.0 + (week // 52) * (-1) ** week for week in range(170)],
        [*generate_seasonal(120), *[0.0] * 60],
        [*[5.0] * 150, *generate_seasonal(20)],
        [float(rng.mostly(0, 10, 900)) for _ in range(180)],
        *(
            [*generate_seasonal(160), invalid_value]
            for invalid_value in (None, math.nan, math.inf, -math.inf, -0.01)
        ),
    ]
    for series_id, values in enumerate(series_values, start=1):
        extracts.series(series_id, values, FIRST_MONDAY + timedelta(weeks=series_id))
    for series_id, offset_days in {
        101: 7 * 159,
        102: 7 * 161,
        103: 7 * 159 + 1,
        104: 7 * 160 + 1,
    }.items():
        extracts.series(series_id, generate_seasonal(160))
        extracts.series(series_id, [1.0], FIRST_MONDAY + timedelta(days=offset_days))
    extracts.series(105, [1.0], FIRST_MONDAY + timedelta(days=2))
