"""Builder for small, hand-written source extracts. All names and figures are synthetic."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import SOURCE_TABLES, WEEKLY_SERIES

DEFAULT_MODIFIED_DATE = datetime(2020, 1, 1)
FIRST_MONDAY = date(2020, 1, 6)

COLUMN_DEFAULTS = {
    "order_headers": {
        "order_date": datetime(2023, 6, 1),
        "customer_id": 1,
        "status": 5,
        "is_online": True,
    },
    "order_details": {
        "order_id": 1,
        "product_id": 1,
        "offer_id": 1,
        "order_qty": 2,
        "unit_price": Decimal(10),
        "discount": Decimal(0),
        "is_deleted": False,
    },
    "product_costs": {"start_date": DEFAULT_MODIFIED_DATE, "standard_cost": Decimal(6)},
    "products": {"product_name": "Lamp", "product_number": "L-1", "subcategory_id": 1},
    "product_subcategories": {"category_id": 1, "subcategory_name": "Desk lamps"},
    "product_categories": {"category_name": "Lighting"},
    "customer_accounts": {"is_deleted": False},
    "salespersons": {},
    "persons": {"first_name": "Sam", "last_name": "Example"},
    "territories": {
        "territory_name": "North",
        "country_region_code": "XA",
        "territory_group": "Isles",
    },
    "special_offers": {
        "description": "No discount",
        "discount_pct": Decimal(0),
        "start_date": date(2020, 1, 1),
        "end_date": date(2030, 1, 1),
    },
}
TABLES_BY_NAME = {table.name: table for table in (*SOURCE_TABLES, WEEKLY_SERIES)}


class Extracts:
    """CDC row images for each table, in insertion order."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = defaultdict(list)

    @classmethod
    def with_members(cls) -> "Extracts":
        """Create extracts with a single row (ID 1) in every table that orders reference."""
        extracts = cls()
        for table in COLUMN_DEFAULTS:
            if not table.startswith("order_"):
                extracts.add(table, 1)
        return extracts

    @classmethod
    def read(cls, source_dir: str) -> "Extracts":
        extracts = cls()
        for table in TABLES_BY_NAME:
            extracts.rows[table] = pq.read_table(
                f"{source_dir}/{table}.parquet"
            ).to_pylist()
        return extracts

    def add(
        self, table: str, key: int, seen_at: datetime = DEFAULT_MODIFIED_DATE, **values
    ) -> dict:
        """Append a row image and return it.

        By default, ``modified_date`` equals ``seen_at`` and an order line's ``line_total`` is computed from its
        quantity, unit price and discount.
        """
        row = {
            **COLUMN_DEFAULTS[table],
            TABLES_BY_NAME[table].key[0]: key,
            "seen_at": seen_at,
            "modified_date": seen_at,
            **values,
        }
        if table == "order_details" and "line_total" not in values:
            total = (
                (row["order_qty"] or 0)
                * (row["unit_price"] or 0)
                * (1 - row["discount"])
            )
            row["line_total"] = total.quantize(Decimal("0.000001"))
        self.rows[table].append(row)
        return row

    def header(
        self, order_id: int, seen_at: datetime = DEFAULT_MODIFIED_DATE, **values
    ) -> dict:
        return self.add("order_headers", order_id, seen_at, **values)

    def line(
        self, line_id: int, seen_at: datetime = DEFAULT_MODIFIED_DATE, **values
    ) -> dict:
        return self.add("order_details", line_id, seen_at, **values)

    def series(self, series_id: int, values, first_week: date = FIRST_MONDAY) -> None:
        for week, value in enumerate(values):
            row = {
                "series_id": series_id,
                "week_start": first_week + timedelta(weeks=week),
                "net_sales": value,
            }
            self.rows["weekly_series"].append(row)

    def write(self, output_dir: Path) -> str:
        """Write all tables as Parquet, overwriting existing files, and return the directory path."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for name, table in TABLES_BY_NAME.items():
            arrow_table = pa.Table.from_pylist(
                self.rows[name], to_arrow_schema(table.schema)
            )
            pq.write_table(arrow_table, output_dir / f"{name}.parquet")
        return str(output_dir)
