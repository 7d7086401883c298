"""Schema definitions for the source extracts and stored tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition: its name, DDL schema and upsert key.

    The key is unique unless the table is ``grouped``, in which case all rows sharing a key are replaced together. The
    store range-partitions the table on the ID column ``ranged_by``, so ID lookups read only the matching partitions.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    grouped: bool = False
    ranged_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def typed_columns(self) -> list[str]:
        """Select expressions that cast each column to its declared type."""
        return [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]


ORDER_DETAILS = Table(
    "order_details",
    """line_id bigint, order_id bigint, product_id bigint, offer_id bigint, order_qty int,
    unit_price decimal(19,4), discount decimal(9,4), line_total decimal(19,6), modified_date timestamp_ntz,
    is_deleted boolean, seen_at timestamp_ntz""",
    key=("line_id",),
    ranged_by="line_id",
)
ORDER_HEADERS = Table(
    "order_headers",
    """order_id bigint, order_date timestamp_ntz, customer_id bigint, salesperson_id bigint, territory_id bigint,
    status smallint, is_online boolean, modified_date timestamp_ntz, seen_at timestamp_ntz""",
    key=("order_id",),
    ranged_by="order_id",
)
PRODUCT_COSTS = Table(
    "product_costs",
    """product_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, standard_cost decimal(19,4),
    modified_date timestamp_ntz, seen_at timestamp_ntz""",
    key=("product_id", "start_date"),
)
PRODUCTS = Table(
    "products",
    """product_id bigint, product_name string, product_number string, subcategory_id bigint, color string,
    size string, seen_at timestamp_ntz""",
    key=("product_id",),
)
PRODUCT_SUBCATEGORIES = Table(
    "product_subcategories",
    "subcategory_id bigint, category_id bigint, subcategory_name string, seen_at timestamp_ntz",
    key=("subcategory_id",),
)
PRODUCT_CATEGORIES = Table(
    "product_categories",
    "category_id bigint, category_name string, seen_at timestamp_ntz",
    key=("category_id",),
)
CUSTOMER_ACCOUNTS = Table(
    "customer_accounts",
    "customer_id bigint, store_id bigint, territory_id bigint, is_deleted boolean, seen_at timestamp_ntz",
    key=("customer_id",),
)
SALESPERSONS = Table(
    "salespersons",
    "salesperson_id bigint, territory_id bigint, seen_at timestamp_ntz",
    key=("salesperson_id",),
)
PERSONS = Table(
    "persons",
    "person_id bigint, first_name string, last_name string, seen_at timestamp_ntz",
    key=("person_id",),
)
TERRITORIES = Table(
    "territories",
    """territory_id bigint, territory_name string, country_region_code string, territory_group string,
    seen_at timestamp_ntz""",
    key=("territory_id",),
)
SPECIAL_OFFERS = Table(
    "special_offers",
    """offer_id bigint, description string, discount_pct decimal(9,4), start_date date, end_date date,
    seen_at timestamp_ntz""",
    key=("offer_id",),
)

SOURCE_TABLES = (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCT_COSTS,
    PRODUCTS,
    PRODUCT_SUBCATEGORIES,
    PRODUCT_CATEGORIES,
    CUSTOMER_ACCOUNTS,
    SALESPERSONS,
    PERSONS,
    TERRITORIES,
    SPECIAL_OFFERS,
)

WEEKLY_SERIES = Table(
    "weekly_series",
    "series_id bigint, week_start date, net_sales double",
    ranged_by="series_id",
)
