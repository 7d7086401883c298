"""Definitions of the four SCD Type 2 dimensions, shared by their snapshot and history builds."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import with_columns, alias_expressions, union_by_name
from tallyhouse.functions.dates import HISTORY_START
from tallyhouse.functions.hashing import json_payload, sha256
from tallyhouse.operators.history import (
    join_parent_history,
    build_validity_intervals,
    versions,
)
from tallyhouse.operators.images import get_current_rows, drop_deleted
from tallyhouse.operators.joins import Timeline, lookup_join
from tallyhouse.sources import schemas
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import RowFilter

# ID of the unknown member, used for orders without a salesperson or territory.
UNKNOWN_ID = -1


class ParentLink(NamedTuple):
    """A foreign key from ``column`` to a parent table. Members missing a ``required`` parent are excluded."""

    table: Table
    column: str
    required: bool = False


@dataclass(frozen=True, eq=False)
class Dimension:
    """Defines how a dimension's members and tracked attributes are derived from the source tables."""

    entity: str
    table: Table
    attributes: dict[str, str]
    attribute_ddl: str
    links: tuple[ParentLink, ...] = ()
    unknown_member: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.entity.lower()

    @property
    def business_key(self) -> str:
        return f"{self.name}_id"

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_key"

    def provides(self, columns: Collection[str]) -> dict[str, str]:
        """Map the report columns that this dimension supplies to their names in the dimension table."""
        column_map = {
            name: name for name in self.attributes if not name.endswith("_id")
        }
        column_map[f"{self.name}_valid_from"] = "valid_from"
        return {
            column: name for column, name in column_map.items() if column in columns
        }

    def touched(self, source: Source, condition: str) -> DataFrame:
        """Return the keys of members for which an image of the member or of a parent matches ``condition``."""
        tables = [self.table, *(link.table for link in self.links)]
        keys = source.images(tables[-1]).filter(condition).select(*tables[-1].key)
        for table, link in zip(
            reversed(tables[:-1]), reversed(self.links), strict=True
        ):
            children = lookup_join(
                source.images(table), keys.toDF(link.column), [link.column], "left_semi"
            )
            keys = (
                source.images(table)
                .filter(condition)
                .select(*table.key)
                .union(children.select(*table.key))
            )
        return keys

    def members(self, source: Source, row_filter: RowFilter | None = None) -> DataFrame:
        """Return one row per member with its current source attributes, optionally restricted by ``row_filter``."""
        df = (
            get_current_rows(row_filter(source.images(self.table)), self.table.key)
            if row_filter
            else source.rows(self.table)
        )
        for link in self.links:
            parents = (
                source.rows(link.table)
                .drop("seen_at")
                .withColumnRenamed(*link.table.key, link.column)
            )
            df = lookup_join(
                df, parents, [link.column], "inner" if link.required else "left"
            )
        return self.describe(df).drop("seen_at")

    def hashed_members(
        self, source: Source, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Return members with a JSON ``payload`` and its ``hash_diff``, which matches iff all attributes match."""
        with_payload = with_columns(
            self.members(source, row_filter), payload=json_payload(self.attributes)
        )
        return with_columns(with_payload, hash_diff=sha256("payload"))

    def observations(self, source: Source) -> DataFrame:
        """Return each member's attributes at every time the member or a parent was observed, ignoring deletes."""
        images = drop_deleted(source.images(self.table))
        if not self.links:
            return self.describe(images).distinct()
        value_cols = [
            column
            for column in images.columns
            if column not in (self.business_key, "seen_at")
        ]
        intervals = build_validity_intervals(
            images.distinct(), self.business_key, value_cols
        )
        for link in self.links:
            parents = source.images(link.table).withColumnRenamed(
                *link.table.key, link.column
            )
            intervals = join_parent_history(
                intervals, parents, link.column, link.required
            )
        return self.describe(intervals)

    def history(self, source: Source) -> DataFrame:
        """Return all versions of all members. A change to a parent row creates a new version of each child."""
        return versions(
            self.observations(source), self.business_key, list(self.attributes)
        )

    def timeline(self, source: Source) -> Timeline:
        """Return the history as a timeline, materialized so that Spark knows its size when planning the fact join."""
        return Timeline.of(
            materialize(self.history(source), f"{self.name}-history"),
            [self.business_key],
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Select the business key, attributes and ``seen_at`` from joined source rows.

        If the dimension has an unknown member, it is added and replaces any source row with the same ID.
        """
        projected = df.selectExpr(
            self.business_key, *alias_expressions(self.attributes), "seen_at"
        )
        if not self.unknown_member:
            return projected
        unknown_row = df.sparkSession.sql(
            f"SELECT {UNKNOWN_ID}, {', '.join(self.unknown_member)}, {HISTORY_START}"
        )
        return projected.filter(f"{self.business_key} != {UNKNOWN_ID}").union(
            unknown_row
        )


PRODUCT = Dimension(
    "Product",
    schemas.PRODUCTS,
    attributes={
        "product_name": "product_name",
        "product_number": "product_number",
        "category": "coalesce(category_name, 'Unclassified')",
        "subcategory": "coalesce(subcategory_name, 'Unclassified')",
        "color": "color",
        "size": "size",
    },
    attribute_ddl="""product_name string, product_number string, category string, subcategory string, color string,
    size string""",
    links=(
        ParentLink(schemas.PRODUCT_SUBCATEGORIES, "subcategory_id"),
        ParentLink(schemas.PRODUCT_CATEGORIES, "category_id"),
    ),
)
CUSTOMER = Dimension(
    "Customer",
    schemas.CUSTOMER_ACCOUNTS,
    attributes={
        "customer_type": "IF(store_id IS NULL, 'Individual', 'Store')",
        "territory_id": "territory_id",
    },
    attribute_ddl="customer_type string, territory_id bigint",
)
SALESPERSON = Dimension(
    "SalesPerson",
    schemas.SALESPERSONS,
    attributes={
        "salesperson_name": "concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))",
        "territory_id": "territory_id",
    },
    attribute_ddl="salesperson_name string, territory_id bigint",
    links=(ParentLink(schemas.PERSONS, "salesperson_id", required=True),),
    unknown_member=("'Online / unassigned'", "NULL"),
)
TERRITORY = Dimension(
    "Territory",
    schemas.TERRITORIES,
    attributes={
        "territory_name": "territory_name",
        "country_region_code": "country_region_code",
        "territory_group": "territory_group",
    },
    attribute_ddl="territory_name string, country_region_code string, territory_group string",
    unknown_member=("'Unassigned'", "'NA'", "'Unassigned'"),
)

DIMENSIONS = (PRODUCT, CUSTOMER, SALESPERSON, TERRITORY)


def build_member_payloads(
    source: Source, row_filters: Mapping[Dimension, RowFilter] | None = None
) -> DataFrame:
    """Union the hashed members of all dimensions into a common schema: entity, business key, payload and hash."""
    payloads = (
        dimension.hashed_members(source, (row_filters or {}).get(dimension)).selectExpr(
            f"'{dimension.entity}' AS entity",
            f"{dimension.business_key} AS business_key",
            "payload",
            "hash_diff",
        )
        for dimension in DIMENSIONS
    )
    return union_by_name(*payloads)


def parse_member_payloads(payloads: DataFrame, dimension: Dimension) -> DataFrame:
    """Parse one dimension's members, with attributes and ``hash_diff``, from :func:`build_member_payloads` output."""
    parsed = with_columns(
        payloads.filter(f"entity = '{dimension.entity}'"),
        member=f"from_json(payload, '{dimension.attribute_ddl}')",
    )
    return parsed.selectExpr(
        f"business_key AS {dimension.business_key}", "member.*", "hash_diff"
    )
