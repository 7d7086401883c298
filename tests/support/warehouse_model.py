"""Row-by-row reference implementation of the warehouse load, using Python dictionaries."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.extracts import TABLES_BY_NAME, Extracts

MIN_VALID_DATE = datetime(1900, 1, 1)
DIMENSIONS = ("product", "customer", "salesperson", "territory")
COUNT_COLUMNS = (
    "rows_read",
    "rows_rejected",
    "rows_inserted",
    "rows_updated",
    "rows_deleted",
    "dimension_versions",
)


class _LoadAborted(Exception):
    pass


def as_of(extracts: Extracts, table: str, snapshot_time: datetime) -> dict:
    """Return the latest row for each key as of ``snapshot_time``, excluding deleted keys."""
    key_columns = TABLES_BY_NAME[table].key
    visible_rows = sorted(
        (row for row in extracts.rows[table] if row["seen_at"] <= snapshot_time),
        key=lambda row: row["seen_at"],
    )
    latest = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in visible_rows
    }
    return {key: row for key, row in latest.items() if not row.get("is_deleted")}


def members(extracts: Extracts, snapshot_time: datetime) -> dict[str, dict[int, dict]]:
    """Return each dimension's members and their attributes as of ``snapshot_time``."""
    subcategories, categories, persons = (
        as_of(extracts, table, snapshot_time)
        for table in ("product_subcategories", "product_categories", "persons")
    )
    snapshots = defaultdict(dict)
    for key, row in as_of(extracts, "products", snapshot_time).items():
        subcategory = subcategories.get(row["subcategory_id"], {})
        snapshots["product"][key] = {
            "product_name": row["product_name"],
            "product_number": row["product_number"],
            "category": categories.get(subcategory.get("category_id"), {}).get(
                "category_name", "Unclassified"
            ),
            "subcategory": subcategory.get("subcategory_name", "Unclassified"),
            "color": row["color"],
            "size": row["size"],
        }
    for key, row in as_of(extracts, "customer_accounts", snapshot_time).items():
        customer_type = "Individual" if row["store_id"] is None else "Store"
        snapshots["customer"][key] = {
            "customer_type": customer_type,
            "territory_id": row["territory_id"],
        }
    for key, row in as_of(extracts, "salespersons", snapshot_time).items():
        if key in persons:
            name = (
                f"{persons[key]['first_name'] or ''} {persons[key]['last_name'] or ''}"
            )
            snapshots["salesperson"][key] = {
                "salesperson_name": name,
                "territory_id": row["territory_id"],
            }
    snapshots["salesperson"][-1] = {
        "salesperson_name": "Online / unassigned",
        "territory_id": None,
    }
    territory_columns = ("territory_name", "country_region_code", "territory_group")
    for key, row in as_of(extracts, "territories", snapshot_time).items():
        snapshots["territory"][key] = {name: row[name] for name in territory_columns}
    snapshots["territory"][-1] = dict(
        zip(territory_columns, ("Unassigned", "NA", "Unassigned"), strict=True)
    )
    return snapshots


class WarehouseModel:
    def __init__(self, source_dir: str):
        self.extracts = Extracts.read(source_dir)
        self.versions = {dimension: {} for dimension in DIMENSIONS}
        self.facts = {}
        self.quarantine = set()
        self.audit = []
        self.watermark, self.staged = None, set()

    def load(
        self, load_time: datetime, full: bool = False, fail: bool = False
    ) -> "WarehouseModel":
        full = full or self.watermark is None
        audit_row = {
            "batch_id": len(self.audit) + 1,
            "load_time": load_time,
            "is_full": full,
        } | dict.fromkeys(COUNT_COLUMNS, 0)
        try:
            audit_row |= {"status": "SUCCESS", "error": None} | self._apply(
                load_time, full, fail, audit_row["batch_id"]
            )
        except _LoadAborted as exc:
            audit_row |= {"status": "FAILED", "error": str(exc)}
        self.audit.append(audit_row | {"watermark": self.watermark})
        return self

    def merged_versions(
        self, load_time: datetime, batch_id: int
    ) -> dict[str, dict[int, list[dict]]]:
        merged = {
            dimension: dict(histories) for dimension, histories in self.versions.items()
        }
        for dimension, snapshot in members(self.extracts, load_time).items():
            for key, attributes in snapshot.items():
                history = merged[dimension].get(key, [])
                if not history or history[-1]["attributes"] != attributes:
                    version = {
                        "attributes": attributes,
                        "valid_from": load_time if history else MIN_VALID_DATE,
                        "batch": batch_id,
                    }
                    merged[dimension][key] = [*history, version]
        return merged

    def _apply(
        self, load_time: datetime, full: bool, fail: bool, batch_id: int
    ) -> dict:
        headers, lines, cost_rows, offers = (
            as_of(self.extracts, table, load_time)
            for table in (
                "order_headers",
                "order_details",
                "product_costs",
                "special_offers",
            )
        )
        costs = defaultdict(list)
        for cost in cost_rows.values():
            costs[cost["product_id"]].append(cost)

        def in_load_window(row: dict) -> bool:
            return (
                full
                or self.watermark - timedelta(days=2)
                <= row["modified_date"]
                <= load_time
            )

        recosted_products = {
            cost["product_id"] for cost in cost_rows.values() if in_load_window(cost)
        }
        changed_orders = {
            key for key, header in headers.items() if in_load_window(header)
        }
        changed_orders |= {
            line["order_id"]
            for line in lines.values()
            if in_load_window(line) or line["product_id"] in recosted_products
        }
        changed_orders &= headers.keys()
        staged = [
            _stage_line(line, headers, costs)
            for line in lines.values()
            if line["order_id"] in changed_orders
        ]

        versions = self.merged_versions(load_time, batch_id)
        source_line_ids = (
            {line["line_id"] for line, _ in staged} if full else lines.keys()
        )
        facts = {
            key: fact for key, fact in self.facts.items() if key in source_line_ids
        }
        quarantine = self.quarantine & source_line_ids
        counts = Counter(rows_read=len(staged))
        for line, source_modified in staged:
            key = line["line_id"]
            if not _is_valid_line(line):
                counts["rows_rejected"] += 1
                quarantine.add(key)
                facts.pop(key, None)
                continue
            quarantine.discard(key)
            resolved = _resolve_dimension_keys(line, versions, offers)
            existing = facts.get(key)
            if (
                existing is None
                or existing["line"] != line
                or existing["source_modified"] != source_modified
            ):
                counts["rows_updated" if existing else "rows_inserted"] += 1
                fact_row = (
                    existing
                    if existing and existing["line"] == line
                    else line | resolved | {"line": line}
                )
                facts[key] = fact_row | {
                    "source_modified": source_modified,
                    "load_batch_id": batch_id,
                }
        if fail:
            raise _LoadAborted("INJECTED")

        counts["rows_deleted"] = len(self.facts.keys() - facts.keys())
        counts["dimension_versions"] = sum(
            history[-1]["batch"] == batch_id
            for histories in versions.values()
            for history in histories.values()
        )
        self.versions, self.facts, self.quarantine, self.watermark = (
            versions,
            facts,
            quarantine,
            load_time,
        )
        self.staged = {line["line_id"] for line, _ in staged}
        return dict(counts)


def _stage_line(line: dict, headers: dict, costs: dict) -> tuple[dict, datetime]:
    header = headers[line["order_id"]]
    order_date = header["order_date"]
    effective_costs = [
        cost["standard_cost"]
        for cost in costs[line["product_id"]]
        if cost["start_date"] <= order_date
        and (cost["end_date"] is None or cost["end_date"].date() >= order_date.date())
    ]
    if len(effective_costs) > 1:
        raise _LoadAborted("COST_OVERLAP")
    staged = {
        name: value
        for name, value in (header | line).items()
        if name not in ("seen_at", "modified_date")
    }
    staged |= {
        "salesperson_id": header["salesperson_id"] or -1,
        "territory_id": header["territory_id"] or -1,
        "date_key": int(f"{order_date:%Y%m%d}"),
        "net_sales": line["line_total"],
        "estimated_cost": (
            effective_costs[0] * line["order_qty"]
            if effective_costs and line["order_qty"]
            else None
        ),
    }
    return staged, max(header["modified_date"], line["modified_date"])


def _is_valid_line(line: dict) -> bool:
    quantity = line["order_qty"]
    price = line["unit_price"]
    discount = line["discount"]
    if (
        quantity is None
        or price is None
        or quantity <= 0
        or price < 0
        or not 0 <= discount <= 1
    ):
        return False
    total_reconciles = abs(
        quantity * price * (1 - discount) - line["line_total"]
    ) <= Decimal("0.01")
    return (
        total_reconciles
        and line["order_date"] >= MIN_VALID_DATE
        and 1 <= line["status"] <= 6
    )


def _resolve_dimension_keys(line: dict, versions: dict, offers: dict) -> dict:
    if line["offer_id"] not in offers or any(
        line[f"{name}_id"] not in versions[name] for name in DIMENSIONS
    ):
        raise _LoadAborted("UNRESOLVED_KEY")
    resolved = {"offer_description": offers[line["offer_id"]]["description"]}
    for name in DIMENSIONS:
        *_, version = (
            v
            for v in versions[name][line[f"{name}_id"]]
            if v["valid_from"] <= line["order_date"]
        )
        resolved |= version["attributes"] | {
            f"{name}_valid_from": version["valid_from"]
        }
    return resolved
