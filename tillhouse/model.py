"""Warehouse table and feed definitions: columns, types, NOT NULL constraints, defaults and foreign keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field

AMOUNT_TYPE = "decimal(10,2)"
FRACTION_TYPE = "decimal(5,2)"

# Business codes. The string "None" is a valid promotion type, not a missing value.
SEGMENTS = ("Consumer", "SMB", "Enterprise")
CHANNELS = ONLINE, RETAIL = ("Online", "Retail")
PROMO_TYPES = ("Loyalty", "Discount", "Bundle", "BOGO", "None")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the key; `required` lists the other non-nullable columns."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    defaults: Mapping[str, int] = field(default_factory=dict)
    references: tuple["Table", ...] = ()
    identity: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select exactly the declared columns, cast to their declared types."""
        return [
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in self.columns.items()
        ]


_CUSTOMER_COLUMNS = {
    "customer_id": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "segment": "string",
    "signup_date": "date",
}
_PRODUCT_COLUMNS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "subcategory": "string",
    "unit_price": AMOUNT_TYPE,
    "active": "boolean",
}
_CHANGE_TIME_COLUMNS = {"effective_date": "date", "recorded_at": "timestamp_ntz"}

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "month_name": "string",
        "quarter": "int",
    },
    required=("full_date", "year", "month", "day"),
)
DIM_CUSTOMER = Table(
    "dim_customer", {"customer_key": "bigint", **_CUSTOMER_COLUMNS}, identity=True
)
DIM_PRODUCT = Table(
    "dim_product", {"product_key": "bigint", **_PRODUCT_COLUMNS}, identity=True
)
DIM_STORE = Table(
    "dim_store",
    {
        "store_key": "bigint",
        "store_id": "string",
        "store_name": "string",
        "region": "string",
        "city": "string",
        "channel": "string",
    },
    identity=True,
)
DIM_PROMOTION = Table(
    "dim_promotion",
    {
        "promo_key": "bigint",
        "promo_id": "string",
        "promo_type": "string",
        "discount_pct": FRACTION_TYPE,
        "start_date": "date",
        "end_date": "date",
    },
    identity=True,
)
FACT_SALES = Table(
    "fact_sales",
    {
        "sales_id": "bigint",
        "date_key": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "store_key": "bigint",
        "promo_key": "bigint",
        "order_id": "string",
        "qty": AMOUNT_TYPE,
        "unit_price": AMOUNT_TYPE,
        "discount_pct": FRACTION_TYPE,
    },
    required=("date_key", "product_key", "store_key", "qty", "unit_price"),
    defaults={"discount_pct": 0},
    references=(DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_PROMOTION),
    identity=True,
)
FACT_WEB_TRAFFIC = Table(
    "fact_web_traffic",
    {
        "traffic_id": "bigint",
        "date_key": "bigint",
        "store_key": "bigint",
        "product_key": "bigint",
        "sessions": "bigint",
        "page_views": "bigint",
        "add_to_carts": "bigint",
        "checkouts": "bigint",
        "orders": "bigint",
    },
    required=("date_key", "store_key"),
    references=(DIM_DATE, DIM_STORE, DIM_PRODUCT),
    identity=True,
)

# Feeds use at-least-once delivery: rows with the same key are duplicates.
SALES_FEED = Table(
    "sales_feed",
    {"message_id": "bigint", "sent_at": "timestamp_ntz", "line": "string"},
    required=("sent_at",),
)
CUSTOMER_CHANGES = Table(
    "customer_changes",
    {"change_id": "bigint", **_CUSTOMER_COLUMNS, **_CHANGE_TIME_COLUMNS},
    required=("recorded_at",),
)
PRODUCT_CHANGES = Table(
    "product_changes",
    {"change_id": "bigint", **_PRODUCT_COLUMNS, **_CHANGE_TIME_COLUMNS},
    required=("recorded_at",),
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_PROMOTION)
FACTS = (FACT_SALES, FACT_WEB_TRAFFIC)
STAR_TABLES = DIMENSIONS + FACTS
FEEDS = (SALES_FEED, CUSTOMER_CHANGES, PRODUCT_CHANGES)
CHANGE_LOGS = {DIM_CUSTOMER: CUSTOMER_CHANGES, DIM_PRODUCT: PRODUCT_CHANGES}

TRAFFIC_COUNTERS = ("sessions", "page_views", "add_to_carts", "checkouts", "orders")
