"""Column catalog of the order-line feed and of the seven-table model, held as plain data.

The feed is the wide export of the shop system: one row per order line, every field text except
``source_seq``, its position in the export. The model splits it into seven keyed tables linked by six
cascading references. Everything else in the package is driven by these specs, so a new column or
rule is added here once.
"""

from __future__ import annotations

from dataclasses import dataclass

# Declared kinds of feed fields. Each kind maps to one conversion rule in ``functions.convert``.
TEXT = "text"
INT = "int"
BIGINT = "bigint"
MONEY = "money"          # decimal(10,2)
RATE = "rate"            # decimal(5,2)
COORD = "coord"          # decimal(10,6)
FLAG = "flag"            # '1' true, '0' false
DATE = "date"
SEQ = "seq"              # already a whole number in the source

SPARK_TYPES = {
    TEXT: "string",
    INT: "int",
    BIGINT: "bigint",
    MONEY: "decimal(10,2)",
    RATE: "decimal(5,2)",
    COORD: "decimal(10,6)",
    FLAG: "boolean",
    DATE: "date",
    SEQ: "bigint",
}

# Longest text a model column holds (VARCHAR(255) in the declared schema).
MAX_TEXT_LENGTH = 255

# The feed's columns in export order, with their declared kinds.
FEED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("source_seq", SEQ),
    ("transaction_type", TEXT),
    ("real_shipping_days", INT),
    ("scheduled_shipment_days", INT),
    ("benefit_per_order", MONEY),
    ("sales", MONEY),
    ("delivery_status", TEXT),
    ("late_delivery_risk", FLAG),
    ("category_id", TEXT),
    ("category_name", TEXT),
    ("customer_city", TEXT),
    ("customer_country", TEXT),
    ("customer_email", TEXT),
    ("first_name", TEXT),
    ("customer_id", TEXT),
    ("last_name", TEXT),
    ("customer_password", TEXT),
    ("customer_segment", TEXT),
    ("customer_state", TEXT),
    ("customer_street", TEXT),
    ("customer_zip_code", TEXT),
    ("department_id", BIGINT),
    ("department_name", TEXT),
    ("latitude", COORD),
    ("longitude", COORD),
    ("market_location", TEXT),
    ("order_city", TEXT),
    ("order_country", TEXT),
    ("order_customer_id", TEXT),
    ("order_date", DATE),
    ("order_id", TEXT),
    ("order_item_cardprod_id", TEXT),
    ("order_item_discount", MONEY),
    ("order_item_discount_rate", RATE),
    ("order_item_id", TEXT),
    ("order_item_product_price", MONEY),
    ("order_item_profit_ratio", RATE),
    ("order_item_quantity", INT),
    ("gross_sales", MONEY),
    ("order_item_total", MONEY),
    ("order_profit_per_order", MONEY),
    ("order_region", TEXT),
    ("order_state", TEXT),
    ("order_status", TEXT),
    ("product_card_id", TEXT),
    ("product_category_id", TEXT),
    ("product_desc", TEXT),
    ("product_image", TEXT),
    ("product_name", TEXT),
    ("product_price", MONEY),
    ("product_status", TEXT),
    ("shipping_date", DATE),
    ("shipping_mode", TEXT),
)

FEED_NAMES: tuple[str, ...] = tuple(name for name, _ in FEED_COLUMNS)
FEED_KINDS: dict[str, str] = dict(FEED_COLUMNS)

# Timestamp layouts found in exports, tried in this order; the whole text must match one.
DATE_FORMATS: tuple[str, ...] = (
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
)


@dataclass(frozen=True)
class TableSpec:
    """One model table: its name, key, columns in schema order and required columns.

    ``sources`` maps a column to the feed field it is projected from when the names differ.
    """

    name: str
    key: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    sources: tuple[tuple[str, str], ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.columns)

    def spark_type(self, column: str) -> str:
        return SPARK_TYPES[dict(self.columns)[column]]

    def source_of(self, column: str) -> str:
        return dict(self.sources).get(column, column)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {SPARK_TYPES[k]}" for n, k in self.columns)


ORDERS = TableSpec(
    "order_header", "order_id",
    (("order_id", TEXT), ("order_customer_id", TEXT), ("order_date", DATE), ("order_status", TEXT),
     ("order_profit_per_order", MONEY), ("market_location", TEXT), ("order_city", TEXT),
     ("order_state", TEXT), ("order_country", TEXT), ("order_region", TEXT), ("shipping_date", DATE),
     ("department_id", BIGINT)),
)
ORDER_ITEM = TableSpec(
    "order_item", "order_item_id",
    (("order_item_id", TEXT), ("order_id", TEXT), ("product_card_id", TEXT),
     ("order_item_cardprod_id", TEXT), ("order_item_discount", MONEY), ("order_item_discount_rate", RATE),
     ("order_item_product_price", MONEY), ("order_item_profit_ratio", RATE), ("order_item_quantity", INT),
     ("order_item_total", MONEY), ("sales", MONEY), ("order_profit_per_order", MONEY)),
    required=("order_id",),
)
ORDERS_PROCESSING = TableSpec(
    "orders_processing", "order_id",
    (("order_id", TEXT), ("transaction_type", TEXT), ("real_shipping_days", INT),
     ("scheduled_shipment_days", INT), ("benefit_per_order", MONEY), ("shipping_mode", TEXT),
     ("delivery_status", TEXT), ("order_status", TEXT), ("late_delivery_risk", FLAG)),
)
CUSTOMER = TableSpec(
    "customer_profile", "customer_id",
    (("customer_id", TEXT), ("first_name", TEXT), ("last_name", TEXT), ("customer_city", TEXT),
     ("customer_country", TEXT), ("customer_state", TEXT), ("customer_street", TEXT),
     ("customer_zip_code", TEXT), ("latitude", COORD), ("longitude", COORD), ("customer_segment", TEXT),
     ("customer_email", TEXT), ("customer_password", TEXT)),
    required=("customer_street",),
)
PRODUCT = TableSpec(
    "product", "product_card_id",
    (("product_card_id", TEXT), ("category_id", TEXT), ("product_name", TEXT), ("product_desc", TEXT),
     ("product_image", TEXT), ("product_price", MONEY), ("product_status", TEXT)),
    required=("category_id", "product_status"),
    sources=(("category_id", "product_category_id"),),
)
CATEGORY = TableSpec("category", "category_id", (("category_id", TEXT), ("category_name", TEXT)))
DEPARTMENT = TableSpec("department", "department_id", (("department_id", BIGINT), ("department_name", TEXT)))

# Model tables in publishing order, parents before children.
MODEL_TABLES: tuple[TableSpec, ...] = (
    CATEGORY, DEPARTMENT, CUSTOMER, PRODUCT, ORDERS, ORDER_ITEM, ORDERS_PROCESSING,
)
TABLES_BY_NAME: dict[str, TableSpec] = {t.name: t for t in MODEL_TABLES}

# Short names of the seven feed splits, mapped to the model tables they feed.
SPLIT_TABLES: dict[str, TableSpec] = {
    "orders": ORDERS,
    "order_item": ORDER_ITEM,
    "customer": CUSTOMER,
    "product": PRODUCT,
    "category": CATEGORY,
    "department": DEPARTMENT,
    "orders_processing": ORDERS_PROCESSING,
}


@dataclass(frozen=True)
class ForeignKey:
    """A cascading reference from ``child.column`` to ``parent.key``."""

    name: str
    child: str
    column: str
    parent: str


# The six cascading references of the model.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("customer_fk", "order_header", "order_customer_id", "customer_profile"),
    ForeignKey("order_item_fk", "order_item", "order_id", "order_header"),
    ForeignKey("orders_processing_fk", "orders_processing", "order_id", "order_header"),
    ForeignKey("product_fk", "product", "category_id", "category"),
    ForeignKey("department_fk", "order_header", "department_id", "department"),
    ForeignKey("product_card_fk", "order_item", "product_card_id", "product"),
)

# Not-null rules: every primary key, then the declared required columns.
NOT_NULL_RULES: tuple[tuple[str, str], ...] = tuple(
    [(t.name, t.key) for t in (ORDERS, ORDER_ITEM, ORDERS_PROCESSING, CUSTOMER, PRODUCT, CATEGORY, DEPARTMENT)]
    + [("customer_profile", "customer_street"), ("product", "category_id"), ("product", "product_status"),
       ("order_item", "order_id")]
)

# Delivery statuses the reports test for, compared exactly.
LATE_DELIVERY = "Late delivery"
ON_TIME = "Shipping on time"
CANCELED = "Shipping canceled"
COMPLETE = "COMPLETE"
TESTED_STATUSES = (LATE_DELIVERY, ON_TIME, CANCELED, COMPLETE)

# Columns that hold names people type or systems print, whose spelling may vary.
NAME_COLUMNS = (
    "market_location", "order_city", "order_state", "order_country", "order_region", "customer_city", "customer_state",
    "customer_country", "customer_segment", "category_name", "department_name", "product_name", "shipping_mode",
    "delivery_status", "order_status", "transaction_type",
)
