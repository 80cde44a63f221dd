"""Data model of the sales star: raw message fields, typed view, table specs.

A single description drives projection, casting, DDL and constraint checks, so
the star's shape is stated once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# The 50 cells of a sales CSV export, in export order.
CSV_FIELDS: tuple[str, ...] = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

# The feeder adds the running record number to every message.
SALE_ID_FIELD = "global_sale_id"

# The 51 string fields a message declares: the CSV cells plus the sale number.
MESSAGE_FIELDS: tuple[str, ...] = CSV_FIELDS + (SALE_ID_FIELD,)

MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in MESSAGE_FIELDS])

# Layout of a topic record, as a Kafka source or an offline topic folder yields it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("topic_partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

# Layout of a record of a topic with several partitions, which has no arrival order of its own.
PARTITION_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.LongType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

# The message field in which a producer numbers what it sends, across partitions and runs.
PRODUCER_SEQ_FIELD = "producer_seq"

# Conversions of the typed view: raw field -> (typed column, kind, type).
INT_FIELDS: dict[str, str] = {
    "global_sale_id": "sale_id",
    "sale_customer_id": "customer_id",
    "sale_seller_id": "seller_id",
    "sale_product_id": "product_id",
    "customer_age": "customer_age",
    "product_quantity": "product_quantity",
    "product_reviews": "product_reviews",
    "sale_quantity": "sale_quantity",
}
DECIMAL_FIELDS: dict[str, tuple[int, int]] = {
    "product_price": (10, 2),
    "product_weight": (10, 2),
    "product_rating": (3, 1),
    "sale_total_price": (12, 2),
}
DATE_FIELDS: tuple[str, ...] = ("sale_date", "product_release_date", "product_expiry_date")

# Fields the typed view leaves out: never used by any star table.
DROPPED_FIELDS: tuple[str, ...] = ("id", "pet_category")

# Typed columns that lead the view, in order, before the pass-through fields.
LEADING_TYPED = ("sale_id", "customer_id", "seller_id", "product_id")


def typed_column_name(field: str) -> str:
    return INT_FIELDS.get(field, field)


def typed_columns() -> list[str]:
    """The 49 typed-view columns in output order (without ``seq``)."""
    renamed_ids = {"global_sale_id", "sale_customer_id", "sale_seller_id", "sale_product_id"}
    rest = [
        typed_column_name(f)
        for f in MESSAGE_FIELDS
        if f not in renamed_ids and f not in DROPPED_FIELDS
    ]
    return list(LEADING_TYPED) + rest


def spark_type(name: str) -> T.DataType:
    """The Spark type of a column type name used in the table specs."""
    if name == "int":
        return T.IntegerType()
    if name == "string":
        return T.StringType()
    if name == "date":
        return T.DateType()
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    raise ValueError(f"unknown column type {name!r}")


@dataclass(frozen=True)
class Column:
    """One column of a star table: its name, the typed-view column that feeds it,
    its SQL type and, for text, the number of characters the target allows."""

    name: str
    source: str
    data_type: str
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.data_type)


@dataclass(frozen=True)
class TableSpec:
    name: str
    keys: tuple[str, ...]
    columns: tuple[Column, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, c.name not in self.keys) for c in self.columns]
        )

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _text(name: str, source: str, width: int | None) -> Column:
    return Column(name, source, "string", width)


# The six target tables, columns in DDL order, with the text widths of the target.
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    ("customer_id",),
    (
        Column("customer_id", "customer_id", "int"),
        _text("first_name", "customer_first_name", 100),
        _text("last_name", "customer_last_name", 100),
        Column("age", "customer_age", "int"),
        _text("email", "customer_email", 200),
        _text("country", "customer_country", 100),
        _text("postal_code", "customer_postal_code", 50),
        _text("pet_type", "customer_pet_type", 50),
        _text("pet_name", "customer_pet_name", 100),
        _text("pet_breed", "customer_pet_breed", 100),
    ),
)

DIM_SELLER = TableSpec(
    "dim_seller",
    ("seller_id",),
    (
        Column("seller_id", "seller_id", "int"),
        _text("first_name", "seller_first_name", 100),
        _text("last_name", "seller_last_name", 100),
        _text("email", "seller_email", 200),
        _text("country", "seller_country", 100),
        _text("postal_code", "seller_postal_code", 50),
    ),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    ("product_id",),
    (
        Column("product_id", "product_id", "int"),
        _text("name", "product_name", 200),
        _text("category", "product_category", 100),
        Column("price", "product_price", "decimal(10,2)"),
        Column("quantity", "product_quantity", "int"),
        Column("weight", "product_weight", "decimal(10,2)"),
        _text("color", "product_color", 50),
        _text("size", "product_size", 50),
        _text("brand", "product_brand", 100),
        _text("material", "product_material", 100),
        _text("description", "product_description", None),
        Column("rating", "product_rating", "decimal(3,1)"),
        Column("reviews", "product_reviews", "int"),
        Column("release_date", "product_release_date", "date"),
        Column("expiry_date", "product_expiry_date", "date"),
        _text("supplier_name", "supplier_name", 200),
        _text("supplier_city", "supplier_city", 100),
    ),
)

DIM_STORE = TableSpec(
    "dim_store",
    ("store_name", "store_city"),
    (
        _text("store_name", "store_name", 200),
        _text("store_city", "store_city", 100),
        _text("store_location", "store_location", 200),
        _text("store_state", "store_state", 100),
        _text("store_country", "store_country", 100),
        _text("store_phone", "store_phone", 50),
        _text("store_email", "store_email", 200),
    ),
)

DIM_SUPPLIER = TableSpec(
    "dim_supplier",
    ("supplier_name", "supplier_city"),
    (
        _text("supplier_name", "supplier_name", 200),
        _text("supplier_city", "supplier_city", 100),
        _text("supplier_contact", "supplier_contact", 200),
        _text("supplier_email", "supplier_email", 200),
        _text("supplier_phone", "supplier_phone", 50),
        _text("supplier_address", "supplier_address", 300),
        _text("supplier_country", "supplier_country", 100),
    ),
)

FACT_SALES = TableSpec(
    "fact_sales",
    ("sale_id",),
    (
        Column("sale_id", "sale_id", "int"),
        Column("customer_id", "customer_id", "int"),
        Column("seller_id", "seller_id", "int"),
        Column("product_id", "product_id", "int"),
        _text("store_name", "store_name", 200),
        _text("store_city", "store_city", 100),
        Column("sale_date", "sale_date", "date"),
        Column("sale_quantity", "sale_quantity", "int"),
        Column("sale_total_price", "sale_total_price", "decimal(12,2)"),
    ),
)

# Dimensions first: the fact is written last so readers rarely see a sale
# before the rows it refers to.
DIMENSIONS: tuple[TableSpec, ...] = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER)
STAR: tuple[TableSpec, ...] = DIMENSIONS + (FACT_SALES,)
STAR_BY_NAME: dict[str, TableSpec] = {t.name: t for t in STAR}


def field_width(field: str) -> int | None:
    """The narrowest text width among the star columns a raw field feeds."""
    source = typed_column_name(field)
    widths = [
        c.max_length
        for t in STAR
        for c in t.columns
        if c.source == source and c.max_length is not None
    ]
    return min(widths) if widths else None
