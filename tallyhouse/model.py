"""Schemas for the five inventory document types and the inventory service's pagination settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Inventory service pagination: documents per full page, offset of the first document,
# and the values of the `archived` request parameter in fetch order.
PAGE_SIZE = 200
FIRST_PAGE_START = 1
ARCHIVE_STATES = ("no", "yes")

ACCOUNT = "account_id"
PAGINATION_KEY = (ACCOUNT, "entity", "archived")
REQUEST_KEY = (*PAGINATION_KEY, "start")
FETCH_ORDER = ("fetched_at", "page_id")
UPDATE_ORDER = ("fetched_at", "update_id")

INTEGER = LongType()
TEXT = StringType()
FLAG = BooleanType()
NUMBER = DecimalType(18, 6)
ANY_JSON = VariantType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct type whose fields are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Entity:
    """A document type and the table it is flattened into.

    The stored table also includes the `details` columns, which only some metrics and reports need.
    """

    name: str
    document: StructType
    lines: str | None
    table: str
    columns: tuple[str, ...]
    details: tuple[str, ...] = ("archived",)


_LINE_ITEM = nullable_struct(id=INTEGER, name=TEXT)
_UNIT_LINES = ArrayType(nullable_struct(item=_LINE_ITEM, quantity=NUMBER))
_ORDER_LINES = ArrayType(
    nullable_struct(item=_LINE_ITEM, quantity=NUMBER, shipped=NUMBER, unitprice=NUMBER)
)

BUILD = Entity(
    name="build",
    document=nullable_struct(id=INTEGER, date=TEXT, outputs=_UNIT_LINES),
    lines="outputs",
    table="builds",
    columns=("date", "id", "name", "quantity"),
    details=("document_id", "archived"),
)
ITEM = Entity(
    name="item",
    document=nullable_struct(id=INTEGER, name=TEXT, category=ANY_JSON),
    lines=None,
    table="items",
    columns=("id", "name", "category"),
)
SALES_ORDER = Entity(
    name="salesorder",
    document=nullable_struct(
        id=INTEGER, date=TEXT, department=ANY_JSON, closed=FLAG, lines=_ORDER_LINES
    ),
    lines="lines",
    table="sales",
    columns=("date", "id", "name", "quantity", "amount", "department", "closed"),
    details=("document_id", "archived", "shipped", "unitprice"),
)
SHIPMENT = Entity(
    name="shipment",
    document=nullable_struct(id=INTEGER, date=TEXT, lines=_UNIT_LINES),
    lines="lines",
    table="shipments",
    columns=("date", "id", "name", "quantity"),
    details=("document_id", "archived"),
)
WORK_ORDER = Entity(
    name="workorder",
    document=nullable_struct(id=INTEGER, date=TEXT, closed=FLAG),
    lines=None,
    table="work_orders",
    columns=("date", "id", "is_open"),
)

# Listed in the order they are fetched for each account.
ENTITIES = (BUILD, ITEM, SALES_ORDER, SHIPMENT, WORK_ORDER)
LINE_ENTITIES = (BUILD, SALES_ORDER, SHIPMENT)
DATED_ENTITIES = (*LINE_ENTITIES, WORK_ORDER)


def account_key(df: DataFrame) -> list[str]:
    """Return the account key columns, or an empty list for single-account tables.

    Ids are not unique across accounts, so joins and aggregations include this key when present.
    """
    return [ACCOUNT] if ACCOUNT in df.columns else []
