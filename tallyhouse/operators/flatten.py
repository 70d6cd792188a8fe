"""Nested documents to flat tables.

Spark reads every field of a list that is exploded whole. These operators therefore explode one
field and look up the others by position, which lets the Parquet scan skip all that a query ignores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import open_amount, open_flag
from tallyhouse.functions.dates import day_key
from tallyhouse.functions.objects import category_name, department_name
from tallyhouse.model import (
    ACCOUNT,
    BUILD,
    ITEM,
    SALES_ORDER,
    SHIPMENT,
    WORK_ORDER,
    Entity,
    account_key,
)

_LINE_FIELDS = {
    "id": "item.id",
    "name": "item.name",
    "quantity": "quantity",
    "shipped": "shipped",
    "unitprice": "unitprice",
}
_HEADER_RULES: dict[str, tuple[Callable[[str], Column], str]] = {
    "date": (day_key, "date"),
    "department": (department_name, "department"),
    "category": (category_name, "category"),
    "is_open": (open_flag, "closed"),
    "document_id": (F.col, "id"),
}
_LINE_RULES: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "amount": (open_amount, ("quantity", "shipped", "unitprice", "closed")),
    "ordered_amount": (
        lambda quantity, price: quantity * price,
        ("quantity", "unitprice"),
    ),
}


def flatten(
    documents: DataFrame, entity: Entity, *columns: str, outer: bool = False
) -> DataFrame:
    """One row per line, null lines included, or per document for entities without lines.

    `columns` defaults to the entity's flat table. It may also name `document_id`, any other
    column of `documents`, and for sales orders `shipped`, `unitprice` and `ordered_amount`.
    The account, if there is one, is always kept. Repeated rows are legitimate and stay.
    A document without lines gives no row, or one with a null line if `outer`.
    """
    names = list(dict.fromkeys([*account_key(documents), *(columns or entity.columns)]))
    if entity.lines is None:
        return documents.select(*map(_header_column, names))

    inputs = [part for name in names for part in _get_input_columns(name)]
    lines = _unnest(documents, entity.lines, list(dict.fromkeys(inputs)), outer)
    return lines.select(*map(_line_column, names))


def flatten_for_storage(documents: DataFrame, entity: Entity, *more: str) -> DataFrame:
    """The entity's flat table with its details, from which every metric and report can work."""
    return flatten(documents, entity, *entity.columns, *entity.details, *more)


def flatten_builds(documents: DataFrame) -> DataFrame:
    """One row per build output, with the build's day."""
    return flatten(documents, BUILD)


def flatten_items(documents: DataFrame) -> DataFrame:
    """The item catalog, with a default for missing categories."""
    return flatten(documents, ITEM)


def flatten_sales(documents: DataFrame) -> DataFrame:
    """One row per order line. `amount` is the value still to ship, not revenue."""
    return flatten(documents, SALES_ORDER)


def flatten_shipments(documents: DataFrame) -> DataFrame:
    """One row per shipment line, with the shipment's day."""
    return flatten(documents, SHIPMENT)


def flatten_work_orders(documents: DataFrame) -> DataFrame:
    """One row per work order, with a flag that is 1 while it is open."""
    return flatten(documents, WORK_ORDER)


@dataclass(frozen=True)
class FlatTables:
    """The five flat tables, whether stored or flattened from documents on demand.

    `load` gives an entity's documents if `nested`, and otherwise its flat table.
    """

    load: Callable[[Entity], DataFrame]
    nested: bool = False
    many_accounts: bool = False

    def read(self, entity: Entity, *columns: str) -> DataFrame:
        """The chosen columns, by default the entity's usual ones, after the account if any."""
        rows = self.load(entity)
        if self.nested:
            return flatten(rows, entity, *columns)
        names = [*account_key(rows), *(columns or entity.columns)]
        return rows.select(
            [name if name in rows.columns else _line_column(name) for name in names]
        )

    def dated(self, entity: Entity, *columns: str) -> DataFrame:
        """`date` and the chosen columns, for the rows that have a valid day."""
        return self.read(entity, "date", *columns).filter(F.col("date").isNotNull())

    def of_account(self, account_id: int) -> FlatTables:
        """One account's part of the tables, as those of a single company."""
        own = F.col(ACCOUNT) == account_id
        return FlatTables(
            lambda entity: self.load(entity).filter(own).drop(ACCOUNT), self.nested
        )


def single_company(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Makes a report refuse the tables of many accounts, whose ids it would mix up."""

    @wraps(report)
    def checked(tables: FlatTables, *args: Any, **kwargs: Any) -> DataFrame:
        if tables.many_accounts:
            raise ValueError(
                f"{report.__name__} covers one company; pass tables.of_account(id)"
            )
        return report(tables, *args, **kwargs)

    return checked


def _unnest(
    documents: DataFrame, lines: str, names: Sequence[str], outer: bool
) -> DataFrame:
    header = [name for name in names if name not in _LINE_FIELDS]
    fields = [name for name in names if name in _LINE_FIELDS] or ["quantity"]
    lists = [F.col(f"{lines}.{_LINE_FIELDS[name]}").alias(name) for name in fields]
    per_document = documents.select(*map(_header_column, header), *lists)
    if "date" in header:
        # Behind a generator, a filter on the day uses the parsed value instead of parsing again.
        per_document = per_document.withColumn("date", F.explode(F.array("date")))
    leading = "quantity" if "quantity" in fields else fields[0]
    posexplode = F.posexplode_outer if outer else F.posexplode
    per_line = per_document.select("*", posexplode(leading).alias("_line", "_leading"))
    values = {name: F.get(name, "_line") for name in fields} | {
        leading: F.col("_leading")
    }
    return per_line.select(
        *header, *[value.alias(name) for name, value in values.items()]
    )


def _get_input_columns(name: str) -> tuple[str, ...]:
    return _LINE_RULES[name][1] if name in _LINE_RULES else (name,)


def _header_column(name: str) -> Column:
    rule, source = _HEADER_RULES.get(name, (F.col, name))
    return rule(source).alias(name)


def _line_column(name: str) -> Column:
    if name not in _LINE_RULES:
        return F.col(name)
    rule, inputs = _LINE_RULES[name]
    return rule(*map(F.col, inputs)).alias(name)
