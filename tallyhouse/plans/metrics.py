"""Individual daily metrics. `tallyhouse.plans.feed` computes the published ones together.

Each result has `date`, the breakdown column if any, and a rounded `value`. The "open" and
"sales amount" metrics show the current backlog by document date. They are neither revenue nor
a historical balance, and every run recomputes all days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import BUILD, ITEM, SALES_ORDER, SHIPMENT, WORK_ORDER, Entity
from tallyhouse.operators.aggregate import (
    OPEN_SCALE,
    daily_flag_count,
    daily_sum,
    daily_sum_by,
    daily_sum_unless,
    filter_closed,
    round_sums,
)
from tallyhouse.operators.catalog import (
    join_category,
    join_listed_items,
    semi_join_listed_items,
    weight_by_copies,
)
from tallyhouse.operators.flatten import FlatTables

# Default categories for item-level breakdowns.
LISTED_CATEGORIES = ("ASSEMBLY", "PODS")


def open_sales_amount(tables: FlatTables) -> DataFrame:
    """Return the unshipped amount per order date."""
    sales = tables.read(SALES_ORDER, "date", "amount", "closed")
    return round_sums(daily_sum_unless(sales, "amount", F.col("closed")), OPEN_SCALE)


def open_work_orders(tables: FlatTables) -> DataFrame:
    """Count open work orders per work order date."""
    return daily_flag_count(tables.read(WORK_ORDER, "date", "is_open"), "is_open")


def closed_sales_amount(
    tables: FlatTables, measure: str = "ordered_amount"
) -> DataFrame:
    """Return the daily ordered amount of closed orders; their unshipped `amount` is always 0."""
    sales = tables.read(SALES_ORDER, "date", measure, "closed")
    return round_sums(daily_sum(filter_closed(sales), measure))


def sales_amount_by_department(tables: FlatTables) -> DataFrame:
    """Return the unshipped amount per order date and department."""
    return _by_department(tables, "amount")


def sales_amount_by_item(
    tables: FlatTables, categories: Sequence[str] = LISTED_CATEGORIES
) -> DataFrame:
    """Return the unshipped amount per order date and item name, for items in `categories`."""
    return _by_item(tables, "amount", categories)


def units_built(tables: FlatTables) -> DataFrame:
    """Return units built per day."""
    return _units(tables, BUILD)


def units_built_by_category(tables: FlatTables) -> DataFrame:
    """Return units built per day and item category."""
    return _units_by_category(tables, BUILD)


def units_shipped(tables: FlatTables) -> DataFrame:
    """Return units shipped per day."""
    return _units(tables, SHIPMENT)


def units_shipped_by_category(tables: FlatTables) -> DataFrame:
    """Return units shipped per day and item category."""
    return _units_by_category(tables, SHIPMENT)


def units_sold(tables: FlatTables) -> DataFrame:
    """Return units ordered per day, across open and closed orders."""
    return _units(tables, SALES_ORDER)


def units_sold_by_category(tables: FlatTables) -> DataFrame:
    """Return units ordered per day and item category."""
    return _units_by_category(tables, SALES_ORDER)


def units_sold_by_department(tables: FlatTables) -> DataFrame:
    """Return units ordered per day and department."""
    return _by_department(tables, "quantity")


def units_sold_by_item(
    tables: FlatTables, categories: Sequence[str] = LISTED_CATEGORIES
) -> DataFrame:
    """Return units ordered per day and item name, for items in `categories`."""
    return _by_item(tables, "quantity", categories)


DAILY_METRICS = {
    metric.__name__: metric
    for metric in (
        open_sales_amount,
        open_work_orders,
        closed_sales_amount,
        sales_amount_by_department,
        sales_amount_by_item,
        units_built,
        units_built_by_category,
        units_shipped,
        units_shipped_by_category,
        units_sold,
        units_sold_by_category,
        units_sold_by_department,
        units_sold_by_item,
    )
}


def daily_metric(
    tables: FlatTables, name: str, account_id: int | None = None
) -> DataFrame:
    """Compute the named metric from `DAILY_METRICS` for one account, or all accounts by default."""
    return DAILY_METRICS[name](
        tables if account_id is None else tables.of_account(account_id)
    )


def category_units(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return unrounded units per day and category.

    Lines are pre-aggregated to one row per day and item so best sellers do not skew the join.
    """
    item_totals = daily_sum_by(lines, "quantity", "id")
    return daily_sum_by(
        join_category(item_totals, items), weight_by_copies("value"), "category"
    )


def _units(tables: FlatTables, entity: Entity) -> DataFrame:
    return round_sums(daily_sum(tables.read(entity, "date", "quantity"), "quantity"))


def _units_by_category(tables: FlatTables, entity: Entity) -> DataFrame:
    return round_sums(
        category_units(tables.read(entity, "date", "id", "quantity"), tables.read(ITEM))
    )


def _by_department(tables: FlatTables, measure: str) -> DataFrame:
    sales = tables.read(SALES_ORDER, "date", "department", measure)
    return round_sums(daily_sum_by(sales, measure, "department"))


def _by_item(tables: FlatTables, measure: str, categories: Sequence[str]) -> DataFrame:
    """Sum `measure` by day and the item name on the order line.

    Items that share a name are combined, and a renamed item is split across its names.
    """
    items = tables.read(ITEM)
    lines = tables.read(SALES_ORDER, "date", "id", "name", measure)
    sales = semi_join_listed_items(lines, items, categories)
    item_totals = daily_sum_by(
        sales.withColumnRenamed("name", "item"), measure, "id", "item"
    )
    listed_totals = join_listed_items(item_totals, items, categories)
    return round_sums(daily_sum_by(listed_totals, weight_by_copies("value"), "item"))
