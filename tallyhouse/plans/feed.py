"""Combine all published metric series into a single feed.

Each table is aggregated in two branches: one for totals and departments, which must not depend on
the catalog, and one per item, which joins it. Each branch scans only the columns it needs and
computes all its series at once, which is faster than one wide scan with grouping sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import round_metric
from tallyhouse.model import BUILD, ITEM, SALES_ORDER, SHIPMENT, account_key
from tallyhouse.operators.aggregate import (
    METRIC_KEY,
    OPEN_SCALE,
    USUAL_SCALE,
    to_metric_rows,
)
from tallyhouse.operators.catalog import in_categories, join_category, weight_by_copies
from tallyhouse.operators.flatten import FlatTables
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import metrics
from tallyhouse.plans.metrics import LISTED_CATEGORIES
from tallyhouse.storage.tables import Table

# The dashboard's charts depend on these metric and dimension names.
OPEN_AMOUNT = "Open_Sales_Orders_Amount"
OPEN_WORK_ORDERS = "Open_Work_Orders"
SALES_AMOUNT = "Sales_Orders_Amount"
UNITS = {BUILD: "Units_Built", SHIPMENT: "Units_Shipped", SALES_ORDER: "Units_Sold"}
CATEGORY = "Category"
DEPARTMENT = "Department"
ITEM_NAME = "Item"

_SALES_MEASURES = ("quantity", "amount")


def metric_feed(
    tables: FlatTables, categories: Sequence[str] = LISTED_CATEGORIES
) -> DataFrame:
    """Return one row per metric, day, dimension and member, with a rounded decimal `value`.

    Totals have a null dimension and share a metric name with their breakdowns, so filter on
    `dimension` before summing to avoid double counting.
    """
    sales = union_by_name(
        [_sales_by_department(tables), _sales_by_catalog(tables, categories)]
    )
    return union_by_name(
        [
            _to_sales_metric_rows(sales),
            to_metric_rows(
                metrics.open_work_orders(tables), OPEN_WORK_ORDERS, scale=OPEN_SCALE
            ),
            to_metric_rows(metrics.units_built(tables), UNITS[BUILD]),
            to_metric_rows(
                metrics.units_built_by_category(tables), UNITS[BUILD], CATEGORY
            ),
            to_metric_rows(metrics.units_shipped(tables), UNITS[SHIPMENT]),
            to_metric_rows(
                metrics.units_shipped_by_category(tables), UNITS[SHIPMENT], CATEGORY
            ),
        ]
    )


def write_feed(
    tables: FlatTables, path: str, categories: Sequence[str] = LISTED_CATEGORIES
) -> DataFrame:
    """Recompute all days, overwrite the table at `path` and return the stored feed."""
    feed = metric_feed(tables, categories)
    return Table(feed.sparkSession, path).replace(feed)


def _sales_by_department(tables: FlatTables) -> DataFrame:
    """Sum units and amount by day and department, then roll them up to daily totals."""
    lines = tables.dated(SALES_ORDER, "department", *_SALES_MEASURES)
    group_cols = [*account_key(lines), "date"]
    sum_exprs = [F.sum(name).alias(name) for name in _SALES_MEASURES]
    return (
        lines.groupBy(*group_cols, F.col("department").alias("member"))
        .agg(*sum_exprs)
        .groupingSets([[*group_cols, "member"], group_cols], *group_cols, "member")
        .agg(
            F.when(F.grouping("member") == 0, DEPARTMENT).alias("dimension"), *sum_exprs
        )
    )


def _sales_by_catalog(tables: FlatTables, categories: Sequence[str]) -> DataFrame:
    """Sum daily units and amount by category, and also by item name within `categories`."""
    lines = tables.dated(SALES_ORDER, "id", "name", *_SALES_MEASURES)
    group_cols = [*account_key(lines), "date"]
    item_totals = lines.groupBy(*group_cols, "id", "name").agg(
        *[F.sum(name).alias(name) for name in _SALES_MEASURES]
    )
    dimensions = F.when(in_categories(categories), F.lit([CATEGORY, ITEM_NAME]))
    member = F.when(F.col("dimension") == CATEGORY, F.col("category")).otherwise(
        F.col("name")
    )
    return (
        join_category(item_totals, tables.read(ITEM))
        .withColumn("dimension", F.explode(dimensions.otherwise(F.lit([CATEGORY]))))
        .groupBy(*group_cols, "dimension", member.alias("member"))
        .agg(*[F.sum(weight_by_copies(name)).alias(name) for name in _SALES_MEASURES])
    )


def _to_sales_metric_rows(sales_totals: DataFrame) -> DataFrame:
    """Unpivot sales aggregates into metric rows.

    Amounts have no category breakdown, and their daily total is published as `OPEN_AMOUNT`.
    """

    def build_metric(metric: str, measure: str, scale: int = USUAL_SCALE) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"), round_metric(measure, scale).alias("value")
        )

    units = build_metric(UNITS[SALES_ORDER], "quantity")
    dimension = F.col("dimension")
    metric_structs = (
        F.when(
            dimension.isNull(),
            F.array(units, build_metric(OPEN_AMOUNT, "amount", OPEN_SCALE)),
        )
        .when(dimension == CATEGORY, F.array(units))
        .otherwise(F.array(units, build_metric(SALES_AMOUNT, "amount")))
    )
    return sales_totals.select("*", F.inline(metric_structs)).select(
        *account_key(sales_totals), *METRIC_KEY, "value"
    )
