"""Order backlog reports: aging, fill rate, stock allocation and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    clamp,
    is_open,
    coalesce_zero,
    sum_or_zero,
    unshipped_value,
)
from tallyhouse.functions.dates import day_key, day_literal, month_start
from tallyhouse.functions.objects import department_name
from tallyhouse.model import BUILD, ITEM, SALES_ORDER, SHIPMENT, UPDATE_ORDER
from tallyhouse.operators.catalog import join_category, weight_by_copies
from tallyhouse.operators.flatten import FlatTables, single_company
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.versions import get_latest_records


def backlog_aging(orders: DataFrame) -> DataFrame:
    """Total open orders and unshipped value by department and age as of the latest order date."""
    day = day_key("date")
    daily_totals = (
        orders.filter(is_open("closed") & day.isNotNull())
        .groupBy(department_name("department").alias("department"), day.alias("day"))
        .agg(
            F.count("*").alias("n_orders"),
            F.sum(unshipped_value("lines")).alias("amount"),
        )
    )
    with_age = daily_totals.withColumn(
        "age", F.datediff(orders.select(F.max(day)).scalar(), "day")
    )
    age = F.col("age")
    bucket = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
    return with_age.groupBy("department", bucket.otherwise("91+").alias("bucket")).agg(
        F.sum("n_orders").alias("n_orders"), sum_or_zero("amount").alias("amount")
    )


@single_company
def fill_rate_by_department(tables: FlatTables) -> DataFrame:
    """Compute the fraction of ordered units shipped, per order month and department.

    Shipped units are capped per line, so over-shipping one cannot hide a shortage on another.
    """
    quantity = F.col("quantity")
    shipped = F.col("shipped")
    filled_qty = F.sum(clamp(shipped, quantity)).cast("double")
    return (
        tables.dated(SALES_ORDER, "department", "quantity", "shipped")
        .filter((quantity > 0) & shipped.isNotNull())
        .groupBy(month_start("date").alias("month"), "department")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(shipped >= quantity).alias("n_complete"),
            F.count_if(shipped > quantity).alias("n_over"),
            F.sum(quantity).alias("ordered"),
            (filled_qty / F.sum(quantity).cast("double")).alias("fill_rate"),
        )
    )


@single_company
def backlog_allocation(tables: FlatTables) -> DataFrame:
    """Allocate each item's built but unshipped units to its open orders, oldest first (FIFO).

    Stock is modelled as negative demand that sorts before the item's orders. The running total is
    then the unmet demand, which avoids a join and scales to any number of orders per item.
    """
    quantity = F.col("quantity")
    unshipped_qty = quantity - F.col("shipped")
    orders = tables.dated(
        SALES_ORDER, "document_id", "closed", "id", "quantity", "shipped"
    )
    demand_entries = union_by_name(
        [
            orders.filter(is_open("closed") & (unshipped_qty > 0)).select(
                "id",
                "date",
                F.col("document_id").alias("order_id"),
                unshipped_qty.alias("demand"),
            ),
            tables.dated(BUILD, "id", "quantity").select(
                "id", (-quantity).alias("demand")
            ),
            tables.dated(SHIPMENT, "id", "quantity").select(
                "id", quantity.alias("demand")
            ),
        ]
    )
    is_stock = F.col("date").isNull()
    demand = F.col("demand")
    queue = (
        demand_entries.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("item_id"), "date", "order_id")
        .agg(F.sum(demand).alias("demand"))
        .filter(~is_stock | (demand < 0))
    )
    cumulative_demand = with_running_totals(
        queue, ["date", "order_id"], {"uncovered": demand}, group=["item_id"]
    )
    shortfall = clamp(F.col("uncovered"), demand)
    return cumulative_demand.filter(~is_stock).select(
        *queue.columns,
        (demand - shortfall).alias("allocated"),
        shortfall.alias("shortfall"),
    )


@single_company
def department_category_totals(tables: FlatTables) -> DataFrame:
    """Sum units ordered and backlog per month, by department and category with all subtotals."""
    lines = tables.dated(SALES_ORDER, "department", "id", "quantity", "amount")
    per_item = lines.groupBy(
        month_start("date").alias("month"), "department", "id"
    ).agg(F.sum("quantity").alias("units"), F.sum("amount").alias("amount"))
    dimensions = ["month", "department", "category"]
    measures = ["units", "amount"]
    base_totals = (
        join_category(per_item, tables.read(ITEM))
        .groupBy(*dimensions)
        .agg(*[F.sum(weight_by_copies(name)).alias(name) for name in measures])
    )
    grouping_sets = [
        dimensions,
        ["month", "department"],
        ["month", "category"],
        ["month"],
    ]
    level = F.lit(["both", "department", "category", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        base_totals.groupingSets(grouping_sets, *dimensions)
        .agg(
            level.alias("level"), *[sum_or_zero(name).alias(name) for name in measures]
        )
        .select("month", "level", "department", "category", *measures)
    )


def backlog_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute end-of-day backlog per department over the period in which updates were fetched.

    Each order version is added to its department on its fetch date and subtracted on the next
    version's. A running sum of these deltas avoids generating a row per order per day.
    """
    fetch_day = F.to_date("fetched_at")
    first_day, last_day = map(
        day_literal, updates.agg(F.min(fetch_day), F.max(fetch_day)).first()
    )
    department = department_name("department").alias("department")
    amount = coalesce_zero(unshipped_value("lines"))

    in_backlog = is_open("closed") & ~F.col("deleted")
    versions = updates.select(
        "id",
        *UPDATE_ORDER,
        fetch_day.alias("since"),
        department,
        in_backlog.cast("long").alias("n_orders"),
        amount.alias("amount"),
    )
    update_intervals = get_latest_records(versions, ["id", "since"]).withColumn(
        "until", F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    )
    first_updates = updates.groupBy("id").agg(F.min(fetch_day).alias("until"))
    open_orders = orders.filter(is_open("closed")).select(
        "id", department, amount.alias("amount")
    )
    snapshot_intervals = (
        match(open_orders, first_updates, ["id"], "left")
        .groupBy("department", "until")
        .agg(F.count("*").alias("n_orders"), F.sum("amount").alias("amount"))
        .withColumn("since", first_day)
    )
    return _sum_active_intervals_by_day(
        union_by_name(
            [snapshot_intervals, update_intervals.filter(F.col("n_orders") > 0)]
        ),
        last_day,
    )


def _sum_active_intervals_by_day(intervals: DataFrame, last_day: Column) -> DataFrame:
    """Sum the measures of active [`since`, `until`) intervals per day and department."""
    measures = ["n_orders", "amount"]
    start_event = F.struct(F.col("since").alias("day"), *measures)
    end_event = F.struct(
        F.col("until").alias("day"), *[(-F.col(name)).alias(name) for name in measures]
    )
    deltas = (
        intervals.select("department", F.inline(F.array(start_event, end_event)))
        .filter(F.col("day").isNotNull())
        .groupBy("department", "day")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    window = Window.partitionBy("department").orderBy("day")
    running_totals = deltas.select(
        "department",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(window), 1), last_day).alias(
            "through"
        ),
        *[F.sum(name).over(window).alias(name) for name in measures],
    )
    return running_totals.filter(F.col("n_orders") > 0).select(
        F.explode(F.sequence("day", "through")).alias("as_of"), "department", *measures
    )
