"""Item-level demand, ranking and inventory metrics.

Lines can be heavily skewed towards one item, so they are pre-aggregated by item, or by item and
day, before any window or join.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_CEILING, Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import exact_sum, coalesce_zero, sum_or_zero
from tallyhouse.functions.dates import month_start
from tallyhouse.model import BUILD, ITEM, SALES_ORDER, SHIPMENT
from tallyhouse.operators.catalog import join_category
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.flatten import FlatTables, single_company
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.storage.workspace import checkpoint

# An item gets the first class whose threshold exceeds the value share of all higher-ranked items.
ABC_SHARES = {"A": Decimal("0.80"), "B": Decimal("0.95")}
_MOVEMENT_COLUMNS = {BUILD: "built", SHIPMENT: "shipped"}


@single_company
def rolling_units(tables: FlatTables, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Return units ordered per item and day, with trailing sums over `spans` calendar days."""
    daily_units = (
        _filter_item_lines(tables.dated(SALES_ORDER, "id", "quantity"))
        .groupBy("item_id", "date")
        .agg(sum_or_zero("quantity").alias("units"))
    )
    item_window = Window.partitionBy("item_id").orderBy("_day")
    rolling_sums = {
        f"units_{span}d": F.sum("units").over(item_window.rangeBetween(1 - span, 0))
        for span in spans
    }
    return (
        daily_units.withColumn("_day", F.unix_date("date"))
        .withColumns(rolling_sums)
        .drop("_day")
    )


@single_company
def monthly_units(tables: FlatTables) -> DataFrame:
    """Return units ordered per `month` and item `id`."""
    lines = tables.dated(SALES_ORDER, "id", "quantity")
    month = month_start("date").alias("month")
    return lines.groupBy(month, "id").agg(F.sum("quantity").alias("units"))


@single_company
def top_items_by_month(tables: FlatTables, places: int = 10) -> DataFrame:
    """Return the best-selling items per category and month, with their share of its units."""
    group_cols = ["month", "category"]
    sales = join_category(
        monthly_units(tables).filter(F.col("units") > 0), tables.read(ITEM)
    )
    # Aggregate totals separately so the ranking remains a top-k, which Spark limits before the
    # shuffle. A window sum would move an entire category into a single task.
    totals = sales.groupBy(*group_cols).agg(F.sum("units").alias("total"))
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("units"), "id")
    top_items = sales.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return match(top_items, totals, group_cols).select(
        *group_cols,
        "place",
        F.col("id").alias("item_id"),
        "units",
        _ratio(F.col("units"), F.col("total")).alias("share"),
    )


@single_company
def abc_classes(tables: FlatTables) -> DataFrame:
    """Rank items by descending order value and classify them as A, B or C using `ABC_SHARES`."""
    item_values = checkpoint(
        _filter_item_lines(tables.read(SALES_ORDER, "id", "ordered_amount"))
        .groupBy("item_id")
        .agg(F.sum("ordered_amount").alias("value"))
        .filter(F.col("value") > 0)
    )
    total = item_values.agg(sum_or_zero("value")).first()[0]
    ranked = with_running_totals(
        item_values,
        [F.desc("value"), "item_id"],
        {"place": F.lit(1), "cumulative": F.col("value")},
    )
    preceding_total = exact_sum(F.col("cumulative"), -F.col("value"))
    class_exprs = [
        F.when(preceding_total < _share_threshold(total, share), name)
        for name, share in ABC_SHARES.items()
    ]
    return ranked.select(
        "item_id",
        "value",
        "place",
        _ratio(F.col("cumulative"), F.lit(total)).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


@single_company
def stock_balance(tables: FlatTables) -> DataFrame:
    """Return units built and shipped per item and day, with a running balance starting at 0."""
    balance = F.sum(F.col("built") - F.col("shipped")).over(_cumulative_item_window())
    return _daily_movements(tables, F.lit(True)).withColumn("balance", balance)


@single_company
def build_to_ship_days(tables: FlatTables) -> DataFrame:
    """Compute each item's build-to-ship lead time in days, using FIFO matching.

    Cumulative built and shipped quantities split an item's units into intervals. All units in an
    interval share the dates of the first build and first shipment to reach its upper boundary.
    Sorting these boundaries avoids joining builds to shipments.
    """

    def make_boundary(movement_col: str) -> Column:
        movement_date = F.when(F.col(movement_col) > 0, F.col("date"))
        date_cols = [
            F.when(F.lit(name == movement_col), movement_date).alias(f"{name}_on")
            for name in _MOVEMENT_COLUMNS.values()
        ]
        return F.struct(
            F.sum(movement_col).over(_cumulative_item_window()).alias("mark"),
            *date_cols,
        )

    boundaries = (
        _daily_movements(tables, F.col("quantity") > 0)
        .withColumn("marks", F.array(make_boundary("built"), make_boundary("shipped")))
        .select("item_id", F.inline("marks"))
        .dropna(how="all", subset=["built_on", "shipped_on"])
    )
    desc_window = Window.partitionBy("item_id").orderBy(F.desc("mark"))
    lead_time = F.datediff(
        F.min("shipped_on").over(desc_window), F.min("built_on").over(desc_window)
    )
    intervals = boundaries.select(
        "item_id",
        (F.col("mark") - coalesce_zero(F.lead("mark").over(desc_window))).alias(
            "units"
        ),
        lead_time.alias("days"),
    )
    units, days = F.col("units"), F.col("days")
    return (
        intervals.filter((units > 0) & days.isNotNull())
        .groupBy("item_id")
        .agg(
            F.sum(units).alias("matched_units"),
            _ratio(F.sum(units * days), F.sum(units)).alias("mean_days"),
            F.max(days).alias("max_days"),
        )
    )


@single_company
def alias_groups(tables: FlatTables) -> DataFrame:
    """Group item ids that are linked by a shared name, directly or transitively.

    Each id gets an edge only to the smallest id with the same name, avoiding all-pairs edges.
    """
    item_names = union_by_name(
        [tables.read(ITEM, "id", "name"), tables.read(SALES_ORDER, "id", "name")]
    )
    id_name_pairs = checkpoint(
        item_names.filter(F.col("id").isNotNull() & (F.col("name") != "")).distinct()
    )
    name_stats = id_name_pairs.groupBy("name").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")
    )
    edges = match(id_name_pairs, name_stats.filter(F.col("n") > 1), ["name"]).select(
        F.col("id").alias("a"), F.col("first_id").alias("b")
    )

    # Assign each name to its smallest id so it is counted exactly once in its group.
    assigned_names = name_stats.select(
        F.col("first_id").alias("id"), F.lit(1).alias("n_names")
    )
    vertices = (
        union_by_name([id_name_pairs.select("id"), assigned_names])
        .groupBy("id")
        .agg(F.count("n_names").alias("owned"))
    )
    members = vertices.join(connected_components(edges), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("n_ids"),
        F.sum("owned").alias("n_names"),
    )
    return match(members, groups, ["component"]).select(
        F.col("id").alias("item_id"), "group_id", "n_ids", "n_names"
    )


def _filter_item_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("id").isNotNull()).withColumnRenamed("id", "item_id")


def _daily_movements(tables: FlatTables, condition: Column) -> DataFrame:
    lines = union_by_name(
        tables.dated(entity, "id", "quantity")
        .filter(condition)
        .withColumnRenamed("quantity", movement_col)
        for entity, movement_col in _MOVEMENT_COLUMNS.items()
    )
    sum_exprs = [
        sum_or_zero(movement_col).alias(movement_col)
        for movement_col in _MOVEMENT_COLUMNS.values()
    ]
    return _filter_item_lines(lines).groupBy("item_id", "date").agg(*sum_exprs)


def _cumulative_item_window() -> WindowSpec:
    return (
        Window.partitionBy("item_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator.cast("double") / denominator.cast("double")


def _share_threshold(total: Decimal, share: Decimal) -> Column:
    """Return `total * share`, rounded up to the scale of `total` so `<` comparisons stay exact."""
    with localcontext(prec=50, rounding=ROUND_CEILING):
        return F.lit((total * share).quantize(total))
