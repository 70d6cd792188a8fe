"""Data quality checks that explain double-counted, dropped or split values in the metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import is_open, coalesce_zero, sum_or_zero
from tallyhouse.functions.dates import day_key
from tallyhouse.functions.objects import fingerprint
from tallyhouse.model import ITEM, LINE_ENTITIES, SALES_ORDER, SHIPMENT, Entity
from tallyhouse.operators.catalog import count_catalog_copies
from tallyhouse.operators.flatten import FlatTables, single_company
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.plans.feed import UNITS
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import checkpoint


def repeated_documents(documents: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return duplicate ids with counts by archive state and the number of distinct versions."""
    fingerprints = union_by_name(
        df.select(
            F.lit(entity.name).alias("entity"),
            "id",
            "archived",
            fingerprint(entity.document.names).alias("content"),
        )
        for entity, df in documents.items()
    )
    counts = fingerprints.groupBy("entity", "id").agg(
        F.count_if(F.col("archived") == "no").alias("n_active"),
        F.count_if(F.col("archived") == "yes").alias("n_archived"),
        F.count_distinct("content").alias("n_versions"),
    )
    return counts.where(F.col("n_active") + F.col("n_archived") > 1)


@dataclass(frozen=True)
class ValidatedDocuments:
    """An entity's documents, split into clean rows and quarantined rows with a `faults` map."""

    entity: Entity
    clean: DataFrame
    quarantine: DataFrame

    def fault_counts(self) -> DataFrame:
        """Count the occurrences of each validation error per document id."""
        faults = self.quarantine.select(
            F.lit(self.entity.name).alias("entity"),
            "id",
            F.explode("faults").alias("fault", "n"),
        )
        return faults.groupBy("entity", "id", "fault").agg(F.sum("n").alias("n"))


def screen_documents(
    documents: DataFrame, entity: Entity, path: str
) -> ValidatedDocuments:
    """Quarantine documents whose missing or invalid values would distort the metrics.

    A single pass writes the `verdict=clean` and `verdict=quarantine` partitions of the table at
    `path`, so every row is written to exactly one of them.
    """
    verdict = F.when(F.size("faults") > 0, "quarantine").otherwise("clean")
    labeled = documents.withColumn("faults", _fault_counts(entity)).withColumn(
        "verdict", verdict
    )
    stored = Table(documents.sparkSession, path).replace(
        labeled, partition_by=["verdict"]
    )
    is_clean = F.col("verdict") == "clean"
    return ValidatedDocuments(
        entity,
        stored.where(is_clean).drop("faults", "verdict"),
        stored.where(~is_clean).drop("verdict"),
    )


@single_company
def unknown_items(tables: FlatTables) -> DataFrame:
    """Return line item ids missing from the catalog. Lines without an id form one null group."""
    lines = union_by_name(
        tables.read(entity, "date", "id", "quantity").withColumn(
            "entity", F.lit(entity.name)
        )
        for entity in LINE_ENTITIES
    )
    usage = lines.groupBy("entity", "id").agg(
        F.count("*").alias("n_lines"),
        sum_or_zero("quantity").alias("quantity"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    catalog_ids = tables.read(ITEM, "id").distinct()
    return (
        usage.join(catalog_ids, "id", "anti")
        .select(*usage.columns)
        .withColumnRenamed("id", "item_id")
    )


@single_company
def item_name_drift(tables: FlatTables) -> DataFrame:
    """Return order line names that match none of the item's catalog names.

    A mismatch is `cosmetic` if only case, leading or trailing spaces, or the Unicode form differ.
    """
    line_names = tables.read(SALES_ORDER, "id", "name", "quantity").dropna(
        subset=["id", "name"]
    )
    catalog_names = tables.read(ITEM, "id", "name").withColumn("listed", F.lit(True))
    in_catalog = F.col("listed")
    names = checkpoint(
        union_by_name([line_names, catalog_names])
        .groupBy("id", "name")
        .agg(
            F.count_if(in_catalog.isNull()).alias("n_lines"),
            sum_or_zero("quantity").alias("quantity"),
            (F.count(in_catalog) > 0).alias("listed"),
        )
        .withColumn("plain", _normalize_name("name"))
    )
    catalog = names.where(in_catalog)
    mismatched = match(
        names.where(~in_catalog), catalog.select("id").distinct(), ["id"], "semi"
    )
    normalized_names = catalog.select(
        "id", "plain", in_catalog.alias("cosmetic")
    ).distinct()
    return match(mismatched, normalized_names, ["id", "plain"], "left").select(
        F.col("id").alias("item_id"),
        F.col("name").alias("line_name"),
        "n_lines",
        "quantity",
        F.col("cosmetic").isNotNull().alias("cosmetic"),
    )


@single_company
def price_outliers(tables: FlatTables, factor: int = 10) -> DataFrame:
    """Return order lines priced at least `factor` times above or below the item's median price.

    One mistyped price can exceed a whole day's backlog; `open_amount` shows the impact. The
    median is the exact lower median, computed from the counts of distinct prices.
    """

    def read_priced_lines(*columns: str) -> DataFrame:
        lines = tables.read(SALES_ORDER, "id", "unitprice", *columns)
        return lines.dropna(subset=["id", "unitprice"])

    prices = read_priced_lines().groupBy("id", "unitprice").count()
    ranked = checkpoint(
        with_running_totals(prices, ["unitprice"], {"rank": F.col("count")}, ["id"])
    )
    totals = ranked.groupBy("id").agg(F.max("rank").alias("total"))
    medians = (
        match(ranked, totals, ["id"])
        .where(2 * F.col("rank") >= F.col("total"))
        .groupBy("id")
        .agg(F.min("unitprice").alias("usual_price"))
    )
    price = F.col("unitprice")
    median = F.col("usual_price")
    return (
        match(
            read_priced_lines("document_id", "amount"),
            medians.where(median > 0),
            ["id"],
        )
        .where((price >= factor * median) | (factor * price <= median))
        .groupBy(
            F.col("document_id").alias("order_id"),
            F.col("id").alias("item_id"),
            price,
            median,
        )
        .agg(F.count("*").alias("n_lines"), sum_or_zero("amount").alias("open_amount"))
    )


@single_company
def shipped_reconciliation(tables: FlatTables) -> DataFrame:
    """Reconcile shipped quantities on orders with quantities on shipments, per item.

    The backlog is computed from orders and units shipped from shipments. Lines without an item id
    are grouped into one row, and null quantities count as 0.
    """
    orders = tables.read(SALES_ORDER, "id", "shipped").withColumn(
        "is_order", F.lit(True)
    )
    shipments = tables.read(SHIPMENT, "id", "quantity").withColumn(
        "is_order", F.lit(False)
    )
    order_units = sum_or_zero("shipped")
    shipment_units = sum_or_zero("quantity")
    state = (
        F.when(F.bool_and("is_order"), "orders_only")
        .when(~F.bool_or("is_order"), "shipments_only")
        .when(order_units == shipment_units, "equal")
        .otherwise("differs")
    )
    by_item = union_by_name([orders, shipments]).groupBy(F.col("id").alias("item_id"))
    return by_item.agg(
        order_units.alias("on_orders"),
        shipment_units.alias("on_shipments"),
        (order_units - shipment_units).alias("difference"),
        state.alias("state"),
    )


@single_company
def totals_by_archive_state(tables: FlatTables) -> DataFrame:
    """Break down each daily unit total by active and archived documents."""

    def sum_units(state: str) -> Column:
        return sum_or_zero(F.when(F.col("archived") == state, F.col("quantity")))

    return (
        _unit_lines(tables, "archived")
        .groupBy("metric", "date")
        .agg(
            sum_units("no").alias("active_units"),
            sum_units("yes").alias("archived_units"),
        )
        .withColumn("total_units", F.col("active_units") + F.col("archived_units"))
    )


@single_company
def breakdown_reconciliation(tables: FlatTables) -> DataFrame:
    """Reconcile category sums with daily totals: by_category = total - unmatched + multiplied."""
    per_item = (
        _unit_lines(tables, "id")
        .groupBy("metric", "date", "id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    quantity = F.col("quantity")
    copies = coalesce_zero("copies")
    return (
        per_item.join(count_catalog_copies(tables.read(ITEM)), "id", "left")
        .groupBy("metric", "date")
        .agg(
            sum_or_zero(quantity).alias("total"),
            sum_or_zero(quantity * copies).alias("by_category"),
            sum_or_zero(F.when(copies == 0, quantity)).alias("unmatched"),
            sum_or_zero(F.when(copies > 1, quantity * (copies - 1))).alias(
                "multiplied"
            ),
        )
    )


def _unit_lines(tables: FlatTables, column: str) -> DataFrame:
    return union_by_name(
        tables.dated(entity, column, "quantity").withColumn(
            "metric", F.lit(UNITS[entity])
        )
        for entity in LINE_ENTITIES
    )


def _fault_counts(entity: Entity) -> Column:
    """Build a map from each of a document's validation errors to its occurrence count."""

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter(entity.lines, predicate))

    counts = {"bad_date": day_key("date").isNull()}
    if entity.lines:
        counts["null_lines"] = F.col(entity.lines).isNull()
        counts["no_item"] = count_lines(lambda line: line["item"]["id"].isNull())
        counts["no_quantity"] = count_lines(lambda line: line.quantity.isNull())
    if entity == SALES_ORDER:
        n_incomplete = count_lines(
            lambda line: line.shipped.isNull() | line.unitprice.isNull()
        )
        counts["no_amount"] = F.when(is_open("closed"), n_incomplete)
    entries = [
        part for fault, n in counts.items() for part in (F.lit(fault), n.cast("int"))
    ]
    return F.map_filter(F.create_map(*entries), lambda _, n: n > 0)


def _normalize_name(column: str) -> Column:
    # Spark has no built-in Unicode normalization. The UDF runs on distinct names, not every line.
    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.lower(normalize_nfc(column)))
