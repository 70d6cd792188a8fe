"""Queries that build flat tables from raw pages or from a company's full pull."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import BUILD, ITEM, SALES_ORDER, SHIPMENT, WORK_ORDER, Entity
from tallyhouse.operators import flatten
from tallyhouse.plans.extract import extract, read_flat_tables
from tallyhouse.plans.metrics import closed_sales_amount
from tallyhouse.plans.page_store import PageStore
from tallyhouse.plans.sync import sync_flat_tables
from tallyhouse.queries.common import cast_decimals_to_double
from tallyhouse.sources.tables import DataFolder
from tallyhouse.storage.workspace import new_folder


def extract_builds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract build outputs from all accounts' raw pages."""
    return _extract(spark, data_dir, BUILD, output_dir, strict)


def extract_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract items and their categories from all accounts' raw pages."""
    return _extract(spark, data_dir, ITEM, output_dir, strict)


def extract_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract order lines and their unshipped value from all accounts' raw pages."""
    return _extract(spark, data_dir, SALES_ORDER, output_dir, strict)


def extract_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract shipment lines from all accounts' raw pages."""
    return _extract(spark, data_dir, SHIPMENT, output_dir, strict)


def extract_work_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract work orders from all accounts' raw pages, adding an open flag."""
    return _extract(spark, data_dir, WORK_ORDER, output_dir, strict)


def extract_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted load, resume it, verify idempotency and count the loaded data."""
    folder = output_dir or new_folder(spark, "load")
    pages = DataFolder(spark, data_dir).pages()
    PageStore(spark, folder).load_in_slices(pages, slices=2, stop_after=1)

    resumed_store = PageStore(spark, folder)
    resumed_store.load(pages)
    if resumed_store.load(pages):
        raise RuntimeError(
            "A finished load found more pages; did the input change meanwhile?"
        )
    return cast_decimals_to_double(resumed_store.contents())


def synced_closed_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all accounts' flat tables, then sum their closed order value per account and day."""
    folder = output_dir or new_folder(spark, "sync")
    sync_flat_tables(DataFolder(spark, data_dir).pages(), folder)
    return cast_decimals_to_double(closed_sales_amount(read_flat_tables(spark, folder)))


def flatten_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full pull's builds into build output rows."""
    documents = DataFolder(spark, data_dir).documents(BUILD)
    return cast_decimals_to_double(flatten.flatten_builds(documents))


def flatten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full pull's items, including their categories."""
    documents = DataFolder(spark, data_dir).documents(ITEM)
    return cast_decimals_to_double(flatten.flatten_items(documents))


def flatten_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full pull's sales orders into order lines with their unshipped value."""
    documents = DataFolder(spark, data_dir).documents(SALES_ORDER)
    return cast_decimals_to_double(flatten.flatten_sales(documents))


def flatten_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full pull's shipments into shipment lines."""
    documents = DataFolder(spark, data_dir).documents(SHIPMENT)
    return cast_decimals_to_double(flatten.flatten_shipments(documents))


def flatten_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full pull's work orders, adding an open flag."""
    documents = DataFolder(spark, data_dir).documents(WORK_ORDER)
    return cast_decimals_to_double(flatten.flatten_work_orders(documents))


def _extract(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    folder = output_dir or new_folder(spark, "extract")
    return cast_decimals_to_double(
        extract(DataFolder(spark, data_dir).pages(), entity, folder, strict)
    )
