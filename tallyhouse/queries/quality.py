"""Data quality checks on a company's full pull."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import DATED_ENTITIES, ENTITIES
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import quality
from tallyhouse.queries.common import cast_decimals_to_double
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import DataFolder
from tallyhouse.storage.workspace import new_folder


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents, which are double-counted in the metrics."""
    data = DataFolder(spark, data_dir)
    return quality.repeated_documents(
        {entity: data.documents(entity) for entity in ENTITIES}
    )


def document_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split documents into clean and quarantined sets and count validation errors per document."""
    data = DataFolder(spark, data_dir)
    folder = output_dir or new_folder(spark, "screened")
    validation_jobs = [
        partial(
            quality.screen_documents,
            data.documents(entity),
            entity,
            f"{folder}/{entity.name}",
        )
        for entity in DATED_ENTITIES
    ]
    return union_by_name(
        result.fault_counts() for result in run_concurrently(spark, validation_jobs)
    )


def unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item IDs referenced by document lines but missing from the catalog."""
    return cast_decimals_to_double(
        quality.unknown_items(DataFolder(spark, data_dir).flat())
    )


def item_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order line item names that differ from the catalog and so split an item's series."""
    return cast_decimals_to_double(
        quality.item_name_drift(DataFolder(spark, data_dir).flat())
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced far from the item's median, with their backlog contribution."""
    return cast_decimals_to_double(
        quality.price_outliers(DataFolder(spark, data_dir).flat())
    )


def totals_by_archive_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each daily unit total by active and archived documents."""
    return cast_decimals_to_double(
        quality.totals_by_archive_state(DataFolder(spark, data_dir).flat())
    )


def breakdown_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's category breakdown with its total and explain any difference."""
    return cast_decimals_to_double(
        quality.breakdown_reconciliation(DataFolder(spark, data_dir).flat())
    )


def shipped_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shipped quantities on orders against shipments, per item."""
    return cast_decimals_to_double(
        quality.shipped_reconciliation(DataFolder(spark, data_dir).flat())
    )
