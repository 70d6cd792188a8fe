"""Apply document updates to stored tables and report their impact on published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.model import ITEM, UPDATE_ORDER, account_key
from tallyhouse.operators.aggregate import METRIC_KEY
from tallyhouse.operators.flatten import FlatTables, single_company
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import build_range_filters
from tallyhouse.operators.versions import as_initial_versions
from tallyhouse.plans.items import monthly_units
from tallyhouse.storage.tables import KeyedTable, VersionedTable


class DocumentTable(VersionedTable):
    """Versioned table of an entity's nested documents, maintained by merging updates."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["id"], UPDATE_ORDER)

    def load_pull(self, documents: DataFrame) -> None:
        """Overwrite the table with a full snapshot."""
        self.load(as_initial_versions(documents))

    def merge_in_batches(self, updates: DataFrame, num_batches: int) -> None:
        """Merge updates in arrival order, with one commit per batch."""
        for range_filter in build_range_filters(updates, "update_id", num_batches):
            self.merge(updates.filter(range_filter))
            self.compact()


def upsert_dashboard(feed: DataFrame, path: str) -> DataFrame:
    """Upsert a feed into the dashboard table and return every stored key with its `state`.

    Like the dashboard, the table never deletes rows. Keys missing from this feed keep their
    previous value and are marked stale; the rest are inserted, changed or unchanged.
    """
    key_cols = [*account_key(feed), *METRIC_KEY]
    table = KeyedTable(feed.sparkSession, path, key_cols)
    table.upsert(feed.filter(F.col("value").isNotNull()))
    state = (
        F.when(~F.col("written"), "stale")
        .when(~F.col("existed"), "inserted")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("unchanged")
    )
    return table.last_change("value").select(
        *key_cols,
        F.col("new").alias("value"),
        F.col("old").alias("old_value"),
        state.alias("state"),
    )


@single_company
def category_restatement(tables: FlatTables, new_items: DataFrame) -> DataFrame:
    """Return the months and categories whose units sold change under the `new_items` catalog."""
    catalogs = {"old": tables.read(ITEM), "new": new_items}
    catalog_counts = (
        union_by_name(
            items.withColumn(version, F.lit(1)) for version, items in catalogs.items()
        )
        .groupBy("id", "category")
        .agg(*[F.count(version).alias(version) for version in catalogs])
    )
    unit_sums = [
        sum_or_zero(F.col("units") * F.col(version)).alias(f"{version}_units")
        for version in catalogs
    ]
    return (
        monthly_units(tables)
        .join(catalog_counts, "id")
        .groupBy("month", "category")
        .agg(*unit_sums)
        .filter(F.col("old_units") != F.col("new_units"))
    )
