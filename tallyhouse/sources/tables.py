"""Readers for the Parquet tables of raw pages, a company's full pull, and incremental updates.

Opening these tables also configures the caller's session, including skew join optimization.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from tallyhouse.model import (
    ANY_JSON,
    FLAG,
    INTEGER,
    ITEM,
    REQUEST_KEY,
    SALES_ORDER,
    TEXT,
    WORK_ORDER,
    Entity,
    nullable_struct,
)
from tallyhouse.operators.flatten import FlatTables
from tallyhouse.operators.versions import apply_updates
from tallyhouse.session import apply_runtime_settings
from tallyhouse.storage.tables import Table

PAGES_SCHEMA = nullable_struct(
    page_id=INTEGER,
    account_id=INTEGER,
    entity=TEXT,
    archived=TEXT,
    start=INTEGER,
    fetched_at=TimestampNTZType(),
    body=TEXT,
)
UPDATED_ENTITIES = (ITEM, SALES_ORDER, WORK_ORDER)


def documents_schema(entity: Entity) -> StructType:
    """Return the stored document schema. Fields with arbitrary JSON are stored as JSON strings."""
    return nullable_struct(**_stored_fields(entity), archived=TEXT)


def updates_schema(entity: Entity) -> StructType:
    """Return the schema of an update record: a newer document version or a tombstone."""
    return nullable_struct(
        update_id=INTEGER,
        **_stored_fields(entity),
        archived=TEXT,
        deleted=FLAG,
        fetched_at=TimestampNTZType(),
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw pages from plain Parquet or from a pull's `responses` table.

    A request with no response becomes a page with a null body, so its account is not published.
    """
    responses_table = Table(apply_runtime_settings(spark), path, PAGES_SCHEMA)
    if not responses_table.exists():
        return spark.read.schema(PAGES_SCHEMA).parquet(path)
    return with_fetch_identity(responses_table.read())


def with_fetch_identity(pages: DataFrame) -> DataFrame:
    """Fill in each missing `page_id` with a hash of the request key and `fetched_at`.

    A null `fetched_at` defaults to the Unix epoch, so the page sorts as the oldest.
    """
    fetched_at = F.coalesce("fetched_at", F.lit("1970-01-01").cast("timestamp_ntz"))
    existing_id = F.col("page_id") if "page_id" in pages.columns else F.lit(None)
    page_id = F.coalesce(existing_id, F.xxhash64(*REQUEST_KEY, fetched_at))
    return pages.withColumns({"page_id": page_id, "fetched_at": fetched_at})


class DataFolder:
    """Reader for a folder's `api_pages`, `<entity>_docs` and `<entity>_updates` Parquet tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = apply_runtime_settings(spark)
        self._path = path

    def pages(self) -> DataFrame:
        """Read the raw pages of all accounts, one row per fetch."""
        return self._read("api_pages", PAGES_SCHEMA)

    def documents(self, entity: Entity) -> DataFrame:
        """Read the full pull, one row per document as received."""
        return self._read(f"{entity.name}_docs", documents_schema(entity))

    def updates(self, entity: Entity) -> DataFrame:
        """Read the updates received after the full pull."""
        return self._read(f"{entity.name}_updates", updates_schema(entity))

    def current_documents(self, entity: Entity) -> DataFrame:
        """Return the full pull with all updates applied."""
        if entity not in UPDATED_ENTITIES:
            return self.documents(entity)
        return apply_updates(self.documents(entity), self.updates(entity))

    def flat(self) -> FlatTables:
        """Return the flattened tables for the full pull."""
        return FlatTables(cache(self.documents), nested=True)

    def current_flat(self) -> FlatTables:
        """Return the flattened tables with all updates applied."""
        return FlatTables(cache(self.current_documents), nested=True)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._path}/{name}.parquet")


def _stored_fields(entity: Entity) -> dict[str, DataType]:
    return {
        f.name: TEXT if f.dataType == ANY_JSON else f.dataType for f in entity.document
    }
