"""Builders for small test tables. All values are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.model import ENTITIES
from tallyhouse.sources.tables import (
    PAGES_SCHEMA,
    UPDATED_ENTITIES,
    documents_schema,
    updates_schema,
)

SCHEMAS = {
    "api_pages": PAGES_SCHEMA,
    **{f"{entity.name}_docs": documents_schema(entity) for entity in ENTITIES},
    **{f"{entity.name}_updates": updates_schema(entity) for entity in UPDATED_ENTITIES},
}
FEED_SCHEMA = (
    "metric string, date date, dimension string, member string, value decimal(38,6)"
)


def day(day_number):
    """Return the date for `day_number`, where day 1 is 2023-01-01."""
    return date(2023, 1, 1) + timedelta(days=day_number - 1)


def make_timestamp(minutes):
    return datetime(2025, 1, 1) + timedelta(minutes=minutes)


def number(value):
    return None if value is None else Decimal(str(value))


def make_name_json(name):
    """Return the JSON string for a department or category."""
    return json.dumps(
        {"id": 1, "name": name}, separators=(",", ":"), ensure_ascii=False
    )


def make_line(item_id, quantity, shipped=0, unitprice=1, name=None):
    return {
        "item": {"id": item_id, "name": name},
        "quantity": number(quantity),
        "shipped": number(shipped),
        "unitprice": number(unitprice),
    }


def document(document_id, day_number=1, lines=(), **fields):
    """Build a document for any dated entity. The table schema selects the relevant fields."""
    lines = None if lines is None else list(lines)
    defaults = {
        "date": f"{day(day_number)}T09:00:00",
        "closed": False,
        "archived": "no",
    }
    return {"id": document_id, "lines": lines, "outputs": lines, **defaults, **fields}


def item(item_id, name, category="PODS", **fields):
    return {
        "id": item_id,
        "name": name,
        "category": make_name_json(category),
        "archived": "no",
        **fields,
    }


def update(update_id, minutes, version):
    return {
        **version,
        "update_id": update_id,
        "fetched_at": make_timestamp(minutes),
        "deleted": False,
    }


def make_deletion(update_id, minutes, document_id):
    return {
        **update(update_id, minutes, {"id": document_id, "archived": "no"}),
        "deleted": True,
    }


def body(documents=(), **envelope):
    page = {
        "status": "ok",
        "count": len(documents),
        "data": list(documents),
        **envelope,
    }
    return json.dumps(page, default=float)


def make_page(
    page_id, text, entity="salesorder", start=1, archived="no", account_id=1, minutes=0
):
    return {
        "page_id": page_id,
        "account_id": account_id,
        "entity": entity,
        "archived": archived,
        "start": start,
        "fetched_at": make_timestamp(minutes),
        "body": text,
    }


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. `schema` is a table name or a DDL string."""
    schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])), path
    )


def write_folder(path, **tables):
    """Write all tables to a data folder and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(f"{path}/{name}.parquet", name, tables.get(name, []))
    return str(path)
