"""Spark SQL queries over the five flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import ENTITIES
from tallyhouse.operators.flatten import FlatTables

TABLE_PROFILE = """
SELECT 'builds' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(date) AS first_date, max(date) AS last_date, sum(quantity) AS quantity
FROM builds
UNION ALL
SELECT 'items', count(*), count(DISTINCT id), NULL, NULL, NULL FROM items
UNION ALL
SELECT 'sales', count(*), count(DISTINCT id), min(date), max(date), sum(quantity) FROM sales
UNION ALL
SELECT 'shipments', count(*), count(DISTINCT id), min(date), max(date), sum(quantity) FROM shipments
UNION ALL
SELECT 'work_orders', count(*), count(DISTINCT id), min(date), max(date), NULL FROM work_orders
"""


def query_tables(spark: SparkSession, tables: FlatTables, sql: str) -> DataFrame:
    """Run Spark SQL against the temp views builds, items, sales, shipments and work_orders."""
    for entity in ENTITIES:
        tables.read(entity).createOrReplaceTempView(entity.table)
    return spark.sql(sql)
