"""Shared helpers for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply after all arithmetic to keep calculations exact."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
