"""Exact arithmetic on quantities and prices.

All values are decimals, so sums are deterministic regardless of partitioning. Spark reduces the
scale when a result's precision would exceed 38; the casts here keep every step within that limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

AMOUNT = DecimalType(38, 12)
METRIC_VALUE = DecimalType(38, 6)
_QUANTITY = DecimalType(28, 6)


def is_open(closed: Column | str) -> Column:
    """Return true unless the document is closed. Null is treated as open."""
    return ~F.equal_null(closed, F.lit(True))


def open_flag(closed: Column | str) -> Column:
    """Return 1 for an open document and 0 for a closed one."""
    return is_open(closed).cast("int")


def open_amount(
    quantity: Column, shipped: Column, unitprice: Column, closed: Column
) -> Column:
    """Return a line's unshipped value: 0 if the order is closed, negative if over-shipped."""
    return F.when(closed, 0).otherwise((quantity - shipped) * unitprice)


def unshipped_value(lines_col: str) -> Column:
    """Sum the unshipped value of an order's lines without exploding the array.

    Like SQL SUM, this skips lines with a null operand and returns null if none remain.
    """

    def add_line(acc: Column, line: Column) -> Column:
        line_value = (line.quantity - line.shipped) * line.unitprice
        return F.coalesce(exact_sum(coalesce_zero(acc), line_value), acc)

    # Selecting only these three fields lets nested schema pruning skip each line's item.
    fields = [
        F.col(lines_col)[name].alias(name)
        for name in ("quantity", "shipped", "unitprice")
    ]
    return F.aggregate(F.arrays_zip(*fields), F.lit(None).cast(AMOUNT), add_line)


def order_backlog(lines_col: str, closed: Column | str) -> Column:
    """Sum `open_amount` over an order's lines without exploding the array."""
    return F.when(is_open(closed), unshipped_value(lines_col)).otherwise(0)


def total_units(lines_col: str) -> Column:
    """Sum a document's line quantities without exploding the array, treating nulls as 0."""
    return F.aggregate(
        F.col(lines_col)["quantity"],
        F.lit(0).cast(_QUANTITY),
        lambda acc, quantity: (acc + coalesce_zero(quantity)).cast(_QUANTITY),
    )


def exact_sum(a: Column, b: Column, data_type: DataType = AMOUNT) -> Column:
    """Add two `data_type` values exactly. A plain `+` loses a decimal place at precision 38."""
    operand_type = (
        DecimalType(37, data_type.scale)
        if isinstance(data_type, DecimalType)
        else data_type
    )
    return a.cast(operand_type) + b.cast(operand_type)


def exact_multiply(value: Column, multiplier: Column) -> Column:
    """Multiply `value` by an integer, preserving all 12 decimal places.

    A plain product would be reduced to scale 6, so the integer and fractional parts are
    multiplied separately.
    """
    integer_part = value.cast("decimal(25,0)")
    fractional_part = exact_sum(value, -integer_part).cast("decimal(12,12)")
    product = exact_sum(integer_part * multiplier, fractional_part * multiplier)
    return F.when(multiplier == 1, value.cast(AMOUNT)).otherwise(product)


def round_metric(value: Column | str, scale: int) -> Column:
    """Round a final aggregate using half-even (banker's) rounding."""
    return F.bround(value, scale).cast(METRIC_VALUE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def clamp(value: Column, upper_bound: Column) -> Column:
    """Clamp `value` between 0 and `upper_bound`."""
    return F.greatest(F.lit(0), F.least(value, upper_bound))
