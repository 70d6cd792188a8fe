"""Column expressions for document dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept formats such as 2024-3-5, and the invalid year 0000.
_ISO_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def day_key(text: Column | str) -> Column:
    """Parse a timestamp string's yyyy-MM-dd prefix as a local date, or return null if invalid.

    The time and any UTC offset are ignored, so a late-evening order keeps its recorded date
    regardless of the session time zone.
    """
    date_prefix = F.substring(text, 1, 10)
    return F.when(date_prefix.rlike(_ISO_DAY), date_prefix.try_cast("date"))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def day_literal(day: date | None) -> Column:
    """Build a date literal. `lit` alone cannot handle sentinel dates such as 0001-01-01."""
    return F.lit(day and day.isoformat()).cast("date")
