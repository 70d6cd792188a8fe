"""Name extraction from loosely typed JSON fields, and document content hashing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard labels for a missing category and department. They differ in case, and existing
# charts are keyed by these exact spellings.
NO_CATEGORY = "Not Set"
NO_DEPARTMENT = "Not set"

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path for the format that nearly all values use. The regex is 10x faster than parsing JSON.
_PLAIN_NAMED_OBJECT = r'\A\{"id":(?:0|[1-9][0-9]*+),"name":"([^"\\\x00-\x1f]++)"\}\z'


def category_name(category: Column | str) -> Column:
    """Return `name` (null if absent) for a non-empty JSON object, otherwise `NO_CATEGORY`."""
    fields = _parse_object_fields(category)
    parsed_name = F.when(F.size(fields) > 0, fields["name"]).otherwise(NO_CATEGORY)
    return F.coalesce(_extract_plain_name(category), parsed_name)


def department_name(department: Column | str) -> Column:
    """Return `name` (null if absent) for a JSON object, otherwise `NO_DEPARTMENT`."""
    fields = _parse_object_fields(department)
    parsed_name = F.when(fields.isNotNull(), fields["name"]).otherwise(NO_DEPARTMENT)
    return F.coalesce(_extract_plain_name(department), parsed_name)


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash the columns with SHA-256, to compare documents without shuffling their content."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _extract_plain_name(text: Column | str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(_PLAIN_NAMED_OBJECT), 1), 0)


def _parse_object_fields(text: Column | str) -> Column:
    return F.from_json(text, "map<string,string>", STRICT_JSON)
