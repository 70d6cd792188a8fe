"""Encoding and decoding of the dashboard's JSON record format."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import METRIC_VALUE
from tallyhouse.model import account_key
from tallyhouse.operators.aggregate import METRIC_KEY

# The dashboard's push format: the maximum request body size, the metric key prefix, and the
# JSON envelope around the records.
MAX_BODY_BYTES = 500_000
METRIC_PREFIX = "$"
BODY_START = '{"data":['
BODY_END = "]}"

_METRIC_VALUE_PATTERN = rf'(\{{"{re.escape(METRIC_PREFIX)}[^"]*+":)(-?[0-9.]++)'


def encode_records(feed: DataFrame) -> DataFrame:
    """Encode each non-null metric value as a compact JSON `record` with UTF-8 size `n_bytes`.

        {"$Units_Sold":4.000000,"date":"2024-03-05","Department":"East"}

    Totals omit the dimension key. Values are formatted from decimals to avoid scientific notation.
    """
    dimension_json = F.to_json(F.create_map("dimension", "member"))
    dimension_suffix = F.concat(F.lit(","), F.substr(dimension_json, F.lit(2)))
    record = F.concat(
        F.lit('{"' + METRIC_PREFIX),
        "metric",
        F.lit('":'),
        F.col("value").cast(METRIC_VALUE).cast("string"),
        F.lit(',"date":"'),
        F.col("date").cast("string"),
        F.lit('"'),
        F.when(F.col("dimension").isNull(), "}").otherwise(dimension_suffix),
    )
    return (
        feed.filter(F.col("value").isNotNull())
        .select(*account_key(feed), *METRIC_KEY, record.alias("record"))
        .withColumn("n_bytes", F.octet_length("record").cast("long"))
    )


def decode_bodies(bodies: DataFrame) -> DataFrame:
    """Parse each JSON `body` into metric rows, appending the other input columns."""
    passthrough_cols = [name for name in bodies.columns if name != "body"]
    # Quote the values first; otherwise the parser reads them as doubles and loses precision.
    quoted = F.regexp_replace("body", _METRIC_VALUE_PATTERN, '$1"$2"')
    parsed = F.from_json(quoted, "data array<map<string,string>>", {"mode": "FAILFAST"})
    records = bodies.select(
        *passthrough_cols, F.explode(parsed["data"]).alias("record")
    )
    keys = F.map_keys("record")
    values = F.map_values("record")
    return records.select(
        F.substr(keys[0], F.lit(len(METRIC_PREFIX) + 1)).alias("metric"),
        values[1].cast("date").alias("date"),
        F.get(keys, 2).alias("dimension"),
        F.get(values, 2).alias("member"),
        values[0].cast(METRIC_VALUE).alias("value"),
        *passthrough_cols,
    )


def payload_size(records: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Compute the JSON array size and estimated request count, per metric and overall (ALL)."""
    sizes = records.rollup("metric").agg(
        F.count("*").alias("n_records"),
        (F.sum("n_bytes") + F.count("*") + 1).alias("n_bytes"),
        F.max("n_bytes").alias("max_record_bytes"),
    )
    return sizes.filter(F.col("n_records") > 0).withColumns(
        {
            "metric": F.coalesce("metric", F.lit("ALL")),
            "n_pushes": F.expr(f"(n_bytes + {max_bytes - 1}) div {max_bytes}"),
        }
    )
