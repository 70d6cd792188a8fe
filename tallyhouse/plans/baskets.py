"""Market basket analysis of items that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import SALES_ORDER
from tallyhouse.operators.flatten import FlatTables, single_company
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.storage.workspace import checkpoint, staged


@single_company
def items_ordered_together(
    tables: FlatTables, min_orders: int = 3, block_items: int = 128
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_orders` orders, with their `lift`.

    Rows with the same order id form one basket, in which each item counts once. Infrequent items
    are pruned before pairing, and pairs are partially aggregated before the shuffle. Orders with
    more than `block_items` items are split into blocks to distribute the pairing across tasks.
    """
    lines = tables.read(SALES_ORDER, "document_id", "id").dropna(subset=["id"])
    with staged(lines.distinct()) as order_items:
        n_baskets = order_items.select("document_id").distinct().count()
        frequent_items = checkpoint(
            order_items.groupBy("id").count().filter(F.col("count") >= min_orders)
        )
        blocks = checkpoint(
            _chunk_order_items(
                match(order_items, frequent_items, ["id"], "semi"), block_items
            )
        )

    pairs = (
        _generate_item_pairs(blocks)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("n_orders"))
    )
    pairs = pairs.filter(F.col("n_orders") >= min_orders)
    for side in "ab":
        pairs = match(
            pairs, frequent_items.toDF(f"item_{side}", f"n_{side}"), [f"item_{side}"]
        )
    n_ab, n_a, n_b = (F.col(name).cast("double") for name in ("n_orders", "n_a", "n_b"))
    return pairs.withColumn("lift", n_ab * n_baskets / (n_a * n_b))


def _chunk_order_items(order_items: DataFrame, block_items: int) -> DataFrame:
    """Collect each order's `items` into one array, or into `n_blocks` arrays for large orders."""
    block_counts = order_items.groupBy("document_id").agg(
        F.ceil(F.count("*") / block_items).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("id"), "n_blocks").alias("block")
    return (
        match(
            order_items,
            block_counts.filter(F.col("n_blocks") > 1),
            ["document_id"],
            "left",
        )
        .groupBy("document_id", "n_blocks", block)
        .agg(F.collect_list("id").alias("items"))
    )


def _generate_item_pairs(blocks: DataFrame) -> DataFrame:
    """Generate each item pair once per order, with the smaller id first."""
    split_blocks = blocks.dropna(subset=["block"])
    other_blocks = split_blocks.select("document_id", F.col("items").alias("others"))
    n_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    multi_block_pairs = match(split_blocks, other_blocks, ["document_id"]).repartition(
        n_partitions
    )
    single_block_pairs = blocks.filter(F.col("block").isNull()).withColumn(
        "others", F.col("items")
    )
    return (
        union_by_name([single_block_pairs, multi_block_pairs])
        .select(F.explode("items").alias("item_a"), "others")
        .select("item_a", F.explode("others").alias("item_b"))
        .filter(F.col("item_a") < F.col("item_b"))
    )
