"""Category prediction from item names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.objects import NO_CATEGORY
from tallyhouse.models.folds import assign_fold, count_out_of_fold
from tallyhouse.operators.joins import match, union_by_name

# Pseudocount added to each word's total to avoid overconfidence on rare words.
SMOOTHING = 2
# Sentinel word added to every name. Its rule provides the fallback: the most frequent category.
_ANY_NAME = ""


def suggest_categories(items: DataFrame) -> DataFrame:
    """Predict a `suggested` category and a `confidence` for each item with a non-empty name.

    The model is a decision list (Yarowsky, 1994): each word predicts its most frequent category,
    and the highest-confidence rule for a name is used. Predictions are out-of-fold by item id, so
    accuracy on labelled items can be measured without label leakage.
    """
    item_cols = ["id", "name", "category"]
    named_items = items.filter(F.col("name") != "").select(*item_cols).distinct()
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    item_words = named_items.select(
        "*",
        assign_fold("id").alias("fold"),
        F.explode(F.array_union(words, F.lit([_ANY_NAME]))).alias("word"),
    )

    labelled = item_words.filter(F.col("category") != NO_CATEGORY)
    counts = count_out_of_fold(labelled, ["word", "category"], n=F.count("*"))
    rules = counts.groupBy("word", "fold").agg(
        (F.max("n") / (F.sum("n") + SMOOTHING)).alias("confidence"),
        F.max(F.struct("n", "category"))["category"].alias("suggested"),
    )
    prediction = F.struct("confidence", "suggested")
    is_word = F.col("word") != _ANY_NAME
    word_predictions = match(item_words.filter(is_word), rules, ["word", "fold"])
    # Broadcast the fallback rules (one per fold). A shuffle join would skew all items into a few tasks.
    fallback_rules = F.broadcast(rules.filter(~is_word).drop("word"))
    fallback_predictions = named_items.withColumn("fold", assign_fold("id")).join(
        fallback_rules, "fold", "left"
    )
    best = (
        union_by_name([word_predictions, fallback_predictions])
        .groupBy(*item_cols)
        .agg(F.max(prediction).alias("best"))
    )
    return best.select(*item_cols, "best.suggested", "best.confidence")
