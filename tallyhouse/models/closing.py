"""Scorecard model for the probability that an open order closes soon, to identify stale backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import clamp, is_open, coalesce_zero
from tallyhouse.functions.dates import day_key, day_literal
from tallyhouse.functions.objects import department_name
from tallyhouse.models.folds import assign_fold, count_out_of_fold
from tallyhouse.operators.joins import match
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.storage.workspace import checkpoint

# Prior weight per feature: the number of orders at which a bin's close rate weighs as much as the
# overall rate. Department has high cardinality and little signal, so it is shrunk the most.
SHRINKAGE = {"age": 20, "progress": 20, "archived": 50, "department": 200}
_OVERALL = "overall"


def score_close_probability(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each open order's `closed_later` label and its predicted probability, `score`.

    The model is a weight-of-evidence scorecard: each feature shifts the overall log-odds based on
    the close rate of orders in the same bin. All scores are out-of-fold predictions.
    """
    examples = _with_features(checkpoint(_label_open_orders(orders, updates)))
    features = [_OVERALL, *SHRINKAGE]
    observations = examples.unpivot(["fold", "closed_later"], features, "trait", "band")
    scorecard = checkpoint(
        count_out_of_fold(
            observations,
            ["trait", "band"],
            n=F.count("*"),
            k=F.count_if("closed_later"),
        )
    )

    for feature in features:
        counts = scorecard.filter(F.col("trait") == feature).select(
            "fold",
            F.col("band").alias(feature),
            F.struct("n", "k").alias(f"{feature}_counts"),
        )
        # All features except department have at most a few dozen bins, so broadcasting is safe.
        counts = counts if feature == "department" else F.broadcast(counts)
        examples = match(examples, counts, ["fold", feature], "left")

    overall_rate = _smoothed_rate(_OVERALL, F.lit(0.5), 2)
    log_odds = _logit(overall_rate) + sum(
        _logit(_smoothed_rate(feature, overall_rate, weight)) - _logit(overall_rate)
        for feature, weight in SHRINKAGE.items()
    )
    return examples.select(
        "id", "closed_later", (1 / (1 + F.exp(-log_odds))).alias("score")
    )


def _label_open_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per open order in the full snapshot, labelled with whether it later closed."""
    open_orders = orders.filter(is_open("closed")).select(
        "id",
        "archived",
        _shipped_fraction().alias("shipped_share"),
        day_key("date").alias("date"),
        department_name("department").alias("department"),
    )
    deduplicated = get_latest_records(open_orders, ["id"], open_orders.columns[1:])
    still_open = match(
        deduplicated, orders.filter("closed").select("id").distinct(), ["id"], "anti"
    )
    closed = get_latest_records(updates).filter(F.col("closed") & ~F.col("deleted"))
    return still_open.join(
        closed.select("id", F.lit(True).alias("closed_later")), "id", "left"
    ).fillna({"closed_later": False})


def _shipped_fraction() -> Column:
    """Return the fraction of an order's units that have shipped, or null if none were ordered."""
    ordered = F.transform("lines.quantity", lambda qty: F.greatest(qty, F.lit(0.0)))
    shipped = F.zip_with(
        "lines.shipped",
        ordered,
        lambda shipped_qty, qty: clamp(coalesce_zero(shipped_qty), qty),
    )
    totals = [
        F.aggregate(quantities, F.lit(0.0), lambda acc, x: acc + x)
        for quantities in (shipped, ordered)
    ]
    return F.try_divide(*totals)


def _with_features(labelled_orders: DataFrame) -> DataFrame:
    as_of_date = day_literal(labelled_orders.agg(F.max("date")).first()[0])
    age_months = F.datediff(as_of_date, "date") / 30
    bins = {
        _OVERALL: F.lit(""),
        "age": F.floor(2 * F.log2(1 + age_months / 2)),
        "progress": F.floor(4 * F.col("shipped_share")) + F.ceil("shipped_share"),
        "archived": F.col("archived"),
        "department": F.col("department"),
    }
    features = [
        bin_expr.cast("string").alias(feature) for feature, bin_expr in bins.items()
    ]
    return labelled_orders.select(
        "id", "closed_later", assign_fold("id").alias("fold"), *features
    )


def _smoothed_rate(feature: str, prior: Column, weight: int) -> Column:
    counts = F.col(f"{feature}_counts")
    return (coalesce_zero(counts["k"]) + weight * prior) / (
        coalesce_zero(counts["n"]) + weight
    )


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
