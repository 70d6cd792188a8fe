"""Data quality reports for raw pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero, sum_or_zero
from tallyhouse.functions.strict_json import element_fields
from tallyhouse.model import ACCOUNT, PAGINATION_KEY, ENTITIES, Entity
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.chains import check_page_chain
from tallyhouse.sources.pages import (
    HEADER,
    check_pages,
    is_valid_page,
    get_latest_page_ids,
    parse_latest_fetches,
    parse_pages,
    get_invalid_pages,
    drop_valid_bodies,
)
from tallyhouse.storage.tables import Table


def label_pages(pages: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Label every fetch and write invalid pages, with their bodies, to `<folder>/quarantine`.

    If `strict`, raise `InvalidPageError` for any invalid page not superseded by a later fetch.
    """
    spark = pages.sparkSession
    parsed = drop_valid_bodies(parse_pages(pages)).select(*HEADER, "message", "body")
    latest_ids = get_latest_page_ids(pages).withColumn("is_last", F.lit(True))
    labelled = Table(spark, f"{folder}/labels").replace(
        parsed.join(latest_ids, "page_id", "left").fillna({"is_last": False})
    )
    run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{folder}/quarantine").replace(
                get_invalid_pages(labelled)
            ),
            lambda: check_pages(labelled.filter("is_last"), strict),
        ],
    )
    return labelled.select(
        "page_id",
        "label",
        F.when(F.col("label") == "error", F.col("message")).alias("message"),
        (is_valid_page() & (coalesce_zero("count") != F.col("n_documents"))).alias(
            "miscounted"
        ),
        "is_last",
    )


def account_status(headers: DataFrame) -> DataFrame:
    """Return each account's extraction status, based on the headers of its latest fetches.

    `status` is rejected if any page is invalid (a sync would publish nothing), broken if a sync
    would publish despite inconsistent pagination, and complete otherwise.
    """
    counts = (
        union_by_name([headers, check_page_chain(headers)])
        .groupBy(ACCOUNT)
        .agg(
            F.count("label").alias("n_pages"),
            F.count_if(~is_valid_page()).alias("n_unsound"),
            F.count("problem").alias("n_chain_problems"),
            sum_or_zero(F.when(is_valid_page(), F.col("n_documents"))).alias(
                "n_documents"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    status = (
        F.when(F.col("n_unsound") > 0, "rejected")
        .when(F.col("n_chain_problems") > 0, "broken")
        .otherwise("complete")
    )
    return counts.withColumn("status", status)


def document_index(pages: DataFrame) -> DataFrame:
    """List the documents in valid latest fetches, with their source page and pagination offset."""
    summaries = F.coalesce(*[_document_field_types(entity) for entity in ENTITIES])
    documents = parse_latest_fetches(pages).select(
        "page_id",
        "start",
        *PAGINATION_KEY,
        F.posexplode(summaries).alias("index", "document"),
    )
    position = (F.col("start") + F.col("index")).alias("position")
    return documents.select("page_id", position, *PAGINATION_KEY, "document.*")


def field_profile(pages: DataFrame) -> DataFrame:
    """Profile observed document fields and JSON types, flagging the fields the schema declares.

    Every fetch with well-formed JSON is included, since pages that fail schema validation are
    the ones that reveal schema drift.
    """
    fields = F.inline(F.flatten(element_fields("body", "data")))
    declared_fields = [
        f"{entity.name}.{name}" for entity in ENTITIES for name in entity.document.names
    ]
    return (
        pages.select(ACCOUNT, "entity", fields)
        .groupBy("entity", "field", "json_type")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_distinct(ACCOUNT).alias("n_accounts"),
        )
        .withColumn(
            "declared", F.concat_ws(".", "entity", "field").isin(declared_fields)
        )
    )


def _document_field_types(entity: Entity) -> Column:
    def summarize_document(document: Column) -> Column:
        date = document["date"] if "date" in entity.document.names else F.lit(None)
        n_lines = F.array_size(document[entity.lines]) if entity.lines else F.lit(None)
        return F.struct(
            document["id"].alias("id"),
            date.cast("string").alias("date_text"),
            n_lines.cast("long").alias("n_lines"),
        )

    return F.transform(entity.name, summarize_document)
