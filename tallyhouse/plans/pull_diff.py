"""Snapshot-based change data capture, for incremental jobs whose source only has full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.objects import fingerprint
from tallyhouse.model import account_key
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import staged


def diff_pulls(old_df: DataFrame, new_df: DataFrame, folder: str) -> DataFrame:
    """Return one row per `id` whose distinct rows differ between two snapshots of an entity.

    `change` is new, deleted or changed. For changed ids, `fields` lists the columns whose distinct
    values differ. The result is written to `<folder>/changes`. The new snapshot's rows for these
    ids are written to `<folder>/documents`, along with a `deleted` tombstone for each removed id.

    Snapshots are first compared by row hash; only the ids that differ are then reread and
    compared column by column.
    """
    spark = old_df.sparkSession
    key_cols = [*account_key(old_df), "id"]
    value_cols = [name for name in old_df.columns if name not in key_cols]
    snapshots = union_by_name(
        [
            old_df.withColumn("is_new", F.lit(False)),
            new_df.withColumn("is_new", F.lit(True)),
        ]
    )

    row_hashes = snapshots.select(
        *key_cols, "is_new", fingerprint(value_cols).alias("content")
    )
    with staged(_diff_by_key(row_hashes, key_cols)) as row_diffs:
        diff_ids = broadcast_if_small(row_diffs)
        hashes_by_field = F.create_map(
            *[x for name in value_cols for x in (F.lit(name), fingerprint([name]))]
        )
        field_hashes = match(
            snapshots, diff_ids.filter("change = 'changed'"), key_cols, "semi"
        ).select(
            *key_cols, "is_new", F.explode(hashes_by_field).alias("field", "content")
        )
        field_names = F.array_join(F.sort_array(F.collect_list("field")), ",").alias(
            "fields"
        )
        field_diffs = (
            _diff_by_key(field_hashes, [*key_cols, "field"])
            .groupBy(*key_cols)
            .agg(field_names)
        )
        # Rows can differ even when every column has the same set of distinct values.
        changed_fields = F.when(
            F.col("change") == "changed", F.coalesce("fields", F.lit(""))
        )
        changes = match(row_diffs, field_diffs, key_cols, "left").withColumn(
            "fields", changed_fields
        )

        upserts = match(new_df, diff_ids, key_cols, "semi").withColumn(
            "deleted", F.lit(False)
        )
        tombstones = row_diffs.filter("change = 'deleted'").select(
            *key_cols, F.lit(True).alias("deleted")
        )
        Table(spark, f"{folder}/documents").replace(
            union_by_name([upserts, tombstones])
        )
        return Table(spark, f"{folder}/changes").replace(changes)


def _diff_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the keys with a `content` hash found in only one snapshot, and their `change` type."""
    is_new = F.col("is_new")
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    presence_flags = df.groupBy(*key_cols, "content").agg(
        F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new")
    )
    change_type = (
        F.when(~F.bool_or(in_old), "new")
        .when(~F.bool_or(in_new), "deleted")
        .when(F.bool_or(in_old != in_new), "changed")
    )
    return (
        presence_flags.groupBy(*key_cols)
        .agg(change_type.alias("change"))
        .dropna(subset=["change"])
    )
