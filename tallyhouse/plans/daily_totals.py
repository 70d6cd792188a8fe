"""Incrementally maintained daily metrics, whose update cost depends only on the changed documents.

A narrow projection of each document is stored by id. Each batch looks up only its own ids and
applies the delta between their old and new versions to the affected days. The batch and the updated
totals share one commit, so updates are atomic and idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.amounts import (
    open_flag,
    order_backlog,
    round_metric,
    sum_or_zero,
)
from tallyhouse.functions.dates import day_key
from tallyhouse.functions.objects import department_name
from tallyhouse.model import UPDATE_ORDER
from tallyhouse.operators.aggregate import OPEN_SCALE, USUAL_SCALE
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.sizing import select_distinct_keys
from tallyhouse.operators.versions import (
    as_initial_versions,
    get_current_versions,
    get_latest_records,
    drop_tombstones,
)
from tallyhouse.storage.buckets import IdBuckets
from tallyhouse.storage.files import write_parquet
from tallyhouse.storage.tables import CommitLog
from tallyhouse.storage.workspace import staged

_BY_ID = IdBuckets("id")
# The counts track whether a day still has any documents or non-null values after retractions.
_SUMS = ("total", "n_documents", "n_values")


class IncrementalDailyTotals:
    """Incremental sum of `measure` over the current documents, grouped by `key`.

    `key` must include `date`; documents with a null date are excluded.
    `finalize` converts an exact sum to the published value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: dict[str, Column],
        measure: Column,
        finalize: Callable[[Column], Column] = lambda total: total,
    ):
        self.key = tuple(key)
        self.log = CommitLog(spark, folder)
        self._spark = spark
        self._columns = [
            column.alias(name) for name, column in {**key, "measure": measure}.items()
        ]
        self._finish = finalize
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return bool(self.log.live())

    def load(self, documents: DataFrame) -> None:
        """Rebuild the totals from a full snapshot."""
        with self.log.commit(self.log.live()) as commit:
            facts = self._write_facts(
                self._digest(as_initial_versions(documents)), commit
            )
            self._write_days(self._add_up(self._signed(facts, 1)), commit)

    def apply(self, updates: DataFrame) -> None:
        """Update the totals for both the previous and new dates of the updated documents."""
        self._compact()
        prior_commits = self.log.live()
        with self.log.commit() as commit:
            batch = self._write_facts(self._digest(updates), commit)
            candidates = self._facts(prior_commits, _BY_ID.touched_by(batch))
            with staged(
                candidates.join(select_distinct_keys(batch, "id"), "id", "semi")
            ) as existing:
                old = get_current_versions(existing)
                new = get_current_versions(union_by_name([existing, batch]))
                deltas = union_by_name([self._signed(old, -1), self._signed(new, 1)])
                affected_keys = (
                    union_by_name([existing, batch]).select(*self.key).distinct()
                )
                prior_totals = match(
                    self._days(prior_commits), affected_keys, self.key, "semi"
                )
                self._write_days(
                    self._add_up(union_by_name([deltas, prior_totals])), commit
                )

    def read(self) -> DataFrame:
        """Return the current `value` for each key with at least one document."""
        daily_totals = self._days(self.log.live()).filter(F.col("n_documents") > 0)
        return daily_totals.select(*self.key, self._value("").alias("value"))

    def last_changes(self) -> DataFrame:
        """Return the keys the last batch inserted, removed or changed, with old and new values."""
        existed = F.col("old_n_documents") > 0
        exists = F.col("n_documents") > 0
        old_value = self._value("old_")
        new_value = self._value("")
        change_type = (
            F.when(exists & ~existed, "inserted")
            .when(existed & ~exists, "removed")
            .when(~old_value.eqNullSafe(new_value), "changed")
        )
        changes = self._days(self.log.live()[-1:]).filter(
            F.col("commit") == self._last_commit()
        )
        return changes.select(
            *self.key,
            change_type.alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        ).filter(F.col("change").isNotNull())

    def _digest(self, versions: DataFrame) -> DataFrame:
        return versions.select("id", *UPDATE_ORDER, "deleted", *self._columns)

    def _signed(self, facts: DataFrame, sign: int) -> DataFrame:
        """Convert documents to daily deltas: additions for `sign` 1, retractions for -1."""
        measure = F.col("measure")
        return drop_tombstones(facts.filter(F.col("date").isNotNull())).select(
            *self.key,
            (measure if sign > 0 else -measure).alias("total"),
            F.lit(sign).alias("n_documents"),
            F.when(measure.isNotNull(), sign).alias("n_values"),
            F.lit(None).cast("long").alias("commit"),
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        """Sum all rows per key, with the sums of previously committed rows in `old_` columns."""
        is_committed = F.col("commit").isNotNull()
        return df.groupBy(*self.key).agg(
            *[sum_or_zero(name).alias(name) for name in _SUMS],
            *[
                sum_or_zero(F.when(is_committed, F.col(name))).alias(f"old_{name}")
                for name in _SUMS
            ],
            F.lit(self._last_commit() + 1).cast("long").alias("commit"),
        )

    def _value(self, prefix: str) -> Column:
        return self._finish(
            F.when(F.col(f"{prefix}n_values") > 0, F.col(f"{prefix}total"))
        )

    def _last_commit(self) -> int:
        return self.log.next_number() - 1

    def _compact(self) -> None:
        """Compact commits if needed, keeping tombstones and emptied days to mask older rows."""
        if commits := self.log.to_compact():
            with self.log.commit(commits) as commit:
                self._write_facts(get_current_versions(self._facts(commits)), commit)
                self._write_days(self._days(commits), commit)

    def _facts(
        self, commits: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        return _BY_ID.read(
            self._reader("facts"), [f"{commit}/facts" for commit in commits], buckets
        )

    def _days(self, commits: Sequence[str]) -> DataFrame:
        stored_totals = self._reader("days").parquet(
            *[f"{commit}/days" for commit in commits]
        )
        return get_latest_records(stored_totals, self.key, ["commit"])

    def _write_facts(self, facts: DataFrame, commit: str) -> DataFrame:
        _BY_ID.write(facts, f"{commit}/facts")
        self._schemas["facts"] = facts.schema
        return self._facts([commit])

    def _write_days(self, daily_totals: DataFrame, commit: str) -> None:
        write_parquet(daily_totals, f"{commit}/days")
        self._schemas["days"] = daily_totals.schema

    def _reader(self, table_name: str) -> DataFrameReader:
        schema = self._schemas.get(table_name)
        return self._spark.read.schema(schema) if schema else self._spark.read


def daily_backlog(
    spark: SparkSession, folder: str, by_department: bool = False
) -> IncrementalDailyTotals:
    """Return incremental `open_sales_amount`, or `sales_amount_by_department` if `by_department`."""
    # Orders without lines get a null date, which excludes them from the totals.
    key = {"date": F.when(F.size("lines") > 0, day_key("date"))}
    if by_department:
        key["department"] = department_name("department")
    scale = USUAL_SCALE if by_department else OPEN_SCALE
    amount = order_backlog("lines", "closed")
    return IncrementalDailyTotals(
        spark, f"{folder}/backlog", key, amount, lambda x: round_metric(x, scale)
    )


def daily_open_work_orders(spark: SparkSession, folder: str) -> IncrementalDailyTotals:
    """Return incremental `open_work_orders`, maintained from work order updates."""
    key = {"date": day_key("date")}
    return IncrementalDailyTotals(
        spark, f"{folder}/open_work_orders", key, open_flag("closed")
    )
