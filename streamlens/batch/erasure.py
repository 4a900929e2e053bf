"""Erasing accounts from the click lake and the search indexes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, lower, trim, zeroifnull
from pyspark.sql.types import StructType

from streamlens.operators.lookups import lookup_join
from streamlens.sources.indexes import FolderIndexes
from streamlens.storage import materialize


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure run.

    ``report`` has ``rows_before``, ``erased`` and ``rows_after`` for each ``store`` and ``section``
    that was non-empty. ``leftovers`` lists superseded folders that were retained because another
    application wrote them. They may still contain erased rows; delete them to complete the erasure.
    """

    report: DataFrame
    leftovers: list[str]


def erase_accounts(
    leaving: DataFrame,
    staying: DataFrame,
    by_user: Mapping[str, FolderIndexes],
    by_email: Mapping[str, FolderIndexes],
) -> ErasureResult:
    """Delete all rows belonging to the ``leaving`` accounts from the named stores.

    Accounts have a ``user_id`` and an ``email``. Email matching ignores case and surrounding
    spaces. Emails that are null, empty or shared with a ``staying`` account never match.

    Only sections with a match are rewritten, each atomically, so an interrupted run loses no
    unrelated rows and is safe to retry.
    """

    def select_emails(accounts: DataFrame) -> DataFrame:
        return accounts.select(_normalize_email().alias("_subject")).filter(
            col("_subject") != ""
        )

    user_ids = materialize(
        leaving.select(col("user_id").alias("_subject")).dropna().distinct()
    )
    emails = materialize(select_emails(leaving).subtract(select_emails(staying)))
    store_filters = [
        (by_user, _ErasureFilter("user_id BIGINT", col("user_id"), user_ids)),
        (by_email, _ErasureFilter("email STRING", _normalize_email(), emails)),
    ]
    reports = [
        erasure_filter.erase_from(store).select(lit(name).alias("store"), "*")
        for stores, erasure_filter in store_filters
        for name, store in stores.items()
    ]
    superseded_folders = []
    for store in (*by_user.values(), *by_email.values()):
        for section in map(store.index, store.names()):
            section.expire()
            superseded_folders += section.superseded()
    return ErasureResult(reduce(DataFrame.union, reports), superseded_folders)


def _normalize_email() -> Column:
    return lower(trim("email"))


@dataclass(frozen=True)
class _ErasureFilter:
    """Erases rows where ``value``, an expression over ``column``, matches a key in ``listed``."""

    column: str
    value: Column
    listed: DataFrame

    def erase_from(self, store: FolderIndexes) -> DataFrame:
        schema = StructType.fromDDL(self.column)
        section = col("index_name").alias("section")
        before = materialize(
            self._marked(store.scan("*", schema))
            .groupBy(section)
            .agg(count("*").alias("rows_before"), count("_is_listed").alias("matches"))
        )
        affected = [
            name for (name,) in before.filter("matches > 0").select("section").collect()
        ]
        store.rewrite(affected, self._unlisted)

        after = materialize(store.scan("*", schema).groupBy(section).count())
        rows_after = zeroifnull("count")
        return before.join(after, "section", "left").select(
            "section",
            "rows_before",
            (col("rows_before") - rows_after).alias("erased"),
            rows_after.alias("rows_after"),
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        erase_keys = self.listed.withColumn("_is_listed", lit(True))
        return lookup_join(
            df.withColumn("_subject", self.value), erase_keys, ["_subject"], "left"
        )

    def _unlisted(self, df: DataFrame) -> DataFrame:
        return self._marked(df).filter(isnull("_is_listed")).select(*df.columns)
