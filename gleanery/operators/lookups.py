"""Configuration lookups, inlined as map literals when small and joined otherwise."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by

from gleanery import settings
from gleanery.functions.expressions import constant
from gleanery.operators.joins import lookup_join


class Lookups:
    """String-to-string lookups stored in one table with columns `kind`, `key`, `value` and `priority`.

    When entries share a kind and key, the one with the highest priority takes precedence.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries

    def table(self, kind: str) -> DataFrame:
        """Return one lookup as a DataFrame of `key` and `value`."""
        entries = self._entries.where(col("kind") == kind)
        return entries.groupBy("key").agg(max_by("value", "priority").alias("value"))

    def as_map(self, kind: str) -> Column | None:
        """Return one lookup as a map literal, or None if there are too many entries to inline."""
        if self._few_entries is None:
            return None
        return constant(
            {row.key: row.value for row in self._few_entries if row.kind == kind},
            "map<string,string>",
        )

    def attach(
        self,
        rows: DataFrame,
        kind: str,
        key: Column,
        output_col: str,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Add `output_col` with the lookup value for `key`, or null if there is no match."""
        map_literal = self.as_map(kind)
        if map_literal is not None:
            return rows.withColumn(output_col, map_literal[key])
        lookup = self.table(kind).toDF("_lookup_key", output_col)
        return lookup_join(
            rows.withColumn("_lookup_key", key), lookup, ["_lookup_key"], spread_by
        ).drop("_lookup_key")

    @cached_property
    def _few_entries(self) -> list | None:
        limit = settings.INLINE_ENTRIES.get(self._entries.sparkSession)
        # One extra entry is enough to detect that the limit is exceeded, so the single task can stop early.
        entries = self._entries.coalesce(1).take(limit + 1)
        return (
            sorted(entries, key=lambda entry: entry.priority)
            if len(entries) <= limit
            else None
        )
