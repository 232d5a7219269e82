"""Split an append-only table into incremental batches that a store has not processed yet.

Rows can arrive late and timestamps can tie, so a watermark cannot track progress. The store records applied ids instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from gleanery.functions.dates import utc_period_start
from gleanery.operators.joins import lookup_join
from gleanery.sources.store import Commit, TableStore

_APPLIED_ROWS_TABLE = "applied_rows"


@dataclass(frozen=True)
class ArrivalColumns:
    """Names of the columns that hold a row's unique id and arrival timestamp."""

    row_id: str
    arrived_at: str

    def changed_quarters(
        self, df: DataFrame, store: TableStore
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield a batch name and all rows for each UTC quarter that is new to the store or has changed, oldest first.

        The name includes the row count and a checksum of the ids, so it changes when rows are added to the quarter.
        """
        arrival_micros = unix_micros(self.arrived_at)
        aggregates = (
            F.min(arrival_micros),
            F.max(arrival_micros),
            F.count("*"),
            bit_xor(xxhash64(self.row_id)),
        )
        for quarter, min_micros, max_micros, count, checksum in sorted(
            df.groupBy(self._quarter()).agg(*aggregates).collect()
        ):
            batch_name = (
                f"quarter {quarter} with {count} rows, checksum {checksum % 2**64:016x}"
            )
            if batch_name not in store.batches:
                bounds = [
                    timestamp_micros(lit(bound)) for bound in (min_micros, max_micros)
                ]
                yield batch_name, df.where(col(self.arrived_at).between(*bounds))

    def claim(
        self,
        batch_df: DataFrame,
        derived_df: DataFrame,
        store: TableStore,
        commit: Commit,
    ) -> DataFrame:
        """Record the batch's new ids in `commit`, and return the rows of `derived_df` that are not yet applied.

        Applied ids are read only from the quarter partitions that the batch covers.
        """
        ids = batch_df.select(self.row_id, self.arrived_at)
        if _APPLIED_ROWS_TABLE in store.tables:
            quarters = [
                quarter
                for (quarter,) in ids.select(self._quarter()).distinct().collect()
            ]
            if store.folders(_APPLIED_ROWS_TABLE, quarters):
                applied_ids = store.read(_APPLIED_ROWS_TABLE, quarters).select(
                    self.row_id
                )
                ids, derived_df = (
                    lookup_join(df, applied_ids, [self.row_id], [], "anti")
                    for df in (ids, derived_df)
                )
        commit.append(_APPLIED_ROWS_TABLE, ids, partition_by=self._quarter())
        return derived_df

    def _quarter(self) -> Column:
        return utc_period_start(self.arrived_at, "quarter").cast("string")
