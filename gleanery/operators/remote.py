"""Per-row calls to a slow external service, made from the executors."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import gleanery
from gleanery.operators.staging import task_count
from gleanery.sources.store import TableStore

_ROWS_PER_BATCH = 256

# Pickle the few executor-side Python functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(gleanery)


def iter_waves(rows: DataFrame, wave: Column) -> Iterator[DataFrame]:
    """Yield one DataFrame per `wave` number in order (at least one), staged once so each reads only its partition."""
    store = TableStore(rows.sparkSession)
    with store.commit("waves") as commit:
        commit.append("waves", rows, partition_by=wave)
    for wave_number in sorted(map(int, store.partitions("waves"))) or [0]:
        yield store.read("waves", [wave_number])


def call_per_row(
    rows: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    num_threads: int,
    num_tasks: int | None = None,
) -> DataFrame:
    """Flat-map `func` over the rows, with `num_threads` concurrent calls in each of `num_tasks` tasks.

    Every evaluation of the result calls the service again, so write it to storage before using it.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        with ThreadPoolExecutor(num_threads) as pool:
            in_flight = deque()
            for row in (row for batch in batches for row in batch.to_pylist()):
                in_flight.append(pool.submit(lambda record: list(func(record)), row))
                if len(in_flight) >= 2 * num_threads:
                    yield from in_flight.popleft().result()
            for future in in_flight:
                yield from future.result()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter_results(batches)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.repartition(num_tasks or task_count(rows.sparkSession)).mapInArrow(
        process_partition, schema
    )
