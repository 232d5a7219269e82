"""Utilities for controlling where and how often Spark evaluates a plan."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    inline,
    lit,
    map_entries,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from gleanery.sources.storage import Folder, checkpoint_root

_SMALL_INPUT_BYTES = 2**30
_MIN_TASK_BYTES = 96 * 2**10


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage so they survive executor loss."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    checkpointed = rows.checkpoint()
    # A checkpoint inherits Spark's size estimate, which for a join is the product of its inputs. In a loop, its digit
    # count would double on every iteration until planning stalls, so discard the estimate once it is implausibly large.
    plan = checkpointed._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() > 2**63:
        return DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                plan.rdd(), plan.schema(), False
            ),
            spark,
        )
    return checkpointed


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows and collect the aggregate `metrics` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return checkpointed, observation.get


def is_materialized(rows: DataFrame) -> bool:
    """Return whether `rows` only selects columns of a table or checkpoint, so rereading needs no recomputation."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project" and plan.outputSet().subsetOf(plan.inputSet()):
        plan = plan.child()
    if plan.nodeName() == "LogicalRDD":
        return plan.rdd().isCheckpointed()
    return plan.nodeName() in ("LogicalRelation", "LocalRelation")


def row_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed row size: eight bytes per value, plus the length of string and binary values."""
    return _value_bytes(struct("*"), rows.schema) - 8


def _value_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = lit(8).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            variable_bytes = octet_length(value)
        case VariantType():
            variable_bytes = octet_length(to_json(value))
        case StructType():
            variable_bytes = sum(
                (
                    _value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(0),
            )
        case ArrayType():
            variable_bytes = aggregate(
                value,
                fixed_bytes,
                lambda acc, x: acc + _value_bytes(x, data_type.elementType),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            variable_bytes = _value_bytes(map_entries(value), ArrayType(entry_type))
        case _:
            return fixed_bytes
    return fixed_bytes + coalesce(variable_bytes, lit(0))


def prevent_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` so downstream filters and joins do not recompute them.

    Spark pushes a filter below the projection that defines its column by inlining the column's
    expression into the filter. For a parsed value this repeats the parsing, often many times.
    Filters are not pushed through a generator, so the columns are routed through a one-row generator.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, inline(array(struct(*columns))))


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across the cores before CPU-heavy parsing, by `keys` that identify a row.

    A small table is often a single row group, which would be parsed by a single task. Inputs of 1 GB
    or more are returned unchanged, without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = scanned_bytes(rows)
    if size is None or not 2 * _MIN_TASK_BYTES <= size < _SMALL_INPUT_BYTES:
        return rows
    return rows.repartition(min(cores, size // _MIN_TASK_BYTES), *keys)


def scanned_bytes(rows: DataFrame) -> int | None:
    """Return the stored size of the files, checkpoints and local relations read; None if there are other sources."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {}
    for source in (leaves.apply(index) for index in range(leaves.size())):
        if source.nodeName() in ("LogicalRelation", "LocalRelation"):
            sizes[len(sizes)] = int(source.stats().sizeInBytes())
        elif (
            source.nodeName() == "LogicalRDD"
            and source.rdd().getCheckpointFile().isDefined()
        ):
            path = source.rdd().getCheckpointFile().get()
            sizes[path] = Folder(rows.sparkSession, path).size()
        else:
            return None
    return sum(sizes.values())


def task_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large table, based on the session configuration."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
