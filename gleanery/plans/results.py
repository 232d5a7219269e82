"""Helpers for formatting query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType


def select_for_analysis(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `columns` (all by default) and cast exact decimals to doubles. Use only as the final step of a query."""
    selected = df.select(*columns) if columns else df
    decimal_columns = [
        field.name
        for field in selected.schema
        if isinstance(field.dataType, DecimalType)
    ]
    return selected.withColumns(
        {name: col(name).cast("double") for name in decimal_columns}
    )
