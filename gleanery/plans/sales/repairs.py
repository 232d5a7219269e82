"""Cell-level audit log of the changes that cleaning made to retained sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, when

from gleanery.functions.expressions import explode_entries
from gleanery.functions.text import or_empty, normalize_whitespace
from gleanery.plans.sales.cleaning import (
    SOURCE_ORDER,
    clean_and_validate,
    deduplicate_sales,
)
from gleanery.plans.sales.config import CELL_COLUMNS, CleaningConfig

# Repair label per column, for changes beyond whitespace normalization.
_REPAIR_LABELS = {
    "order_id": "blank id",
    "email": "lower case",
    "order_date": "date format",
    "quantity": "number format",
    "unit_price": "number format",
}


def build_repair_log(
    raw_df: DataFrame, config: CleaningConfig, *id_columns: str
) -> DataFrame:
    """Return one row per changed cell in the retained sales, with its `raw_text`, `clean_text` and `repair` type.

    Prices are compared in their original currency, since currency conversion is not a repair.
    """
    snapshot_df = raw_df.withColumn(
        "cells", struct(*[or_empty(name).alias(name) for name in CELL_COLUMNS])
    )
    diff_columns = _changed_cells(config)
    validated_df = clean_and_validate(snapshot_df, config).withColumns(diff_columns)
    sales_df = deduplicate_sales(
        validated_df, config, *id_columns, "country_status", *diff_columns
    )

    def build_change_entry(name: str) -> Column:
        clean_text = col(name if name in config.sale_key else f"_clean_{name}").cast(
            "string"
        )
        country_repair = when(col("country_status") == "matched", "alias").otherwise(
            "title case"
        )
        repair_type = (
            country_repair
            if name == "country"
            else lit(_REPAIR_LABELS.get(name)).cast("string")
        )
        return array(col(f"_raw_{name}"), clean_text, repair_type)

    changes = explode_entries(
        {name: build_change_entry(name).cast("array<string>") for name in CELL_COLUMNS}
    )
    cells_df = sales_df.select(
        *id_columns, *SOURCE_ORDER, changes.alias("column_name", "change")
    ).selectExpr(
        *id_columns,
        "column_name",
        *SOURCE_ORDER,
        "change[0] as raw_text",
        "change[1] as clean_text",
        "change[2] as repair",
    )
    repair = when(
        normalize_whitespace("raw_text") == col("clean_text"), "white space"
    ).otherwise(col("repair"))
    return cells_df.where("raw_text != clean_text").withColumn("repair", repair)


def _changed_cells(config: CleaningConfig) -> dict[str, Column]:
    """Build raw and clean value columns that are null for unchanged cells, so that only repairs are shuffled.

    Clean values of the sale key columns are omitted, since deduplication already retains them.
    """
    columns = {}
    for name in CELL_COLUMNS:
        raw = col("cells")[name]
        clean = col("unit_price_original" if name == "unit_price" else name)
        is_changed = raw != clean.cast("string")
        columns[f"_raw_{name}"] = when(is_changed, raw)
        if name not in config.sale_key:
            columns[f"_clean_{name}"] = when(is_changed, clean)
    return columns
