"""Data profiling of raw sales rows, to find gaps in the configuration and the parsers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    length,
    when,
)

from gleanery.functions.dates import parse_date_candidates
from gleanery.functions.expressions import explode_entries
from gleanery.functions.text import match_key, normalize_whitespace
from gleanery.operators.groups import first_per_key
from gleanery.operators.joins import lookup_join
from gleanery.operators.spelling import fuzzy_join
from gleanery.operators.staging import (
    checkpoint,
    prevent_pushdown,
    repartition_small_input,
)
from gleanery.plans.sales.cleaning import parse_cells
from gleanery.plans.sales.config import CELL_COLUMNS, CleaningConfig
from gleanery.plans.sales.exports import feed


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute the row count, blank count, maximum length and approximate distinct count per feed and raw column."""
    cells = explode_entries({name: normalize_whitespace(name) for name in CELL_COLUMNS})
    cell = col("cell")
    # 2^15 registers give a standard error of 0.6%.
    sketch = hll_sketch_agg(when(cell != "", cell), 15)
    return (
        raw_df.withColumn("feed", feed())
        .select("feed", cells.alias("column_name", "cell"))
        .groupBy("feed", "column_name")
        .agg(
            count("*").alias("row_count"),
            count_if(cell == "").alias("blank_count"),
            F.max(length(cell)).alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )


def infer_date_order_by_file(raw_df: DataFrame) -> DataFrame:
    """Infer whether each file is day-first or month-first from the dates that parse in only one of the two formats."""
    candidates = parse_date_candidates("order_date", ["d/M/yyyy", "M/d/yyyy"]).alias(
        "readings"
    )
    day_first = col("readings")[0]
    month_first = col("readings")[1]
    counts_df = (
        prevent_pushdown(raw_df.select("source_file", candidates), "readings")
        .where(day_first.isNotNull() | month_first.isNotNull())
        .groupBy("source_file")
        .agg(
            count_if(month_first.isNull()).alias("day_first_only"),
            count_if(day_first.isNull()).alias("month_first_only"),
            count_if(day_first != month_first).alias("ambiguous"),
        )
    )
    margin = col("month_first_only") - col("day_first_only")
    return counts_df.withColumns(
        {
            "verdict": when(margin > 0, "month_first")
            .when(margin < 0, "day_first")
            .otherwise("unknown"),
            "rows_misread": when(margin > 0, col("ambiguous")).otherwise(0),
        }
    )


def suggest_country_aliases(
    raw_df: DataFrame, config: CleaningConfig, max_edits: int = 2, min_length: int = 4
) -> DataFrame:
    """Return each unrecognized country spelling with its row count and the closest alias within `max_edits`, if any.

    Keys shorter than `min_length` are not compared, since any two country codes are a few edits apart.
    """
    aliases_df = config.lookups.table("country").toDF("match_key", "canonical")
    spellings_df = (
        raw_df.groupBy("country").count().withColumn("match_key", match_key("country"))
    )
    non_blank_df = prevent_pushdown(spellings_df, "country", "match_key").where(
        normalize_whitespace("country") != ""
    )
    key_counts_df = non_blank_df.groupBy("match_key").agg(
        F.sum("count").alias("row_count")
    )
    unmatched_df = checkpoint(key_counts_df.join(aliases_df, "match_key", "anti"))
    lookup_df = aliases_df.where(length("match_key") >= min_length).toDF(
        "alias_key", "suggested_country"
    )
    eligible_df = unmatched_df.where(length("match_key") >= min_length).select(
        "match_key"
    )
    matches_df = fuzzy_join(
        repartition_small_input(eligible_df, "match_key"),
        "match_key",
        lookup_df,
        "alias_key",
        max_edits,
    )
    best_matches_df = first_per_key(matches_df, ["match_key"], ["edits", "alias_key"])
    return unmatched_df.join(best_matches_df, "match_key", "left").select(
        "match_key", "row_count", "alias_key", "edits", "suggested_country"
    )


def find_frequent_parse_failures(
    raw_df: DataFrame, config: CleaningConfig, min_share: float = 0.01
) -> DataFrame:
    """Return the values that account for at least `min_share` of a column's parse failures, with exact counts."""
    failed_values = {
        "email": when(~col("email_valid"), col("email")),
        "order_date": when(
            isnull("order_date"), normalize_whitespace("raw_order_date")
        ),
        "quantity": when(isnull("quantity"), normalize_whitespace("raw_quantity")),
        "unit_price": when(
            isnull("unit_price_original"), normalize_whitespace("raw_unit_price")
        ),
    }
    counts_df = checkpoint(
        parse_cells(raw_df, config)
        .select(explode_entries(failed_values).alias("column_name", "cell_text"))
        .where("cell_text != ''")
        .groupBy("column_name", "cell_text")
        .agg(count("*").alias("count_estimate"))
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("count_estimate").alias("refused_cells")
    )
    is_frequent = col("count_estimate") / col("refused_cells") >= min_share
    joined_df = lookup_join(
        counts_df, totals_df, ["column_name"], spread_by=["cell_text"], how="inner"
    )
    return joined_df.where(is_frequent).select(
        "column_name", "cell_text", "refused_cells", "count_estimate"
    )
